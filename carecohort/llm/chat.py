"""Write conversations in a chat format for training, mark what a model should learn to say, and read them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SEGMENTS = "turn long, state string, segments array<struct<text: string, loss: boolean>>"

DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class Mark:
    """What stands before and after a turn of one role, and whether its text is learned."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written, and which order of roles is valid.

    ``marks`` belong to roles; ``other`` writes any role besides, with its name
    in place of ``{role}``. ``steps`` is a state machine: from each state, the
    roles that may come next and the state that each leads to. A conversation
    is complete in the states of ``complete``. ``control`` lists the strings
    that markers are made of; no text contains them once it is escaped.
    """

    marks: dict[str, Mark] = field(default_factory=lambda: {
        "system": Mark("[SYS] ", " [/SYS]"),
        "user": Mark("[INST] ", " [/INST]"),
        "assistant": Mark("<s> ", " </s>", loss=True),
    })
    other: Mark = Mark("[ROLE] {role} [TEXT] ", " [/ROLE]")
    control: tuple[str, ...] = ("[SYS]", "[/SYS]", "[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]")
    start: str = "start"
    steps: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    complete: frozenset[str] = frozenset({"answered"})

    def escapes(self) -> tuple[re.Pattern, re.Pattern]:
        """Patterns of places to put a backslash in a text, and to take it out again.

        A backslash goes behind the first character of every control string,
        also where some stand there already, so taking one away restores the
        text.
        """
        first = "([" + re.escape("".join(sorted({c[0] for c in self.control}))) + "])"
        rest = r"(?=\\*(?:" + "|".join(re.escape(c[1:]) for c in self.control) + "))"
        return re.compile(first + rest), re.compile(first + r"\\" + rest)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Every turn as text segments with a loss flag; those of a conversation, joined, are its training text.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    Returns one row per turn, those of a conversation next to each other and
    in order: ``conv_id``, ``turn`` (from 1), ``state`` (that of the template's
    state machine after the turn; NULL from the first turn that is out of
    order) and ``segments``. Only the text of turns that are to be learned has
    ``loss``. A conversation is well formed if its last state is one of
    ``template.complete``; the others are written too, for the caller to keep
    or leave.

    Turns are ordered by ``turn`` (NULL first), role and text. NULL roles and
    texts count as empty, repeated rows are turns of their own, and rows
    without ``conv_id`` make up one conversation. Tasks pass over the turns
    one by one, so neither long conversations nor long texts gather in memory.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    ordered = (turns.select("conv_id", "turn", role, text).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(SEGMENTS).fields])
    return ordered.mapInArrow(_formatter(template), schema)


def _formatter(template: ChatTemplate):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        control, _ = template.escapes()
        conversation, turn, state = None, 0, template.start
        for batch in batches:
            numbers, states, segments = [], [], []
            for conv, role, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if turn == 0 or conv != conversation:
                    conversation, turn, state = conv, 0, template.start
                turn += 1
                state = template.steps.get(state, {}).get(role)
                mark = template.marks.get(role, template.other)
                before = mark.before if role in template.marks else mark.before.replace("{role}", control.sub(r"\1\\", role))
                text = control.sub(r"\1\\", text)
                numbers.append(turn)
                states.append(state)
                segments.append([(before, False), (text, True), (mark.after, False)] if mark.loss else [(before + text + mark.after, False)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers, pa.int64()), pa.array(states, pa.string()), _segments(segments)],
                                             names=["conv_id", "turn", "state", "segments"])
    return write


def _segments(rows: list[list[tuple[str, bool]]]) -> pa.Array:
    offsets = [0]
    for row in rows:
        offsets.append(offsets[-1] + len(row))
    parts = pa.StructArray.from_arrays([pa.array([t for row in rows for t, _ in row], pa.string()), pa.array([f for row in rows for _, f in row], pa.bool_())],
                                       names=["text", "loss"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts)


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The turns that ``format_chats`` wrote, recovered from the segments' text alone.

    Returns ``conv_id``, ``turn``, ``role``, ``text``, ``learned`` (the text
    under the loss flag, unescaped; NULL if there is none) and ``n_chars`` of
    the formatted turn, in the order of the rows given.
    """
    schema = StructType([formatted.schema["conv_id"], *StructType.fromDDL("turn long, role string, text string, learned string, n_chars long").fields])
    return formatted.select("conv_id", "turn", "segments.text", "segments.loss").mapInArrow(_reader(template), schema)


def _reader(template: ChatTemplate):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, escaped = template.escapes()
        head, middle = template.other.before.split("{role}")
        marks = sorted(template.marks.items(), key=lambda m: -len(m[1].before))
        for batch in batches:
            out = {"role": [], "text": [], "learned": [], "n_chars": []}
            for texts, flags in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                whole = "".join(texts)
                known = next(((r, m) for r, m in marks if whole.startswith(m.before)), None)
                if known:
                    role, mark = known
                    text = whole[len(mark.before):len(whole) - len(mark.after)]
                else:
                    role, text = whole[len(head):len(whole) - len(template.other.after)].split(middle, 1)
                learned = [t for t, loss in zip(texts, flags) if loss]
                out["role"].append(escaped.sub(r"\1", role))
                out["text"].append(escaped.sub(r"\1", text))
                out["learned"].append(escaped.sub(r"\1", "".join(learned)) if learned else None)
                out["n_chars"].append(len(whole))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[pa.array(out[c], pa.string()) for c in ("role", "text", "learned")],
                                              pa.array(out["n_chars"], pa.int64())], names=["conv_id", "turn", *out])
    return read


def chat_digests(turns: DataFrame) -> DataFrame:
    """Length and SHA-256 of every conversation's turns and learned text.

    ``turns`` comes from ``read_chats``, where the rows of a conversation
    follow each other in one task. Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role and text of each turn, with a line feed after
    each), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(DIGESTS).fields])
    return turns.select("conv_id", "turn", "role", "text", "learned", "n_chars").mapInArrow(_digest_turns, schema)


def _digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv, turn, role, text, learned, n_chars in zip(*[column.to_pylist() for column in batch.columns]):
            if turn == 1:
                if current:
                    done.append(current)
                current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode())
            current[3] += len(learned or "")
            current[4].update((learned or "").encode())
            current[5] += n_chars
        yield _digest_rows(done, batch.schema.field(0))
    if current:
        yield _digest_rows([current], batch.schema.field(0))


def _digest_rows(done: list[list], conv_id: pa.Field) -> pa.RecordBatch:
    conv, turns, read, chars, learned, written = zip(*done) if done else [()] * 6
    columns = [pa.array(conv, conv_id.type), pa.array(turns, pa.int64()), pa.array([d.hexdigest() for d in read], pa.string()),
               pa.array(chars, pa.int64()), pa.array([d.hexdigest() for d in learned], pa.string()), pa.array(written, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", *[c.split()[0] for c in DIGESTS.split(", ")]])
