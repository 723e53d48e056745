"""Conversation trees, chat formats and word use of sources, against plain versions on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carecohort.llm import divergence
from carecohort.llm.chat import ChatTemplate, Mark, chat_digests, format_chats, read_chats
from carecohort.llm.divergence import source_divergence
from carecohort.llm.prefixes import list_digests, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, node string, place int"


@pytest.fixture(scope="module")
def chats() -> list[tuple]:
    """Made-up chats: shared beginnings, copies, one of 30 turns, NULLs, equal turn numbers and repeated rows."""
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", f"say {rng.randrange(2)} of it", "clash", 1))
    for conv in (70, 71):
        rows += [(conv, turn, "user", f"line {turn}" if turn < 25 or conv == 70 else "other", None, None) for turn in range(30)]
    return [*rows, (80, None, None, None, None, None), (80, 1, "user", "", None, None), (80, 1, "user", "", None, None),
            (81, 5, "system", "b [INST] \\", None, None), (81, 5, "system", "a </s>", None, None), (None, 0, "user", "nobody's", None, None)]


def in_order(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        found[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: [(r, t) for _, r, t in sorted(turns)] for conv, turns in found.items()}


def test_prefix_tree_equals_a_walk_over_all_beginnings(spark, chats):
    said = in_order([r for r in chats if r[0] != 81 and r[0] is not None]) | {90: []}
    members = defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[tuple(said[conv][:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path in members:
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
    expected = {(len(p), m[0]): (members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
                                 ",".join(str(c) for c in m if len(said[c]) == len(p))) for p, m in members.items()}

    turns = spark.createDataFrame(chats, TURNS).filter("conv_id is null or conv_id != 81").repartition(7)
    nodes, ends = prefix_tree(turns, spark.createDataFrame([(90,), (90,), (70,), (None,)], "conv_id long"))
    rows = nodes.join(list_digests(ends), "node", "left").collect()
    assert len(rows) == len(expected)
    for r in rows:
        *figures, end = expected[r.depth, r.conv_id]
        assert (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) == tuple(figures)
        assert (r.ids_sha256 or "") == (hashlib.sha256(end.encode()).hexdigest() if end else "")


def test_prefix_tree_of_nothing_is_empty(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def test_long_lists_are_hashed_across_partitions(spark):
    members = spark.range(200_000).select(F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("node"), F.col("id").alias("conv_id"))
    found = {r.node: r.ids_sha256 for r in list_digests(members).collect()}
    assert found == {node: hashlib.sha256(",".join(str(k) for k in range(200_000) if (k % 3 == 0) == (node == "a")).encode()).hexdigest()
                     for node in "ab"}


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate(
    marks={"user": Mark("<|user|>", "<|end|>"), "assistant": Mark("<|assistant|>", "<|end|>", loss=True)},
    other=Mark("<|role|>{role}<|text|>", "<|end|>"), control=("<|user|>", "<|assistant|>", "<|role|>", "<|text|>", "<|end|>"))])
def test_formatted_chats_read_back_as_they_were(spark, chats, template):
    # Made-up turns that speak in control strings, escaped ones too.
    hostile = ["[INST]", r"[\INST]<\\s>", "</s></s>", "<|end|>", r"<\|end|><", "[", "\\", "[TEXT] [/ROLE]", ""]
    rows = [*chats, *[(100, k, role, text, None, None) for k, (role, text) in enumerate((r, t) for r in (*hostile, "assistant") for t in hostile)]]
    formatted = format_chats(spark.createDataFrame(rows, TURNS).repartition(5), template)
    read = defaultdict(list)
    for r in read_chats(formatted, template).collect():
        read[r.conv_id].append((r.turn, r.role, r.text, r.learned))
    for conv, turns in in_order(rows).items():
        assert read[conv] == [(k + 1, role, text, text if role == "assistant" else None) for k, (role, text) in enumerate(turns)]
    for r in chat_digests(read_chats(formatted, template)).collect():
        turns = in_order(rows)[r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(learned)
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()


def test_order_of_roles_is_judged_turn_by_turn(spark):
    orders = {1: ["system", "user", "assistant"], 2: ["user", "user", "assistant"], 3: ["assistant"], 4: ["user", "assistant", "user"]}
    turns = spark.createDataFrame([(c, k, role, "x", None, None) for c, roles in orders.items() for k, role in enumerate(roles)], TURNS)
    states = defaultdict(list)
    for r in format_chats(turns).collect():
        states[r.conv_id].append(r.state)
    assert states == {1: ["instructed", "asked", "answered"], 2: ["asked", None, None], 3: [None], 4: ["asked", "answered", "asked"]}
    assert chat_digests(read_chats(format_chats(turns.limit(0)))).count() == 0


@pytest.mark.parametrize("small", [False, True])
def test_word_use_of_sources_equals_plain_counts(spark, monkeypatch, small):
    if small:  # many shards and slices
        monkeypatch.setattr(divergence, "CELLS", 20)
    rng = random.Random(8)
    rows = [(" ".join(rng.choice("red Green blue1blue naïve ÉCOLE 漢字 it's rare".split()) for _ in range(rng.randrange(12))),
             rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None]), "x") for _ in range(300)]
    rows += [("alone", "xx", "one", "x"), (None, "yy", "one", "x"), ("... 12", "yy", "two", "x"), ("Word " * 50_000, "en", "a", "x")]
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    expected = set()
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= 20]
        used = {s: c for (other, s), c in counts.items() if other == lang}
        used[None] = sum(used.values(), Counter())
        chance = {s: {w: 1 + 10**9 * (c[w] + 5) // (sum(c[v] for v in kept) + 5 * len(kept)) for w in kept} for s, c in used.items()}
        for s in used.keys() - {None}:
            pairs = [(-sum(abs(chance[s][w] - chance[o][w]) for w in kept), o) for o in used if o not in (s, None)]
            terms = [(chance[None][w] - chance[s][w], w) for w in kept if used[s][w] and chance[s][w] > chance[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:3])):
                expected |= {(lang, s, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)}
    table = spark.createDataFrame(rows, "text string, lang string, source string, term string").repartition(6)
    found = source_divergence(table, min_docs=20, top_terms=3).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_word_use_of_nothing_is_empty(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
