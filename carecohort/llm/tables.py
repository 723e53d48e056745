"""Reading texts and keeping intermediate tables, shared by the corpus operators."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carecohort.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps then neither recompute it nor depend on the executor that made it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(text: str | Column = "text") -> Column:
    """The UTF-8 bytes of a text column, none for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def uniform(seed: int, *keys: str | Column) -> Column:
    """A number in (0, 1) that depends only on ``seed`` and the keys, so reruns and lost tasks agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def whole_row(docs: DataFrame, wanted: bool) -> list[Column]:
    """All columns of ``docs`` as one column ``row``, which passes through a task whatever their names are."""
    return [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if wanted else []


def result_schema(rows: DataFrame, columns: str) -> StructType:
    """``doc_id`` as in ``rows``, then the given columns, then ``row`` if ``rows`` has it."""
    own = StructType.fromDDL(columns)
    return StructType([rows.schema["doc_id"], *own.fields, *[f for f in rows.schema.fields if f.name == "row"]])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, most: int = 20_000, max_labels: int = 10_000) -> dict[object, list[bytes]]:
    """At most ``per_label`` whole, not empty texts for each label, and at least one for each that has any.

    ``labels`` has the columns ``doc_id`` and ``label``. Documents are chosen
    by a hash of their id before any text is read, so only the chosen texts
    reach the caller: about ``most``, which many labels share. Rows that repeat
    an id give one text. More than ``max_labels`` labels are an error.
    """
    known = labels.filter("label is not null and doc_id is not null").distinct()
    counts = known.groupBy("label").agg(F.count("*").alias("n"))
    found = counts.limit(max_labels + 1).count()
    if found > max_labels:
        raise ValueError(f"more than {max_labels} different labels to learn")
    per_label = max(1, min(per_label, most // max(1, found)))
    # Small samples vary more, so few are asked for with a wider margin.
    share = (1.5 * per_label + 10) / F.col("n")
    drawn = known.join(F.broadcast(counts), "label").filter(uniform(5, "doc_id") < share).select("doc_id", "label")
    texts = (docs.select("doc_id", text_bytes().alias("bytes")).filter("length(bytes) > 0")
             .join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "label").agg(F.min("bytes").alias("bytes")).collect())
    out: dict[object, list[bytes]] = {}
    for row in sorted(texts, key=lambda r: hash_order(r["doc_id"])):
        if len(out.setdefault(row["label"], [])) < per_label:
            out[row["label"]].append(bytes(row["bytes"]))
    return out


def hash_order(key: object) -> bytes:
    """A place for a key in an order that follows nothing else."""
    return hashlib.blake2b(str(key).encode(), digest_size=8).digest()
