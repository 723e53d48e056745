"""Claims delivered as CSV text, one row per line, from files with headers of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.operators.joins import bounded_broadcast
from carecohort.sources.files import NULL_TOKENS

# Output column, its name in the headers, its type and the texts that convert to it.
FIELDS = [
    ("claim_id", "claim_id", "bigint", r"\A-?[0-9]+(\.0)?\z"),
    ("member_id", "member_id", "bigint", r"\A-?[0-9]+(\.0)?\z"),
    ("amount", "amount", "decimal(12,2)", r"\A-?[0-9]+(\.[0-9]{1,2})?\z"),
    ("claim_date", "date", "date", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("insurance_id", "insurance_id", "bigint", r"\A-?[0-9]+(\.0)?\z"),
]

# A field after its comma: quoted with doubled quotes inside, or without any quote.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _fields(line: Column) -> Column:
    """The fields of a line, quotes removed and outer spaces trimmed; NULL if its quotes are misplaced or unclosed."""
    text = F.concat(F.lit(","), line)
    raw = F.regexp_extract_all(text, F.lit(_FIELD), F.lit(1))
    plain = F.transform(raw, lambda f: F.trim(F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)))
    return F.when(text.rlike(rf"\A(?:{_FIELD})++\z"), plain)


def parse_claim_lines(lines: DataFrame) -> DataFrame:
    """Typed claims from (line_id, file_name, line_no, line), one row per line that is neither a header nor blank.

    Line 1 of each file names its columns in any order; others than those of
    a claim are ignored and missing ones are NULL. ``lost`` names the columns
    whose text doesn't convert. A line is ``malformed``, with no values, if its
    quotes are misplaced or it has not as many fields as its header.
    """
    lines = lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    headers = bounded_broadcast(lines.where("line_no = 1").select(
        "file_name", F.transform(_fields(F.col("line")), F.lower).alias("header")))
    rows = (lines.where((F.col("line_no") > 1) & F.col("line").rlike(r"\S")).withColumn("fields", _fields(F.col("line")))
            .join(headers, "file_name", "left")
            .withColumn("malformed", ~F.coalesce(F.size("fields") == F.size("header"), F.lit(False))
                        | F.col("fields").isNull() | F.col("header").isNull()))
    for name, title, _, _ in FIELDS:
        text = F.get("fields", F.array_position("header", F.lit(title)).cast("int") - 1)
        rows = rows.withColumn(f"_{name}", F.when(~F.col("malformed") & ~text.isin(NULL_TOKENS), text))
    for name, _, kind, pattern in FIELDS:
        text = F.col(f"_{name}")
        if kind == "bigint":
            value = F.regexp_replace(text, r"\.0\z", "").try_cast(kind)
        else:
            value = F.try_to_date(text, "yyyy-MM-dd") if kind == "date" else text.try_cast(kind)
        rows = rows.withColumn(name, F.when(text.rlike(pattern), value))
    names = [f[0] for f in FIELDS]
    lost = F.array_compact(F.array(*[F.when(F.col(f"_{n}").isNotNull() & F.col(n).isNull(), F.lit(n)) for n in sorted(names)]))
    return rows.select("line_id", "file_name", "line_no", *names, lost.alias("lost"), "malformed", "line")
