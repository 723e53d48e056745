"""Tests of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: str) -> Column:
    """Whether a column holds one valid JSON value; keys may repeat, as the standard allows. NULL stays NULL."""
    # As the only element of a list, the value must end where the text does.
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    return F.when(F.col(text).isNotNull(), F.coalesce(F.size(values) == 1, F.lit(False)))
