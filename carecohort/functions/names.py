"""Loose name matching between catalogs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_form(name: Column) -> Column:
    """Lower-cased text with only a-z and 0-9 kept; NULL stays NULL."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")


def match_form_py(name: str) -> str:
    """The same form computed in Python, for parameters given as text."""
    return "".join(ch for ch in name.lower() if ("a" <= ch <= "z") or ("0" <= ch <= "9"))
