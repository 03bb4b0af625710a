"""String predicates shared by the directory lookups and leaderboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equals_ignore_case(column: Column, value: str) -> Column:
    """Case-insensitive equality with no trimming; a null column never matches.

    Both sides are lower-cased with Spark's Unicode-aware ``lower``.
    """
    return F.coalesce(F.lower(column) == F.lower(F.lit(value)), F.lit(False))
