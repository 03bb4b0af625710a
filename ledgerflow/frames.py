"""Projection helpers that hand Spark a whole column list in one call.

Selecting columns one ``Column`` at a time costs a JVM round trip per
column while the plan is built; ``selectExpr`` takes the list at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """``df.select(*names)`` for plain column names, built in one call."""
    return df.selectExpr(*[quoted(n) for n in names])


def select_sql(df: DataFrame, names: list[str], *expressions: str) -> DataFrame:
    """Plain columns ``names`` followed by SQL ``expressions`` (each may end in ``AS alias``)."""
    return df.selectExpr(*[quoted(n) for n in names], *expressions)
