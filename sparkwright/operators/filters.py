"""Predicates. Each returns a Column so that it composes and reaches the scan as a pushed filter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def where_equal(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given values exactly; null never matches."""
    return df.where(all_of([F.col(name) == F.lit(value) for name, value in values.items()]))


def where_in(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose column is one of ``values`` (exact match)."""
    return df.where(F.col(column).isin(list(values)))


def released_between(year: Column, after: int, through: int) -> Column:
    """Year range open below and closed above: ``after < year <= through``."""
    return (year > F.lit(after)) & (year <= F.lit(through))


def year_from_date_text(date_text: Column, start: int = 8) -> Column:
    """Integer value of the text from 1-based position ``start`` on; null when not an integer."""
    return F.substring(date_text, start, 1 << 20).try_cast("int")


def starts_with(c: Column, prefix: str) -> Column:
    """Case-sensitive prefix match by code point."""
    return c.startswith(prefix)


def contains(c: Column, text: str) -> Column:
    """Case-sensitive substring match; null never matches."""
    return F.coalesce(c.contains(text), F.lit(False))


def flags_all_set(flags: list[str]) -> Column:
    """Every listed 0/1 flag column equals 1; a null flag does not match."""
    return all_of([F.coalesce(F.col(f) == 1, F.lit(False)) for f in flags])
