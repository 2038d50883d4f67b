"""Writers: JSON lines, named tables, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON lines to a folder, replacing earlier output by default."""
    df.write.mode(mode).json(path)


def write_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write rows to a named table of the current database (``overwrite`` or ``append``)."""
    df.write.mode(mode).format(fmt).saveAsTable(name)


def preview(df: DataFrame, n: int = 20) -> list:
    """The first ``n`` rows, fetched to the caller (for display only)."""
    return df.limit(n).collect()
