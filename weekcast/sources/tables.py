"""Reading the landed tables.

Each table is one parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of files).  Reads are lazy: Catalyst prunes columns and pushes filters
into the scan, so callers select and filter as early as they like.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming every required column ``df`` lacks.

    A plan-time check: it reads the schema only, no data.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")
