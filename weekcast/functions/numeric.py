"""NaN handling: Spark treats NaN as a number larger than any other and lets
it poison averages, while the feeds use it to mean "missing"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all floating) columns."""
    floating = {f.name: f.dataType for f in df.schema.fields
                if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = [c for c in (cols if cols is not None else floating) if c in floating]
    if not targets:
        return df
    return df.withColumns({
        c: F.nanvl(F.col(c), F.lit(None).cast(floating[c])) for c in targets
    })
