"""Consecutive row numbers without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.plans.stores import fresh_store


def number_rows(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... inside each combination of ``keys``, in ``order``.

    Rows are sorted across partitions and written once to the shared folder.  A
    row's number is its place in its partition plus the rows of its key in
    earlier partitions; only those per-partition counts meet in a window.
    """
    store = fresh_store(df.sparkSession, "numbered")
    place = F.monotonically_increasing_id()
    (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
     .withColumn("_place", place).write.parquet(store))
    rows = df.sparkSession.read.parquet(store).withColumn(
        "_part", F.shiftright("_place", 33))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*keys, "_part")
             .agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
             .select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_part").alias("_in"),
                     "_first", "_before"))
    same = [rows[k].eqNullSafe(parts[f"_{k}"]) for k in keys]
    return (rows.join(parts, [rows["_part"] == parts["_in"], *same])
            .withColumn(name, F.col("_before") + F.col("_place") - F.col("_first"))
            .select(*df.columns, name))
