"""Keyed upserts on parquet tables.

Without a row-level-operations table format, an upsert is expressed as
"existing rows whose key is not in the batch, plus the batch", which is what
``MERGE INTO ... WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT`` computes.
With a version column the newest version wins instead, which makes replays
and out-of-order batches harmless.  Only partitions touched by the batch are
read and rewritten.  The merged rows are checkpointed to the session's
shared checkpoint folder before the write because the target path is also
an input of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.latest import latest_per_key
from weekcast.session import checkpoint_dir


def upsert_rows(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                version: Sequence[str] | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``.

    Without ``version`` every batch row replaces the target row of its key
    and other target rows stay.  With ``version`` the row with the largest
    version wins, and the batch's where versions are equal.  Duplicate batch
    keys resolve deterministically.  Columns that only the target has keep
    its values, and are null for new keys.
    """
    cols = batch.columns
    merged = batch.withColumn("__prio", F.lit(1))
    if target is not None:
        merged = merged.unionByName(target.select(*[c for c in target.columns if c in cols])
                                    .withColumn("__prio", F.lit(0)), allowMissingColumns=True)
    best = latest_per_key(merged, keys, [*(version or []), "__prio"]).select(*cols)
    own = [] if target is None else [c for c in target.columns if c not in cols]
    return best.join(target.select(*keys, *own), list(keys), "left") if own else best


def partial_update(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Change only ``columns`` of target rows whose key is in ``batch``; all
    other columns and rows stay, and batch keys absent from the target are
    not inserted.  Columns that the target lacks are added to it.  ``batch``
    must have one row per key."""
    for c in columns:
        if c not in target.columns:
            target = target.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
    b = batch.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns]).withColumn(
        "__hit", F.lit(True))
    joined = target.join(b, list(keys), "left")
    return joined.select(*[
        (F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
         if c in columns else F.col(c)) for c in target.columns])


def read_if_exists(spark: SparkSession, path: str, kind: str = "parquet",
                   **options: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing is there or no file was written yet."""
    try:
        return spark.read.options(**options).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _in_partitions(touched: list, columns: Sequence[str]) -> Column:
    """A filter on partition values, so that Spark lists and reads only those folders."""
    found = F.lit(True)
    for c in columns:
        values = {row[c] for row in touched}
        known = F.col(c).isin(*(v for v in values if v is not None))
        found = found & (known | F.col(c).isNull() if None in values else known)
    return found


BUCKET_COLUMN = "_bucket"


def merge_into_table(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                     version: Sequence[str] | None = None,
                     partition_by: Sequence[str] | None = None,
                     buckets: tuple[Sequence[str], int] | None = None, keep: bool = True) -> int:
    """Upsert ``batch`` into the parquet table at ``path``.

    An empty batch writes nothing.  With ``partition_by`` only the partitions
    the batch touches are read, merged and rewritten (dynamic partition
    overwrite).  ``buckets=(columns, n)`` adds a hash-bucket partition
    column ``_bucket`` over ``columns`` (a subset of the key), so tables
    without a natural partition key are also rewritten only where a batch
    lands.  A table without either is one bucket.  New files are complete
    before they replace a partition's old ones.  Returns the number of batch
    rows applied.

    A batch is used twice: to find its partitions, and to merge it.  It is
    held in between unless ``keep`` is false, which suits large batches that
    are easy to derive again: held rows take many times the room of the files
    they come from, and a task then reads all rows of one file at once.
    """
    if not partition_by and buckets is None:
        batch, partition_by = batch.withColumn(BUCKET_COLUMN, F.lit(0)), [BUCKET_COLUMN]
    if buckets is not None:
        cols, n_buckets = buckets
        batch = batch.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(*cols), F.lit(n_buckets)).cast("int"))
        partition_by = list(partition_by or []) + [BUCKET_COLUMN]
    if keep:
        batch = batch.persist()
    try:
        touched = batch.groupBy(*partition_by).agg(F.count("*").alias("__n")).collect()
        if not touched:
            return 0
        existing = read_if_exists(spark, path)
        if existing is not None:
            existing = existing.where(_in_partitions(touched, partition_by))
        merged = upsert_rows(existing, batch, keys, version)
        checkpoint_dir(spark)
        merged = merged.checkpoint(eager=True)
        (merged.hint("rebalance", *partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
        return sum(row["__n"] for row in touched)
    finally:
        if keep:
            batch.unpersist()
