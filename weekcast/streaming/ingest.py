"""Streaming ingestion jobs.

Each micro-batch is merged into stored tables by key, the newest version
(``loaded_at`` for stats, ``(fetched_at, snapshot_id)`` for documents)
winning, so the final tables equal the batch results whatever the arrival
order or batch sizes.  Progress lives in the query's checkpoint folder; a
restarted query resumes from it, and a replayed batch re-applies the same
versions, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import league as L
from weekcast.operators.conform import (
    CONFORMED_COLUMNS,
    conform_player_weeks,
    quarantined_player_weeks,
)
from weekcast.operators.history import SNAP_PROXY
from weekcast.operators.upsert import BUCKET_COLUMN, merge_into_table, read_if_exists
from weekcast.plans.features import FEATURE_COLUMNS, features_for_history
from weekcast.sources.league_docs import quarantined_documents

STAT_KEYS = ["season", "week", "player_id"]
HISTORY_COLUMNS = [*CONFORMED_COLUMNS, SNAP_PROXY]
#: Folders of the players' history; a batch rewrites those of its players.
PLAYER_BUCKETS = 64


def _source(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """Stream the parquet files of ``path``: a folder of files, or one landed file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = path.rstrip("/")
    name = path.rpartition("/")[2]
    if name.endswith(".parquet"):
        # A stream takes a single file only from a pattern; this one matches folders as well.
        return reader.parquet(f"{path.removesuffix(name)}{{{name}}}")
    return reader.parquet(path)


def apply_player_weeks(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Quarantine a batch's bad rows and merge its conformed rows."""
    bad = quarantined_player_weeks(batch)
    merge_into_table(spark, f"{store}/quarantine", bad.withColumn("__row", F.sha2(F.to_json(
        F.struct(*bad.columns)), 256)), ["__row"])
    merge_into_table(spark, f"{store}/conformed", conform_player_weeks(batch), STAT_KEYS,
                     version=["loaded_at"], partition_by=["season", "week"])


def apply_features(spark: SparkSession, batch: DataFrame, store: str, games: DataFrame,
                   pos_defense: DataFrame) -> None:
    """Bring ``store/features`` up to date with a batch of the stats feed.

    ``store/history`` keeps the newest version of every player-week, dealt into folders by
    player.  Only the folders of the batch's players are read, and only their features
    from the earliest of their weeks in the batch on are computed again; rows that come
    out as they are stored aren't written.  A batch that is applied twice, say after a stop
    between both writes, ends at the same tables.
    """
    bad = quarantined_player_weeks(batch)
    merge_into_table(spark, f"{store}/quarantine", bad.withColumn("__row", F.sha2(F.to_json(
        F.struct(*bad.columns)), 256)), ["__row"])
    fresh = conform_player_weeks(batch, HISTORY_COLUMNS).persist()
    merge_into_table(spark, f"{store}/history", fresh, STAT_KEYS, version=["loaded_at"],
                     buckets=(["player_id"], PLAYER_BUCKETS))
    history = read_if_exists(spark, f"{store}/history")
    if history is not None:
        bucket = F.pmod(F.xxhash64("player_id"), F.lit(PLAYER_BUCKETS)).cast("int").alias(BUCKET_COLUMN)
        since = fresh.groupBy("player_id").agg(F.min(F.struct("season", "week")).alias("since"))
        rows = history.join(since.select("player_id", bucket), [BUCKET_COLUMN, "player_id"], "left_semi")
        touched = features_for_history(rows.drop(BUCKET_COLUMN), games, pos_defense).join(
            since, "player_id").where(F.struct("season", "week") >= F.col("since")).select(*FEATURE_COLUMNS)
        stored = read_if_exists(spark, f"{store}/features")
        if stored is not None:
            first = fresh.agg(F.min("season")).first()[0]
            touched = touched.subtract(stored.where(F.col("season") >= first).select(*FEATURE_COLUMNS))
        merge_into_table(spark, f"{store}/features", touched, STAT_KEYS, partition_by=["season", "week"])
    fresh.unpersist()


def apply_league_week(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Store a batch's documents and merge its matchups and transactions."""
    docs = batch.where(F.col("endpoint").isin("matchups", "transactions"))
    merge_into_table(spark, f"{store}/quarantine", quarantined_documents(docs), ["snapshot_id"])
    raw = docs.select("league_id", F.col("season").cast("int").alias("season"),
                      F.col("week").cast("int").alias("week"), "endpoint", "fetched_at",
                      "snapshot_id", "body")
    merge_into_table(spark, f"{store}/raw_documents", raw, L.RAW_KEY, L.VERSION,
                     partition_by=["endpoint", "season", "week"], keep=False)
    merge_into_table(spark, f"{store}/matchups", L.matchup_rows(docs), L.MATCHUP_KEY, L.VERSION,
                     partition_by=["season"], keep=False)
    merge_into_table(spark, f"{store}/transactions", L.transaction_rows(docs), L.TRANSACTION_KEY,
                     L.VERSION, buckets=(["league_id"], L.LEAGUE_BUCKETS), keep=False)


def run_stream(spark: SparkSession, source: str, store: str, apply,
               max_files: int | None = None) -> None:
    """Process every file available under ``source`` (``availableNow``) and
    stop; progress is checkpointed in ``store/_checkpoint``."""
    stream = _source(spark, source, max_files)
    query = (stream.writeStream
             .foreachBatch(lambda df, _batch_id: apply(spark, df, store))
             .option("checkpointLocation", f"{store}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
