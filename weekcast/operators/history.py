"""Time-ordered per-entity features.

All windows share one partitioning, the entity key, so Spark shuffles the
facts once and the rest are local sorts.  History crosses seasons: the order
is (season, week) within an entity and "previous row" means the entity's row
just before, whatever the gap.  The work per entity is bounded by its number
of periods, not by the size of the table.

Columns added (names as in the feature table):

* ``prev_team``, ``team_change`` - 1.0 on the first row or when the team
  differs from the previous row's.
* ``rolling_fp3`` - mean of the non-null targets of the previous three rows.
* ``rolling_fp3_same_team`` - mean of the last three non-null targets of the
  stint holding the previous row, up to that row, so a change row still shows
  the old team's mean.
* ``dnp_prev`` - 1.0 when there is no previous row or its snap proxy is null
  or zero; ``games_played_last3`` - sum of (1 - dnp_prev) over this and the
  two previous rows.
* ``delta_snap``, ``delta_targets``, ``delta_rush_att`` - current minus
  previous value (``leak_safe``: previous minus the one before).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SNAP_PROXY = "snap_proxy"
SNAP_CANDIDATES = ["snap_share", "snaps", "offensive_snaps"]
PROXY_FALLBACK = ["targets", "rush_attempts", "pass_attempts"]
DELTAS = {"delta_snap": "snap_share", "delta_targets": "targets", "delta_rush_att": "rush_attempts"}


def entity_window(entity: str = "player_id", order: Sequence[str] = ("season", "week")) -> WindowSpec:
    return Window.partitionBy(entity).orderBy(*order)


def _is_first(w: WindowSpec) -> Column:
    return F.lag(F.lit(1), 1).over(w).isNull()


def snap_proxy(df: DataFrame) -> Column:
    """The proxy chosen earlier, or the first snap-like column present; else a
    usage count with nulls as 0."""
    for c in [SNAP_PROXY, *SNAP_CANDIDATES]:
        if c in df.columns:
            return F.col(c)
    total = F.lit(0.0)
    for c in PROXY_FALLBACK:
        if c in df.columns:
            total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return total


def with_team_change(df: DataFrame, entity: str = "player_id",
                     order: Sequence[str] = ("season", "week"), team: str = "team") -> DataFrame:
    w = entity_window(entity, order)
    prev = F.lag(team, 1).over(w)
    change = F.when(_is_first(w) | F.col(team).isNull() | prev.isNull() | (F.col(team) != prev), 1.0)
    return df.withColumn("prev_team", prev).withColumn(
        "team_change", F.coalesce(change, F.lit(0.0)).cast("float"))


def history_features(df: DataFrame, entity: str = "player_id",
                     order: Sequence[str] = ("season", "week"), team: str = "team",
                     target: str = "fantasy_points_ppr", leak_safe: bool = False) -> DataFrame:
    """Add every time-ordered feature to ``df`` (one row per entity-period)."""
    w = entity_window(entity, order)
    has_target = target in df.columns
    y = F.col(target) if has_target else F.lit(None).cast("double")

    df = with_team_change(df, entity, order, team)
    prev_proxy = F.lag(snap_proxy(df), 1).over(w)
    dnp = F.when(_is_first(w) | prev_proxy.isNull() | (prev_proxy == 0), 1.0).otherwise(0.0)
    delta_cols = {}
    for name, src in DELTAS.items():
        if src in df.columns:
            if leak_safe:
                delta_cols[name] = F.lag(src, 1).over(w) - F.lag(src, 2).over(w)
            else:
                delta_cols[name] = F.col(src) - F.lag(src, 1).over(w)
        else:
            delta_cols[name] = F.lit(None).cast("double")
    df = df.withColumns({
        "rolling_fp3": F.avg(y).over(w.rowsBetween(-3, -1)),
        "dnp_prev": dnp.cast("float"),
        "__stint": F.sum(F.col("team_change").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        **{k: v.cast("double") for k, v in delta_cols.items()},
    })
    df = df.withColumn("games_played_last3",
                       F.sum(F.lit(1.0) - F.col("dnp_prev")).over(w.rowsBetween(-2, 0)).cast("double"))

    # Same-team rolling mean.  Within a stint, c counts the non-null targets
    # seen so far; the range frame c-2..c holds exactly the last three
    # non-null targets up to each row (null rows add nothing to the mean).
    stint_w = Window.partitionBy(entity, "__stint").orderBy(*order)
    df = df.withColumn("__c", F.count(y).over(
        stint_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    state = F.avg(y).over(Window.partitionBy(entity, "__stint").orderBy("__c").rangeBetween(-2, 0))
    df = df.withColumn("__state", F.when(F.col("__c") > 0, state))
    df = df.withColumn("rolling_fp3_same_team", F.lag("__state", 1).over(w).cast("double"))
    return df.drop("__stint", "__c", "__state")


def team_stints(df: DataFrame, entity: str = "player_id", order: Sequence[str] = ("season", "week"),
                team: str = "team", target: str = "fantasy_points_ppr") -> DataFrame:
    """One row per (entity, stint_no): consecutive rows with the same team."""
    w = entity_window(entity, order)
    df = with_team_change(df, entity, order, team).withColumn(
        "stint_no", F.sum(F.col("team_change").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(team).alias("t")))
    last = F.max(F.struct(*[F.col(c) for c in order]))
    agg = df.groupBy(entity, "stint_no").agg(
        first.alias("f"), last.alias("l"), F.count(F.lit(1)).alias("rows"),
        F.sum(target).cast("double").alias("points"))
    return agg.select(
        entity, "stint_no", F.col("f.t").alias(team),
        F.col(f"f.{order[0]}").alias("first_season"), F.col(f"f.{order[1]}").alias("first_week"),
        F.col(f"l.{order[0]}").alias("last_season"), F.col(f"l.{order[1]}").alias("last_week"),
        "rows", "points")
