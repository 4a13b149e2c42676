"""weekcast: entity-by-period analytics on Spark.

The library conforms a weekly player stats feed, game schedules, opponent
ratings, betting lines and nested league snapshots into keyed tables; builds
time-ordered player features; cross-validates a regressor over contiguous time
blocks; turns pooled residuals into conformal intervals; scores weeks into a
keyed prediction cache; and validates and promotes models.  Every step is a
DataFrame plan that Spark partitions, shuffles and spills on its own.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
