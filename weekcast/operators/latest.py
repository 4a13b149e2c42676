"""Latest-version-per-key selection.

A grouped ``max`` over a struct that leads with the version columns keeps the
newest row of every key.  Unlike a ``row_number`` window it aggregates
partially before the shuffle, so a key repeated millions of times (resent
copies, a hot league) is reduced map-side instead of landing in one task.
Ties on the version are broken by comparing the remaining fields, which keeps
the choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[str],
                   descending: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row with the largest ``version`` tuple.

    Columns named in ``descending`` take part in the version with reversed
    order (the smallest wins), which must be numeric.  Equal versions are
    broken by the remaining orderable columns.  Null key values form one
    group each, as in SQL ``GROUP BY``.  Output keeps ``df``'s columns and
    order.
    """
    keys = list(keys)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rest = [c for c in df.columns if c not in keys and c not in version]
    ver = [(-F.col(c) if c in descending else F.col(c)).alias(f"__v{i}")
           for i, c in enumerate(version)]
    ordered = F.struct(*ver, *[F.col(c) for c in list(version) + rest if "map<" not in types[c]])
    # Maps have no order, so they travel beside the row that wins.
    maps = [c for c in rest if "map<" in types[c]]
    if maps:
        best = df.groupBy(*keys).agg(
            F.max_by(F.struct(*maps), ordered).alias("__maps"), F.max(ordered).alias("__best"))
    else:
        best = df.groupBy(*keys).agg(F.max(ordered).alias("__best"))
    return best.select(*keys, *[
        F.col(f"{'__maps' if c in maps else '__best'}.{c}").alias(c) for c in list(version) + rest]
    ).select(*df.columns)
