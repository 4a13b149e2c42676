"""Team-code normalisation.

Two rules exist because two upstream systems disagree: the stats feed and the
schedule use a team's code as it was that season, the player master adds
Washington's alternate code and leaves blanks as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekcast.functions.text import strip_spaces

# Relocated franchises: old code in the stats feed -> current code.
FEED_ALIASES = {"SD": "LAC", "OAK": "LV", "STL": "LA"}

# Player-master codes -> current code (relocations plus Washington).
MASTER_ALIASES = {"OAK": "LV", "STL": "LA", "SD": "LAC", "WSH": "WAS"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_aliases(c: Column | str, aliases: dict[str, str]) -> Column:
    """Map codes found in ``aliases``; every other value (and null) passes."""
    c = _col(c)
    out = None
    for old, new in aliases.items():
        out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def normalize_team_feed(c: Column | str) -> Column:
    """Stats-feed rule: null or blank -> ""; trim; relocations; case kept."""
    return apply_aliases(F.coalesce(strip_spaces(_col(c)), F.lit("")), FEED_ALIASES)


def normalize_team_schedule(c: Column | str) -> Column:
    """Schedule rule: as the stats-feed rule, but a null code stays null."""
    return apply_aliases(strip_spaces(_col(c)), FEED_ALIASES)


def normalize_team_master(c: Column | str) -> Column:
    """Player-master rule: null or "" -> null; no trimming; master aliases."""
    c = _col(c)
    return apply_aliases(F.when(c != "", c), MASTER_ALIASES)
