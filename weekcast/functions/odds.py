"""Betting-line arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def implied_win_prob(moneyline: Column | str) -> Column:
    """Implied win probability of American odds m.

    null -> null; m > 0 -> 100 / (m + 100); otherwise -m / (-m + 100), so a
    zero line (a bad feed value) gives 0.0 and +-100 give 0.5.
    """
    m = (F.col(moneyline) if isinstance(moneyline, str) else moneyline).cast("double")
    return (F.when(m.isNull(), F.lit(None).cast("double"))
            .when(m > 0, F.lit(100.0) / (m + F.lit(100.0)))
            .otherwise(-m / (-m + F.lit(100.0))))
