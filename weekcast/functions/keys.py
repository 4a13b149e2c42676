"""Prediction-cache key formats: partition key ``season#Y#week#W`` and sort
key ``player#<id>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAYER_PREFIX = "player#"


def week_key(season: Column | str | int, week: Column | str | int) -> Column:
    s = F.lit(season) if isinstance(season, int) else (F.col(season) if isinstance(season, str) else season)
    w = F.lit(week) if isinstance(week, int) else (F.col(week) if isinstance(week, str) else week)
    return F.concat(F.lit("season#"), s.cast("string"), F.lit("#week#"), w.cast("string"))


def player_key(player_id: Column | str) -> Column:
    p = F.col(player_id) if isinstance(player_id, str) else player_id
    return F.concat(F.lit(PLAYER_PREFIX), p)


def decode_player_key(sk: Column | str) -> Column:
    """Player id of a sort key: every literal ``player#`` removed."""
    s = F.col(sk) if isinstance(sk, str) else sk
    return F.replace(s, F.lit(PLAYER_PREFIX), F.lit(""))


def parse_week_key(pk: Column | str) -> tuple[Column, Column]:
    """(season, week) ints of a ``season#Y#week#W`` key; null when malformed."""
    p = F.col(pk) if isinstance(pk, str) else pk
    pattern = r"^season#(-?\d+)#week#(-?\d+)$"
    season = F.regexp_extract(p, pattern, 1)
    week = F.regexp_extract(p, pattern, 2)
    return (F.when(season != "", season).try_cast("int"),
            F.when(week != "", week).try_cast("int"))
