"""Column functions: text cleaning, team codes, NaN handling, odds, cache keys."""

from weekcast.functions.keys import decode_player_key, player_key, week_key
from weekcast.functions.numeric import nan_to_null
from weekcast.functions.odds import implied_win_prob
from weekcast.functions.teams import (
    FEED_ALIASES,
    MASTER_ALIASES,
    normalize_team_feed,
    normalize_team_master,
    normalize_team_schedule,
)
from weekcast.functions.text import first_present, strip_spaces

__all__ = [
    "FEED_ALIASES", "MASTER_ALIASES", "decode_player_key", "first_present",
    "implied_win_prob", "nan_to_null", "normalize_team_feed", "normalize_team_master",
    "normalize_team_schedule", "player_key", "strip_spaces", "week_key",
]
