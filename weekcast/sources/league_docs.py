"""League-platform JSON documents: declared schemas and parsing.

Snapshot rows carry (snapshot_id, league_id, season, week, endpoint,
fetched_at, body).  Bodies are parsed with ``from_json`` against a declared
schema (no inference pass over the data).  A body that is not valid JSON of
the endpoint's shape (an object for ``league``, an array for the others) is
routed to quarantine instead of producing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENDPOINTS = ("league", "users", "rosters", "matchups", "transactions")
ARRAY_ENDPOINTS = ("users", "rosters", "matchups", "transactions")

LEAGUE_SCHEMA = (
    "struct<league_id:string, name:string, season:string, total_rosters:int, status:string,"
    " scoring_settings:map<string,double>, roster_settings:map<string,double>>"
)
USER_SCHEMA = (
    "struct<user_id:string, display_name:string, is_owner:boolean,"
    " metadata:struct<team_name:string>, avatar:string>"
)
# ``settings`` is kept as JSON text: a string field receives the raw object.
ROSTER_SCHEMA = (
    "struct<roster_id:int, owner_id:string, players:array<string>, starters:array<string>,"
    " taxi:array<string>, reserve:array<string>, settings:string>"
)
MATCHUP_SCHEMA = (
    "struct<roster_id:int, matchup_id:int, points:double, starters:array<string>,"
    " players:array<string>>"
)
TRANSACTION_SCHEMA = (
    "struct<transaction_id:string, type:string, status:string, created:bigint,"
    " status_updated:bigint, leg:int>"
)

SNAPSHOT_COLUMNS = ["snapshot_id", "league_id", "season", "week", "endpoint", "fetched_at"]


def _shape_ok(endpoint: Column, body: Column) -> Column:
    """True when the body parses as JSON of the endpoint's top-level shape."""
    as_array = F.from_json(body, "array<string>")
    as_object = F.from_json(body, "map<string,string>")
    trimmed = F.ltrim(body)
    return (F.when(endpoint == "league", trimmed.startswith("{") & as_object.isNotNull())
            .otherwise(trimmed.startswith("[") & as_array.isNotNull()))


def with_shape_check(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("__ok", F.coalesce(_shape_ok(F.col("endpoint"), F.col("body")),
                                                   F.lit(False)))


def quarantined_documents(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows whose body is not valid JSON of the expected shape."""
    return (with_shape_check(snapshots).where(~F.col("__ok"))
            .withColumn("reject_reason", F.lit("malformed_body")).drop("__ok"))


def valid_documents(snapshots: DataFrame, endpoint: str) -> DataFrame:
    docs = snapshots.where(F.col("endpoint") == endpoint)
    return with_shape_check(docs).where(F.col("__ok")).drop("__ok")


def exploded_elements(snapshots: DataFrame, endpoint: str, element_schema: str) -> DataFrame:
    """One row per array element of the endpoint's documents: snapshot
    columns, ``raw`` (the element's JSON text) and ``e`` (parsed).

    The body is parsed once: a body that is not a JSON array parses to null
    and explodes to no rows (it is reported by :func:`quarantined_documents`).
    """
    docs = snapshots.where(F.col("endpoint") == endpoint)
    elems = docs.select(*SNAPSHOT_COLUMNS,
                        F.explode(F.from_json("body", "array<string>")).alias("raw"))
    return elems.withColumn("e", F.from_json("raw", element_schema))
