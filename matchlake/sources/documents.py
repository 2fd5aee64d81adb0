"""Parse JSON match documents into typed columns without failing on malformed values."""

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    trim,
    when,
)

from matchlake.functions.times import epoch_to_timestamp, utc_date
from matchlake.game import OBJECTIVES
from matchlake.sources import schemas

# The six inventory slots. The seventh, item6, is excluded because it holds a free trinket.
ITEM_SLOTS = tuple(f"item{slot}" for slot in range(6))

# Maps each player column to its field name in the match service payload.
PLAYER_FIELDS = {
    "participant_id": "participantId",
    "puuid": "puuid",
    "summoner_name": "summonerName",
    "team_id": "teamId",
    "team_position": "teamPosition",
    "champion_id": "championId",
    "champion_name": "championName",
    "won": "win",
    "kills": "kills",
    "deaths": "deaths",
    "assists": "assists",
    "gold_earned": "goldEarned",
    "lane_minions_killed": "totalMinionsKilled",
    "neutral_minions_killed": "neutralMinionsKilled",
    "damage_to_champions": "totalDamageDealtToChampions",
    "vision_score": "visionScore",
    **{slot: slot for slot in ITEM_SLOTS},
}
_PLAYER_TYPES = {**schemas.PLAYER_COLUMNS, **dict.fromkeys(ITEM_SLOTS, "int")}

# Required for validation, so these are parsed in addition to any requested player columns.
_CORE_PLAYER_COLUMNS = (
    "participant_id",
    "puuid",
    "champion_name",
    "kills",
    "deaths",
    "assists",
)

# Schemas for the rest of the document: a dict represents a struct and a list an array.
_HEADER_SCHEMA = {
    "gameId": "bigint",
    "gameCreation": "bigint",
    "gameDuration": "bigint",
    "gameMode": "string",
    "gameType": "string",
    "gameVersion": "string",
    "queueId": "int",
}
_TEAM_SCHEMA = {
    "teamId": "int",
    "win": "boolean",
    "bans": [{"championId": "int", "pickTurn": "int"}],
    "objectives": dict.fromkeys(OBJECTIVES, {"first": "boolean", "kills": "int"}),
}

# Randomly generated per process so that it cannot collide with a payload field name.
SENTINEL_FIELD = f"seal_{secrets.token_hex(12)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_documents(
    raw_df: DataFrame,
    player_columns: Collection[str] | None = schemas.PLAYER_COLUMNS,
    teams: bool = False,
) -> DataFrame:
    """Parse ``payload`` and add ``readable``, the nine match columns and a ``players`` array.

    A payload that is not exactly one JSON object is marked unreadable and yields nulls. Quoted
    numbers and booleans are cast, decimals are truncated toward zero, and values that cannot be
    cast become null. Parsing is the most expensive step of every job that reads documents, so
    the player schema is pruned to the validation columns plus ``player_columns``; pass ``None``
    to skip players entirely. The ``teams`` array is parsed only on request.
    """
    info = col("document.info")
    info_schema = dict(_HEADER_SCHEMA)
    array_columns = []
    if player_columns is not None:
        selected_columns = {*_CORE_PLAYER_COLUMNS, *player_columns}
        player_schema = {
            name: dtype
            for name, dtype in _PLAYER_TYPES.items()
            if name in selected_columns
        }
        info_schema["participants"] = [
            {PLAYER_FIELDS[name]: dtype for name, dtype in player_schema.items()}
        ]
        array_columns.append(
            info["participants"].cast(_to_spark_type([player_schema])).alias("players")
        )
    if teams:
        info_schema["teams"] = [_TEAM_SCHEMA]
        array_columns.append(info["teams"].alias("teams"))

    decoded = _decode(raw_df, {"metadata": {"matchId": "string"}, "info": info_schema})
    created_at = epoch_to_timestamp(info["gameCreation"])
    return decoded.select(
        *raw_df.columns,
        col("document").isNotNull().alias("readable"),
        trim("document.metadata.matchId").alias("match_id"),
        info["gameId"].alias("game_id"),
        created_at.alias("game_created_at"),
        info["gameDuration"].alias("game_duration_seconds"),
        info["gameMode"].alias("game_mode"),
        info["gameType"].alias("game_type"),
        info["gameVersion"].alias("game_version"),
        info["queueId"].alias("queue_id"),
        utc_date(created_at).alias("game_date"),
        *array_columns,
    )


def explode_player_entries(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``players`` into one row per entry, with a zero-based ``entry_index``.

    With ``keep_empty``, a document without players yields one row with a null index.
    """
    explode = posexplode_outer if keep_empty else posexplode
    passthrough_columns = [name for name in documents.columns if name != "players"]
    return (
        documents.select(
            *passthrough_columns, explode("players").alias("entry_index", "player")
        )
        .select(*passthrough_columns, "entry_index", "player.*")
        .withColumns({name: trim(name) for name in ("puuid", "champion_name")})
    )


def wrap_with_sentinel(payload: Column) -> Column:
    """Wrap the payload in the JSON string ``{SENTINEL_FIELD: [payload, {SENTINEL_FIELD: true}]}``.

    Spark's parsers stop after the first value and ignore trailing content. The array contains
    exactly these two elements only if the payload is a single complete JSON value.
    """
    return concat(
        lit(f'{{"{SENTINEL_FIELD}":['), payload, lit(f',{{"{SENTINEL_FIELD}":true}}]}}')
    )


def _decode(raw_df: DataFrame, schema: dict) -> DataFrame:
    """Add the typed ``document`` column, which is null if the payload cannot be parsed.

    Most documents match the schema and are parsed once. The rest are reparsed with every leaf
    field and array element as a string, so that an invalid value does not affect other fields.
    """
    element_schema = {**schema, SENTINEL_FIELD: "boolean"}
    strict_type = _to_spark_type({SENTINEL_FIELD: [element_schema], "misfit": "string"})
    lenient_type = _to_spark_type(
        {SENTINEL_FIELD: [_with_string_fields(element_schema)]}
    )
    strict = from_json(
        wrap_with_sentinel(col("payload")), strict_type, _STRICT_JSON_OPTIONS
    )
    lenient = transform(
        from_json("strict.misfit", lenient_type, _STRICT_JSON_OPTIONS)[SENTINEL_FIELD],
        lambda x: _cast_to_schema(x, element_schema),
    )
    parts = when(isnull("strict.misfit"), col("strict")[SENTINEL_FIELD]).otherwise(
        lenient
    )
    is_single_value = (size("parts") == 2) & get("parts", 1)[SENTINEL_FIELD]
    return (
        raw_df.withColumn("strict", evaluate_once(strict))
        .withColumn("parts", evaluate_once(parts))
        .withColumn("document", evaluate_once(when(is_single_value, get("parts", 0))))
    )


def _with_string_fields(schema: dict | list | str) -> dict | list | str:
    if isinstance(schema, dict):
        return {name: _with_string_fields(dtype) for name, dtype in schema.items()}
    return ["string"] if isinstance(schema, list) else "string"


def _cast_to_schema(value: Column, schema: dict | list | str) -> Column:
    """Cast a value parsed using ``_with_string_fields`` to ``schema``. Failed casts are null."""
    if isinstance(schema, dict):
        fields = [
            _cast_to_schema(value[name], dtype).alias(name)
            for name, dtype in schema.items()
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(schema, list):
        element_type = _to_spark_type(_with_string_fields(schema[0]))

        def parse_object(text: Column) -> Column:
            return when(
                text.startswith("{"),
                from_json(text, element_type, _STRICT_JSON_OPTIONS),
            )

        return transform(
            transform(value, parse_object), lambda x: _cast_to_schema(x, schema[0])
        )
    if schema in ("int", "bigint"):
        value = value.try_cast("decimal(38,18)")
    return value.try_cast(schema)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so the optimizer does not inline it at each use."""
    return F.explode(array(value))


def _to_spark_type(schema: dict | list | str) -> str:
    """Convert a nested schema definition to a Spark DDL type string."""
    if isinstance(schema, dict):
        fields = ",".join(
            f"`{name}`:{_to_spark_type(dtype)}" for name, dtype in schema.items()
        )
        return f"struct<{fields}>"
    return f"array<{_to_spark_type(schema[0])}>" if isinstance(schema, list) else schema
