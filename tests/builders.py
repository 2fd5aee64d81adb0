"""Builders for small test inputs. All accounts, names and matches are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchlake.game import POSITIONS
from matchlake.sources import schemas

NOON = datetime(2026, 2, 2, 12, tzinfo=UTC)
NOON_MS = int(NOON.timestamp()) * 1000
DAY_MS = 86_400_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def date_at_offset(offset: int) -> date:
    return NOON.date() + timedelta(days=offset)


def make_arrow_table(
    columns: schemas.Columns, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, columns: schemas.Columns, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def make_participant_entry(participant_number: int, **overrides) -> dict:
    """Build a valid participant entry for a match document. Participants 1 to 5 win."""
    return {
        "participantId": participant_number,
        "puuid": f"player-{participant_number:02}",
        "summonerName": f"Name {participant_number}",
        "teamId": 100 if participant_number <= 5 else 200,
        "teamPosition": POSITIONS[(participant_number - 1) % 5],
        "championId": participant_number,
        "championName": f"Champion{participant_number}",
        "win": participant_number <= 5,
        "kills": 4,
        "deaths": 2,
        "assists": 7,
        "goldEarned": 9000,
        "totalMinionsKilled": 150,
        "neutralMinionsKilled": 12,
        "totalDamageDealtToChampions": 15000,
        "visionScore": 20,
        **overrides,
    }


def entries(count: int = 10, **first_entry_overrides) -> list[dict]:
    return [
        make_participant_entry(n, **(first_entry_overrides if n == 1 else {}))
        for n in range(1, count + 1)
    ]


def make_match_document(match_id: str | None = "M1", **overrides) -> str:
    """Build a valid 5v5 match JSON document, applying ``overrides`` to its ``info`` object."""
    info = {
        "gameId": 1,
        "gameCreation": NOON_MS,
        "gameDuration": 1800,
        "gameMode": "CLASSIC",
        "gameType": "QUEUED_GAME",
        "gameVersion": "8.1.1",
        "queueId": 420,
        "participants": entries(),
        **overrides,
    }
    return json.dumps({"metadata": {"matchId": match_id}, "info": info})


def make_raw_df(spark: SparkSession, *payloads: str) -> DataFrame:
    """Build a DataFrame of raw documents with source keys ascending in argument order."""
    rows = [(f"key-{index:04}", payload) for index, payload in enumerate(payloads)]
    return make_df(spark, {"source_key": "string", "payload": "string"}, rows)


def run_copy(object_name: str, match_key: str, payload: str, days: float = 0) -> dict:
    return {
        "object_name": object_name,
        "match_key": match_key,
        "run_id": f"run-{object_name}",
        "ingested_at": NOON + timedelta(days=days),
        "payload": payload,
    }


def make_match_row(match_id: str, **overrides) -> dict:
    """Build a row for the warehouse matches table."""
    return {
        "match_id": match_id,
        "game_id": 1,
        "game_created_at": NOON,
        "game_duration_seconds": 1800,
        "game_mode": "CLASSIC",
        "game_type": "QUEUED_GAME",
        "game_version": "8.1.1",
        "queue_id": 420,
        "game_date": date_at_offset(0),
        "loaded_at": NOON + timedelta(hours=7),
        **overrides,
    }


def make_participant_row(match_id: str, participant_number: int, **overrides) -> dict:
    """Build a row for the warehouse participants table. Participants 1 to 5 win."""
    return {
        **make_match_row(match_id),
        **dict(
            zip(
                schemas.PLAYER_COLUMNS,
                make_participant_entry(participant_number).values(),
                strict=True,
            )
        ),
        **overrides,
    }


def players(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.WAREHOUSE_PARTICIPANTS, rows)


def matches(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.WAREHOUSE_MATCHES, rows)
