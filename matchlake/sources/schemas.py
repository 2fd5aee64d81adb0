"""Explicit schemas for every table that is read. Schema inference is never used."""

from collections.abc import Mapping

Columns = Mapping[str, str]

LADDER_ENTRIES = {
    "queue_type": "string",
    "tier": "string",
    "division": "string",
    "page_no": "int",
    "page_position": "int",
    "puuid": "string",
}
PLAYER_ACCOUNTS = {"puuid": "string", "game_name": "string", "tag_line": "string"}
PLAYER_REQUESTS = {
    "request_id": "bigint",
    "game_name": "string",
    "tag_line": "string",
    "match_count": "int",
    "requested_at": "timestamp",
}
MATCH_HISTORY = {
    "puuid": "string",
    "match_id": "string",
    "queue_id": "int",
    "game_creation_ms": "bigint",
}
MATCH_PAYLOADS = {"match_id": "string", "payload": "string"}

BRONZE_MATCHES = {
    "match_key": "string",
    "run_id": "string",
    "ingested_at": "timestamp",
    "payload": "string",
}
BRONZE_RUN_COPIES = {"object_name": "string", **BRONZE_MATCHES}
# Keep these alphabetical: manifest JSON keys are written in this order.
RUN_MANIFESTS = {
    "completed_at": "string",
    "run_id": "string",
    "skipped_existing": "bigint",
    "started_at": "string",
    "unique_match_count": "bigint",
    "unique_match_ids": "array<string>",
    "uploaded_new": "bigint",
}
RUN_LOG = {
    "run_id": "string",
    "match_id": "string",
    "reference_count": "bigint",
    "status": "string",
}
RUN_TOTALS = {
    "run_id": "string",
    "players": "bigint",
    "unique_match_count": "bigint",
    "uploaded_new": "bigint",
    "skipped_existing": "bigint",
    "missing": "bigint",
    "manifest_location": "string",
}
UNRESTORED_KEYS = {"run_id": "string", "match_key": "string", "problem": "string"}
SKIPPED_LADDER_ENTRIES = {"run_id": "string", **LADDER_ENTRIES}

SILVER_MATCHES = {
    "match_id": "string",
    "game_id": "bigint",
    "game_created_at": "timestamp",
    "game_duration_seconds": "bigint",
    "game_mode": "string",
    "game_type": "string",
    "game_version": "string",
    "queue_id": "int",
    "game_date": "date",
}
PLAYER_COLUMNS = {
    "participant_id": "int",
    "puuid": "string",
    "summoner_name": "string",
    "team_id": "int",
    "team_position": "string",
    "champion_id": "int",
    "champion_name": "string",
    "won": "boolean",
    "kills": "int",
    "deaths": "int",
    "assists": "int",
    "gold_earned": "int",
    "lane_minions_killed": "int",
    "neutral_minions_killed": "int",
    "damage_to_champions": "bigint",
    "vision_score": "int",
}
SILVER_PARTICIPANTS = {
    "match_id": "string",
    "game_date": "date",
    "game_version": "string",
    **PLAYER_COLUMNS,
    "kda": "double",
    "cs": "int",
    "damage_per_minute": "double",
}
SILVER_TEAMS = {
    "match_id": "string",
    "team_id": "int",
    "game_date": "date",
    "game_version": "string",
    "queue_id": "int",
    "won": "boolean",
    "banned_champion_ids": "array<int>",
    "baron_kills": "int",
    "dragon_kills": "int",
    "tower_kills": "int",
    "first_baron": "boolean",
    "first_dragon": "boolean",
    "first_tower": "boolean",
}
QUARANTINED_DOCUMENTS = {
    "source_key": "string",
    "reason": "string",
    "match_id": "string",
    "game_mode": "string",
    "game_duration_seconds": "bigint",
    "roster_size": "bigint",
    "payload": "string",
}

WAREHOUSE_MATCHES = {**SILVER_MATCHES, "loaded_at": "timestamp"}
WAREHOUSE_PARTICIPANTS = {
    "match_id": "string",
    **PLAYER_COLUMNS,
    "champion_id": "bigint",
    "game_duration_seconds": "bigint",
    "game_version": "string",
    "game_date": "date",
    "loaded_at": "timestamp",
}
SUMMER_PARTICIPANTS = {
    name: WAREHOUSE_PARTICIPANTS[name]
    for name in (
        *("match_id", "participant_id", "puuid", "team_id", "team_position", "won"),
        *(
            "kills",
            "deaths",
            "assists",
            "lane_minions_killed",
            "neutral_minions_killed",
        ),
        *("damage_to_champions", "vision_score", "game_duration_seconds", "game_date"),
    )
}

GOLD_CHAMPION_PERFORMANCE = {
    "game_date": "date",
    "game_version": "string",
    "champion_id": "bigint",
    "champion_name": "string",
    "player_games": "bigint",
    "matches_played": "bigint",
    "wins": "bigint",
    "losses": "bigint",
    "win_rate": "double",
    "average_kda": "double",
    "average_cs": "double",
    "average_damage_per_minute": "double",
}

INPUT_TABLES = {
    "ladder_entries": LADDER_ENTRIES,
    "player_accounts": PLAYER_ACCOUNTS,
    "player_requests": PLAYER_REQUESTS,
    "match_history": MATCH_HISTORY,
    "match_payloads": MATCH_PAYLOADS,
    "bronze_matches": BRONZE_MATCHES,
    "bronze_run_copies": BRONZE_RUN_COPIES,
    "run_manifests": RUN_MANIFESTS,
    "warehouse_matches": WAREHOUSE_MATCHES,
    "warehouse_participants": WAREHOUSE_PARTICIPANTS,
    "summer_participants": SUMMER_PARTICIPANTS,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
