"""Queries that run the streaming jobs by replaying an input table in batches.

Each job starts once per batch and resumes from its checkpoint, as a scheduled run would.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlake.functions.text import payload_digest
from matchlake.queries import common_sql as sql
from matchlake.queries.inputs import (
    create_scratch_silver,
    create_scratch_store,
    warehouse_matches,
    read_warehouse_players,
)
from matchlake.sources.scratch import make_scratch_path
from matchlake.sources.tables import read_table
from matchlake.streaming import documents, whole_matches
from matchlake.streaming.live_gold import StreamingGoldTable
from matchlake.streaming.match_volume import MatchVolume
from matchlake.streaming.player_cards import PlayerCards
from matchlake.streaming.quality_gate import QualityGate
from matchlake.streaming.replay import Replay


def incremental_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream run-scoped copies into the raw store, keeping the first write for each match."""
    work_dir = make_scratch_path(spark, "stream")
    store = create_scratch_store(spark, data_dir)
    existing = store.matches.read().select("match_key", lit("existing").alias("origin"))
    replay = Replay(
        read_table(spark, data_dir, "bronze_run_copies"), "ingested_at", work_dir
    )
    while replay.deliver():
        documents.land_arrivals(replay.stream, store, f"{work_dir}/checkpoint")
    stored_matches = store.matches.read().select(
        "match_key", "run_id", "ingested_at", payload_digest().alias("payload_sha256")
    )
    return existing.join(stored_matches, "match_key", "right").fillna(
        {"origin": "landed"}
    )


INCREMENTAL_LANDING_SQL = f"""
SELECT match_key, origin, run_id, {sql.to_utc("ingested_at")} AS ingested_at,
       sha256(payload) AS payload_sha256
FROM (SELECT *, 'existing' AS origin FROM bronze_matches
      UNION ALL BY NAME SELECT *, 'landed' AS origin FROM bronze_run_copies) offered
QUALIFY row_number() OVER (
    PARTITION BY match_key ORDER BY origin, offered.ingested_at, object_name) = 1"""


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver incrementally from run-scoped copies and return matches with player totals."""
    work_dir = make_scratch_path(spark, "stream")
    tables = create_scratch_silver(spark)
    replay = Replay(
        read_table(spark, data_dir, "bronze_run_copies"), "ingested_at", work_dir
    )
    while replay.deliver():
        documents.update_silver(replay.stream, tables, f"{work_dir}/checkpoint")
    return tables.matches_with_totals()


STREAM_BRONZE_TO_SILVER_SQL = f"""
WITH {sql.RUN_COPY_SILVER_CTES}
SELECT m.*, count(p.match_id) AS players, CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists
FROM match_rows m LEFT JOIN player_rows p ON p.match_id = m.match_id GROUP BY ALL"""


def stream_gold_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gold table incrementally from a deduplicated stream of player rows."""
    work_dir = make_scratch_path(spark, "stream")
    gold = StreamingGoldTable(spark, f"{work_dir}/gold")
    replay = Replay(read_warehouse_players(spark, data_dir), "loaded_at", work_dir)
    while replay.deliver():
        gold.update(replay.stream, f"{work_dir}/checkpoint")
    return gold.read()


STREAM_GOLD_PERFORMANCE_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE}, player_rows AS (SELECT *, {sql.METRIC_COLUMNS} FROM seats), {sql.GOLD_CTE}
SELECT * FROM gold"""


def stream_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per queue over three-hour sliding windows for the live dashboard."""
    work_dir = make_scratch_path(spark, "stream")
    volume = MatchVolume(spark, f"{work_dir}/windows")
    replay = Replay(warehouse_matches(spark, data_dir), "loaded_at", work_dir)
    while replay.deliver():
        volume.update(replay.stream, f"{work_dir}/checkpoint")
    return volume.read()


STREAM_MATCH_VOLUME_SQL = f"""
WITH {sql.DISTINCT_MATCHES_CTE}
SELECT date_trunc('hour', {sql.to_utc("game_created_at")}) - to_hours(back) AS window_start,
       window_start + INTERVAL 3 HOUR AS window_end, queue_id, count(*) AS matches,
       CAST(sum(game_duration_seconds) AS BIGINT) AS total_duration_seconds,
       count(*) FILTER (loaded_at > game_created_at + INTERVAL 48 HOUR) AS late_matches
FROM (SELECT *, unnest(range(3)) AS back FROM games WHERE game_created_at IS NOT NULL)
GROUP BY window_start, queue_id"""


def stream_roster_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each 5v5 match once its match row and full roster have arrived on the two streams."""
    work_dir = make_scratch_path(spark, "stream")
    table = whole_matches.get_complete_matches_table(spark, f"{work_dir}/whole")
    match_replay = Replay(
        warehouse_matches(spark, data_dir), "loaded_at", f"{work_dir}/matches"
    )
    player_replay = Replay(
        read_warehouse_players(spark, data_dir), "loaded_at", f"{work_dir}/players"
    )
    while any([match_replay.deliver(), player_replay.deliver()]):
        whole_matches.release_whole_matches(
            match_replay.stream, player_replay.stream, table, f"{work_dir}/checkpoint"
        )
    return table.read()


STREAM_ROSTER_COMPLETION_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE}, {sql.DISTINCT_MATCHES_CTE},
loads AS (SELECT match_id, list(loaded_at ORDER BY loaded_at) AS times FROM seats GROUP BY match_id)
SELECT match_id, queue_id, game_date, {sql.to_utc("least(loaded_at, times[1])")} AS first_seen_at,
       {sql.to_utc("greatest(loaded_at, times[10])")} AS whole_at
FROM games JOIN loads USING (match_id) WHERE game_mode = 'CLASSIC' AND len(times) >= 10"""


def stream_player_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's current state: totals, latest game and recent results."""
    work_dir = make_scratch_path(spark, "stream")
    player_state = PlayerCards(spark, f"{work_dir}/cards")
    replay = Replay(read_warehouse_players(spark, data_dir), "loaded_at", work_dir)
    while replay.deliver():
        player_state.update(replay.stream, f"{work_dir}/checkpoint")
    return player_state.read()


STREAM_PLAYER_STATE_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE},
played AS (
    SELECT *, row_number() OVER (PARTITION BY puuid
        ORDER BY game_date DESC, match_id DESC, participant_id DESC NULLS LAST) AS recency
    FROM seats WHERE game_date IS NOT NULL)
SELECT puuid, count(*) AS games, count(*) FILTER (won) AS wins, max(game_date) AS last_game_date,
       max(match_id) FILTER (recency = 1) AS last_match_id,
       max(champion_id) FILTER (recency = 1) AS last_champion_id,
       max(summoner_name) FILTER (recency = 1) AS last_summoner_name,
       string_agg(CASE won WHEN true THEN 'W' WHEN false THEN 'L' ELSE '?' END, '' ORDER BY recency)
           FILTER (recency <= 20) AS recent_results
FROM played GROUP BY puuid"""


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined player rows by load date and validation result."""
    work_dir = make_scratch_path(spark, "stream")
    quality_gate = QualityGate(spark, work_dir)
    replay = Replay(read_warehouse_players(spark, data_dir), "loaded_at", work_dir)
    while replay.deliver():
        quality_gate.admit(replay.stream, f"{work_dir}/checkpoint")
    return quality_gate.summary()


STREAM_QUALITY_GATE_SQL = f"""
SELECT load_date, verdict, count(*) AS row_count, count(DISTINCT match_id) AS matches
FROM (SELECT match_id, CAST({sql.to_utc("loaded_at")} AS DATE) AS load_date,
             CASE WHEN row_number() OVER (PARTITION BY match_id, participant_id) > 1
                      THEN 'duplicate'
                  WHEN match_id IS NULL THEN 'null_match_id'
                  WHEN participant_id IS NULL THEN 'null_participant_id'
                  WHEN puuid IS NULL THEN 'null_puuid'
                  WHEN champion_id IS NULL THEN 'null_champion_id'
                  WHEN champion_name IS NULL THEN 'null_champion_name'
                  WHEN game_version IS NULL THEN 'null_game_version'
                  WHEN won IS NULL THEN 'null_won' ELSE 'accepted' END AS verdict
      FROM warehouse_participants)
GROUP BY load_date, verdict"""
