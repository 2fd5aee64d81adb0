"""Gold table builds, data quality checks and basic reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlake.errors import NoValidMatchError
from matchlake.operators import gold, quality
from matchlake.operators.joins import skew_safe_join
from matchlake.plans import publish
from matchlake.plans.ingest import MatchService
from matchlake.plans.refresh import refresh
from matchlake.plans.runs import Run
from matchlake.queries import common_sql as sql
from matchlake.queries.inputs import (
    create_scratch_store,
    build_warehouse_gold,
    register_warehouse_player_view,
    read_warehouse_players,
)
from matchlake.queries.season import GOLD_BUILT_AT, RUN_TIMESTAMP
from matchlake.sources.partitioned import PartitionedTable
from matchlake.sources.schemas import GOLD_CHAMPION_PERFORMANCE, SILVER_PARTICIPANTS
from matchlake.sources.scratch import make_scratch_path
from matchlake.sources.tables import create_empty_df


def gold_champion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold catalog table of daily statistics per version and champion."""
    source_table = register_warehouse_player_view(spark, data_dir)
    return publish.build_gold(spark, make_scratch_path(spark, "gold"), source_table)


GOLD_CHAMPION_PERFORMANCE_SQL = f"WITH {sql.WAREHOUSE_GOLD_CTES} SELECT * FROM gold"


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after refreshing date partitions with rows loaded since its last build."""
    participants = read_warehouse_players(spark, data_dir)
    table = PartitionedTable(
        spark, make_scratch_path(spark, "gold"), GOLD_CHAMPION_PERFORMANCE
    )
    table.write(
        gold.aggregate_champion_performance(
            participants.filter(col("loaded_at") < GOLD_BUILT_AT)
        )
    )
    actions = publish.refresh_gold(participants, table, loaded_since=GOLD_BUILT_AT)
    return skew_safe_join(table.read(), actions, gold.GOLD_KEY, "left").fillna(
        {"refresh_action": "kept"}
    )


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.WAREHOUSE_GOLD_CTES},
loads AS (
    SELECT (game_date, game_version, champion_id, champion_name) AS gold_key,
           avg(CAST({sql.to_utc("loaded_at")} < DATE '2025-12-24' AS INTEGER)) AS share_before
    FROM warehouse_participants GROUP BY gold_key)
SELECT gold.*, CASE share_before WHEN 1 THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated' END
           AS refresh_action
FROM gold
JOIN loads ON gold_key IS NOT DISTINCT FROM (game_date, game_version, champion_id, champion_name)"""


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (ingestion, silver, load, gold, data tests) and return the gold table."""
    service = MatchService.read(spark, data_dir)
    store = create_scratch_store(spark, data_dir)
    output_path = make_scratch_path(spark, "refresh")
    try:
        return refresh(
            service, store, output_path, Run.start(RUN_TIMESTAMP), strict=False
        ).gold
    except NoValidMatchError:
        return gold.aggregate_champion_performance(
            create_empty_df(spark, SILVER_PARTICIPANTS)
        )


REFRESH_END_TO_END_SQL = f"""
WITH {sql.COHORT_CTES}, {sql.LANDED_CTE},
raw AS (SELECT match_key AS source_key, payload FROM bronze_matches
        UNION ALL SELECT match_id, payload FROM landed WHERE status = 'new'),
{sql.SILVER_CTES}, {sql.GOLD_CTE}
SELECT * FROM gold"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 17 data quality checks on silver and freshly built gold, and return a summary.

    Each failed check's rows are registered as the temporary view ``failed_<table>_<check>``.
    """
    participants = read_warehouse_players(spark, data_dir)
    report = publish.run_data_tests(
        participants, gold_champion_performance(spark, data_dir)
    )
    for table, check in report.failures():
        report.offenders[table, check].createOrReplaceTempView(
            f"failed_{table}_{check}"
        )
    return report.summary


QUALITY_REPORT_SQL = f"""
WITH {sql.WAREHOUSE_GOLD_CTES},
silver_tests AS (
    SELECT count(*) - count(match_id) AS not_null_match_id,
           count(*) - count(participant_id) AS not_null_participant_id,
           count(*) - count(puuid) AS not_null_puuid,
           count(*) - count(champion_id) AS not_null_champion_id,
           count(*) - count(champion_name) AS not_null_champion_name,
           count(*) - count(game_version) AS not_null_game_version,
           count(*) - count(won) AS not_null_won,
           (SELECT count(*) FROM (SELECT 1 FROM warehouse_participants
                GROUP BY match_id, participant_id HAVING count(*) > 1)) AS unique_key
    FROM warehouse_participants),
gold_tests AS (
    SELECT count(*) - count(game_date) AS not_null_game_date,
           count(*) - count(game_version) AS not_null_game_version,
           count(*) - count(champion_id) AS not_null_champion_id,
           count(*) - count(champion_name) AS not_null_champion_name,
           count(*) - count(player_games) AS not_null_player_games,
           count(*) - count(matches_played) AS not_null_matches_played,
           count(*) - count(win_rate) AS not_null_win_rate,
           (SELECT count(*) FROM (SELECT 1 FROM gold
                GROUP BY game_date, game_version, champion_id HAVING count(*) > 1)) AS unique_grain,
           count(*) FILTER (win_rate NOT BETWEEN 0 AND 1 OR least(player_games, matches_played) <= 0
                            OR least(wins, losses) < 0) AS valid_metrics
    FROM gold)
SELECT 'silver_participants' AS table_name, *, failures = 0 AS passed
FROM (UNPIVOT silver_tests ON COLUMNS(*) INTO NAME check_name VALUE failures)
UNION ALL SELECT 'gold_champion_performance', *, failures = 0
FROM (UNPIVOT gold_tests ON COLUMNS(*) INTO NAME check_name VALUE failures)"""


def check_participant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``(match_id, participant_id)`` keys in the warehouse."""
    return quality.repeated_participants(read_warehouse_players(spark, data_dir))


CHECK_PARTICIPANT_KEY_SQL = """
SELECT match_id, participant_id, count(*) AS duplicate_rows
FROM warehouse_participants GROUP BY ALL HAVING duplicate_rows > 1"""


def check_gold_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``(game_date, game_version, champion_id)`` keys in the gold table."""
    return quality.broken_gold_grain(build_warehouse_gold(spark, data_dir))


CHECK_GOLD_GRAIN_SQL = """
SELECT game_date, game_version, champion_id, count(DISTINCT champion_name) AS duplicate_rows
FROM warehouse_participants GROUP BY ALL HAVING duplicate_rows > 1"""


def champion_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and wins per champion name and rank by wins, using SQL on the player view."""
    return gold.champion_leaderboard(
        spark, register_warehouse_player_view(spark, data_dir)
    )


CHAMPION_LEADERBOARD_SQL = """
SELECT *, row_number() OVER (ORDER BY wins DESC, champion_name) AS leaderboard_rank
FROM (SELECT champion_name, count(*) AS player_rows, count(*) FILTER (won) AS wins
      FROM warehouse_participants GROUP BY ALL)"""


def win_rate_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's win rate per game version."""
    return gold.win_rate_by_patch(build_warehouse_gold(spark, data_dir))


WIN_RATE_BY_PATCH_SQL = f"""
SELECT game_version, champion_id, champion_name, count(*) AS player_games,
       count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       {sql.rounded_quotient("wins", "player_games", 4)} AS win_rate,
       count(DISTINCT game_date) AS days_played
FROM warehouse_participants GROUP BY game_version, champion_id, champion_name"""


def top_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten champions with the highest win rate in the loaded matches."""
    return gold.top_win_rate(build_warehouse_gold(spark, data_dir))


TOP_WIN_RATE_SQL = f"""
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY champion_id, champion_name) AS spelt_so
    FROM warehouse_participants WHERE champion_id IS NOT NULL),
champions AS (
    SELECT champion_id, first(champion_name ORDER BY spelt_so DESC, champion_name) AS champion_name,
           count(*) AS player_games, count(*) FILTER (won) AS wins,
           {sql.rounded_quotient("wins", "player_games", 4)} AS win_rate
    FROM named GROUP BY champion_id)
SELECT *, CAST(row_number() OVER (ORDER BY win_rate DESC, champion_id) AS INTEGER) AS win_rank
FROM champions QUALIFY win_rank <= 10"""
