"""Champion reports on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import champions, dashboard, estimates, timelines
from matchlake.queries import common_sql as sql
from matchlake.queries.inputs import warehouse_matches, read_warehouse_players
from matchlake.sources.catalog import replace_table
from matchlake.sources.scratch import make_scratch_path
from matchlake.sources.tables import read_table

_POSITIONS = "('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')"
_TEAM_PICKS_CTE = """
picks AS (
    SELECT DISTINCT match_id, team_id, champion_id,
           count(*) FILTER (won) OVER (PARTITION BY match_id, team_id) > 0 AS team_won
    FROM warehouse_participants WHERE team_id IS NOT NULL)"""


def champion_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the champion dimension to the catalog, with one canonical name per champion ID."""
    dimension = champions.dimension(read_warehouse_players(spark, data_dir))
    return replace_table(
        dimension, "champion_dimension", make_scratch_path(spark, "tables")
    )


CHAMPION_DIMENSION_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE},
named AS (
    SELECT *, first_value(champion_name) OVER (
        PARTITION BY champion_id ORDER BY spelt_so DESC, champion_name) AS chosen
    FROM (SELECT *, count(*) OVER (PARTITION BY champion_id, champion_name) AS spelt_so
          FROM seats WHERE champion_id IS NOT NULL))
SELECT champion_id, chosen AS champion_name,
       list_sort(coalesce(list(DISTINCT champion_name) FILTER (champion_name <> chosen), []))
           AS other_names,
       count(*) AS player_games, count(*) FILTER (champion_name <> chosen) AS respelt_games,
       min(game_date) AS first_date, max(game_date) AS last_date
FROM named GROUP BY champion_id, chosen"""


def patch_win_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's win rate change between patches, with its z-score."""
    return champions.patch_shift(read_warehouse_players(spark, data_dir))


PATCH_WIN_RATE_SHIFT_SQL = rf"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE},
releases AS (
    SELECT champion_id, CAST(split_part(game_version, '.', 1) AS INTEGER) AS major,
           CAST(split_part(game_version, '.', 2) AS INTEGER) AS minor,
           count(*) AS games, count(*) FILTER (won) AS wins
    FROM seats WHERE champion_id IS NOT NULL AND won IS NOT NULL
      AND regexp_matches(game_version, '^\d{{1,4}}\.\d{{1,4}}\.') GROUP BY ALL),
paired AS (
    SELECT *, lag(games) OVER w AS games_before, lag(wins) OVER w AS wins_before,
           (wins + wins_before) / (games + games_before) AS p
    FROM releases WINDOW w AS (PARTITION BY champion_id ORDER BY major, minor))
SELECT champion_id, major, minor, games, wins, wins / games AS win_rate,
       wins_before / games_before AS previous_win_rate, win_rate - previous_win_rate AS shift,
       shift / nullif(sqrt(p * (1 - p) * (1 / games + 1 / games_before)), 0) AS z_score
FROM paired"""


def champion_rolling_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's rolling 7-day win rate and pick share, filling date gaps."""
    return champions.rolling_win_rate(read_warehouse_players(spark, data_dir))


CHAMPION_ROLLING_WIN_RATE_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE},
dated AS (SELECT * FROM seats WHERE champion_id IS NOT NULL AND game_date IS NOT NULL),
calendar AS (
    SELECT champion_id, CAST(unnest(generate_series(
        min(game_date), (SELECT max(game_date) FROM dated), INTERVAL 1 DAY)) AS DATE) AS day
    FROM dated GROUP BY champion_id),
weeks AS (
    SELECT c.champion_id, day, count(*) FILTER (game_date = day) AS games,
           count(game_date) AS games_7d, count(*) FILTER (won) AS wins_7d
    FROM calendar c
    LEFT JOIN dated d ON d.champion_id = c.champion_id AND game_date BETWEEN day - 6 AND day
    GROUP BY ALL)
SELECT champion_id, day AS game_date, games, games_7d, wins_7d,
       wins_7d / nullif(games_7d, 0) AS win_rate_7d,
       games_7d / nullif(sum(games_7d) OVER (PARTITION BY day), 0) AS pick_share_7d
FROM weeks"""


def position_tier_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank champions per version and position by the Wilson lower bound of their win rate."""
    return champions.position_tier_list(
        read_warehouse_players(spark, data_dir), warehouse_matches(spark, data_dir)
    )


POSITION_TIER_LIST_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE},
records AS (
    SELECT game_version, team_position, champion_id, count(*) AS games,
           count(*) FILTER (won) AS wins, CAST(1.96 AS DOUBLE) AS z
    FROM seats WHERE match_id IN (SELECT match_id FROM warehouse_matches WHERE queue_id = 420)
      AND champion_id IS NOT NULL AND won IS NOT NULL AND game_version IS NOT NULL
      AND team_position IN {_POSITIONS}
    GROUP BY game_version, team_position, champion_id)
SELECT * EXCLUDE (z),
       if(wins = 0, 0, (wins + z * z / 2 - z * sqrt(wins * (games - wins) / games + z * z / 4))
                       / (games + z * z)) AS score,
       games / sum(games) OVER lane AS pick_share,
       CAST(row_number() OVER (lane ORDER BY score DESC, champion_id) AS INTEGER) AS tier_rank
FROM records WINDOW lane AS (PARTITION BY game_version, team_position)"""


def lane_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head statistics for opposing champions in the same position."""
    return champions.lane_matchups(read_warehouse_players(spark, data_dir))


LANE_MATCHUPS_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE},
alone AS (
    SELECT * FROM seats WHERE team_position IN {_POSITIONS} AND team_id IN (100, 200)
    QUALIFY count(*) OVER (PARTITION BY match_id, team_position, team_id) = 1)
SELECT team_position, a.champion_id, b.champion_id AS opponent_id, count(*) AS duels,
       count(*) FILTER (a.won) AS wins, avg(CAST(a.won AS INTEGER)) AS win_rate,
       avg(CAST(a.gold_earned AS BIGINT) - b.gold_earned) AS average_gold_lead
FROM alone a JOIN alone b USING (match_id, team_position)
WHERE a.champion_id <> b.champion_id AND a.won <> b.won GROUP BY ALL"""


def champion_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion pair's win rate as teammates with their mean individual win rate."""
    return champions.synergy(read_warehouse_players(spark, data_dir))


CHAMPION_SYNERGY_SQL = f"""
WITH {_TEAM_PICKS_CTE},
rated AS (
    SELECT *, avg(CAST(team_won AS INTEGER)) OVER (PARTITION BY champion_id) AS rate FROM picks)
SELECT a.champion_id AS champion_a, b.champion_id AS champion_b, count(*) AS teams,
       count(*) FILTER (a.team_won) AS wins, wins / teams AS win_rate,
       max(a.rate + b.rate) / 2 AS expected_win_rate,
       win_rate / nullif(expected_win_rate, 0) AS synergy
FROM rated a JOIN rated b USING (match_id, team_id)
WHERE a.champion_id < b.champion_id GROUP BY champion_a, champion_b"""


def win_rate_by_game_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's win rate in short, medium and long matches."""
    return champions.win_rate_by_game_length(
        read_warehouse_players(spark, data_dir), warehouse_matches(spark, data_dir)
    )


WIN_RATE_BY_GAME_LENGTH_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE}, {sql.DISTINCT_MATCHES_CTE},
banded AS (
    SELECT champion_id, CAST(won AS INTEGER) AS win, g.game_duration_seconds AS seconds,
           CASE WHEN seconds < 1500 THEN 1 WHEN seconds < 2100 THEN 2 ELSE 3 END AS band
    FROM seats JOIN games g USING (match_id)
    WHERE game_mode = 'CLASSIC' AND seconds BETWEEN 300 AND 7200
      AND champion_id IS NOT NULL AND won IS NOT NULL)
SELECT champion_id, count(*) FILTER (band = 1) AS short_games,
       count(*) FILTER (band = 2) AS medium_games, count(*) FILTER (band = 3) AS long_games,
       avg(win) FILTER (band = 1) AS short_win_rate, avg(win) FILTER (band = 2) AS medium_win_rate,
       avg(win) FILTER (band = 3) AS long_win_rate
FROM banded GROUP BY champion_id"""


def win_rate_by_ladder_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's pick share and win rate by player ladder tier."""
    return champions.win_rate_by_ladder_tier(
        read_warehouse_players(spark, data_dir),
        read_table(spark, data_dir, "ladder_entries"),
    )


WIN_RATE_BY_LADDER_TIER_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE},
tiers AS (
    SELECT puuid, if(count(DISTINCT tier) = 1, min(tier), 'AMBIGUOUS') AS listed
    FROM ladder_entries WHERE queue_type = 'RANKED_SOLO_5x5' GROUP BY puuid)
SELECT *, wins / player_games AS win_rate,
       player_games / sum(player_games) OVER (PARTITION BY tier) AS pick_share
FROM (SELECT coalesce(listed, 'UNLISTED') AS tier, champion_id, count(*) AS player_games,
             count(DISTINCT puuid) AS players, count(*) FILTER (won) AS wins
      FROM seats LEFT JOIN tiers USING (puuid) WHERE champion_id IS NOT NULL GROUP BY ALL)"""


def champion_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's win rate by player experience on that champion."""
    return timelines.learning_curve(
        read_warehouse_players(spark, data_dir), warehouse_matches(spark, data_dir)
    )


CHAMPION_LEARNING_CURVE_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE}, {sql.DISTINCT_MATCHES_CTE},
played AS (
    SELECT champion_id, puuid, won, row_number() OVER (
        PARTITION BY puuid, champion_id
        ORDER BY game_created_at, match_id, participant_id NULLS LAST) AS game_no
    FROM seats JOIN games USING (match_id)
    WHERE won IS NOT NULL AND champion_id IS NOT NULL AND game_created_at IS NOT NULL)
SELECT champion_id, CAST(pow(2, floor(log2(game_no + 0.5))) AS BIGINT) AS experience,
       count(*) AS games, count(DISTINCT puuid) AS players, count(*) FILTER (won) AS wins,
       avg(CAST(won AS INTEGER)) AS win_rate
FROM played GROUP BY ALL"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of dashboard metrics by version, mode and queue to the catalog."""
    cube = dashboard.dashboard_cube(
        warehouse_matches(spark, data_dir), read_warehouse_players(spark, data_dir)
    )
    return replace_table(cube, "dashboard_cube", make_scratch_path(spark, "tables"))


DASHBOARD_CUBE_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE}, {sql.DISTINCT_MATCHES_CTE},
joined AS (
    SELECT g.*, puuid, team_id, won, row_number() OVER (PARTITION BY match_id) = 1 AS once
    FROM games g LEFT JOIN seats USING (match_id))
SELECT CAST(grouping(game_version, game_mode, queue_id) AS INTEGER) AS rolled_up,
       game_version, game_mode, queue_id, count(DISTINCT match_id) AS matches,
       count(puuid) AS player_games, count(DISTINCT puuid) AS players,
       count(DISTINCT match_id) FILTER (team_id = 100 AND won) AS team_100_wins,
       list_sort(list(game_duration_seconds) FILTER (once))[(matches + 1) // 2]
           AS median_duration_seconds
FROM joined GROUP BY CUBE (game_version, game_mode, queue_id) HAVING matches > 0"""


def approx_damage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of damage per minute for each version and champion."""
    return estimates.damage_quantiles(read_warehouse_players(spark, data_dir))


def approx_frequent_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent three-champion combinations within a team."""
    return estimates.frequent_trios(read_warehouse_players(spark, data_dir))


APPROX_FREQUENT_TRIOS_SQL = f"""
WITH {_TEAM_PICKS_CTE}
SELECT a.champion_id AS champion_a, b.champion_id AS champion_b, c.champion_id AS champion_c,
       count(*) AS estimated_teams, CAST(sum(count(*)) OVER () AS BIGINT) AS total_occurrences
FROM picks a JOIN picks b USING (match_id, team_id) JOIN picks c USING (match_id, team_id)
WHERE a.champion_id < b.champion_id AND b.champion_id < c.champion_id
GROUP BY champion_a, champion_b, champion_c QUALIFY estimated_teams * 5000 >= total_occurrences"""
