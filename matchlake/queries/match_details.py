"""Reports on bans, objectives and items, computed from the raw match documents."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import match_details
from matchlake.queries import common_sql as sql
from matchlake.queries.inputs import read_raw_documents

_ITEM_CTES = f"""{sql.STORED_SILVER_CTES},
players AS (
    SELECT row_number() OVER (ORDER BY match_id, participant_id) AS player, champion_id, won, entry,
           count(*) OVER champion AS all_games, count(*) FILTER (won) OVER champion AS all_wins
    FROM accepted_entries WHERE champion_id IS NOT NULL
    WINDOW champion AS (PARTITION BY champion_id)),
held AS MATERIALIZED (
    SELECT DISTINCT player, champion_id, won, all_games, all_wins,
           {sql.truncate_to_integer("entry ->> ('item' || slot)")} AS item_id
    FROM (SELECT *, unnest(range(6)) AS slot FROM players) WHERE item_id > 0)"""


def pick_ban_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pick and ban rates in ranked matches by champion and game version."""
    return match_details.pick_ban_rates(read_raw_documents(spark, data_dir))


PICK_BAN_RATES_SQL = f"""
WITH {sql.STORED_SILVER_CTES}, {sql.TEAM_CTES},
ranked AS (
    SELECT match_id, game_version, count(*) OVER (PARTITION BY game_version) AS version_matches
    FROM match_rows WHERE queue_id = 420),
choices AS (
    SELECT match_id, champion_id, true AS picked FROM player_rows WHERE champion_id IS NOT NULL
    UNION ALL SELECT match_id, unnest(banned_champion_ids), false FROM team_rows)
SELECT game_version, champion_id, version_matches,
       count(DISTINCT match_id) FILTER (picked) AS picked_matches,
       count(DISTINCT match_id) FILTER (NOT picked) AS banned_matches,
       picked_matches / version_matches AS pick_rate, banned_matches / version_matches AS ban_rate,
       count(DISTINCT match_id) / version_matches AS presence
FROM ranked JOIN choices USING (match_id) GROUP BY game_version, champion_id, version_matches"""


def objective_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates per objective by whether the team took it first and by its kill lead."""
    return match_details.objective_win_rates(read_raw_documents(spark, data_dir))


OBJECTIVE_WIN_RATES_SQL = f"""
WITH {sql.STORED_SILVER_CTES}, {sql.TEAM_CTES},
takes AS (
    SELECT match_id, queue_id, won, unnest(['baron', 'dragon', 'tower']) AS objective,
           unnest([first_baron, first_dragon, first_tower]) AS took_first,
           CAST(unnest([baron_kills, dragon_kills, tower_kills]) AS BIGINT) AS kills
    FROM (SELECT * FROM team_rows QUALIFY count(*) OVER (PARTITION BY match_id) = 2))
SELECT a.queue_id, objective, a.took_first,
       CAST(greatest(-3, least(3, a.kills - b.kills)) AS INTEGER) AS kill_lead,
       count(*) AS teams, count(*) FILTER (a.won) AS wins, avg(CAST(a.won AS INTEGER)) AS win_rate
FROM takes a JOIN takes b USING (match_id, objective)
WHERE a.won <> b.won AND a.took_first IS NOT NULL AND a.kills - b.kills IS NOT NULL GROUP BY ALL"""


def item_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-game hold rate and the win rate for each champion and item."""
    return match_details.item_win_rates(read_raw_documents(spark, data_dir))


ITEM_WIN_RATES_SQL = f"""
WITH {_ITEM_CTES}
SELECT champion_id, item_id, count(*) AS games, count(*) FILTER (won) AS wins,
       games / all_games AS hold_rate, wins / games AS win_rate,
       (all_wins - wins) / nullif(all_games - games, 0) AS win_rate_without
FROM held GROUP BY champion_id, item_id, all_games, all_wins"""


def frequent_item_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in each champion's end-of-game builds."""
    return match_details.frequent_item_builds(read_raw_documents(spark, data_dir))


FREQUENT_ITEM_BUILDS_SQL = f"""
WITH RECURSIVE {_ITEM_CTES},
builds AS (
    SELECT *, CAST(item_id AS VARCHAR) AS build, 1 AS item_count FROM held
    UNION ALL
    SELECT h.*, build || ',' || h.item_id, item_count + 1
    FROM builds b JOIN held h ON h.player = b.player AND h.item_id > b.item_id)
SELECT champion_id, build, item_count, count(*) AS games, count(*) FILTER (won) AS wins,
       games / all_games AS support
FROM builds WHERE item_count > 1 GROUP BY champion_id, build, item_count, all_games
HAVING games >= 5 AND games * 10 >= all_games"""
