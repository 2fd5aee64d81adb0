"""Player reports on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import estimates, players, premades, timelines
from matchlake.queries import common_sql as sql
from matchlake.queries.inputs import warehouse_matches, read_warehouse_players
from matchlake.sources.catalog import replace_table
from matchlake.sources.scratch import make_scratch_path
from matchlake.sources.tables import read_table

_TIMED_CTES = f"""{sql.DISTINCT_PARTICIPANTS_CTE}, {sql.DISTINCT_MATCHES_CTE},
timed AS (
    SELECT s.*, {sql.to_utc("game_created_at")} AS started, g.game_duration_seconds AS seconds
    FROM seats s JOIN games g USING (match_id) WHERE game_created_at IS NOT NULL)"""
_PLAY_ORDER = "ORDER BY started, match_id, participant_id NULLS LAST"


def team_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's share of their team's kills, damage and gold."""
    return players.team_contribution(read_warehouse_players(spark, data_dir))


TEAM_CONTRIBUTION_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE}
SELECT match_id, participant_id, puuid, team_id,
       (CAST(kills AS BIGINT) + assists) / nullif(greatest(sum(kills) OVER team, 0), 0)
           AS kill_participation,
       damage_to_champions / nullif(greatest(sum(damage_to_champions) OVER team, 0), 0)
           AS damage_share,
       gold_earned / nullif(greatest(sum(gold_earned) OVER team, 0), 0) AS gold_share,
       CAST(row_number() OVER (
           team ORDER BY damage_to_champions DESC NULLS LAST, participant_id NULLS LAST) AS INTEGER)
           AS damage_rank
FROM seats WHERE team_id IS NOT NULL WINDOW team AS (PARTITION BY match_id, team_id)"""


def performance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's performance percentiles within their champion and position."""
    return players.performance_percentiles(read_warehouse_players(spark, data_dir))


PERFORMANCE_PERCENTILES_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE},
rates AS (
    SELECT *, damage_to_champions / game_duration_seconds AS damage,
           ({sql.CREEP_SCORE}) / game_duration_seconds AS cs,
           vision_score / game_duration_seconds AS vision
    FROM seats WHERE champion_id IS NOT NULL AND game_duration_seconds BETWEEN 300 AND 7200)
SELECT match_id, participant_id, champion_id, team_position,
       if(damage IS NULL, NULL, count(damage) OVER (peers ORDER BY damage)
                                / count(damage) OVER peers) AS damage_percentile,
       if(cs IS NULL, NULL, count(cs) OVER (peers ORDER BY cs) / count(cs) OVER peers)
           AS cs_percentile,
       if(vision IS NULL, NULL, count(vision) OVER (peers ORDER BY vision)
                                / count(vision) OVER peers) AS vision_percentile
FROM rates WINDOW peers AS (PARTITION BY champion_id, team_position)"""


def player_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one season summary row per player, including their account name."""
    accounts = read_table(spark, data_dir, "player_accounts")
    return players.careers(read_warehouse_players(spark, data_dir), accounts)


PLAYER_CAREER_SQL = f"""
WITH {sql.DISTINCT_PARTICIPANTS_CTE},
favourites AS (
    SELECT puuid, list(champion_id ORDER BY picks DESC, champion_id)[:3] AS top
    FROM (SELECT puuid, champion_id, count(*) AS picks FROM seats
          WHERE champion_id IS NOT NULL GROUP BY ALL)
    GROUP BY puuid)
SELECT puuid, game_name, tag_line, count(*) AS player_games, count(DISTINCT match_id) AS matches,
       count(*) FILTER (won) AS wins, wins / player_games AS win_rate,
       (sum(kills) + sum(assists)) / if(sum(deaths) = 0, 1, sum(deaths)) AS kda,
       count(DISTINCT champion_id) AS champions, coalesce(top, []) AS top_champion_ids,
       min(game_date) AS first_date, max(game_date) AS last_date
FROM seats LEFT JOIN player_accounts USING (puuid) LEFT JOIN favourites USING (puuid)
GROUP BY puuid, game_name, tag_line, top"""


def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics for each game over the player's previous 20 games."""
    return timelines.recent_form(
        read_warehouse_players(spark, data_dir), warehouse_matches(spark, data_dir)
    )


PLAYER_RECENT_FORM_SQL = f"""
WITH {_TIMED_CTES}
SELECT match_id, participant_id, puuid, started AS game_created_at,
       CAST(count(*) OVER form AS INTEGER) AS prior_games,
       CAST(count(*) FILTER (won) OVER form AS INTEGER) AS prior_wins,
       (sum(kills) OVER form + sum(assists) OVER form)
           / if(sum(deaths) OVER form = 0, 1, sum(deaths) OVER form) AS prior_kda,
       date_diff('second', max(started) OVER form, started) AS seconds_since_previous
FROM timed WHERE won IS NOT NULL
WINDOW form AS (PARTITION BY puuid {_PLAY_ORDER} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)"""


def player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest win streak, longest loss streak and current streak."""
    return timelines.streaks(
        read_warehouse_players(spark, data_dir), warehouse_matches(spark, data_dir)
    )


PLAYER_STREAKS_SQL = f"""
WITH {_TIMED_CTES},
runs AS (
    SELECT puuid, won, count(*) AS length, max(game_no) AS ends
    FROM (SELECT *, row_number() OVER (PARTITION BY puuid {_PLAY_ORDER}) AS game_no,
                 row_number() OVER (PARTITION BY puuid, won {_PLAY_ORDER}) AS result_no
          FROM timed WHERE won IS NOT NULL)
    GROUP BY puuid, won, game_no - result_no)
SELECT puuid, CAST(sum(length) AS BIGINT) AS games, count(*) AS streaks,
       max(if(won, length, 0)) AS longest_win_streak,
       max(if(won, 0, length)) AS longest_loss_streak,
       arg_max(if(won, length, -length), ends) AS current_streak
FROM runs GROUP BY puuid"""


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's games, starting a new session after a gap of over 30 minutes."""
    return timelines.sessions(
        read_warehouse_players(spark, data_dir), warehouse_matches(spark, data_dir)
    )


PLAYER_SESSIONS_SQL = f"""
WITH {_TIMED_CTES},
played AS (
    SELECT puuid, match_id, started,
           started + to_seconds(least(greatest(seconds, 0), 7200)) AS ended, bool_or(won) AS won
    FROM timed GROUP BY ALL),
marked AS (
    SELECT *, coalesce(started > INTERVAL 1800 SECOND + max(ended) OVER (
        PARTITION BY puuid ORDER BY started, match_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM played)
SELECT puuid, session_no, min(started) AS started_at, max(ended) AS ended_at, count(*) AS games,
       count(*) FILTER (won) AS wins
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY puuid ORDER BY started, match_id)
          AS session_no FROM marked)
GROUP BY puuid, session_no"""


def player_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of player names and save it as a catalog table."""
    history = timelines.name_history(
        read_warehouse_players(spark, data_dir), warehouse_matches(spark, data_dir)
    )
    return replace_table(
        history, "player_name_history", make_scratch_path(spark, "tables")
    )


PLAYER_NAME_HISTORY_SQL = f"""
WITH {_TIMED_CTES},
periods AS (
    SELECT puuid, summoner_name, min(started) AS valid_from, count(*) AS sightings,
           min(sighting_no) AS begins
    FROM (SELECT *, row_number() OVER (PARTITION BY puuid {_PLAY_ORDER}) AS sighting_no,
                 row_number() OVER (PARTITION BY puuid, summoner_name {_PLAY_ORDER}) AS name_no
          FROM timed WHERE summoner_name <> '')
    GROUP BY puuid, summoner_name, sighting_no - name_no)
SELECT puuid, row_number() OVER history AS period_no, summoner_name, valid_from,
       lead(valid_from) OVER history AS valid_to, sightings
FROM periods WINDOW history AS (PARTITION BY puuid ORDER BY begins)"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for player cohorts defined by their first active week."""
    return players.weekly_retention(read_warehouse_players(spark, data_dir))


WEEKLY_RETENTION_SQL = """
WITH active AS (
    SELECT *, min(week) OVER (PARTITION BY puuid) AS cohort_week
    FROM (SELECT DISTINCT puuid, CAST(date_trunc('week', game_date) AS DATE) AS week
          FROM warehouse_participants WHERE game_date IS NOT NULL)),
grid AS (
    SELECT cohort_week, count(DISTINCT puuid) AS cohort_size,
           CAST(unnest(range(((SELECT max(week) FROM active) - cohort_week) // 7 + 1)) AS INTEGER)
               AS weeks_since
    FROM active GROUP BY cohort_week)
SELECT g.cohort_week, weeks_since, cohort_size, count(puuid) AS active_players,
       active_players / cohort_size AS retention
FROM grid g
LEFT JOIN active a ON a.cohort_week = g.cohort_week AND week = g.cohort_week + 7 * weeks_since
GROUP BY g.cohort_week, weeks_since, cohort_size"""


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active players from a catalog table of daily sketches."""
    sketches = estimates.daily_player_sketches(read_warehouse_players(spark, data_dir))
    stored_sketches = replace_table(
        sketches, "daily_player_sketches", make_scratch_path(spark, "tables")
    )
    return estimates.active_players(stored_sketches)


def premade_duos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of players who queue together rather than being matched by chance."""
    return premades.duos(read_warehouse_players(spark, data_dir))


PREMADE_DUOS_SQL = """
WITH rows_of AS (
    SELECT *, count(DISTINCT match_id) OVER (PARTITION BY puuid) AS played
    FROM warehouse_participants)
SELECT a.puuid AS puuid_a, b.puuid AS puuid_b, count(DISTINCT match_id) AS matches_together,
       a.played AS matches_a, b.played AS matches_b,
       count(DISTINCT match_id) FILTER (a.won AND b.won) AS wins_together
FROM rows_of a JOIN rows_of b USING (match_id, team_id) WHERE a.puuid < b.puuid
GROUP BY ALL HAVING matches_together >= 5 AND matches_together * 5 >= least(matches_a, matches_b)"""


def premade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find premade groups as the connected components of the duo graph."""
    return premades.groups(premades.duos(read_warehouse_players(spark, data_dir)))


PREMADE_GROUPS_SQL = f"""
WITH RECURSIVE duos AS ({PREMADE_DUOS_SQL}),
links AS MATERIALIZED (
    SELECT unnest([puuid_a, puuid_b]) AS puuid, unnest([puuid_b, puuid_a]) AS friend FROM duos),
circle AS (
    SELECT * FROM links
    UNION SELECT c.puuid, l.friend FROM circle c JOIN links l ON l.puuid = c.friend)
SELECT puuid, min(friend) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.puuid = circle.puuid) AS partners
FROM circle GROUP BY puuid"""
