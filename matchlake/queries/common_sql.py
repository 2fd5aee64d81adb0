"""Common table expressions and SQL helpers shared by the DuckDB queries."""


def rounded_quotient(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for the exact quotient of two integers, rounded half away from zero."""
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"CAST(nullif({denominator}, 0) AS HUGEINT)"
    scaled_quotient = (
        f"(2 * abs({dividend}) * {10**digits} + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"CAST(sign({dividend}) * sign({divisor}) * ({scaled_quotient}) AS DOUBLE) / {10**digits}"


def truncate_to_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Return SQL that truncates a JSON value's text toward zero to an integer (null if invalid)."""
    return f"try_cast(trunc(try_cast({expr} AS DECIMAL(38, 18))) AS {data_type})"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


DISTINCT_PARTICIPANTS_CTE = "seats AS (SELECT DISTINCT * FROM warehouse_participants)"
DISTINCT_MATCHES_CTE = "games AS (SELECT DISTINCT * FROM warehouse_matches)"
ENTRIES_CTE = "entries AS (SELECT DISTINCT * FROM ladder_entries)"

RANKED_CTE = "ranked AS (SELECT DISTINCT * FROM match_history WHERE queue_id = 420)"
RECENT_CTES = f"""{ENTRIES_CTE}, {RANKED_CTE},
recent AS (
    SELECT puuid, match_id, row_number() OVER (
        PARTITION BY puuid ORDER BY game_creation_ms DESC NULLS LAST, match_id DESC) AS recency
    FROM ranked QUALIFY recency <= 20)"""
COHORT_CTES = f"""{RECENT_CTES},
cohort AS (
    SELECT * FROM entries
    WHERE queue_type = 'RANKED_SOLO_5x5' AND tier = 'GOLD' AND division = 'I' AND page_no = 1
    ORDER BY page_position LIMIT 10),
wanted AS (
    SELECT match_id, row_number() OVER (ORDER BY min([page_position, recency])) AS seen_order,
           count(*) AS reference_count
    FROM cohort JOIN recent USING (puuid) WHERE puuid <> '' GROUP BY match_id)"""

# Requires the ``wanted`` CTE.
LANDED_CTE = """
landed AS (
    SELECT wanted.*, coalesce(b.payload, p.payload) AS payload,
           CASE WHEN b.match_key IS NOT NULL THEN 'skipped'
                WHEN p.payload IS NOT NULL THEN 'new' ELSE 'missing' END AS status
    FROM wanted LEFT JOIN bronze_matches b ON b.match_key = wanted.match_id
    LEFT JOIN match_payloads p ON p.match_id = wanted.match_id)"""

STORED_CTE = "raw AS (SELECT match_key AS source_key, payload FROM bronze_matches)"
RUN_COPIES_CTE = (
    "raw AS (SELECT object_name AS source_key, payload FROM bronze_run_copies)"
)

# Requires the ``raw`` CTE.
DOCUMENT_CTES = f"""
bodies AS (
    SELECT source_key, CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN CAST(payload AS JSON) END END AS body
    FROM raw),
docs AS MATERIALIZED (
    SELECT source_key, body IS NOT NULL AS readable,
           trim(body ->> '$.metadata.matchId', ' ') AS match_id,
           {truncate_to_integer("body ->> '$.info.gameId'", "BIGINT")} AS game_id,
           {truncate_to_integer("body ->> '$.info.gameCreation'", "BIGINT")} AS created_ms,
           CASE WHEN created_ms BETWEEN 0 AND 253402300799999
                THEN make_timestamp(created_ms // 1000 * 1000000) END AS game_created_at,
           {truncate_to_integer("body ->> '$.info.gameDuration'", "BIGINT")} AS game_duration_seconds,
           body ->> '$.info.gameMode' AS game_mode, body ->> '$.info.gameType' AS game_type,
           body ->> '$.info.gameVersion' AS game_version,
           {truncate_to_integer("body ->> '$.info.queueId'")} AS queue_id,
           CAST(game_created_at AS DATE) AS game_date,
           CASE WHEN json_type(body, '$.info.participants') = 'ARRAY'
                THEN json_extract(body, '$.info.participants[*]') END AS player_list,
           json_extract(body, '$.info.teams[*]') AS team_list
    FROM bodies),
player_entries AS MATERIALIZED (
    SELECT source_key, CAST(place - 1 AS INTEGER) AS entry_index, match_id, game_date,
           game_version, game_duration_seconds, p AS entry,
           {truncate_to_integer("p ->> 'participantId'")} AS participant_id, trim(p ->> 'puuid', ' ') AS puuid,
           p ->> 'summonerName' AS summoner_name, {truncate_to_integer("p ->> 'teamId'")} AS team_id,
           p ->> 'teamPosition' AS team_position, {truncate_to_integer("p ->> 'championId'")} AS champion_id,
           trim(p ->> 'championName', ' ') AS champion_name,
           try_cast(p ->> 'win' AS BOOLEAN) AS won, {truncate_to_integer("p ->> 'kills'")} AS kills,
           {truncate_to_integer("p ->> 'deaths'")} AS deaths, {truncate_to_integer("p ->> 'assists'")} AS assists,
           {truncate_to_integer("p ->> 'goldEarned'")} AS gold_earned,
           {truncate_to_integer("p ->> 'totalMinionsKilled'")} AS lane_minions_killed,
           {truncate_to_integer("p ->> 'neutralMinionsKilled'")} AS neutral_minions_killed,
           {truncate_to_integer("p ->> 'totalDamageDealtToChampions'", "BIGINT")} AS damage_to_champions,
           {truncate_to_integer("p ->> 'visionScore'")} AS vision_score
    FROM (SELECT source_key, match_id, game_date, game_version, game_duration_seconds,
                 unnest(player_list) AS p, generate_subscripts(player_list, 1) AS place
          FROM docs))"""

MATCH_COLUMNS = """match_id, game_id, game_created_at, game_duration_seconds, game_mode, game_type,
    game_version, queue_id, game_date"""
PLAYER_COLUMNS = """participant_id, puuid, summoner_name, team_id, team_position, champion_id,
    champion_name, won, kills, deaths, assists, gold_earned, lane_minions_killed,
    neutral_minions_killed, damage_to_champions, vision_score"""
KDA = rounded_quotient(
    "CAST(kills AS BIGINT) + assists", "if(deaths = 0, 1, deaths)", 2
)
CREEP_SCORE = "CAST(lane_minions_killed AS BIGINT) + neutral_minions_killed"
DAMAGE_PER_MINUTE = rounded_quotient(
    "CAST(damage_to_champions AS HUGEINT) * 60", "game_duration_seconds", 2
)

# Requires the ``raw`` CTE.
SILVER_CTES = f"""{DOCUMENT_CTES},
winners AS MATERIALIZED (
    SELECT * FROM player_entries
    WHERE match_id <> '' AND puuid <> '' AND champion_name <> ''
      AND kills >= 0 AND deaths >= 0 AND assists >= 0
    QUALIFY row_number() OVER (
        PARTITION BY match_id, participant_id ORDER BY puuid, source_key, entry_index) = 1),
chosen AS MATERIALIZED (
    SELECT *, (SELECT count(*) FROM winners WHERE winners.match_id = docs.match_id) AS roster_size
    FROM docs WHERE match_id <> '' AND game_duration_seconds > 0
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source_key) = 1),
accepted AS (SELECT * FROM chosen WHERE game_mode <> 'CLASSIC' OR roster_size = 10),
accepted_entries AS (SELECT * FROM winners WHERE match_id IN (SELECT match_id FROM accepted)),
match_rows AS (SELECT {MATCH_COLUMNS} FROM accepted),
player_rows AS (
    SELECT match_id, game_date, game_version, {PLAYER_COLUMNS}, {KDA} AS kda,
           try_cast({CREEP_SCORE} AS INTEGER) AS cs, {DAMAGE_PER_MINUTE} AS damage_per_minute
    FROM accepted_entries)"""
STORED_SILVER_CTES = f"{STORED_CTE}, {SILVER_CTES}"
RUN_COPY_SILVER_CTES = f"{RUN_COPIES_CTE}, {SILVER_CTES}"

# Requires the ``accepted`` CTE.
TEAM_CTES = f"""
team_entries AS (
    SELECT *, {truncate_to_integer("t ->> 'teamId'")} AS team_id
    FROM (SELECT match_id, game_date, game_version, queue_id,
                 unnest(team_list) AS t, generate_subscripts(team_list, 1) AS place FROM accepted)
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, team_id ORDER BY place) = 1),
team_bans AS (
    SELECT match_id, team_id, list({truncate_to_integer("b ->> 'championId'")}
               ORDER BY {truncate_to_integer("b ->> 'pickTurn'")} NULLS LAST, place) AS banned
    FROM (SELECT match_id, team_id, unnest(json_extract(t, '$.bans[*]')) AS b,
                 generate_subscripts(json_extract(t, '$.bans[*]'), 1) AS place FROM team_entries)
    WHERE {truncate_to_integer("b ->> 'championId'")} > 0 GROUP BY ALL),
team_rows AS (
    SELECT match_id, team_id, game_date, game_version, queue_id,
           try_cast(t ->> 'win' AS BOOLEAN) AS won, coalesce(banned, []) AS banned_champion_ids,
           {truncate_to_integer("t ->> '$.objectives.baron.kills'")} AS baron_kills,
           {truncate_to_integer("t ->> '$.objectives.dragon.kills'")} AS dragon_kills,
           {truncate_to_integer("t ->> '$.objectives.tower.kills'")} AS tower_kills,
           try_cast(t ->> '$.objectives.baron.first' AS BOOLEAN) AS first_baron,
           try_cast(t ->> '$.objectives.dragon.first' AS BOOLEAN) AS first_dragon,
           try_cast(t ->> '$.objectives.tower.first' AS BOOLEAN) AS first_tower
    FROM team_entries LEFT JOIN team_bans USING (match_id, team_id))"""

# Requires the ``player_rows`` CTE.
GOLD_CTE = f"""
gold AS (
    SELECT game_date, game_version, champion_id, champion_name, count(*) AS player_games,
           count(DISTINCT match_id) AS matches_played,
           count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           {rounded_quotient("count(*) FILTER (won)", "count(*)", 4)} AS win_rate,
           {rounded_quotient("sum(CAST(kda * 100 AS HUGEINT))", "count(kda) * 100", 2)} AS average_kda,
           {rounded_quotient("sum(cs)", "count(cs)", 2)} AS average_cs,
           {rounded_quotient("sum(CAST(dpm * 100 AS HUGEINT))", "count(dpm) * 100", 2)}
               AS average_damage_per_minute
    FROM (SELECT *, damage_per_minute AS dpm FROM player_rows) GROUP BY 1, 2, 3, 4)"""
METRIC_COLUMNS = (
    f"{KDA} AS kda, {CREEP_SCORE} AS cs, {DAMAGE_PER_MINUTE} AS damage_per_minute"
)
WAREHOUSE_GOLD_CTES = f"player_rows AS (SELECT *, {METRIC_COLUMNS} FROM warehouse_participants), {GOLD_CTE}"
