"""Champion performance reports by time, position, tier, teammate and opponent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    regexp_extract,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from matchlake import game
from matchlake.analytics.ladder import with_ladder_tier
from matchlake.functions.metrics import wilson_lower_bound, win_rate_aggregates
from matchlake.functions.times import date_range
from matchlake.operators import rosters
from matchlake.operators.gold import most_common_name
from matchlake.operators.rosters import (
    deduplicate_matches,
    deduplicate_participants,
    join_match_participants,
)
from matchlake.sources.scratch import materialize

RELEASE_PATTERN = r"^([0-9]{1,4})\.([0-9]{1,4})\."

# Inclusive bounds of each match duration bucket, in seconds.
LENGTH_BANDS = {
    "short": (game.MIN_GAME_SECONDS, 1499),
    "medium": (1500, 2099),
    "long": (2100, game.MAX_GAME_SECONDS),
}


def dimension(participants: DataFrame) -> DataFrame:
    """Return each champion id's most common name, with its other spellings and their frequency."""
    name_counts = (
        deduplicate_participants(
            _filter_non_null_champions(participants),
            "champion_id",
            "champion_name",
            "game_date",
        )
        .groupBy("champion_id", "champion_name")
        .agg(
            count("*").alias("player_games"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    names = sort_array(collect_list("champion_name"))
    return name_counts.groupBy("champion_id").agg(
        most_common_name().alias("champion_name"),
        array_remove(names, most_common_name()).alias("other_names"),
        F.sum("player_games").alias("player_games"),
        (F.sum("player_games") - F.max("player_games")).alias("respelt_games"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def patch_shift(participants: DataFrame) -> DataFrame:
    """Compute each champion's change in win rate from one release to the next.

    ``z_score`` is the pooled two-proportion z-statistic. An absolute value above about 2 is
    unlikely to be due to chance.
    """
    valid_participants = participants.dropna(subset=["champion_id", "won"]).filter(
        col("game_version").rlike(RELEASE_PATTERN)
    )
    release_cols = [
        regexp_extract("game_version", RELEASE_PATTERN, group).cast("int").alias(name)
        for group, name in enumerate(["major", "minor"], start=1)
    ]
    release_window = Window.partitionBy("champion_id").orderBy("major", "minor")
    games, wins = col("games"), col("wins")
    prev_games = lag(games).over(release_window)
    prev_wins = lag(wins).over(release_window)
    win_rate_delta = col("win_rate") - prev_wins / prev_games
    pooled_rate = (wins + prev_wins) / (games + prev_games)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / games + 1 / prev_games)
    )
    return (
        deduplicate_participants(
            valid_participants, "champion_id", "won", *release_cols
        )
        .groupBy("champion_id", "major", "minor")
        .agg(*win_rate_aggregates("games"))
        .withColumns(
            {
                "previous_win_rate": prev_wins / prev_games,
                "shift": win_rate_delta,
                "z_score": try_divide(win_rate_delta, standard_error),
            }
        )
    )


def rolling_win_rate(participants: DataFrame) -> DataFrame:
    """Compute each champion's rolling seven-day win rate and pick share, filling missing dates."""
    valid_participants = participants.dropna(subset=["champion_id", "game_date"])
    daily_counts = (
        deduplicate_participants(valid_participants, "champion_id", "game_date", "won")
        .groupBy("champion_id", "game_date")
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
    )
    date_spine = (
        valid_participants.groupBy("champion_id")
        .agg(F.min("game_date").alias("first"))
        .withColumn("last", valid_participants.agg(F.max("game_date")).scalar())
        .select("champion_id", explode(date_range("first", "last")).alias("game_date"))
    )
    window_7d = (
        Window.partitionBy("champion_id").orderBy("game_date").rowsBetween(-6, 0)
    )
    return (
        date_spine.join(daily_counts, ["champion_id", "game_date"], "left")
        .fillna(0, ["games", "wins"])
        .withColumns(
            {
                "games_7d": F.sum("games").over(window_7d),
                "wins_7d": F.sum("wins").over(window_7d),
            }
        )
        .withColumns(
            {
                "win_rate_7d": try_divide("wins_7d", "games_7d"),
                "pick_share_7d": _share_of_group_total("games_7d", "game_date"),
            }
        )
        .drop("wins")
    )


def position_tier_list(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Rank champions in ranked solo play by Wilson lower bound, per version and position."""
    ranked_matches = deduplicate_matches(
        matches.filter(col("queue_id") == game.RANKED_SOLO_QUEUE)
    )
    valid_participants = participants.dropna(
        subset=["champion_id", "won", "game_version"]
    ).filter(col("team_position").isin(*game.POSITIONS))
    group_cols = ("game_version", "team_position")
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("score"), "champion_id")
    return (
        join_match_participants(
            ranked_matches, valid_participants, *group_cols, "champion_id", "won"
        )
        .groupBy(*group_cols, "champion_id")
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
        .withColumn("score", wilson_lower_bound(col("wins"), col("games")))
        .withColumn("pick_share", _share_of_group_total("games", *group_cols))
        .withColumn("tier_rank", row_number().over(rank_window))
    )


def lane_matchups(participants: DataFrame) -> DataFrame:
    """Compute each champion's head-to-head record against each opponent in the same position.

    A matchup requires exactly one participant per team in the position, and one winner. The
    min/max aggregates are unaffected by duplicate rows, so no deduplication pass is needed.
    """

    def aggregate_team(team_id: int, name: str) -> Column:
        def when_on_team(value: Column) -> Column:
            return when(col("team_id") == team_id, value)

        participant_key = when_on_team(rosters.participant_order())
        stats = [
            F.max(when_on_team(col(col_name))).alias(col_name)
            for col_name in ("champion_id", "won", "gold_earned")
        ]
        return when(
            F.min(participant_key) == F.max(participant_key), struct(*stats)
        ).alias(name)

    def build_matchup(player: Column, opponent: Column) -> Column:
        return struct(
            player["champion_id"].alias("champion_id"),
            opponent["champion_id"].alias("opponent_id"),
            player["won"].alias("won"),
            (player["gold_earned"].cast("bigint") - opponent["gold_earned"]).alias(
                "gold_lead"
            ),
        )

    first, second = col("first"), col("second")
    return (
        participants.filter(col("team_position").isin(*game.POSITIONS))
        .groupBy("match_id", "team_position")
        .agg(
            aggregate_team(game.FIRST_TEAM, "first"),
            aggregate_team(game.SECOND_TEAM, "second"),
        )
        .filter(
            (first["champion_id"] != second["champion_id"])
            & (first["won"] != second["won"])
        )
        .select(
            "team_position",
            inline(array(build_matchup(first, second), build_matchup(second, first))),
        )
        .groupBy("team_position", "champion_id", "opponent_id")
        .agg(*win_rate_aggregates("duels"), avg("gold_lead").alias("average_gold_lead"))
    )


def synergy(participants: DataFrame) -> DataFrame:
    """Compare each champion pair's win rate as teammates to the mean of their individual rates."""
    teams = rosters.collect_team_champions(participants)
    # Append a null sentinel, which sorts first, to get single-champion counts in the same pass.
    teams = teams.withColumn(
        "champions", array_append("champions", lit(None).cast("bigint"))
    )
    counts = (
        rosters.explode_combinations(teams, "champions", "champion_a", "champion_b")
        .groupBy("champion_a", "champion_b")
        .agg(*win_rate_aggregates("teams"))
    )
    counts = materialize(counts, "pairs")
    individual_rates = counts.filter(isnull("champion_a")).select(
        "champion_b", "win_rate"
    )
    pairs = counts.filter(isnotnull("champion_a"))
    expected_rate = (col("rate_a") + col("rate_b")) / 2
    return (
        pairs.join(individual_rates.toDF("champion_a", "rate_a"), "champion_a")
        .join(individual_rates.toDF("champion_b", "rate_b"), "champion_b")
        .select(
            *pairs.columns,
            expected_rate.alias("expected_win_rate"),
            try_divide("win_rate", expected_rate).alias("synergy"),
        )
    )


def win_rate_by_game_length(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per champion with games and win rate in short, medium and long matches."""
    classic_matches = matches.filter(
        (col("game_mode") == game.CLASSIC_MODE) & rosters.is_full_length()
    )
    valid_participants = participants.dropna(subset=["champion_id", "won"])
    win_flags = {
        band: when(
            col("game_duration_seconds").between(*bounds), col("won").cast("int")
        )
        for band, bounds in LENGTH_BANDS.items()
    }
    return (
        join_match_participants(
            deduplicate_matches(classic_matches, "game_duration_seconds"),
            valid_participants,
            "champion_id",
            "won",
        )
        .groupBy("champion_id")
        .agg(
            *[count(flag).alias(f"{band}_games") for band, flag in win_flags.items()],
            *[avg(flag).alias(f"{band}_win_rate") for band, flag in win_flags.items()],
        )
    )


def win_rate_by_ladder_tier(participants: DataFrame, ladder: DataFrame) -> DataFrame:
    """Compute champion pick share and win rate by the players' solo ladder tier.

    Games are pre-aggregated by player and champion to limit join skew: even the most active
    account contributes at most one row per champion.
    """
    per_player = (
        deduplicate_participants(
            _filter_non_null_champions(participants), "puuid", "champion_id", "won"
        )
        .groupBy("puuid", "champion_id")
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
    )
    return (
        with_ladder_tier(per_player, ladder)
        .groupBy("tier", "champion_id")
        .agg(
            F.sum("games").alias("player_games"),
            count("*").alias("players"),
            F.sum("wins").alias("wins"),
            (F.sum("wins") / F.sum("games")).alias("win_rate"),
        )
        .withColumn("pick_share", _share_of_group_total("player_games", "tier"))
    )


def _filter_non_null_champions(participants: DataFrame) -> DataFrame:
    return participants.filter(col("champion_id").isNotNull())


def _share_of_group_total(count_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total, where a group has one row per champion."""
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*group_cols)))
