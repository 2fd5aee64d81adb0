"""Reports over each player's games in chronological order.

The data is skewed: the shared bot account holds a large share of all rows. Its timeline is split
into slices like any other long timeline, so no single task has to sort all of it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from matchlake.functions import metrics
from matchlake.game import MAX_GAME_SECONDS
from matchlake.operators.ordering import (
    Groups,
    SlicedGroups,
    UnslicedGroups,
    with_run_number,
)
from matchlake.operators.rosters import deduplicate_matches, join_match_participants
from matchlake.sources.scratch import materialize

# Accounts with more rows than this are treated as skewed and split across tasks.
LONG_TIMELINE = 50_000

SESSION_BREAK_SECONDS = 1800

_MICROSECONDS = 1_000_000


def recent_form(
    participants: DataFrame, matches: DataFrame, games: int = 20
) -> DataFrame:
    """For each game, compute rolling statistics over the player's previous ``games`` games."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        prior_window = window.rowsBetween(-games, -1)
        deaths = metrics.kda_denominator(F.sum("deaths").over(prior_window))
        start_seconds = unix_seconds("game_created_at")
        return {
            "prior_games": count("*").over(prior_window).cast("int"),
            "prior_wins": count_if("won").over(prior_window).cast("int"),
            "prior_kda": F.sum("takedowns").over(prior_window) / deaths,
            "seconds_since_previous": start_seconds - lag(start_seconds).over(window),
        }

    with_outcome = participants.filter(col("won").isNotNull())
    columns = ["won", "deaths", metrics.takedowns().alias("takedowns")]
    return _apply_in_match_order(
        with_outcome,
        matches,
        columns,
        lambda groups: groups.look_back(games, build_rolling_stats),
    ).select(
        *("match_id", "participant_id", "puuid", "game_created_at"),
        *("prior_games", "prior_wins", "prior_kda", "seconds_since_previous"),
    )


def streaks(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's longest win and loss streaks and current streak (negative if losing)."""
    with_outcome = participants.filter(col("won").isNotNull())
    length, won = col("count"), col("won")
    return (
        _apply_in_match_order(
            with_outcome,
            matches,
            ["won"],
            lambda groups: with_run_number(groups, "won"),
        )
        .groupBy("puuid", "run_no", "won")
        .count()
        .groupBy("puuid")
        .agg(
            F.sum(length).alias("games"),
            count("*").alias("streaks"),
            F.max(when(won, length).otherwise(0)).alias("longest_win_streak"),
            F.max(when(~won, length).otherwise(0)).alias("longest_loss_streak"),
            max_by(when(won, length).otherwise(-length), "run_no").alias(
                "current_streak"
            ),
        )
    )


def name_history(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of player names. The current name has a null ``valid_to``."""
    with_name = participants.filter(col("summoner_name") != "")
    name_records = _apply_in_match_order(
        with_name,
        matches,
        ["summoner_name"],
        lambda groups: with_run_number(groups, "summoner_name"),
    )
    # Duplicate each period's first row into the previous period to supply its valid_to.
    period_no = col("run_no")
    created_at = col("game_created_at")
    is_name_change = col("opens_run") & (period_no > 1)
    periods = when(is_name_change, array(period_no, period_no - 1)).otherwise(
        array(period_no)
    )
    is_in_period = col("period_no") == period_no
    return (
        name_records.withColumn("period_no", explode(periods))
        .groupBy("puuid", "period_no")
        .agg(
            F.min(when(is_in_period, col("summoner_name"))).alias("summoner_name"),
            F.min(created_at).alias("valid_from"),
            F.min(when(~is_in_period, created_at)).alias("valid_to"),
            count_if(is_in_period).alias("sightings"),
        )
    )


def sessions(
    participants: DataFrame,
    matches: DataFrame,
    gap_seconds: int = SESSION_BREAK_SECONDS,
) -> DataFrame:
    """Sessionize each player's games, splitting on inactivity longer than ``gap_seconds``.

    Games starting in the same time bucket of that length always share a session, so they are
    pre-aggregated. This limits the window's input to one row per player and bucket.
    """
    gap_micros = gap_seconds * _MICROSECONDS
    duration_seconds = greatest(
        least("game_duration_seconds", lit(MAX_GAME_SECONDS)), lit(0)
    )
    start_micros = unix_micros("game_created_at")
    match_intervals = deduplicate_matches(
        matches.filter(col("game_created_at").isNotNull()),
        start_micros.alias("start"),
        (start_micros + duration_seconds * _MICROSECONDS).alias("end"),
    )
    time_buckets = (
        join_match_participants(match_intervals, participants, "puuid", "won")
        .groupBy("match_id", "puuid", "start", "end")
        .agg(bool_or("won").alias("won"))
        .groupBy("puuid", floor(col("start") / gap_micros))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            count("*").alias("games"),
            count_if("won").alias("wins"),
        )
    )
    window = Window.partitionBy("puuid").orderBy("start")
    latest_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        time_buckets.withColumn(
            "opens", latest_end.isNull() | (col("start") > latest_end + gap_micros)
        )
        .withColumn("session_no", count_if("opens").over(window))
        .groupBy("puuid", "session_no")
        .agg(
            timestamp_micros(F.min("start")).alias("started_at"),
            timestamp_micros(F.max("end")).alias("ended_at"),
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
        )
    )


def learning_curve(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute champion win rates by player ``experience`` bucket: games 1, 2-3, 4-7 and so on."""
    with_outcome = participants.dropna(subset=["won", "champion_id"])
    numbered_games = _apply_in_match_order(
        with_outcome,
        matches,
        ["champion_id", "won"],
        lambda groups: groups.running_total("game_no", lit(1)),
        per=["puuid", "champion_id"],
    )
    highest_bit = F.length(F.bin("game_no")) - 1
    experience = call_function("shiftleft", lit(1).cast("bigint"), highest_bit)
    # A bucket's first game number occurs once per player, so its count is the distinct player count.
    return (
        numbered_games.withColumn("experience", experience)
        .groupBy("champion_id", "experience")
        .agg(
            count_if(col("game_no") == col("experience")).alias("players"),
            *metrics.win_rate_aggregates("games"),
        )
        .select("champion_id", "experience", "games", "players", "wins", "win_rate")
    )


def _apply_in_match_order(
    participants: DataFrame,
    matches: DataFrame,
    columns: Sequence[Column | str],
    transform: Callable[[Groups], Groups],
    per: Sequence[str] = ("puuid",),
) -> DataFrame:
    """Apply ``transform`` chronologically to the deduplicated participants of timestamped matches.

    A cheap row count identifies skewed accounts. All other accounts use a plain window, which
    avoids a sort, a shuffle and a checkpoint.
    """
    timestamped_matches = deduplicate_matches(
        matches.filter(col("game_created_at").isNotNull()), "game_created_at"
    )
    sort_keys = ["game_created_at", "match_id", asc_nulls_last("participant_id")]

    def apply_transform(df: DataFrame, groups_cls: type[Groups]) -> DataFrame:
        return transform(
            groups_cls.of(
                join_match_participants(timestamped_matches, df, "puuid", *columns),
                per,
                sort_keys,
            )
        ).rows

    row_counts = participants.groupBy("puuid").count()
    skewed_accounts = materialize(
        row_counts.filter(col("count") > LONG_TIMELINE), "busy-accounts"
    )
    if skewed_accounts.isEmpty():
        return apply_transform(participants, UnslicedGroups)
    unskewed_result = apply_transform(
        participants.join(skewed_accounts, "puuid", "anti"), UnslicedGroups
    )
    return unskewed_result.unionByName(
        apply_transform(
            participants.join(skewed_accounts, "puuid", "semi"), SlicedGroups
        )
    )
