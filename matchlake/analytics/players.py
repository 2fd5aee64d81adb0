"""Per-game and career-level player reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    explode,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from matchlake.functions import metrics
from matchlake.functions.ratios import integer_divide
from matchlake.functions.times import week_start
from matchlake.operators.distribution import with_cumulative_counts, percentile_rank
from matchlake.operators.rosters import (
    deduplicate_participants,
    is_full_length,
    deduplicate_participants_by_match,
)

TOP_CHAMPIONS = 3


def team_contribution(participants: DataFrame) -> DataFrame:
    """Compute each player's share of team kills, damage and gold, and their rank by damage."""
    team_window = Window.partitionBy("match_id", "team_id")

    def share_of_team_total(value: Column, total_col: str) -> Column:
        total = F.sum(col(total_col).cast("double")).over(team_window)
        return when(total > 0, value / total)

    damage_window = team_window.orderBy(
        desc_nulls_last("damage_to_champions"), asc_nulls_last("participant_id")
    )
    deduped = deduplicate_participants_by_match(
        participants.filter(col("team_id").isNotNull()),
        *("puuid", "team_id", "kills", "assists", "damage_to_champions", "gold_earned"),
    )
    return deduped.select(
        "match_id",
        "participant_id",
        "puuid",
        "team_id",
        share_of_team_total(metrics.takedowns(), "kills").alias("kill_participation"),
        share_of_team_total(col("damage_to_champions"), "damage_to_champions").alias(
            "damage_share"
        ),
        share_of_team_total(col("gold_earned"), "gold_earned").alias("gold_share"),
        row_number().over(damage_window).alias("damage_rank"),
    )


def performance_percentiles(participants: DataFrame) -> DataFrame:
    """Compute per-game damage, creep score and vision percentiles by champion and position.

    A percentile is the exact share of games in the group with an equal or lower per-second rate.
    """
    group_cols = ("champion_id", "team_position")
    stats = {
        "damage": col("damage_to_champions"),
        "cs": metrics.creep_score(),
        "vision": col("vision_score"),
    }
    rates = [
        (stat / col("game_duration_seconds")).alias(name)
        for name, stat in stats.items()
    ]
    valid_participants = participants.filter(
        col("champion_id").isNotNull() & is_full_length()
    )
    cumulative_counts = with_cumulative_counts(
        deduplicate_participants(valid_participants, *group_cols, *rates),
        group_cols,
        list(stats),
    )
    percentiles = [percentile_rank(name).alias(f"{name}_percentile") for name in stats]
    return cumulative_counts.select(
        "match_id", "participant_id", *group_cols, *percentiles
    )


def careers(participants: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one profile per player: public name, totals, most played champions and active dates."""
    deduped = deduplicate_participants_by_match(
        participants,
        *("puuid", "champion_id", "won", "deaths", "game_date"),
        metrics.takedowns().alias("takedowns"),
    )
    # Flag one row per player and match so that distinct matches can be counted with a sum.
    player_match_window = Window.partitionBy("match_id", "puuid").orderBy(
        "participant_id"
    )
    per_champion = (
        deduped.withColumn("opens_match", row_number().over(player_match_window) == 1)
        .groupBy("puuid", "champion_id")
        .agg(
            count("*").alias("games"),
            count_if("opens_match").alias("matches"),
            count_if("won").alias("wins"),
            F.sum("takedowns").alias("takedowns"),
            F.sum("deaths").alias("deaths"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    sort_key = when(
        col("champion_id").isNotNull(), struct(-col("games"), "champion_id")
    )
    most_played = sort_array(collect_list(sort_key))["champion_id"]
    profiles = per_champion.groupBy("puuid").agg(
        F.sum("games").alias("player_games"),
        F.sum("matches").alias("matches"),
        F.sum("wins").alias("wins"),
        (F.sum("wins") / F.sum("games")).alias("win_rate"),
        (F.sum("takedowns") / metrics.kda_denominator(F.sum("deaths"))).alias("kda"),
        count("champion_id").alias("champions"),
        F.slice(most_played, 1, TOP_CHAMPIONS).alias("top_champion_ids"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return accounts.join(profiles, "puuid", "right")


def weekly_retention(participants: DataFrame) -> DataFrame:
    """Compute weekly retention for player cohorts defined by their first active week."""

    def weeks_since_cohort(week_col: str) -> Column:
        return integer_divide(datediff(week_col, "cohort_week"), 7).cast("int")

    valid_participants = participants.filter(col("game_date").isNotNull())
    active_counts = (
        valid_participants.groupBy("puuid")
        .agg(collect_set(week_start("game_date")).alias("weeks"))
        .select(array_min("weeks").alias("cohort_week"), explode("weeks").alias("week"))
        .groupBy("cohort_week", weeks_since_cohort("week").alias("weeks_since"))
        .count()
    )
    active_players = coalesce(try_element_at("active", "weeks_since"), lit(0))
    return (
        active_counts.groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("weeks_since", "count"))).alias(
                "active"
            )
        )
        .withColumn(
            "last_week", valid_participants.agg(week_start(F.max("game_date"))).scalar()
        )
        .withColumn(
            "weeks_since", explode(sequence(lit(0), weeks_since_cohort("last_week")))
        )
        .select(
            "cohort_week",
            "weeks_since",
            col("active")[0].alias("cohort_size"),
            active_players.alias("active_players"),
            (active_players / col("active")[0]).alias("retention"),
        )
    )
