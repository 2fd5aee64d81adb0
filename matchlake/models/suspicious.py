"""Flag accounts that would bias a cohort by far outperforming their tier or switching playstyle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    inline,
    lit,
    max_by,
    percentile_approx,
    sqrt,
    var_pop,
    when,
)

from matchlake.analytics.ladder import AMBIGUOUS_TIER, UNLISTED_TIER, with_ladder_tier
from matchlake.functions.metrics import STYLE_STATISTICS, log_rate
from matchlake.functions.times import week_start
from matchlake.game import BOT, CLASSIC_MODE, POSITIONS
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.rosters import get_dated_matches, is_full_length, build_rosters
from matchlake.sources.scratch import checkpoint, materialize

# The statistics in the performance score, and whether higher (1) or lower (-1) is better.
_PERFORMANCE_WEIGHTS = {
    "kills": 1,
    "deaths": -1,
    "damage_to_champions": 1,
    "gold_earned": 1,
}
_STATISTICS = (*STYLE_STATISTICS, "gold_earned")

# Interquartile range of the standard normal distribution.
_STANDARD_NORMAL_IQR = 1.349
_MIN_VARIANCE = 1e-3


def score_accounts(
    participants: DataFrame,
    matches: DataFrame | None,
    ladder: DataFrame,
    min_games: int = 10,
    tier_threshold: float = 3.0,
    change_threshold: float = 6.0,
) -> DataFrame:
    """Score each account that has at least ``min_games`` 5v5 games without bots.

    ``performance``   mean z-score relative to all games on the same champion and position
    ``tier_score``    performance above the tier's median, in robust standard deviations;
                      null in the top tier
    ``change_score``  the largest before/after difference in playstyle, as the L2 norm of the
                      vector of t-statistics
    ``change_week``   the first week of the new playstyle

    An account is ``suspicious`` if ``above_tier`` or ``style_changed`` is true. Seasons without
    ``matches``, champion ids or gold are scored from the available participant columns.
    """
    weekly_totals = checkpoint(
        _aggregate_weekly_totals(checkpoint(_get_human_games(participants, matches)))
    )
    players = (
        weekly_totals.groupBy("puuid")
        .agg(
            F.sum("games").alias("games"),
            (F.sum("merit") / F.sum("games")).alias("performance"),
        )
        .filter(col("games") >= min_games)
    )
    above_tier = (col("tier_score") > tier_threshold).eqNullSafe(True)
    style_changed = (col("change_score") > change_threshold).eqNullSafe(True)
    return (
        _with_tier_score(with_ladder_tier(players, ladder))
        .join(_detect_change_point(weekly_totals, min_games), "puuid", "left")
        .select(
            *(
                "puuid",
                "tier",
                "games",
                "performance",
                "tier_score",
                "change_score",
                "change_week",
            ),
            above_tier.alias("above_tier"),
            style_changed.alias("style_changed"),
            (above_tier | style_changed).alias("suspicious"),
        )
    )


def _get_human_games(participants: DataFrame, matches: DataFrame | None) -> DataFrame:
    """Return log rates per participant, excluding bot matches because they inflate performance."""
    if matches is None:
        with_position = participants.filter(col("team_position").isin(*POSITIONS))
        classic_matches = (
            with_position.groupBy("match_id")
            .agg(F.min("game_date").alias("game_date"))
            .dropna()
        )
    else:
        classic_matches = get_dated_matches(
            matches.filter(col("game_mode") == CLASSIC_MODE)
        )
    missing_cols = {"champion_id", "gold_earned"}.difference(participants.columns)
    participants = participants.withColumns(dict.fromkeys(missing_cols, lit(0)))
    id_cols = ("puuid", "champion_id", "team_position")
    return (
        build_rosters(participants, *id_cols, "game_duration_seconds", *_STATISTICS)
        .filter(~array_contains("seats.puuid", BOT))
        .join(classic_matches, "match_id")
        .select(week_start("game_date").alias("week"), inline("seats"))
        .filter(is_full_length())
        .select(*id_cols, "week", *[log_rate(name).alias(name) for name in _STATISTICS])
        .dropna(subset=list(_STATISTICS))
    )


def _aggregate_weekly_totals(games: DataFrame) -> DataFrame:
    """Aggregate game count, total ``merit`` and style statistic moments per account and week.

    Statistics are converted to z-scores within each champion and position, so switching role or
    champion does not count as a playstyle change.
    """
    peer_keys = ("champion_id", "team_position")
    peer_stats = games.groupBy(*peer_keys).agg(
        *[avg(name).alias(f"{name}_mean") for name in _STATISTICS],
        *[
            (var_pop(name) + _MIN_VARIANCE).alias(f"{name}_variance")
            for name in _STATISTICS
        ],
    )
    z_scores = {
        name: (col(name) - col(f"{name}_mean")) / sqrt(f"{name}_variance")
        for name in _STATISTICS
    }
    performance = sum(sign * col(name) for name, sign in _PERFORMANCE_WEIGHTS.items())
    return (
        skew_safe_join(games, materialize(peer_stats, "peer-norms"), peer_keys)
        .withColumns(z_scores)
        .groupBy("puuid", "week")
        .agg(
            count("*").alias("games"),
            F.sum(performance / len(_PERFORMANCE_WEIGHTS)).alias("merit"),
            *[F.sum(name).alias(name) for name in STYLE_STATISTICS],
            *[
                F.sum(col(name) ** 2).alias(f"{name}_squares")
                for name in STYLE_STATISTICS
            ],
        )
    )


def _with_tier_score(players: DataFrame) -> DataFrame:
    """Add ``tier_score``, using each tier's median and IQR so outliers do not shift the baseline.

    Given several tiers, the one with the highest median is treated as the top tier and gets null
    scores, since its players cannot be under-ranked.
    """
    tiers = (
        players.filter(~col("tier").isin(AMBIGUOUS_TIER, UNLISTED_TIER))
        .groupBy("tier")
        .agg(percentile_approx("performance", [0.25, 0.5, 0.75]).alias("quartiles"))
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    tiers = materialize(tiers, "tiers")
    top_tier = tiers.agg(when(count("*") > 1, max_by("tier", median))).scalar()
    # The second term accounts for the sampling variance of a mean over few games.
    stddev = sqrt(((q3 - q1) / _STANDARD_NORMAL_IQR) ** 2 + 0.5 / col("games"))
    joined = skew_safe_join(
        players, tiers.filter(~col("tier").eqNullSafe(top_tier)), ["tier"], "left"
    )
    return joined.withColumn("tier_score", (col("performance") - median) / stddev)


def _detect_change_point(weekly_totals: DataFrame, min_games: int) -> DataFrame:
    """Find each account's strongest playstyle change point. Windows hold only one row per week."""
    season = Window.partitionBy("puuid")
    prior_weeks = season.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    n_total = F.sum("games").over(season)
    n_before = F.sum("games").over(prior_weeks)
    n_after = n_total - n_before

    def squared_effect_size(name: str) -> Column:
        mean_before = F.sum(name).over(prior_weeks) / n_before
        mean_after = (
            F.sum(name).over(season) - F.sum(name).over(prior_weeks)
        ) / n_after
        explained = n_before * mean_before**2 + n_after * mean_after**2
        variance = (
            F.sum(f"{name}_squares").over(season) - explained
        ) / n_total + _MIN_VARIANCE
        return (mean_after - mean_before) ** 2 / variance

    effect_size = sqrt(sum(map(squared_effect_size, STYLE_STATISTICS)))
    # Require a minimum effect size: with many games, even slight drift is significant.
    score = when(
        effect_size >= 1, effect_size / sqrt(1 / n_before + 1 / n_after)
    ).otherwise(0.0)
    has_enough_games = (n_before >= min_games) & (n_after >= min_games)
    return (
        weekly_totals.select(
            "puuid", "week", when(has_enough_games, score).alias("score")
        )
        .groupBy("puuid")
        .agg(
            F.max("score").alias("change_score"),
            max_by("week", when(col("score") > 0, col("score"))).alias("change_week"),
        )
    )
