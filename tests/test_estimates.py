import math

from pyspark.sql.functions import col, date_add, floor, lit, reverse
from pytest import approx

from matchlake.analytics import estimates
from matchlake.queries.champions import approx_damage_quantiles
from matchlake.queries.players import approx_active_players
from tests.builders import date_at_offset
from tests.compare import collect_sorted_rows, fetch_sql_rows


def test_active_player_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    reference_sql = """
        SELECT day, count(DISTINCT puuid) FILTER (game_date = day),
               count(DISTINCT puuid) FILTER (game_date > day - 7), count(DISTINCT puuid)
        FROM (SELECT DISTINCT game_date AS day FROM warehouse_participants)
        JOIN warehouse_participants ON game_date BETWEEN day - 27 AND day GROUP BY day"""
    assert collect_sorted_rows(
        approx_active_players(spark, awkward_dir)
    ) == fetch_sql_rows(awkward_dir, reference_sql)


def test_high_cardinality_estimates_are_accurate_and_order_independent(spark):
    # Each of three days has 100,000 players, half of whom also played the day before.
    day_offset = floor(col("id") / 100_000).cast("int")
    participants_df = spark.range(300_000).select(
        (col("id") - day_offset * 50_000).cast("string").alias("puuid"),
        date_add(lit(date_at_offset(0)), day_offset).alias("game_date"),
    )
    sketches_df = estimates.daily_player_sketches(participants_df)
    result = collect_sorted_rows(estimates.active_players(sketches_df, spans=(1, 7)))

    assert [row[1] for row in result] == approx([100_000] * 3, rel=0.03)
    assert [row[2] for row in result] == approx([100_000, 150_000, 200_000], rel=0.03)
    assert estimates.estimate_players_between(
        sketches_df, date_at_offset(1), date_at_offset(2)
    ) == approx(150_000, rel=0.03)
    reordered_sketches_df = estimates.daily_player_sketches(
        participants_df.repartition(3, reverse("puuid"))
    )
    assert (
        collect_sorted_rows(
            estimates.active_players(reordered_sketches_df, spans=(1, 7))
        )
        == result
    )


def test_damage_quantiles_are_within_rank_error(spark, awkward_dir):
    reference_sql = """
        SELECT game_version, champion_id,
               list_sort(list(damage_to_champions * 60 / game_duration_seconds))
        FROM (SELECT DISTINCT * FROM warehouse_participants)
        WHERE champion_id IS NOT NULL AND damage_to_champions IS NOT NULL
          AND game_duration_seconds > 0 GROUP BY ALL"""
    rates_by_group = {
        row[:2]: row[2] for row in fetch_sql_rows(awkward_dir, reference_sql)
    }
    result = collect_sorted_rows(approx_damage_quantiles(spark, awkward_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(rates) for key, rates in rates_by_group.items()
    }
    for version, champion_id, game_count, *quantiles in result:
        rates = rates_by_group[version, champion_id]
        for probability, estimate in zip(
            estimates.DAMAGE_QUANTILES.values(), quantiles, strict=True
        ):
            min_rank = max(math.floor((probability - 0.005) * game_count), 1)
            max_rank = min(
                math.ceil((probability + 0.005) * game_count) + 1, game_count
            )
            assert rates[min_rank - 1] <= estimate <= rates[max_rank - 1]
