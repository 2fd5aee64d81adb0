import math
from datetime import date, datetime
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pytest import approx

from matchlake.functions import metrics, times
from matchlake.functions.ratios import rounded_ratio
from tests.builders import make_df, players, make_participant_row
from tests.compare import collect_sorted_rows


def round_half_away(quotient: Fraction, digits: int) -> float:
    units = math.floor(abs(quotient) * 10**digits + Fraction(1, 2))
    return math.copysign(units, quotient) / 10**digits


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**11), 10**11), st.integers(-4000, 4000)),
        min_size=100,
    )
)
@example(
    [(201, 200), (-201, 200), (201, -200), (13, 8), (1, 20000), (-1, 1000), (5, 0)]
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    numerator_col = col("top")
    denominator_col = col("bottom")
    result_df = make_df(spark, {"top": "bigint", "bottom": "bigint"}, pairs).select(
        numerator_col,
        denominator_col,
        *[
            rounded_ratio(numerator_col, denominator_col, n).alias(f"to_{n}")
            for n in (2, 4)
        ],
    )
    for numerator, denominator, *rounded in collect_sorted_rows(result_df):
        assert rounded == [
            (
                round_half_away(Fraction(numerator, denominator), n)
                if denominator
                else None
            )
            for n in (2, 4)
        ]


def test_player_metrics(spark):
    columns = (
        "kills",
        "deaths",
        "assists",
        "lane_minions_killed",
        "damage_to_champions",
    )
    int_max = 2**31 - 1
    cases = [
        ((3, 4, 9, 100, 20000), 1842),
        ((5, 8, 8, None, -731), 1200),
        ((2, 0, 5, 0, 900), 0),
        ((int_max, 1, int_max, int_max, -(2**63)), 1),
    ]
    rows = [
        make_participant_row(
            "M1",
            participant_id,
            game_duration_seconds=seconds,
            **dict(zip(columns, values)),
        )
        for participant_id, (values, seconds) in enumerate(cases)
    ]
    result_df = players(spark, rows).select(
        "participant_id",
        metrics.kda(),
        metrics.creep_score(),
        metrics.damage_per_minute(),
    )
    assert collect_sorted_rows(result_df) == [
        (0, 3.0, 112, 651.47),
        (1, 1.63, None, -36.55),
        (2, 7.0, 12, None),
        (3, 2.0 * int_max, int_max + 12, approx(-60.0 * 2**63)),
    ]


def test_epoch_millis_convert_to_whole_seconds_and_utc_dates(spark):
    max_ms = times.LAST_MILLISECOND_OF_9999
    epochs_df = make_df(
        spark,
        {"ms": "bigint"},
        [(ms,) for ms in (-1, 0, 86_399_999, max_ms, max_ms + 1)],
    )
    created_at = times.epoch_to_timestamp(col("ms"))
    assert collect_sorted_rows(
        epochs_df.select("ms", created_at, times.utc_date(created_at))
    ) == [
        (-1, None, None),
        (0, datetime(1970, 1, 1), date(1970, 1, 1)),
        (86_399_999, datetime(1970, 1, 1, 23, 59, 59), date(1970, 1, 1)),
        (max_ms, datetime(9999, 12, 31, 23, 59, 59), date(9999, 12, 31)),
        (max_ms + 1, None, None),
    ]


def test_parse_instant_requires_valid_timestamp_with_utc_offset(spark):
    expected = {
        "2026-03-04T18:05:46.904992+00:00": datetime(2026, 3, 4, 18, 5, 46, 904992),
        "2026-03-04T18:05:46Z": datetime(2026, 3, 4, 18, 5, 46),
        "2026-03-04T01:00:00+05:30": datetime(2026, 3, 3, 19, 30),
        "2026-03-04T18:05:46": None,
        "2026-02-30T00:00:00Z": None,
        "2026": None,
    }
    input_df = make_df(spark, {"text": "string"}, [(text,) for text in expected])
    assert (
        dict(
            collect_sorted_rows(
                input_df.select("text", times.parse_instant(col("text")))
            )
        )
        == expected
    )
