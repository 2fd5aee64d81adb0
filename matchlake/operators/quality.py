"""Data quality checks. Each check returns its failing rows and passes only if there are none."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, least, lit

from matchlake.operators.joins import union_by_name
from matchlake.sources.catalog import GOLD_TABLE, SILVER_PARTICIPANTS_TABLE


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``duplicate_rows`` count, treating nulls as equal."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("duplicate_rows"))
    return key_counts.filter(col("duplicate_rows") > 1)


def repeated_participants(participants: DataFrame) -> DataFrame:
    """Return the duplicate ``(match_id, participant_id)`` keys in a participant table."""
    return find_duplicate_keys(participants, ["match_id", "participant_id"])


def broken_gold_grain(gold: DataFrame) -> DataFrame:
    """Return duplicate (date, version, champion id) keys in gold, e.g. from name variants."""
    return find_duplicate_keys(gold, ["game_date", "game_version", "champion_id"])


def impossible_gold_metrics(gold: DataFrame) -> DataFrame:
    """Return gold rows with an out-of-range rate or count. Nulls are not violations."""
    return gold.filter(
        ~col("win_rate").between(0, 1)
        | (least("player_games", "matches_played") <= 0)
        | (least("wins", "losses") < 0)
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in a single scan, returning one ``(check_name, failures)`` row per column."""
    counts = df.agg(
        *[count_if(isnull(name)).alias(f"not_null_{name}") for name in columns]
    )
    return counts.unpivot([], counts.columns, "check_name", "failures")


@dataclass(frozen=True)
class DataTests:
    """Data quality checks for one table: not-null columns and rules that return failing rows."""

    table_name: str
    required: Sequence[str]
    rules: Mapping[str, Callable[[DataFrame], DataFrame]]

    def offenders(self, df: DataFrame) -> dict[str, DataFrame]:
        """Return the lazily evaluated failing rows of each check, keyed by check name."""
        return {
            **{f"not_null_{name}": df.filter(isnull(name)) for name in self.required},
            **{name: rule(df) for name, rule in self.rules.items()},
        }

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per check with its number of ``failures`` and whether it ``passed``."""
        failure_counts = [
            rule(df).agg(lit(name).alias("check_name"), count("*").alias("failures"))
            for name, rule in self.rules.items()
        ]
        return union_by_name(count_nulls(df, self.required), *failure_counts).select(
            lit(self.table_name).alias("table_name"),
            "check_name",
            "failures",
            (col("failures") == 0).alias("passed"),
        )


SILVER_TESTS = DataTests(
    SILVER_PARTICIPANTS_TABLE,
    required=(
        "match_id",
        "participant_id",
        "puuid",
        "champion_id",
        "champion_name",
        "game_version",
        "won",
    ),
    rules={"unique_key": repeated_participants},
)
GOLD_TESTS = DataTests(
    GOLD_TABLE,
    required=(
        "game_date",
        "game_version",
        "champion_id",
        "champion_name",
        "player_games",
        "matches_played",
        "win_rate",
    ),
    rules={"unique_grain": broken_gold_grain, "valid_metrics": impossible_gold_metrics},
)
