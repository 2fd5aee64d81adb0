"""Input readers and scratch output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators.gold import aggregate_champion_performance
from matchlake.plans.transform import SilverTables
from matchlake.sources.raw_input import select_keyed_payloads
from matchlake.sources.raw_store import RawStore
from matchlake.sources.scratch import make_scratch_path
from matchlake.sources.tables import read_table


def read_raw_documents(
    spark: SparkSession, data_dir: str, table: str = "bronze_matches"
) -> DataFrame:
    """Read ``(source_key, payload)`` rows from one of the two raw tables."""
    return select_keyed_payloads(read_table(spark, data_dir, table))


def warehouse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_matches")


def read_warehouse_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_participants")


def register_warehouse_player_view(spark: SparkSession, data_dir: str) -> str:
    """Register the warehouse participants as a temporary view and return its name."""
    view_name = "warehouse_participants"
    read_table(spark, data_dir, view_name).createOrReplaceTempView(view_name)
    return view_name


def build_warehouse_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold DataFrame without materializing it, so Spark can prune unused work per query."""
    return aggregate_champion_performance(read_warehouse_players(spark, data_dir))


def create_scratch_store(spark: SparkSession, data_dir: str) -> RawStore:
    """Create a raw store seeded from ``bronze_matches`` without copying the data."""
    bronze_matches = read_table(spark, data_dir, "bronze_matches")
    return RawStore(spark, make_scratch_path(spark, "raw"), bronze_matches)


def create_scratch_silver(spark: SparkSession) -> SilverTables:
    """Create silver tables in a new, empty scratch directory."""
    return SilverTables(spark, make_scratch_path(spark, "silver"))
