"""Helpers for plain Parquet tables. Input tables are stored at ``<data_dir>/<name>.parquet``."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from matchlake.sources.filesystem import FileSystem
from matchlake.sources.schemas import INPUT_TABLES, Columns, to_ddl


def read_parquet(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(to_ddl(columns)).parquet(path)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional input table exists in ``data_dir``."""
    return FileSystem(spark, data_dir).exists(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table at ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object], schema: str
) -> DataFrame:
    """Create a one-row DataFrame from JSON-serializable values without starting a Python worker."""
    row = from_json(lit(json.dumps(values)), schema).alias("row")
    return spark.range(0, 1, numPartitions=1).select(row).select("row.*")


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame whose plan lets the optimizer eliminate joins and unions on it."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
