import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchlake.queries.index import all_queries
from matchlake.session import build_session
from matchlake.sources.schemas import INPUT_TABLES
from tests.awkward_tables import write_edge_case_tables
from tests.builders import make_arrow_table
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session for small inputs, with a non-UTC time zone to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("matchlake tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return lambda scale_factor: str(
        Path(os.environ["TEST_DATA_DIR"], f"sf{scale_factor}")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=7)
    return str(data_dir)


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a named query on the given rows. Omitted tables are empty."""

    def run_query(query_name, **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for name, columns in INPUT_TABLES.items():
            pq.write_table(
                make_arrow_table(columns, tables.get(name, [])),
                data_dir / f"{name}.parquet",
            )
        return collect_sorted_rows(all_queries()[query_name](spark, str(data_dir)))

    return run_query
