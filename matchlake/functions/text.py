"""Column expressions for identifier checks, payload hashes and storage object names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, octet_length, sha2, when

# Path templates in the raw store, formatted with the ingest date and run id.
RUN_FOLDER_NAME = "match-details/ingest_date=%s/run_id=%s"
MANIFEST_NAME = "ingestion-runs/ingest_date=%s/run_id=%s.json"


def is_non_empty(column: str) -> Column:
    """Return whether a string column is neither null nor empty. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return when(is_non_empty(column), col(column))


def payload_digest() -> Column:
    """Return the lowercase hex SHA-256 of ``payload``, used to avoid shuffling the full text."""
    return sha2("payload", 256)


def payload_bytes() -> Column:
    """Return the size of ``payload`` in UTF-8 bytes."""
    return octet_length("payload").cast("bigint")


def match_object_name(match_id: Column | str) -> Column:
    """Return the canonical object name of a match in the write-once store."""
    return format_string("matches/match_id=%s.json", match_id)


def run_copy_object_name(match_id: Column | str) -> Column:
    """Return the object name of a run's copy of a match. Needs ``ingest_date`` and ``run_id``."""
    template = f"{RUN_FOLDER_NAME}/match_id=%s.json"
    return format_string(
        template, col("ingest_date").cast("string"), "run_id", match_id
    )


def manifest_object_name() -> Column:
    """Return the object name of a run's manifest. Needs ``ingest_date`` and ``run_id``."""
    return format_string(MANIFEST_NAME, col("ingest_date").cast("string"), "run_id")
