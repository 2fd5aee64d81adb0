"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from matchlake.errors import JobError

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_SETTING = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The file is only read on the driver."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_SETTING)
    if not tokenizer_dir:
        raise JobError(f"Set {TOKENIZER_SETTING} to the folder that holds {filename}.")
    return os.path.join(tokenizer_dir, filename)
