"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
but the last return only the ``documents`` columns. Null text is treated as empty, null ids and
sources are treated as ordinary values, long texts are processed without truncation, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    isnull,
    length,
    lit,
    size,
    when,
)

from matchlake.llm import recipe
from matchlake.llm.inputs import DOCUMENT_COLUMNS, read_corpus_table
from matchlake.llm.mixing import compute_document_sizes, with_copy_counts
from matchlake.llm.simhash import drop_near_duplicates
from matchlake.llm.suffix_dedup import remove_repeats
from matchlake.llm.toxicity import score_toxicity
from matchlake.session import build_session
from matchlake.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    scored = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), recipe.train_toxicity_model(spark, sf_dir)
    )
    return scored.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to a single row, keeping the lowest document id.

    All null, empty and blank texts belong to one cluster.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop documents that become empty.

    Duplicate rows count as repeats of each other. Null and empty texts pass through unchanged,
    multi-byte characters are never split, and ``n_chars`` is recomputed for modified texts.
    """
    flagged = docs.select(*DOCUMENT_COLUMNS, isnull("text").alias("was_null"))
    passthrough_cols = ["lang", "source", "n_chars", "was_null"]
    deduped = remove_repeats(flagged, whole_characters=True, carry=passthrough_cols)
    deduped = deduped.select(
        "doc_id", "carried.*", "spans", col("kept").cast("string").alias("text")
    )
    is_unchanged = size("spans") == 0
    return deduped.filter(is_unchanged | (col("text") != "")).select(
        "doc_id",
        when(~col("was_null"), col("text")).alias("text"),
        "lang",
        "source",
        when(is_unchanged, col("n_chars")).otherwise(length("text")).alias("n_chars"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, returning zero, one or two copies of each.

    Copies keep their ``doc_id``. Rows with the same id and source get the same copy count.
    """
    mixed = with_copy_counts(
        docs.select(*DOCUMENT_COLUMNS),
        recipe.build_mix_plan(compute_document_sizes(docs)),
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return mixed.select(*DOCUMENT_COLUMNS, exploded_copies).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the pieces with their token ids.

    Every row is packed, including duplicates. Null or empty text yields only the end token.
    """
    return recipe.build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", keep_one_of_each_class),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the pieces, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
