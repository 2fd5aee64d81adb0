"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from matchlake.llm.inputs import read_corpus_table, tokenizer_file
from matchlake.llm.mixing import assign_cyclic_weights, plan_mix
from matchlake.llm.packing import pack_documents
from matchlake.llm.toxicity import ToxicityModel, fit_toxicity
from matchlake.llm.url_filter import ALLOW, BLOCK, Rule

NUM_NEIGHBOURS = 10
VECTOR_SCALE = 1024
QUERY_SAMPLE_INTERVAL = 100

URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)
# Hostname keywords that indicate advertising, adult content, gambling, drug sales or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    """Compute the targets and thresholds for the production source mix."""
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_PASSES
    )


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Return the production sequence pieces with token ``ids`` and an ``ids_crc32`` checksum."""
    pieces = pack_documents(documents, tokenizer_file(PACKING_TOKENIZER))
    return pieces.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "copy", "ids"),
    )
