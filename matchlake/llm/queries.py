"""Queries that run each corpus operator on its full input table with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from matchlake.llm import recipe
from matchlake.llm.embedding_dedup import find_embedding_components
from matchlake.llm.inputs import read_corpus_table, tokenizer_file
from matchlake.llm.licenses import scan_licenses
from matchlake.llm.mixing import compute_document_sizes, with_copy_counts
from matchlake.llm.simhash import find_simhash_components
from matchlake.llm.suffix_dedup import remove_repeats
from matchlake.llm.token_counts import UnigramVocabulary, count_tokens
from matchlake.llm.top_k import quantize, find_top_k_inner_products
from matchlake.llm.toxicity import score_toxicity
from matchlake.llm.url_filter import filter_pages, build_seed_hosts


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vector = quantize(col("embedding"), recipe.VECTOR_SCALE)
    vectors = embeddings.select("vec_id", vector.alias("vector"))
    queries = vectors.filter(col("vec_id") % recipe.QUERY_SAMPLE_INTERVAL == 0)
    return find_top_k_inner_products(queries, vectors, recipe.NUM_NEIGHBOURS)


TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its matching URL rule, falling back to its host's links."""
    pages = read_corpus_table(spark, data_dir, "pages")
    seed_hosts = build_seed_hosts(pages, recipe.URL_RULES, recipe.BLOCKED_HOST_WORDS)
    return filter_pages(pages, recipe.URL_RULES, seed_hosts)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate component."""
    components = find_simhash_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and BPE token counts using a 32k vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(recipe.COUNTING_VOCABULARY)
    )
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, with_bpe=True
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(texts, recipe.train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes and return per-document stats and a hash of the kept text."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, detected by explicit mention or by notice text.

    ``score`` is the highest containment among the matching templates, or 0 if none match.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    mentioned_labels = col("mentions.label")
    matched_labels = F.filter("matches", lambda match: match["closest"])["label"]
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(mentioned_labels).alias("base_labels"),
        format_labels(concat(mentioned_labels, matched_labels)).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return recipe.build_packed_pieces(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("copy", "ids")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component (same label, cosine similarity >= 0.98)."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reach.vec_id, other FROM reach JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a weighted mix 1.5 times the corpus size."""
    sizes = compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed = with_copy_counts(sizes, recipe.build_mix_plan(sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
