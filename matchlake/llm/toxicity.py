"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013). Per-feature learning rates let it
learn rare slurs as quickly as common words, and L1 regularization zeroes nearly all weights, which
keeps the broadcast model small. Weights are non-negative, so an insult cannot be hidden by padding
it with harmless text.

Stem features generalize to word endings not seen in training. Hashes are wide and each text takes
the score of its most toxic passage, so length alone does not make a text score as toxic.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    length,
    lit,
    lower,
    pmod,
    xxhash64,
)

from matchlake.llm.batches import (
    Batches,
    document_id,
    iter_groups,
    add_package_to_worker_path,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
    sorted_distinct,
    split_text_batches,
    encode_utf8,
)
from matchlake.llm.words import GOLDEN_RATIO, TokenizedTexts, mix_bits
from matchlake.sources.scratch import materialize, materialized

HASH_BITS = 40
REJECT_THRESHOLD = 0.5
PASSAGE_WORDS = 1024

# Word offsets of each phrase feature: bigrams, trigrams and skip-grams.
PHRASE_SHAPES = ((0, 1), (0, 1, 2), (0, 2), (0, 3))
# A stem is a fixed-length word prefix. Two equal stems within STEM_GAP words form a skip-gram.
STEM_LENGTHS = (3, 4, 5, 6)
STEM_GAP = 128

# Words and stems hash below this index, and phrases above it.
_PHRASE_FEATURE_OFFSET = 1 << (HASH_BITS - 1)
_INTERCEPT_FEATURE = 1 << HASH_BITS
_PREFILTER_SLOTS = 1 << 20
# The low bits of a sort key hold the word index. No text has enough words to overflow them.
_WORD_INDEX_MASK = np.uint64((1 << 30) - 1)
# Fixed-point unit for summing weights, so rounding errors do not carry over between texts.
_WEIGHT_UNIT = 2.0**-32

# The starting word index and feature hash of each feature occurrence.
Occurrences = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and size limits.

    At most ``max_examples`` labelled documents are sampled by id hash and partitioned into shards
    of about ``shard_bytes``. One task trains each shard, the weights are averaged, and the model
    keeps the ``max_weights`` largest. Phrases are scaled by ``phrase_value`` relative to words,
    so a phrase gets a weight only where its words alone do not explain the labels.
    """

    max_examples: int = 50_000
    max_weights: int = 1 << 20
    shard_bytes: int = 24 << 20
    epochs: int = 6
    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    smoothing: float = 2.0
    phrase_value: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: feature hashes in ascending order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``toxic``) and the ``text`` of their ``documents``.

    Null labels and labels with a null or unknown id are ignored. Duplicate rows are removed, and
    an id with conflicting labels is treated as toxic. With no training examples, the model gives
    every text the same score below 0.5.
    """
    valid_labels = (
        labels.select(document_id(), (col("toxic").cast("int") == 1).alias("toxic"))
        .filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select(document_id()), "doc_id", "left_semi")
    )
    valid_labels = materialize(
        valid_labels.withColumn("draw", xxhash64("doc_id")), "labels"
    )
    downsampled = valid_labels.filter(
        col("draw") % max(1, valid_labels.count() // (2 * training.max_examples)) == 0
    )
    training_labels = downsampled.orderBy("draw", "doc_id").limit(training.max_examples)
    texts = documents.select(document_id(), encode_utf8(lower("text")))
    examples = texts.join(broadcast(training_labels), "doc_id").distinct()
    examples = examples.select(
        xxhash64("utf8", "doc_id").alias("order"), "utf8", "toxic"
    )
    with materialized(examples, "examples") as stored_examples:
        total_bytes = stored_examples.agg(F.sum(length("utf8"))).first()[0] or 1
        num_shards = math.ceil(total_bytes / training.shard_bytes)
        sharded = (
            stored_examples.withColumn(
                "shard", pmod("order", lit(num_shards)).cast("int")
            )
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("shard", "order")
        )
        shard_weights = map_batches(
            sharded, partial(_fit_shards, training), "feature long, weight double"
        )
        mean_weight = (F.sum(col("weight").cast("decimal(18, 9)")) / num_shards).cast(
            "double"
        )
        averaged = shard_weights.groupBy("feature").agg(mean_weight.alias("weight"))
        ranked = averaged.orderBy(
            col("feature") != _INTERCEPT_FEATURE, desc("weight"), "feature"
        )
        top_weights = (
            ranked.limit(training.max_weights + 1).toArrow().sort_by("feature")
        )
    features = top_weights["feature"].to_numpy()
    weights = top_weights["weight"].to_numpy()
    bias = float(weights[-1]) if len(weights) else -1.0
    return ToxicityModel(features[:-1], weights[:-1].astype(np.float32), bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the whole ``text``, and a ``predicted`` label.

    The score is the maximum over a sliding window of ``PASSAGE_WORDS`` words. No shuffle is
    needed. Null and empty texts get the intercept-only score, duplicate rows are preserved, and
    existing ``score`` or ``predicted`` columns are replaced.
    """
    add_package_to_worker_path(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _FeatureIndex(broadcast_model.value.features)
        weights = broadcast_model.value.weights
        for texts in batches:
            word_batches = _iter_word_batches([pa.record_batch({"utf8": texts})])
            margins = np.concatenate(
                [_compute_margins(words, index, weights) for words in word_batches]
            )
            yield pa.array(
                0.5 + 0.5 * np.tanh((margins + broadcast_model.value.bias) / 2)
            )

    # Mark the UDF non-deterministic so that a filter on the score does not evaluate it twice.
    scored = documents.withColumn(
        "score", predict_probability.asNondeterministic()(encode_utf8(lower("text")))
    )
    return scored.withColumn(
        "predicted", (col("score") >= REJECT_THRESHOLD).cast("int")
    )


class _FeatureIndex:
    """Sorted feature hashes, with a low-bit prefilter that skips binary search for most misses."""

    def __init__(self, features: np.ndarray):
        self.features = np.append(features, _INTERCEPT_FEATURE)
        self.sieve = np.zeros(_PREFILTER_SLOTS, bool)
        self.sieve[features & (_PREFILTER_SLOTS - 1)] = True

    def find(
        self, words: TokenizedTexts, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) pairs of indexed features."""
        return self._listed(*_deduplicate_features(self._sieved(words), text_idx))

    def locate(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's starting word index and feature index, sorted by feature index."""
        word_idx, feature_idx = self._listed(
            *map(np.concatenate, zip(*self._sieved(words)))
        )
        stride = words.text_cuts[-1] + 1
        feature_idx, word_idx = np.divmod(
            sorted_distinct(feature_idx * stride + word_idx), stride
        )
        return word_idx, feature_idx

    def _sieved(self, words: TokenizedTexts) -> Iterator[Occurrences]:
        for word_idx, features in _extract_hashed_features(words):
            candidates = np.flatnonzero(
                self.sieve.take(features & (_PREFILTER_SLOTS - 1))
            )
            yield word_idx[candidates], features[candidates]

    def _listed(
        self, source_idx: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        feature_idx = self.features.searchsorted(features)
        is_indexed = self.features[feature_idx] == features
        return source_idx[is_indexed], feature_idx[is_indexed]


def _iter_word_batches(batches: Batches) -> Iterator[TokenizedTexts]:
    return (TokenizedTexts.of(batch["utf8"]) for batch in split_text_batches(batches))


def _extract_hashed_features(words: TokenizedTexts) -> Iterator[Occurrences]:
    """Yield word features, then stems and their skip-grams by length, then phrases by shape."""

    def to_feature_hashes(hashes: np.ndarray) -> np.ndarray:
        return (mix_bits(hashes) >> np.uint64(65 - HASH_BITS)).view(np.int64)

    hashes, text_idx = words.hashes(), words.texts()
    yield np.arange(len(hashes)), to_feature_hashes(hashes)
    for word_idx, stems in words.stems(STEM_LENGTHS):
        yield word_idx, to_feature_hashes(stems)
        keys = np.sort(stems & ~_WORD_INDEX_MASK | word_idx.view(np.uint64))
        pairs = np.flatnonzero(np.diff(keys) <= STEM_GAP)
        first, second = (keys[[pairs, pairs + 1]] & _WORD_INDEX_MASK).view(np.int64)
        same_text = text_idx[first] == text_idx[second]
        yield first[same_text], to_feature_hashes(
            keys[pairs[same_text]] | _WORD_INDEX_MASK
        )
    for shape_id, shape in enumerate(PHRASE_SHAPES, 1):
        count = max(0, len(hashes) - shape[-1])
        phrases = np.full(count, shape_id, np.uint64)
        for offset in shape:
            phrases = phrases * GOLDEN_RATIO + hashes[offset : offset + count]
        word_idx = np.flatnonzero(text_idx[:count] == text_idx[shape[-1] :])
        yield word_idx, to_feature_hashes(phrases[word_idx]) + _PHRASE_FEATURE_OFFSET


def _deduplicate_features(
    occurrences: Iterable[Occurrences], text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature hash) pairs, given the text index of each word."""
    keys = [
        text_idx[word_idx] << HASH_BITS | features for word_idx, features in occurrences
    ]
    keys = sorted_distinct(np.concatenate(keys))
    return keys >> HASH_BITS, keys & (_INTERCEPT_FEATURE - 1)


def _compute_margins(
    words: TokenizedTexts, index: _FeatureIndex, weights: np.ndarray
) -> np.ndarray:
    """Return each text's maximum sum of feature weights over all sliding windows.

    An occurrence adds its weight to the windows in which it is the feature's first occurrence.
    Those windows start in a contiguous range, so one prefix sum gives all window totals. Weights
    are non-negative, so only windows that start at an occurrence need to be checked.
    """
    word_idx, feature_idx = index.locate(words)
    text_idx = words.texts()[word_idx]
    after_previous = np.where(run_start_mask(feature_idx), 0, np.roll(word_idx, 1) + 1)
    earliest_starts = np.maximum.reduce(
        [word_idx - PASSAGE_WORDS + 1, words.text_cuts[text_idx], after_previous]
    )
    quantized_weights = np.rint(weights[feature_idx] / _WEIGHT_UNIT).astype(np.int64)
    deltas = np.zeros(words.text_cuts[-1] + 1, np.int64)
    np.add.at(deltas, earliest_starts, quantized_weights)
    np.subtract.at(deltas, word_idx + 1, quantized_weights)
    max_sums = np.zeros(len(words.text_cuts) - 1, np.int64)
    np.maximum.at(max_sums, text_idx, deltas.cumsum()[word_idx])
    return max_sums * _WEIGHT_UNIT


def _fit_shards(training: TrainingConfig, batches: Batches) -> Batches:
    """Train one model per shard, indexing only features from toxic texts to limit memory use."""
    for _, shard in iter_groups(batches, "shard"):
        index = _FeatureIndex(_find_shared_features(shard.filter(shard["toxic"])))
        examples, labels = (
            list(_iter_examples(shard, index)),
            shard["toxic"].to_pylist(),
        )
        ratios = _compute_log_count_ratios(index.features, examples, labels, training)
        examples = [feature_idx[ratios[feature_idx] > 0] for feature_idx in examples]
        feature_idx, weights = _train_ftrl(examples, labels, ratios, training)
        yield pa.record_batch(
            {"feature": index.features[feature_idx], "weight": weights.tolist()}
        )


def _find_shared_features(texts: pa.Table) -> np.ndarray:
    """Return features that occur in at least two texts. Others would only overfit one text."""
    batch_features = [
        _deduplicate_features(_extract_hashed_features(words), words.texts())[1]
        for words in _iter_word_batches(texts.to_batches())
    ]
    features = np.concatenate([np.empty(0, np.int64), *batch_features])
    features.sort()
    return sorted_distinct(features[~run_start_mask(features)])


def _iter_examples(shard: pa.Table, index: _FeatureIndex) -> Iterator[np.ndarray]:
    """Yield each text's feature indices in ascending order, with the intercept last."""
    for words in _iter_word_batches(shard.to_batches()):
        text_idx, feature_idx = index.find(words, words.texts())
        for example in np.split(
            feature_idx, text_idx.searchsorted(np.arange(1, len(words.text_cuts) - 1))
        ):
            yield np.append(example, len(index.features) - 1).astype(np.int32)


def _compute_log_count_ratios(
    features: np.ndarray,
    examples: list[np.ndarray],
    labels: list[bool],
    training: TrainingConfig,
) -> np.ndarray:
    """Return the log ratio of each feature's frequency in toxic versus non-toxic texts.

    This scaling (Wang and Manning, 2012) finds discriminative words from a few hundred examples.
    """
    toxic_prior = (sum(labels) + 1) / (len(labels) + 2)
    rates = np.full((2, len(features)), training.smoothing, np.float32)
    for feature_idx, label in zip(examples, labels):
        rates[int(label), feature_idx] += 1 / (
            toxic_prior if label else 1 - toxic_prior
        )
    ratios = np.log(rates[1] / rates[0])
    ratios[features >= _PHRASE_FEATURE_OFFSET] *= training.phrase_value
    ratios[-1] = 1
    return ratios


def _train_ftrl(
    examples: list[np.ndarray],
    labels: list[bool],
    feature_values: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Run online FTRL-proximal and return the active feature indices and their weights.

    ``z`` and ``n`` are the accumulators from McMahan et al. (2013). The intercept is always last,
    is exempt from L1 shrinkage and may be negative.
    """
    z, n = np.zeros((2, len(feature_values)), np.float32)

    def compute_weights(z_i: np.ndarray, sqrt_n_i: np.ndarray) -> np.ndarray:
        thresholded = (-z_i - training.l1).clip(min=0)
        thresholded[-1] = -z_i[-1]
        return thresholded / ((training.beta + sqrt_n_i) / training.alpha + training.l2)

    for _ in range(training.epochs):
        for idx, label in zip(examples, labels):
            x_i, z_i, sqrt_n_i = (
                feature_values.take(idx),
                z.take(idx),
                np.sqrt(n.take(idx)),
            )
            weights = compute_weights(z_i, sqrt_n_i)
            gradient = x_i * (0.5 + 0.5 * math.tanh((weights * x_i).sum() / 2) - label)
            n[idx] = new_n_i = sqrt_n_i * sqrt_n_i + gradient * gradient
            z[idx] = (
                z_i
                + gradient
                - (np.sqrt(new_n_i) - sqrt_n_i) / training.alpha * weights
            )
    active = np.append(np.flatnonzero(z[:-1] < -training.l1), len(feature_values) - 1)
    return (
        active,
        compute_weights(z[active], np.sqrt(n[active])) * feature_values[active],
    )
