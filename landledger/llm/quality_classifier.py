"""Text quality classifier: a small neural network over pooled random-indexing word vectors.

Random indexing (Kanerva et al., 2000) assigns each word a sparse random *index vector* and sums the
index vectors of its neighbours across the corpus, in a single unsupervised pass. Words are hashed
into a fixed number of rows, so the size of the vector table is independent of the corpus.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.network import Network, fit_network
from landledger.llm.support.arrays import to_list_array, parent_indices
from landledger.llm.support.corpus import map_text_chunks
from landledger.llm.support.shuffles import count_over_corpus
from landledger.llm.support.words import Words

VECTOR_ROWS = 2**16
DIMENSIONS = 64
INDEX_SIGNS = np.array([1, -1, 1, -1], np.int32)
CONTEXT_WORDS = 2
WORDS_PER_BATCH = 2**12
N_FEATURES = 2 * DIMENSIONS + 3


@dataclass(frozen=True)
class QualityClassifier:
    """Broadcast word vectors (16 MB) and the network that scores their pooled features."""

    vectors: Broadcast
    network: Network


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityClassifier:
    """Train word vectors on all texts and fit the network on ``labels`` (``doc_id``, ``quality``).

    Samples at most ``max_examples`` labelled documents by id hash; duplicate rows count once.
    Labels that are null, are not 0 or 1, conflict with each other or have no matching document are
    ignored. With no labels, every text scores 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs, seed))
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_examples)
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        features = pool_word_vectors(texts, vectors.value).astype(np.float32)
        return to_list_array(features.ravel(), np.arange(len(texts) + 1) * N_FEATURES)

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("features", map_text_chunks(extract_features, "array<float>"))
        .groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    network = fit_network(features.astype(float), examples["label"].to_numpy(), seed)
    return QualityClassifier(vectors, network)


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, computed from the text alone.

    Null and empty texts are scored on an all-zero feature vector.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            classifier.network.probabilities(
                pool_word_vectors(texts, classifier.vectors.value)
            )
        )

    return docs.withColumn("score", map_text_chunks(score_batch, "double"))


def learn_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Learn a unit vector per hash bucket, weighting its context sum and index vector equally.

    The context sum makes words with similar neighbours similar; the index keeps them distinct.
    """
    shape = len(INDEX_SIGNS), VECTOR_ROWS
    index_dims = np.random.default_rng(seed).integers(
        DIMENSIONS, size=shape, dtype=np.uint8
    )

    def accumulate_contexts(context_sums: np.ndarray, texts: pa.Array) -> None:
        words = Words.of(texts)
        vector_indices = get_vector_indices(words)
        text_ids = parent_indices(words.counts)
        for distance in range(1, CONTEXT_WORDS + 1):
            is_same_text = text_ids[distance:] == text_ids[:-distance]
            left = vector_indices[:-distance][is_same_text]
            right = vector_indices[distance:][is_same_text]
            for row_offsets, neighbours in (left * DIMENSIONS, right), (
                right * DIMENSIONS,
                left,
            ):
                for dims, sign in zip(index_dims, INDEX_SIGNS):
                    np.add.at(context_sums, row_offsets + dims[neighbours], sign)

    context_vectors = count_over_corpus(
        docs, VECTOR_ROWS * DIMENSIONS, accumulate_contexts
    )
    context_vectors = context_vectors.astype(np.float32).reshape(
        VECTOR_ROWS, DIMENSIONS
    )
    index_vectors = np.zeros_like(context_vectors)
    for dims, sign in zip(index_dims, INDEX_SIGNS):
        index_vectors[np.arange(VECTOR_ROWS), dims] += sign
    return _unit(_unit(context_vectors) + _unit(index_vectors))


def get_vector_indices(words: Words) -> np.ndarray:
    """Return each word's vector index. Case and punctuation are preserved as quality signals."""
    return words.hashes().view(np.int64) & (VECTOR_ROWS - 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into one feature row.

    The features are the vectors' mean and standard deviation, the mean similarity of adjacent
    words, the fraction of distinct vectors, and the log word count.
    """
    words = Words.of(texts)
    vector_indices = get_vector_indices(words)
    sums, squares = np.zeros((2, len(texts), DIMENSIONS))
    similarity, distinct = np.zeros((2, len(texts), 1))
    for text_id, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        distinct[text_id] = np.count_nonzero(
            np.diff(np.sort(vector_indices[start:stop]))
        ) + (stop > start)
        for offset in range(start, stop, WORDS_PER_BATCH):
            extended_batch = vectors.take(
                vector_indices[offset : min(offset + WORDS_PER_BATCH + 1, stop)], axis=0
            )
            batch = extended_batch[:WORDS_PER_BATCH]
            sums[text_id] += np.einsum("wd->d", batch)
            squares[text_id] += np.einsum("wd,wd->d", batch, batch)
            similarity[text_id] += np.einsum(
                "wd,wd->", extended_batch[1:], extended_batch[:-1]
            )
    counts = words.counts[:, None]
    means, squares, similarity, distinct = (
        total / np.maximum(counts, 1) for total in (sums, squares, similarity, distinct)
    )
    std_devs = np.sqrt(np.maximum(squares - means**2, 0))
    return np.hstack([means, std_devs, similarity, distinct, np.log1p(counts)])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
