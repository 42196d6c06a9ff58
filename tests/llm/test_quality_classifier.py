"""Test the quality classifier's word vectors, neural network and accuracy on held-out labels."""

from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from landledger.llm import quality_classifier, queries
from landledger.llm.network import (
    FEATURE_LIMIT,
    WEIGHT_PENALTY,
    fit_network,
    fit_temperature,
)
from landledger.llm.quality_classifier import (
    DIMENSIONS,
    VECTOR_ROWS,
    learn_word_vectors,
    pool_word_vectors,
    score_quality,
    train_quality_classifier,
    get_vector_indices,
)
from landledger.llm.queries import quality_scores
from landledger.llm.support.words import Words
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_with_edge_case_columns,
    make_corpus,
    make_random_text,
    read_sample_rows,
    with_edge_case_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_words_in_same_context_get_similar_vectors(spark):
    texts = [f"the small {pet} sleeps well" for pet in ("cat", "dog")] + [
        "pay your tax by june"
    ]
    vectors = learn_word_vectors(make_corpus(spark, enumerate(texts * 3)))
    cat, dog, tax = vectors[get_vector_indices(Words.of(pa.array(["cat dog tax"])))]
    assert cat @ dog > 0.3 + cat @ tax
    assert np.array_equal(
        vectors, learn_word_vectors(make_corpus(spark, enumerate(sorted(texts * 3))))
    )


def test_pooling_does_not_truncate_long_text():
    vectors = np.random.default_rng(1).normal(size=(VECTOR_ROWS, DIMENSIONS))
    texts = pa.array(["", make_random_text(Random(1), 10_000)])
    indices = get_vector_indices(Words.of(texts))
    embeddings = vectors[indices]
    extra_features = [
        (embeddings[1:] * embeddings[:-1]).sum() / 10_000,
        len(set(indices)) / 10_000,
        np.log(10_001),
    ]
    empty_features, long_features = pool_word_vectors(texts, vectors)
    assert long_features == pytest.approx(
        [*embeddings.mean(axis=0), *embeddings.std(axis=0), *extra_features]
    )
    assert not empty_features.any()


def test_network_learns_nonlinear_boundary_and_gradients_match_finite_differences():
    features = np.random.default_rng(1).normal(size=(3000, 2))
    targets = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = fit_network(features[:2000], targets[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == targets[2000:]) > 0.95
    )

    def compute_loss():
        logits = network.logits(features[:20])
        squared_norm = (network.hidden_weights**2).sum() + (
            network.output_weights**2
        ).sum()
        log_loss = np.mean(np.logaddexp(0, logits) - targets[:20] * logits)
        return log_loss + WEIGHT_PENALTY * squared_norm / 2

    hidden_unit = np.abs(network.output_weights).argmax()
    gradients = network.gradients(features[:20], targets[:20])
    for parameter, gradient in zip(network.parameters(), gradients):
        base_loss = compute_loss()
        index = hidden_unit % parameter.size
        parameter.flat[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[index], abs=1e-5
        )


@pytest.mark.parametrize("overconfidence", [0.5, 3])
def test_temperature_scaling_corrects_miscalibration(overconfidence):
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(logits * overconfidence, targets) == pytest.approx(
        overconfidence, 0.06
    )


def test_handles_edge_case_rows_and_labels(spark, monkeypatch):
    recorded_targets = []

    def fit_network_spy(features, targets, seed):
        recorded_targets.append(sorted(targets))
        return fit_network(features, targets, seed)

    monkeypatch.setattr(quality_classifier, "fit_network", fit_network_spy)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_random_text(Random(1), 200_000)),
        (None, "word"),
        (3, "word"),
    ]
    docs = with_edge_case_columns(make_corpus(spark, rows), "score")
    label_rows = [
        (0, 0),
        (3, 1),
        (3, 1),
        (20, 1),
        (4, None),
        (5, 0),
        (5, 1),
        (6, 7),
        (99, 0),
        (None, 0),
    ]
    classifier = train_quality_classifier(docs, labels(spark, label_rows))
    scores = collect_with_edge_case_columns(
        score_quality(docs, classifier), "doc_id", "score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[3] == pytest.approx(
        scores[None]
    )
    assert scores[0] < 0.5 < scores[3]

    train_quality_classifier(docs, labels(spark, label_rows), max_examples=2)
    no_label_classifier = train_quality_classifier(docs, labels(spark, []))
    assert recorded_targets[0] == [0, 1, 1] and [
        len(targets) for targets in recorded_targets
    ] == [3, 2, 0]
    assert {
        row.score
        for row in score_quality(docs, no_label_classifier).select("score").collect()
    } == {0.5}


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, ensemble_dir):
    true_labels = dict(read_sample_rows(ensemble_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, ensemble_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    eval_rows = [
        (true_labels[row.doc_id], row.score, row.predicted) for row in held_out
    ]
    targets, scores, predicted = np.array(eval_rows).T
    assert (
        predicted[targets == 1].mean() > 0.98 and predicted[targets == 0].mean() < 0.1
    )
    assert np.mean((scores - targets) ** 2) < 0.015


def reference_word_vectors(documents):
    """Compute random indexing vectors word by word, given documents as lists of vector indices."""
    positions = np.random.default_rng(0).integers(
        DIMENSIONS, size=(4, VECTOR_ROWS), dtype=np.uint8
    )
    index_vectors = {
        index: np.bincount(positions[:, index], [1, -1, 1, -1], DIMENSIONS)
        for index in set().union(*documents)
    }
    context_vectors = defaultdict(lambda: np.zeros(DIMENSIONS))
    for indices in documents:
        for i, index in enumerate(indices):
            for neighbour in indices[max(i - 2, 0) : i] + indices[i + 1 : i + 3]:
                context_vectors[index] += index_vectors[neighbour]

    def normalize(vector):
        return vector / max(np.linalg.norm(vector), 1e-9)

    return {
        i: normalize(normalize(context_vectors[i]) + normalize(index_vectors[i]))
        for i in index_vectors
    }


def reference_score(indices, vectors, network):
    embeddings = np.array([vectors[index] for index in indices])
    n = len(indices)
    extra_features = (
        (embeddings[1:] * embeddings[:-1]).sum() / n,
        len(set(indices)) / n,
        np.log(n + 1),
    )
    features = np.array(
        [*embeddings.mean(axis=0), *embeddings.std(axis=0), *extra_features]
    )
    inputs = ((features - network.centre) / network.spread).clip(
        -FEATURE_LIMIT, FEATURE_LIMIT
    )
    hidden = (inputs @ network.hidden_weights + network.hidden_bias).clip(min=0)
    logit = hidden @ network.output_weights + network.output_bias.item()
    return 1 / (1 + np.exp(-logit / network.temperature))


def test_query_matches_reference_scores(spark, sample_dir, monkeypatch):
    classifiers = []

    def train_spy(*args):
        classifiers.append(train_quality_classifier(*args))
        return classifiers[0]

    monkeypatch.setattr(queries, "train_quality_classifier", train_spy)
    scores = dict(
        collect_sorted_rows(quality_scores(spark, sample_dir), "doc_id", "score")
    )
    texts = dict(read_sample_rows(sample_dir))
    documents = {
        i: get_vector_indices(Words.of(pa.array([text]))).tolist()
        for i, text in texts.items()
    }
    vectors = reference_word_vectors(documents.values())
    expected = {
        i: reference_score(indices, vectors, classifiers[0].network)
        for i, indices in documents.items()
    }
    assert scores == pytest.approx(expected, abs=1e-3)
