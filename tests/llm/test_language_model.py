"""Test the n-gram language model against a dictionary-based Kneser-Ney reference."""

from collections import Counter, defaultdict
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from landledger.llm import language_model, routed_lookups
from landledger.llm.hash_arrays import HashArrays, distinct_hashes, find_rows_and_counts
from landledger.llm.language_model import (
    estimate_discounts,
    load_language_model,
    hash_tokens,
    train_language_model,
)
from landledger.llm.perplexity import score_texts
from landledger.llm.queries import language_model_scores
from landledger.llm.support.array_files import ensure_local_path
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_with_edge_case_columns,
    make_corpus,
    make_random_text,
    read_sample_rows,
    with_edge_case_columns,
)

SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "unigram_log10", "log10")


def ngrams(text, order):
    tokens = ["begin"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def brute_force_scores(train_texts, rows, order):
    train_grams = [gram for text in train_texts for gram in ngrams(text, order)]
    raw_counts = {
        n: Counter(gram[-n:] for gram in train_grams) for n in range(1, order + 1)
    }
    counts = {order: raw_counts[order]}
    for n in range(1, order):
        continuations = Counter(gram[1:] for gram in raw_counts[n + 1])
        counts[n] = Counter(
            {
                g: raw_counts[n][g] if g[0] == "begin" else continuations[g]
                for g in continuations
            }
        )

    discounts = {}
    totals = Counter()
    backoff_mass = defaultdict(float)
    for n, table in counts.items():
        histogram = Counter(table.values())
        discounts[n] = (
            0,
            *estimate_discounts(histogram[1], histogram[2], histogram[3], histogram[4]),
        )
        for gram, count in table.items():
            totals[gram[:-1]] += count
            backoff_mass[gram[:-1]] += discounts[n][min(count, 3)]

    def probability(gram):
        if not gram:
            return 1 / (len(raw_counts[1]) + 1)
        lower_prob = probability(gram[1:])
        count = counts[len(gram)][gram]
        context = gram[:-1]
        discounted = count - discounts[len(gram)][min(count, 3)]
        return (
            (discounted + backoff_mass[context] * lower_prob) / totals[context]
            if totals[context]
            else lower_prob
        )

    for doc_id, text in rows:
        grams = ngrams(text, order)
        unigram_counts = [raw_counts[1][gram[-1:]] for gram in grams]
        baseline = sum(
            log10((count + 1) / (len(train_grams) + len(raw_counts[1]) + 1))
            for count in unigram_counts
        )
        score = sum(log10(probability(gram)) for gram in grams)
        yield doc_id, len(grams), sum(map(bool, unigram_counts)), baseline, score


def make_markov_texts(seed, count):
    """Generate texts in which each word's index is usually slightly above the previous one."""
    rng = Random(seed)
    for _ in range(count):
        steps = [int(rng.paretovariate(0.7)) for _ in range(rng.randrange(60))]
        yield " ".join(f"{rng.choice('Ww')}{index % 700}" for index in np.cumsum(steps))


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(100, 50, 0, 10)
        == estimate_discounts(100, 1, 90, 10)
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("varying_bits", [0, 3, 16, 64])
@pytest.mark.parametrize("n_keys", [0, 1, 4096])
def test_ranks_hashes_that_differ_only_in_low_bits(n_keys, varying_bits):
    keys = ~np.random.default_rng(1).integers(
        2**varying_bits, size=n_keys, dtype=np.uint64
    )
    unique_indices, ranks = distinct_hashes(keys)
    assert keys[unique_indices].tolist() == sorted(set(keys.tolist()))
    assert keys[unique_indices][ranks].tolist() == keys.tolist()


@pytest.mark.parametrize(("bucket_bits", "tail_bits"), [(0, 32), (3, 32), (3, 64)])
@pytest.mark.parametrize("n_keys", [1, 17, 50_000])
def test_hash_array_lookups_match_dict(tmp_path, n_keys, bucket_bits, tail_bits):
    rng = np.random.default_rng(n_keys)
    random_keys, missing_keys = rng.integers(2**64, size=(2, n_keys), dtype=np.uint64)
    same_slot_keys = np.arange(n_keys // 100, dtype=np.uint64) << (64 - tail_bits)
    keys = np.unique(np.concatenate([random_keys, same_slot_keys, ~same_slot_keys]))
    counts = rng.choice([1, 2, 300, 2**40], (len(keys), 2))
    table = HashArrays(tmp_path.as_uri(), bucket_bits, 2, tail_bits)
    buckets = table.bucket_of(keys)
    for bucket in np.unique(buckets):
        table.write(bucket, keys[buckets == bucket], counts[buckets == bucket])
    table.manifest = bytes([sum(1 << int(bucket) for bucket in set(buckets))])

    expected = dict(zip(keys.tolist(), counts.tolist()))
    lookup_keys = rng.permutation(np.concatenate([keys, keys, missing_keys]))
    rows, *actual = table.look_up(lookup_keys, find_rows_and_counts)
    assert np.transpose(actual).tolist() == [
        expected.get(key, [0, 0]) for key in lookup_keys.tolist()
    ]
    assert (rows > 0).tolist() == [key in expected for key in lookup_keys.tolist()]
    n_bytes = sum(file.stat().st_size for file in tmp_path.iterdir())
    assert n_bytes < (tail_bits / 8 + 2) * len(keys) + 20_000


@pytest.mark.parametrize(("order", "n_parts"), [(1, 6), (2, 1), (3, 6), (5, 2)])
def test_scores_match_brute_force_and_probabilities_sum_to_one(
    spark, monkeypatch, order, n_parts
):
    monkeypatch.setattr(language_model, "NGRAMS_PER_BUCKET", 500)
    train_texts = list(make_markov_texts(1, 300))
    model = train_language_model(
        make_corpus(spark, enumerate(train_texts)), order, n_parts=n_parts
    )
    rows = list(
        enumerate([*train_texts[:20], *make_markov_texts(2, 20), "never seen w1"])
    )
    scores = collect_sorted_rows(
        score_texts(make_corpus(spark, rows), model), *SCORE_COLUMNS
    )
    assert_same_rows(scores, brute_force_scores(train_texts, rows, order))

    hashes, lengths = hash_tokens(pa.array([*train_texts, "unknown"]))
    grams = model.ngrams_of(model.word_ids(hashes)[0], lengths)
    vocabulary = np.unique(grams[:, -1])
    for gram in grams[[0, 1, 7, 100, -1]]:
        completions = np.tile(gram, (len(vocabulary), 1))
        completions[:, -1] = vocabulary
        assert model.probabilities(completions).sum() == pytest.approx(1)


def test_saved_model_is_relocatable_and_penalizes_reversed_text(spark, tmp_path):
    train_docs = make_corpus(spark, enumerate(make_markov_texts(1, 1000)))
    train_language_model(train_docs, 3, str(tmp_path / "trained"), n_parts=1)
    with pytest.raises(FileExistsError):
        train_language_model(train_docs, 3, str(tmp_path / "trained"))
    model = load_language_model(
        spark, str((tmp_path / "trained").rename(tmp_path / "moved"))
    )

    text = max(make_markov_texts(2, 20), key=len)
    docs = make_corpus(spark, [(0, text), (1, " ".join(reversed(text.split())))])
    (_, forward), (_, backward) = collect_sorted_rows(
        score_texts(docs, model), "doc_id", "perplexity"
    )
    assert 5 * forward < backward

    arrays = model.ngrams[3].read(0)
    slots = np.split(arrays["tails"], arrays["directory"])
    assert all((tails[1:] > tails[:-1]).all() for tails in slots)
    assert not any(
        array.flags.owndata or array.flags.writeable for array in arrays.values()
    )


def test_large_model_limits_memory_mapped_files_per_task(
    spark, tmp_path, monkeypatch, tiny_batches
):
    monkeypatch.setattr(language_model, "NGRAMS_PER_BUCKET", 500)
    monkeypatch.setattr(routed_lookups, "MAX_SPAN_FILES", 4)
    train_texts = list(make_markov_texts(1, 300))
    model = train_language_model(
        make_corpus(spark, enumerate(train_texts)), 4, str(tmp_path), n_parts=2
    )
    assert model.n_bytes > 0 and len(list(tmp_path.rglob("*.arrow"))) > 200

    log_path = tmp_path / "mapped"
    original_read = HashArrays.read

    def read_spy(table, bucket):
        arrays = original_read(table, bucket)
        with log_path.open("a") as log_file:
            log_file.write(f"{len(table._mapped)}\n")
        return arrays

    monkeypatch.setattr(HashArrays, "read", read_spy)
    rows = list(
        enumerate([*train_texts[:40], *make_markov_texts(2, 40), "never seen w1"])
    )
    scores = collect_sorted_rows(
        score_texts(make_corpus(spark, rows), model, max_mapped_bytes=0), *SCORE_COLUMNS
    )
    assert_same_rows(scores, brute_force_scores(train_texts, rows, 4))
    assert max(map(int, log_path.read_text().split())) == 4
    assert (
        score_texts(make_corpus(spark, []), model, max_mapped_bytes=0).collect() == []
    )


def test_missing_model_file_fails_scoring_and_training(spark, tmp_path, monkeypatch):
    docs = make_corpus(spark, enumerate(make_markov_texts(1, 50)))
    train_language_model(docs, 2, str(tmp_path / "stored"), n_parts=1)
    next(tmp_path.glob("stored/*/ngrams-2/*.arrow")).unlink()
    with pytest.raises(PythonException, match="FileNotFoundError.*ngrams-2"):
        score_texts(
            docs, load_language_model(spark, str(tmp_path / "stored"))
        ).collect()

    original_completed = language_model._completed

    def delete_file_then_complete(*args):
        next(tmp_path.glob("new/*/contexts-1/*.arrow")).unlink()
        return original_completed(*args)

    monkeypatch.setattr(language_model, "_completed", delete_file_then_complete)
    with pytest.raises(FileNotFoundError, match="do all executors share it"):
        train_language_model(docs, 2, str(tmp_path / "new"), n_parts=1)


def test_remote_file_is_cached_locally_for_memory_mapping(spark, tmp_path):
    (tmp_path / "arrays").write_bytes(b"counts")
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    with pa.memory_map(ensure_local_path(remote_fs, "arrays")) as mapped_file:
        assert mapped_file.read() == b"counts"
    with pytest.raises(FileNotFoundError):
        ensure_local_path(remote_fs, "absent")


@pytest.mark.parametrize("trained", [True, False])
def test_handles_edge_case_rows(spark, trained):
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, make_random_text(Random(1), 60_000))]
    rows += [(None, "a b"), (30, "a b"), (30, "a b")]
    docs = with_edge_case_columns(make_corpus(spark, rows), "perplexity")
    model = train_language_model(docs if trained else make_corpus(spark, []))
    train_texts = [text for _, text in rows if trained]
    for max_mapped_bytes in (model.n_bytes, model.n_bytes - 1):
        scores = collect_with_edge_case_columns(
            score_texts(docs, model, max_mapped_bytes), *SCORE_COLUMNS
        )
        assert_same_rows(scores, brute_force_scores(train_texts, rows, 3))


def test_query_excludes_held_out_documents_from_training(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    result = language_model_scores(spark, sample_dir).toArrow()
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    train_texts = [text for doc_id, text in rows if not held_out[doc_id]]
    n_tokens = sum(len(ngrams(text, 1)) for text in train_texts)
    assert dict(collect_sorted_rows(result, "doc_id", "held_out")) == held_out
    assert set(result["train_tokens"].to_pylist()) == {n_tokens}
    scores = collect_sorted_rows(
        result, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert_same_rows(scores, brute_force_scores(train_texts, rows, 3))
