"""Score texts with a stored language model.

The model grows with its corpus, so the lookup strategy depends on its size, much like choosing
between a broadcast join and a shuffle join. Every worker memory-maps a small model in full, which
avoids a shuffle. For a large model, first the words and then the n-grams are shuffled to the tasks
that map their partition of it; see ``routed_lookups``. Both strategies run the same two steps and
produce the same scores.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.hash_arrays import SearchFn, find_counts, find_rows_and_counts
from landledger.llm.language_model import CHUNK_BYTES, LanguageModel, hash_tokens
from landledger.llm.routed_lookups import map_chunks
from landledger.llm.support.arrays import lengths_to_offsets, to_struct_array
from landledger.llm.support.corpus import (
    map_text_chunks,
    iter_text_chunks,
    with_struct_fields,
)
from landledger.llm.support.shuffles import checkpoint_and_clean_shuffles
from landledger.storage.scratch import staged

SCORE_NAMES = ("n_tokens", "n_known", "unigram_log10", "log10", "perplexity")
SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_log10 double, log10 double, perplexity double"
)

# The largest model expected to fit in every machine's page cache.
MAX_MAPPED_BYTES = 2 * 2**30

CHUNK_SCHEMA = "chunk long, keys array<binary>, lengths array<long>"
HASHED_CHUNK_SCHEMA = f"{CHUNK_SCHEMA}, hashes binary"
TOKEN_ID_CHUNK_SCHEMA = (
    f"{CHUNK_SCHEMA}, ids binary, n_known array<long>, unigram_log10 array<double>"
)


def score_texts(
    docs: DataFrame, model: LanguageModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Add each text's ``log10`` probability, its ``perplexity`` per token, and its ``n_tokens``.

    ``n_known`` counts the tokens seen in training, and ``unigram_log10`` is a baseline with add-one
    smoothing. Rows are scored independently; a null or empty text has only the end-of-text token.
    A model larger than ``max_mapped_bytes`` is never memory-mapped in full by one worker. The job
    fails if a required model file is missing.
    """
    if model.n_bytes > max_mapped_bytes:
        return _score_with_shuffle(docs, model)

    def score_chunk(texts: pa.Array) -> pa.Array:
        hashes, lengths = hash_tokens(texts)
        ids, *unigram_stats = _lookup_token_ids(
            model, hashes, lengths, find_rows_and_counts
        )
        return to_struct_array(
            **_compute_scores(model, ids, lengths, *unigram_stats, find_counts)
        )

    return with_struct_fields(
        docs,
        map_text_chunks(score_chunk, SCORES_SCHEMA, chunk_bytes=CHUNK_BYTES),
        SCORE_NAMES,
    )


def _lookup_token_ids(
    model: LanguageModel, hashes: np.ndarray, lengths: np.ndarray, search: SearchFn
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids, along with ``n_known`` and ``unigram_log10`` for each text."""
    ids, counts = model.word_ids(hashes, search)
    sum_per_text = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
    smoothed_probs = (counts + 1) / (model.n_tokens + model.n_types + 1)
    return (
        ids,
        sum_per_text(counts > 0, dtype=np.int64),
        sum_per_text(np.log10(smoothed_probs)),
    )


def _compute_scores(
    model: LanguageModel,
    ids: np.ndarray,
    lengths: np.ndarray,
    n_known: np.ndarray,
    unigram_log10: np.ndarray,
    search: SearchFn,
) -> dict[str, np.ndarray]:
    probabilities = model.probabilities(model.ngrams_of(ids, lengths), search)
    log10 = np.add.reduceat(np.log10(probabilities), lengths_to_offsets(lengths)[:-1])
    perplexity = 10 ** (-log10 / lengths)
    return dict(zip(SCORE_NAMES, (lengths, n_known, unigram_log10, log10, perplexity)))


def _score_with_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score one bucket of texts at a time, since shuffled n-gram keys are larger than the text."""

    def lookup_chunk_ids(row: dict, search: SearchFn) -> pa.Table:
        hashes = np.frombuffer(row["hashes"], np.uint64)
        ids, n_known, unigram_log10 = _lookup_token_ids(
            model, hashes, np.array(row["lengths"]), search
        )
        passthrough_fields = {
            name: value for name, value in row.items() if name != "hashes"
        }
        lookup_fields = {
            "ids": ids.tobytes(),
            "n_known": n_known,
            "unigram_log10": unigram_log10,
        }
        return pa.Table.from_pylist([passthrough_fields | lookup_fields])

    def score_chunk(row: dict, search: SearchFn) -> pa.Table:
        text_stats = [
            np.array(row[name]) for name in ("lengths", "n_known", "unigram_log10")
        ]
        scores = _compute_scores(
            model, np.frombuffer(row["ids"], model.id_type), *text_stats, search
        )
        return pa.table({"key": row["keys"], **scores})

    def score_bucket(texts: DataFrame) -> DataFrame:
        vocab_lookup = [model.vocabulary], find_rows_and_counts
        with staged(texts.mapInArrow(_hash_chunks, HASHED_CHUNK_SCHEMA)) as hashed:
            id_chunks = checkpoint_and_clean_shuffles(
                map_chunks(
                    hashed, lookup_chunk_ids, TOKEN_ID_CHUNK_SCHEMA, *vocab_lookup
                )
            )
        ngram_lookup = [*model.ngrams.values(), *model.contexts.values()], find_counts
        return checkpoint_and_clean_shuffles(
            map_chunks(
                id_chunks, score_chunk, f"key binary, {SCORES_SCHEMA}", *ngram_lookup
            )
        )

    # Include doc_id in the join key so that duplicate texts do not skew the join.
    join_key = F.unhex(
        F.md5(F.concat_ws(":", F.hash("doc_id"), F.coalesce("text", F.lit(""))))
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(model.n_parts))
    scores = [
        score_bucket(
            docs.where(bucket == bucket_id).select(join_key.alias("key"), "text")
        )
        for bucket_id in range(model.n_parts)
    ]
    rows = docs.drop(*SCORE_NAMES).select(
        F.struct("*").alias("row"), join_key.alias("key")
    )
    scored = rows.join(reduce(DataFrame.union, scores).dropDuplicates(["key"]), "key")
    return scored.select("row.*", *SCORE_NAMES)


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, texts in enumerate(
        iter_text_chunks(batches, CHUNK_BYTES), first_chunk_id
    ):
        hashes, lengths = hash_tokens(texts["text"])
        row = {"chunk": chunk_id, "keys": texts["key"].to_pylist(), "lengths": lengths}
        yield pa.RecordBatch.from_pylist([row | {"hashes": hashes.tobytes()}])
