"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts the words, then the n-grams from the highest order down. Each bucket of an order is
aggregated and written as a sorted hash array, and emits partial continuation and context counts
for the next lower order. Every shuffle is keyed by the full n-gram and pre-aggregated map-side,
so frequent words and contexts do not cause skew. No pruning is applied.

The shuffle data is several times the size of the model. However, an n-gram shares its penultimate
word with its context and, down to the bigram, with its suffixes. That word is therefore used to
partition the model into *parts*, which are counted sequentially with shuffle cleanup in between.

Finally, the files are read back to validate their totals and are recorded in manifests, so that a
missing file cannot be mistaken for an empty bucket. See ``perplexity`` for scoring texts.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.hash_arrays import (
    HashArrays,
    SearchFn,
    distinct_hashes,
    find_counts,
    find_rows_and_counts,
    hash_rows,
    sum_by_key,
)
from landledger.llm.stocktaking import TableStats, collect_table_stats
from landledger.llm.support.arrays import lengths_to_offsets, concat_ranges
from landledger.llm.support.corpus import iter_text_chunks
from landledger.llm.support.shuffles import (
    BLOCK_SCHEMA,
    bucket_count,
    map_buckets,
    checkpoint_and_clean_shuffles,
    to_blocks,
)
from landledger.llm.support.words import Words
from landledger.storage.locations import Location
from landledger.storage.scratch import new_scratch_path

# An in-vocabulary word's id has its 1-based row in the high bits and its bucket in the low bits.
UNKNOWN, BEGIN = 0, 1
MIN_WORD_BUCKETS = 64
END_HASH = 0

# Per context: the total count of its following tokens, and how many have a count of 1, 2 and 3+.
CONTEXT_DTYPE = np.dtype(
    [("key", np.uint64), ("total", np.int64), ("followers", np.uint32, (3,))]
)
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# The high bits of a key encode its part, so that no two parts share a file.
PART_BITS = 4

NGRAMS_PER_BUCKET = 2**20
TEXT_BYTES_PER_WORD_BUCKET = 2**24
CHUNK_BYTES = 2**22
METADATA_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a stored model: the location of its arrays and their metadata.

    A text is tokenized into ASCII-lowercased words plus an end-of-text token. ``n_tokens`` and
    ``n_types`` are the total and distinct token counts of the training corpus. ``manifests`` maps
    each table to its hex-encoded manifest, and ``n_bytes`` is the total size of the arrays.
    """

    uri: str
    order: int
    n_parts: int
    n_tokens: int
    n_types: int
    word_bucket_bits: int
    largest_word_bucket: int
    ngrams_per_bucket: int
    discounts: tuple[tuple[float, float, float], ...] = ()
    manifests: dict[str, str] = field(default_factory=dict)
    n_bytes: int = 0

    @cached_property
    def vocabulary(self) -> HashArrays:
        return _open_vocabulary(
            self.uri, self.word_bucket_bits, self._manifest("words")
        )

    @cached_property
    def ngrams(self) -> dict[int, HashArrays]:
        """Count tables by order, from 1. All but the highest order hold continuation counts."""
        orders = range(1, self.order + 1)
        return {
            n: self._table("ngrams", n, self.n_parts if n > 1 else 1, 1) for n in orders
        }

    @cached_property
    def contexts(self) -> dict[int, HashArrays]:
        """Tables of the four ``CONTEXT_DTYPE`` counts by context length, from 0."""
        return {
            n: self._table("contexts", n, self.n_parts, 4) for n in range(self.order)
        }

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(
            (self.largest_word_bucket + 1) << self.word_bucket_bits
        )

    def record(self, n: int) -> np.dtype:
        """Return the record dtype used to shuffle n-grams of order ``n``."""
        return np.dtype([("words", self.id_type, (n,)), ("count", np.int64)])

    def part_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the part holding each context and its n-grams. The empty context is in part 0."""
        if contexts.shape[1] == 0:
            return np.zeros(len(contexts), np.uint64)
        parts = np.arange(MIN_WORD_BUCKETS, dtype=np.uint64) % self.n_parts
        return parts.take(contexts[:, -1].astype(np.uint8) & (MIN_WORD_BUCKETS - 1))

    def keys(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return a hash key for each row of word ids, prefixed with its context's part number."""
        return (self.part_of(contexts) << (64 - PART_BITS)) | (
            hash_rows(words) >> PART_BITS
        )

    def word_ids(
        self, hashes: np.ndarray, search: SearchFn = find_rows_and_counts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the id and count of each word hash."""
        rows, counts = self.vocabulary.look_up(hashes, search)
        ids = (rows << self.word_bucket_bits) | self.vocabulary.bucket_of(hashes)
        ids[rows == 0] = UNKNOWN
        return ids.astype(self.id_type), counts

    def ngrams_of(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the word ids of the n-gram ending at each token, given each text's token count."""
        ngrams = np.empty((len(ids), self.order), self.id_type)
        for lag in range(self.order):
            ngrams[:, -1 - lag] = np.roll(ids, lag)
            ngrams[
                concat_ranges(
                    lengths_to_offsets(lengths)[:-1], np.minimum(lengths, lag)
                ),
                -1 - lag,
            ] = BEGIN
        return ngrams

    def ngrams_in_part(self, texts: pa.Array, part: int) -> np.ndarray:
        """Extract one part's n-grams, filtering by word bucket first to avoid needless lookups."""
        hashes, lengths = hash_tokens(texts)
        text_starts = lengths_to_offsets(lengths)[:-1]
        prev_buckets = np.roll(self.vocabulary.bucket_of(hashes), 1)
        prev_buckets[text_starts] = BEGIN
        ends = np.flatnonzero(self.part_of(prev_buckets[:, None]) == part)
        positions = ends[:, None] + np.arange(1 - self.order, 1)
        ids, _ = self.word_ids(hashes.take(positions.ravel(), mode="clip"))
        min_positions = text_starts[
            np.searchsorted(text_starts, ends, side="right") - 1
        ]
        return np.where(
            positions < min_positions[:, None], BEGIN, ids.reshape(positions.shape)
        )

    def probabilities(
        self, ngrams: np.ndarray, search: SearchFn = find_counts
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context.

        N-grams are deduplicated before scoring, which reduces the work at each lower order.
        """
        n = ngrams.shape[1]
        if n == 0:
            return np.full(len(ngrams), 1 / (self.n_types + 1))
        keys = self.keys(ngrams, ngrams[:, :-1])
        unique_idx, inverse_idx = distinct_hashes(keys)
        ngrams = ngrams.take(unique_idx, axis=0)
        contexts = ngrams[:, :-1]
        (count,) = search(self.ngrams[n], keys.take(unique_idx))
        total, *followers = self.contexts[n - 1].look_up(
            self.keys(contexts, contexts), search
        )

        discounts = self.discounts[n - 1]
        discounted = count - np.array([0, *discounts]).take(count, mode="clip")
        backoff_mass = sum(
            discount * n_followers
            for discount, n_followers in zip(discounts, followers)
        )
        probability = self.probabilities(ngrams[:, 1:], search)
        np.divide(
            discounted + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        return probability.take(inverse_idx)

    def _manifest(self, name: str) -> bytes | None:
        return bytes.fromhex(self.manifests[name]) if name in self.manifests else None

    def _table(
        self, kind: str, n_words: int, n_parts: int, n_counts: int
    ) -> HashArrays:
        """Open a table sized for at most one record per token, or far fewer for single words."""
        last_bucket = self.n_tokens // self.ngrams_per_bucket
        if n_words <= 1:
            last_bucket = min(last_bucket, 2**self.word_bucket_bits - 1)
        name = f"{kind}-{n_words}"
        bits = PART_BITS + (last_bucket // n_parts).bit_length()
        return HashArrays(
            f"{self.uri}/{name}", bits, n_counts, manifest=self._manifest(name)
        )


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None, n_parts: int = 6
) -> LanguageModel:
    """Train a model on all rows of ``docs``, including duplicates, and save it to ``folder``.

    The folder must be shared by all executors and must not already contain a model. It defaults to
    a new folder under ``spark.checkpoint.dir``. The texts are rescanned for each of the ``n_parts``
    parts; more parts reduce peak shuffle storage without changing the counts.

    A null or empty text contributes only its end-of-text token. A model trained on no rows assigns
    every token a probability of 1.
    """
    if order < 1 or not 1 <= n_parts <= 2**PART_BITS:
        raise ValueError(
            f"order must be at least 1, and n_parts from 1 to {2**PART_BITS}"
        )
    spark = docs.sparkSession
    location = Location(spark, folder or new_scratch_path(spark, "language-model"))
    if (location / METADATA_FILE).exists():
        raise FileExistsError(f"{location.path} holds a model already")
    attempt_dir = f"arrays-{uuid4().hex}"

    texts = docs.select("text")
    uri = f"{location.arrow_uri()}/{attempt_dir}"
    model = _count_words(texts, uri, order, n_parts if order > 1 else 1)
    unigrams = [
        checkpoint_and_clean_shuffles(_count_part(texts, model, part))
        for part in range(model.n_parts)
    ]
    checkpoint_and_clean_shuffles(
        _store_orders(reduce(DataFrame.union, unigrams), model, (1, 0))
    )
    model = _completed(spark, model)
    (location / METADATA_FILE).create_text(
        json.dumps(asdict(replace(model, uri=attempt_dir)))
    )
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a trained model from ``folder``, which may have been moved since training."""
    location = Location(spark, folder)
    stored = LanguageModel(**json.loads((location / METADATA_FILE).read_text()))
    return replace(stored, uri=f"{location.arrow_uri()}/{stored.uri}")


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4.

    Falls back to fixed values if the corpus is too small or too regular for a valid estimate.
    """
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the number of tokens in each text."""
    words = Words.of(pc.ascii_lower(texts))
    return np.insert(words.hashes(), words.bounds[1:], END_HASH), words.counts + 1


def _open_vocabulary(
    uri: str, bucket_bits: int, manifest: bytes | None = None
) -> HashArrays:
    return HashArrays(f"{uri}/words", bucket_bits, tail_bits=64, manifest=manifest)


def _count_words(texts: DataFrame, uri: str, order: int, n_parts: int) -> LanguageModel:
    """Write the vocabulary. A word's position serves as its id, which is smaller than its hash."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = bucket_count(texts.sparkSession, n_bytes, TEXT_BYTES_PER_WORD_BUCKET)
    bits = (max(n_buckets, MIN_WORD_BUCKETS) - 1).bit_length()
    vocabulary = _open_vocabulary(uri, bits)
    record_dtype = np.dtype([("key", np.uint64), ("count", np.uint32)])

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            keys, counts = np.unique(hash_tokens(chunk["text"])[0], return_counts=True)
            yield to_blocks(
                np.rec.fromarrays([keys, counts], record_dtype),
                vocabulary.bucket_of(keys),
            )

    def store_bucket(bucket: int, records: np.ndarray) -> pa.RecordBatch:
        unique_idx, counts = sum_by_key(records["key"].copy(), records["count"])
        vocabulary.write(bucket, records["key"][unique_idx], counts[:, None])
        return pa.record_batch({"tokens": [counts.sum()], "types": [len(counts)]})

    bucket_sizes = map_buckets(
        texts.mapInArrow(count_tokens, BLOCK_SCHEMA),
        record_dtype,
        store_bucket,
        "tokens long, types long",
    )
    totals = (
        checkpoint_and_clean_shuffles(bucket_sizes)
        .agg(F.sum("tokens"), F.sum("types"), F.max("types"))
        .first()
    )
    n_tokens, n_types, max_bucket_size = (total or 0 for total in totals)
    model = LanguageModel(
        uri, order, n_parts, n_tokens, n_types, bits, max_bucket_size, NGRAMS_PER_BUCKET
    )
    table_stats = collect_table_stats(texts.sparkSession, [vocabulary])
    _validate_totals(model, table_stats["words"].total, n_tokens)
    return _with_manifests(model, table_stats)


def _count_part(texts: DataFrame, model: LanguageModel, part: int) -> DataFrame:
    """Write one part's tables for orders above 1 and return blocks of partial unigram counts."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ngrams = model.ngrams_in_part(chunk["text"], part)
            yield _build_ngram_blocks(model, ngrams, np.ones(len(ngrams), np.uint8))

    return _store_orders(
        texts.mapInArrow(count_ngrams, BLOCK_SCHEMA), model, range(model.order, 1, -1)
    )


def _store_orders(
    blocks: DataFrame, model: LanguageModel, orders: Iterable[int]
) -> DataFrame:
    """Shuffle once per order to write the n-grams and contexts of that length.

    Context blocks are keyed by the bitwise complement of their bucket number, which is negative.
    """

    def store_bucket(n: int, bucket: int, data: np.ndarray) -> pa.RecordBatch:
        if bucket >= 0:
            return _store_ngrams(model, bucket, data.view(model.record(n)))
        _store_contexts(model.contexts[n], ~bucket, data.view(CONTEXT_DTYPE))
        return to_blocks(data[:0], np.empty(0, np.int64))

    for n in orders:
        blocks = map_buckets(
            blocks, np.dtype(np.uint8), partial(store_bucket, n), BLOCK_SCHEMA
        )
    return blocks


def _store_ngrams(
    model: LanguageModel, bucket: int, records: np.ndarray
) -> pa.RecordBatch:
    """Aggregate and write a bucket, and return partial counts for its contexts and suffixes.

    A suffix's continuation count is the number of distinct words that precede it. A suffix at the
    start of a text has no preceding word, so it keeps its raw count.
    """
    keys = model.keys(records["words"], records["words"][:, :-1])
    unique_idx, counts = sum_by_key(keys, records["count"])
    ngrams = records.take(unique_idx)["words"]
    model.ngrams[ngrams.shape[1]].write(bucket, keys[unique_idx], counts[:, None])
    context_blocks = _build_context_blocks(model, ngrams[:, :-1], counts)
    if ngrams.shape[1] == 1:
        return context_blocks
    suffix_blocks = _build_ngram_blocks(
        model, ngrams[:, 1:], np.where(ngrams[:, 1] == BEGIN, counts, 1)
    )
    return pa.concat_batches([context_blocks, suffix_blocks])


def _store_contexts(table: HashArrays, bucket: int, records: np.ndarray) -> None:
    keys = records["key"].copy()
    unique_idx, counts = sum_by_key(
        keys, np.column_stack([records["total"], records["followers"]])
    )
    table.write(bucket, keys[unique_idx], counts)


def _build_ngram_blocks(
    model: LanguageModel, ngrams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    keys = model.keys(ngrams, ngrams[:, :-1])
    unique_idx, counts = sum_by_key(keys, counts)
    records = np.empty(len(unique_idx), model.record(ngrams.shape[1]))
    records["words"], records["count"] = ngrams.take(unique_idx, axis=0), counts
    return to_blocks(records, model.ngrams[ngrams.shape[1]].bucket_of(keys[unique_idx]))


def _build_context_blocks(
    model: LanguageModel, contexts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    keys = model.keys(contexts, contexts)
    increments = np.column_stack([counts, counts == 1, counts == 2, counts > 2])
    unique_idx, sums = sum_by_key(keys, increments)
    records = np.empty(len(unique_idx), CONTEXT_DTYPE)
    records["key"], records["total"], records["followers"] = (
        keys[unique_idx],
        sums[:, 0],
        sums[:, 1:],
    )
    blocks = to_blocks(
        records, model.contexts[contexts.shape[1]].bucket_of(keys[unique_idx])
    )
    return blocks.set_column(0, "bucket", pc.bit_wise_not(blocks["bucket"]))


def _completed(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    """Validate that n-gram and context totals match, then add the manifests and discounts."""
    table_stats = collect_table_stats(
        spark, [*model.ngrams.values(), *model.contexts.values()]
    )
    _validate_totals(model, table_stats[f"ngrams-{model.order}"].total, model.n_tokens)
    for n in model.ngrams:
        _validate_totals(
            model,
            table_stats[f"ngrams-{n}"].total,
            table_stats[f"contexts-{n - 1}"].total,
        )
    discounts = tuple(
        estimate_discounts(*table_stats[f"ngrams-{n}"].n_rare) for n in model.ngrams
    )
    return replace(_with_manifests(model, table_stats), discounts=discounts)


def _with_manifests(
    model: LanguageModel, table_stats: dict[str, TableStats]
) -> LanguageModel:
    manifests = {name: stats.manifest.hex() for name, stats in table_stats.items()}
    n_bytes = model.n_bytes + sum(stats.n_bytes for stats in table_stats.values())
    return replace(model, manifests=model.manifests | manifests, n_bytes=n_bytes)


def _validate_totals(model: LanguageModel, total: int, expected: int) -> None:
    if total != expected:
        raise FileNotFoundError(
            f"Files are missing from {model.uri}; do all executors share it?"
        )
