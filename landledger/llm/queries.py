"""Queries that run each corpus operator on its full input table and return a per-row summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.decontamination import mark_contaminated
from landledger.llm.language_model import train_language_model
from landledger.llm.line_dedup import remove_similar_lines
from landledger.llm.mixing import assign_cyclic_weights, mix_sources
from landledger.llm.perplexity import score_texts
from landledger.llm.piece_encoding import PieceModel, encode_and_decode
from landledger.llm.quality_classifier import score_quality, train_quality_classifier
from landledger.llm.quality_rules import (
    REPEATED_PHRASES,
    TOO_SHORT,
    apply_quality_rules,
)
from landledger.llm.sharding import assign_shards
from landledger.llm.simhash import find_near_duplicates
from landledger.llm.substring_dedup import remove_repeated_passages
from landledger.llm.support.words import split_words
from landledger.llm.tables import piece_model_path, read_table
from landledger.storage.scratch import checkpoint


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return word counts and a hash of each remaining text."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    text_hash = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the item and span of its best match.

    Items too short to be evidence of contamination are only counted, in ``n_short_items``.
    """
    flagged_df = mark_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    long_item_leaks = F.filter("leaks", lambda leak: ~leak["is_short"])
    return flagged_df.select(
        "doc_id",
        "contaminated",
        F.size(long_item_leaks).alias("n_items"),
        *[
            F.get(long_item_leaks, 0)[name].alias(name)
            for name in ("item_id", "edits", "start", "stop")
        ],
        (F.size("leaks") - F.size(long_item_leaks)).alias("n_short_items"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    docs = _read_texts(spark, data_dir).withColumn("text_crc32", checksum)
    return assign_shards(docs, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "is_split",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    model = train_language_model(docs.where(~F.col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("log10").alias("score"),
        "perplexity",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document with a quality classifier trained on labels from four of five folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_quality(docs, train_quality_classifier(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return each document's text and line counts."""
    deduped_df = remove_similar_lines(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", F.size("removed_lines").alias("n_removed"), "text"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, token id and decoded text hashes, and bytes spanned."""
    model = PieceModel.read(spark, piece_model_path(tokenizer_dir))
    spanned_bytes = F.try_element_at("piece_ends", F.lit(-1)) - F.get("piece_starts", 0)
    return encode_and_decode(_read_texts(spark, data_dir), model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(spanned_bytes, F.lit(0)).alias("spanned_bytes"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate component."""
    components_df = find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality counts, ``kept`` flag and failed rules."""
    base_rules = F.lit([TOO_SHORT.name, REPEATED_PHRASES.name])
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 5, 2 and 1.

    The mix targets 1.5 times the corpus size and includes each document at most twice.
    """
    docs = read_table(spark, data_dir, "documents")
    n_words = F.size(split_words(F.col("text"))).alias("n_words")
    word_counts_df = checkpoint(docs.select("doc_id", "source", n_words))
    weights = assign_cyclic_weights(word_counts_df, (5, 2, 1))
    mixed_df = mix_sources(
        word_counts_df, weights, F.col("n_words"), total_ratio=1.5, max_epochs=2
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
