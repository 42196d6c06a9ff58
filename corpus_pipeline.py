"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve their input columns, regardless of column names. Texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.decontamination import drop_contaminated
from landledger.llm.line_dedup import remove_similar_lines
from landledger.llm.piece_encoding import PieceModel, encode_and_decode
from landledger.llm.quality_rules import apply_quality_rules
from landledger.llm.simhash import drop_near_duplicates
from landledger.llm.tables import piece_model_path, read_table, table_path
from landledger.operators.evaluation import with_columns_evaluated_once
from landledger.storage.editions import SnapshotStore
from landledger.storage.scratch import new_scratch_path

ENCODING_COLUMNS = (
    "piece_ids",
    "piece_starts",
    "piece_ends",
    "n_tokens",
    "decodes_back",
)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules. Null and empty texts are dropped as too short."""
    return _restore_columns(
        apply_quality_rules(_pack_columns(docs)).where("kept"), docs
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become low quality.

    Modified texts are rechecked against the quality rules and get an updated ``n_chars``. Other
    rows pass through, including those with no words or no id. Duplicate rows get the same result.
    """
    deduped = remove_similar_lines(_pack_columns(docs))
    deduped = with_columns_evaluated_once(
        deduped, left=F.col("text"), was_cut=F.size("removed_lines") > 0
    )
    is_modified = F.col("was_cut")
    if "n_chars" in docs.columns:
        length = F.length("left").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, length).otherwise(F.col("others.n_chars"))
        deduped = deduped.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    validated = apply_quality_rules(
        deduped.withColumn("text", F.when(is_modified, F.col("left")))
    )
    valid_docs = validated.where(~is_modified | F.col("kept")).withColumn(
        "text", F.col("left")
    )
    return _restore_columns(valid_docs, docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts with no words form one cluster. Rows with a null id and copies of a retained row are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize texts, adding piece ids, byte spans, ``n_tokens`` and the ``decodes_back`` flag.

    Null and empty texts yield no pieces and count as a successful round trip. Input columns are
    overwritten only if they share a name with an output column.
    """
    model = PieceModel.read(spark, piece_model_path())
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    input_docs = docs.drop(*ENCODING_COLUMNS)
    encoded = encode_and_decode(_pack_columns(input_docs), model).withColumns(
        {"n_tokens": F.size("piece_ids").cast("long"), "decodes_back": is_lossless}
    )
    return _restore_columns(encoded, input_docs, *ENCODING_COLUMNS)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is published as Parquet under ``output/NAME`` (see ``read_published``) and read back.
    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.

    Rerunning with the same ``output`` skips completed stages whose input files are unchanged and
    recomputes the rest. An interrupted run therefore resumes, and a new benchmark reruns only the
    last two stages. Code changes are not detected, so use a new directory after modifying a stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    input_paths = {
        "quality_rules": table_path(sf_dir, "documents"),
        "decontamination": table_path(sf_dir, "benchmark"),
        "piece_encoding": piece_model_path(),
    }
    docs = read_table(spark, sf_dir, "documents")
    upstream_name = None
    for name, stage in STAGES:
        fingerprint = (
            _fingerprint_path(spark, input_paths[name]) if name in input_paths else None
        )
        lineage = {"previous": upstream_name, "files": fingerprint}
        store = SnapshotStore(spark, f"{output}/{name}")
        snapshot = store.current()
        if snapshot is None or snapshot.notes != lineage:
            with store.publishing(**lineage) as snapshot:
                stage(spark, docs, sf_dir).write.parquet(snapshot.folder)
        docs = spark.read.parquet(snapshot.folder)
        upstream_name = snapshot.name
    return docs


def _fingerprint_path(spark: SparkSession, path: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files without opening them."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    return "{}:{}".format(*files.agg(F.count("*"), F.bit_xor(metadata_hash)).first())


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a struct so that operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _restore_columns(result: DataFrame, docs: DataFrame, *extra_cols: str) -> DataFrame:
    quoted_cols = ["`{}`".format(name.replace("`", "``")) for name in docs.columns]
    return result.select("others.*", "text", *extra_cols).select(
        *quoted_cols, *extra_cols
    )
