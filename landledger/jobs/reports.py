"""Build the report files for each scenario run from its raw files.

Input files are read and validated once. Each subject then publishes a snapshot containing::

    facts/<table>/          long-format fact tables
    results/                all of its report values in one long-format table
    reports/run_id=<id>/    the report files for each run
    quarantine/<table>/     invalid files, conflicting keys and rejected rows
    manifest/               input and output statistics for each run

Data quality errors are quarantined rather than raised, so one run cannot block another.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.jobs.concurrency import run_concurrently
from landledger.jobs.subjects import SUBJECTS
from landledger.jobs.subjects.base import Frames, Subject
from landledger.sinks.run_reports import (
    validate_file_names,
    validate_headers,
    rename_reports,
)
from landledger.sinks.text_files import write_files
from landledger.sources.catalog import build_catalog
from landledger.sources.csv_files import select_invalid_files, validate_files
from landledger.sources.run_files import RunFiles
from landledger.sources.standard_lookups import load_lookups
from landledger.sources.tables import Lookups, Tables
from landledger.storage.editions import SnapshotStore, publish_table
from landledger.storage.scratch import new_scratch_path, staged, store
from landledger.vocabulary import BASE_YEAR


def build_report_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Build the file catalog and all 32 reports for each run, and return the manifest.

    ``data_dir`` contains either the ``run_files`` table or one directory tree per run.
    """
    files = RunFiles.open(spark, data_dir)
    lookups = load_lookups(Tables(spark, data_dir))
    return build_all(
        files, lookups, output or new_scratch_path(spark, "build"), base_year
    )


def build_all(
    files: RunFiles,
    lookups: Lookups,
    output: str,
    base_year: int = BASE_YEAR,
    file_names: Mapping[str, str] | None = None,
    headers: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Publish ``catalog``, each subject and finally ``manifest`` under ``output``.

    ``file_names`` overrides report file names, and ``headers`` overrides the headers of columns
    that do not depend on the data. Both are keyed by the report's default file name.

    A build is complete once its manifest is published. Retrying an incomplete build skips the
    outputs already published, provided that the files, lookups and options are unchanged.
    """
    headers = {name: list(columns) for name, columns in (headers or {}).items()}
    validate_file_names(file_names or {})
    validate_headers(headers)
    spark = files.listing.sparkSession
    last_build = SnapshotStore(spark, f"{output}/manifest").current()
    options = {
        "base_year": base_year,
        "file_names": dict(file_names or {}),
        "titles": headers,
    }
    notes = {
        "build": last_build.number + 1 if last_build else 1,
        "inputs": _fingerprint_inputs(files, lookups),
        **options,
    }

    def is_pending(output_name: str) -> bool:
        snapshot = SnapshotStore(spark, f"{output}/{output_name}").current()
        return snapshot is None or snapshot.notes != notes

    actions = {}
    if is_pending("catalog"):
        catalog = build_catalog(files.listing)
        actions["catalog"] = partial(
            publish_table, catalog, f"{output}/catalog", **notes
        )
    subjects = [
        cls(lookups, **options) for name, cls in SUBJECTS.items() if is_pending(name)
    ]
    if subjects:
        actions["subjects"] = partial(_publish_subjects, subjects, files, output, notes)
    run_concurrently(spark, actions)

    snapshots = {
        name: SnapshotStore(spark, f"{output}/{name}").require_current()
        for name in SUBJECTS
    }
    folders = [f"{name}/{snapshot.name}" for name, snapshot in snapshots.items()]
    manifests = spark.read.parquet(
        *[f"{output}/{folder}/manifest" for folder in folders]
    )
    return publish_table(manifests, f"{output}/manifest", **notes, subjects=folders)


def build_subject(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output: str | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Publish one subject to ``output`` and return its results table."""
    if name not in SUBJECTS:
        raise ValueError(f"Unknown subject {name!r}; choose from {list(SUBJECTS)}")
    subject = SUBJECTS[name](load_lookups(Tables(spark, data_dir)), base_year)
    with _stage_validated_files(RunFiles.open(spark, data_dir), [subject]) as validated:
        return publish_subject(
            subject, validated, output or new_scratch_path(spark, name)
        )


def publish_subject(
    subject: Subject, validated: DataFrame, output: str, **notes: Any
) -> DataFrame:
    """Publish all of a subject's outputs as one snapshot and return its results table."""
    spark = validated.sparkSession
    validated = validated.where(F.col("family").isin(*subject.families))
    with SnapshotStore(spark, output).publishing(**notes) as snapshot:
        fact_folder = f"{snapshot.folder}/facts"
        facts = run_concurrently(
            spark, _build_write_actions(subject.facts(validated), fact_folder)
        )
        facts |= run_concurrently(
            spark, _build_write_actions(subject.derived_facts(facts), fact_folder)
        )
        results = store(subject.results(facts), f"{snapshot.folder}/results")

        rejects = {
            "broken_files": select_invalid_files(validated),
            **subject.rejects(validated, facts),
        }
        fragments = subject.documents(facts, results)
        rename = partial(rename_reports, file_names=subject.file_names)
        actions = {
            "reports": partial(
                write_files, fragments, f"{snapshot.folder}/reports", rename=rename
            ),
            **_build_write_actions(
                {"manifest": manifest(subject.name, validated, results)},
                snapshot.folder,
            ),
            **_build_write_actions(rejects, f"{snapshot.folder}/quarantine"),
        }
        run_concurrently(spark, actions)
    return results


def manifest(subject_name: str, validated: DataFrame, results: DataFrame) -> DataFrame:
    """Return each run's valid and invalid file counts, valid-file year range and result count."""
    is_valid = F.col("reason").isNull()
    valid_file_year = F.when(is_valid, F.col("model_year"))
    input_stats = validated.groupBy("run_id", F.lit(subject_name).alias("subject")).agg(
        F.count_if(is_valid).alias("sound_files"),
        F.count("reason").alias("broken_files"),
        F.min(valid_file_year).alias("first_year"),
        F.max(valid_file_year).alias("last_year"),
    )
    output_stats = results.groupBy("run_id").agg(F.count("*").alias("result_rows"))
    return input_stats.join(output_stats, "run_id", "left").fillna(0, "result_rows")


def production_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each run's production-by-commodity report from raw quantity files."""
    return build_subject(spark, data_dir, "production", output)


def money_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each run's ten breakdowns and its profit report from raw money matrices."""
    return build_subject(spark, data_dir, "money", output)


def area_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each run's four area reports from raw crosstabs and switch files."""
    return build_subject(spark, data_dir, "area", output)


def transition_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each run's two heatmap tables from its raw first-to-last-year crosstab."""
    return build_subject(spark, data_dir, "transition", output)


def ghg_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each run's twelve greenhouse gas reports from raw emission matrices."""
    return build_subject(spark, data_dir, "ghg", output)


def water_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each run's water volume and share-of-limit reports from raw water files."""
    return build_subject(spark, data_dir, "water", output)


def _publish_subjects(
    subjects: Sequence[Subject], files: RunFiles, output: str, notes: dict[str, Any]
) -> None:
    with _stage_validated_files(files, subjects) as validated:

        def publish(subject: Subject) -> DataFrame:
            return publish_subject(
                subject, validated, f"{output}/{subject.name}", **notes
            )

        actions = {subject.name: partial(publish, subject) for subject in subjects}
        run_concurrently(validated.sparkSession, actions)


def _build_write_actions(
    tables: Frames, folder: str
) -> dict[str, Callable[[], DataFrame]]:
    return {
        name: partial(store, table, f"{folder}/{name}")
        for name, table in tables.items()
    }


def _stage_validated_files(
    files: RunFiles, subjects: Sequence[Subject]
) -> AbstractContextManager[DataFrame]:
    """Stage validated files partitioned by family so downstream reads can prune partitions."""
    families = [family for subject in subjects for family in subject.families]
    return staged(validate_files(files.read(families)), "family")


def _fingerprint_inputs(files: RunFiles, lookups: Lookups) -> str:
    """Return a fingerprint that detects added, removed or rewritten files and edited lookups."""
    file_metadata = files.listing.select(
        "file_id", "run_id", "file_path", "written_at", "size_bytes"
    )
    inputs = (
        file_metadata,
        lookups.land_uses,
        lookups.ghg_sources,
        lookups.gas_weights,
    )
    hashes = reduce(
        DataFrame.union, [df.select(F.xxhash64("*").alias("hash")) for df in inputs]
    )
    count, digest = hashes.agg(F.count("*"), F.bit_xor("hash")).first()
    return f"{count}:{digest}"
