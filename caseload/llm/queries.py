"""Run each corpus operator with default settings on a directory of tables: ``documents``, ``benchmark``, ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import (
    decontamination,
    jaccard,
    language_model,
    licenses,
    packing,
    quality,
    secret_examples,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    warc,
)
from caseload.scratch import make_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on about 80% of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), is_held_out
    ).scores


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch and slot assigned to each document chunk."""
    return packing.batch_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality filter result and Mahalanobis distance within its group."""
    quality_df = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte windows and return per-document removal counts and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected credentials and redacted text, using a filter trained on synthetic findings."""
    forest = secret_scan.train_secret_filter(
        secret_examples.generate_synthetic_findings(spark)
    )
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"), forest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, the group size and the document's link count."""
    groups_df = jaccard.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), count_links=True
    )
    return groups_df.select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses referenced or quoted in each document, with coverage and spans."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return per-document removal counts and a digest of the remaining text."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "bigint(size(repeats)) AS n_repeats",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where it occurs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    files = warc.write_archives(
        read_table(spark, data_dir, "pages"), make_scratch_path(spark, "archives")
    )
    return warc.read_archives(files).selectExpr(
        "bigint(headers['warc-page-id']) AS page_id",
        "if(record_type = 'revisit', bigint(http_headers['content-length']), octet_length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(headers['warc-refers-to-page-id']) AS refers_to",
    )


QUERIES = (
    language_model_scores,
    length_bucket_batches,
    quality_verdicts,
    repeated_byte_removal,
    secret_findings,
    near_duplicate_groups,
    license_findings,
    repeated_passage_removal,
    benchmark_leaks,
    archive_round_trip,
)
