"""From raw documents to training batches: filter, deduplicate, decontaminate, redact and batch.

Each stage takes the previous stage's output and the directory of input tables. Every stage except the last
preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import (
    decontamination,
    jaccard,
    packing,
    quality,
    secret_examples,
    secret_scan,
)
from caseload.llm.queries import read_table
from caseload.scratch import spill


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their language and source."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return jaccard.remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``, if present, for the redacted documents."""
    model = secret_scan.train_secret_filter(
        secret_examples.generate_synthetic_findings(spark)
    )
    redacted_df = secret_scan.redact_secrets(docs, model)
    if "n_chars" not in docs.columns:
        return redacted_df
    is_redacted = F.col("text").contains(secret_scan.MASK)
    return redacted_df.withColumn(
        "n_chars", F.when(is_redacted, F.length("text")).otherwise(F.col("n_chars"))
    )


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a slot in a batch of similar-length chunks."""
    return packing.batch_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir), name)
    return docs
