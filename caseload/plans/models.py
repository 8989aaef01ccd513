"""Full rebuild of the warehouse: two views, the fact table, four dimensions and eight marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseload.frames import union_all
from caseload.names import ENRICHED, FACT, LANDING, QUALITY_MART, STAGED
from caseload.operators.census import IdStats, compute_id_stats
from caseload.operators.dimensions import DIMENSIONS, build_dimensions
from caseload.operators.marts import WORKLOAD_MARTS, build_workload_marts
from caseload.operators.reconciliation import reconcile_source
from caseload.operators.staging import (
    build_fact,
    enrich,
    build_fact_from_landing,
    stage,
)
from caseload.session import run_concurrently
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow
from caseload.sources import fact_table, versions
from caseload.sources.tables import write_parquet

VIEWS = (STAGED, ENRICHED)
AGGREGATES = (*DIMENSIONS, *WORKLOAD_MARTS, QUALITY_MART)


def build_marts_from_landing(
    landing: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> dict[str, DataFrame]:
    """Build the eight marts directly from the landing table, for jobs that don't need a materialized fact table."""
    fact = build_fact_from_landing(landing, window)
    return {**build_workload_marts(fact), QUALITY_MART: reconcile_source(landing, fact)}


def materialize(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Write a dimension or mart as a Parquet table in a version directory."""
    return write_parquet(rows, f"{folder}/{name}")


def build_models(
    landing: DataFrame,
    target: str,
    window: AnalysisWindow = DEFAULT_WINDOW,
    only: Sequence[str] = AGGREGATES,
) -> dict[str, DataFrame]:
    """Rebuild the tables at ``target`` and return all models, plus the landing table, keyed by name.

    The raw strings are parsed once to build the fact table; the dimensions and marts listed in ``only`` are then
    derived from it. The tables and the analysis window are published atomically, so readers never see a mix of two
    builds. Each model is also registered as a temp view for ``spark.sql``.
    """
    return build_models_with_id_stats(landing, target, window, only)[0]


def build_models_with_id_stats(
    landing: DataFrame,
    target: str,
    window: AnalysisWindow = DEFAULT_WINDOW,
    only: Sequence[str] = AGGREGATES,
    known: IdStats | None = None,
) -> tuple[dict[str, DataFrame], IdStats]:
    """Build the models as in ``build_models`` and also return the landing table's ID statistics.

    Unless supplied in ``known``, the statistics are computed concurrently with the fact table write.
    """
    spark, models = landing.sparkSession, _build_views(landing, window)
    with versions.new_version(spark, target) as version_dir:
        scan_tasks = {
            "fact": lambda: fact_table.write_fact(
                build_fact(models[ENRICHED]), version_dir, window
            ),
            "ids": lambda: known or compute_id_stats(landing, window),
        }
        fact, id_stats = run_concurrently(spark, scan_tasks).values()
        models[FACT] = fact

        def materialize_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
            write_tasks = {
                name: partial(materialize, tables[name], name, version_dir)
                for name in only
                if name in tables
            }
            return run_concurrently(spark, write_tasks)

        build_tasks = {
            "marts": lambda: materialize_tables(
                build_workload_marts(
                    fact, [name for name in only if name in WORKLOAD_MARTS]
                )
            ),
            "dimensions": lambda: materialize_tables(
                build_dimensions(fact) if DIMENSIONS.keys() & only else {}
            ),
            "quality": lambda: materialize_tables(
                {QUALITY_MART: reconcile_source(landing, fact, id_stats)}
            ),
        }
        for materialized in run_concurrently(spark, build_tasks).values():
            models |= materialized
    return _register(landing, models), id_stats


def read_models(landing: DataFrame, target: str) -> dict[str, DataFrame]:
    """Read the models from the last complete build at ``target``, using its stored window and ignoring later merges."""
    spark = landing.sparkSession
    models = _build_views(landing, fact_table.read_stored_window(spark, target))
    version_dir = versions.require_live_versions(spark, target)[0]
    models[FACT] = fact_table.read_base_fact(spark, target)
    models |= {name: spark.read.parquet(f"{version_dir}/{name}") for name in AGGREGATES}
    return _register(landing, models)


def model_folders(spark: SparkSession, target: str, name: str) -> list[str]:
    """List the directories holding a materialized model's current data, including merges."""
    if name == FACT:
        return fact_table.list_fact_partitions(spark, target)
    return [f"{versions.require_live_versions(spark, target)[0]}/{name}"]


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's kind (view or table), row count and column count."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS model_name",
            f"'{'view' if name in VIEWS else 'table'}' AS kind",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
        )
        for name, df in models.items()
        if name != LANDING
    )


def _build_views(landing: DataFrame, window: AnalysisWindow) -> dict[str, DataFrame]:
    staged = stage(landing, window)
    return {STAGED: staged, ENRICHED: enrich(staged)}


def _register(landing: DataFrame, models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return {LANDING: landing, **models}
