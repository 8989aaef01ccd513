"""Compute the landing table's id statistics for the audit, rules and reconciliations in a single shuffle.

Partial aggregation does not reduce unique ids, so shuffling them is the most expensive step of the checks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.parsing import parse_id
from caseload.operators.staging import received_in
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow


class IdStats(NamedTuple):
    """Row, distinct id and duplicate id counts.

    ``7`` and ``7.0`` are distinct as raw strings (``texts``) but equal once parsed (``numbers``).
    The ``repeated_*`` fields count duplicated values, not rows.
    """

    rows: int
    distinct_texts: int
    repeated_texts: int
    distinct_numbers: int
    repeated_numbers_in_window: int


def compute_id_stats(
    landing: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> IdStats:
    """Compute distinct and duplicate counts for raw and parsed ids.

    The two standard formats (``7`` and ``7.0``) are counted under the parsed id. Any other raw string gets
    its own grouping key.
    """
    ids = landing.select(
        F.col("complaint_id_raw").alias("raw"),
        parse_id("complaint_id_raw").alias("id"),
        received_in(window).alias("staged"),
    ).withColumn("usual", F.expr("id IS NOT NULL AND NOT startswith(raw, '0')"))
    stacked_ids = ids.selectExpr("""stack(2,
            id IS NOT NULL, id, NULL, if(usual, endswith(raw, '.0'), NULL), staged,
            NOT usual, NULL, raw, false, false
        ) AS (counts, number, text, has_point, staged)""").filter("counts")
    key_counts = stacked_ids.groupBy("number", "text").agg(
        F.count_if(~F.col("has_point")).alias("plain"),
        F.count_if("has_point").alias("pointed"),
        F.count_if("staged").alias("staged"),
    )
    non_null_filter = "FILTER (WHERE number IS NOT NULL OR text IS NOT NULL)"
    totals = key_counts.selectExpr(
        "sum(plain + pointed)",
        f"sum(int(plain > 0) + int(pointed > 0)) {non_null_filter}",
        f"sum(int(plain > 1) + int(pointed > 1)) {non_null_filter}",
        "count(number)",
        "count_if(staged > 1)",
    )
    return IdStats(*(count or 0 for count in totals.first()))
