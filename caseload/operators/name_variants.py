"""Group spelling variants of company names, which split one company's workload across several rows.

Names are normalized to a ``form`` containing only their ASCII letters and digits, in upper case. Two names match
if their forms are equal, or if both are long enough for fuzzy matching and have an edit distance of 1. Each
group is a connected component of these matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.functions.labels import UNKNOWN
from caseload.functions.measures import VOLUME, total
from caseload.operators.graphs import connected_components
from caseload.operators.marts import count_volume
from caseload.scratch import checkpoint

# Below this length, a single edit too often matches a different company.
MIN_FUZZY_LENGTH = 12


def link_single_edits(forms: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the ``form_id`` values of forms at edit distance 1.

    Each form is expanded into wildcard patterns, one per character and one per insertion point. Two distinct
    forms share a pattern if and only if they are one edit apart, which avoids pairwise comparison. A pattern
    matches at most 37 forms (any letter, any digit or no character), which are connected as a star graph.
    """
    # Repartition first: the explode multiplies the row count by about 50, which Spark cannot estimate.
    repartitioned = forms.repartition(
        forms.sparkSession.sparkContext.defaultParallelism, "form_id"
    )
    return (
        repartitioned.selectExpr(
            "form_id", "form", "explode(sequence(0, 2 * length(form))) AS slot"
        )
        .selectExpr(
            "form_id", "overlay(form, '?', int(slot DIV 2) + 1, slot % 2) AS pattern"
        )
        # Hash long patterns to keep the shuffle size linear in the name length.
        .selectExpr(
            "form_id AS b",
            "if(octet_length(pattern) > 64, sha2(pattern, 256), pattern) AS pattern",
        )
        .select(F.min("b").over(Window.partitionBy("pattern")).alias("a"), "b")
        .filter("a <> b")
    )


def company_name_variants(
    fact: DataFrame, min_fuzzy_length: int = MIN_FUZZY_LENGTH
) -> DataFrame:
    """Return each company name with its group's most frequent name, variant count and total volume."""
    names = checkpoint(
        count_volume(
            fact.filter(F.col("company_name") != UNKNOWN), "company_name"
        ).selectExpr(
            "*",
            "monotonically_increasing_id() AS name_id",
            "upper(regexp_replace(company_name, '[^A-Za-z0-9]+', '')) AS form",
        )
    )
    forms = checkpoint(
        names.filter("form <> ''")
        .groupBy("form")
        .agg(F.min("name_id").alias("form_id"))
    )
    components = connected_components(
        link_single_edits(forms.filter(F.length("form") >= min_fuzzy_length))
    )
    members = checkpoint(
        join_lookup(names, forms, "form", "left")
        .withColumn("node", F.coalesce("form_id", "name_id"))
        .join(components, "node", "left")
        .selectExpr("company_name", VOLUME, "coalesce(component, node) AS group_id")
    )
    groups = members.groupBy("group_id").agg(
        F.expr(f"min(struct(-{VOLUME}, company_name)).company_name AS group_name"),
        F.count("*").alias("group_size"),
        total(VOLUME, "group_volume"),
    )
    return join_lookup(members, checkpoint(groups), "group_id").drop("group_id")
