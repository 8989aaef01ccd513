"""Data quality rules that the warehouse must pass before anything is exported."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.frames import create_literal_df, union_all
from caseload.functions.measures import VOLUME
from caseload.names import FACT, FAIL, LANDING, MONTHLY_MART, PASS, QUALITY_MART, STAGED
from caseload.operators import checks
from caseload.operators.census import IdStats
from caseload.operators.dimensions import FOREIGN_KEYS
from caseload.session import run_concurrently

Tables = Mapping[str, DataFrame]

_RESULT_SCHEMA = {
    "target": "string",
    "rule": "string",
    "failure_count": "bigint",
    "status": "string",
}


@dataclass(frozen=True)
class Rule:
    """A named check on ``table.column``. Rules of the same type on the same table are evaluated together."""

    table: str
    column: str
    name: str

    @property
    def target(self) -> str:
        return f"{self.table}.{self.column}"

    @staticmethod
    def count_failures(rules: Sequence, df: DataFrame, tables: Tables) -> Sequence[int]:
        """Evaluate rules of this type against ``df`` and return one failure count per rule."""
        raise NotImplementedError


@dataclass(frozen=True)
class RowRule(Rule):
    """Row-level check: counts rows matching ``violated`` or, if ``accepted`` is set, distinct values not in it."""

    violated: str = ""
    accepted: tuple[str, ...] = ()

    def _failures(self) -> Column:
        value = F.col(self.column)
        if self.accepted:
            return F.count_distinct(F.when(~value.isin(*self.accepted), value))
        return F.count_if(F.expr(self.violated))

    @staticmethod
    def count_failures(
        rules: Sequence[RowRule], df: DataFrame, tables: Tables
    ) -> Sequence[int]:
        return df.agg(*(rule._failures() for rule in rules)).first()


@dataclass(frozen=True)
class Unique(Rule):
    """Uniqueness check: counts distinct values that occur more than once."""

    name: str = "unique"

    @staticmethod
    def count_failures(
        rules: Sequence[Unique], df: DataFrame, tables: Tables
    ) -> Sequence[int]:
        return [checks.check_unique(df, rule.column).count() for rule in rules]


@dataclass(frozen=True, kw_only=True)
class Relationship(Rule):
    """Referential integrity check: counts rows whose foreign key has no match in ``parent.field``."""

    name: str = "relationship"
    parent: str
    field: str

    @staticmethod
    def count_failures(
        rules: Sequence[Relationship], df: DataFrame, tables: Tables
    ) -> Sequence[int]:
        parent_keys = union_all(
            tables[rule.parent].selectExpr(
                f"{index} AS rule", f"string(`{rule.field}`) AS key"
            )
            for index, rule in enumerate(rules)
        )
        keys = checks.count_keys(df, [rule.column for rule in rules]).toDF(
            "rule", "key", "row_count"
        )
        orphans = dict(
            keys.join(parent_keys, ["rule", "key"], "left_anti")
            .groupBy("rule")
            .sum("row_count")
            .collect()
        )
        return [orphans.get(index, 0) for index in range(len(rules))]


@dataclass(frozen=True)
class MartTotal(Rule):
    """Reconciliation check: reports one failure if the mart's total volume differs from the fact row count."""

    column: str = VOLUME
    name: str = "mart_total"

    @staticmethod
    def count_failures(
        rules: Sequence[MartTotal], df: DataFrame, tables: Tables
    ) -> Sequence[int]:
        return [len(checks.check_mart_total(tables[FACT], df).collect())] * len(rules)


def not_null(table: str, column: str) -> Rule:
    """Build a rule that counts rows where ``column`` is null."""
    return RowRule(table, column, "not_null", violated=f"`{column}` IS NULL")


def primary_key(table: str, column: str) -> tuple[Rule, Rule]:
    """Build the not-null and uniqueness rules for a primary key column."""
    return not_null(table, column), Unique(table, column)


def accepted_values(table: str, column: str, values: Sequence[str]) -> Rule:
    """Build a rule that counts distinct values of ``column`` that are not in ``values``."""
    return RowRule(table, column, "accepted_values", accepted=tuple(values))


WAREHOUSE_RULES = (
    *primary_key(LANDING, "complaint_id_raw"),
    not_null(LANDING, "date_received_raw"),
    *primary_key(STAGED, "complaint_id"),
    not_null(STAGED, "date_received"),
    accepted_values(STAGED, "timely_response", ("Yes", "No", "Unknown")),
    RowRule(
        STAGED,
        "date_received",
        "calendar_fields",
        violated=checks.CALENDAR_MISMATCH_CONDITION,
    ),
    *primary_key(FACT, "complaint_id"),
    *(not_null(FACT, key) for key in FOREIGN_KEYS),
    *(
        Relationship(FACT, key, parent=parent, field=field)
        for key, (parent, field) in FOREIGN_KEYS.items()
    ),
    *primary_key("dim_date", "date_day"),
    *primary_key("dim_company", "company_name"),
    *primary_key("dim_state", "state_code"),
    not_null("dim_product", "product"),
    not_null("dim_product", "sub_product"),
    *primary_key(MONTHLY_MART, "month_start"),
    not_null(MONTHLY_MART, VOLUME),
    MartTotal(MONTHLY_MART),
    *primary_key(QUALITY_MART, "check_name"),
    accepted_values(QUALITY_MART, "status", (PASS, FAIL)),
)


def run_checks(
    tables: Tables, rules: Sequence[Rule] = WAREHOUSE_RULES, ids: IdStats | None = None
) -> DataFrame:
    """Evaluate all rules concurrently and return the ``failure_count`` and ``status`` of each.

    If given, ``ids`` (the landing table's id statistics for the staged window) supplies the uniqueness results
    for the landing and staged ids. The stored fact table is always checked independently.
    """
    spark = tables[rules[0].table].sparkSession
    counts = {}
    if ids:
        counts[Unique(LANDING, "complaint_id_raw")] = ids.repeated_texts
        counts[Unique(STAGED, "complaint_id")] = ids.repeated_numbers_in_window
    rule_groups: dict[tuple[type[Rule], str], list[Rule]] = {}
    for rule in rules:
        if rule not in counts:
            rule_groups.setdefault((type(rule), rule.table), []).append(rule)
    tasks = {
        tuple(group): partial(rule_type.count_failures, group, tables[name], tables)
        for (rule_type, name), group in rule_groups.items()
    }
    for group, failures in run_concurrently(spark, tasks).items():
        counts.update(zip(group, failures))
    rows = [
        (rule.target, rule.name, counts[rule], FAIL if counts[rule] else PASS)
        for rule in rules
    ]
    return create_literal_df(spark, _RESULT_SCHEMA, rows)
