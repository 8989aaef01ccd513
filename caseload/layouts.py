"""Layouts of the exported aggregate files: names, columns and sort order.

Downstream dashboards depend on these names and columns, so any change here affects their owners.
"""

from __future__ import annotations

from dataclasses import dataclass

from caseload.schemas import Schema


@dataclass(frozen=True)
class ExportLayout:
    """Layout of an exported table.

    ``key`` uniquely identifies a row. Rows are sorted by ``order`` (a leading minus means descending), then
    by ``key``, so the output is deterministic. ``open_ended`` marks tables that grow with data volume.
    """

    sheet: str
    columns: str
    key: tuple[str, ...]
    order: tuple[str, ...] = ()
    open_ended: bool = False

    @property
    def schema(self) -> Schema:
        return dict(column.split() for column in self.columns.split(","))

    @property
    def sort_order(self) -> list[str]:
        return list(dict.fromkeys((*self.order, *self.key)))

    @property
    def volume_column(self) -> str | None:
        return next(
            (
                name
                for name in ("complaint_volume", "complaint_count")
                if name in self.schema
            ),
            None,
        )


_TIMELY_DDL = "timely_response_count bigint, timely_response_denominator bigint, timely_response_rate double"
_YEAR_SHARE_DDL = "complaint_volume bigint, complaint_share_of_year double"

MARTS = {
    "mart_monthly_operations": ExportLayout(
        "Monthly Operations",
        f"""month_start date, received_year int, complaint_volume bigint, {_TIMELY_DDL},
        company_response_count bigint, company_response_coverage_rate double,
        prior_month_complaint_volume bigint, month_over_month_volume_change bigint,
        month_over_month_volume_growth_rate double, rolling_3_month_avg_complaint_volume double""",
        key=("month_start",),
    ),
    "mart_product_workload": ExportLayout(
        "Product Workload",
        f"received_year int, product string, {_YEAR_SHARE_DDL}, product_volume_rank_in_year int, {_TIMELY_DDL}",
        key=("received_year", "product"),
    ),
    "mart_issue_workload": ExportLayout(
        "Issue Workload",
        """received_year int, product string, issue string, complaint_volume bigint,
        issue_share_within_product double, issue_volume_rank_within_product int""",
        key=("received_year", "product", "issue"),
        order=("received_year", "product", "issue_volume_rank_within_product"),
    ),
    "mart_response_performance": ExportLayout(
        "Response Performance by Product",
        """received_year int, product string, company_response_to_consumer string, complaint_volume bigint,
        timely_response_count bigint, timely_response_denominator bigint, company_response_count bigint,
        timely_response_rate double, company_response_coverage_rate double""",
        key=("received_year", "product", "company_response_to_consumer"),
    ),
    "mart_channel_mix": ExportLayout(
        "Channel Mix",
        f"received_year int, submitted_via string, {_YEAR_SHARE_DDL}, channel_volume_rank_in_year int",
        key=("received_year", "submitted_via"),
        order=("received_year", "channel_volume_rank_in_year"),
    ),
    "mart_state_workload": ExportLayout(
        "State Workload",
        f"received_year int, state_code string, {_YEAR_SHARE_DDL}, state_volume_rank_in_year int, {_TIMELY_DDL}",
        key=("received_year", "state_code"),
        order=("received_year", "state_volume_rank_in_year"),
    ),
    "mart_company_concentration": ExportLayout(
        "Company Concentration",
        f"""received_year int, company_name string, product string, {_YEAR_SHARE_DDL},
        company_volume_rank_in_year int, volume_threshold_band string, {_TIMELY_DDL}""",
        key=("received_year", "company_name", "product"),
        order=("received_year", "company_volume_rank_in_year"),
        open_ended=True,
    ),
    "mart_data_quality_reconciliation": ExportLayout(
        "Quality Reconciliation",
        "check_name string, expected_value bigint, actual_value bigint, difference_value bigint, status string",
        key=("check_name",),
    ),
}

SUMMARIES = {
    "monthly_volume": ExportLayout(
        "Monthly Volume",
        "month_start string, year int, complaint_count bigint",
        key=("month_start", "year"),
    ),
    "product_summary": ExportLayout(
        "Product Summary",
        "product string, complaint_count bigint, share_pct double",
        key=("product",),
        order=("-complaint_count",),
    ),
    "issue_summary": ExportLayout(
        "Issue Summary",
        "product string, issue string, complaint_count bigint",
        key=("product", "issue"),
        order=("-complaint_count",),
    ),
    "response_performance": ExportLayout(
        "Response Performance",
        """year int, complaint_count bigint, known_public_response_count bigint, response_coverage_pct double,
        timely_yes_count bigint, timely_known_count bigint, timely_response_rate_pct double""",
        key=("year",),
    ),
    "channel_mix": ExportLayout(
        "Channel Mix",
        "year int, submitted_via string, complaint_count bigint",
        key=("year", "submitted_via"),
        order=("year", "-complaint_count"),
    ),
    "state_summary": ExportLayout(
        "State Summary",
        "state string, complaint_count bigint",
        key=("state",),
        order=("-complaint_count",),
    ),
}

# The dashboard adapters substitute for four of the summaries and must conform to their layouts.
LAYOUTS = MARTS | SUMMARIES
