"""The static report's tables, gathered into one long frame.

Sections: top_categories, revenue_by_gender, latest_daily, latest_run, recent_runs, run_count
and sales_summary (the summary file's rows). Each row holds its section, its line within the
section and the row's fields as JSON, so one frame carries tables of different shapes;
`report_tables` gives the same tables as separate DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import reports, runlog
from salesmart.operators.summary import summary_export_rows


def report_tables(facts: DataFrame, summary: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    return {
        "top_categories": reports.top_categories_by_units(facts),
        "revenue_by_gender": reports.gender_revenue_ranked(facts),
        "latest_daily": reports.latest_daily_revenue(summary),
        "latest_run": runlog.latest_run(log),
        "recent_runs": runlog.recent_runs(log),
        "run_count": runlog.run_count(log),
        "sales_summary": summary_export_rows(summary),
    }


_LINE_ORDER = {
    "top_categories": "rank",
    "revenue_by_gender": "rank",
    "latest_daily": "rank",
    "recent_runs": "position",
    "sales_summary": "export_rank",
}


def report_bundle(facts: DataFrame, summary: DataFrame, log: DataFrame) -> DataFrame:
    """All report tables as (section, line, content) rows; content is the row as JSON."""
    parts = []
    for section, table in report_tables(facts, summary, log).items():
        order = _LINE_ORDER.get(section)
        line = F.col(order).cast("int") if order else F.lit(1)
        parts.append(
            table.select(
                F.lit(section).alias("section"),
                line.alias("line"),
                F.to_json(F.struct(*[F.col(c) for c in table.columns])).alias("content"),
            )
        )
    bundle = parts[0]
    for part in parts[1:]:
        bundle = bundle.unionByName(part)
    return bundle
