"""Physical plans: no nested-loop or Cartesian joins, no Python, one pruned trade scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from flowlens.plans import delivery, flow_reports, reports

YEAR_REPORTS = {
    "matched_flows": reports.matched_flows,
    "exposure_by_origin": reports.exposure_by_origin,
    "importer_summary": reports.importer_summary,
    "eu_bloc_exposure": reports.eu_bloc_exposure,
    "eu_bloc_summary": reports.eu_bloc_summary,
    "eu_bloc_top_products": reports.eu_bloc_top_products,
    "eea_bloc_exposure": reports.eea_bloc_exposure,
    "eea_bloc_summary": reports.eea_bloc_summary,
    "eea_bloc_top_products": reports.eea_bloc_top_products,
    "matched_flows_parity": reports.matched_flows_parity,
    "eu_bloc_summary_parity": reports.eu_bloc_summary_parity,
    "global_importer_exposure": reports.global_importer_exposure,
    "exposure_counted_once": flow_reports.exposure_counted_once,
    "exposure_share_of_imports": flow_reports.exposure_share_of_imports,
    "exposure_hs_rollup": flow_reports.exposure_hs_rollup,
    "double_counted_flows": flow_reports.double_counted_flows,
    "approx_distinct_products": flow_reports.approx_distinct_products,
    "approx_unit_value_quantiles": flow_reports.approx_unit_value_quantiles,
    "approx_distinct_exporters_per_good": flow_reports.approx_distinct_exporters_per_good,
    "bloc_good_totals": reports.bloc_good_totals,
    "bloc_exposure_by_origin": reports.bloc_exposure_by_origin,
    "exposure_longest_prefix": flow_reports.exposure_longest_prefix,
    "origin_concentration": flow_reports.origin_concentration,
    "unmatched_watchlist": flow_reports.unmatched_watchlist,
    "watchlist_coverage_by_origin": flow_reports.watchlist_coverage_by_origin,
}

ALL_YEARS = {
    "exposure_by_year": delivery.exposure_by_year,
    "exposure_by_release": delivery.exposure_by_release,
    "trade_quality_report": delivery.trade_quality_report,
    "duplicate_trade_rows": delivery.duplicate_trade_rows,
    "release_restatements": delivery.release_restatements,
}

FORBIDDEN = [
    "BroadcastNestedLoopJoin",
    "CartesianProduct",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def trade_scans(plan: str) -> list[str]:
    """The detail blocks of the plan's scans of the trade table."""
    blocks = re.split(r"\n\n", plan)
    return [b for b in blocks if "Scan parquet" in b and "trade_flows.parquet" in b]


@pytest.mark.parametrize("name", sorted(YEAR_REPORTS))
def test_year_report_plan(spark, sf0001, name):
    plan = plan_text(YEAR_REPORTS[name](spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    scans = trade_scans(plan)
    assert len(scans) == 1, f"{name} reads trade {len(scans)} times"
    scan = scans[0]
    assert "EqualTo(t,2024)" in scan
    read_schema = re.search(r"ReadSchema: (.*)", scan).group(1)
    assert "release" not in read_schema and "loaded_at" not in read_schema


@pytest.mark.parametrize("name", sorted(ALL_YEARS))
def test_all_year_plan(spark, sf0001, name):
    plan = plan_text(ALL_YEARS[name](spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    assert len(trade_scans(plan)) == 1


def test_prefix_join_is_a_hash_join(spark, sf0001):
    plan = plan_text(reports.prefix_matches(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "startswith" in plan.lower() or "StartsWith" in plan
