"""Every query with a plain SQL statement gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from flowlens.plans import delivery, flow_reports, jobs, refresh, reports, revisions, routes, sourcing, suggestions, unit_values
from flowlens.plans import sourcing_sql as Q
from flowlens.plans import sql_equivalents as S

CASES = {
    "country_aliases": (reports.country_aliases, S.COUNTRY_ALIASES_SQL),
    "country_alias_lookup": (reports.country_alias_lookup, S.COUNTRY_ALIAS_LOOKUP_SQL),
    "alias_clashes": (reports.alias_clashes, S.ALIAS_CLASHES_SQL),
    "iso3_conflicts": (reports.iso3_conflicts, S.ISO3_CONFLICTS_SQL),
    "flagged_listings": (reports.flagged_listings, S.FLAGGED_LISTINGS_SQL),
    "resolved_listings": (reports.resolved_listings, S.RESOLVED_LISTINGS_SQL),
    "unresolved_countries": (reports.unresolved_countries, S.UNRESOLVED_COUNTRIES_SQL),
    "clean_code_map": (reports.clean_code_map, S.CLEAN_CODE_MAP_SQL),
    "codes_per_good": (reports.codes_per_good, S.CODES_PER_GOOD_SQL),
    "code_map_anomalies": (reports.code_map_anomalies, S.CODE_MAP_ANOMALIES_SQL),
    "watchlist_entries": (reports.watchlist_entries, S.WATCHLIST_ENTRIES_SQL),
    "watchlist": (reports.watchlist, S.WATCHLIST_SQL),
    "unmapped_flagged_goods": (reports.unmapped_flagged_goods, S.UNMAPPED_FLAGGED_GOODS_SQL),
    "overlapping_prefixes": (reports.overlapping_prefixes, S.OVERLAPPING_PREFIXES_SQL),
    "importer_scope": (reports.importer_scope, S.IMPORTER_SCOPE_SQL),
    "trade_year_flows": (reports.trade_year_flows, S.TRADE_YEAR_FLOWS_SQL),
    "flows_with_parties": (reports.flows_with_parties, S.FLOWS_WITH_PARTIES_SQL),
    "flows_touching_listed": (reports.flows_touching_listed, S.FLOWS_TOUCHING_LISTED_SQL),
    "scoped_flows": (reports.scoped_flows, S.SCOPED_FLOWS_SQL),
    "prefix_matches": (reports.prefix_matches, S.PREFIX_MATCHES_SQL),
    "matched_flows": (reports.matched_flows, S.MATCHED_FLOWS_SQL),
    "exposure_by_origin": (reports.exposure_by_origin, S.EXPOSURE_BY_ORIGIN_SQL),
    "importer_summary": (reports.importer_summary, S.IMPORTER_SUMMARY_SQL),
    "eu_bloc_exposure": (reports.eu_bloc_exposure, S.EU_BLOC_EXPOSURE_SQL),
    "eu_bloc_summary": (reports.eu_bloc_summary, S.EU_BLOC_SUMMARY_SQL),
    "eu_bloc_top_products": (reports.eu_bloc_top_products, S.EU_BLOC_TOP_PRODUCTS_SQL),
    "eea_bloc_exposure": (reports.eea_bloc_exposure, S.EEA_BLOC_EXPOSURE_SQL),
    "eea_bloc_summary": (reports.eea_bloc_summary, S.EEA_BLOC_SUMMARY_SQL),
    "eea_bloc_top_products": (reports.eea_bloc_top_products, S.EEA_BLOC_TOP_PRODUCTS_SQL),
    "matched_flows_parity": (reports.matched_flows_parity, S.MATCHED_FLOWS_PARITY_SQL),
    "exposure_by_origin_parity": (reports.exposure_by_origin_parity, S.EXPOSURE_BY_ORIGIN_PARITY_SQL),
    "importer_summary_parity": (reports.importer_summary_parity, S.IMPORTER_SUMMARY_PARITY_SQL),
    "eu_bloc_exposure_parity": (reports.eu_bloc_exposure_parity, S.EU_BLOC_EXPOSURE_PARITY_SQL),
    "eu_bloc_summary_parity": (reports.eu_bloc_summary_parity, S.EU_BLOC_SUMMARY_PARITY_SQL),
    "eu_bloc_top_products_parity": (reports.eu_bloc_top_products_parity, S.EU_BLOC_TOP_PRODUCTS_PARITY_SQL),
    "importer_totals": (reports.importer_totals, S.IMPORTER_TOTALS_SQL),
    "importer_good_totals": (reports.importer_good_totals, S.IMPORTER_GOOD_TOTALS_SQL),
    "top_good_per_importer": (reports.top_good_per_importer, S.TOP_GOOD_PER_IMPORTER_SQL),
    "top_goods_per_importer": (reports.top_goods_per_importer, S.TOP_GOODS_PER_IMPORTER_SQL),
    "exposure_by_exporter": (reports.exposure_by_exporter, S.EXPOSURE_BY_EXPORTER_SQL),
    "top_origins_per_importer": (reports.top_origins_per_importer, S.TOP_ORIGINS_PER_IMPORTER_SQL),
    "bloc_good_totals": (reports.bloc_good_totals, S.BLOC_GOOD_TOTALS_SQL),
    "bloc_exposure_by_origin": (reports.bloc_exposure_by_origin, S.BLOC_EXPOSURE_BY_ORIGIN_SQL),
    "global_importer_exposure": (reports.global_importer_exposure, S.GLOBAL_IMPORTER_EXPOSURE_SQL),
    "unit_value_by_good": (reports.unit_value_by_good, S.UNIT_VALUE_BY_GOOD_SQL),
    "exposure_counted_once": (flow_reports.exposure_counted_once, S.EXPOSURE_COUNTED_ONCE_SQL),
    "exposure_share_of_imports": (flow_reports.exposure_share_of_imports, S.EXPOSURE_SHARE_OF_IMPORTS_SQL),
    "exposure_by_chapter": (flow_reports.exposure_by_chapter, S.EXPOSURE_BY_CHAPTER_SQL),
    "exposure_hs_rollup": (flow_reports.exposure_hs_rollup, S.EXPOSURE_HS_ROLLUP_SQL),
    "double_counted_flows": (flow_reports.double_counted_flows, S.DOUBLE_COUNTED_FLOWS_SQL),
    "unmatched_watchlist": (flow_reports.unmatched_watchlist, S.UNMATCHED_WATCHLIST_SQL),
    "watchlist_coverage_by_origin": (flow_reports.watchlist_coverage_by_origin,
                                     S.WATCHLIST_COVERAGE_BY_ORIGIN_SQL),
    "exposure_longest_prefix": (flow_reports.exposure_longest_prefix, S.EXPOSURE_LONGEST_PREFIX_SQL),
    "origin_concentration": (flow_reports.origin_concentration, S.ORIGIN_CONCENTRATION_SQL),
    "nonempty_checks": (jobs.nonempty_checks, S.NONEMPTY_CHECKS_SQL),
    "trade_quarantine": (delivery.trade_quarantine, S.TRADE_QUARANTINE_SQL),
    "ingest_trade_flows": (delivery.ingest_trade_flows, S.INGEST_TRADE_FLOWS_SQL),
    "duplicate_trade_rows": (delivery.duplicate_trade_rows, S.DUPLICATE_TRADE_ROWS_SQL),
    "merge_trade_releases": (delivery.merge_trade_releases, S.MERGE_TRADE_RELEASES_SQL),
    "release_restatements": (delivery.release_restatements, S.RELEASE_RESTATEMENTS_SQL),
    "trade_quality_report": (delivery.trade_quality_report, S.TRADE_QUALITY_REPORT_SQL),
    "exposure_by_year": (delivery.exposure_by_year, S.EXPOSURE_BY_YEAR_SQL),
    "exposure_year_change": (delivery.exposure_year_change, S.EXPOSURE_YEAR_CHANGE_SQL),
    "exposure_by_release": (delivery.exposure_by_release, S.EXPOSURE_BY_RELEASE_SQL),
    "read_country_codes": (jobs.read_country_codes, S.READ_COUNTRY_CODES_SQL),
    "read_goods_list": (jobs.read_goods_list, S.READ_GOODS_LIST_SQL),
    "read_code_map": (jobs.read_code_map, S.READ_CODE_MAP_SQL),
    "formatted_matched_flows": (jobs.formatted_matched_flows, S.FORMATTED_MATCHED_FLOWS_SQL),
    "formatted_importer_summary": (jobs.formatted_importer_summary, S.FORMATTED_IMPORTER_SUMMARY_SQL),
    "exposure_report_run": (jobs.exposure_report_run, S.EXPOSURE_REPORT_RUN_SQL),
    "parity_report_run": (jobs.parity_report_run, S.PARITY_REPORT_RUN_SQL),
    "late_rows_exposure": (sourcing.late_rows_exposure, S.LATE_ROWS_EXPOSURE_SQL),
    "flagged_sourcing_share": (sourcing.flagged_sourcing_share, S.FLAGGED_SOURCING_SHARE_SQL),
    "mapping_breadth_by_good": (sourcing.mapping_breadth_by_good, S.MAPPING_BREADTH_BY_GOOD_SQL),
    "range_listing_exposure": (sourcing.range_listing_exposure, S.RANGE_LISTING_EXPOSURE_SQL),
    "indirect_exposure": (sourcing.indirect_exposure, S.INDIRECT_EXPOSURE_SQL),
    "exposure_change_causes": (sourcing.exposure_change_causes, S.EXPOSURE_CHANGE_CAUSES_SQL),
    "release_refresh_run": (refresh.release_refresh_run, S.RELEASE_REFRESH_RUN_SQL),
    "exposure_revision_run": (revisions.exposure_revision_run, Q.EXPOSURE_REVISION_RUN_SQL),
    "rerouting_suspects": (routes.rerouting_suspects, Q.REROUTING_SUSPECTS_SQL),
    "alternative_suppliers": (routes.alternative_suppliers, Q.ALTERNATIVE_SUPPLIERS_SQL),
    "exposure_estimated_weight": (unit_values.exposure_estimated_weight, Q.EXPOSURE_ESTIMATED_WEIGHT_SQL),
    "suspect_unit_values": (unit_values.suspect_unit_values, Q.SUSPECT_UNIT_VALUES_SQL),
    "suggested_good_codes": (suggestions.suggested_good_codes, Q.SUGGESTED_GOOD_CODES_SQL),
}

# Reports whose row order is fully determined by their sort keys.
ORDERED = {
    "exposure_by_origin", "importer_summary", "eu_bloc_exposure",
    "eu_bloc_top_products", "eea_bloc_exposure", "eea_bloc_top_products",
    "exposure_by_origin_parity", "importer_summary_parity", "eu_bloc_exposure_parity",
    "eu_bloc_top_products_parity", "formatted_importer_summary",
}

SCALES = [s for s in os.environ.get("FLOWLENS_TEST_SCALES", "sf0.01,odd").split(",") if s]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    fn, sql = CASES[name]
    assert_same(fn(spark, data_dir), data_dir, sql, ordered=name in ORDERED)
