"""Invariants: physical choices never change results, and reports agree with each other."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import norm_rows, sort_key
from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import code_prefix, norm_text
from flowlens.plans import delivery, flow_reports, reports
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.sources import TradeTables

NO_BROADCAST = ExposureConfig(broadcast_row_limit=0)

REPORTS = {
    "matched_flows": reports.matched_flows,
    "exposure_by_origin": reports.exposure_by_origin,
    "importer_summary": reports.importer_summary,
    "eu_bloc_summary": reports.eu_bloc_summary,
    "exposure_counted_once": flow_reports.exposure_counted_once,
    "exposure_share_of_imports": flow_reports.exposure_share_of_imports,
    "unmatched_watchlist": flow_reports.unmatched_watchlist,
    "exposure_by_year": delivery.exposure_by_year,
}


def rows_of(df):
    return sorted(norm_rows([tuple(r) for r in df.collect()]), key=sort_key)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_shuffle_form_gives_same_rows(spark, data_dir, name):
    fn = REPORTS[name]
    assert rows_of(fn(spark, data_dir, NO_BROADCAST)) == rows_of(fn(spark, data_dir, DEFAULT))


def test_partitioning_does_not_change_exposure(spark, data_dir):
    tables = TradeTables.load(spark, data_dir)
    shuffled = TradeTables(
        tables.trade.repartition(13, "k"), tables.countries, tables.listings,
        tables.code_map, tables.blocs, tables.overrides,
    )
    a, b = ExposureAnalysis(tables), ExposureAnalysis(shuffled)
    assert rows_of(a.exposure) == rows_of(b.exposure)
    assert rows_of(a.importer_summary) == rows_of(b.importer_summary)


def test_report_totals_agree(spark, data_dir):
    a = ExposureAnalysis(TradeTables.load(spark, data_dir))

    def total(df, col):
        return df.agg(F.sum(col)).first()[0] or 0

    value = total(a.exposure, "value_usd")
    weight = total(a.exposure, "weight_metric_tons")
    assert total(a.importer_summary, "total_value_usd") == value
    assert total(a.importer_summary, "total_weight_metric_tons") == weight
    assert total(a.wide_bloc, "value_usd") == value
    wide = a.wide_summary.first()
    assert wide.total_value_usd == int(value)
    assert wide.total_weight_metric_tons == weight
    assert a.eu_summary.first().total_value_usd <= wide.total_value_usd
    # Counting each flow once never gives more than counting every match.
    once = total(flow_reports.exposure_counted_once(spark, data_dir), "value_usd")
    assert once <= value


def test_normalizers_are_idempotent(spark, data_dir):
    listings = spark.read.parquet(f"{data_dir}/goods_list.parquet")
    names = listings.select(norm_text("Country").alias("a")).select("a", norm_text("a").alias("b"))
    assert names.filter(F.col("a") != F.col("b")).count() == 0
    codes = spark.read.parquet(f"{data_dir}/goods_codes.parquet")
    once = codes.select(code_prefix("HTS_code_US").alias("a")).select("a", code_prefix("a").alias("b"))
    assert once.filter(F.col("a") != F.col("b")).count() == 0


def test_longest_prefix_adds_up_to_counted_once(spark, data_dir):
    by_good = flow_reports.exposure_longest_prefix(spark, data_dir).groupBy("importer_iso3").agg(
        F.sum("value_usd").alias("v"), F.sum("weight_metric_tons").alias("w"), F.sum("flow_rows").alias("n")
    )
    once = flow_reports.exposure_counted_once(spark, data_dir)
    assert rows_of(by_good) == rows_of(once.select("importer_iso3", "value_usd", "weight_metric_tons", "flow_rows"))


def test_origin_concentration_is_a_share(spark, data_dir):
    df = flow_reports.origin_concentration(spark, data_dir)
    assert df.count() > 0
    bad = df.filter(
        (F.col("hhi") <= 0) | (F.col("hhi") > 1.000000001)
        | (F.col("top_origin_share") < F.col("hhi") - 1e-9)
        | ((F.col("origins") == 1) & F.col("hhi").isNotNull() & (F.abs(F.col("hhi") - 1) > 1e-9))
    )
    assert bad.count() == 0
