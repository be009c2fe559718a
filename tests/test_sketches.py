"""Approximate queries against exact brute-force answers over the same rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from flowlens.functions import norm_text, usd
from flowlens.plans import flow_reports
from flowlens.plans.reports import analysis

SCALES = ["sf0.01", "odd"]


def within(estimate: int, exact: int) -> bool:
    if exact <= 20:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.fixture(params=SCALES)
def data_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_distinct_products_close_to_exact(spark, data_dir):
    got = {r.importer_iso3: r for r in flow_reports.approx_distinct_products(spark, data_dir).collect()}
    # Exact: matched flow rows of in-scope importers, each counted once.
    a = analysis(spark, data_dir)
    matched = a.scoped.join(
        a.prefix_matches.select("exporter_iso3", "k").distinct(), ["exporter_iso3", "k"], "left_semi"
    )
    exact = matched.groupBy("importer_iso3").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("k").alias("products")
    ).collect()
    assert set(got) == {r.importer_iso3 for r in exact}
    for r in exact:
        assert got[r.importer_iso3].flow_rows == r.rows
        assert within(got[r.importer_iso3].distinct_products, r.products), r


def test_distinct_exporters_per_good_close_to_exact(spark, data_dir):
    got = {r.good_norm: r for r in flow_reports.approx_distinct_exporters_per_good(spark, data_dir).collect()}
    a = analysis(spark, data_dir)
    goods = a.watchlist.select(norm_text("good").alias("good_norm")).distinct()
    prefixes = a.clean_map.join(goods, "good_norm", "left_semi").select("good_norm", F.col("hs6").alias("p"))
    flows = a.flows.withColumn("_row", F.monotonically_increasing_id())
    # Brute force: test every flow row against every prefix.
    carried = flows.join(prefixes, flows["k"].startswith(prefixes["p"])).select(
        "_row", "exporter_iso3", "good_norm"
    ).distinct()
    exact = {
        r.good_norm: r
        for r in carried.groupBy("good_norm").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("exporter_iso3").alias("exporters")
        ).collect()
    }
    assert set(got) == {r.good_norm for r in goods.collect()}
    for good, row in got.items():
        want = exact.get(good)
        assert row.flow_rows == (want.rows if want else 0)
        assert within(row.exporters, want.exporters if want else 0), (good, row, want)


def test_unit_value_quantiles_within_rank_error(spark, data_dir):
    got = {r.good: r for r in flow_reports.approx_unit_value_quantiles(spark, data_dir).collect()}
    pairs = analysis(spark, data_dir).prefix_matches.filter(F.col("v").isNotNull() & (F.col("q") > 0))
    unit = (usd("v").cast("double") / F.col("q").cast("double")).alias("u")
    values = pairs.groupBy("good").agg(F.sort_array(F.collect_list(unit)).alias("us")).collect()
    assert set(got) == {r.good for r in values}
    for r in values:
        n = len(r.us)
        row = got[r.good]
        assert row.pairs == n
        slack = max(1, math.floor(0.01 * n))
        for share, estimate in ((0.5, row.median_usd_per_ton), (0.9, row.p90_usd_per_ton)):
            target = math.ceil(share * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert r.us[lo - 1] <= estimate <= r.us[hi - 1], (r.good, share, estimate)
        assert row.median_usd_per_ton <= row.p90_usd_per_ton
