"""Exposure kept up to date from changed flows, against full recomputation."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from flowlens.plans import delivery, revisions
from flowlens.plans.reports import analysis


def _exposure(rows):
    return sorted((r.t, r.importer_iso3, r[2]) for r in rows.collect())


@pytest.fixture(scope="module")
def deliveries(spark, sf0001):
    """Two releases, and a made-up third that restates some flows."""
    trade = spark.read.parquet(f"{sf0001}/trade_flows.parquet")
    third = trade.where("release = 202501 and i % 3 = 0").withColumn("release", F.lit(202602)).withColumn("v", (F.col("v") * 2).cast("decimal(18,3)"))
    return {202501: trade.where("release = 202501"), 202601: trade.where("release = 202601"), 202602: third}


def test_stored_exposure_equals_recomputation_in_any_order(spark, sf0001, deliveries, tmp_path):
    a = analysis(spark, sf0001)
    orders = list(itertools.permutations(deliveries))
    every = None
    for order in (orders[0], orders[-1], orders[2]):
        home = str(tmp_path / "-".join(map(str, order)))
        for release in (*order, order[0]):
            revisions.take_in_delivery(spark, deliveries[release], release, a, home)
        found = _exposure(revisions.stored_exposure(spark, home))
        every = every or found
        assert found == every
    latest = deliveries[202501].unionByName(deliveries[202601]).unionByName(deliveries[202602])
    pairs = delivery.newest_matches(a, delivery.Q.curated_flows(latest))
    full = pairs.groupBy("t", "importer_iso3").agg(revisions.total(revisions.usd("v")))
    assert every == _exposure(full)


def test_revisions_add_up_and_stay(spark, sf0001):
    first = sorted(map(tuple, revisions.exposure_revision_run(spark, sf0001).collect()))
    assert first == sorted(map(tuple, revisions.exposure_revision_run(spark, sf0001).collect()))
    exposure = {}
    for release, t, importer, after, new, restated in first:
        assert after == exposure.get((t, importer), 0) + new + restated
        exposure[t, importer] = after
    assert _exposure(delivery.exposure_by_year(spark, sf0001).select("t", "importer_iso3", "value_usd")) == sorted((*k, v) for k, v in exposure.items())
