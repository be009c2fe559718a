"""Indirect routes and top lanes against plain computation."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import pytest

from flowlens.plans import lanes, routes
from flowlens.plans.reports import analysis
from flowlens.plans.sourcing import indirect_exposure


def _routes_plainly(a, settled: float) -> dict:
    scope = {r.iso3 for r in a.scope.collect()}
    watch = {(r.origin_iso3, r.hs_code) for r in a.watchlist.collect()}
    flows = [
        (r.exporter_iso3, r.importer_iso3, r.k, float(r.v) * 1000, any((r.exporter_iso3, r.k[:n]) in watch for n in range(1, 7)))
        for r in a.flows.filter("v > 0 and exporter_iso3 != importer_iso3").collect()
    ]
    out = defaultdict(float)
    for x, _, k, v, _ in flows:
        out[x, k] += v
    share, first, before = {}, None, 0.0
    while True:
        into = defaultdict(float)
        for x, m, k, v, flagged in flows:
            into[m, k] += v if flagged else v * share.get((x, k), 0.0)
        share = {(x, k): min(value / out[x, k], 1.0) for (x, k), value in into.items() if x not in scope and (x, k) in out}
        first = first or share
        passed = sum(v * share.get((x, k), 0.0) for x, _, k, v, flagged in flows if not flagged)
        if passed - before <= settled * before:
            break
        before = passed
    sums = defaultdict(lambda: [0.0, 0.0])
    for x, m, k, v, flagged in flows:
        if not flagged and m in scope and share.get((x, k)):
            sums[m, x][0] += v * share[x, k]
            sums[m, x][1] += v * first.get((x, k), 0.0)
    return dict(sums)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_routes_over_several_countries(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    found = {(r.importer_iso3, r.via_iso3): [r.indirect_value_usd, r.one_country_usd] for r in routes.multi_country_exposure(spark, folder).collect()}
    expected = _routes_plainly(analysis(spark, folder), routes.SETTLED)
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in found)
    one_country = {(r.importer_iso3, r.via_iso3): r.indirect_value_usd for r in indirect_exposure(spark, folder).collect()}
    outside = {key: value for key, value in found.items() if value[1]}
    assert all(one_country[key] == pytest.approx(value[1]) for key, value in outside.items())


@pytest.mark.parametrize("kept", [lanes.KEPT, 1500])
def test_top_lanes_keep_their_error(spark, sf001, monkeypatch, kept):
    monkeypatch.setattr(lanes, "KEPT", kept)
    a = analysis(spark, sf001)
    every = replace(a.config, year=0)
    flows = lanes.M.attach_parties(lanes.M.normalized_flows(a.tables.trade.filter("v > 0")), a.tables.countries, every)
    flagged = lanes.M.prefix_semi_join(lanes.M.scope_importers(flows, a.scope, every), a.watchlist, every)
    exact = {tuple(r)[:3]: float(r[3]) for r in flagged.groupBy(*lanes.LANE).agg(lanes.total(lanes.usd("v"))).collect()}
    total = sum(exact.values())
    found = {tuple(r)[:3]: r for r in lanes.approx_top_lanes(spark, sf001).collect()}
    assert {lane for lane, value in exact.items() if value >= 0.001 * total} <= found.keys()
    for lane, row in found.items():
        assert float(row.total_value_usd) == pytest.approx(total)
        assert exact[lane] >= 0.0005 * total and abs(row.value_usd - exact[lane]) <= 0.0005 * total
