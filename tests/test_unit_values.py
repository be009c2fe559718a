"""Flows with an unusual value per ton: medians of odd and even groups, found by sorting rows."""

from __future__ import annotations

import statistics
from datetime import datetime
from decimal import Decimal

import pytest

from flowlens.plans.unit_values import suspect_unit_values
from flowlens.sources.schemas import TRADE_FLOWS


def test_unusual_values_per_ton(spark, tmp_path):
    # Values and weights are made up: product 010121 has 11 flows, 010129 has 12 and 010130 too few.
    values = {"010121": [*range(100, 110), 9000], "010129": [*range(200, 211), 1], "010130": [*range(100, 108), 9000]}
    rows = [
        {"t": 2024, "i": n, "j": 1, "k": k, "v": Decimal(v), "q": Decimal(1000), "release": 202501, "loaded_at": datetime(2025, 1, 20)}
        for k, vs in values.items() for n, v in enumerate(vs)
    ]
    spark.createDataFrame([tuple(r[f] for f in TRADE_FLOWS.names) for r in rows], TRADE_FLOWS).write.parquet(f"{tmp_path}/trade_flows.parquet")
    found = suspect_unit_values(spark, str(tmp_path))
    assert {(r.k, r.i): (r.usd_per_ton, r.typical_usd_per_ton) for r in found.collect()} == {
        ("010121", 10): (9000.0, pytest.approx(statistics.median(values["010121"]))),
        ("010129", 11): (1.0, pytest.approx((204 * 205) ** 0.5)),
    }
    # A product's flows in one array would be sorted again for each of them.
    plan = found._jdf.queryExecution().toString()
    assert "collect_list" not in plan and "array_sort" not in plan
