"""The release refresh job: failed deliveries leave the published reports as they were."""

from __future__ import annotations

import pytest

from flowlens.plans import refresh
from flowlens.plans.reports import analysis
from flowlens.sources import work_folder


def test_failed_delivery_keeps_published_reports(spark, sf0001, monkeypatch):
    a = analysis(spark, sf0001)
    home = work_folder(spark, sf0001, "refresh_test")
    old = a.tables.trade.where("release = 202501")
    refresh.take_in_release(spark, old, a, home)

    def published():
        return sorted(map(tuple, refresh.published_report(spark, home, "importer_summary").collect()))

    before = published()
    assert before
    with pytest.raises(ValueError, match="no flow"):
        refresh.take_in_release(spark, old.limit(0), a, home)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh.X, "importer_summary", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.take_in_release(spark, a.tables.trade.where("release = 202601"), a, home)
    assert published() == before
