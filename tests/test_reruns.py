"""Jobs that run again, and trade tables that are stored as a folder."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, PARITY
from flowlens.functions.text import flow_code
from flowlens.plans import delivery, flow_table, jobs, reports
from flowlens.operators import quality as Q
from flowlens.operators.matching import exploded_prefix_join, prefix_join
from flowlens.sources import current_run, publish_run, work_folder
from flowlens.sources.versions import current_version
from flowlens.streaming import queries as streams


@pytest.fixture(scope="module")
def as_folder(spark, sf0001, tmp_path_factory) -> str:
    """The tables of a folder, with trade split over several part files."""
    folder = tmp_path_factory.mktemp("parts")
    for table in ("country_codes", "goods_list", "goods_codes", "bloc_members", "alias_overrides"):
        shutil.copy(f"{sf0001}/{table}.parquet", folder / f"{table}.parquet")
    spark.read.parquet(f"{sf0001}/trade_flows.parquet").repartition(3).write.parquet(f"{folder}/trade_flows.parquet")
    return str(folder)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_folder_of_part_files(spark, as_folder):
    assert _rows(streams.stream_matched_flows(spark, as_folder)) == _rows(reports.matched_flows(spark, as_folder)) != []
    assert _rows(streams.stream_trade_ingest(spark, as_folder)) == _rows(delivery.ingest_trade_flows(spark, as_folder)) != []


def test_each_configuration_has_its_own_stream(spark, as_folder):
    for config in (DEFAULT, PARITY):
        assert _rows(streams.stream_bloc_summary(spark, as_folder, config)) == _rows(reports.eu_bloc_summary(spark, as_folder, config))


def test_merges_add_to_one_table(spark, sf0001, tmp_path):
    trade = spark.read.parquet(f"{sf0001}/trade_flows.parquet")
    table = str(tmp_path / "latest")
    flow_table.merge_releases(spark, trade.where("release = 202601"), table)
    for _ in range(2):  # older rows come late, and twice
        merged = flow_table.merge_releases(spark, trade.where("release = 202501"), table)
    assert _rows(merged) == _rows(flow_table.merge_releases(spark, trade, str(tmp_path / "at_once")))


def test_a_run_replaces_the_current_reports(spark, sf0001):
    jobs.formatted_importer_summary(spark, sf0001)
    first = current_run(spark, sf0001, "formatted/importer_summary")
    report = jobs.formatted_importer_summary(spark, sf0001)
    second = current_run(spark, sf0001, "formatted/importer_summary")
    assert first != second
    written = spark.read.option("header", True).csv(second)
    assert written.columns == report.columns and _rows(written) == _rows(report)


def test_a_failed_guard_stops_the_job(spark, sf0001, tmp_path):
    with pytest.raises(ValueError, match="no trade flow matches"):
        jobs.run_exposure_reports(spark, sf0001, str(tmp_path / "reports"), replace(DEFAULT, year=1900))


def test_a_code_with_a_line_end_is_cleaned(spark):
    rows = spark.createDataFrame([("123\n",), ("71080",)], "k string").select(flow_code("k").alias("k")).collect()
    assert [r.k for r in rows] == ["123", "071080"]


def test_quarantine_is_written(spark, sf0001):
    rows = delivery.trade_quarantine(spark, sf0001)
    assert rows.inputFiles() and "quarantine" in rows.inputFiles()[0] and rows.count() > 0


def test_a_release_taken_in_again_leaves_the_table_as_it_is(spark, sf0001, tmp_path, monkeypatch):
    trade = spark.read.parquet(f"{sf0001}/trade_flows.parquet")
    home = str(tmp_path / "flows")
    for release in (202501, 202601):
        flow_table.merge_releases(spark, trade.where(f"release = {release}"), home)
    before = current_version(spark, home)
    for release in (202601, 202501, 202601):
        flow_table.merge_releases(spark, trade.where(f"release = {release}"), home)
    assert current_version(spark, home) == before
    monkeypatch.setattr(flow_table, "STALE_SHARE", 0)
    restated = trade.where("release = 202601").limit(500).withColumn("release", F.lit(202701)).withColumn("v", F.lit(1).cast("decimal(18,3)"))
    merged = flow_table.merge_releases(spark, restated, home)
    after = current_version(spark, home)
    assert len(after.of("flows")) == 1 and after.of("flows")[0].rows == merged.count()
    assert _rows(merged) == _rows(Q.newest_versions(Q.curated_flows(trade.unionByName(restated))))


def test_readers_do_not_see_unfinished_merges(spark, sf0001, tmp_path, monkeypatch):
    trade = spark.read.parquet(f"{sf0001}/trade_flows.parquet")
    home = str(tmp_path / "flows")
    before = _rows(flow_table.merge_releases(spark, trade.where("release = 202501"), home))

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(flow_table, "commit", stopped)
        flow_table.merge_releases(spark, trade, home)
    assert _rows(flow_table.read_latest(spark, home)) == before
    assert _rows(flow_table.merge_releases(spark, trade, home)) == _rows(Q.newest_versions(Q.curated_flows(trade)))


def test_the_run_that_finished_last_is_current(spark, tmp_path):
    job = work_folder(spark, str(tmp_path), "two_runs")
    for run in ("run-b", "run-a"):  # started in the same second, so their names don't tell
        publish_run(spark, f"{job}/{run}")
    assert current_run(spark, str(tmp_path), "two_runs") == f"{job}/run-a"


def test_entries_of_any_length_match_by_prefix(spark):
    flows = spark.createDataFrame([("A", k) for k in ("010203", "5", "51", "510000", "999999")], "exporter_iso3 string, k string")
    entries = spark.createDataFrame([("A", "g", c) for c in ("5", "51", "0102", "010203", "99999")] + [("B", "g", "0")], "origin_iso3 string, good string, hs_code string")
    found = {(r.k, r.hs_code) for r in prefix_join(flows, entries).collect()}
    assert found == {(r.k, r.hs_code) for r in exploded_prefix_join(flows, entries).collect()}
    assert found == {("010203", "0102"), ("010203", "010203"), ("5", "5"), ("51", "5"), ("51", "51"), ("510000", "5"), ("510000", "51"), ("999999", "99999")}
