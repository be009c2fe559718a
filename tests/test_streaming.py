"""Streaming jobs: results after restarts equal the batch results.

Trade rows of the small table folder are delivered into a landing folder as
several files in load order. Each job is run, stopped, and started again
from its checkpoint after more files have landed; at every stop its output
must equal the batch computation over the rows landed so far, so no row is
lost or counted twice across restarts.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import norm_rows, sort_key
from flowlens.config import DEFAULT
from flowlens.operators import quality as Q
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.delivery import read_curated
from flowlens.plans.flow_table import read_latest
from flowlens.sources import TradeTables
from flowlens.streaming import jobs as J

PARTS = 3


def rows_of(df):
    return sorted(norm_rows([tuple(r) for r in df.collect()]), key=sort_key)


def assert_same_rows(got, want):
    assert got.columns == want.columns
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    assert g == w


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


@pytest.fixture(scope="module")
def delivery_files(sf0001):
    """The trade file cut into PARTS files by load time, in a staging folder."""
    table = pq.read_table(f"{sf0001}/trade_flows.parquet").sort_by("loaded_at")
    staging = tempfile.mkdtemp(prefix="staging-", dir="/tmp")
    step = -(-table.num_rows // PARTS)
    paths = []
    for n in range(PARTS):
        path = f"{staging}/part-{n:03d}.parquet"
        pq.write_table(table.slice(n * step, step), path)
        paths.append(path)
    return paths


def land(src: str, landing: str, name: str | None = None) -> None:
    # Write under a hidden name first, then publish with one rename, so the
    # stream never sees a half-written file.
    target = f"{landing}/{name or os.path.basename(src)}"
    hidden = f"{landing}/.{os.path.basename(target)}.tmp"
    with open(src, "rb") as fin, open(hidden, "wb") as fout:
        fout.write(fin.read())
    os.rename(hidden, target)


def landed_trade(spark, landing):
    return spark.read.parquet(*[f"{landing}/{f}" for f in sorted(os.listdir(landing))
                                if f.endswith(".parquet")])


def batch_analysis(spark, tables_dir, trade):
    tables = TradeTables.load(spark, tables_dir)
    return ExposureAnalysis(
        TradeTables(trade, tables.countries, tables.listings, tables.code_map,
                    tables.blocs, tables.overrides),
        DEFAULT,
    )


def test_trade_ingest_resumes(spark, sf0001, delivery_files, run_dir):
    landing = f"{run_dir}/landing"
    os.makedirs(landing)
    curated, quarantine, ckpt = f"{run_dir}/curated", f"{run_dir}/quarantine", f"{run_dir}/ckpt"
    for n, path in enumerate(delivery_files):
        land(path, landing)
        stream = J.trade_stream(spark, landing)
        for q in J.start_trade_ingest(stream, curated, quarantine, ckpt):
            q.awaitTermination()
        trade = landed_trade(spark, landing).select(*Q.TRADE_COLUMNS)
        assert_same_rows(read_curated(spark, curated), Q.curated_flows(trade))
        want_q = Q.quarantined_rows(trade)
        assert_same_rows(spark.read.parquet(quarantine).select(*want_q.columns), want_q)
    # The curated table is partitioned by year.
    assert any(name.startswith("t=") for name in os.listdir(curated))


def test_matched_flows_stream_resumes(spark, sf0001, delivery_files, run_dir):
    landing = f"{run_dir}/landing"
    os.makedirs(landing)
    out, ckpt = f"{run_dir}/out", f"{run_dir}/ckpt"
    for path in delivery_files:
        land(path, landing)
        a = J.streaming_analysis(spark, sf0001, landing, max_files_per_trigger=1)
        J.start_matched_flows(a, out, ckpt).awaitTermination()
        want = batch_analysis(spark, sf0001, landed_trade(spark, landing)).matched_flows
        assert_same_rows(spark.read.parquet(out), want)


def test_importer_exposure_stream_resumes(spark, sf0001, delivery_files, run_dir):
    landing = f"{run_dir}/landing"
    os.makedirs(landing)
    out, ckpt = f"{run_dir}/out", f"{run_dir}/ckpt"
    for path in delivery_files:
        land(path, landing)
        a = J.streaming_analysis(spark, sf0001, landing, max_files_per_trigger=1)
        J.start_importer_exposure(a, out, ckpt).awaitTermination()
        want = batch_analysis(spark, sf0001, landed_trade(spark, landing)).importer_summary
        assert_same_rows(J.read_published(spark, out), want)


def test_bloc_summary_stream_resumes(spark, sf0001, delivery_files, run_dir):
    landing = f"{run_dir}/landing"
    os.makedirs(landing)
    out, ckpt = f"{run_dir}/out", f"{run_dir}/ckpt"
    for path in delivery_files:
        land(path, landing)
        a = J.streaming_analysis(spark, sf0001, landing)
        J.start_bloc_summary(a, out, ckpt).awaitTermination()
        want = batch_analysis(spark, sf0001, landed_trade(spark, landing)).eu_summary
        got = J.read_published(spark, out)
        assert got.count() == 1
        assert_same_rows(got, want)


def test_release_upsert_is_idempotent(spark, sf0001, delivery_files, run_dir):
    landing = f"{run_dir}/landing"
    os.makedirs(landing)
    table, ckpt = f"{run_dir}/table", f"{run_dir}/ckpt"

    def run():
        J.start_release_upsert(J.trade_stream(spark, landing, max_files_per_trigger=1),
                               table, ckpt).awaitTermination()

    # Deliver newest data first, then the rest: late rows of an older release
    # must not replace newer values.
    for path in reversed(delivery_files):
        land(path, landing)
        run()
        trade = landed_trade(spark, landing).select(*Q.TRADE_COLUMNS)
        assert_same_rows(read_latest(spark, table), Q.newest_versions(Q.curated_flows(trade)))
    before = rows_of(read_latest(spark, table))
    # The same rows delivered again under another name leave the table as it is.
    land(delivery_files[0], landing, name="redelivered.parquet")
    run()
    assert rows_of(read_latest(spark, table)) == before
    keys = read_latest(spark, table).groupBy("t", "i", "j", "k").count()
    assert keys.filter(F.col("count") > 1).count() == 0


def test_stream_queries_read_whole_trade_file(spark, sf0001):
    from flowlens.plans import reports
    from flowlens.streaming import queries as S

    assert_same_rows(S.stream_bloc_summary(spark, sf0001), reports.eu_bloc_summary(spark, sf0001))
    # Running again resumes from the checkpoint and adds nothing.
    assert_same_rows(S.stream_bloc_summary(spark, sf0001), reports.eu_bloc_summary(spark, sf0001))
    matched = S.stream_matched_flows(spark, sf0001)
    assert_same_rows(matched, reports.matched_flows(spark, sf0001))
    assert_same_rows(S.stream_matched_flows(spark, sf0001), reports.matched_flows(spark, sf0001))
