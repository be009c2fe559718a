"""Trade files delivered again: corrected, reordered, unchanged, added, and a job that stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.plans import file_loads


def _outcomes(spark, home):
    return {r.file: (r.outcome, r.rows) for r in file_loads.last_delivery(spark, home).collect()}


def _rows(df):
    return sorted(map(str, df.select(*file_loads.TRADE_COLUMNS).collect()))


def test_files_under_old_names(spark, sf0001, tmp_path, monkeypatch):
    trade = spark.read.parquet(f"{sf0001}/trade_flows.parquet").orderBy(*file_loads.TRADE_COLUMNS).limit(900).cache()
    home = str(tmp_path / "table")

    def deliver(name, **files):
        for file, rows in files.items():
            rows.write.parquet(f"{tmp_path}/{name}/{file}")
        return f"{tmp_path}/{name}"

    a, b, c = (trade.filter(F.abs(F.xxhash64("i", "j", "k")) % 3 == n) for n in range(3))
    first = deliver("first", a=a, b=b.filter("q is not null"))
    file_loads.take_in_files(spark, first, home)
    assert _outcomes(spark, home) == {"a": ("new", a.count()), "b": ("new", b.filter("q is not null").count())}
    second = deliver("second", a=a.orderBy(F.desc("k")).repartition(3), b=b, c=c)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(file_loads, "commit", stopped)
        file_loads.take_in_files(spark, second, home)
    assert _rows(file_loads.loaded_rows(spark, home)) == _rows(a.union(b.filter("q is not null")))
    file_loads.take_in_files(spark, second, home)
    counts = {"a": a.count(), "b": b.count(), "c": c.count()}
    assert _outcomes(spark, home) == {"a": ("unchanged", counts["a"]), "b": ("replaced", counts["b"]), "c": ("new", counts["c"])}
    assert _rows(file_loads.loaded_rows(spark, home)) == _rows(trade)
    for again in (second, deliver("third", a=a, b=b, c=c)):
        file_loads.take_in_files(spark, again, home)
        assert _outcomes(spark, home) == {file: ("unchanged", n) for file, n in counts.items()}
    file_loads.take_in_files(spark, deliver("fourth", b=b.limit(0)), home)
    assert _outcomes(spark, home) == {"b": ("replaced", 0)}
    assert _rows(file_loads.loaded_rows(spark, home)) == _rows(a.union(c))


def test_rows_are_written_where_they_are_read(spark, tmp_path, monkeypatch):
    trade = spark.range(500).selectExpr(
        "2024 t", "id % 7 i", "id % 5 j", "string(id) k", "cast(id as decimal(18,3)) v", "cast(nullif(id % 3, 0) as decimal(18,3)) q",
        "202501 release", "timestamp'2025-01-20 00:00:00' loaded_at",
    )
    trade.repartition(3).write.parquet(f"{tmp_path}/in/a b")
    plans, write = [], file_loads.write_part

    def noted(version, name, df, *args):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return write(version, name, df, *args)

    monkeypatch.setattr(file_loads, "write_part", noted)
    file_loads.take_in_files(spark, f"{tmp_path}/in", str(tmp_path / "table"))
    assert _outcomes(spark, str(tmp_path / "table")) == {"a b": ("new", 500)}
    assert "hashpartitioning" not in dict(plans)[file_loads.ROWS]
    # The digest is the exact sum of the hashes of all rows.
    home = file_loads.current_version(spark, str(tmp_path / "table"))
    written = spark.read.parquet(f"{tmp_path}/in/a b")
    sums = [sum(r[0] for r in written.select(F.xxhash64(F.lit(seed), *file_loads.TRADE_COLUMNS)).collect()) for seed in (1, 2)]
    assert list(map(int, spark.read.parquet(*home.paths(file_loads.LEDGER)).first()["digest"])) == sums
