"""The scheduled job: take in a release and republish the reports of its years.

All of a job's tables lie in one lasting folder: ``flows`` (each release adds
the flows that it changes), a folder per run with its reports, and ``published``, which
names the run that holds the current reports of each year. That entry is
written last, in one file, so readers see the old reports or the new ones.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.operators import exposure as X
from flowlens.operators import quality as Q
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.delivery import newest_matches
from flowlens.plans.flow_table import merge_releases, stored_rows
from flowlens.sources import TradeTables, work_folder, write_table
from flowlens.sources.versions import current_version

PUBLISHED = "t int, release int, run string, finished long"


def take_in_release(spark: SparkSession, delivery: DataFrame, a: ExposureAnalysis, home: str) -> None:
    """Merge ``delivery`` into the flows table in ``home`` and republish the years it holds.

    Rows without a product code are set aside in the run's ``quarantine``. A
    delivery without any usable row raises an error. A run that fails leaves
    the published reports as they were and can be repeated.
    """
    years = Q.curated_flows(delivery).groupBy("t").agg(F.max("release").alias("release")).collect()
    if not years:
        raise ValueError("the delivery holds no flow with a product code")
    merge_releases(spark, delivery, f"{home}/flows")
    run = f"run-{uuid.uuid4().hex}"
    write_table(Q.quarantined_rows(delivery), f"{home}/{run}/quarantine")
    flows = stored_rows(spark, current_version(spark, f"{home}/flows")).filter(F.col("t").isin([y["t"] for y in years]))
    exposure = X.aggregate_exposure(newest_matches(a, flows), a.efta_members, a.config, by=("t",))
    write_table(exposure, f"{home}/{run}/exposure_by_origin")
    written = spark.read.schema(exposure.schema).parquet(f"{home}/{run}/exposure_by_origin")
    write_table(X.importer_summary(written, by=("t",)), f"{home}/{run}/importer_summary")
    entry = [(y["t"], y["release"], run, time.time_ns()) for y in years]
    spark.createDataFrame(entry, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{home}/published")


def published_report(spark: SparkSession, home: str, report: str) -> DataFrame:
    """The current rows of ``report`` for every year, with the newest release that delivered the year."""
    current = spark.read.schema(PUBLISHED).parquet(f"{home}/published").groupBy("t").agg(
        F.max_by("run", "finished").alias("run"), F.max("release").alias("release")
    ).collect()
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{home}/{y['run']}/{report}").filter(F.col("t") == y["t"])
        .withColumn("published_release", F.lit(y["release"]))
        for y in current
    ])


def release_refresh_run(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Take in the delivered releases, lowest first; return the published importer summaries.

    The folder of tables lasts, so taking in the same releases again changes
    nothing for readers.
    """
    home = work_folder(spark, data_dir, "release_refresh")
    a = ExposureAnalysis(TradeTables.load(spark, data_dir), config)
    trade = a.tables.trade
    releases = sorted(r[0] for r in trade.select("release").distinct().collect())
    if not releases:
        raise ValueError("no release was delivered")
    for release in releases:
        take_in_release(spark, trade.filter(F.col("release") == release), a, home)
    return published_report(spark, home, "importer_summary")
