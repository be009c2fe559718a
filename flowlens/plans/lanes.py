"""The trade lanes that carry most flagged imports, from a small summary per release.

A summary keeps the largest lanes of a release and its total. What it leaves
out is smaller than the total divided by the lanes kept, and so is the error of
any number of summaries taken together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import total, usd
from flowlens.operators import matching as M
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.reports import analysis
from flowlens.sources import run_folder
from flowlens.sources.versions import Version, commit, current_version, write_part

LANE = ["exporter_iso3", "importer_iso3", "k"]
SUMMARY = "exporter_iso3 string, importer_iso3 string, k string, value_usd decimal(38,3)"
#: Lanes in a summary. At most a 4,000th of the value is then missing from any lane.
KEPT = 4000


def summarize_release(spark: SparkSession, rows: DataFrame, release: int, a: ExposureAnalysis, home: str) -> None:
    """Store the summary of the delivered ``rows`` of a release; one stored before under its number is replaced."""
    flows = M.attach_parties(M.normalized_flows(rows.filter("v > 0")), a.tables.countries, a.config)
    flagged = M.prefix_semi_join(M.scope_importers(flows, a.scope, a.config), a.watchlist, a.config)
    lanes = flagged.groupBy(*LANE).agg(total(usd("v")).alias("value_usd")).checkpoint()
    # The total is a row without a lane.
    whole = lanes.agg(total("value_usd").alias("value_usd")).select(*(F.lit(None).cast("string").alias(c) for c in LANE), "value_usd")
    version = current_version(spark, home)
    part = write_part(version, "lanes", lanes.orderBy(F.desc("value_usd"), *LANE).limit(KEPT).unionByName(whole), str(release))
    others = tuple(p for p in version.parts if p.label != part.label)
    commit(spark, Version(home, version.number, (*others, part)))


def top_lanes(spark: SparkSession, home: str, share: float = 0.00075) -> DataFrame:
    """Lanes with at least ``share`` of the value of all releases, from the stored summaries alone."""
    rows = spark.read.schema(SUMMARY).parquet(*current_version(spark, home).paths("lanes"))
    whole = rows.filter("k is null").agg(total("value_usd").alias("total_value_usd"))
    lanes = rows.filter("k is not null").groupBy(*LANE).agg(F.sum("value_usd").cast("double").alias("value_usd"))
    # One row, so this side always fits a broadcast.
    return lanes.join(F.broadcast(whole)).filter(F.col("value_usd") >= share * F.col("total_value_usd").cast("double"))


def approx_top_lanes(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Summarize every delivered release and list the lanes that carry most."""
    a = analysis(spark, data_dir, config)
    home = run_folder(spark, data_dir, "lanes")
    for release in sorted(r[0] for r in a.tables.trade.select("release").distinct().collect()):
        summarize_release(spark, a.tables.trade.filter(F.col("release") == release), release, a, home)
    return top_lanes(spark, home)
