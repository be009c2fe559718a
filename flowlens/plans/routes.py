"""Ways that flagged goods may take: through other countries, or from other suppliers.

All of them work on trade summed up per exporter, importer and product code, so
their cost after one pass over trade depends on countries and codes alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import total, usd
from flowlens.operators import matching as M
from flowlens.operators import quality as Q
from flowlens.operators.broadcast import broadcast_dimension
from flowlens.operators.cells import VALUE, cells_with_entries, flow_cells
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.reports import analysis

#: A round that passes on at most this share more than the one before is the last.
SETTLED = 0.001


def _members(a: ExposureAnalysis) -> DataFrame:
    return broadcast_dimension(a.scope.select("iso3", F.lit(True).alias("member")), a.config)


def multi_country_exposure(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flagged goods that may reach importers after passing through any number of other countries.

    A country outside the importers' scope passes on the flagged goods of a code
    that it takes in, spread evenly over its exports of the code. These become
    part of what the next country takes in, round by round, until the value
    passed on settles.
    """
    a = analysis(spark, data_dir, config)
    traded = a.flows.filter((F.col("v") > 0) & (F.col("exporter_iso3") != F.col("importer_iso3")))
    cells = cells_with_entries(flow_cells(traded), a.watchlist, a.config).select(
        "k", F.col("exporter_iso3").alias("via"), F.col("importer_iso3").alias("to"), F.col(VALUE).cast("double").alias("value"),
        (F.col("entries") > 0).alias("flagged"),
    )
    members = _members(a)
    outside = cells.join(members.select(F.col("iso3").alias("via")), "via", "left_anti").checkpoint()
    free = outside.filter(~F.col("flagged")).drop("flagged")
    exports = outside.groupBy("k", "via").agg(F.sum("value").alias("out"), F.sum(F.when(~F.col("flagged"), F.col("value"))).alias("free"))
    flagged = cells.filter("flagged").groupBy("k", F.col("to").alias("via")).agg(F.sum("value").alias("into"))
    countries = exports.join(flagged, ["k", "via"], "left").na.fill(0.0, ["into", "free"]).checkpoint()

    def shares(tainted: F.Column, of: DataFrame) -> DataFrame:
        return of.select("k", "via", "free", F.least(tainted / F.col("out"), F.lit(1.0)).alias("share")).filter("share > 0").checkpoint()

    first = share = shares(F.col("into"), countries)
    before, passed = 0.0, _passed_on(share)
    while passed - before > SETTLED * before:
        carried = free.join(share.drop("free"), ["k", "via"]).groupBy("k", F.col("to").alias("via")).agg(
            F.sum(F.col("value") * F.col("share")).alias("carried")
        )
        tainted = F.col("into") + F.coalesce("carried", F.lit(0.0))
        share = shares(tainted, countries.join(carried, ["k", "via"], "left"))
        before, passed = passed, _passed_on(share)
    both = share.select("k", "via", "share").join(first.select("k", "via", F.col("share").alias("first")), ["k", "via"], "left")
    arriving = free.join(members.select(F.col("iso3").alias("to")), "to", "left_semi").join(both, ["k", "via"])
    return arriving.groupBy(F.col("to").alias("importer_iso3"), F.col("via").alias("via_iso3")).agg(
        F.sum(F.col("value") * F.col("share")).alias("indirect_value_usd"),
        F.coalesce(F.sum(F.col("value") * F.col("first")), F.lit(0.0)).alias("one_country_usd"),
    )


def _passed_on(shares: DataFrame) -> float:
    return shares.agg(F.coalesce(F.sum(F.col("free") * F.col("share")), F.lit(0.0))).first()[0]


def _newest_cells(a: ExposureAnalysis, years: list[int]) -> DataFrame:
    """Value per exporter, importer and code, in all and per year, of the newest flows between two countries, and whether it is flagged."""
    rows = Q.curated_flows(a.tables.trade.filter(F.col("t").isin(years)))
    parties = ("exporter_iso3", "importer_iso3")
    known = M.attach_parties(rows, a.tables.countries, a.config).filter(F.col("exporter_iso3") != F.col("importer_iso3"))
    latest = Q.newest_versions(known, carry=parties).filter("v > 0")
    sums = latest.groupBy(*parties, "k").agg(
        total(usd("v")).alias(VALUE), F.lit(None).cast("decimal(38,3)").alias("weight_metric_tons"), F.count(F.lit(1)).alias("flow_rows"),
        *(total(F.when(F.col("t") == year, usd("v"))).alias(f"y{year}") for year in years),
    )
    flagged = cells_with_entries(sums, a.watchlist, a.config).filter("entries > 0").select(*parties, "k", F.lit(True).alias("flagged"))
    return sums.join(flagged, [*parties, "k"], "left").withColumn("flagged", F.coalesce("flagged", F.lit(False)))


def rerouting_suspects(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT,
                       from_year: int = 2023, to_year: int = 2024) -> DataFrame:
    """Products whose flagged imports into a country fell while a third country, itself buying more of them, stepped in."""
    a = analysis(spark, data_dir, config)
    change = (F.col(f"y{to_year}") - F.col(f"y{from_year}")).cast("decimal(38,3)")
    cells = _newest_cells(a, [from_year, to_year]).withColumn("rise", change).checkpoint()
    scope = broadcast_dimension(a.scope.select(F.col("iso3").alias("importer_iso3")), a.config)
    into = cells.filter("flagged").groupBy("importer_iso3", "k").agg(total("rise").alias("rise"))
    falls = into.filter("rise < 0").join(scope, "importer_iso3", "left_semi").select("importer_iso3", "k", (-F.col("rise")).alias("direct_fall_usd"))
    feeds = into.filter("rise > 0").select(F.col("importer_iso3").alias("via_iso3"), "k", F.col("rise").alias("feed_rise_usd"))
    rises = cells.filter("not flagged and rise > 0").select("importer_iso3", F.col("exporter_iso3").alias("via_iso3"), "k", F.col("rise").alias("via_rise_usd"))
    return rises.join(falls, ["importer_iso3", "k"]).join(feeds, ["via_iso3", "k"]).select(
        "importer_iso3", "via_iso3", "k", F.col("direct_fall_usd").cast("decimal(38,3)"), "via_rise_usd", "feed_rise_usd",
        F.least("direct_fall_usd", "via_rise_usd", "feed_rise_usd").cast("decimal(38,3)").alias("suspect_usd"),
    )


def alternative_suppliers(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT, top: int = 3) -> DataFrame:
    """For each product that an importer buys from flagged origins, the largest unflagged exporters that it could turn to.

    What a supplier already sells to the importer does not count as available.
    A product without any such supplier has one row of rank 0.
    """
    a = analysis(spark, data_dir, config)
    cells = _newest_cells(a, [config.year]).checkpoint()
    scope = broadcast_dimension(a.scope.select(F.col("iso3").alias("importer_iso3")), a.config)
    needs = cells.filter("flagged").join(scope, "importer_iso3", "left_semi").groupBy("importer_iso3", "k").agg(total(VALUE).alias("flagged_value_usd"))
    free = cells.filter("not flagged")
    # Whatever the importer buys or sells itself, at most itself and the suppliers that sell it most drop
    # below others, so all suppliers of a code are compared; there are no more than countries.
    sells = free.groupBy("k", F.col("exporter_iso3").alias("supplier_iso3")).agg(total(VALUE).alias("sold"))
    buys = cells.select("importer_iso3", "k", F.col("exporter_iso3").alias("supplier_iso3"), F.when(~F.col("flagged"), F.col(VALUE)).alias("bought"), F.lit(True).alias("buys"))
    available = F.col("sold") - F.coalesce("bought", F.lit(0))
    offers = (
        needs.join(sells, "k").filter("supplier_iso3 != importer_iso3")
        .join(buys, ["importer_iso3", "k", "supplier_iso3"], "left")
        .withColumn("available_value_usd", available.cast("decimal(38,3)")).filter("available_value_usd > 0")
    )
    rank = F.row_number().over(Window.partitionBy("importer_iso3", "k").orderBy(F.desc("available_value_usd"), "supplier_iso3"))
    best = offers.withColumn("supplier_rank", rank).filter(F.col("supplier_rank") <= top).drop("flagged_value_usd")
    return needs.join(best, ["importer_iso3", "k"], "left").select(
        "importer_iso3", "k", F.coalesce("supplier_rank", F.lit(0)).alias("supplier_rank"), "flagged_value_usd", "supplier_iso3",
        F.coalesce("available_value_usd", F.lit(0)).cast("decimal(38,3)").alias("available_value_usd"), F.coalesce("buys", F.lit(False)).alias("already_supplies"),
    )
