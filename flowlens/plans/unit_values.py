"""Values per ton: to estimate missing weights, and to find flows with a wrong value, weight or unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import total, usd
from flowlens.operators import matching as M
from flowlens.operators import quality as Q
from flowlens.plans.reports import analysis
from flowlens.sources import read_input

#: Characters of a code that products have in common, from the product itself to all products.
LEVELS = (6, 4, 2, 0)


def _groups() -> F.Column:
    return F.explode(F.array(*(F.struct(F.lit(i).alias("level"), F.substring("k", 1, n).alias("codes")) for i, n in enumerate(LEVELS))))


def exposure_estimated_weight(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flagged import weight per importer, with missing weights estimated from the product's usual value per ton.

    Where no flow of a product has both, those of its heading, its chapter and
    then all products serve.
    """
    a = analysis(spark, data_dir, config)
    usual = (
        a.flows.filter("v > 0 and q > 0").groupBy("k").agg(F.sum("v").alias("v"), F.sum("q").alias("q"))
        .select("v", "q", _groups().alias("g")).groupBy("g.level", "g.codes")
        .agg((F.sum("v").cast("double") / F.sum("q").cast("double")).alias("per_ton"))
    )
    missing = F.col("q").isNull() & (F.col("v") > 0)
    sums = M.prefix_semi_join(a.scoped, a.watchlist, a.config).groupBy("importer_iso3", "k").agg(
        total("q").alias("tons"), F.sum(F.when(missing, F.col("v"))).cast("double").alias("v"), F.count(F.when(missing, 1)).alias("rows")
    )
    rates = (
        sums.filter("rows > 0").select("k").distinct().select("k", _groups().alias("g")).select("k", "g.*")
        .join(usual, ["level", "codes"]).groupBy("k").agg(F.min_by("per_ton", "level").alias("per_ton"))
    )
    estimated = F.col("per_ton").isNotNull() & (F.col("rows") > 0)
    return sums.join(rates, "k", "left").groupBy("importer_iso3").agg(
        total("tons").alias("reported_tons"),
        F.coalesce(F.sum(F.when(estimated, F.col("v") / F.col("per_ton"))), F.lit(0.0)).alias("estimated_tons"),
        F.coalesce(F.sum(F.when(estimated, F.col("rows"))), F.lit(0)).alias("estimated_rows"),
    )


def _with_median(flows: DataFrame, value: str, name: str) -> DataFrame:
    """``flows`` with ``name``, the median of ``value`` in their product and year, and ``n``, its number of flows."""
    group = Window.partitionBy("t", "k")
    ranked = flows.withColumn("_rank", F.row_number().over(group.orderBy(value))).withColumn("n", F.count("*").over(group))
    middle = F.abs(2 * F.col("_rank") - F.col("n") - 1) <= 1
    return ranked.withColumn(name, F.avg(F.when(middle, F.col(value))).over(group)).drop("_rank")


def suspect_unit_values(spark: SparkSession, data_dir: str, least: int = 10, spreads: float = 5.0) -> DataFrame:
    """Flows whose value per ton is far from what is usual for the product and year.

    Far is more than ``spreads`` times the median distance from the median, on
    a logarithmic scale. Medians are found by sorting the flows of a product,
    which Spark does on disk where they are many.
    """
    latest = Q.newest_versions(Q.curated_flows(read_input(spark, data_dir, "trade_flows"))).filter("v > 0 and q > 0")
    per_ton = usd("v").cast("double") / F.col("q").cast("double")
    flows = latest.select("t", "i", "j", "k", per_ton.alias("usd_per_ton"), F.log(per_ton).alias("x"))
    centred = _with_median(flows, "x", "centre").filter(F.col("n") >= least).withColumn("off", F.abs(F.col("x") - F.col("centre")))
    far = _with_median(centred, "off", "spread").filter((F.col("spread") > 0.000001) & (F.col("off") > spreads * F.col("spread")))
    return far.select("t", "i", "j", "k", "usd_per_ton", F.exp("centre").alias("typical_usd_per_ton"))
