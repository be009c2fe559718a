"""Reports that count each matched flow once, audits of the watchlist, sketches.

The counted-once reports work on flow cells (trade aggregated per importer,
exporter and product code) so that the watchlist is matched against
distinct (exporter, code) keys rather than against every flow row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import norm_text, total, usd
from flowlens.operators import exposure as X
from flowlens.operators import matching as M
from flowlens.operators.broadcast import broadcast_dimension
from flowlens.plans.reports import analysis

VALUE = X.VALUE
WEIGHT = X.WEIGHT

# Sketch precision: log2 of the number of HLL buckets. 2^14 buckets give a
# relative standard error of about 0.8%, so estimates stay within a few
# percent, and small counts are held exactly by the sketch's list mode.
HLL_LG_K = 14
# Accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def exposure_counted_once(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Per importer, flagged value and weight with each matched flow counted once."""
    cells = analysis(spark, data_dir, config).matched_cells
    return cells.groupBy("importer_iso3").agg(
        total(VALUE).alias(VALUE), total(WEIGHT).alias(WEIGHT),
        F.sum("flow_rows").cast("bigint").alias("flow_rows"),
    )


def exposure_share_of_imports(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Share of each in-scope importer's imports of the year that is flagged."""
    cells = analysis(spark, data_dir, config).scoped_cells_with_entries
    sums = cells.groupBy("importer_iso3").agg(
        total(VALUE).alias("total_import_value_usd"),
        total(F.when(F.col("entries") > 0, F.col(VALUE))).alias("exposed_value_usd"),
    )
    return sums.withColumn(
        "exposed_share",
        F.when(
            F.col("total_import_value_usd") != 0,
            F.col("exposed_value_usd").cast("double") / F.col("total_import_value_usd").cast("double"),
        ),
    )


def exposure_by_chapter(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flagged imports per importer and two-digit chapter, each flow once."""
    cells = analysis(spark, data_dir, config).matched_cells
    return cells.groupBy("importer_iso3", F.substring("k", 1, 2).alias("chapter")).agg(
        total(VALUE).alias(VALUE), total(WEIGHT).alias(WEIGHT)
    )


def exposure_hs_rollup(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT,
                       levels: tuple[int, ...] = (2, 4, 6)) -> DataFrame:
    """Flagged imports per importer rolled up at several code lengths."""
    cells = analysis(spark, data_dir, config).matched_cells
    per_level = cells.withColumn(
        "level", F.explode(F.array(*[F.lit(n) for n in levels]))
    ).withColumn("code_prefix", F.expr("substring(k, 1, level)"))
    return per_level.groupBy("importer_iso3", F.col("level").cast("int").alias("level"), "code_prefix").agg(
        total(VALUE).alias(VALUE), total(WEIGHT).alias(WEIGHT)
    )


def double_counted_flows(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flows matched by two or more entries, with the value counted beyond once."""
    cells = analysis(spark, data_dir, config).matched_cells
    return cells.filter(F.col("entries") >= 2).select(
        "importer_iso3",
        "exporter_iso3",
        "k",
        "entries",
        F.col("flow_rows").cast("bigint").alias("flow_rows"),
        VALUE,
        (F.col(VALUE) * (F.col("entries") - 1)).cast("decimal(38,3)").alias("extra_value_usd"),
    )


def unmatched_watchlist(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Distinct watchlist entries that no in-scope flow of the year matches."""
    a = analysis(spark, data_dir, config)
    keys = a.scoped.select("exporter_iso3", "k").distinct()
    hit = (
        M.prefix_join(keys, a.watchlist, a.config)
        .select(F.col("exporter_iso3").alias("origin_iso3"), "good", "hs_code")
        .distinct()
    )
    return a.watchlist.join(hit, ["origin_iso3", "good", "hs_code"], "left_anti")


def watchlist_coverage_by_origin(spark: SparkSession, data_dir: str,
                                 config: ExposureConfig = DEFAULT) -> DataFrame:
    """Per listed origin: goods listed, mapped, entries, matched entries, value."""
    a = analysis(spark, data_dir, config)
    listed = a.resolved.filter(F.col("country_iso3").isNotNull()).select(
        F.col("country_iso3").alias("origin_iso3"), "Good", norm_text("Good").alias("good_norm")
    ).distinct()
    mapped_names = a.clean_map.select("good_norm").distinct().withColumn("_mapped", F.lit(True))
    goods = listed.join(mapped_names, "good_norm", "left").groupBy("origin_iso3").agg(
        F.countDistinct("Good").alias("listed_goods"),
        F.countDistinct(F.when(F.col("_mapped"), F.col("Good"))).alias("mapped_goods"),
    )
    entries = a.watchlist.groupBy("origin_iso3").agg(F.count(F.lit(1)).alias("entries"))
    matched = a.exposure.groupBy(F.col("exporter_iso3").alias("origin_iso3")).agg(
        F.countDistinct("good", "hs_code").alias("matched_entries"),
        total(VALUE).alias("matched_value_usd"),
    )
    return (
        goods.join(entries, "origin_iso3", "left")
        .join(matched, "origin_iso3", "left")
        .select(
            "origin_iso3",
            F.col("listed_goods").cast("bigint"),
            F.col("mapped_goods").cast("bigint"),
            F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
            F.coalesce("matched_entries", F.lit(0)).cast("bigint").alias("matched_entries"),
            F.coalesce("matched_value_usd", F.lit(0)).cast("decimal(38,3)").alias("matched_value_usd"),
        )
    )


def exposure_longest_prefix(spark: SparkSession, data_dir: str,
                            config: ExposureConfig = DEFAULT) -> DataFrame:
    """Per importer and good, flagged imports with each flow under one good.

    A flow matched by several entries is attributed to the entry with the
    longest prefix (the most specific listing); among entries with that same
    prefix, to the good with the smallest name. Goods then add up to the
    counted-once total of their importer. Flows are matched as cells, and the
    pick per cell groups by the cells' own keys, so no shuffle is added.
    """
    a = analysis(spark, data_dir, config)
    pairs = M.prefix_join(a.scoped_cells, a.watchlist, a.config)
    best = pairs.groupBy("importer_iso3", "exporter_iso3", "k").agg(
        F.min_by(
            F.struct("good", VALUE, WEIGHT, "flow_rows"),
            F.struct(-F.length("hs_code"), F.col("good")),
        ).alias("b")
    )
    return best.groupBy("importer_iso3", F.col("b.good").alias("good")).agg(
        total(F.col(f"b.{VALUE}")).alias(VALUE),
        total(F.col(f"b.{WEIGHT}")).alias(WEIGHT),
        F.sum("b.flow_rows").cast("bigint").alias("flow_rows"),
    )


def origin_concentration(spark: SparkSession, data_dir: str,
                         config: ExposureConfig = DEFAULT) -> DataFrame:
    """Per importer and flagged good, how concentrated its origins are.

    Each flow counts once per good, however many prefixes of that good match
    it. ``hhi`` is the Herfindahl index of the origins' value shares (1.0 for
    a single origin, near 0 for many small ones), null when the good's value
    is 0; ``top_origin_iso3`` is the origin with the most value (ties: the
    smaller code) and ``top_origin_share`` its share.
    """
    a = analysis(spark, data_dir, config)
    pairs = M.prefix_join(a.scoped_cells, a.watchlist, a.config)
    per_good = pairs.groupBy("importer_iso3", "exporter_iso3", "k", "good").agg(
        F.first(VALUE).alias(VALUE)
    )
    per_origin = per_good.groupBy("importer_iso3", "good", "exporter_iso3").agg(
        total(VALUE).alias(VALUE)
    )
    v = F.col(VALUE).cast("double")
    sums = per_origin.groupBy("importer_iso3", "good").agg(
        F.count(F.lit(1)).alias("origins"),
        total(VALUE).alias(VALUE),
        F.sum(v * v).alias("_sq"),
        F.sum(v).alias("_sum"),
        F.min_by(F.struct("exporter_iso3", VALUE), F.struct(-F.col(VALUE), F.col("exporter_iso3"))).alias("top"),
    )
    has_value = F.col("_sum") != 0
    return sums.select(
        "importer_iso3",
        "good",
        F.col("origins").cast("bigint"),
        VALUE,
        F.when(has_value, F.col("_sq") / (F.col("_sum") * F.col("_sum"))).alias("hhi"),
        F.col("top.exporter_iso3").alias("top_origin_iso3"),
        F.when(has_value, F.col(f"top.{VALUE}").cast("double") / F.col("_sum")).alias("top_origin_share"),
    )


# Sketches ---------------------------------------------------------------------


def approx_distinct_products(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Approximate distinct six-digit products among each importer's flagged imports.

    Built from HLL sketches, which merge across tasks and could be kept per
    day and merged later instead of recounting.
    """
    cells = analysis(spark, data_dir, config).matched_cells
    return cells.groupBy("importer_iso3").agg(
        F.sum("flow_rows").cast("bigint").alias("flow_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("k", HLL_LG_K)).alias("distinct_products"),
    )


def approx_distinct_exporters_per_good(spark: SparkSession, data_dir: str,
                                       config: ExposureConfig = DEFAULT) -> DataFrame:
    """Approximate number of countries exporting each flagged good to anyone.

    A flow carries a good when its code starts with one of the good's code
    prefixes, whatever the exporter. Flows are first reduced to counts per
    (exporter, code); each such key is expanded into its prefixes of the
    listed lengths and equi-joined to the (good, prefix) pairs, so no flow is
    compared with every prefix, and a key is counted once per good however
    many of the good's prefixes it starts with. The trade table is read once.
    """
    a = analysis(spark, data_dir, config)
    goods = a.watchlist.select(norm_text("good").alias("good_norm")).distinct()
    prefixes = a.clean_map.join(goods, "good_norm", "left_semi").select(
        "good_norm", F.col("hs6").alias("prefix")
    )
    per_code = a.flows.groupBy("exporter_iso3", "k").agg(F.count(F.lit(1)).alias("n"))
    carried = (
        M.expand_prefixes(per_code, M.prefix_lengths(prefixes, "prefix"), "prefix")
        .join(broadcast_dimension(prefixes, a.config), "prefix")
        .groupBy("exporter_iso3", "k", "good_norm")
        .agg(F.first("n").alias("n"))
    )
    sums = carried.groupBy("good_norm").agg(
        F.sum("n").cast("bigint").alias("flow_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("exporter_iso3", HLL_LG_K)).alias("exporters"),
    )
    return goods.join(sums, "good_norm", "left").select(
        "good_norm",
        F.coalesce("flow_rows", F.lit(0)).cast("bigint").alias("flow_rows"),
        F.coalesce("exporters", F.lit(0)).cast("bigint").alias("exporters"),
    )


def approx_unit_value_quantiles(spark: SparkSession, data_dir: str,
                                config: ExposureConfig = DEFAULT) -> DataFrame:
    """Approximate median and 90th percentile unit value (USD per ton) per good."""
    pairs = analysis(spark, data_dir, config).prefix_matches.filter(
        F.col("v").isNotNull() & (F.col("q") > 0)
    )
    unit = (usd("v").cast("double") / F.col("q").cast("double")).alias("u")
    q = pairs.select("good", unit).groupBy("good").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("u", [0.5, 0.9], PERCENTILE_ACCURACY).alias("p"),
    )
    return q.select(
        "good",
        F.col("pairs").cast("bigint"),
        F.col("p")[0].alias("median_usd_per_ton"),
        F.col("p")[1].alias("p90_usd_per_ton"),
    )
