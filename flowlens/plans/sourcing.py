"""Reports on where flagged goods come from, by which way, and what changed.

They set the flagged imports beside something else: all suppliers of a good,
the year before, a third country on the way, or the codes that the code map
misses or spreads too widely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import norm_text, total, usd
from flowlens.operators import matching as M
from flowlens.operators import quality as Q
from flowlens.operators.broadcast import broadcast_dimension, broadcast_if_small
from flowlens.operators.cells import VALUE, WEIGHT, cells_with_entries, flow_cells
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.reports import analysis
from flowlens.sources import read_input


def _in_scope(a: ExposureAnalysis, flows: DataFrame) -> DataFrame:
    return M.scope_importers(M.attach_parties(flows, a.tables.countries, a.config), a.scope, a.config)


def late_rows_exposure(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Per release and importer, flagged rows loaded after the release was first published.

    These are the rows that readers of the first publication did not see. Each
    delivered row counts once, repeats and replaced versions included.
    """
    a = analysis(spark, data_dir, config)
    first = read_input(spark, data_dir, "release_dates").groupBy(F.col("release").cast("int").alias("release")).agg(
        F.min("published_at").alias("_first")
    )
    late = a.tables.trade.join(broadcast_if_small(first, config.broadcast_row_limit), "release").filter(
        F.col("loaded_at") > F.col("_first")
    )
    matched = M.prefix_semi_join(_in_scope(a, M.normalized_flows(late)), a.watchlist, a.config)
    return matched.groupBy("release", "importer_iso3").agg(
        F.count(F.lit(1)).alias("late_rows"), total(usd("v")).alias(VALUE), total("q").alias(WEIGHT)
    )


def flagged_sourcing_share(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Per year, importer and listed good, the share of imports that comes from flagged origins.

    A flow counts once for each good that one of its codes fits, whoever the
    exporter is; ``other_origins`` counts the suppliers that are not flagged
    for the good. The newest version of each flow counts.
    """
    a = analysis(spark, data_dir, config)
    flagged = a.watchlist.select(
        norm_text("good").alias("good_norm"), F.col("origin_iso3").alias("exporter_iso3"), F.lit(True).alias("_flagged")
    ).distinct()
    codes = a.clean_map.join(flagged.select("good_norm").distinct(), "good_norm", "left_semi").select(
        "good_norm", F.col("hs6").alias("prefix")
    )
    parties = ("exporter_iso3", "importer_iso3")
    latest = Q.newest_versions(_in_scope(a, Q.curated_flows(a.tables.trade)), carry=parties)
    # Grouped by the flows' own keys and the good: no further shuffle.
    imports = (
        M.expand_prefixes(latest, M.prefix_lengths(codes, "prefix"), "prefix")
        .join(broadcast_dimension(codes, a.config), "prefix")
        .groupBy(*Q.FLOW_KEY, *parties, "good_norm")
        .agg(F.first("v").alias("v"))
    )
    by_origin = (
        imports.groupBy("t", "importer_iso3", "good_norm", "exporter_iso3").agg(total(usd("v")).alias(VALUE))
        .join(broadcast_dimension(flagged, a.config), ["good_norm", "exporter_iso3"], "left")
    )
    sums = by_origin.groupBy("t", "importer_iso3", "good_norm").agg(
        total(VALUE).alias("import_value_usd"),
        total(F.when(F.col("_flagged"), F.col(VALUE))).alias("flagged_value_usd"),
        F.count(F.when(F.col("_flagged").isNull(), 1)).alias("other_origins"),
    )
    share = F.col("flagged_value_usd").cast("double") / F.col("import_value_usd").cast("double")
    return sums.select(
        "t", "importer_iso3", "good_norm", "import_value_usd", "flagged_value_usd",
        F.when(F.col("import_value_usd") != 0, share).alias("flagged_share"), "other_origins",
    )


def mapping_breadth_by_good(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Per flagged good, the import value that rests on shared or on chapter-wide codes.

    ``shared_value_usd`` comes from flows that other goods match too,
    ``chapter_value_usd`` from flows that only a code of one or two digits
    matches. Both tell which code mappings to narrow first.
    """
    a = analysis(spark, data_dir, config)
    codes = a.scoped.groupBy("exporter_iso3", "k").agg(total(usd("v")).alias(VALUE))
    goods = (
        M.prefix_join(codes, a.watchlist, a.config)
        .groupBy("exporter_iso3", "k", norm_text("good").alias("good_norm"))
        .agg(F.first(VALUE).alias(VALUE), F.max(F.length("hs_code")).alias("digits"))
        .withColumn("goods", F.count(F.lit(1)).over(Window.partitionBy("exporter_iso3", "k")))
    )
    return goods.groupBy("good_norm").agg(
        F.countDistinct("k").alias("products"),
        total(VALUE).alias(VALUE),
        total(F.when(F.col("goods") > 1, F.col(VALUE))).alias("shared_value_usd"),
        total(F.when(F.col("digits") <= 2, F.col(VALUE))).alias("chapter_value_usd"),
    )


def code_ranges(code_map: DataFrame) -> DataFrame:
    """Goods mapped to a range of codes: ``good_norm, code_range, low, high``.

    A range is two codes of equal length, at most six digits, joined by a
    hyphen, such as ``50-63``; dots and blanks in it are ignored.
    """
    ends = F.split("code_range", "-")
    return (
        code_map.filter(F.col("Good").isNotNull())
        .select(norm_text("Good").alias("good_norm"), F.regexp_replace("HTS_code_US", r"[.\s]", "").alias("code_range"))
        .filter(F.col("code_range").rlike(r"^[0-9]{1,6}-[0-9]{1,6}\z"))
        .select("good_norm", "code_range", ends[0].alias("low"), ends[1].alias("high"))
        .filter((F.length("low") == F.length("high")) & (F.col("low") <= F.col("high")))
        .distinct()
    )


def range_listing_exposure(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flagged imports under goods mapped to a range of codes, every code in the range covered.

    ``missed_value_usd`` is the part that no listed prefix matches, which the
    other reports therefore leave out.
    """
    a = analysis(spark, data_dir, config)
    listed = a.resolved.filter(F.col("country_iso3").isNotNull()).select(
        F.col("country_iso3").alias("exporter_iso3"), F.col("Good").alias("good"), norm_text("Good").alias("good_norm")
    )
    ranges = listed.join(code_ranges(a.tables.code_map), "good_norm").drop("good_norm").distinct()
    start = F.substring(F.col("k"), F.lit(1), F.length("low"))
    covered = a.scoped_cells_with_entries.join(broadcast_dimension(ranges, a.config), "exporter_iso3").filter(
        (F.length("k") >= F.length("low")) & start.between(F.col("low"), F.col("high"))
    )
    return covered.groupBy("importer_iso3", "exporter_iso3", "good", "code_range").agg(
        total(VALUE).alias(VALUE),
        total(WEIGHT).alias(WEIGHT),
        total(F.when(F.col("entries") == 0, F.col(VALUE))).alias("missed_value_usd"),
    )


def indirect_exposure(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flagged goods that may reach importers through a third country, per importer and that country.

    A country is taken to pass on the flagged goods of a product code that it
    imports, spread evenly over its exports of the code. Trade is read once:
    each (country, code) gathers its flagged inflow, its outflow and, at most
    one per importer in scope, its exports.
    """
    a = analysis(spark, data_dir, config)
    traded = a.flows.filter((F.col("v") > 0) & (F.col("exporter_iso3") != F.col("importer_iso3")))
    cells = cells_with_entries(flow_cells(traded), a.watchlist, a.config)
    members = broadcast_dimension(a.scope.select(F.col("iso3").alias("importer_iso3"), F.lit(True).alias("_member")), a.config)
    flagged = F.col("entries") > 0
    nothing = F.lit(None).cast("decimal(38,3)")
    export = F.when(F.col("_member") & ~flagged, F.struct("importer_iso3", VALUE))
    leaves = F.struct(F.col("exporter_iso3").alias("via"), nothing.alias("into"), F.col(VALUE).alias("out"), export.alias("export"))
    enters = F.struct(F.col("importer_iso3").alias("via"), F.col(VALUE).alias("into"), nothing.alias("out"),
                      F.lit(None).cast(f"struct<importer_iso3:string,{VALUE}:decimal(38,3)>").alias("export"))
    sides = cells.join(members, "importer_iso3", "left").select(
        "k", F.inline(F.when(flagged, F.array(leaves, enters)).otherwise(F.array(leaves)))
    )
    passed = sides.groupBy(F.col("via").alias("via_iso3"), "k").agg(
        F.sum("into").alias("into"), F.sum("out").alias("out"), F.collect_list("export").alias("exports")
    ).filter(F.col("into").isNotNull())
    share = F.least(F.col("into").cast("double") / F.col("out").cast("double"), F.lit(1.0))
    return (
        passed.select("via_iso3", "k", share.alias("share"), F.inline("exports"))
        .groupBy("importer_iso3", "via_iso3")
        .agg(F.sum(F.col(VALUE).cast("double") * F.col("share")).alias("indirect_value_usd"),
             F.countDistinct("k").alias("products"))
    )


def exposure_change_causes(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT,
                           from_year: int = 2023, to_year: int = 2024) -> DataFrame:
    """Why each importer's flagged imports changed between two years.

    The change is split into flows that are new, flows that ended, and for
    flows of both years the effect of quantity (at the mean price) and of price
    (at the mean quantity). Where a value or quantity is missing, the change
    stays unsplit. The five parts add up to ``change_usd``.
    """
    a = analysis(spark, data_dir, config)
    rows = _in_scope(a, Q.curated_flows(a.tables.trade.filter(F.col("t").isin(from_year, to_year))))
    matched = M.prefix_semi_join(rows, a.watchlist, a.config)
    pairs = Q.newest_by_year(matched, [from_year, to_year], carry=("importer_iso3",))
    old, new = F.col(f"y{from_year}"), F.col(f"y{to_year}")

    def value(side):
        return F.coalesce(usd(side["v"]), F.lit(0))

    both = old.isNotNull() & new.isNotNull()
    split = both & F.coalesce(
        old["v"].isNotNull() & new["v"].isNotNull() & (old["q"] > 0) & (new["q"] > 0), F.lit(False)
    )
    q0, q1 = old["q"].cast("double"), new["q"].cast("double")
    p0 = F.when(split, usd(old["v"]).cast("double") / q0)
    p1 = F.when(split, usd(new["v"]).cast("double") / q1)
    return pairs.groupBy("importer_iso3").agg(
        total(F.when(old.isNull(), value(new))).alias("new_usd"),
        total(F.when(new.isNull(), -value(old))).alias("ended_usd"),
        F.coalesce(F.sum((q1 - q0) * (p0 + p1) / 2), F.lit(0.0)).alias("quantity_effect_usd"),
        F.coalesce(F.sum((p1 - p0) * (q0 + q1) / 2), F.lit(0.0)).alias("price_effect_usd"),
        total(F.when(both & ~split, value(new) - value(old))).alias("unsplit_usd"),
        total(value(new) - value(old)).alias("change_usd"),
    )
