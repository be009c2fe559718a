"""Report queries: each takes a session and the folder of input tables.

Every function reads the six input tables from ``data_dir`` (Parquet by
default) and returns a DataFrame; none of them triggers more than the small
size checks that decide broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, PARITY, ExposureConfig
from flowlens.functions import total, usd
from flowlens.operators import dimensions as D
from flowlens.operators import exposure as X
from flowlens.operators import matching as M
from flowlens.operators.broadcast import broadcast_dimension
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.sources import TradeTables


def analysis(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT,
             fmt: str = "parquet") -> ExposureAnalysis:
    return ExposureAnalysis(TradeTables.load(spark, data_dir, fmt), config)


# The nine reports of the batch job -------------------------------------------


def matched_flows(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Every flow of the year (any importer) paired with each matching listing code."""
    return analysis(spark, data_dir, config).matched_flows


def exposure_by_origin(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """EU and EFTA imports under a flagged pair, per importer, exporter, good, prefix."""
    return analysis(spark, data_dir, config).exposure


def importer_summary(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Per importer: total exposure and the good contributing most value."""
    return analysis(spark, data_dir, config).importer_summary


def eu_bloc_exposure(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Exposure of the EU importers together, per exporter, good and prefix."""
    return analysis(spark, data_dir, config).eu_bloc


def eu_bloc_summary(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """One-row EU bloc total with its top good."""
    return analysis(spark, data_dir, config).eu_summary


def eu_bloc_top_products(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """The top goods of the EU bloc by value."""
    return analysis(spark, data_dir, config).eu_top_products


def eea_bloc_exposure(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Exposure of all EU and EFTA importers together."""
    return analysis(spark, data_dir, config).wide_bloc


def eea_bloc_summary(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """One-row total of the EU plus EFTA bloc with its top good."""
    return analysis(spark, data_dir, config).wide_summary


def eea_bloc_top_products(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """The top goods of the EU plus EFTA bloc by value."""
    return analysis(spark, data_dir, config).wide_top_products


# The same reports computed the way the published numbers were -----------------


def matched_flows_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched flows with product codes that lost their leading zeros."""
    return matched_flows(spark, data_dir, PARITY)


def exposure_by_origin_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importer exposure with product codes that lost their leading zeros."""
    return exposure_by_origin(spark, data_dir, PARITY)


def importer_summary_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importer summary built from the parity exposure."""
    return importer_summary(spark, data_dir, PARITY)


def eu_bloc_exposure_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """EU bloc exposure as published: EFTA importers included, zeros lost."""
    return eu_bloc_exposure(spark, data_dir, PARITY)


def eu_bloc_summary_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row EU bloc total as published."""
    return eu_bloc_summary(spark, data_dir, PARITY)


def eu_bloc_top_products_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top goods of the EU bloc as published."""
    return eu_bloc_top_products(spark, data_dir, PARITY)


# Building blocks, exposed as queries of their own -------------------------------


def country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias table from country names and codes to ISO3, before overrides."""
    return analysis(spark, data_dir).country_aliases


def country_alias_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final name-to-ISO3 lookup with manual overrides applied."""
    return analysis(spark, data_dir).alias_lookup


def alias_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases claimed for several ISO3 codes, with the winner."""
    return D.alias_clashes(analysis(spark, data_dir).tables.countries)


def iso3_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO3 codes held by several numeric country codes."""
    return D.iso3_conflicts(analysis(spark, data_dir).tables.countries)


def flagged_listings(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Listings flagged for forced labor or forced child labor."""
    return analysis(spark, data_dir, config).flagged


def resolved_listings(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flagged listings with their origin resolved to ISO3 where possible."""
    return analysis(spark, data_dir, config).resolved


def unresolved_countries(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Listing country spellings that resolve to no ISO3."""
    return analysis(spark, data_dir, config).unresolved


def clean_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized (good, code prefix) pairs."""
    return analysis(spark, data_dir).clean_map


def codes_per_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct code prefixes per normalized good."""
    return analysis(spark, data_dir).codes_per_good


def code_map_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-map rows lost or widened by code normalization."""
    return D.code_map_anomalies(analysis(spark, data_dir).tables.code_map)


def watchlist_entries(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """One entry per flagged listing row and code of its good, repeats kept."""
    return analysis(spark, data_dir, config).entries


def watchlist(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Distinct (origin, good, prefix) entries used for exposure."""
    return analysis(spark, data_dir, config).watchlist


def unmapped_flagged_goods(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Resolved flagged listings whose good has no usable code."""
    a = analysis(spark, data_dir, config)
    return D.unmapped_flagged_goods(a.resolved, a.clean_map)


def overlapping_prefixes(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Watchlist entry pairs of one origin whose prefixes overlap."""
    return D.overlapping_prefixes(analysis(spark, data_dir, config).entries)


def importer_scope(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """EU and EFTA importer countries with their membership flags."""
    return analysis(spark, data_dir, config).scope


def trade_year_flows(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flows of the year with normalized six-digit codes."""
    return analysis(spark, data_dir, config).year_flows


def flows_with_parties(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flows of the year with exporter and importer ISO3."""
    return analysis(spark, data_dir, config).flows


def flows_touching_listed(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flows of the year whose exporter or importer is a listed country."""
    return analysis(spark, data_dir, config).touching_listed


def scoped_flows(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flows of the year into EU or EFTA importers."""
    return analysis(spark, data_dir, config).scoped


def prefix_matches(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Pairs of an in-scope flow and a matching watchlist entry."""
    return analysis(spark, data_dir, config).prefix_matches


def importer_totals(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Total exposure per EU or EFTA importer."""
    return analysis(spark, data_dir, config).importer_totals


def importer_good_totals(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Exposure per importer and good."""
    return analysis(spark, data_dir, config).importer_good_totals


def top_good_per_importer(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """The good with the most exposure value per importer."""
    return X.top_good_per_importer(analysis(spark, data_dir, config).importer_good_totals)


def top_goods_per_importer(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT,
                           n: int = 5) -> DataFrame:
    """The ``n`` goods with the most exposure value per importer, ranked."""
    goods = analysis(spark, data_dir, config).importer_good_totals
    return X.ranked(goods, "importer_iso3", [F.desc(X.VALUE), F.desc(X.WEIGHT), "good"], n).select(
        "importer_iso3", F.col("rank").cast("int").alias("rank"), "good", X.VALUE, X.WEIGHT
    )


def exposure_by_exporter(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Exposure per importer and origin country, over goods and prefixes."""
    return _by_exporter(analysis(spark, data_dir, config))


def _by_exporter(a: ExposureAnalysis) -> DataFrame:
    return a.exposure.groupBy("importer_iso3", "exporter_iso3").agg(
        total(X.VALUE).alias(X.VALUE),
        total(X.WEIGHT).alias(X.WEIGHT),
        F.max("exporter_is_efta").alias("exporter_is_efta"),
    )


def top_origins_per_importer(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT,
                             n: int = 3) -> DataFrame:
    """The ``n`` origins contributing the most exposure value per importer."""
    origins = _by_exporter(analysis(spark, data_dir, config))
    return X.ranked(
        origins, "importer_iso3", [F.desc(X.VALUE), F.desc(X.WEIGHT), "exporter_iso3"], n
    ).select("importer_iso3", F.col("rank").cast("int").alias("rank"), "exporter_iso3", X.VALUE, X.WEIGHT)


def bloc_good_totals(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Exposure per good of the EU bloc and of the EU plus EFTA bloc, no limit."""
    a = analysis(spark, data_dir, config)
    rows = X.by_bloc(a.exposure, a.bloc_labels, a.config)
    return X.sum_by(rows, "bloc", "good").select("bloc", "good", X.VALUE, X.WEIGHT)


def bloc_exposure_by_origin(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Exposure of each bloc per origin country, with the origin's share."""
    from pyspark.sql import Window

    a = analysis(spark, data_dir, config)
    rows = X.sum_by(X.by_bloc(a.exposure, a.bloc_labels, a.config), "bloc", "exporter_iso3")
    bloc_total = F.sum(X.VALUE).over(Window.partitionBy("bloc"))
    return rows.select(
        "bloc",
        "exporter_iso3",
        X.VALUE,
        X.WEIGHT,
        F.when(bloc_total != 0, F.col(X.VALUE).cast("double") / bloc_total.cast("double")).alias(
            "share_of_bloc"
        ),
    )


def global_importer_exposure(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Exposure of every importing country worldwide, flagged when in scope."""
    a = analysis(spark, data_dir, config)
    sums = M.prefix_join(a.flows, a.watchlist, config).groupBy("importer_iso3").agg(
        total(usd("v")).alias(X.VALUE), total("q").alias(X.WEIGHT)
    )
    scope = a.scope.select(F.col("iso3").alias("importer_iso3"), F.lit(True).alias("_s"))
    scope = broadcast_dimension(scope, a.config)
    return sums.join(scope, "importer_iso3", "left").select(
        "importer_iso3", X.VALUE, X.WEIGHT, F.coalesce("_s", F.lit(False)).alias("in_scope")
    )


def unit_value_by_good(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Average unit value (USD per ton) of in-scope flagged imports per good."""
    pairs = analysis(spark, data_dir, config).prefix_matches.filter(
        F.col("v").isNotNull() & (F.col("q") > 0)
    )
    return pairs.groupBy("good").agg(
        total(usd("v")).alias(X.VALUE), total("q").alias(X.WEIGHT)
    ).withColumn("usd_per_ton", F.col(X.VALUE).cast("double") / F.col(X.WEIGHT).cast("double"))
