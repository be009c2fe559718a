"""Dimension preparation: country aliases, flagged listings, code map, watchlist.

These tables are small (they grow with the number of countries, listings and
code-map rows, not with trade), but they are still built as DataFrames so
that the same code runs when they are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import code_prefix, norm_text
from flowlens.operators.broadcast import broadcast_dimension


def _offered_aliases(countries: DataFrame) -> DataFrame:
    """Every (alias, country_iso3, country_code) a country row offers."""
    return (
        countries.select(
            "country_code",
            "country_iso3",
            F.explode(
                F.array(
                    norm_text("country_name"),
                    norm_text("country_iso2"),
                    norm_text("country_iso3"),
                )
            ).alias("alias"),
        )
        .filter(F.col("alias") != "")
    )


def country_aliases(countries: DataFrame) -> DataFrame:
    """One row per normalized alias (name, ISO2 or ISO3) with its ISO3 code.

    When several country rows offer the same alias, the row with the highest
    ``country_code`` wins. Empty aliases (a missing ISO2) are omitted.
    """
    return (
        _offered_aliases(countries)
        .groupBy("alias")
        .agg(F.max_by(F.struct("country_iso3", "country_code"), "country_code").alias("w"))
        .select("alias", F.col("w.country_iso3").alias("country_iso3"),
                F.col("w.country_code").alias("country_code"))
    )


def alias_clashes(countries: DataFrame) -> DataFrame:
    """Aliases offered with two or more distinct ISO3 codes, and the winner."""
    return (
        _offered_aliases(countries)
        .groupBy("alias")
        .agg(
            F.array_sort(F.collect_set("country_iso3")).alias("iso3_codes"),
            F.max_by("country_iso3", "country_code").alias("winner_iso3"),
        )
        .filter(F.size("iso3_codes") >= 2)
    )


def country_alias_lookup(countries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Final alias to ISO3 lookup: country aliases with manual overrides applied.

    An override replaces the ISO3 of an existing alias or adds a new one. Its
    alias is used as written and its target is not checked against the
    country table.
    """
    manual = overrides.select("alias", F.col("iso3").alias("country_iso3"))
    derived = (
        country_aliases(countries)
        .join(manual.select("alias"), "alias", "left_anti")
        .select("alias", "country_iso3", F.lit("country_codes").alias("source"))
    )
    return derived.unionByName(manual.withColumn("source", F.lit("override")))


def iso3_conflicts(countries: DataFrame) -> DataFrame:
    """ISO3 codes held by several numeric codes, with their codes and names."""
    return (
        countries.groupBy("country_iso3")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array_sort(F.collect_list(F.struct("country_code", "country_name"))).alias("rows"),
        )
        .filter(F.col("n") >= 2)
        .select(
            "country_iso3",
            F.col("rows.country_code").alias("codes"),
            F.col("rows.country_name").alias("names"),
        )
    )


def flagged_listings(listings: DataFrame, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Listings with an exact flag value in one of the flag columns.

    The comparison is exact: ``'x'`` or ``'X '`` do not flag, and columns not
    named in ``config.flag_columns`` (child labor alone) are ignored.
    """
    flagged = None
    for name in config.flag_columns:
        cond = F.col(name) == config.flag_value
        flagged = cond if flagged is None else (flagged | cond)
    return listings.filter(flagged)


def resolved_listings(
    listings: DataFrame,
    countries: DataFrame,
    overrides: DataFrame,
    config: ExposureConfig = DEFAULT,
) -> DataFrame:
    """Flagged listings with ``country_norm`` and the ISO3 it resolves to.

    A left join keeps every listing; unresolved ones have a null ISO3. The
    lookup has one row per alias, so no listing is repeated by the join.
    """
    lookup = country_alias_lookup(countries, overrides).select(
        F.col("alias").alias("country_norm"), "country_iso3"
    )
    flagged = flagged_listings(listings, config).select(
        "Country", "Good", norm_text("Country").alias("country_norm")
    )
    return flagged.join(
        broadcast_dimension(lookup, config), "country_norm", "left"
    ).select("Country", "Good", "country_norm", "country_iso3")


def unresolved_countries(resolved: DataFrame) -> DataFrame:
    """Distinct raw spellings of listings that resolve to no ISO3."""
    return resolved.filter(F.col("country_iso3").isNull()).select("Country").distinct()


def clean_code_map(code_map: DataFrame) -> DataFrame:
    """Distinct (good_norm, hs6) pairs; nulls and codes without digits dropped."""
    return (
        code_map.filter(F.col("Good").isNotNull() & F.col("HTS_code_US").isNotNull())
        .select(norm_text("Good").alias("good_norm"), code_prefix("HTS_code_US").alias("hs6"))
        .filter(F.col("hs6") != "")
        .distinct()
    )


def codes_per_good(clean_map: DataFrame) -> DataFrame:
    """Sorted distinct code prefixes per normalized good."""
    return clean_map.groupBy("good_norm").agg(
        F.array_sort(F.collect_set("hs6")).alias("hs_codes")
    )


def code_map_anomalies(code_map: DataFrame) -> DataFrame:
    """Code-map rows lost or widened by code normalization, with their counts."""
    code = F.col("HTS_code_US")
    digits = F.regexp_replace(code, r"[^0-9]", "")
    problem = (
        F.when(F.col("Good").isNull(), "null_good")
        .when(code.isNull(), "null_code")
        .when(digits == "", "no_digits")
        .when(code.contains("-"), "range")
        .when(F.length(digits) > 6, "truncated")
    )
    return (
        code_map.groupBy("Good", "HTS_code_US")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("Good", "HTS_code_US", "problem", "rows")
    )


def watchlist_entries(
    resolved: DataFrame, clean_map: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """One (origin_iso3, good, hs_code) per resolved listing row and code of its good.

    Repeats are kept: a repeated listing row, or one listing under two
    spellings of the same country, gives repeated entries. ``good`` is the
    listing's spelling as written.
    """
    listed = resolved.filter(F.col("country_iso3").isNotNull()).select(
        F.col("country_iso3").alias("origin_iso3"),
        F.col("Good").alias("good"),
        norm_text("Good").alias("good_norm"),
    )
    codes = broadcast_dimension(clean_map, config)
    return listed.join(codes, "good_norm").select(
        "origin_iso3", "good", F.col("hs6").alias("hs_code")
    )


def watchlist(entries: DataFrame) -> DataFrame:
    """Distinct watchlist entries, used for importer exposure."""
    return entries.distinct()


def unmapped_flagged_goods(resolved: DataFrame, clean_map: DataFrame) -> DataFrame:
    """Resolved flagged listings whose good has no usable code."""
    return (
        resolved.filter(F.col("country_iso3").isNotNull())
        .withColumn("good_norm", norm_text("Good"))
        .join(clean_map.select("good_norm").distinct(), "good_norm", "left_anti")
        .select("Country", "Good", "country_iso3")
        .distinct()
    )


def overlapping_prefixes(entries: DataFrame) -> DataFrame:
    """Pairs of distinct watchlist entries of one origin whose prefixes overlap.

    ``hs_code_b`` starts with ``hs_code_a`` and either ``a`` is shorter, or
    the codes are equal and ``good_a`` sorts first; so each overlap is listed
    once. Each entry ``b`` is expanded into the prefixes of its code and
    equi-joined to ``a`` on (origin, code), so only overlapping pairs are ever
    formed, never all pairs of an origin.
    """
    w = watchlist(entries)
    a = w.select("origin_iso3", F.col("good").alias("good_a"), F.col("hs_code").alias("hs_code_a"))
    b = w.select(
        "origin_iso3",
        F.col("good").alias("good_b"),
        F.col("hs_code").alias("hs_code_b"),
        F.explode(F.sequence(F.lit(1), F.length("hs_code"))).alias("n"),
    ).withColumn("hs_code_a", F.expr("substring(hs_code_b, 1, n)"))
    return a.join(b, ["origin_iso3", "hs_code_a"]).filter(
        (F.length("hs_code_a") < F.length("hs_code_b")) | (F.col("good_a") < F.col("good_b"))
    ).select("origin_iso3", "good_a", "hs_code_a", "good_b", "hs_code_b")


def importer_scope(blocs: DataFrame, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Distinct importer ISO3 codes of the EU and EFTA blocs, with flags."""
    return (
        blocs.filter(F.col("bloc").isin(config.eu_bloc, config.efta_bloc))
        .groupBy("iso3")
        .agg(
            F.max(F.col("bloc") == config.eu_bloc).alias("in_eu"),
            F.max(F.col("bloc") == config.efta_bloc).alias("in_efta"),
        )
    )


def bloc_iso3(blocs: DataFrame, bloc: str) -> DataFrame:
    """Distinct ISO3 members of one bloc."""
    return blocs.filter(F.col("bloc") == bloc).select("iso3").distinct()
