"""Trade-side operators: year selection, country codes, scoping, prefix matching.

The trade table is the only large input. Everything here is a narrow
transformation of it or a join against a small side that is broadcast after
a size check, so the trade table is scanned once and never shuffled before
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import flow_code, has_code, strip_leading_zeros, usd
from flowlens.operators.broadcast import broadcast_dimension, fits_dimension

FLOW_COLUMNS = ["t", "i", "j", "k", "v", "q"]
PARTY_COLUMNS = FLOW_COLUMNS + ["exporter_iso3", "importer_iso3"]


def normalized_flows(trade: DataFrame, parity: bool = False) -> DataFrame:
    """All trade rows with ``k`` replaced by the six-digit flow code.

    Rows whose code yields no digits are dropped. With ``parity`` the code
    also loses its leading zeros, as a code read as a number does.
    """
    code = flow_code("k")
    if parity:
        return trade.withColumn("k", strip_leading_zeros(code)).filter(F.col("k") != "")
    # Testing the raw column builds the code only once per kept row.
    return trade.filter(has_code("k")).withColumn("k", code)


def trade_year_flows(trade: DataFrame, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flows of ``config.year`` with normalized product codes.

    The year filter is on a raw column, so it reaches the Parquet scan (and
    prunes partitions of a table partitioned by year).
    """
    year = trade.filter(F.col("t") == F.lit(config.year))
    return normalized_flows(year, config.parity).select(*FLOW_COLUMNS)


def attach_parties(
    flows: DataFrame, countries: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """Add exporter and importer ISO3; flows with an unknown code are dropped.

    Codes are matched as numbers (ISO3 is not unique across codes). The
    country table has one row per code, so the inner joins never repeat a flow.
    """
    codes = broadcast_dimension(countries.select("country_code", "country_iso3"), config)
    exporters = codes.select(F.col("country_code").alias("i"), F.col("country_iso3").alias("exporter_iso3"))
    importers = codes.select(F.col("country_code").alias("j"), F.col("country_iso3").alias("importer_iso3"))
    return flows.join(exporters, "i").join(importers, "j")


def flows_with_parties(
    trade: DataFrame, countries: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """Flows of the year with both parties known, with their ISO3 codes."""
    return attach_parties(trade_year_flows(trade, config), countries, config).select(*PARTY_COLUMNS)


def scope_importers(
    flows: DataFrame, scope: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """Keep flows whose importer is in ``scope`` (a table with column ``iso3``)."""
    members = broadcast_dimension(scope.select(F.col("iso3").alias("importer_iso3")).distinct(), config)
    return flows.join(members, "importer_iso3", "left_semi").select(*flows.columns)


def flows_touching(
    flows: DataFrame, listed: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """Flows whose exporter or importer is in ``listed`` (column ``iso3``), once each."""
    names = broadcast_dimension(listed.select("iso3").distinct(), config)
    as_exporter = names.select(F.col("iso3").alias("exporter_iso3"), F.lit(True).alias("_exp"))
    as_importer = names.select(F.col("iso3").alias("importer_iso3"), F.lit(True).alias("_imp"))
    return (
        flows.join(as_exporter, "exporter_iso3", "left")
        .join(as_importer, "importer_iso3", "left")
        .filter(F.col("_exp") | F.col("_imp"))
        .select(*flows.columns)
    )


def prefix_join(
    flows: DataFrame, entries: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """Pair each flow with every entry of its exporter whose code prefixes ``k``.

    ``entries`` has ``origin_iso3, good, hs_code``. Every matching entry gives
    a row, not only the longest prefix, so overlapping prefixes count a flow
    more than once, and repeated entries give repeated rows.

    When the entries fit the broadcast limit, the join is a broadcast hash
    join on exporter and chapter with ``startswith`` as a residual test: one
    pass over the flows, no shuffle, and the skew of a hot exporter does not
    matter. A flow is tested only against entries of its own chapter.
    Otherwise each flow is expanded into the prefixes of its code that have
    an entry length and equi-joined on (exporter, prefix), a shuffle join
    that adaptive execution can split where keys are skewed.
    """
    side = _entry_side(entries)
    if fits_dimension(side, config):
        return (
            flows.withColumn("_chapter", F.substring("k", 1, 2))
            .join(F.broadcast(_by_chapter(side)), ["exporter_iso3", "_chapter"])
            .filter(F.col("k").startswith(F.col("hs_code")))
            .drop("_chapter")
        )
    return exploded_prefix_join(flows, entries)


def _by_chapter(side: DataFrame) -> DataFrame:
    """Entries with the ``_chapter`` of the codes that they match; one of a single digit covers several."""
    digit = F.array(F.col("hs_code"), *(F.concat("hs_code", F.lit(str(n))) for n in range(10)))
    chapters = F.when(F.length("hs_code") == 1, digit).otherwise(F.array(F.substring("hs_code", 1, 2)))
    return side.withColumn("_chapter", F.explode(chapters))


def exploded_prefix_join(flows: DataFrame, entries: DataFrame) -> DataFrame:
    """The shuffle form of :func:`prefix_join`, for entries of any size.

    Each flow is expanded only into prefixes of the lengths that entries
    have, and never longer than its own code, so a short code does not
    match twice. The distinct lengths are bounded by the longest code (six
    digits), so reading them to the driver is cheap whatever the entry count.
    """
    side = _entry_side(entries)
    expanded = expand_prefixes(flows, prefix_lengths(side, "hs_code"), "hs_code")
    return expanded.join(side, ["exporter_iso3", "hs_code"])


def prefix_lengths(codes: DataFrame, column: str) -> list[int]:
    """Distinct non-zero lengths of ``column``, a handful at most for codes."""
    return sorted(r[0] for r in codes.select(F.length(column)).distinct().collect() if r[0])


def expand_prefixes(flows: DataFrame, lengths: list[int], name: str) -> DataFrame:
    """One row per flow and prefix of ``k`` of each length in ``lengths``.

    Lengths above the code's own length are skipped, so a short code never
    yields the same prefix twice. The prefix is in column ``name``.
    """
    return (
        flows.withColumn("_n", F.explode(F.array(*[F.lit(n) for n in lengths or [1]])))
        .filter(F.col("_n") <= F.length("k"))
        .withColumn(name, F.expr("substring(k, 1, _n)"))
        .drop("_n")
    )


def prefix_semi_join(
    flows: DataFrame, entries: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """Flows that at least one entry matches, each flow row kept once.

    Repeated flow rows each stay. With a broadcastable entry list this is a
    broadcast left-semi join with the prefix test as residual condition.
    Otherwise the distinct (exporter, code) keys of the flows, which are
    bounded by countries x product codes, are matched first and the flows
    are semi-joined to the matching keys.
    """
    side = _entry_side(entries)
    if fits_dimension(side, config):
        cond = (flows["exporter_iso3"] == side["exporter_iso3"]) & flows["k"].startswith(
            side["hs_code"]
        )
        return flows.join(F.broadcast(side), cond, "left_semi")
    keys = entries_per_code(flows, entries, config).select("exporter_iso3", "k")
    return flows.join(keys, ["exporter_iso3", "k"], "left_semi")


def entries_per_code(
    flows: DataFrame, entries: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """Per distinct (exporter_iso3, k) of ``flows``: how many entries match it.

    Only codes with at least one matching entry get a row. The count depends
    on the code and exporter alone, so it is computed once per distinct key
    rather than once per flow row.
    """
    keys = flows.select("exporter_iso3", "k").distinct()
    return (
        prefix_join(keys, entries.distinct(), config)
        .groupBy("exporter_iso3", "k")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def _entry_side(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("origin_iso3").alias("exporter_iso3"), "good", "hs_code")


def matched_rows(matches: DataFrame) -> DataFrame:
    """Report columns of prefix matches: measures in USD and tons, entry columns."""
    return matches.select(
        "t",
        "i",
        "j",
        "k",
        usd("v").cast("decimal(38,3)").alias("value_usd"),
        F.col("q").cast("decimal(38,3)").alias("weight_metric_tons"),
        "exporter_iso3",
        "importer_iso3",
        F.lit("exporter").alias("match_side"),
        F.col("exporter_iso3").alias("matched_country_iso3"),
        "good",
        "hs_code",
    )
