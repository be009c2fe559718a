"""The batch job: checks, nine written reports, and their formatted forms.

``run_exposure_reports`` is what a scheduler calls: it reads the inputs with
declared schemas, stops at the first failed emptiness check, writes the list
of unresolved listing countries and the nine CSV reports into a folder that
must not exist yet, and returns how many rows each report has.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.config import DEFAULT, PARITY, ExposureConfig
from flowlens.functions import format_measure, norm_text
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.reports import analysis
from flowlens.sources import publish_run, read_input, run_folder, write_csv_report

log = logging.getLogger(__name__)

REPORT_NAMES = [
    "matched_flows",
    "exposure_by_origin",
    "importer_summary",
    "eu_bloc_exposure",
    "eu_bloc_summary",
    "eu_bloc_top_products",
    "eea_bloc_exposure",
    "eea_bloc_summary",
    "eea_bloc_top_products",
]
# Reports that grow with trade or with the watchlist are written by many tasks;
# the summaries and top lists are written as one ordered file.
LARGE_REPORTS = {"matched_flows", "exposure_by_origin", "eu_bloc_exposure", "eea_bloc_exposure"}

MEASURE_COLUMNS = {
    "value_usd",
    "weight_metric_tons",
    "total_value_usd",
    "total_weight_metric_tons",
    "top_value_usd",
    "top_weight_metric_tons",
}


def format_report(df: DataFrame) -> DataFrame:
    """Measures as report text (half-to-even whole units, thousands commas)."""
    return df.select(
        *[format_measure(c).alias(c) if c in MEASURE_COLUMNS else F.col(c) for c in df.columns]
    )


def check_frames(a: ExposureAnalysis) -> dict[str, DataFrame]:
    """The four emptiness guards, each as a DataFrame that must not be empty."""
    coded = a.flagged.withColumn("good_norm", norm_text("Good")).join(
        a.clean_map.select("good_norm"), "good_norm", "left_semi"
    )
    return {
        "resolved_listing": a.resolved.filter(F.col("country_iso3").isNotNull()),
        "coded_good": coded,
        "matched_flow": a.matches,
        "scoped_match": a.prefix_matches,
    }


def nonempty_checks(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """The four guards of the batch job as (check, passed) rows.

    Each guard reads at most one row of its table (a limit stops the scan).
    """
    frames = check_frames(analysis(spark, data_dir, config))
    rows = None
    for name in ["resolved_listing", "coded_good", "matched_flow", "scoped_match"]:
        one = frames[name].limit(1).agg((F.count(F.lit(1)) > 0).alias("passed")).select(
            F.lit(name).alias("check"), "passed"
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def _counted(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """``df``, and the number of its rows once it has been written or checkpointed; counting takes no job of its own."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), lambda: seen.get.get("rows", 0)


def run_exposure_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    config: ExposureConfig = DEFAULT,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the whole batch job and return (report, rows) per written report.

    Raises ``ValueError`` at the first failed guard. The exposure table is
    checkpointed to the shared folder once, and every other report except
    matched flows is built from it, so the trade table is scanned twice in
    total: once for matched flows and once for exposure.
    """
    a = analysis(spark, data_dir, config, fmt)
    frames = check_frames(a)
    if frames["resolved_listing"].isEmpty():
        raise ValueError("no flagged listing resolves to a country")
    write_csv_report(a.unresolved.orderBy("Country"), f"{out_dir}/unresolved_countries", single_file=True)
    log.info("unresolved listing countries written to %s/unresolved_countries", out_dir)
    matches, matched = _counted(a.matches)
    matches = matches.checkpoint()
    if not matched():
        raise ValueError("no trade flow matches a flagged listing")
    if frames["coded_good"].isEmpty():
        raise ValueError("no flagged listing has a good with a product code")
    exposure, exposed = _counted(a.exposure)
    exposure = exposure.checkpoint()
    if not exposed():
        raise ValueError("no in-scope trade flow matches a flagged listing")

    # Every report below is rebuilt from the two checkpointed tables.
    b = a.reusing(exposure=exposure, matches=matches)
    counts = []
    for name, df in b.reports().items():
        # A small report is checkpointed, so that merging it into one file doesn't merge the tasks that build it.
        report, rows = _counted(format_report(df if name in LARGE_REPORTS else df.checkpoint()))
        write_csv_report(report, f"{out_dir}/{name}", single_file=name not in LARGE_REPORTS)
        counts.append((name, rows()))
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def _published_reports(spark: SparkSession, data_dir: str, name: str, config: ExposureConfig) -> DataFrame:
    folder = run_folder(spark, data_dir, name)
    counts = run_exposure_reports(spark, data_dir, folder, config)
    publish_run(spark, folder)
    return counts


def exposure_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job in default mode; its reports replace those of the run before as the current ones."""
    return _published_reports(spark, data_dir, "reports", DEFAULT)


def parity_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job in parity mode, reproducing the published numbers."""
    return _published_reports(spark, data_dir, "reports_parity", PARITY)


def formatted_matched_flows(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Matched flows with measures as report text; also written as CSV."""
    a = analysis(spark, data_dir, config)
    report = format_report(a.reusing(matches=a.matches.checkpoint()).matched_flows).checkpoint()
    folder = run_folder(spark, data_dir, "formatted/matched_flows")
    write_csv_report(report, folder)
    publish_run(spark, folder)
    return report


def formatted_importer_summary(spark: SparkSession, data_dir: str,
                               config: ExposureConfig = DEFAULT) -> DataFrame:
    """Importer summary with measures as report text; also written as CSV."""
    report = format_report(analysis(spark, data_dir, config).importer_summary).checkpoint()
    folder = run_folder(spark, data_dir, "formatted/importer_summary")
    write_csv_report(report, folder, single_file=True)
    publish_run(spark, folder)
    return report


def read_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country table read with its declared schema, values as delivered."""
    return read_input(spark, data_dir, "country_codes")


def read_goods_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged-goods list read with its declared schema, values as delivered."""
    return read_input(spark, data_dir, "goods_list")


def read_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good-to-code map with codes kept as text."""
    return read_input(spark, data_dir, "goods_codes")
