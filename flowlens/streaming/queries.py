"""The streaming jobs run to completion over the trade file of a table folder.

Each function starts its job with an ``availableNow`` trigger on the trade
file in ``data_dir``, waits until everything that has arrived is processed,
and returns the job's output table. Outputs and checkpoints live below the
session's shared folder, so running a function again resumes from its
checkpoint and finds nothing new to add.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.plans.delivery import read_curated
from flowlens.plans.flow_table import read_latest
from flowlens.sources import work_folder
from flowlens.streaming import jobs as J

#: One file, or a folder of part files.
TRADE_TABLE = "trade_flows.parquet"


def _landed(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder that the trade files lie in, and a pattern for their names; fails if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{TRADE_TABLE}")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (f"{data_dir}/{TRADE_TABLE}", "*.parquet") if status.isDirectory() else (data_dir, TRADE_TABLE)


def _folder(spark: SparkSession, data_dir: str, name: str, config: ExposureConfig = DEFAULT) -> str:
    # A stream keeps its state, so each configuration has a stream of its own.
    key = hashlib.sha1(repr(config).encode()).hexdigest()[:12]
    return work_folder(spark, data_dir, f"streams/{name}-{key}")


def _analysis(spark: SparkSession, data_dir: str, config: ExposureConfig):
    return J.streaming_analysis(spark, data_dir, *_landed(spark, data_dir), config)


def stream_trade_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous load into the curated table and quarantine; returns the curated rows."""
    root = _folder(spark, data_dir, "trade_ingest")
    stream = J.trade_stream(spark, *_landed(spark, data_dir))
    for q in J.start_trade_ingest(stream, f"{root}/curated", f"{root}/quarantine", f"{root}/_checkpoints"):
        q.awaitTermination()
    return read_curated(spark, f"{root}/curated")


def stream_matched_flows(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Matches of arriving flows appended to the matched-flows output."""
    root = _folder(spark, data_dir, "matched_flows", config)
    J.start_matched_flows(_analysis(spark, data_dir, config), f"{root}/output",
                          f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/output")


def stream_importer_exposure(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Running importer summary kept current as trade rows arrive."""
    root = _folder(spark, data_dir, "importer_exposure", config)
    J.start_importer_exposure(_analysis(spark, data_dir, config), f"{root}/output",
                              f"{root}/_checkpoint").awaitTermination()
    return J.read_published(spark, f"{root}/output").orderBy("importer_iso3")


def stream_bloc_summary(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Running one-row EU bloc summary kept current as trade rows arrive."""
    root = _folder(spark, data_dir, "bloc_summary", config)
    J.start_bloc_summary(_analysis(spark, data_dir, config), f"{root}/output",
                         f"{root}/_checkpoint").awaitTermination()
    return J.read_published(spark, f"{root}/output")


def stream_release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving rows merged into the newest-version flows table."""
    root = _folder(spark, data_dir, "release_upsert")
    stream = J.trade_stream(spark, *_landed(spark, data_dir))
    J.start_release_upsert(stream, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return read_latest(spark, f"{root}/table")
