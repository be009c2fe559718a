"""Sinks: CSV reports and Parquet tables, each written to a folder of its own.

Writers never replace what is already at a path: a job writes every run
into a new run folder, so earlier outputs stay as they were.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: One row per published run of a job.
PUBLISHED = "run string, finished long"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header to ``path``, which must not exist yet.

    ``single_file`` merges an already ordered, small report into one file;
    ``coalesce`` keeps the order of the sorted partitions. Large reports are
    written by every task in parallel, their part files in sort order.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, which must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their outputs, stream checkpoints and lineage cuts below it so
    that every executor sees them and they survive the loss of any executor.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return folder.rstrip("/")


def work_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for the outputs of job ``name`` run on the inputs in ``data_dir``.

    It lies below the shared folder and is keyed by the input location, so
    runs on different inputs never mix their tables.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/flowlens/{key}/{name}"


def run_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new, empty folder for one run of job ``name`` on ``data_dir``.

    Named by the start time and a random suffix below :func:`work_folder`, so
    runs sort by time and never write into each other's output.
    """
    stamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return f"{work_folder(spark, data_dir, name)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def publish_run(spark: SparkSession, folder: str) -> None:
    """Make a finished run folder the current one of its job.

    Readers follow :func:`current_run`, so they see a run's output only once
    all of it is written, and a run that fails leaves the one before current.
    """
    job, _, run = folder.rpartition("/")
    spark.createDataFrame([(run, time.time_ns())], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{job}/published")


def current_run(spark: SparkSession, data_dir: str, name: str) -> str:
    """The run folder that job ``name`` on ``data_dir`` published last."""
    job = work_folder(spark, data_dir, name)
    finished = spark.read.schema(PUBLISHED).parquet(f"{job}/published")
    return f"{job}/{finished.agg(F.max_by('run', F.struct('finished', 'run'))).first()[0]}"
