"""Shared plumbing: tables written to the shared folder, batches of texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.sources.writers import shared_folder

#: Bytes of text that a Python worker handles at once.
BATCH_BYTES = 1 << 21

#: Folders made by the work that :func:`concluded` runs.
_on_the_way: ContextVar[list | None] = ContextVar("on_the_way", default=None)


def passing_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared folder; it goes when the driver's JVM ends."""
    folder = f"{shared_folder(spark)}/flowlens/llm/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    if (made := _on_the_way.get()) is not None:
        made.append((files, path))
    return folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder, and read back.

    Cuts the lineage, so a lost executor costs no recomputation of what led
    here, and lets Spark choose joins by the table's true size.
    """
    folder = f"{passing_folder(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def concluded(work: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``work`` returns, saved; the tables that it saved on the way are removed.

    ``work`` must not hand out DataFrames over these tables in other ways.
    """
    made: list = []
    before = _on_the_way.set(made)
    try:
        result = work()
    finally:
        _on_the_way.reset(before)
    result = saved(result, name)
    for files, path in made:
        files.delete(path, True)
    return result


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name``, a number for each row from 1 without gaps."""
    rows = saved(df.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part, earlier = F.shiftright("_at", 33), Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per partition, so this table is always small enough to send to all tasks.
    parts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(parts), part == F.col("_part")).select(*df.columns, place.alias(name))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``limit`` bytes; no row is cut.

    Workers live on after their task, so Arrow's free memory is given back at the end.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes; null is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def cut(values: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """The bytes of consecutive runs of ``values``, given their lengths."""
    data, stops = values.tobytes(), (np.cumsum(lengths) * values.itemsize).tolist()
    return [data[a:b] for a, b in zip([0, *stops[:-1]], stops)]
