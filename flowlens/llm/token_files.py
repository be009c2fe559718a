"""Token ids of a corpus in ORC files, readable by stripe and searchable by document.

ORC packs integer columns by run length and bit width, and its row indexes and
Bloom filters on the document id let a reader skip all other stripes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.tables import cut, text_slices
from flowlens.llm.tokens import encoder, with_end

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` and write it to ``folder``, files and rows in order of ``doc_id``.

    Rows hold ``doc_id``, ``tokens`` (closed by ``end_id``), ``n_tokens``,
    ``part`` (files in order) and ``before``, the ids before the row in its
    part. A null text is empty, a null id comes first, and rows with one id
    follow each other by text. Other columns are left out.
    """

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids, lengths = with_end(*encoder(tokenizer).encode(batch.column("text")), end_id)
            ends = np.cumsum(lengths)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(np.full(len(lengths), part, np.int32)),
                pa.array(before + ends - lengths),
                pa.array(lengths),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))),
            ], ["doc_id", "part", "before", "n_tokens", "tokens"])
            before += int(ends[-1])

    key = documents.schema["doc_id"].dataType.simpleString()
    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, f"doc_id {key}, part int, before long, n_tokens long, tokens array<int>")
        .write.options(**ORC_OPTIONS).orc(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of :func:`write_token_files` with ``start``, the ids of all rows before."""
    rows = spark.read.orc(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("parts_before")
    )
    # One short row per file, so this table is always small enough to send to all tasks.
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("parts_before") + F.col("before")).alias("start"), "n_tokens", "tokens"
    )


@F.arrow_udf(T.LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    ids = tokens.flatten().to_numpy(zero_copy_only=False).astype("<u4")
    return pa.array(map(zlib.crc32, cut(ids, np.diff(tokens.offsets.to_numpy()))), pa.int64())
