"""Removal of lines that many documents share.

Line hashes are range-partitioned and sorted by line and document, so each task
streams over runs of equal lines and keeps a line's first occurrence. Because
ranges also cut by document, a line that a third of the corpus holds is spread
over many tasks. What comes back per document is a compressed bitmap of the
lines to keep, not text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from flowlens.llm.tables import concluded, saved, text_slices, utf8

#: Bits of the filter that finds the documents which may lose lines; it is sent to all tasks.
FILTER_BITS = 1 << 26
#: Stripped at both ends of a line before lines are compared.
BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    return line.strip(BLANKS).lower()  # bytes.lower() changes A-Z only


def _keyed(documents: DataFrame) -> DataFrame:
    """Rows told apart by id and text, as an id may repeat with another text."""
    return documents.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"), "text")


def _line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row for each distinct long line of a document, with the places where it stands."""

    def hashes(batches):
        for batch in text_slices(batches):
            lines, rows, places = [], [], []
            for row, text in enumerate(utf8(batch)):
                found: dict[bytes, list[int]] = {}
                for place, line in enumerate(text.split(b"\n")):
                    if len(line) >= min_chars:
                        key = line_key(line)
                        if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                            found.setdefault(xxhash.xxh3_128_digest(key), []).append(place)
                lines += found
                rows += [row] * len(found)
                places += found.values()
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.binary()), batch.column("_doc").take(rows), batch.column("_text").take(rows),
                 pa.array(places, pa.list_(pa.int32()))],
                ["line", "_doc", "_text", "places"],
            )

    keyed = _keyed(documents)
    kind = keyed.schema["_doc"].dataType.simpleString()
    return keyed.mapInArrow(hashes, f"line binary, _doc {kind}, _text long, places array<int>")


def _runs(batches, min_docs: int):
    """Decide the lines of one sorted partition.

    Yields ``(line, doc, text, places, docs, newest)``. With ``places``, these
    lines of the document go; ``line`` is set where that depends on the
    neighbouring partitions. Without, the row sums up the partition's first or
    last line: how many documents hold it here, and the newest of them.
    """
    line = doc = newest = None
    docs, first_run, waiting = 0, True, []
    for batch in batches:
        out = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != line:
                if line is not None and first_run:
                    out += [(line, None, None, None, docs, newest), *waiting]
                    first_run = False
                line, doc, newest, docs, waiting = row[0], row[1], row[1], 1, []
            elif row[1] != doc:
                doc, docs = row[1], docs + 1
            if first_run:
                out.append((*row, None, None))
            elif doc != newest:
                if docs >= min_docs:
                    out += [(None, *w[1:]) for w in waiting] + [(None, *row[1:], None, None)]
                    waiting = []
                else:
                    waiting.append((*row, None, None))
        yield out
    if line is not None:
        yield [(line, None, None, None, docs, newest), *waiting]


def keep_bitmaps(documents: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Which lines to keep: ``_doc``, ``_text``, ``n_dropped``, ``keep``.

    Lines are compared without outer blanks and in lower case (A-Z). One of
    ``min_chars`` characters or more that at least ``min_docs`` documents hold
    goes from all of them but the one with the largest ``doc_id``. ``keep`` is
    a zlib-compressed bitmap with a bit for each line up to the last that goes;
    documents that lose nothing have no row. Rows that repeat a ``doc_id``
    count as one document; a null id counts as one document, the smallest.
    """
    hashes = saved(_line_hashes(documents, min_chars), "lines")
    id_type = hashes.schema["_doc"].dataType
    kind = id_type.simpleString()
    doc = to_arrow_type(id_type)
    kinds = [pa.binary(), doc, pa.int64(), pa.list_(pa.int32()), pa.int64(), doc]
    names = ["line", "_doc", "_text", "places", "docs", "newest"]

    def decide(batches):
        for rows in _runs(batches, min_docs):
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    order = [F.col("line"), F.col("_doc").desc()]
    decided = saved(
        hashes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            decide, f"line binary, _doc {kind}, _text long, places array<int>, docs long, newest {kind}"
        ),
        "decided",
    )
    at_edges = F.col("line").isNotNull()
    sums = F.col("places").isNull()
    totals = decided.where(sums).groupBy("line").agg(F.sum("docs").alias("docs"), F.max("newest").alias("newest"))
    # At most two lines for each partition are summed up, so they fit a broadcast; a line that
    # many partitions hold then stays spread over them.
    late = (
        decided.where(at_edges & ~sums).drop("docs", "newest").join(F.broadcast(totals), "line")
        .where((F.col("docs") >= min_docs) & ~F.col("_doc").eqNullSafe(F.col("newest")))
    )
    gone = decided.where(~at_edges).select("_doc", "_text", "places").unionByName(late.select("_doc", "_text", "places"))
    places = F.array_distinct(F.flatten(F.collect_list("places")))
    return gone.groupBy("_doc", "_text").agg(places.alias("places")).select(
        "_doc", "_text", F.size("places").cast("long").alias("n_dropped"), _bitmap("places").alias("keep")
    )


@F.arrow_udf(T.BinaryType())
def _bitmap(places: pa.Array) -> pa.Array:
    def packed(gone: list[int]) -> bytes:
        bits = np.ones(max(gone) // 8 * 8 + 8, np.uint8)  # whole bytes: lines after the last gone one stay
        bits[gone] = 0
        return zlib.compress(np.packbits(bits).tobytes())

    return pa.array(map(packed, places.to_pylist()), pa.binary())


@F.arrow_udf(T.StringType())
def _kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    def kept(text: str | None, keep: bytes | None) -> str | None:
        if text is None or keep is None:
            return None
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
        lines = text.split("\n")
        return "\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i])

    return pa.array(map(kept, text.to_pylist(), keep.to_pylist()), pa.string())


def _parted(documents: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``documents`` that may have a bitmap, and those that certainly have none.

    The document of each bitmap sets one bit of a filter. Its size is bounded;
    with very many documents it fills up and rules out fewer.
    """
    def place(doc: Column, text: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(doc, text), F.lit(FILTER_BITS))
        return F.shiftright(bit, 6), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))

    word, bit = place(bitmaps["_doc"], bitmaps["_text"])
    bits = F.broadcast(bitmaps.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    word, bit = place(documents["doc_id"], F.xxhash64(documents["text"]))
    found = (word == bits["_word"]) & (bits["_bits"].bitwiseAND(bit) != 0)
    return documents.join(bits, found, "left_semi"), documents.join(bits, found, "left_anti")


def without_shared_lines(
    documents: DataFrame, min_docs: int = 5, min_chars: int = 40, counts: bool = False
) -> DataFrame:
    """``documents`` without the lines that :func:`keep_bitmaps` drops.

    The other lines stay as they are, joined by line ends; a document may end
    up empty. Null texts stay null. All columns are kept; with ``counts``,
    ``n_lines`` (before) and ``n_dropped`` are added or replaced. Only documents
    that may lose lines are shuffled to meet their bitmaps.
    """
    bitmaps = concluded(lambda: keep_bitmaps(documents, min_docs, min_chars), "bitmaps")
    changed, same = _parted(documents, bitmaps)

    def result(rows: DataFrame, given: DataFrame, text: Column, n_dropped: Column) -> DataFrame:
        kept = {c: text if c == "text" else given[c] for c in documents.columns}
        if counts:
            n_lines = F.length(given["text"]) - F.length(F.replace(given["text"], F.lit("\n"))) + 1
            kept = {c: column for c, column in kept.items() if c not in ("n_lines", "n_dropped")} | {
                "n_lines": F.coalesce(n_lines, F.lit(1)).cast("long"),
                "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("long"),
            }
        return rows.select(*(column.alias(c) for c, column in kept.items()))

    # Named anew, as the filter comes from the same table.
    maps = bitmaps.select(*(F.col(c).alias(c) for c in bitmaps.columns))
    joined = changed.join(
        maps, (F.xxhash64(changed["text"]) == maps["_text"]) & changed["doc_id"].eqNullSafe(maps["_doc"]), "left"
    )
    text = F.coalesce(_kept_lines(F.when(maps["keep"].isNotNull(), changed["text"]), maps["keep"]), changed["text"])
    return result(joined, changed, text, maps["n_dropped"]).union(result(same, same, same["text"], F.lit(0)))
