"""Packing of documents into training sequences of a fixed length.

Every partition keeps a fixed number of open windows. A document goes into the
window that it fills best; when it fits none, the fullest window is given out.
What is still open at the end of the partitions is merged in a second step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import saved, text_slices
from flowlens.llm.tokens import encoder, with_end

#: Partitions whose open windows are merged together.
MERGED_PARTS = 16

Piece = tuple  # (doc_id, start, doc_tokens, ids)


class OpenWindows:
    """A fixed number of open windows that pieces of documents are placed in."""

    def __init__(self, length: int, windows: int, slack: int):
        self.length, self.slack = length, slack
        self.room = [length] * windows
        self.held: list[list[Piece]] = [[] for _ in range(windows)]

    def _give_out(self, window: int) -> list[Piece]:
        pieces = self.held[window]
        self.room[window], self.held[window] = self.length, []
        return pieces

    def place(self, doc_id, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Take in a document; yield the sequences that are finished by it."""
        start, total = 0, len(ids)
        while start < total:
            left = total - start
            if left >= self.length:
                yield [(doc_id, start, total, ids[start : start + self.length])]
                start += self.length
                continue
            fitting = [r for r in self.room if r >= left]
            if fitting:
                window = self.room.index(min(fitting))
                take = left
            else:
                window = self.room.index(min(self.room))
                take = self.room[window]
                if take <= self.slack:
                    yield self._give_out(window)
                    continue
            self.held[window].append((doc_id, start, total, ids[start : start + take].copy()))
            self.room[window] -= take
            start += take
            if not self.room[window]:
                yield self._give_out(window)

    def rest(self) -> Iterator[list[Piece]]:
        yield from filter(None, self.held)


def poured(pieces: list[Piece], length: int) -> Iterator[list[Piece]]:
    """Lay pieces one after another and cut the row into full sequences; the last may be short."""
    sequence, room = [], length
    for doc_id, start, total, ids in pieces:
        while len(ids):
            sequence.append((doc_id, start, total, ids[:room]))
            start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
            if not room:
                yield sequence
                sequence, room = [], length
    if sequence:
        yield sequence


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int,
    length: int = 4096, windows: int = 32, slack: int = 32,
) -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``tokens`` (little-endian unsigned 32-bit ids).

    Every id of a document, ``end_id`` after its text included, is in exactly
    one piece. A document of ``length`` ids or more is cut, and so is one that
    fits no window while the fullest still has room for over ``slack`` ids; so a
    sequence has at most ``slack`` ids of padding, but for the last of every
    ``MERGED_PARTS`` partitions. A null text is an empty one and yields its end
    id. Rows with the same id are packed each on its own.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {key}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, tokens binary"
    )

    def rows(sequences: list[tuple[int, list[Piece]]], doc_type: pa.DataType) -> pa.RecordBatch:
        columns = [[] for _ in range(7)]
        for sequence_id, pieces in sequences:
            offset = 0
            for doc_id, start, total, ids in pieces:
                for column, value in zip(columns, (doc_id, start, len(ids), total, sequence_id, offset, ids.tobytes())):
                    column.append(value)
                offset += len(ids)
        kinds = [doc_type, *[pa.int64()] * 5, pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def flagged(batch: pa.RecordBatch, part: int | None) -> pa.RecordBatch:
        return batch.append_column("open_part", pa.array([part] * batch.num_rows, pa.int32()))

    def pack(batches):
        part, given, doc_type = TaskContext.get().partitionId(), 0, None
        open_windows = OpenWindows(length, windows, slack)
        for batch in text_slices(batches):
            ids, lengths = with_end(*encoder(tokenizer).encode(batch.column("text")), end_id)
            doc_type, finished = batch.schema.field("doc_id").type, []
            texts = np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                for pieces in open_windows.place(doc_id, text):
                    finished.append(((part << 32) + given, pieces))
                    given += 1
            yield flagged(rows(finished, doc_type), None)
        if doc_type is not None:
            yield flagged(rows([((part << 32) + given, p) for p in open_windows.rest()], doc_type), part)

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        columns = [group.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "tokens")]
        pieces = [(d, s, n, np.frombuffer(t, "<u4")) for d, s, n, t in zip(*columns)]
        first = (1 << 61) + (group.column("open_part")[0].as_py() // MERGED_PARTS << 32)
        merged = list(enumerate(poured(pieces, length), first))
        return pa.Table.from_batches([rows(merged, group.schema.field("doc_id").type)])

    packed = saved(
        documents.select("doc_id", "text").mapInArrow(pack, f"{schema}, open_part int"), "packed"
    )
    still_open = packed.where(F.col("open_part").isNotNull())
    merged = still_open.groupBy(F.expr(f"open_part div {MERGED_PARTS}")).applyInArrow(merge, schema)
    return packed.where(F.col("open_part").isNull()).drop("open_part").unionByName(merged)
