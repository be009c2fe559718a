"""Search for benchmark passages in a corpus through a positional inverted index.

The index is kept in blocks of some megabytes of text each. A block lists, for
every term, the places where it stands, so a frequent term costs no task more
than its block. Benchmark windows are looked up in all blocks: the places of a
window's rarest term are tried first, and every further term must stand at its
own distance from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from flowlens.llm.tables import saved, text_slices, utf8

#: Text bytes of an index block, and windows sent to the executors at once.
BLOCK_BYTES, WINDOWS = 1 << 22, 100_000
#: Places left free between documents, so that no match reaches from one into the next.
GAP = 64

_SIGNS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_PLAIN = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; A-Z in lower case."""
    return text.lower().translate(_PLAIN).split()


def build_index(documents: DataFrame) -> DataFrame:
    """Blocks of the index, saved in the shared folder.

    ``doc_ids`` and ``n_words`` list the documents of a block, ``terms`` the
    sorted hashes of its terms, ``ends`` where the places of each term end in
    ``places``. A null text has no words; repeated rows are indexed each.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def index(batches):
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(text_slices(batches, limit=BLOCK_BYTES), first_block):
            found = [words(text) for text in utf8(batch)]
            n_words = np.fromiter(map(len, found), np.int64, len(found))
            first = np.cumsum(n_words + GAP) - n_words
            place = np.arange(n_words.sum()) + np.repeat(first - (np.cumsum(n_words) - n_words), n_words)
            coded = pa.array([w for text in found for w in text], pa.binary()).dictionary_encode()
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64)
            order = np.argsort(hashes)
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            term = rank[coded.indices.to_numpy()]
            yield pa.RecordBatch.from_arrays([
                pa.array([block]),
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(batch.schema.field("doc_id").type)),
                pa.array([n_words.tolist()], pa.list_(pa.int64())),
                pa.array([hashes[order].astype("<u8").tobytes()]),
                pa.array([np.cumsum(np.bincount(term, minlength=len(order))).astype("<i4").tobytes()]),
                pa.array([place[np.argsort(term, kind="stable")].astype("<i4").tobytes()]),
            ], ["block", "doc_ids", "n_words", "terms", "ends", "places"])

    return saved(documents.select("doc_id", "text").mapInArrow(
        index, f"block long, doc_ids array<{kind}>, n_words array<long>, terms binary, ends binary, places binary"
    ), "index")


class Windows:
    """Distinct windows of benchmark items: hashes of their terms and the items that have them."""

    def __init__(self, size: int):
        self.size, self.items, self.of_item = size, [], {}

    def add(self, item_id, text: str | None) -> None:
        terms = [xxhash.xxh3_64_intdigest(w) for w in words((text or "").encode())]
        for start in range(max(1, len(terms) - self.size + 1) if terms else 0):
            self.of_item.setdefault(tuple(terms[start : start + self.size]), set()).add(len(self.items))
        self.items.append(item_id)

    def arrays(self) -> tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Item ids, terms by window (filled up with 0), window lengths, and pairs (window, item)."""
        lengths = np.fromiter(map(len, self.of_item), np.int64, len(self.of_item))
        terms = np.zeros((len(lengths), self.size), np.uint64)
        for row, window in enumerate(self.of_item):
            terms[row, : len(window)] = window
        pairs = [(row, item) for row, items in enumerate(self.of_item.values()) for item in sorted(items)]
        window, item = np.array(pairs, np.int64).reshape(-1, 2).T
        return self.items, terms, lengths, window, item


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Windows]:
    block = Windows(size)
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        block.add(item_id, text)
        if len(block.of_item) >= WINDOWS:
            yield block
            block = Windows(size)
    yield block


def _occurrences(block: dict, terms: np.ndarray, lengths: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows found in an index block, the places where they start, and those of their rarest terms."""
    known, ends, places = (np.frombuffer(block[c], t) for c, t in (("terms", "<u8"), ("ends", "<i4"), ("places", "<i4")))
    nothing = np.empty(0, np.int64)
    if not len(known) or not len(terms):
        return nothing, nothing, nothing
    counts = np.diff(ends, prepend=0).astype(np.int64)
    used = np.arange(terms.shape[1]) < lengths[:, None]
    term = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    window = np.flatnonzero(((known[term] == terms) | ~used).all(axis=1))
    term, used = term[window], used[window]
    rarest = np.argsort(np.where(used, counts[term], np.iinfo(np.int64).max), axis=1, kind="stable")
    # Terms by rank and place in one sorted row of numbers.
    keys = (np.repeat(np.arange(len(known), dtype=np.int64), counts) << 32) + places

    at = np.arange(len(window))
    anchor = term[at, rarest[:, 0]] if len(at) else nothing
    n = counts[anchor]
    at = np.repeat(at, n)
    start = places[np.repeat(ends[anchor] - np.cumsum(n), n) + np.arange(n.sum())] - rarest[at, 0]
    for step in range(1, terms.shape[1]):
        offset = rarest[at, step]
        wanted = (term[at, offset] << 32) + start + offset
        near = np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)
        fits = ~used[at, offset] | (np.abs(keys[near] - wanted) <= slop)
        at, start = at[fits], start[fits]
    return window[at], start, start + rarest[at, 0]


def find_passages(index: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0) -> DataFrame:
    """Per document its matches with benchmark items.

    ``matches`` lists ``item_id`` and the words from ``start`` up to ``stop``
    that windows of ``window`` consecutive item words cover; an item with
    fewer words is one window. With ``slop`` (with ``window``, at most ``GAP`` words), the other terms
    may stand so many words from their places beside the rarest: a proximity
    match. Documents without a match have an empty list. The benchmark is sent
    to the executors in blocks of bounded size.
    """
    id_kind = index.schema["doc_ids"].dataType.elementType
    item_kind = benchmark.schema["item_id"].dataType
    match = T.StructType([
        T.StructField("item_id", item_kind), T.StructField("start", T.LongType()), T.StructField("stop", T.LongType()),
    ])
    schema = T.StructType([
        T.StructField("_row", T.StringType()), T.StructField("doc_id", id_kind),
        T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(match)),
    ])
    kinds = [to_arrow_type(f.dataType) for f in schema]
    spark = index.sparkSession
    if slop + window > GAP:
        raise ValueError(f"slop and window may be {GAP} words together")

    def searched(block: Windows) -> DataFrame:
        sent = spark.sparkContext.broadcast(block.arrays())

        def search(batches):
            items, terms, lengths, has, item = sent.value
            first_pair = np.searchsorted(has, np.arange(len(lengths) + 1))
            for batch in batches:
                for row in batch.to_pylist():
                    found, start, place = _occurrences(row, terms, lengths, slop)
                    n_words = np.array(row["n_words"], np.int64)
                    first = np.cumsum(n_words + GAP) - n_words
                    # With slop, a window may reach beyond the document that holds its rarest term.
                    doc = np.searchsorted(first, place, "right") - 1
                    start = start - first[doc]
                    stop = np.minimum(start + lengths[found], n_words[doc])
                    n = first_pair[found + 1] - first_pair[found]
                    spans = np.repeat(np.stack([doc, n * 0, np.maximum(start, 0), stop]), n, axis=1)
                    spans[1] = item[np.repeat(first_pair[found] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                    matches = [[] for _ in n_words]
                    for d, i, a, b in spans[:, np.lexsort(spans[2::-1])].T.tolist():
                        last = matches[d][-1] if matches[d] else None
                        if last and last["item_id"] == items[i] and a <= last["stop"]:
                            last["stop"] = max(b, last["stop"])
                        else:
                            matches[d].append({"item_id": items[i], "start": a, "stop": b})
                    columns = [[f"{row['block']}-{i}" for i in range(len(matches))], row["doc_ids"], row["n_words"], matches]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        return index.mapInArrow(search, schema)

    parts = [searched(block) for block in _blocks(benchmark, window)]
    if len(parts) == 1:
        return parts[0].drop("_row")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.groupBy("_row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("matches")).alias("matches"),
    ).drop("_row")


def covered_words(matches: str) -> Column:
    """Number of words in at least one match; ``matches`` names their column."""
    def state(covered: Column, reached: Column) -> Column:
        return F.struct(covered.alias("covered"), reached.alias("reached"))

    def add(done: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], done["reached"]))
        return state(done["covered"] + more, F.greatest(span["stop"], done["reached"]))

    spans = F.sort_array(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"))))
    nothing = F.lit(0).cast("long")
    return F.aggregate(spans, state(nothing, nothing), add, lambda done: done["covered"])


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``matches``, ``n_hit`` and ``contaminated`` per document.

    A document is contaminated if benchmark windows cover at least one in ``one_in`` of its words.
    """
    found = find_passages(build_index(documents), benchmark, window).withColumn("n_hit", covered_words("matches"))
    hit = F.col("n_hit")
    return found.withColumn("contaminated", (hit > 0) & (hit * one_in >= F.col("n_words")))
