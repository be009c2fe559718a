"""Groups of near-duplicate documents by an exact join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Such sets must share some of their rarest shingles, in any fixed
order of all shingles. Large sets are therefore entered in the inverted lists
of their rarest shingles; small sets in the shorter lists of pairs of them. The
boundary is where both cost the same.

Within a list, all members are compared with one of them first. Only members
that this does not join to its component are compared with the rest, so a list
of thousands of copies costs thousands of comparisons, not their square.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.components import components
from flowlens.llm.tables import saved, text_slices, utf8

#: Counters of the frequency sketch, kept in pieces of so many.
COUNTERS, PIECE = 1 << 18, 1 << 12
#: Members of a list that one task compares; longer lists are split.
LIST_ROWS = 5_000
#: Cost of comparing a set with the one that leads a list, against that of entering it in a list.
COMPARISON_COST = 2
#: Bits of the parity map of a small set; larger sets have two to four for each shingle.
PARITY = 1024
#: Sets whose ids are sent to all tasks, at most; more are joined by a shuffle.
SENT_IDS = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``width`` words.

    Words are separated by ASCII white space and compared in lower case (A-Z).
    A text of fewer words is one shingle, one without words has none.
    """
    found = [text.lower().split() for text in texts]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    coded = pa.array([w for text in found for w in text], pa.binary()).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64)
    word = hashes[coded.indices.to_numpy()] if len(hashes) else hashes
    rows = max(0, len(word) - width + 1)
    shingle = np.zeros(rows, np.uint64)
    for place in range(width):
        shingle = _mixed(shingle * _ODD + word[place : place + rows])
    ends = np.cumsum(counts)
    return [
        np.unique(shingle[end - n : end - width + 1]) if n >= width
        else np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=n)] if n else [], np.uint64)
        for words, n, end in zip(found, counts.tolist(), ends.tolist())
    ]


def set_id(shingles: np.ndarray) -> int | None:
    """A signed 64-bit name of a shingle set; equal sets have the same. None for an empty set."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())))) if len(shingles) else None


def parity(shingles: np.ndarray) -> bytes:
    """A bitmap with each bit flipped once per shingle that falls on it.

    Where the maps of two sets differ, the sets do, so the number of differing
    bits is never above that of shingles in only one of them.
    """
    bits = max(PARITY, 1 << (2 * len(shingles)).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _described(documents: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """``doc_id``, ``n_shingles``, ``set`` and ``parity`` of all documents, and the counts of hashed shingles."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def describe(batches):
        counts, seen, doc_type = np.zeros(COUNTERS, np.int64), set(), None
        names = ["doc_id", "n_shingles", "set", "parity", "piece", "counts"]
        for batch in text_slices(batches):
            sets = shingle_sets(utf8(batch), width)
            ids, doc_type = list(map(set_id, sets)), batch.schema.field("doc_id").type
            new = [s for i, s in dict(zip(ids, sets)).items() if i not in seen]
            seen.update(ids)
            if new:
                counts += np.bincount((np.concatenate(new) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            sizes = pa.array(map(len, sets), pa.int64())
            nothing = [pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(ids, pa.int64()), pa.array(map(parity, sets), pa.binary()), *nothing], names)
        if seen:
            pieces = [c.tobytes() for c in counts.reshape(-1, PIECE)]
            n = len(pieces)
            yield pa.RecordBatch.from_arrays([
                pa.nulls(n, doc_type), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
                pa.array(range(n), pa.int32()), pa.array(pieces, pa.binary()),
            ], names)

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist()):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["piece", "counts"]
        )

    rows = saved(documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set long, parity binary, piece int, counts binary"
    ), "sets")
    pieces = rows.where(F.col("piece").isNotNull()).select("piece", "counts").repartition("piece")
    sums = dict(pieces.mapInArrow(add_up, "piece int, counts binary").toArrow().to_pandas().itertuples(index=False))
    counts = [np.frombuffer(sums[p], np.int64) if p in sums else np.zeros(PIECE, np.int64) for p in range(COUNTERS // PIECE)]
    return rows.where(F.col("piece").isNull()).drop("piece", "counts"), np.concatenate(counts)


class Signatures:
    """The lists that a shingle set is entered in."""

    def __init__(self, counts: np.ndarray, percent: int):
        usual = counts.mean()
        # Shingles are ordered by their counters. All counters hold much alike of rare shingles,
        # so a shingle of a few dozen texts already comes late among those of its set.
        self.counts = counts
        # What a counter holds beyond the usual load is due to very frequent shingles.
        self.excess = np.maximum(0, counts - 2 * usual).astype(np.int64)
        self.percent = percent
        members = max(0.0, float((counts.astype(float) ** 2).sum() / max(1, counts.sum()) - usual - 1))
        # A set is compared with one member of a list, however long that is, so
        # pairs of shingles save at most one comparison for each shingle.
        list_cost = 1 + COMPARISON_COST * members / (1 + members)
        self.boundary = 1
        while (self.prefix(self.boundary + 1) + 1) / 2 <= list_cost:
            self.boundary += 1

    def prefix(self, size: int) -> int:
        """Two similar sets share one of so many first shingles, and two of one more."""
        return size + (-size * self.percent // 100) + 1

    def rank(self, shingles: np.ndarray) -> int:
        """Lower for sets of more frequent shingles.

        Copies that were each changed elsewhere have less in common with each
        other than with their original, and the original has no rare shingles.
        """
        return -int(self.counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)].mean())

    def of(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Names of the lists, the number of parts that each list is split into, and ``reach``.

        No set can share more than ``reach`` shingles with this one if what
        both lists stand for is the first that they share.
        """
        size = len(shingles)
        counter = (shingles % np.uint64(COUNTERS)).astype(np.int64)
        order = np.lexsort((shingles, self.counts[counter]))[: self.prefix(size) + 1]
        first, excess = shingles[order], self.excess[counter[order]]
        names, rows, reach = [], [], []
        if size <= self.boundary:
            a, b = np.array(list(combinations(range(len(first)), 2)), np.int64).reshape(-1, 2).T
            names.append(_mixed(first[a] * _ODD + first[b]))
            rows.append(np.minimum(excess[a], excess[b]))
            reach.append(size - b + 1)
        if size > self.boundary or 100 * size >= self.percent * (self.boundary + 1):
            names.append(first[: self.prefix(size)])
            rows.append(excess[: self.prefix(size)])
            reach.append(size - np.arange(len(rows[-1])))
        return np.concatenate(names), np.concatenate(rows) // LIST_ROWS + 1, np.concatenate(reach)


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two members of a list, given the prefixes of their columns, can share what they must."""
    size = F.col(f"{a}size") + F.col(f"{b}size")
    return (100 + percent) * F.least(f"{a}reach", f"{b}reach") >= percent * size


@F.arrow_udf(T.ArrayType(T.LongType()))
def folded(maps: pa.Array) -> pa.Array:
    """Parity maps folded to ``PARITY`` bits, as if they had been made with so few."""
    whole = (np.frombuffer(m, np.int64).reshape(-1, PARITY // 64) for m in maps.to_pylist())
    return pa.array([np.bitwise_xor.reduce(m, axis=0) for m in whole], pa.list_(pa.int64()))


def _parity_allows(a: str, b: str, percent: int) -> Column:
    """Whether the folded parity maps of two members leave room for the similarity."""
    bits = F.zip_with(f"{a}parity", f"{b}parity", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda n, more: n + more)
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{a}size") + F.col(f"{b}size"))


def _lists(documents: DataFrame, signatures: Signatures, width: int) -> DataFrame:
    """The members of lists: ``list``, ``set``, ``size``, ``reach``, and ``lead``, the list's set of lowest rank.

    A list of two has one row, for the set that does not lead it, and none if
    the two can't be similar; ``longer`` marks the lists of more.
    """
    sent = documents.sparkSession.sparkContext.broadcast(signatures)

    def enter(batches):
        seen: set[int] = set()
        for batch in text_slices(batches):
            names, parts, ids, sizes, reaches, ranks = [], [], [], [], [], []
            for shingles in shingle_sets(utf8(batch), width):
                name = set_id(shingles)
                if name is None or name in seen:
                    continue
                seen.add(name)
                lists, split, reach = sent.value.of(shingles)
                names.append(lists)
                parts.append(np.where(split > 1, name % split + 1, 0))
                ids.append(np.full(len(lists), name))
                sizes.append(np.full(len(lists), len(shingles), np.int32))
                reaches.append(reach.astype(np.int32))
                ranks.append(np.full(len(lists), sent.value.rank(shingles)))
            if names:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(names).view(np.int64)), pa.array(np.concatenate(parts).astype(np.int32)),
                    pa.array(np.concatenate(ids).astype(np.int64)), pa.array(np.concatenate(sizes)),
                    pa.array(np.concatenate(reaches)), pa.array(np.concatenate(ranks)),
                ], ["list", "part", "set", "size", "reach", "rank"])

    entries = documents.select("text").mapInArrow(enter, "list long, part int, set long, size int, reach int, rank long")
    # One sort by (list, part) serves both the leader and the test for company.
    together = Window.partitionBy("list", "part")
    led = F.expr("lead.set != set") & _possible("", "lead.", signatures.percent)
    lists = saved(
        entries.select(
            "*", F.min(F.struct("rank", "set", "size", "reach")).over(together).alias("lead"),
            ((F.count("*").over(together) > 2) | (F.col("part") > 0)).alias("longer"),
            (F.min("set").over(together) != F.max("set").over(together)).alias("_shared"),
        ).where((F.col("part") > 0) | (F.col("_shared") & (F.col("longer") | led))).drop("_shared", "rank"),
        "lists",
    )
    split = lists.where("part > 0")
    leads = split.groupBy("list").agg(F.min("lead").alias("lead"))
    return lists.where("part = 0").unionByName(split.drop("lead").join(leads, "list")).drop("part")


def _may_be_similar(a: pa.Array, b: pa.Array, sizes: pa.Array, percent: int) -> pa.Array:
    """Whether the parity maps leave room for the similarity; ``sizes`` adds up both sets."""
    def differing(x: bytes, y: bytes) -> int:
        x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
        # A map folds to half its bits as if it had been made with so few.
        return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())

    bits = np.fromiter(map(differing, a.to_pylist(), b.to_pylist()), np.int64, len(a))
    return pa.array((100 + percent) * bits <= (100 - percent) * sizes.to_numpy())


def _similar(a: str, b: str, percent: int) -> Column:
    """Whether two shingle sets have the similarity; rows are compared one by one, as sets of long texts are large."""
    common = F.size(F.array_intersect(a, b)).cast("long")
    return (100 + percent) * common >= percent * (F.size(a).cast("long") + F.size(b))


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in ``ids``, without a shuffle of ``rows`` as long as the ids are few."""
    ids = saved(ids, "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, ids.columns, "left_semi")


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` (over 50) hundredths or more; ``component_id`` is
    the smallest ``doc_id`` that links lead to. A null or empty text has no
    shingles and stays alone, as does a document without an id.
    """
    described, counts = _described(documents, width)
    lists = _lists(documents, Signatures(counts, percent), width)
    # One document stands for each set.
    one = F.min(F.struct("doc_id", "parity", "n_shingles")).alias("one")
    ones = saved(described.where("doc_id is not null and set is not null").groupBy("set").agg(one).select("set", "one.*"), "ones")

    def shingle(batches):
        for batch in text_slices(batches):
            sets = shingle_sets(utf8(batch), width)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()), shingles], ["set", "shingles"])

    @F.arrow_udf(T.BooleanType())
    def may_be_similar(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        return _may_be_similar(a, b, sizes, percent)

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar: first by parity maps, then by the sets themselves."""
        for node in ("a", "b"):
            pairs = pairs.join(ones.select(
                F.col("set").alias(node), F.col("parity").alias(f"_{node}"), F.col("n_shingles").alias(f"_n{node}"),
                F.col("doc_id").alias(f"doc_{node}"),
            ), node)
        pairs = saved(
            pairs.where(may_be_similar("_a", "_b", F.col("_na") + F.col("_nb"))).select("a", "b", "doc_a", "doc_b"), "near"
        )
        used = pairs.select(F.col("doc_a").alias("doc_id")).union(pairs.select("doc_b")).distinct()
        texts = _only(documents.select("doc_id", "text"), used).select("text")
        sets = saved(texts.mapInArrow(shingle, "set long, shingles array<long>"), "shingles")
        for node in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("set").alias(node), F.col("shingles").alias(f"_{node}")), node)
        return pairs.where(_similar("_a", "_b", percent)).select("a", "b")

    # First, every member of a list against the one that leads it.
    led = saved(
        lists.where("lead.set != set")
        .groupBy(F.col("set").alias("a"), F.col("lead.set").alias("b"))
        .agg(
            F.max(_possible("", "lead.", percent)).alias("possible"), F.max("longer").alias("longer"),
            F.first("size").alias("size"), F.max(F.when(F.col("longer"), F.col("reach"))).alias("reach"),
        ),
        "led",
    )
    links = saved(linked(led.where("possible").select("a", "b")), "links")
    roots = components(links)

    def with_root(rows: DataFrame, node: str) -> DataFrame:
        found = roots.select(F.col("a").alias(node), F.col("b").alias("_root"))
        return rows.join(found, node, "left").withColumn(f"root_{node}", F.coalesce("_root", node)).drop("_root")

    # Then the members outside the component of their leader against all others that it leads. Sets
    # that share many lists have one leader in most of them, so they meet here once and not in each list.
    members = with_root(with_root(led.where("longer"), "a"), "b").join(ones.select(F.col("set").alias("a"), "parity"), "a")
    members = saved(members.select("a", "b", "size", "reach", "root_a", (F.col("root_a") != F.col("root_b")).alias("apart"), folded("parity").alias("parity")), "members")
    pairs = members.where("apart").alias("stray").join(members.alias("other"), "b").where(
        F.expr("stray.root_a != other.root_a and (stray.a > other.a or not other.apart)")
        & _possible("stray.", "other.", percent) & _parity_allows("stray.", "other.", percent)
    )
    pairs = saved(pairs.select(F.greatest("stray.a", "other.a").alias("a"), F.least("stray.a", "other.a").alias("b")).distinct(), "pairs")
    more = saved(linked(pairs), "links")
    roots = components(links.unionByName(more))

    least = described.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("doc_id").alias("_least"))
    least = with_root(least.withColumnRenamed("set", "a"), "a")
    first = least.groupBy("root_a").agg(F.min("_least").alias("component_id"))
    of_set = saved(least.join(first, "root_a").select(F.col("a").alias("set"), "component_id"), "components")
    return described.join(of_set, "set", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
