"""The beginnings that conversations share, found with z-fast tries.

Every distinct row of first turns is a node of a trie, named by the hash of the
whole row. A trie keeps a chain of nodes without a fork as one compacted node,
in a table under the hash at its handle: the depth in the chain that the
highest power of two divides. A fat binary search over such depths finds where
a conversation leaves the trie with few lookups, however long it is. Each task
gathers its conversations in tries; as names depend on the turns only, the
nodes of all tasks are then summed up by name.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import numbered, saved

#: Turns of one conversation that are handled in one row, and turns that a trie gathers.
SLICE, TRIE_TURNS = 1024, 1 << 20
#: Bytes of ids that are put together before they are hashed.
CHUNK = 1 << 20


class Chain:
    """A compacted node: the levels from ``start`` to ``end`` on the path of one conversation.

    ``here`` conversations end at its last level; ``least`` is their smallest id.
    """

    __slots__ = ("path", "start", "end", "up", "here", "least")

    def __init__(self, path, start, end, up, here=0, least=None):
        self.path, self.start, self.end, self.up, self.here, self.least = path, start, end, up, here, least


class Path:
    """The names of one conversation's first turns at levels ``base + 1`` to ``end``; level 1 is the root."""

    __slots__ = ("names", "base", "end", "row")

    def __init__(self, names: bytes, base: int, row: int):
        self.names, self.base, self.end, self.row = names, base, base + len(names) // 16, row

    def name(self, level: int) -> bytes:
        at = 16 * (level - self.base)
        return self.names[at - 16 : at]


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    def __init__(self):
        self.handles: dict[bytes, Chain] = {}
        self.starts: dict[bytes, Chain] = {}

    def _put(self, chain: Chain) -> None:
        self.handles[chain.path.name(fattest(chain.start - 1, chain.end))] = chain

    def exit(self, path: Path) -> tuple[int, Chain | None, Chain | None]:
        """The deepest level of ``path`` in the trie, the chain that ends there or above, and the one it leaves inside."""
        low, high, above, inside = path.base, path.end, None, None
        while low < high and not inside:
            level = fattest(low, high)
            found = self.handles.get(path.name(level))
            if not found:
                high = level - 1
            elif found.end <= path.end and found.path.name(found.end) == path.name(found.end):
                low, above = found.end, found
            else:
                above, inside = found.up, found
        if not inside and low < path.end:
            inside = self.starts.get(path.name(low + 1))
        if inside:
            low, high = inside.start, min(inside.end, path.end)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if inside.path.name(middle) == path.name(middle) else (low, middle - 1)
        return low, above, inside

    def insert(self, path: Path, conversation) -> None:
        """Add a conversation, splitting the chain that it leaves."""
        level, above, inside = self.exit(path)
        if inside and level < inside.end:
            upper = Chain(inside.path, inside.start, level, inside.up)
            self.handles.pop(inside.path.name(fattest(inside.start - 1, inside.end)))
            self.starts[inside.path.name(inside.start)] = upper
            inside.start, inside.up = level + 1, upper
            self.starts[inside.path.name(inside.start)] = inside
            self._put(inside)
            self._put(upper)
            above = upper
        elif inside:
            above = inside
        if level < path.end:
            above = Chain(path, level + 1, path.end, above)
            self.starts[path.name(above.start)] = above
            self._put(above)
        if above:
            above.here += 1
            above.least = conversation if above.least is None else min(above.least, conversation)

    def chains(self) -> list[Chain]:
        """All chains, with the conversations of all chains below added to ``here`` and ``least``."""
        chains = sorted(self.handles.values(), key=lambda chain: -chain.start)
        for chain in chains:
            if chain.up:
                chain.up.here += chain.here
                chain.up.least = chain.least if chain.up.least is None else min(chain.up.least, chain.least)
        return chains


def _slices(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Conversations in slices of ``SLICE`` turns, each with hash and words of what comes before.

    A turn's hash depends on its depth, and a row of turns has the combined
    hashes of its turns, so a conversation of any length is spread over tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    short = turns.select(
        F.col("conv_id").cast("long").alias("conv"), "turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)).alias("hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("hash")]
    ordered = saved(numbered(short.repartitionByRange(*order).sortWithinPartitions(*order), "at"), "turns")
    starts = ordered.groupBy("conv").agg(F.min("at").alias("first"))
    if ids is not None:
        starts = starts.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv")), allowMissingColumns=True).groupBy("conv").agg(F.min("first").alias("first"))
    placed = starts.join(ordered, "conv", "left").withColumn("depth", F.col("at") - F.col("first") + 1)
    x, y = (F.when(F.col("depth").isNotNull(), F.xxhash64(F.lit(seed), "depth", "hash")) for seed in (1, 2))
    slices = placed.groupBy("conv", F.expr(f"coalesce((depth - 1) div {SLICE}, 0)").alias("slice")).agg(
        F.sort_array(F.collect_list(F.when(F.col("depth").isNotNull(), F.struct("depth", x.alias("x"), y.alias("y"), "words")))).alias("turns"),
        F.coalesce(F.bit_xor(x), F.lit(0)).alias("x"), F.coalesce(F.bit_xor(y), F.lit(0)).alias("y"),
        F.coalesce(F.sum("words"), F.lit(0)).alias("words"),
    )
    mine = Window.partitionBy("conv").orderBy("slice")
    before = mine.rowsBetween(Window.unboundedPreceding, -1)
    return slices.select(
        "conv", (F.col("slice") * SLICE).alias("before_turns"), *(F.col("turns")[c].alias(f"turn_{c}") for c in ("x", "y", "words")),
        *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in "xy"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before_words"),
        F.sum("words").over(Window.partitionBy("conv")).alias("all_words"),
        F.lead("slice").over(mine).isNull().alias("last"), "x", "y",
    )


def _levels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each level of each slice: its name, the one above, the words of its turn and all before; and levels per slice.

    The first slice of a conversation starts with the root, which has no turn.
    """
    column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
    root = column("before_turns") == 0
    levels = np.diff(batch.column("turn_x").offsets.to_numpy()) + root
    starts = np.cumsum(levels) - levels
    turn = np.ones(int(levels.sum()), bool)
    turn[starts[root]] = False
    steps, words = np.zeros((len(turn), 2), np.int64), np.zeros(len(turn), np.int64)
    steps[turn] = np.stack([batch.column(f"turn_{c}").flatten().to_numpy() for c in "xy"], 1)
    words[turn] = batch.column("turn_words").flatten().to_numpy()
    # Running values over all slices, less what other slices left, with what the conversation had before.
    names, sums = np.bitwise_xor.accumulate(steps), np.cumsum(words)
    names ^= np.repeat(names[starts] ^ steps[starts] ^ np.stack([column("before_x"), column("before_y")], 1), levels, axis=0)
    before = sums - words
    before += np.repeat(column("before_words") - before[starts], levels)
    return names, names ^ steps, words, before, levels


def _trie_nodes(batches, most: int):
    """Gather slices in tries of about ``most`` turns and give one row for each node of each trie."""
    trie, tables, size = ZFastTrie(), [], 0

    def rows():
        chains = trie.chains()
        if not chains:
            return
        names, above, words, before = (np.concatenate(t) for t in zip(*tables))
        sizes = np.array([c.end - c.start + 1 for c in chains])
        first = np.array([c.path.row + c.start - c.path.base - 1 for c in chains])
        along = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(first, sizes) + along
        depth = np.repeat([c.start - 1 for c in chains], sizes) + along
        spread = lambda values: pa.array(values).take(pa.array(np.repeat(np.arange(len(chains)), sizes)))
        yield pa.RecordBatch.from_arrays([
            *(pa.array(v) for v in (*names[at].T, *above[at].T, depth, words[at], before[at])),
            spread([c.here for c in chains]), spread([c.least for c in chains]),
        ], ["x", "y", "up_x", "up_y", "depth", "words", "before", "n", "conv"])

    for batch in batches:
        names, above, words, before, levels = _levels(batch)
        coded, start = names.tobytes(), 0
        for conversation, turns, n in zip(*(batch.column(c).to_pylist() for c in ("conv", "before_turns")), levels.tolist()):
            trie.insert(Path(coded[16 * start : 16 * (start + n)], turns + (turns > 0), size + start), conversation)
            start += n
        tables.append((names, above, words, before))
        size += start
        if size >= most:
            yield from rows()
            trie, tables, size = ZFastTrie(), [], 0
    yield from rows()


def _sums_of_levels(batches):
    """What each conversation adds to all nodes on its path: shared words below, and its leaf."""
    for batch in batches:
        names, _, _, before, levels = _levels(batch)
        spread = lambda name: np.repeat(batch.column(name).to_numpy(zero_copy_only=False), levels)
        shared, leaf = np.maximum(spread("top") - before, 0), spread("leaf")
        some = (shared > 0) | (leaf > 0)
        columns = names[some, 0], names[some, 1], shared[some], leaf[some]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["x", "y", "saved", "leaves"])


def _ends(slices: DataFrame) -> DataFrame:
    """The digest of the sorted ids of all conversations that end at a node.

    Ids are put together in chunks by many tasks, so the one that hashes a
    node's ids reads few rows, one after another.
    """

    def chunks(batches):
        at, first, held, size = None, None, [], 0
        for batch in batches:
            out = []
            for x, y, conversation in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "conv"))):
                if (x, y) != at or size > CHUNK:
                    if held:
                        out.append((*at, first, ",".join(held)))
                    at, first, held, size = (x, y), conversation, [], 0
                held.append(str(conversation))
                size += len(held[-1]) + 1
            yield table(out)
        if held:
            yield table([(*at, first, ",".join(held))])

    def table(rows):
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["x", "y", "first", "ids"])

    def digests(batches):
        at, digest = None, None
        for batch in batches:
            out = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == at:
                    digest.update(b"," + ids.encode())
                else:
                    if at:
                        out.append((*at, digest.hexdigest()))
                    at, digest = (x, y), hashlib.sha256(ids.encode())
            yield finished(out)
        if at:
            yield finished([(*at, digest.hexdigest())])

    def finished(rows):
        columns = list(zip(*rows)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int64(), pa.string()])], ["x", "y", "ends"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    ends = slices.where("last").select(*(F.col(c).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in "xy"), "conv")
    return (
        ends.repartitionByRange("x", "y", "conv").sortWithinPartitions("x", "y", "conv")
        .mapInArrow(chunks, "x long, y long, first long, ids string")
        .repartition("x", "y").sortWithinPartitions("x", "y", "first")
        .mapInArrow(digests, "x long, y long, ends string")
    )


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    turns are ordered by ``turn``, null first, and equal ones by a hash of what
    they say. Null roles and texts are empty. ``ids`` may name further
    conversations in ``conv_id`` that have no turn. Other columns are ignored.

    ``conv_id`` is the smallest conversation that begins so, ``n_convs`` their
    number, ``depth`` the number of turns, ``n_leaves`` the ends below without a
    continuation. ``saved_tokens`` tells how many words a cache of this and all
    longer beginnings saves: those of each last turn, for every conversation
    but one. ``ends_sha256`` is the digest of the ids that end here.
    """
    slices = saved(_slices(turns, ids), "slices")
    columns = ["x", "y", "up_x", "up_y", "depth", "words", "before", "n", "conv"]
    most = TRIE_TURNS
    found = slices.mapInArrow(lambda batches: _trie_nodes(batches, most), ", ".join(f"{c} long" for c in columns))
    merged = found.groupBy("x", "y").agg(*(F.first(c).alias(c) for c in columns[2:-2]), F.sum("n").alias("n"), F.min("conv").alias("conv"))
    nodes = saved(merged, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("children"))
    nodes = saved(nodes.join(children, ["x", "y"], "left"), "nodes")
    # A node belongs to its smallest conversation. Below the first node that it owns, a conversation
    # owns all; what lies above is shared, and its words are saved once for it.
    owned = nodes.groupBy("conv").agg(F.min("before").alias("top"), F.max(F.col("children").isNull().cast("long")).alias("leaf"))
    sums = (
        slices.join(owned, "conv", "left")
        .withColumn("top", F.coalesce("top", "all_words")).withColumn("leaf", F.coalesce("leaf", F.lit(0)))
        .mapInArrow(_sums_of_levels, "x long, y long, saved long, leaves long")
        .groupBy("x", "y").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    )
    above = nodes.where("children > 0").select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv").alias("parent"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        nodes.join(sums, ["x", "y"], "left").join(_ends(slices), ["x", "y"], "left").join(above, ["up_x", "up_y"], "left")
        .select(
            F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
            F.col("n").alias("n_convs"), F.coalesce("children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"), F.coalesce("ends", none).alias("ends_sha256"),
        )
    )
