"""Phrases whose words stand together more often than apart.

Texts are coded by the ids of frequent words. Each block of texts counts its
word sequences in a counting quotient filter: packed ids are permuted, so that
they spread evenly, and sorted; their upper bits are told by the place in the
filter, all other bits are stored, so nothing is lost. Filters of all blocks
are cut at the same places and merged range by range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import numbered, saved, text_slices

#: Bytes of text in a block, and keys in a range of merged filters, on average at most.
BLOCK_BYTES, RANGE_KEYS = 8 << 20, 1 << 21
#: Size of the bitmap that tells which pairs of words may be frequent, as a power of two of bits.
PAIR_BITS = 27
LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]

#: Lower case for A-Z, one sign for all that ends a piece, one for blanks.
_PLAIN = bytes(
    10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def _words(texts: pa.Array) -> pa.DictionaryArray:
    """All words one after another, with a line end after each piece."""
    texts = pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n", "")
    _, offsets, data = texts.buffers()
    texts = pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(_PLAIN)))
    return pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ").flatten().dictionary_encode()


def _block(parts: list[pa.DictionaryArray]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a block, how often each stands there, and the text as places in this list.

    Places count from 1; 0 ends a piece.
    """
    joined = pa.chunked_array(parts).unify_dictionaries()
    words = joined.chunk(0).dictionary
    coded = np.concatenate([chunk.indices.to_numpy() for chunk in joined.chunks])
    empty, end = pc.index(words, "").as_py(), pc.index(words, "\n").as_py()
    coded = coded[coded != empty]
    counts = np.bincount(coded, minlength=len(words))
    counts[end] = 0
    return words, counts, np.where(coded == end, 0, coded + 1).astype("<u4")


def word_blocks(documents: DataFrame) -> DataFrame:
    """Texts of one language as blocks of coded words: ``block, lang, words, counts, coded``."""

    def blocks(batches):
        number, size, held = TaskContext.get().partitionId() << 32, 0, {}

        def rows():
            nonlocal number
            for lang, parts in held.items():
                words, counts, coded = _block(parts)
                columns = [[number], [lang], [words], [counts], [coded.tobytes()]]
                kinds = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["block", "lang", "words", "counts", "coded"])
                number += 1

        for batch in text_slices(batches):
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                held.setdefault(lang, []).append(_words(texts))
            size += batch.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield from rows()
                size, held = 0, {}
        yield from rows()

    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        blocks, "block long, lang string, words array<string>, counts array<long>, coded binary"
    )


def _coded_by_id(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The texts of ``blocks`` as ids of ``vocabulary``, with 0 for one or more other words or ends of pieces."""

    def code(batches):
        for batch in batches:
            out = []
            for coded, at, ids in zip(batch.column("coded"), batch.column("at"), batch.column("ids")):
                places = np.frombuffer(coded.as_buffer(), "<u4")
                table = np.zeros(int(places.max(initial=0)) + 1, "<u4")
                table[at.values.to_numpy() + 1] = ids.values.to_numpy()
                found = table[places]
                out.append(found[(found > 0) | (np.roll(found, 1) > 0)].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["text"])

    places = blocks.select("block", "lang", F.posexplode("words").alias("at", "word"))
    known = places.join(vocabulary, ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("at", "id")).alias("known"))
    return blocks.select("block", "coded").join(known, "block").select(
        "coded", F.col("known.at").alias("at"), F.col("known.id").alias("ids")
    ).mapInArrow(code, "text binary")


# Counting quotient filters ------------------------------------------------------


def permuted(x: np.ndarray, y: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """An even spread of keys with halves ``x`` and ``y`` of ``bits`` bits each; applied twice, it gives the keys back."""

    def mixed(half, odd):
        half = (half + np.uint64(1)) * np.uint64(odd)
        return ((half ^ (half >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)

    x = x ^ mixed(y, 0xD6E8FEB86659FD93)
    y = y ^ mixed(x, 0xA0761D6478BD642F)
    return x ^ mixed(y, 0xD6E8FEB86659FD93), y


def summed(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    starts = np.flatnonzero(np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])])[: len(x)])
    return x[starts], y[starts], np.add.reduceat(counts[order], starts) if len(x) else counts


def _planes(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of the values, first bytes first, so that empty ones compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _values(data: memoryview, size: int, n: int) -> tuple[np.ndarray, memoryview]:
    values = np.zeros((n, 8), np.uint8)
    values[:, :size] = np.frombuffer(data[: size * n], np.uint8).reshape(size, n).T
    return values.view("<u8").ravel(), data[size * n :]


def _bytes(bits: int) -> int:
    return (bits + 7) // 8


def packed_filter(x: np.ndarray, y: np.ndarray, counts: np.ndarray, bits: int, known: int) -> bytes:
    """A counting quotient filter of sorted keys that agree in the first ``known`` bits.

    The next bits of a key, about as many as it takes to number all keys, are
    its quotient. Stored are the number of keys of each quotient, the remaining
    bits of each key, and its counter.
    """
    rest = bits - known
    slots = min(rest, len(x).bit_length() - 1)
    low = np.uint64(rest - slots)
    quotients = (x >> low) & np.uint64((1 << slots) - 1)
    runs = np.bincount(quotients.astype(np.int64), minlength=1 << slots)
    head = np.array([len(x), slots, int(counts.max()).bit_length()], "<u4").tobytes()
    remainders = _planes(x & ((np.uint64(1) << low) - np.uint64(1)), _bytes(int(low))) + _planes(y, _bytes(bits))
    return head + _planes(runs, 4) + remainders + _planes(counts, _bytes(int(counts.max()).bit_length()))


def unpacked_filter(data: bytes, bits: int, known: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys and counts of :func:`packed_filter`; ``prefix`` is the value of the known bits."""
    n, slots, counter = map(int, np.frombuffer(data[:12], "<u4"))
    low = bits - known - slots
    runs, left = _values(memoryview(data)[12:], 4, 1 << slots)
    remainders, left = _values(left, _bytes(low), n)
    y, left = _values(left, _bytes(bits), n)
    quotients = np.repeat(np.arange(1 << slots, dtype=np.uint64), runs.astype(np.int64))
    x = quotients << np.uint64(low) | remainders
    if known:
        x |= np.uint64(prefix) << np.uint64(bits - known)
    return x, y, _values(left, _bytes(counter), n)[0].astype(np.int64)


def _merged(texts: DataFrame, keys, bits: int, known: int, least: int, unpack, schema: str) -> DataFrame:
    """Count the keys of all ``texts`` and return those that occur ``least`` times.

    ``keys`` gives the halves of the keys of a text, and ``unpack`` the result
    columns from halves and counts. ``known`` bits number the ranges.
    """

    def filters(batches):
        for batch in batches:
            for text in batch.column("text"):
                x, y = permuted(*keys(np.frombuffer(text.as_buffer(), "<u4").astype(np.uint64)), bits)
                x, y, counts = summed(x, y, np.ones(len(x), np.int64))
                ranges = (x >> np.uint64(bits - known)).astype(np.int64) if known else np.zeros(len(x), np.int64)
                starts = np.flatnonzero(np.diff(ranges, prepend=-1))
                cuts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(x)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges[starts]), pa.array([packed_filter(x[c], y[c], counts[c], bits, known) for c in cuts], pa.binary())],
                    ["range", "filter"],
                )

    def merge(batches):
        at, parts, size = None, [], 0

        def result():
            x, y, counts = parts[0] if len(parts) == 1 else summed(*map(np.concatenate, zip(*parts)))
            often = counts >= least
            return unpack(*permuted(x[often], y[often], bits), counts[often])

        for batch in batches:
            for where, data in zip(batch.column("range").to_pylist(), batch.column("filter")):
                if where != at and parts:
                    yield result()
                    parts, size = [], 0
                at = where
                parts.append(unpacked_filter(data.as_py(), bits, known, at))
                size += len(parts[-1][0])
                if size > 2 * max(RANGE_KEYS, len(parts[0][0])):
                    parts = [summed(*map(np.concatenate, zip(*parts)))]
                    size = len(parts[0][0])
        if parts:
            yield result()

    filtered = texts.mapInArrow(filters, "range long, filter binary")
    return saved(filtered.repartition("range").sortWithinPartitions("range").mapInArrow(merge, schema), "phrases")


def _batch(words: list[np.ndarray], counts: np.ndarray, *more: np.ndarray) -> pa.RecordBatch:
    words = words + [np.zeros(len(counts), np.uint64)] * (LONGEST - len(words))
    columns = [*(pa.array(w.astype(np.int64)) for w in words), pa.array(counts), *map(pa.array, more)]
    return pa.RecordBatch.from_arrays(columns, [*WORDS, "count", *["pair"] * len(more)])


def frequent_phrases(texts: DataFrame, vocabulary: int, occurrences: int, least: int) -> DataFrame:
    """Sequences of 2 to 4 words that occur ``least`` times in texts coded by ids up to ``vocabulary``.

    Pairs of words are counted first. A longer sequence can only be frequent
    if all pairs in it are, which a bitmap of fixed size tells, save for a few
    pairs too many; these are counted and then left out.
    """
    width = np.uint64(max(1, vocabulary.bit_length()))
    bits, low = int(width), (np.uint64(1) << width) - np.uint64(1)
    ranges = max(0, (occurrences // RANGE_KEYS).bit_length())
    columns = ", ".join(f"{c} long" for c in [*WORDS, "count"])

    def place(x, y):
        """The bit of a permuted pair in the bitmap."""
        return ((x << width | y) >> np.uint64(max(0, 2 * bits - PAIR_BITS))).astype(np.int64)

    def pairs(text):
        together = (text[:-1] > 0) & (text[1:] > 0)
        return text[:-1][together], text[1:][together]

    two = _merged(
        texts, pairs, bits, min(ranges, bits), least,
        lambda x, y, counts: _batch([x, y], counts, place(*permuted(x, y, bits)) + 1), f"{columns}, pair long",
    )
    bitmap = np.zeros((1 << max(PAIR_BITS, 15)) // 8, np.uint8)
    number = F.bitmap_bucket_number("pair")
    for row in two.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("pair")).alias("bits")).toLocalIterator():
        bitmap[(row["number"] - 1) * 4096 :][:4096] = np.frombuffer(row["bits"], np.uint8)
    sent = texts.sparkSession.sparkContext.broadcast(bitmap)

    def longer(text):
        first, second = text[:-1], text[1:]
        at = place(*permuted(first, second, bits))
        frequent = (first > 0) & (second > 0) & ((sent.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0)
        three = frequent[:-1] & frequent[1:]
        four = np.flatnonzero(three[:-1] & three[1:])
        three = np.flatnonzero(three)
        start = np.concatenate([three, four])
        last = np.concatenate([np.zeros(len(three), np.uint64), text[four + 3]])
        return text[start] << width | text[start + 1], text[start + 2] << width | last

    more = _merged(
        texts, longer, 2 * bits, min(ranges, 2 * bits), least,
        lambda x, y, counts: _batch([x >> width, x & low, y >> width, y & low], counts), columns,
    )
    return two.drop("pair").unionByName(more)


# Scores -----------------------------------------------------------------------


def _part(start: int, stop: int) -> list[Column]:
    """The words from ``start`` to before ``stop``, moved to the front."""
    return [F.col(WORDS[start + i]) if start + i < stop else F.lit(0).cast("long") for i in range(LONGEST)]


def _struct(start: int, stop: int, *more: Column) -> Column:
    return F.struct(*(c.alias(w) for c, w in zip(_part(start, stop), WORDS)), *more)


def collocations(documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Texts are lower-cased (A-Z) and cut into pieces at signs and line ends.
    Phrases have 2 to 4 words and occur at least ``least`` times (``a``). Cut in
    two, the parts occur ``l`` and ``r`` times, and the score is the integer part
    of 2,000,000 a / (l + r) at the cut that gives the least, the first of
    equals. A phrase inside a longer one with at least four fifths of its count is
    left out. ``n`` counts all words of the language. Null texts are empty, a
    null language is ``und``, and repeated rows count again. Columns of
    ``documents`` other than ``text`` and ``lang`` are ignored.
    """
    blocks = saved(word_blocks(documents), "blocks")
    counted = blocks.select("lang", F.explode(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("count"))).alias("w"))
    words = counted.groupBy("lang", F.col("w.word").alias("word")).agg(F.sum("w.count").alias("count"))
    vocabulary = saved(numbered(words.where(F.col("count") >= least), "id"), "vocabulary")
    size, occurrences = vocabulary.agg(F.max("id"), F.sum("count")).first()
    texts = saved(_coded_by_id(blocks, vocabulary.select("lang", "word", "id")), "texts")
    phrases = frequent_phrases(texts, size or 0, occurrences or 0, least)

    zero = F.lit(0).cast("long")
    counts = phrases.select(*WORDS, F.col("count").alias("of"), F.lit(None).cast("string").alias("lang")).unionByName(
        vocabulary.select(F.col("id").alias("w1"), *(zero.alias(w) for w in WORDS[1:]), F.col("count").alias("of"), "lang")
    )
    length = F.when(F.col("w3") == 0, 2).when(F.col("w4") == 0, 3).otherwise(4)
    own = F.struct(*WORDS).alias("phrase"), F.col("count").alias("a")
    cuts = [
        F.when(length == n, F.array(*(
            _struct(*part, F.lit(cut).alias("cut"), F.lit(side).alias("side"))
            for cut in range(1, n) for side, part in enumerate([(0, cut), (cut, n)])
        )))
        for n in range(2, LONGEST + 1)
    ]
    parts = phrases.select(*own, F.explode(F.coalesce(*cuts)).alias("p")).select("phrase", "a", "p.*").join(counts, WORDS)
    inside = [
        F.when(length == n, F.array(*(_struct(i, i + m) for m in range(2, n) for i in range(n - m + 1))))
        for n in range(3, LONGEST + 1)
    ]
    held = phrases.where("w3 > 0").select(F.explode(F.coalesce(*inside)).alias("phrase"), F.col("count").alias("longer"))
    together = parts.select("phrase", "a", "cut", "side", "of", "lang").unionByName(held, allowMissingColumns=True)

    def of(cut: int, side: int) -> Column:
        return F.max(F.when((F.col("cut") == cut) & (F.col("side") == side), F.col("of")))

    scored = F.expr("transform(filter(cuts, c -> c.l is not null), c -> struct("
                    "cast(2000000 as decimal(38,0)) * a div (cast(c.l as decimal(20,0)) + c.r) as score, c.cut as cut, c.l as l, c.r as r))")
    best = (
        together.groupBy("phrase").agg(
            F.max("a").alias("a"), F.max("lang").alias("lang"), F.max("longer").alias("longer"),
            F.array(*(F.struct(F.lit(c).alias("cut"), of(c, 0).alias("l"), of(c, 1).alias("r")) for c in range(1, LONGEST))).alias("cuts"),
        )
        .where("longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * 80")
        .select("lang", "phrase", "a", F.array_min(scored).alias("best"))
        .select("lang", "phrase", "a", "best.*")
    )
    # Words are looked up only for phrases that may be among the first.
    order = [F.desc("score"), F.desc("a")]
    first = best.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    spelled = first.select("*", F.posexplode(F.array(*(F.col("phrase")[w] for w in WORDS))).alias("at", "id")).join(
        vocabulary.select("id", "word"), "id"
    )
    texts_of = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = spelled.groupBy("lang", F.col("phrase").alias("ids"), "a", "l", "r", "score").agg(texts_of.alias("phrase"))
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", zero, lambda x, y: x + y)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (
        named.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
