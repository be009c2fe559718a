"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases at places that only its nearby characters decide,
each phrase gets a name, and the row of names is cut in the same way again.
Equal passages therefore get the same names inside, wherever they stand. The
smallest hashes of a text's phrase names are its fingerprint.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.tables import text_slices

#: Levels of phrases (one of level 3 has some 25 characters), and hashes in a fingerprint.
LEVELS, KEPT = 3, 64

#: Characters of texts and next texts that are parsed at once; parsing takes some 200 bytes for each.
PAIR_CHARS = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def _tossed(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Deterministic coin tossing: where and how each symbol first differs from the one before.

    Neighbours that differ keep different labels, and there are only about
    twice as many labels as a symbol has bits.
    """
    before = np.roll(x, 1)
    before[first] = ~x[first]
    differs = x ^ before
    place = np.bitwise_count((differs & (~differs + x.dtype.type(1))) - x.dtype.type(1))
    return 2 * place + ((x >> place.astype(x.dtype)) & x.dtype.type(1)).astype(np.uint8)


def _named(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each run of ``x``, from its symbols and their order."""
    at = np.arange(len(x)) - np.repeat(starts, np.diff(starts, append=len(x)))
    return _mixed(np.add.reduceat(_mixed(x + at.astype(np.uint64) * _ODD), starts))


def phrase_names(symbols: np.ndarray, lengths: np.ndarray, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names of texts that follow each other in ``symbols``, and their number per text."""
    x, text = symbols.astype(np.uint64), np.repeat(np.arange(len(lengths)), lengths)
    for _ in range(levels):
        if not len(x):
            break
        new_text = np.diff(text, prepend=-1) != 0
        # Repeated symbols become one, so that neighbours differ.
        starts = np.flatnonzero(new_text | (np.diff(x, prepend=x[:1]) != 0))
        x, text, first = _named(x, starts), text[starts], np.flatnonzero(new_text[starts])
        label = _tossed(x, first)
        for _ in range(3):
            label = _tossed(label, first)
        # A phrase starts at every label above both its neighbours.
        peak = (label > np.roll(label, 1)) & (label > np.roll(label, -1))
        peak[first[first + 1 < len(x)] + 1] = False
        peak[np.append(first[1:], len(x)) - 1] = False  # what follows belongs to another text
        peak[first] = True
        starts = np.flatnonzero(peak)
        x, text = _named(x, starts), text[starts]
    return x, np.bincount(text, minlength=len(lengths))


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The smallest ``KEPT`` distinct hashes of each text's phrase names, sorted; none for an empty text."""
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    names, counts = phrase_names(symbols, np.fromiter(map(len, texts), np.int64, len(texts)))
    hashes = (_mixed(names) >> np.uint64(32)).astype("<u4")
    return [np.unique(part)[:KEPT] for part in np.split(hashes, np.cumsum(counts)[:-1])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common, from 0 to 1; two empty texts are alike."""
    union = np.union1d(a, b)[:KEPT]
    return float(np.isin(union, np.intersect1d(a, b)).mean()) if len(union) else 1.0


def as_string(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.tobytes()).decode()


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the text of the next ``doc_id``; after the last comes the first.

    Documents are dealt to ranges of ids, and the first of each range also goes
    to the range before. Null ids come first, null texts are empty, and rows
    with the same id follow each other by text.
    """
    spark = documents.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts, least, nulls = documents.agg(
        F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n), F.min("doc_id"),
        F.max(F.col("doc_id").isNull()),
    ).first()
    cuts = np.array(sorted(set(cuts or []) - (set() if nulls else {least})))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ranges(ids: pa.Array) -> pa.Array:
        """The document's own range, and the one that it closes, if any, as -1 - range."""
        def of(doc_id) -> list[int]:
            own = int(np.searchsorted(cuts, doc_id, "right")) if doc_id is not None else 0
            closed = [-own] if own and cuts[own - 1] == doc_id else []
            return [own, *closed] if doc_id != first else [own, *closed, -1 - len(cuts)]

        return pa.array(map(of, ids.to_pylist()), pa.list_(pa.int32()))

    first = None if nulls else least
    kind = documents.schema["doc_id"].dataType

    def paired(batches):
        held = None  # (range, id, text) that waits for its next text
        for batch in text_slices(batches):
            out, size = [], 0
            for at, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("_at", "doc_id", "text"))):
                if held and held[0] == (at if at >= 0 else -1 - at):
                    out.append((held[1], held[2], text))
                    size += len(held[2]) + len(text)
                held = (at, doc_id, text) if at >= 0 else None
                if size > PAIR_CHARS:
                    yield _rows(out, batch.schema.field("doc_id").type)
                    out, size = [], 0
            yield _rows(out, batch.schema.field("doc_id").type)

    dealt = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(ranges("doc_id")).alias("_at")
    )
    own = F.when(F.col("_at") < 0, -1 - F.col("_at")).otherwise(F.col("_at"))
    return (
        dealt.withColumn("_range", own).repartition("_range")
        .sortWithinPartitions("_range", F.col("_at") < 0, "doc_id", "text")
        .mapInArrow(paired, T.StructType([
            T.StructField("doc_id", kind), T.StructField("text", T.StringType()), T.StructField("next_text", T.StringType()),
        ]))
    )


def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], kind), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
        ["doc_id", "text", "next_text"],
    )


def half_edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of another text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def edit_robustness(documents: DataFrame) -> DataFrame:
    """How fingerprints stand an edit of half a text, for every document.

    ``fingerprint`` and ``edited_fingerprint`` are those of the text and of
    :func:`half_edited` with the next document; ``near_edited`` and
    ``near_next`` are the likeness of the first to the edited and to the next text.
    """
    kind = documents.schema["doc_id"].dataType

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=PAIR_CHARS):  # Spark joins small batches to large ones
            texts, following = batch.column("text").to_pylist(), batch.column("next_text").to_pylist()
            edited = list(map(half_edited, texts, following))
            own, changed, after = fingerprints(texts), fingerprints(edited), fingerprints(following)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(edited, pa.string()),
                pa.array(map(as_string, own), pa.string()), pa.array(map(as_string, changed), pa.string()),
                pa.array(map(likeness, own, changed), pa.float64()), pa.array(map(likeness, own, after), pa.float64()),
            ], names)

    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [kind, T.LongType(), *[T.StringType()] * 3, *[T.DoubleType()] * 2]
    return with_next_text(documents).mapInArrow(compare, T.StructType(list(map(T.StructField, names, kinds))))
