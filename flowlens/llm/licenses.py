"""Licence notices in documents, found by comparison with licence templates.

Texts are compared by the Dice coefficient over their pairs of neighbouring
words: twice the pairs in common over the pairs of both, a repeated pair
counted as often as it occurs. A notice may stand anywhere in a document, also
within a line, so runs of words are compared that start and end with pairs of
the template. A template needs a minimum of its pairs in a document, and a run
must be near its size; both bounds follow from the threshold and rule out most
templates unread.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.decontamination import words
from flowlens.llm.license_templates import TEMPLATES
from flowlens.llm.tables import text_slices, utf8

#: Runs of words compared at once.
RUNS = 1 << 18


def word_pairs(found: list[bytes]) -> list[tuple[bytes, bytes]]:
    return list(zip(found, found[1:]))


def _share(least: float) -> float:
    """The part of either side that is in common at least, a little lower against rounding."""
    return least / (2 - least) - 1e-9


class _Hits:
    """Where a document holds pairs of one template, and its best runs from there."""

    def __init__(self, places: np.ndarray, pairs: np.ndarray, counts: np.ndarray, size: int, least: float):
        self.places, self.size, self.least = places, size, least
        share = _share(least)
        self.reach = int(size / share)
        # A pair counts if, in the run, fewer came before it than the template holds.
        order = np.argsort(pairs, kind="stable")
        earlier = np.arange(len(order)) - counts[order]
        same = (earlier >= 0) & (pairs[order[np.maximum(earlier, 0)]] == pairs[order])
        self.before = np.full(len(order), -1)
        self.before[order[same]] = places[order[earlier[same]]]
        # A run is better with the pair in front of it, unless a later one then no longer counts.
        after = np.full(len(order), np.iinfo(np.int64).max)
        after[order[earlier[same]]] = places[order[same]]
        led = (np.diff(places) == 1) & (after[:-1] - places[:-1] >= self.reach)
        stops = np.searchsorted(places, places + self.reach)
        enough = stops - np.arange(len(places)) >= share * size
        self.starts = np.flatnonzero(enough & ~np.concatenate([[False], led]))

    def best(self, starts: np.ndarray, limit: int):
        """``(-gain, start, stop, dice)`` of the best run from each start that ends before ``limit``, if any is similar."""
        stops = np.searchsorted(self.places, np.minimum(self.places[starts] + self.reach, limit))
        width = int((stops - starts).max(initial=0))
        for part in range(0, len(starts) if width > 0 else 0, rows := max(1, RUNS // max(1, width))):
            first, stop = starts[part : part + rows, None], stops[part : part + rows, None]
            ends = first + np.arange(width)
            inside = ends < stop
            ends = np.minimum(ends, len(self.places) - 1)
            common = np.cumsum(inside & (self.before[ends] < self.places[first]), axis=1)
            both = self.places[ends] - self.places[first] + 1 + self.size
            dice = 2 * common / both
            # Pairs in common less those of one side only: a whole licence outweighs a notice quoted in it.
            gain = np.where(inside & (dice >= self.least), 3 * common - both, -self.size - 1)
            top = np.argmax(gain, axis=1)
            for row, end in enumerate(top.tolist()):
                if gain[row, end] > -self.size - 1:
                    yield -int(gain[row, end]), int(self.places[first[row, 0]]), int(self.places[ends[row, end]]) + 2, float(dice[row, end])


class TemplateIndex:
    """Templates by the word pairs they hold."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.names = [name for name, _ in templates]
        self.least = least
        counts = [Counter(word_pairs(words(text.encode()))) for _, text in templates]
        self.sizes = np.array([c.total() for c in counts], np.int64)
        self.rows = {pair: row for row, pair in enumerate(dict.fromkeys(p for c in counts for p in c))}
        held = sorted((self.rows[pair], t, n) for t, c in enumerate(counts) for pair, n in c.items())
        rows, self.holders, self.counts = np.array(held, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(rows, np.arange(len(self.rows) + 1))

    def notices(self, text: bytes) -> list[dict]:
        """The most similar runs of words, none overlapping another, in their order."""
        pairs = word_pairs(words(text))
        known = np.array([self.rows[pair] for pair in set(pairs) if pair in self.rows], np.int64)
        if not len(known):
            return []
        n = self.first[known + 1] - self.first[known]
        entries = np.repeat(self.first[known] - np.cumsum(n) + n, n) + np.arange(n.sum())
        held = np.bincount(self.holders[entries], self.counts[entries], len(self.names))
        near = np.flatnonzero((self.sizes > 0) & (held >= _share(self.least) * self.sizes))
        if not len(near):
            return []
        rows = np.fromiter((self.rows.get(pair, -1) for pair in pairs), np.int64, len(pairs))
        places = np.flatnonzero(rows >= 0)
        rows = rows[places]
        hits = {}
        for template in near.tolist():
            counts = np.zeros(len(self.rows), np.int64)
            mine = entries[self.holders[entries] == template]
            counts[np.searchsorted(self.first, mine, "right") - 1] = self.counts[mine]
            at = np.flatnonzero(counts[rows])
            hits[template] = _Hits(places[at], rows[at], counts[rows[at]], int(self.sizes[template]), self.least)
        return self._chosen(text, hits, len(pairs))

    def _chosen(self, text: bytes, hits: dict[int, _Hits], end: int) -> list[dict]:
        runs = [(*run[:2], t, *run[2:]) for t, h in hits.items() for run in h.best(h.starts, end)]
        heapq.heapify(runs)
        taken: list[tuple[int, int, int, float]] = []
        while runs:
            _, start, template, stop, dice = heapq.heappop(runs)
            at = bisect_right(taken, (start, end + 2))
            if at and taken[at - 1][1] > start:
                continue
            limit = taken[at][0] - 1 if at < len(taken) else end
            if stop <= limit + 1:
                insort(taken, (start, stop, template, dice))
                again = [(t, stop) for t in hits]  # runs that this one led start after it now
            else:
                again = [(template, start)]
            for t, place in again:
                first = np.searchsorted(hits[t].places, [place])
                if first[0] < len(hits[t].places):
                    for run in hits[t].best(first, limit):
                        heapq.heappush(runs, (*run[:2], t, *run[2:]))
        if not taken:
            return []
        lines = np.cumsum([len(words(line)) for line in text.split(b"\n")])
        return [
            {"license": self.names[t], "dice": dice, "first_line": int(a), "last_line": int(b)}
            for start, stop, t, dice in taken
            for a, b in [np.searchsorted(lines, [start, stop - 1], "right")]
        ]


def license_notices(
    documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8
) -> Column:
    """The notices in each ``text`` that are at least ``least`` similar to a template.

    A list of ``license``, ``dice``, ``first_line`` and ``last_line`` (from 0).
    A null or empty text has none. Templates are pairs of a name and a text; one
    of fewer than two words matches nothing.
    """
    index = documents.sparkSession.sparkContext.broadcast(TemplateIndex(list(templates), least))
    notice = "license string, dice double, first_line int, last_line int"

    @F.arrow_udf(T.ArrayType(T.StructType.fromDDL(notice)))
    def found(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        kind = pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())])
        return pa.array([index.value.notices(t) for part in text_slices([batch]) for t in utf8(part)], pa.list_(kind))

    return found(documents["text"])
