"""Collocations and counting quotient filters against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowlens.llm import phrases
from flowlens.llm.phrases import collocations, packed_filter, permuted, summed, unpacked_filter
from flowlens.llm.queries import word_collocations


def plainly(rows, least: int, top: int) -> list[tuple]:
    """All phrases counted in memory, for ``(lang, text)`` rows."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        rows = []
        for p, a in often.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    names = ["New  York", "été\tfini", "the of", "a b c d", "THE end of it"]
    out = []
    for i in range(400):
        words = [rng.choice(names) if rng.random() < 0.2 else rng.choice("the of a b c d e f rare") + rng.choice(["", "", "", str(i)]) for _ in range(rng.choice([1, 5, 60]))]
        out.append((rng.choice(["en", "fr", None, "und"]), "".join(w + rng.choice([" ", " ", " ", ", ", "\n", "\v", "! "]) for w in words)))
    out += [("en", None), ("en", ""), (None, " . \n"), ("xx", "alone here")] + [out[5]] * 40 + [("fr", "la la " * 5000)]
    return out


def test_collocations_equal_plain_counting(spark, rows, monkeypatch):
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, count int").repartition(6)
    assert sorted(map(tuple, collocations(documents, 20, 60).collect())) == plainly(rows, 20, 60)
    monkeypatch.setattr(phrases, "RANGE_KEYS", 500)  # many ranges, and filters merged in between
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 5000)
    assert sorted(map(tuple, collocations(documents, 20, 60).collect())) == plainly(rows, 20, 60)


def test_no_rows_and_no_frequent_words(spark):
    documents = spark.createDataFrame([("en", "only once")], "lang string, text string")
    assert collocations(documents).collect() == []
    assert collocations(documents.limit(0)).collect() == []


@pytest.mark.parametrize("bits", [1, 5, 17, 32, 40, 64])
def test_filters_hold_keys_and_counts_exactly(bits):
    rng = np.random.default_rng(bits)
    x, y = (rng.integers(0, 1 << bits, 5000, np.uint64, endpoint=False) if bits < 64 else rng.integers(0, 2**64 - 1, 5000, np.uint64) for _ in "xy")
    back = permuted(*permuted(x, y, bits), bits)
    assert (back[0] == x).all() and (back[1] == y).all()
    x, y, counts = summed(x, y, rng.integers(1, 70000, 5000))
    assert Counter(zip(x.tolist(), y.tolist())).most_common(1)[0][1] == 1
    for known in (0, 1):
        for prefix in range(1 << known):
            part = (x >> np.uint64(bits - known) == prefix) if known else np.ones(len(x), bool)
            given = x[part], y[part], counts[part]
            found = unpacked_filter(packed_filter(*given, bits, known), bits, known, prefix)
            assert all((a == b).all() for a, b in zip(given, found))


def test_query_equals_plain_counting(spark, odd_dir):
    given = spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, word_collocations(spark, odd_dir).collect())) == plainly(given, 30, 2000)
