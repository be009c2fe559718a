"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the products of these vectors
score pairs of terms, so an insult can count more beside a group's name than
either does alone. Terms are the words of a text and their beginnings, which
also catch inflected and compound insults.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.tables import cut, saved, text_slices

#: Hashed terms, terms that the model uses, and length of their vectors.
HASHED, USED, FACTORS = 1 << 20, 2048, 4
#: Beginnings of a word that are terms of their own, in characters.
BEGINNINGS = range(3, 9)
#: Labelled documents that the model learns from at most.
SAMPLE = 20_000


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the word of every word's place in ``texts``, and the terms of each word.

    Terms are hashes below ``HASHED``, in a row of fixed length for each word,
    with ``HASHED`` for what a short word lacks.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+", " ")
    split = pc.split_pattern(plain, " ")
    coded = split.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    word, length = coded.dictionary, pc.utf8_length(coded.dictionary).to_numpy()
    whole = pc.binary_join_element_wise(word, "$", "")
    parts = pa.concat_arrays([whole, *(pc.utf8_slice_codeunits(word, 0, n) for n in BEGINNINGS)]).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts.dictionary.to_pylist()), np.uint64)
    terms = (hashes % np.uint64(HASHED)).astype(np.int64)[parts.indices.to_numpy()].reshape(-1, len(word)).T
    lacking = length[:, None] < np.array([1, *BEGINNINGS])
    return text, coded.indices.to_numpy(), np.where(lacking, HASHED, terms)


class FactorizationMachine:
    """Bias, and weight and vector of each used term.

    ``slots`` gives the row of every hashed term; row 0 stands for unused ones.
    """

    def __init__(self, slots: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.slots, self.bias, self.weights, self.vectors = slots, bias, weights, vectors

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, word, terms = _terms(texts)
        slots = self.slots[terms]
        useful = slots.any(axis=1)[word]
        pair = np.unique(text[useful, None] * len(self.weights) + slots[word[useful]])
        text, slot = np.divmod(pair[pair % len(self.weights) > 0], len(self.weights))
        total = lambda values: np.bincount(text, values, minlength=len(texts))
        raw = self.bias + total(self.weights[slot])
        for factor in self.vectors.T:
            raw += (total(factor[slot]) ** 2 - total(factor[slot] ** 2)) / 2
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _choose_terms(with_term: np.ndarray, found: np.ndarray, share: float) -> np.ndarray:
    """The terms whose documents differ most from the others in their labels.

    ``with_term`` counts the documents with each term, ``found`` sums up their
    labels, and ``share`` is the mean of all labels.
    """
    expected = with_term * share
    spread = np.sqrt(np.maximum(expected * (1 - share), 1e-9))
    strength = np.where(with_term >= 3, np.abs(found - expected) / np.maximum(spread, 0.5), 0)
    chosen = np.argsort(-strength, kind="stable")[:USED]
    return chosen[strength[chosen] > 3]


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", seed: int = 0) -> FactorizationMachine:
    """Learn from at most ``SAMPLE`` labelled documents, drawn by a hash of their id.

    Labels that are null and documents without a label are left out. Without
    any label the model gives every text the same score.
    """

    def terms(batches):
        for batch in text_slices(batches):
            text, word, of_word = _terms(batch.column("text"))
            pair = np.unique(text[:, None] * (HASHED + 1) + of_word[word])
            text, term = np.divmod(pair[pair % (HASHED + 1) < HASHED], HASHED + 1)
            found = cut(term.astype("<u4"), np.bincount(text, minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "terms"])

    drawn = (
        labels.where(F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "label").limit(SAMPLE)
    )
    sample = documents.select("doc_id", "text").join(drawn, "doc_id").select("label", "text")
    rows = saved(sample.mapInArrow(terms, "label double, terms binary"), "terms")
    y = rows.select("label").toArrow().column("label").to_numpy()
    slots = np.zeros(HASHED + 1, np.int32)
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return FactorizationMachine(slots, float(np.log(share / (1 - share))), np.zeros(1), np.zeros((1, FACTORS)))

    def counts(batches):
        sums = np.zeros((2, HASHED))
        for batch in batches:
            term, label = _pairs(batch, batch.column("label").to_numpy())
            sums += np.bincount(term, minlength=HASHED), np.bincount(term, label, minlength=HASHED)
        term = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (term, *sums[:, term]))), ["term", "n", "found"])

    # At most HASHED rows, so the counts always fit the driver.
    counted = rows.mapInArrow(counts, "term long, n double, found double").groupBy("term").agg(F.sum("n"), F.sum("found")).toArrow()
    sums = np.zeros((2, HASHED))
    sums[:, counted.column(0).to_numpy()] = counted.column(1).to_numpy(), counted.column(2).to_numpy()
    chosen = _choose_terms(*sums, y.mean())
    slots[chosen] = np.arange(1, len(chosen) + 1)

    def used(batches):
        for batch in batches:
            term, row = _pairs(batch, np.arange(batch.num_rows))
            slot = slots[term]
            found = cut(slot[slot > 0].astype("<u4"), np.bincount(row[slot > 0], minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "terms"])

    learned = rows.mapInArrow(used, "label double, terms binary").toArrow().combine_chunks()
    y = learned.column("label").to_numpy()
    slot, row = _pairs(learned, np.arange(len(y)))
    x = np.zeros((len(y), len(chosen) + 1), np.float32)
    x[row, slot] = 1
    return FactorizationMachine(slots, *_descend(x, y.astype(np.float32), seed))


def _pairs(rows: pa.RecordBatch | pa.Table, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All terms of all rows, each with the value of its row."""
    found = [np.frombuffer(t, "<u4") for t in rows.column("terms").to_pylist()]
    return np.concatenate(found).astype(np.int64), np.repeat(values, list(map(len, found)))


def _descend(x: np.ndarray, y: np.ndarray, seed: int, epochs: int = 40, batch: int = 512, rate: float = 0.02):
    """Bias, weights and vectors by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    bias = np.array([np.log(y.mean() / (1 - y.mean()))], np.float32)
    weights = np.zeros(x.shape[1], np.float32)
    vectors = rng.normal(0, 0.01, (x.shape[1], FACTORS)).astype(np.float32)
    values = [bias, weights, vectors]
    means, squares, step = [v * 0 for v in values], [v * 0 for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(y), batch):
            rows = order[start : start + batch]
            a, step = x[rows], step + 1
            summed = a @ vectors
            raw = bias + a @ weights + ((summed**2).sum(1) - a @ (vectors**2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[rows]) / len(rows)
            slopes = [
                error.sum(keepdims=True),
                a.T @ error + 1e-4 * weights,
                a.T @ (error[:, None] * summed) - vectors * (a.T @ error)[:, None] + 1e-3 * vectors,
            ]
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(bias[0]), weights.astype(np.float64), vectors.astype(np.float64)


def toxicity(documents: DataFrame, model: FactorizationMachine) -> Column:
    """Score of the whole ``text``, from 0 to 1; a null text scores as an empty one."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([sent.value.scores(b.column(0)) for b in text_slices([batch])] or [[]]), pa.float64())

    return score(documents["text"])
