"""Quality of documents from their own text and from the sites they come from.

A classifier on the form of a text gives each document's own evidence. Sites,
and sections of sites, then get a posterior share of good documents: their own
mean evidence, drawn towards that of the level above the more the fewer
documents they have (empirical Bayes). A document's probability combines both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.tables import saved, text_slices, utf8

#: Labelled documents that the classifier learns from at most.
SAMPLE = 20_000

_CAPITALS, _SIGNS = bytes(range(65, 91)), b"#$%&*+/<=>@[\\]^_`{|}~!"
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])


def text_form(text: bytes) -> list[float]:
    """Shares of capitals, signs, digits and repeated words, word length and size of a text."""
    words = text.split()
    size, n = max(1, len(text)), max(1, len(words))
    letters = max(1, len(text) - len(text.translate(None, _LETTERS)))
    return [
        (len(text) - len(text.translate(None, _CAPITALS))) / letters,
        np.log1p(100 * (len(text) - len(text.translate(None, _SIGNS))) / size),
        (len(text) - len(text.translate(None, b"0123456789"))) / size,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(words)) / n,
        min(30.0, letters / n),
        np.log1p(len(words)),
        float(not words),
    ]


#: Numbers that describe a text's form.
FORMS = len(text_form(b""))


def _standing(rows: DataFrame, labels: DataFrame, label: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Form and label of at most ``SAMPLE`` labelled documents, drawn by a hash of their id."""
    labelled = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("_label"))
    drawn = rows.select("doc_id", "_form").join(labelled, "doc_id").orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id", "_label", "_form"
    ).limit(SAMPLE).toArrow()
    return np.array(drawn.column("_form").to_pylist(), float).reshape(-1, FORMS), drawn.column("_label").to_numpy()


def _expanded(x: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(x), 1)), x, x**2])


class FormClassifier:
    """Logistic regression on :func:`text_form` and its squares."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30):
        self.mean, self.spread = (x.mean(0), x.std(0) + 1e-6) if len(y) else (0.0, 1.0)
        self.weights = np.zeros(2 * FORMS + 1)
        if not len(y):
            return
        z = self._scaled(x)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            slope = z.T @ (p - y) + ridge * self.weights
            curve = (z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(self.weights))
            self.weights -= np.linalg.solve(curve, slope)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return _expanded(np.clip((x - self.mean) / self.spread, -5, 5))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._scaled(x) @ self.weights, -12, 12)))


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def site_posteriors(evidence: DataFrame, levels: list[str]) -> tuple[list[DataFrame], float]:
    """For each depth of ``levels``, a table of its groups with their ``posterior``, and the global share.

    The weight of the level above, in documents, is what the spread between
    groups leaves unexplained by chance (method of moments).
    """
    overall = evidence.agg(F.avg("evidence")).first()[0]
    overall = min(max(0.5 if overall is None else overall, 0.001), 0.999)
    tables: list[DataFrame] = []
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        groups = evidence.groupBy(*keys).agg(F.count("*").alias("docs"), F.sum("evidence").alias("good"))
        if tables:
            above = tables[-1].select(*[F.col(k).alias(f"_{k}") for k in keys[:-1]], F.col("posterior").alias("prior"))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]]
            groups = groups.join(above, same).drop(*[f"_{k}" for k in keys[:-1]])
        else:
            groups = groups.withColumn("prior", F.lit(overall))
        off = F.pow(F.col("good") / F.col("docs") - F.col("prior"), 2)
        by_chance = F.col("prior") * (1 - F.col("prior"))
        sums = groups.agg(F.sum(off * F.col("docs")), F.sum(by_chance), F.sum(by_chance * F.col("docs")), F.sum("docs")).first()
        spread = max(1e-6, (sums[0] - sums[1]) / sums[3]) if sums[3] else 1.0
        weight = float(min(1e4, max(1.0, (sums[2] or 0.0) / (sums[3] or 1) / spread)))
        posterior = (F.col("good") + weight * F.col("prior")) / (F.col("docs") + weight)
        tables.append(saved(groups.select(*keys, posterior.alias("posterior")), "sites"))
    return tables, overall


def document_quality(
    documents: DataFrame, labels: DataFrame, levels: list[str] = ("source", "lang"),
    label: str = "quality", seed: int = 0,
) -> DataFrame:
    """``documents`` with ``quality``, a struct of ``evidence``, ``site`` and ``probability``.

    ``evidence`` is the probability of a good document by its text alone,
    ``site`` the posterior share of good documents in its group of ``levels``
    (a site, then a section of it, ...), ``probability`` combines them. Null
    levels are groups of their own and a null text is an empty one. A column of
    that name is replaced. Groups are joined by a broadcast only where Spark
    finds their table small.
    """
    levels = list(levels)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def form(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([text_form(t) for part in text_slices([batch]) for t in utf8(part)], pa.list_(pa.float64()))

    forms = saved(documents.select("doc_id", *levels, form("text").alias("_form")), "forms")
    sent = documents.sparkSession.sparkContext.broadcast(FormClassifier(*_standing(forms, labels, label, seed)))

    @F.arrow_udf(T.DoubleType())
    def judged(forms: pa.Array) -> pa.Array:
        return pa.array(sent.value(np.array(forms.to_pylist(), float).reshape(-1, FORMS)), pa.float64())

    tables, overall = site_posteriors(forms.select(*levels, judged("_form").alias("evidence")), levels)
    sites = tables[-1].select(*[F.col(k).alias(f"_{k}") for k in levels], F.col("posterior").alias("_site"))
    # Spark moves a filter on the result ahead of the join and would judge each text a second time
    # for it, by a second worker in each task. It never does so with what may differ from call to call.
    once = judged.asNondeterministic()
    rows = documents.drop("quality").withColumn("_evidence", once(form("text")))
    joined = rows.join(sites, [rows[k].eqNullSafe(F.col(f"_{k}")) for k in levels], "left")
    raised = _odds(F.col("_evidence")) + _odds(F.col("_site")) - float(np.log(overall / (1 - overall)))
    quality = F.struct(
        F.col("_evidence").alias("evidence"), F.col("_site").alias("site"), (1 / (1 + F.exp(-raised))).alias("probability")
    )
    return joined.select(*[rows[c] for c in documents.columns if c != "quality"], quality.alias("quality"))
