"""Score documents for toxicity from a few confirmed examples.

Only toxic examples are confirmed; everything else is unlabelled text, in
which some toxic documents hide. A linear classifier is trained with the
non-negative risk estimator for positive-unlabelled learning: the risk on
negatives is that on unlabelled text less the share that the class prior
gives to toxic text, and is never let fall below zero, which is what keeps the
classifier from memorising the examples.

Spark counts the features of the training texts and scores the corpus; numpy
fits the weights of a bounded vocabulary on a bounded sample.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from microtab.llm.corpus import bounded_sample, held_out, read_documents
from microtab.sources.tables import read_table

#: Documents that the classifier is fitted on, at most about so many.
TOXIC_EXAMPLES = 2_000
UNLABELLED_EXAMPLES = 8_000
#: Words and word beginnings that have a weight.
VOCABULARY = 4_000
#: Lengths of the word beginnings; they catch inflected and unseen forms.
PREFIXES = (3, 4, 5, 6)
#: Distinct words whose features a task remembers.
REMEMBERED = 200_000

WORD = re.compile(r"\w+")


def features_of(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


@F.arrow_udf(ArrayType(StringType()))
def text_features(texts: pa.Array) -> pa.Array:
    """Distinct words and word beginnings of each text."""
    return pa.array(
        [list({f for word in set(WORD.findall((text.as_py() or "").lower())) for f in features_of(word)}) for text in texts],
        pa.list_(pa.string()),
    )


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def fit_nonnegative_pu(rows: list[list[int]], toxic: np.ndarray, prior: float, size: int,
                       steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    ``rows`` has the features of each text as indices below ``size``; ``toxic``
    marks the confirmed examples, and all other rows are unlabelled. The loss
    is the sigmoid loss, the optimiser Adam over all rows.
    """
    lengths = np.array([len(r) for r in rows])
    of = np.repeat(np.arange(len(rows)), lengths)
    feature = np.fromiter((f for r in rows for f in r), np.int64, int(lengths.sum()))
    n_toxic, n_open = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    theta, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    theta[size] = -1.0
    for step in range(1, steps + 1):
        margin = np.bincount(of, theta[feature], len(rows)) + theta[size]
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))  # loss as a negative: p; as a positive: 1 - p
        slope = p * (1 - p)
        negative_risk = p[~toxic].sum() / n_open - prior * p[toxic].sum() / n_toxic
        as_negative = np.where(toxic, -prior / n_toxic, 1 / n_open) * slope
        as_positive = np.where(toxic, -prior / n_toxic, 0.0) * slope
        by_row = as_positive + as_negative if negative_risk >= 0 else -as_negative
        gradient = np.append(np.bincount(feature, by_row[of], size), by_row.sum()) + decay * np.append(theta[:size], 0)
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:size], float(theta[size])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from toxic examples in ``labels`` and from unlabelled text drawn from all of ``docs``.

    Neither may hold rows that are to be held out. The class prior is the
    share of toxic rows among the labelled ones. Rows without a toxic label
    count as unlabelled. Without toxic examples every text scores near zero.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = bounded_sample(known.where("toxic = 1"), TOXIC_EXAMPLES).select("doc_id")
    examples = docs.select("doc_id", "text").join(toxic, "doc_id", "left_semi").withColumn("toxic", F.lit(True))
    unlabelled = bounded_sample(docs.select("doc_id", "text"), UNLABELLED_EXAMPLES).withColumn("toxic", F.lit(False))
    return _fit(examples.unionAll(unlabelled), prior)


def _fit(sample: DataFrame, prior: float) -> ToxicityModel:
    rows = sample.select("doc_id", "toxic", text_features("text").alias("features")).persist()
    sizes = dict(rows.groupBy("toxic").count().collect())
    n_toxic, n_open = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_open:
        rows.unpersist()
        return ToxicityModel({}, -6.0)
    in_toxic, in_open = F.col("in_toxic") / n_toxic, (F.col("in_open") + 0.5) / n_open
    vocabulary = [
        r.feature for r in rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
        .agg(F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias("in_open"))
        .where(F.col("in_toxic") >= min(3, n_toxic)).where(in_toxic > 2 * in_open)
        .orderBy((in_toxic * F.log(in_toxic / in_open)).desc(), "feature").limit(VOCABULARY).select("feature").collect()
    ]
    known = rows.sparkSession.createDataFrame([(f, i) for i, f in enumerate(vocabulary)] or [("", 0)], "feature string, i int")
    active = (
        rows.withColumn("row", F.monotonically_increasing_id()).select("row", "toxic", F.explode_outer("features").alias("feature"))
        .join(F.broadcast(known), "feature", "left").groupBy("row", "toxic").agg(F.collect_list("i").alias("active")).collect()
    )
    rows.unpersist()
    toxic = np.array([r.toxic for r in active])
    weights, bias = fit_nonnegative_pu([r.active for r in active], toxic, prior, len(vocabulary))
    return ToxicityModel({f: float(w) for f, w in zip(vocabulary, weights) if abs(w) > 1e-6}, bias)


def toxicity_scorer(model: ToxicityModel):
    """An Arrow UDF from text to a score of 0 to 1."""
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        seen: dict[str, tuple[str, ...]] = {}
        out = []
        for text in texts:
            active: set[str] = set()
            for word in set(WORD.findall((text.as_py() or "").lower())):
                hit = seen.get(word)
                if hit is None:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    hit = seen[word] = tuple(f for f in features_of(word) if f in weights)
                if hit:
                    active.update(hit)
            margin = bias + math.fsum(weights[f] for f in active)
            out.append(1 / (1 + math.exp(-max(-500.0, min(500.0, margin)))))
        return pa.array(out, pa.float64())

    return score


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned without the held-out fifth."""
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    model = train_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
