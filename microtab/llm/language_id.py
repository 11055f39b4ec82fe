"""Predict the language of texts from word frequencies.

A word that the model knows is scored by its log frequency in each language.
An unseen word falls back to its character n-grams, the longest length first:
the first length of which the model knows an n-gram gives the score. Word
borders are part of the n-grams.

Spark counts words and n-grams over a bounded sample of labelled documents
and predicts every text where it lies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from microtab.llm.corpus import held_out, in_sample
from microtab.sources.tables import read_table

#: Labelled documents that the frequencies are counted in: about so many of all, and as many again dealt evenly to the languages.
EXAMPLES = 10_000
#: Words of each language, and n-grams of each language and length, that the model keeps.
WORDS = 20_000
NGRAMS = 5_000
#: Lengths of the n-grams, in the order they are tried.
LENGTHS = (5, 4, 3, 2, 1)
#: Log odds are divided by this before they become a probability, as neighbouring words aren't independent.
TEMPERATURE = 4.0
#: Distinct words whose score a task remembers.
REMEMBERED = 200_000

#: Letters and the marks written on them, such as the vowel signs of Hindi; fractions and circled digits are no letters.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
UNKNOWN = "und"


def ngrams_of(word: str, length: int) -> list[str]:
    bordered = f"<{word}>"
    return [bordered[i:i + length] for i in range(len(bordered) - length + 1)]


@F.arrow_udf(ArrayType(StringType()))
def words_in(texts: pa.Array) -> pa.Array:
    return pa.array([WORD.findall((t.as_py() or "").lower()) for t in texts], pa.list_(pa.string()))


@F.arrow_udf(ArrayType(StructType().add("length", IntegerType()).add("part", StringType())))
def parts_of(words: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("length", pa.int32()), ("part", pa.string())]))
    return pa.array([[{"length": n, "part": g} for n in LENGTHS for g in ngrams_of(w.as_py(), n)] for w in words], kind)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in sorted order; rows of ``scores`` by word and by n-gram, one column a language."""

    languages: list[str]
    words: dict[str, int]
    ngrams: dict[str, int]
    scores: np.ndarray


def _examples(known: DataFrame) -> DataFrame:
    """A bounded sample of ``known`` in which a rare language keeps its documents."""
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    rows, chosen = sum(sizes.values()), F.lit(False)
    if rows <= EXAMPLES:
        return known
    for lang, size in sizes.items():
        wanted = max(EXAMPLES * size // rows, EXAMPLES // len(sizes))
        chosen = chosen | ((F.col("lang") == lang) & in_sample(wanted, size))
    return known.where(chosen)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Count words and n-grams of the rows of ``docs`` that have text and lang; no other row is learned from."""
    known = _examples(docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang"))
    words = known.select("lang", F.explode(words_in("text")).alias("part")).groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n")).persist()
    grams = words.select("lang", "n", F.inline(parts_of("part"))).groupBy("lang", "length", "part").agg(F.sum("n").alias("n"))
    counts = words.select("lang", F.lit(0).alias("length"), "part", "n").unionByName(grams)
    group = Window.partitionBy("lang", "length")
    top = (
        counts.withColumn("total", F.sum("n").over(group))
        .withColumn("rank", F.row_number().over(group.orderBy(F.desc("n"), "part")))
        .where((F.col("rank") <= F.when(F.col("length") == 0, WORDS).otherwise(NGRAMS)) & ((F.col("length") > 0) | (F.col("n") > 1)))
        .collect()
    )
    words.unpersist()
    languages = sorted({r.lang for r in top})
    column = {lang: i for i, lang in enumerate(languages)}
    totals = {(r.length, r.lang): r.total for r in top}
    rows: dict[tuple[int, str], int] = {}
    for r in top:
        rows.setdefault((r.length, r.part), len(rows))
    scores = np.empty((len(rows) + 1, len(languages)))
    for (length, _), i in rows.items():
        scores[i] = [math.log(0.5 / (totals.get((length, lang), 0) + 1)) for lang in languages]
    for r in top:
        scores[rows[r.length, r.part], column[r.lang]] = math.log((r.n + 0.5) / (r.total + 1))
    scores[-1] = 0
    return LanguageModel(languages, {p: i for (n, p), i in rows.items() if not n}, {p: i for (n, p), i in rows.items() if n}, scores)


def language_predictor(model: LanguageModel):
    """An Arrow UDF from text to the likeliest language and its probability.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model knows no language. Of equally likely languages the
    first in sorted order is returned.
    """
    languages, words, ngrams, scores = model.languages, model.words, model.ngrams, model.scores

    def entries(word: str) -> list[int]:
        if word in words:
            return [words[word]]
        for length in LENGTHS:
            if hits := [ngrams[g] for g in ngrams_of(word, length) if g in ngrams]:
                return hits
        return []

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        seen: dict[str, list[int]] = {}
        out = []
        for text in texts:
            found: list[int] = []
            tokens = WORD.findall((text.as_py() or "").lower())
            for word in tokens:
                hits = seen.get(word)
                if hits is None:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    hits = seen[word] = entries(word)
                found += hits
            if not tokens or not languages:
                out.append({"lang": UNKNOWN, "score": 0.0})
                continue
            total = scores[found].sum(axis=0) / TEMPERATURE if found else np.zeros(len(languages))
            best = int(total.argmax())
            out.append({"lang": languages[best], "score": float(1 / np.exp(np.clip(total - total[best], -700, 0)).sum())})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return predict


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out fifth."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    predict = language_predictor(train_language_model(docs.where(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
