"""Group the spelling variants of words: forms that differ in one letter.

Comparing all words with each other is out of the question, and so is writing
out everything one edit away from a word over a whole alphabet. So letters are
first reduced to a few symbols by a hash. The neighbourhood of a reduced word,
all that one deleted or replaced symbol makes of it, is small. Words one edit
apart have reduced forms at most one edit apart, so joining the neighbourhoods
with the reduced vocabulary finds every pair; an inserted letter is a deleted
one seen from the other word. The join then compares the words themselves.

Reduced words are handled as 64-bit hashes that an edit changes by arithmetic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtab.llm.corpus import save_table
from microtab.llm.text_arrays import LOWER, mix, slices

#: Letters of a word, A to Z being in lower case already.
LETTERS = "a-zÀ-ÿ"
#: Words shorter or rarer than this have no group.
MIN_LETTERS, MIN_COUNT = 6, 5
#: A word is a variant of a near word that occurs this many times as often.
RATIO = 5
#: Longer words take part in the join without their text and are compared afterwards.
INLINE_LETTERS = 100
#: Distinct words that a task counts before it passes them on, and letters whose neighbourhoods it makes at once.
COUNTED_WORDS, LETTERS_AT_ONCE = 500_000, 1 << 18

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Words of at least ``min_letters`` letters and how often they occur in ``text``; counted in the tasks first."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch.column(0)):
                data = LOWER[part.data].tobytes()
                for i in range(len(part)):
                    counts.update(runs.findall(data[part.offsets[i]:part.offsets[i + 1]].decode()))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(letters: np.ndarray, symbols: int) -> np.ndarray:
    return mix(letters.astype(np.uint64)) % np.uint64(symbols) + np.uint64(1)


def reduced_keys(words: pa.Array, symbols: int, neighbours: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the reduced ``words``, with ``neighbours`` also of all that one edit makes of them.

    Returns the word, the hash and whether it is the word's own. Of two words
    that differ in a replaced symbol only the one with the smaller symbol makes
    the other, so each pair meets once.
    """
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    symbol = _symbols(np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32), symbols)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    powers = np.full(int(lengths.max(initial=1)), _STEP, np.uint64)
    powers[0] = 1
    power = np.multiply.accumulate(powers)[np.arange(len(symbol)) - starts[word]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbol * power, dtype=np.uint64)])
    own = sums[ends] - sums[starts]
    if not neighbours:
        return np.arange(len(words)), own, np.ones(len(words), bool)
    before = sums[:-1] - sums[starts[word]]
    shorter = before + (sums[ends[word]] - sums[1:]) * _BACK
    last_of_run = np.ones(len(symbol), bool)  # deleting any of several equal neighbours gives the same
    last_of_run[:-1] = (symbol[1:] != symbol[:-1]) | (word[1:] != word[:-1])
    ways = (np.uint64(symbols) - symbol).astype(np.int64)
    at = np.repeat(np.arange(len(symbol)), ways)
    more = (np.arange(len(at)) - np.repeat(np.cumsum(ways) - ways, ways) + 1).astype(np.uint64)
    replaced = own[word[at]] + more * power[at]
    return (np.concatenate([np.arange(len(words)), word[last_of_run], word[at]]),
            np.concatenate([own, shorter[last_of_run], replaced]),
            np.arange(len(words) + last_of_run.sum() + len(at)) < len(words))


def with_keys(words: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    """``words`` once for each key at which it looks for partners (or waits for them), long words by their hash alone."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.utf8_length(batch.column("word")).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < batch.num_rows:
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + LETTERS_AT_ONCE, "right")))
                part = batch.slice(first, last - first)
                word, key, same = reduced_keys(part.column("word"), symbols, neighbours)
                columns = [part.column(c).take(pa.array(word)) for c in ("short", "id", "n")]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *columns, pa.array(same)], ["key", "short", "id", "n", "same"])
                first = last

    rows = words.select("word", F.when(F.length("word") <= INLINE_LETTERS, F.col("word")).alias("short"), F.xxhash64("word").alias("id"), "n")
    return rows.mapInArrow(keyed, "key long, short string, id long, n long, same boolean")


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """All pairs of ``words`` that are one inserted, deleted or replaced letter apart, each seen from both sides.

    Returns word, other and other_n. ``words`` has distinct words and their n.
    """
    a, b = with_keys(words, symbols, True).alias("a"), with_keys(words, symbols, False).alias("b")
    once = ~F.col("a.same") | (F.col("a.id") < F.col("b.id"))
    near = F.levenshtein(F.col("a.short"), F.col("b.short"), 1) == 1
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.id") != F.col("b.id")) & once & F.coalesce(near, F.lit(True))
    pairs = save_table(a.join(b, met).select(
        F.col("a.short").alias("word"), F.col("a.id").alias("id"), F.col("a.n").alias("n"),
        F.col("b.short").alias("other"), F.col("b.id").alias("other_id"), F.col("b.n").alias("other_n")), "near-words")
    short = pairs.where("word IS NOT NULL AND other IS NOT NULL")
    texts = words.where(F.length("word") >= INLINE_LETTERS).select("word", F.xxhash64("word").alias("id"))
    long = (pairs.where("word IS NULL OR other IS NULL").drop("word", "other")
            .join(texts, "id").join(texts.select(F.col("word").alias("other"), F.col("id").alias("other_id")), "other_id")
            .where(F.levenshtein("word", "other", 1) == 1))
    both = short.unionByName(long).select(F.inline(F.array(
        F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))))
    return both


def roots(forms: DataFrame, longest: int) -> DataFrame:
    """Follow ``form`` from word to word to the end, at most ``longest`` steps; each round doubles the steps taken."""
    root = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        onward = root.select(F.col("word").alias("root"), F.col("root").alias("next"))
        root = save_table(root.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return root


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each frequent word of ``docs``, the more frequent word that it is a variant of, and the root of its group.

    Returns word, form, root, n, n_near and form_n. ``n`` counts the word in
    all texts and ``n_near`` the words one letter away. ``form`` is the most
    frequent of these (of equals the first in code-point order), if it occurs
    ``ratio`` times as often, else null; ``root`` follows the forms to the last.
    Only ``text`` is read; a null or empty text has no words, and repeated
    documents count each time. There are as many symbols as it takes to tell
    all words of the smallest length apart, so neighbourhoods grow slowly and
    the words that share a reduced form stay few.
    """
    words = save_table(word_counts(docs, min_letters).where(F.col("n") >= min_count), "words")
    size = words.agg(F.count("*").alias("words"), F.max("n").alias("n")).first()
    symbols = max(4, math.ceil(size.words ** (1 / min_letters)))
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = save_table(
        words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
        .withColumn("form_n", F.when(F.col("form_n") >= ratio * F.col("n"), F.col("form_n")))
        .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.other")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"), "word-forms")
    steps = math.ceil(math.log(max(size.n or 1, 1), max(ratio, 2)))
    root = roots(found.where("form IS NOT NULL"), steps)
    return found.join(root, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
