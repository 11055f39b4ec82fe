"""Rank all documents for each of a set of search items, without an index of the documents.

The distinct terms of the items form one Aho-Corasick automaton. Each term
stands in it between two spaces, and so do the words of a document, so that the
automaton finds whole words only. One walk over a text yields how often every
term occurs there, and each term knows the items that hold it.

The first scan counts in how many documents each term occurs, which gives the
terms their weights. The second scan scores the documents, and each task keeps
the best of each item alone. Documents never move: what is shuffled is a few
rows of each task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microtab.llm.benchmark_overlap import WORD_BYTES
from microtab.llm.corpus import read_documents, save_table
from microtab.llm.text_arrays import slices
from microtab.sources.tables import read_table

#: Documents returned for each item.
BEST = 50
#: Characters of item text, on average, whose terms travel to the tasks at a time.
SHARE_CHARS = 500_000
#: Scores held at once: documents by items.
BLOCK_SCORES = 1 << 21
#: Groups in which an item's best rows of all tasks meet before the last ranking.
MERGE_GROUPS = 256
#: Stands for a null doc_id, which thus ranks before all others, as in an ascending sort.
NO_ID = -1 << 63


def terms_of(text: str | None) -> set[str]:
    """Distinct terms: runs of letters, digits and non-ASCII characters, A to Z in lower case."""
    return set((text or "").encode("utf-8", "replace").translate(WORD_BYTES).decode().split(" ")) - {""}


class ItemTerms:
    """The terms of some items, numbered, and for each term the items that hold it."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]]):
        by_item: dict[str | None, set[str]] = {}
        for item_id, text in items:
            by_item.setdefault(item_id, set()).update(terms_of(text))
        self.items = list(by_item)
        self.terms = sorted(set().union(*by_item.values()))
        number = {term: i for i, term in enumerate(self.terms)}
        pairs = sorted((number[term], i) for i, terms in enumerate(by_item.values()) for term in terms)
        self.holders = np.array([item for _, item in pairs], np.int64)
        self.bounds = np.searchsorted([term for term, _ in pairs], np.arange(len(self.terms) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term} ", i)
        found.make_automaton()
        return found


def term_counts(automaton: ahocorasick.Automaton, batch: pa.RecordBatch) -> Iterator[tuple[int, int, Counter]]:
    """Row, number of terms and occurrences of the automaton's terms for each text that has terms."""
    for part in slices(batch.column("text")):
        data = part.data.tobytes().translate(WORD_BYTES)
        for i in range(len(part)):
            text = data[part.offsets[i]:part.offsets[i + 1]]
            if length := len(text.split()):
                yield part.first + i, length, Counter(map(itemgetter(1), automaton.iter(f" {text.decode()} ")))


def _count(terms: ItemTerms) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents that hold each term; in the last row, number -1, all documents and terms of the task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, holding, documents, length = terms.automaton(), Counter(), 0, 0
        for batch in batches:
            for _, n, counts in term_counts(automaton, batch):
                holding.update(counts.keys())
                documents += 1
                length += n
        rows = [*holding.items(), (-1, documents)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([0] * len(holding) + [length], pa.int64())], ["term", "documents", "length"])

    return count


def best_rows(item: np.ndarray, score: np.ndarray, doc: np.ndarray, best: int) -> np.ndarray:
    """Positions of the ``best`` rows of each item: highest score first, then smallest document."""
    order = np.lexsort((doc, -score, item))
    sorted_items = item[order]
    fresh = np.flatnonzero(np.r_[True, sorted_items[1:] != sorted_items[:-1]]) if len(order) else order
    place = np.arange(len(order)) - np.repeat(fresh, np.diff(np.r_[fresh, len(order)]))
    return order[place < best]


def _score(terms: ItemTerms, weights: np.ndarray, documents: int, length: int, best: int):
    """Each task's ``best`` documents of each item."""
    n_items = len(terms.items)
    at_once = max(1, BLOCK_SCORES // n_items)

    def scores(rows: list[tuple[int, int, Counter]]) -> np.ndarray:
        """Scores of some documents for all items, in whole numbers."""
        sizes = [len(counts) for _, _, counts in rows]
        term = np.fromiter((t for _, _, counts in rows for t in counts), np.int64, sum(sizes))
        often = np.fromiter((n for _, _, counts in rows for n in counts.values()), np.int64, sum(sizes))
        damping = np.array([50 + 50 * n * documents // length for _, n, _ in rows], np.int64)
        doc = np.repeat(np.arange(len(rows)), sizes)
        part = weights[term] * (1_000_000_000 * often // (1000 * often + 20 * damping[doc]))
        holders = terms.bounds[term + 1] - terms.bounds[term]
        within = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders, holders)
        item = terms.holders[np.repeat(terms.bounds[term], holders) + within]
        total = np.zeros(len(rows) * n_items, np.int64)
        np.add.at(total, np.repeat(doc, holders) * n_items + item, np.repeat(part, holders))
        return total.reshape(len(rows), n_items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = terms.automaton()
        kept = [np.zeros(0, np.int64)] * 3
        least = np.ones(n_items, np.int64)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            rows = [row for row in term_counts(automaton, batch) if row[2]]
            for first in range(0, len(rows), at_once):
                block = rows[first:first + at_once]
                found = scores(block)
                doc, item = np.nonzero(found >= least)
                fresh = item, found[doc, item], ids[[row[0] for row in block]][doc]
                kept = [np.concatenate(both) for both in zip(kept, fresh)]
                top = best_rows(*kept, best)
                kept = [column[top] for column in kept]
                full = np.bincount(kept[0], minlength=n_items) == best
                last = np.flatnonzero(np.r_[kept[0][1:] != kept[0][:-1], True]) if len(top) else top
                lowest = np.ones(n_items, np.int64)
                lowest[kept[0][last]] = kept[1][last]
                least = np.where(full, lowest, 1)
        item, points, doc = kept
        yield pa.RecordBatch.from_arrays(
            [pa.array([terms.items[i] for i in item], pa.string()), pa.array(doc, mask=doc == NO_ID), pa.array(points)],
            ["item_id", "doc_id", "score"])

    return score


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of each item by the weights and counts of their common terms.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. Returns item_id, rank from 1, doc_id and score. Rows of
    ``items`` with the same id, null included, are one item with the terms of
    all. Repeated documents rank one after the other. Null or empty texts have
    no terms: such documents count nowhere, such items find nothing. Equal
    scores go by ascending doc_id, null first.

    Items are dealt into shares by a hash of their id, so each automaton has
    about ``SHARE_CHARS`` characters, or those of the longest item; each share
    scans the documents anew and stores its few results.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    shares = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARE_CHARS
    found = spark.createDataFrame([], "item_id string, doc_id long, score long")
    for share in range(shares):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shares)) == share).toLocalIterator()
        terms = ItemTerms((row.item_id, row.text) for row in rows)
        if not terms.terms:
            continue
        counted = docs.select("text").mapInArrow(_count(terms), "term long, documents long, length long")
        counts = {row.term: row for row in counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).collect()}
        everything = counts.pop(-1, None)
        if not counts:
            continue
        n = everything.documents
        weights = np.zeros(len(terms.terms), np.int64)
        for term, row in counts.items():
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * row.documents + 1)))
        scored = docs.mapInArrow(_score(terms, weights, n, everything.length, best), found.schema)
        found = found.unionByName(save_table(scored, "ranked-documents"))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    near = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS)))
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).where(F.col("rank") <= best)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def term_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return rank_documents(read_documents(spark, folder), read_table(spark, folder, "benchmark", ["item_id", "text"]))
