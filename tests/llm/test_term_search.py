"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from microtab.llm import term_search
from microtab.llm.term_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_pair(docs, items, best):
    texts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    texts = [(i, counts, sum(counts.values())) for i, counts in texts if counts]
    number, length = len(texts), sum(n for _, _, n in texts)
    holding = Counter(term for _, counts, _ in texts for term in counts)
    out, terms = [], {}
    for item, text in items:
        terms.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    for item, wanted in terms.items():
        scores = []
        for i, counts, n in texts:
            m = 50 + 50 * n * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in wanted & counts.keys())
            scores += [(-score, i is not None, i or 0, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:best], start=1)]
    return out


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


DOCS = [(1, "A cat, a dog"), (2, "cat"), (3, "CAT"), (None, "cat"), (4, None), (5, ""), (6, "!?"), (7, "Été été x1 x2"), (8, "cat dog"),
        (9, "dog " * 300), (2, "cat"), (10, "concatenate"), (11, "a b a b a"), (12, " dog")]
ITEMS = [("i1", "Cat dog"), ("i2", "été"), ("i3", None), ("i4", "?"), (None, "b a"), ("i1", "x2"), ("i5", "unknown")]


def test_same_as_every_pair(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    for best in (3, 50):
        assert rows_of(rank_documents(docs, items, best)) == sorted(every_pair(DOCS, ITEMS, best), key=repr)


def test_shares_and_blocks_give_the_same(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    expected = every_pair([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    assert rows_of(term_search.term_search_report(spark, small_dir)) == sorted(expected, key=repr)
    monkeypatch.setattr(term_search, "SHARE_CHARS", 1500)
    monkeypatch.setattr(term_search, "BLOCK_SCORES", 50)
    assert rows_of(rank_documents(docs, items)) == sorted(expected, key=repr)


def test_odd_and_empty_tables(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "odd")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = every_pair([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    assert rows_of(rank_documents(docs, items)) == sorted(expected, key=repr)
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
    clashing = items.withColumns({"rank": items.item_id, "score": items.item_id})
    assert rank_documents(docs.withColumn("item_id", docs.doc_id), clashing).count() == len(expected)
