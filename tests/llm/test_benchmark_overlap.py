"""Passages of benchmark items in documents, against a search at every position."""

from __future__ import annotations

import hashlib
import re

import pytest

from microtab.llm import benchmark_overlap as overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text, items):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, hit, found = WORD.findall(low), set(), set()
    for item_id, item in items:
        pattern = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in item or ""))
        size = min(10, len(pattern))
        for i in range(len(pattern) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == pattern[i:i + size]:
                    hit |= set(range(j, j + size))
                    if item_id is not None:
                        found.add(str(item_id))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


# Texts made up for the test.
ITEM = "What is the tallest tree that grows on the north side of the old stone bridge?"
ITEMS = [(1, ITEM), (2, "short item"), (3, None), (4, "..."), (None, "an item that has no id at all but ten words here"), (1, ITEM), (10, "Été à la mer"), (5, "one")]
DOCS = [
    (1, "intro words " + ITEM.upper() + " and more"), (2, "the tallest tree that grows on the north side of a bridge"),
    (3, None), (4, ""), (5, "a short, item; twice short item short"), (6, "An item that has no id at all but ten words here!"),
    (7, "éTé... été À LA MER été à la mer"), (8, "one " * 3000), (None, "short item"), (1, "intro words " + ITEM.upper() + " and more"),
]


@pytest.mark.parametrize("share_chars", [8_000_000, 60])
def test_matches_a_search_at_every_position(spark, monkeypatch, tmp_path, share_chars):
    monkeypatch.setattr(overlap, "SHARE_CHARS", share_chars)
    spark.createDataFrame(DOCS, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(map(repr, (tuple(r) for r in overlap.benchmark_overlap_report(spark, str(tmp_path)).collect())))
    assert got == sorted(repr((doc_id, *brute(text, ITEMS))) for doc_id, text in DOCS)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert overlap.find_benchmark(docs, none).where("size(found.starts) > 0").count() == 0
    assert overlap.find_benchmark(docs.limit(0), none).count() == 0
