"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from microtab.llm.spelling_variants import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def all_pairs(texts, min_letters=6, min_count=5, ratio=5):
    counts = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", (text or "").translate(LOWER)) if len(w) >= min_letters)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            forms[w] = best

    def root(w):
        while w in forms:
            w = forms[w]
        return w

    return sorted((w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items())


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_as_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abcé") for _ in range(rng.choice((6, 7, 8)))) for _ in range(250)}
    texts = [" ".join([word] * rng.choice((1, 5, 6, 30, 160, 900))) for word in sorted(words)]
    # A chain of variants, each five times as frequent as the one before.
    texts += ["-".join(["chainaa"] * 5), " ".join(["chainab"] * 25), ".".join(["Chainbb"] * 125), " ".join(["chainbbb"] * 625), " ".join(["cchainbbb"] * 3125)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [None, "", "short"])], "doc_id long, text string")
    expected = all_pairs(texts)
    assert found(spelling_variants(docs.repartition(4))) == expected
    assert ("chainaa", "chainab", "cchainbbb", 5, 1, 25) in expected


def test_very_long_words(spark):
    long, hundred = "abcdefghij" * 3000, "qwertyuiop" * 10
    words = [(long, 50), (long[:700] + long[701:], 5), (long[:-1] + "x", 6), (hundred, 60), (hundred + "a", 6), (hundred[1:], 7), ("z" + hundred[1:], 8)]
    texts = [" ".join([w] * n) for w, n in words]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = all_pairs(texts)
    assert sum(form is not None for _, form, *_ in expected) == 5
    assert found(spelling_variants(docs)) == expected


def test_odd_and_empty_tables(spark, small_dir):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "odd", "documents.parquet"))
    expected = all_pairs([r.text for r in docs.collect()], min_count=9, ratio=2)
    assert found(spelling_variants(docs.withColumn("word", docs.doc_id), min_count=9, ratio=2)) == expected
    assert spelling_variants(docs.limit(0)).count() == 0
