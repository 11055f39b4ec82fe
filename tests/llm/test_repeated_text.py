"""Repeated passages and strings against a look-up of every window."""

from __future__ import annotations

import hashlib
import os
import random

from microtab.llm import exact_substrings as strings
from microtab.llm import repeated_passages as passages


def brute_passages(docs):
    first, split = {}, [(d, (t or "").encode().split()) for d, t in docs]
    for d, words in split:
        for i in range(len(words) - 49):
            key = tuple(words[i:i + 50])
            first[key] = min(first.get(key, d), d)
    out = []
    for d, words in split:
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < d:
                gone.update(range(i, i + 50))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((d, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def brute_strings(docs):
    seen, split = {}, [(d, (t or "").encode()) for d, t in docs]
    for _, data in split:
        for i in range(len(data) - 399):
            key = hash(data[i:i + 400])
            seen[key] = seen.get(key, 0) + 1
    out = []
    for d, data in split:
        gone = bytearray(len(data))
        for i in range(len(data) - 399):
            if seen[hash(data[i:i + 400])] > 1:
                gone[i:i + 400] = b"\1" * 400
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((d, len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return sorted(out)


def made_up_documents():
    """Random words, passages shared at various offsets and lengths, periodic text, and odd texts, all made up."""
    rng = random.Random(3)
    words = [f"é{i}x" if i % 7 == 0 else f"word{i}" for i in range(300)]

    def some(n):
        return [rng.choice(words) for _ in range(n)]

    shared = [some(n) for n in (49, 50, 51, 70, 300, 60)]
    docs = [(i, " ".join(some(rng.randrange(60)) + shared[rng.randrange(6)] + some(rng.randrange(90)) + shared[i % 6][3:])) for i in range(80)]
    docs += [(200, "z" * 3000), (201, "ab " * 400), (202, "ab " * 500), (203, None), (204, ""), (205, " \n "), (206, "one"), (207, docs[4][1]), (208, docs[4][1][1:])]
    return docs


def test_period_has_every_difference():
    cover = passages.COVER
    assert {(a - b) % passages.PERIOD for a in cover for b in cover} == set(range(passages.PERIOD))


def test_passages_match_every_window(spark, tmp_path, small_dir):
    docs = made_up_documents()
    spark.createDataFrame(docs, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(tuple(r) for r in passages.repeated_passage_report(spark, str(tmp_path)).collect()) == brute_passages(docs)
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in passages.repeated_passage_report(spark, small_dir).collect()) == brute_passages(rows)


def test_strings_match_every_window(spark, tmp_path, small_dir):
    docs = made_up_documents()
    docs.append(docs[7])
    spark.createDataFrame(docs, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(tuple(r) for r in strings.repeated_string_report(spark, str(tmp_path)).collect()) == brute_strings(docs)
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in strings.repeated_string_report(spark, small_dir).collect()) == brute_strings(rows)


def test_odd_and_empty_tables(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert passages.repeated_passage_report(spark, folder).count() == strings.repeated_string_report(spark, folder).count() == docs.count()
    assert passages.remove_repeated_passages(docs.limit(0)).count() == strings.remove_repeated_strings(docs.limit(0)).count() == 0


def test_rows_whose_short_names_clash_keep_their_own_spans(spark, monkeypatch):
    rng = random.Random(4)
    shared, docs = " ".join(f"w{rng.randrange(900)}" for _ in range(120)), []
    for i in range(6):  # made-up texts, of which two in three hold the passage, each at another place
        docs.append((i, " ".join(f"v{rng.randrange(900)}" for _ in range(20 * i)) + (f" {shared} end{i}" if i % 3 else "")))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for module in (strings, passages):
        monkeypatch.setattr(module, "with_row_name", lambda d: d.selectExpr("doc_id", "text", "1L AS row"))
    assert {r.doc_id: r.n_removed for r in strings.remove_repeated_strings(df).collect()} == {r[0]: r[2] for r in brute_strings(docs)}
    assert {r.doc_id: r.n_removed for r in passages.remove_repeated_passages(df).collect()} == {r[0]: r[2] for r in brute_passages(docs)}
