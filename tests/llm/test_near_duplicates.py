"""Groups of similar documents against all pairs of full shingle sets."""

from __future__ import annotations

import os
import random
import re

import pytest

from microtab.llm import components
from microtab.llm import near_duplicates as near
from microtab.llm.components import connected_components


def brute(docs):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    seen = set()
    for of in holders.values():
        for i, d in enumerate(of):
            for e in of[:i]:
                if (d, e) not in seen:
                    seen.add((d, e))
                    both = len(sets[d] & sets[e])
                    if 100 * both >= 75 * (len(sets[d]) + len(sets[e]) - both):
                        x, y = sorted((root(d), root(e)))
                        group[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_all_pairs_on_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    assert result(near.near_duplicate_report(spark, medium_dir)) == brute([tuple(r) for r in docs.collect()])


@pytest.mark.parametrize("rare", [2, near.RARE, 1000])
def test_built_copies_of_every_similarity(spark, monkeypatch, rare):
    monkeypatch.setattr(near, "RARE", rare)
    # Words and copies made up for the test: one chain of growing edits, one group of loose copies, odd texts.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    docs, base = [], [rng.choice(vocabulary) for _ in range(80)]
    for i in range(60):
        docs.append((i, " ".join(base)))
        base = list(base)
        base[rng.randrange(80)] = rng.choice(vocabulary)
    origin = [rng.choice(vocabulary) for _ in range(100)]
    for i in range(100, 220):
        copy = list(origin)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(100)] = rng.choice(vocabulary)
        docs.append((i, " ".join(copy)))
    for i in range(400, 520):  # so many edits that most copies are linked with few others, of cut or full length
        copy = list(origin[:rng.choice([80, 90, 100])])
        for _ in range(rng.randrange(2, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary[:3])
        docs.append((i, " ".join(copy)))
    docs += [(300, None), (301, ""), (302, " \t "), (303, "a b"), (304, "A\tb "), (305, "a"), (306, "x " * 5000), (307, "x " * 9)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert result(near.near_duplicate_groups(df)) == brute(docs)
    assert near.near_duplicate_groups(df.limit(0)).count() == 0


def test_texts_that_share_an_id_have_their_own_links(spark):
    # Made-up texts: the second text of document 2 is close to document 1, its first one to document 5 only.
    one, two = ([f"{x}{i}" for i in range(60)] for x in "ab")
    docs = [(1, one), (2, [*two, "z"]), (2, [*one, "z"]), (5, two), (7, ["q"] * 9), (8, [*two, "y"]), (8, [*two, "x"])]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string")
    groups = near.near_duplicate_groups(df).collect()
    assert sorted((r.doc_id, r.component_id, r.stands) for r in groups) == [
        (1, 1, True), (2, 1, False), (2, 2, True), (5, 2, False), (7, 7, True), (8, 2, False), (8, 2, False)]


def test_pages_of_one_template_do_not_all_meet(spark):
    # Rows of one bucket, made up for the test: 80 of 100 shingles are the template's, so no two are similar enough.
    def pairs(own):
        able = spark.range(3000).selectExpr("id AS node", "1L AS key", "100L AS n_shingles", f"100L - {own} AS n_shared", "id AS component", "2999L AS largest", "array(1L) AS keys")
        return near._met_in_buckets(able.where("node < 40" if own < 20 else "true"))

    assert pairs(20).count() == 0
    assert pairs(14).count() == 40 * 39 // 2


def test_odd_tables_keep_every_row(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "odd")
    rows = near.near_duplicate_report(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200) if i != 120] + [(500, 500), (7, 8)], "a int, b int")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 if i <= 120 else 121 for i in range(201)}


def test_components_take_no_round_after_the_last(spark, monkeypatch):
    stored, save_table = [], components.save_table
    monkeypatch.setattr(components, "save_table", lambda df, name: stored.append(name) or save_table(df, name))
    stars = spark.createDataFrame([(1, 5), (1, 6), (7, 2), (8, 2)], "a long, b long")
    found = {tuple(r) for r in components.connected_components(stars).collect()}
    assert found == {(1, 1), (5, 1), (6, 1), (2, 2), (7, 2), (8, 2)}
    assert stored.count("small-stars") == 1


def test_components_of_random_links_and_of_components_with_more_links(spark):
    pick = random.Random(5)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    more = [(pick.randrange(300), pick.randrange(300)) for _ in range(30)] + [(3, 430)]

    def smallest(links):
        found = {x: x for link in links if link[0] != link[1] for x in link}
        while any(found[a] != found[b] for a, b in links if a != b):
            for a, b in links:
                if a != b:
                    found[a] = found[b] = min(found[a], found[b])
        return found

    first = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, first.collect())) == sorted(smallest(links).items())
    both = components.connected_components(first.toDF("a", "b").unionAll(spark.createDataFrame(more, "a long, b long")))
    assert sorted(map(tuple, both.collect())) == sorted(smallest(links + more).items())
