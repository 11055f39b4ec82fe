"""Text statistics against a plain count, and rules on held-out labels."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from microtab.llm import quality_rules as quality


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_a_plain_count(spark, medium_dir):
    texts = ["", None, "a a a a a", "a b c a b c x", "# *x*\n\n# *x*\n \n \n", "é😀 b\x0bc\x0cd\x85e", "one two", "x y z " * 4000 + "end"]
    odd = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    for df in (odd, docs):
        rows = quality.text_statistics(df).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
        assert {r[0]: tuple(r)[1:] for r in rows} == {r[0]: brute(r[1]) for r in df.collect()}


def test_rules_hold_on_labels_they_did_not_see(spark, medium_dir):
    medium_dir = os.path.join(os.path.dirname(medium_dir), "sf0.1")  # rules need some hundred labels of either kind
    statistics = quality.text_statistics(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    rules = quality.learn_rules(statistics, labels.where(~unseen))
    judged = statistics.join(labels.where(unseen), "doc_id").select((quality.verdict(rules) == (F.col("quality") == 1)).cast("int").alias("right"))
    assert rules and judged.agg(F.avg("right")).first()[0] > 0.9


def test_rare_kinds_get_a_rule_beside_a_vague_one(spark):
    # Statistics and labels made up for the test: 1 % gibberish of long words, and short texts of which half are bad without a sign.
    def chance(name):
        return F.pmod(F.xxhash64(F.lit(name), "doc_id"), F.lit(10_000)) / 10_000

    for vague in (0.0, 0.1):
        rows = spark.range(9000).withColumnRenamed("id", "doc_id").withColumn("gibberish", chance("kind") < 0.01).withColumn("short", chance("short") < vague)
        statistics = rows.select(
            "doc_id", "gibberish", "short", F.when(F.col("short"), 100).otherwise(1000).alias("n_words"), *(F.lit(0).alias(c) for c in ("n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")),
            F.lit(1).alias("n_lines")).withColumn("word_chars", F.col("n_words") * (F.when(F.col("gibberish"), 9).otherwise(4) + 4 * chance("length")))
        labels = rows.select("doc_id", F.when(F.col("gibberish") | F.col("short") & (chance("bad") < 0.5), 0).otherwise(1).alias("quality"))
        dropped = statistics.where(~quality.verdict(quality.learn_rules(statistics, labels)))
        found, wrong = dropped.agg(F.count_if("gibberish"), F.count_if(~F.col("gibberish") & ~F.col("short"))).first()
        assert found >= 0.8 * statistics.where("gibberish").count() and wrong <= 0.2 * found


def test_no_labels_no_rules(spark, small_dir):
    statistics = quality.text_statistics(spark.read.parquet(f"{small_dir}/documents.parquet"))
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert quality.learn_rules(statistics, none) == []
    assert quality.quality_report(spark, os.path.join(os.path.dirname(small_dir), "odd")).count() == 1000
