"""Language and toxicity predictions on held-out rows, and on odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from microtab.llm import language_id, toxicity
from microtab.llm.corpus import in_sample


def test_language_of_held_out_rows(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    found = language_id.language_report(spark, medium_dir).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "EXAMPLES", 50)
    docs = spark.range(5000).selectExpr("id AS doc_id", "IF(id < 3, 'hyvää huomenta kaikille', 'good morning to all') AS text", "IF(id < 3, 'fi', 'en') AS lang")
    assert language_id.train_language_model(docs).languages == ["en", "fi"]


def test_samples_keep_their_share_at_any_size(spark):
    ids = spark.range(200_000).withColumnRenamed("id", "doc_id")
    assert 1800 < ids.where(in_sample(2_000, 200_000)).count() < 2200
    assert ids.where(in_sample(5, 5)).count() == 200_000
    # Of 20 billion rows the hashes below the limit are the same share, far less than a millionth.
    limit = 10_000 * 2**64 // 20_000_000_000
    assert abs(limit / 2**64 * 20_000_000_000 - 10_000) < 1
    assert str(limit - 2**63) in str(in_sample(10_000, 20_000_000_000))


def test_letters_with_marks_are_words_and_numbers_are_not():
    assert language_id.WORD.findall("½ ² ① 12 हिन्दी, e\u0301t\u0301 x_y") == ["हिन्दी", "e\u0301t\u0301", "x", "y"]


def test_toxicity_of_held_out_rows(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").where("toxic IS NOT NULL")
    found = toxicity.toxicity_report(spark, medium_dir).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_odd_texts_and_no_examples(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 !?", "en"), (4, "the word the word", "en"), (None, "mot", "fr")], "doc_id long, text string, lang string")
    predict = language_id.language_predictor(language_id.train_language_model(docs))
    assert [r[0].lang for r in docs.orderBy("doc_id").select(predict("text")).collect()][1:4] == ["und"] * 3
    none = spark.createDataFrame([], "doc_id long, toxic int")
    score = toxicity.toxicity_scorer(toxicity.train_toxicity(docs, none))
    assert all(0 <= r[0] < 0.5 for r in docs.select(score("text")).collect())
