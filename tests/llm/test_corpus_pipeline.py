"""The whole pipeline on a small folder: what each stage must drop is gone, the rest comes out."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline as pipeline

from microtab.llm.corpus import save_table
from microtab.llm.piece_codec import default_model

if not os.path.exists(default_model()):
    pytest.skip("there is no SentencePiece model", allow_module_level=True)


def test_stages_filter_and_encode(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        docs_after = save_table(stage(spark, docs, medium_dir), name)
        assert docs_after.columns == docs.columns
        docs = docs_after
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.6 * counts[0]
    encoded = pipeline.encode_pieces(spark, docs, medium_dir)
    assert encoded.count() == counts[4] and encoded.join(docs, "doc_id").where("decoded <> text").count() == 0


def test_odd_tables_run(spark, small_dir):
    assert pipeline.run(spark, os.path.join(os.path.dirname(small_dir), "odd")).count() > 600
