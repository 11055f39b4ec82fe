"""Piece ids against the SentencePiece library, and texts through an exact round trip."""

from __future__ import annotations

import os
import tracemalloc
from array import array

import pytest
import sentencepiece
from pyspark.sql import functions as F

from microtab.llm import piece_codec as codec

if not os.path.exists(codec.default_model()):
    pytest.skip("there is no SentencePiece model", allow_module_level=True)

TEXTS = ["", None, " ", "a", "  two  spaces ", "line\nbreak\n\n next", "tab\tand éè 你好 \U0001f600", "▁mark", "x" * 3000, "ab" * 20000, "The theatre, the theme."]


def test_ids_are_those_of_the_library(spark, medium_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=codec.default_model())
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    docs = documents.unionAll(odd)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in codec.encode_documents(docs).collect():
        assert r.piece_ids == model.encode(text[r.doc_id]), text[r.doc_id][:80]
        assert r.decoded == text[r.doc_id].replace("▁", " ")


def test_lattice_and_single_words_agree(spark):
    pieces = codec.read_pieces(codec.default_model())
    words = ["▁the", "▁theatre", "aaaaaaaaa", "▁▁▁x", "inging", "你", "\n", "▁Thnttion."]
    got = {r.word: r.ids for r in codec.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()}
    assert "\n" not in got
    assert got == {w: codec.merge_word(w, pieces) for w in got} and len(got) >= 6


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert codec.encode_documents(docs).where(F.size("piece_ids") > 0).count() == 0


def test_rare_words_take_the_lattice_too(spark, monkeypatch):
    monkeypatch.setattr(codec, "COMMON_WORDS", 3)
    given, cut_words = [], codec.cut_words
    monkeypatch.setattr(codec, "cut_words", lambda words, pieces: given.append(words) or cut_words(words, pieces))
    model = sentencepiece.SentencePieceProcessor(model_file=codec.default_model())
    texts = [f"these words number{chr(97 + i)} occurring once{chr(98 + i)}" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.piece_ids for r in codec.encode_documents(docs).collect()} == {i: model.encode(t) for i, t in enumerate(texts)}
    assert {r.word for words in given for r in words.collect()} == {w for t in texts for w in codec.words_of(t)}


def test_words_of_all_documents_are_cut_once(spark, monkeypatch):
    monkeypatch.setattr(codec, "COMMON_WORDS", 3)
    monkeypatch.setattr(codec, "GROUP_CHARS", 40)
    given, cut_words = [], codec.cut_words
    monkeypatch.setattr(codec, "cut_words", lambda words, pieces: given.append(words) or cut_words(words, pieces))
    model = sentencepiece.SentencePieceProcessor(model_file=codec.default_model())
    texts = [f"theatre {chr(97 + i)}theme \u4f60\u597d\u0001x again\n again" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.piece_ids for r in codec.encode_documents(docs).collect()} == {i: model.encode(t) for i, t in enumerate(texts)}
    rare = {r.word: r.groups for r in given[-1].collect()}
    assert given[-1].count() == len(rare)
    assert any(len(groups) > 1 for groups in rare.values()) and all(len(set(groups)) == len(groups) for groups in rare.values())


def test_common_words_are_no_python_objects_on_the_driver(spark):
    pieces = codec.read_pieces(codec.default_model())
    spelled = F.translate(F.hex(F.xxhash64("id")), "0123456789", "ghijklmnop")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lower(spelled).alias("text"))

    def held(docs):
        tracemalloc.start()
        common = codec.common_words(docs, pieces)
        size = tracemalloc.get_traced_memory()[0]
        tracemalloc.stop()
        return size, common

    codec.common_words(docs.limit(10), pieces)
    few, _ = held(docs.limit(10))
    many, common = held(docs)
    assert many - few < 20_000 * 120  # text and ids take some 65 bytes a word in a table, and 230 as Python objects
    assert len(common.ids) == 20_000
    assert all(ids == array("i", codec.merge_word(word, pieces)).tobytes() for word, ids in list(common.ids.items())[:200])
