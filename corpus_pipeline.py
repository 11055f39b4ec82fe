"""From raw documents to training ids: filter, deduplicate, decontaminate, encode.

Each stage is a function of (spark, docs, folder of tables). All but the last
return the columns of ``docs``. Between two stages the documents are written
and read again, so each stage plans with their real size, and a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.llm.benchmark_overlap import find_benchmark
from microtab.llm.corpus import held_out, save_table, text_key
from microtab.llm.near_duplicates import near_duplicate_groups
from microtab.llm.piece_codec import encode_documents
from microtab.llm.repeated_lines import drop_repeated_lines
from microtab.llm.toxicity import toxicity_scorer, train_toxicity
from microtab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    model = train_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return docs.where(toxicity_scorer(model)("text") < 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the lines that ten or more of them share; a null text stays null."""
    kept = drop_repeated_lines(docs)
    text = F.when(F.col("text").isNotNull(), F.array_join("kept_lines", "\n"))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    kept = near_duplicate_groups(docs).where("stands").select("doc_id", "text_hash").distinct().alias("kept")
    named = docs.withColumn("kept_text", text_key()).alias("docs")
    same = F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("docs.kept_text") == F.col("kept.text_hash"))
    return named.join(kept, same, "left_semi").dropDuplicates(["doc_id", "kept_text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    benchmark = read_table(spark, folder, "benchmark", ["item_id", "text"])
    return find_benchmark(docs, benchmark, into="benchmark_found").where(F.size("benchmark_found.starts") == 0).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document and the text that they decode to."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = save_table(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
