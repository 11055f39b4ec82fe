"""Drop lines that many documents share, such as licence notes and menus.

The lines travel as hashes, never as text. They are range-partitioned by
(hash, document, position), so a line that a third of all documents hold is
spread over many partitions, and each partition counts its documents and finds
its first occurrence before anything is shuffled again. What comes back to a document is a bitmap
with one bit for each line: 1 keeps it, 0 drops it.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.llm.corpus import ascii_lower, read_documents, save_table, text_key

BLANKS = " \t\n\x0b\x0c\r"
#: A line is dropped if this many documents hold its key.
MIN_DOCUMENTS = 10

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
), judged AS (
    SELECT doc_id, pos, line, key IN (SELECT key FROM common) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Keep bitmaps of all documents that lose a line.

    Returns doc_id, text_hash and keep, an array of 64-bit words in which bit
    ``i % 64`` of word ``i / 64`` says whether line ``i`` stays. With
    ``keep_first`` the first occurrence of a common line, by document and
    position, stays as well. Empty lines always stay. Rows that agree in
    doc_id and text count as one document.
    """
    key = F.btrim(ascii_lower(F.col("line")), F.lit(BLANKS))
    lines = (
        docs.select("doc_id", text_key().alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", F.when(key != "", F.xxhash64(key)).alias("hash"), F.hash(key).alias("more"))
    )
    order = ["hash", "more", "doc_id", "text_hash", "pos"]
    spread = lines.where("hash IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order)
    document = F.struct("doc_id", "text_hash")
    # Stored before it is joined: Spark then knows its size, and splits a line that very many documents have.
    common = save_table(
        spread.groupBy("hash", "more", "doc_id", "text_hash").agg(F.min("pos").alias("pos"))
        .groupBy("hash", "more")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct(document.alias("document"), "pos")).alias("first"))
        .where(F.col("documents") >= min_documents), "common-lines")
    stays = F.col("first").isNull()
    if keep_first:
        stays = stays | (F.struct(document.alias("document"), F.col("pos")) == F.col("first"))
    bit = F.when(stays, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, pos % 64)"))
    words = (
        lines.join(common, ["hash", "more"], "left")
        .groupBy("doc_id", "text_hash", F.expr("pos div 64").alias("word"))
        .agg(F.bit_or(bit).alias("dropped"))
    )
    return (
        words.groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits")))).alias("words"),
             F.max(F.col("dropped") != 0).alias("touched"))
        .where("touched")
        .select("doc_id", "text_hash", F.col("words.bits").alias("keep"))
    )


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Add ``kept_lines`` and ``n_lines`` to ``docs``; all other columns stay as they are.

    A null or empty text is one empty line. ``docs`` needs doc_id and text,
    either of which may be null.
    """
    bitmaps = line_bitmaps(docs, min_documents, keep_first).alias("bitmaps")
    lines = _lines(F.col("docs.text"))
    kept = F.filter(lines, lambda line, i: F.expr("1L") == F.getbit(F.get(F.col("bitmaps.keep"), F.floor(i / 64).cast("int")), i % 64))
    same = F.col("docs.doc_id").eqNullSafe(F.col("bitmaps.doc_id")) & (F.xxhash64("docs.text") == F.col("bitmaps.text_hash"))
    return docs.alias("docs").join(bitmaps, same, "left").select(
        "docs.*",
        F.when(F.col("bitmaps.keep").isNull(), lines).otherwise(kept).alias("kept_lines"),
        F.size(lines).cast("long").alias("n_lines"),
    )


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because ten or more documents hold them, and a digest of the rest."""
    kept = drop_repeated_lines(read_documents(spark, folder))
    return kept.select(
        "doc_id", "n_lines",
        (F.col("n_lines") - F.size("kept_lines")).alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n"), 256).alias("kept_sha256"),
    )
