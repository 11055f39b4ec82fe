"""Remove long passages of words that an earlier document already has.

A document's words at certain positions modulo a period anchor the search.
The positions are a difference cover: whatever the distance between two equal
passages, some word of the passage lies on a cover position in both. So it
is enough to hash a short window at each anchor. Anchors whose window is in
one document only leave at once, and with them nearly all text. Around the
others the search extends: every whole passage that holds such an anchor is
hashed and goes to the smallest document that has it.

Windows are compared by 64-bit hashes; of ``n`` different ones, about ``n`` in
2**64 meet another by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from microtab.llm.corpus import read_documents, save_table, with_row_name
from microtab.llm.text_arrays import Stretches, slices, windows_of, words_of

#: Words in a passage.
PASSAGE = 50
#: Every difference modulo 31 is one of two of these numbers.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Words in an anchor's window: what is sure to lie in the passage from any anchor on.
ANCHOR = PASSAGE - PERIOD + 1
#: Stands for a null doc_id, which is smaller than no other.
NO_ID = (1 << 63) - 1


def _found(part, batch: pa.RecordBatch, hashes: np.ndarray, texts: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    rows = pa.array(texts + part.first)
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), batch["doc_id"].take(rows), batch["row"].take(rows), pa.array(at.astype(np.int32))],
        ["hash", "doc_id", "row", "at"])


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows at cover positions."""
    covered = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        for part in slices(batch["text"]):
            words = words_of(part)
            starts, texts = windows_of(words, ANCHOR)
            at = starts - words.offsets[texts]
            keep = covered[at % PERIOD]
            yield _found(part, batch, Stretches(words.hashes).hashes(starts[keep], starts[keep] + ANCHOR), texts[keep], at[keep])


def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the passages that hold one of the anchors listed in ``shared``."""
    for batch in batches:
        shared = batch["shared"]
        for part in slices(batch["text"]):
            words = words_of(part)
            near = np.zeros(len(words.hashes) + 1, np.int64)
            own = shared.slice(part.first, len(part))
            hits = own.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.offsets[:-1], own.value_lengths().to_numpy(zero_copy_only=False))
            np.add.at(near, np.maximum(hits - PERIOD + 1, 0), 1)
            np.add.at(near, hits + 1, -1)
            starts, texts = windows_of(words, PASSAGE)
            keep = np.cumsum(near)[starts] > 0
            starts, texts = starts[keep], texts[keep]
            yield _found(part, batch, Stretches(words.hashes).hashes(starts, starts + PASSAGE), texts, starts - words.offsets[texts])


@F.arrow_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", StringType()))
def without_passages(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Each text's words, joined by one space, less the passages that begin at ``starts``."""
    out = []
    for text, begin in zip(texts, starts):
        words, begin = (text.as_py() or "").encode("utf-8", "replace").split(), begin.values
        n = len(words)
        if begin is not None and len(begin):
            begin = begin.to_numpy()
            edges = np.bincount(begin, minlength=n + 1) - np.bincount(begin + PASSAGE, minlength=n + 1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:n] == 0)]
        out.append({"n_words": n, "n_removed": n - len(words), "kept": b" ".join(words).decode()})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


FOUND = "hash long, doc_id long, row long, at int"


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_words, n_removed and the kept text of each row of ``docs``.

    A word goes if a passage of 50 words around it also begins in a document
    with a smaller doc_id. Passages are judged on the text as it came, so it
    does not matter in which order they go. A null doc_id is smaller than no
    other. Null and short texts lose nothing.
    """
    given = with_row_name(docs).withColumnRenamed("doc_id", "given_id")
    texts = given.select("given_id", F.coalesce("given_id", F.lit(NO_ID)).cast("long").alias("doc_id"), "row", "text")
    row = ["doc_id", "row"]  # a name of two parts: of many billions of rows, some pair would share a single hash
    found = texts.select(*row, "text").mapInArrow(anchors, FOUND)
    # Aggregates are stored before they are joined: Spark then knows their size, and splits a hash that very many rows have.
    in_several = save_table(
        found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("hash"), "anchor-hashes")
    shared = save_table(found.join(in_several, "hash").groupBy(*row).agg(F.collect_set("at").alias("shared")), "shared-anchors")
    whole = save_table(texts.dropDuplicates(row).join(shared, row).select(*row, "text", "shared").mapInArrow(passages, FOUND), "passages")
    first = save_table(whole.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"), "first-passages")
    gone = save_table(
        whole.join(first, "hash").where("doc_id > first").groupBy(*row).agg(F.collect_list("at").alias("starts")), "repeated-passages")
    judged = texts.join(gone, row, "left").select(F.col("given_id").alias("doc_id"), without_passages("text", "starts").alias("judged"))
    return judged.select("doc_id", "judged.*")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to earlier ones, and a digest of the rest."""
    kept = remove_repeated_passages(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
