"""Remove byte strings of 400 bytes or more that occur twice anywhere.

The suffixes of all texts are sorted by radix, but only to a depth of 400
bytes, since suffixes that agree so far are a repeated string and need no
order among themselves. Each pass splits the groups that the pass before
left; a suffix alone in its group is unique and leaves. The digits of a pass
are hashes of long stretches, so three passes reach the full depth:

1. Suffixes that begin close together share most of their bytes and travel as
   one run. A run is named by an anchor, the position with the smallest hash
   among the first bytes of the suffix, so equal suffixes always belong to runs
   with equal anchors. The first digit is the stretch of 337 bytes from the
   anchor on, which all suffixes of the run contain.
2. The second digit is everything that the suffixes of a run cover. Runs that
   agree in it are repeated as a whole. Only one of them goes on.
3. Where a group still holds different runs, each suffix is sorted by itself
   through its 400 bytes. That is so at the ends of a repeated stretch only.

Digits are 64-bit hashes, and a string is removed only if the digits of two
passes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from microtab.llm.corpus import read_documents, save_table, with_row_name
from microtab.llm.text_arrays import BYTE_VALUES, Slice, Stretches, slices

#: Bytes in a repeated string: the depth of the sort.
DEPTH = 400
#: Positions, a power of two, among which a suffix finds its anchor.
REACH = 64
#: Bytes that decide how small the hash of a position is.
CONTEXT = 16
INNER = DEPTH - REACH + 1
#: A row's name: hashes of its id, and of id and text. Of many billions of rows, some pair would share a single one.
ROW = ("id", "row")


def anchors_of(part: Slice, stretches: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, begin and anchor of every suffix of at least ``DEPTH`` bytes in a slice."""
    counts = np.maximum(np.diff(part.offsets) - DEPTH + 1, 0)
    texts = np.repeat(np.arange(len(part)), counts)
    begins = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts - part.offsets[:-1], counts)
    if not len(begins):
        return texts, begins, begins
    at = np.arange(len(part.data) - CONTEXT + 1)
    least = (stretches.hashes(at, at + CONTEXT) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while width < REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return texts, begins, (least[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of suffixes with one anchor: both digits, and the first and last begin."""
    for batch in batches:
        for part in slices(batch["text"]):
            stretches = Stretches(BYTE_VALUES[part.data])
            texts, begins, anchor = anchors_of(part, stretches)
            if not len(begins):
                continue
            fresh = np.ones(len(begins), bool)
            fresh[1:] = (anchor[1:] != anchor[:-1]) | (texts[1:] != texts[:-1])
            first = np.flatnonzero(fresh)
            last = np.append(first[1:], len(begins)) - 1
            base = part.offsets[texts[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(stretches.hashes(anchor[first], anchor[first] + INNER).view(np.int64)),
                 pa.array(stretches.hashes(begins[first], begins[last] + DEPTH).view(np.int64)),
                 *(batch[name].take(pa.array(texts[first] + part.first)) for name in ROW),
                 pa.array((begins[first] - base).astype(np.int32)), pa.array((begins[last] - base).astype(np.int32))],
                ["inner", "outer", *ROW, "first", "last"])


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each suffix of the runs listed in ``open``, with its hash through the full depth."""
    for batch in batches:
        for part in slices(batch["text"]):
            stretches = Stretches(BYTE_VALUES[part.data])
            own = batch["open"].slice(part.first, len(part))
            first, last, inner = (own.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1, 2))
            texts = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy(zero_copy_only=False))
            counts = last - first + 1
            begins = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
            texts = np.repeat(texts, counts)
            at = begins + part.offsets[texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(inner, counts)), pa.array(stretches.hashes(at, at + DEPTH).view(np.int64)),
                 *(batch[name].take(pa.array(texts + part.first)) for name in ROW), pa.array(begins.astype(np.int32))],
                ["inner", "hash", *ROW, "first"])


@F.arrow_udf(StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType()).add("kept", BinaryType()))
def without_strings(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    """The bytes of each text less all strings that begin from ``first`` to ``last`` of its repeated runs."""
    out = []
    for text, spans in zip(texts, repeated):
        data, spans = (text.as_py() or "").encode("utf-8", "replace"), spans.values
        n, removed, n_spans = len(data), 0, 0
        if spans is not None and len(spans):
            first, last = (spans.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            edges = np.bincount(first, minlength=n + 1) - np.bincount(last + DEPTH, minlength=n + 1)
            stays = np.cumsum(edges)[:n] == 0
            removed = n - int(stays.sum())
            n_spans = int((~stays[1:] & stays[:-1]).sum() + (not stays[0]))
            data = np.frombuffer(data, np.uint8)[stays].tobytes()
        out.append({"n_bytes": n, "n_removed": removed, "n_spans": n_spans, "kept": data})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_bytes, n_removed, n_spans and the kept bytes of each row of ``docs``.

    Every byte covered by a string of 400 bytes that also begins elsewhere,
    in the same text or another, goes. Strings are judged on the texts as they
    came. A row that occurs twice is two texts. What is kept is bytes, as a
    string may begin or end within a character. A null text is empty.
    """
    docs = with_row_name(docs).withColumn("id", F.xxhash64("doc_id"))
    found = docs.select(*ROW, "text").mapInArrow(runs, "inner long, outer long, id long, row long, first int, last int")
    # Counts are stored before they are joined: Spark then knows their size, and splits a hash that very many rows have.
    several = save_table(found.groupBy("inner").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("inner"), "shared-hashes")
    left = save_table(found.join(several, "inner"), "shared-runs")
    run = F.struct("first", "last")
    kinds = save_table(left.groupBy("inner", "outer").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*ROW, "first", "last")).alias("one")), "run-kinds")
    whole = left.join(kinds.where("n > 1").select("inner", "outer"), ["inner", "outer"]).select(*ROW, run.alias("run"))
    mixed = kinds.groupBy("inner").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("inner")
    unsettled = kinds.join(mixed, "inner").select("inner", "one.*").groupBy(*ROW).agg(F.collect_list(F.struct("first", "last", "inner")).alias("open"))
    single = save_table(
        docs.dropDuplicates(ROW).join(unsettled, [*ROW]).select(*ROW, "text", "open")
        .mapInArrow(suffixes, "inner long, hash long, id long, row long, first int"), "suffixes")
    twice = save_table(single.groupBy("inner", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("inner", "hash"), "repeated-suffixes")
    by_itself = single.join(twice, ["inner", "hash"]).select(*ROW, F.struct("first", F.col("first").alias("last")).alias("run"))
    gone = save_table(whole.unionAll(by_itself).groupBy(*ROW).agg(F.collect_list("run").alias("repeated")), "repeated-strings")
    judged = docs.join(gone, [*ROW], "left").select("doc_id", without_strings("text", "repeated").alias("judged"))
    return judged.select("doc_id", "judged.*")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses to strings that occur twice, and a digest of the rest."""
    kept = remove_repeated_strings(read_documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
