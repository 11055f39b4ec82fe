"""Group documents whose sets of word shingles are similar.

Documents with equal sets are one class from the start. Each class gets a
signature of min-hash values, cut to 32 bits each. Similar sets differ in few
values, so if the signature is split into chunks, one chunk has at most
``ERRORS`` differing values (the pigeonhole principle). Every way to leave out
that many values of a chunk is a key, and classes that share a key are
candidates; no pair within the distance threshold escapes.

Pairs of a bucket are never all emitted. Shingles that a class has to itself
count against every link it could have, so they bound its similarity to any
other class exactly and cheaply. First each class meets one of its bucket
only, the one with the smallest part of such shingles, which in a group of edited
copies is the one nearest to their origin. Links that hold on the full sets
form components. Of the classes that are not yet connected, those meet that
share a rare shingle, or that have enough frequent ones for a link without it.
Whatever pair is left out is connected already or not similar, so the
components are those of the full graph.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from microtab.llm.components import connected_components
from microtab.llm.corpus import read_documents, save_table
from microtab.llm.text_arrays import LOWER, Stretches, Words, mix, slices, windows_of, words_of

SHINGLE = 5
#: Two sets are linked if 100 times the intersection is at least so many times the union.
SIMILARITY = 75
#: Signatures that differ in fewer than CHUNKS * (ERRORS + 1) values are sure to share a key.
CHUNKS = 12
CHUNK_VALUES = 3
ERRORS = 1
VALUES = CHUNKS * CHUNK_VALUES
#: A shingle of at most so many open rows is a join key; commoner ones are only counted. Both ways together find every link.
RARE = 50

_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in one sorted run after the other, and where the runs begin.

    A text of fewer words than a shingle has its whole sequence as one; a text without words has none.
    """
    stretches = Stretches(words.hashes)
    starts, texts = windows_of(words, SHINGLE)
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    hashes = np.concatenate([stretches.hashes(starts, starts + SHINGLE), stretches.hashes(words.offsets[short], words.offsets[short + 1])])
    texts = np.concatenate([texts, short])
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    hashes, texts = hashes[fresh], texts[fresh]
    return hashes, np.searchsorted(texts, np.arange(len(counts) + 1))


SKETCH = StructType().add("n_shingles", LongType()).add("sum", LongType()).add("xor", LongType()).add("signature", ArrayType(IntegerType()))


@F.arrow_udf(SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """Size, digest and signature of each text's set of shingles."""
    sizes, sums, xors, signatures = [], [], [], []
    for part in slices(texts):
        hashes, offsets = shingle_sets(words_of(part, LOWER))
        size = np.diff(offsets)
        full = np.flatnonzero(size)
        signature = np.zeros((len(size), VALUES), np.uint32)
        total, parity = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
        if len(full):
            runs = offsets[full]
            total[full], parity[full] = np.add.reduceat(mix(hashes), runs), np.bitwise_xor.reduceat(hashes, runs)
            for i, seed in enumerate(_SEEDS):
                signature[full, i] = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), runs) >> np.uint64(32)
        sizes.append(size), sums.append(total.view(np.int64)), xors.append(parity.view(np.int64)), signatures.append(signature.view(np.int32))
    flat = np.concatenate(signatures).ravel() if signatures else np.zeros(0, np.int32)
    columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (sizes, sums, xors)]
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, VALUES), pa.int32()), pa.array(flat))
    return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns), lists], ["n_shingles", "sum", "xor", "signature"])


@F.arrow_udf(ArrayType(LongType()))
def full_set(texts: pa.Array) -> pa.Array:
    """The whole set of shingle hashes of each text."""
    out = []
    for part in slices(texts):
        hashes, offsets = shingle_sets(words_of(part, LOWER))
        out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64))))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def _keys(signature: Column) -> Column:
    """One key for each way to leave ``ERRORS`` values out of a chunk."""
    keys = []
    for chunk in range(CHUNKS):
        for left in combinations(range(CHUNK_VALUES), CHUNK_VALUES - ERRORS):
            keys.append(F.xxhash64(F.lit(len(keys)), *(signature[chunk * CHUNK_VALUES + i] for i in left)))
    return F.array(*keys)


def _may_link(a: str, b: str) -> Column:
    """Whether two classes could be similar enough, by the sizes of their sets and how much of them other classes share."""
    common = F.least(f"{a}.n_shared", f"{b}.n_shared")
    return common * 100 >= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles") - common) * SIMILARITY


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * SIMILARITY).select("a", "b")


def _best_shared(rows: DataFrame, name: str, *more: str) -> DataFrame:
    """The row of each bucket with the smallest part of shingles to itself, stored so that Spark can split its join with a large bucket."""
    order = F.struct(-F.col("n_shared") / F.col("n_shingles"), F.col("node"))
    return save_table(rows.groupBy("key").agg(F.min_by(F.struct("node", "n_shingles", "n_shared", *more), order).alias("hub")), name)


def _unsettled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the buckets that hold several components, each with its own and with the bucket's largest."""
    placed = buckets.join(groups, "node", "left").select("key", "node", "n_shingles", "n_shared", F.coalesce("component", "node").alias("component"))
    largest = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("key").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("components")).where("components > 1")
    return save_table(placed.join(save_table(largest.drop("components"), "largest-components"), "key"), "open-buckets")


def _met_in_buckets(able: DataFrame) -> DataFrame:
    """Pairs (a, b) of rows in different components of a bucket that may have enough frequent shingles in common.

    What both rows have besides may be a third of the common part at most, at a
    similarity of 75. So one of the two has half of that or less. Pages that
    share a template but differ in more meet no one of their kind.
    """
    able = able.withColumn("close", (F.col("n_shingles") - F.col("n_shared")) * 2 * SIMILARITY <= F.col("n_shared") * (100 - SIMILARITY))
    able = able.withColumn("stray", F.col("component") != F.col("largest"))
    # Two rows may share many keys; only the smallest of them brings the pair.
    same = ((F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component")) & _may_link("a", "b")
            & (F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("a.key")))
    once = ~(F.col("b.stray") & F.col("b.close")) | (F.col("a.node") < F.col("b.node"))
    near = able.where("stray AND close").alias("a").join(able.alias("b"), same & once)
    far = able.where("stray AND NOT close").alias("a").join(able.where("close AND NOT stray").alias("b"), same)
    return near.select("a.node", F.col("b.node").alias("other")).unionAll(far.select("a.node", F.col("b.node").alias("other"))).toDF("a", "b")


def _open_pairs(open_rows: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of rows in different components that may still be linked, none that is left out.

    What two sets have in common is either frequent shingles only, or there is
    a rare one among it. In the first case both rows need enough frequent
    shingles, which few rows that no hub has reached have; they meet in their
    buckets. In the second case the rarest common shingle is among the first of
    both rows, in order of frequency: behind it must come as many as a link
    needs beside the frequent ones. A rare shingle brings few pairs.
    """
    rows = open_rows.select("node", "component").distinct()
    shingles = sets.join(rows, "node").select("node", "component", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    counts = save_table(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shingle-counts")
    rare = F.col("n") <= RARE
    ranked = save_table(
        shingles.join(counts, "shingle").groupBy("node", "component", "n_shingles")
        .agg(F.count_if(~rare).alias("n_frequent"), F.sort_array(F.collect_list(F.when(rare, F.struct("n", "shingle")))).alias("rare"))
        .withColumn("n_shared", F.col("n_frequent") + F.size("rare")).where(F.col("n_shared") * 100 >= F.col("n_shingles") * SIMILARITY), "ranked-shingles")

    needed = F.greatest(F.ceil(F.col("n_shingles") * SIMILARITY / 100) - F.col("n_frequent"), F.lit(1))
    first = ranked.select("node", "component", "n_shingles", "n_shared", F.explode(F.slice("rare", F.lit(1), (F.size("rare") - needed + 1).cast("int"))).alias("at"))
    first = first.select("node", "component", "n_shingles", "n_shared", "at.shingle")
    by_shingle = first.alias("a").join(
        first.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.component") != F.col("b.component")) & _may_link("a", "b")).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))

    able = ranked.where(F.col("n_frequent") * 100 >= F.col("n_shingles") * SIMILARITY).select("node", F.col("n_frequent").alias("n_shared"))
    able = open_rows.drop("n_shared").join(able, "node").join(classes.select("node", _keys(F.col("signature")).alias("keys")), "node")
    return by_shingle.unionAll(_met_in_buckets(able)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return doc_id, text_hash, n_shingles, component_id and stands for each row of ``docs``.

    component_id is the smallest doc_id that links lead to, the row's own
    included. A text without words is linked with nothing, nor is a row
    without doc_id, whose component_id is null. Rows that share a doc_id but
    not the text each get the group of their own text. ``stands`` is true for
    one text of each group, which is of the document component_id.
    """
    sketches = save_table(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s")).select("doc_id", "text_hash", "s.*"), "sketches")
    same_set = ["n_shingles", "sum", "xor"]
    # A class is numbered as it is stored; from then on the number is its name.
    classes = save_table(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
        .agg(F.min(F.struct("doc_id", "text_hash", "signature")).alias("first"))
        .select(F.monotonically_increasing_id().alias("node"), *same_set, "first.*"), "classes")
    keyed = classes.select("node", "n_shingles", F.explode(_keys(F.col("signature"))).alias("key"))
    several = save_table(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("key"), "shared-keys")
    met = save_table(keyed.join(several, "key"), "buckets")
    involved = classes.join(met.select("node").distinct(), "node").select("doc_id", "text_hash", "node")
    sets = save_table(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(involved, ["doc_id", "text_hash"])
        .select("node", "text").dropDuplicates(["node"]).select("node", full_set("text").alias("shingles")), "shingle-sets")
    alone = (
        sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("alone"))
    )
    buckets = save_table(
        met.join(alone, "node", "left").withColumn("n_shared", F.col("n_shingles") - F.coalesce("alone", F.lit(0))).drop("alone")
        .where(F.col("n_shared") * 100 >= F.col("n_shingles") * SIMILARITY), "linkable")
    first = buckets.alias("own").join(_best_shared(buckets, "hubs").alias("best"), F.col("own.key") == F.col("best.key"))
    first = first.where(F.col("own.node") != F.col("hub.node")).where(_may_link("own", "hub"))
    links = save_table(_confirmed(first.select(F.col("own.node").alias("a"), F.col("hub.node").alias("b")).distinct(), sets), "hub-links")
    groups = connected_components(links)

    # Rows outside their bucket's largest component meet the best of their own kind before they meet all others.
    open_rows = _unsettled(buckets, groups)
    strays = _best_shared(open_rows.where("component <> largest"), "stray-hubs", "component")
    second = open_rows.alias("own").join(strays.alias("best"), F.col("own.key") == F.col("best.key"))
    second = second.where(F.col("own.component") != F.col("hub.component")).where(_may_link("own", "hub"))
    links = save_table(_confirmed(second.select(F.col("own.node").alias("a"), F.col("hub.node").alias("b")).distinct(), sets), "stray-links")
    groups = connected_components(groups.toDF("a", "b").unionAll(links))

    more = save_table(_confirmed(_open_pairs(_unsettled(buckets, groups), classes, sets), sets), "other-links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionAll(more))
    placed = save_table(classes.join(groups, "node", "left").select(*same_set, "doc_id", "text_hash", F.coalesce("component", "node").alias("component")), "placed-classes")
    firsts = save_table(placed.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")), "first-texts")
    of_class = placed.join(firsts, "component").select(*same_set, "first")
    linked = F.col("doc_id").isNotNull() & F.col("first").isNotNull()
    return sketches.join(of_class, same_set, "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(linked, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (~linked | (F.struct("doc_id", "text_hash") == F.col("first"))).alias("stands"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document is in, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
