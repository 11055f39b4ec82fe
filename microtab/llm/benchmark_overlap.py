"""Find passages of benchmark items in documents.

The search looks for many word patterns at once after Wu and Manber. Words
are the letters of its alphabet and a block is two neighbouring words. The
shift table says how far the window may jump when it ends with a given block;
a block that ends no pattern and lies in none lets it jump nearly a whole
window. Where the shift is zero, the block selects a short bucket of patterns,
and comparing the words themselves confirms an occurrence. Most of a text is
never looked at.

Documents stay where they are: the patterns travel to them, a bounded share
of the benchmark at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.llm.corpus import read_documents, save_table
from microtab.sources.tables import read_table

#: Words in a pattern. An item with fewer words is one pattern.
WINDOW = 10
#: Characters of benchmark text sent to the tasks at a time.
SHARE_CHARS = 8_000_000

#: What each byte of a text becomes: letters in lower case, digits and all
#: bytes of non-ASCII characters as they are, and everything else a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FOUND = "struct<n_words:bigint,starts:array<int>,ends:array<int>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.longest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, self.longest), length - end)
            self.buckets[pattern[-self.block:]].append((list(pattern), items))

    def occurrences(self, words: list[bytes]) -> Iterable[tuple[int, set[str]]]:
        """Start of each occurrence, and the items that have the pattern."""
        shifts, longest, block, length = self.shifts, self.longest, self.block, self.length
        end, last = length, len(words)
        while end <= last:
            suffix = tuple(words[end - block:end])
            shift = shifts.get(suffix, longest)
            if shift:
                end += shift
                continue
            start = end - length
            for pattern, items in self.buckets[suffix]:
                if words[start] == pattern[0] and words[start:end] == pattern:
                    yield start, items
            end += 1


def searches(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> list[PatternSearch]:
    """Tables for the windows of ``items``, pairs of id and text; one for each length that occurs."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][words[start:start + length]].update([] if item_id is None else [item_id])
    return [PatternSearch(length, patterns) for length, patterns in sorted(by_length.items())]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _search_udf(tables: list[PatternSearch]):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, known in zip(texts, before):
            words = words_of(text.as_py())
            known = known.as_py() or {"starts": [], "ends": [], "items": []}
            spans, items = list(zip(known["starts"], known["ends"])), set(known["items"])
            for table in tables:
                for start, of in table.occurrences(words):
                    spans.append((start, start + table.length))
                    items |= of
            spans = merged(spans)
            rows.append({"n_words": len(words), "starts": [s for s, _ in spans], "ends": [e for _, e in spans], "items": sorted(items)})
        kind = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return search


def find_benchmark(docs: DataFrame, benchmark: DataFrame, into: str = "found", window: int = WINDOW) -> DataFrame:
    """Add to each document which of its words occur in benchmark windows.

    The new column ``into`` has the number of words, the starts and ends of the
    word spans hit, and the ids of the items found. A null text has no words,
    and an item without words is never found; an item without an id counts for
    the spans alone. The benchmark is cut into shares by a hash of the item, so
    each search table has a bounded size however large the benchmark is; each
    share is one more pass over the texts.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shares = 1 + size // SHARE_CHARS
    docs = docs.withColumn(into, F.lit(None).cast(FOUND))
    for share in range(shares):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shares)) == share).toLocalIterator()
        docs = docs.withColumn(into, _search_udf(searches((r[0], r[1]) for r in rows))(F.col("text"), F.col(into)))
        if shares > 1:  # stored, so that driver and tasks hold the tables of one share at a time
            docs = save_table(docs, "benchmark-found")
    return docs


def ids_digest(ids):
    return F.sha2(F.array_join(ids, ","), 256)


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    benchmark = read_table(spark, folder, "benchmark", ["item_id", "text"])
    found = find_benchmark(read_documents(spark, folder), benchmark)
    hit = F.aggregate(F.arrays_zip("found.starts", "found.ends"), F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"), F.col("found.items").alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        ids_digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )

