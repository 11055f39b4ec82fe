"""Encode texts as SentencePiece ids and decode them again.

Words are encoded as a relation. Every substring of a word that is no longer
than the longest piece is joined to the table of pieces; the matches are the
edges of the word's lattice. Grouped by word, they are folded into one path by
a higher-order aggregate. The model is a BPE model, whose encoding is the path
that joins the best-ranked neighbours first. That is another path than the one
with the largest sum of scores, so the fold follows the ranks.

Each distinct word is encoded once. The commonest words travel to the texts as
a table of bounded size. All others meet their texts in groups of documents:
a word keeps the numbers of the groups that hold it, and its pieces are sent
there. Words too long for the fold are merged by the same rule where their text
lies, and characters that no piece has are spelled as bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

from microtab.llm.corpus import bounded_sample, read_documents, save_table

SPACE = "▁"
#: Words in the table that travels to the texts, and the documents that they are counted in.
COMMON_WORDS = 200_000
COUNTED_DOCUMENTS = 20_000
#: Partitions for a table of words that isn't larger than that.
ENCODED_PARTS = 32
#: Characters of text in a group of documents, on average.
GROUP_CHARS = 2_000_000
#: Words that a task holds before it passes them on.
HELD_WORDS = 100_000
#: Characters of the longest word that is folded: its cuts are the bits of one number.
LONGEST_FOLDED = 60
#: Bytes of text that are encoded at a time.
PORTION = 2_000_000

#: Keys that a task collects lists for before it turns to sorting them.
UNSORTED_KEYS = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

#: No piece goes on over a space mark or a line break, so texts can be cut before them.
WORD = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")


@dataclass(frozen=True)
class Pieces:
    """Pieces of text with id and rank score, ids of the 256 byte pieces, and the bytes that each id stands for."""

    ids: dict[str, int]
    scores: dict[str, float]
    of_byte: list[int]
    spelled: list[bytes]


def read_pieces(model_file: str) -> Pieces:
    """Read the vocabulary of a BPE model with byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, scores, of_byte, spelled = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            of_byte[int(piece[3:5], 16)] = i
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            spelled.append(piece.replace(SPACE, " ").encode())
    if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in ids):
        raise ValueError("this model has pieces that go on over a space or a line break")
    return Pieces(ids, scores, of_byte, spelled)


def split_words(text: str | None) -> list[str]:
    """The words of ``text`` in order, with empty ones between some of them."""
    if not text:
        return []
    if text[0] == " " or "  " in text or SPACE in text or "\0" in text:
        return WORD.findall(SPACE + text.replace(" ", SPACE))
    marked = SPACE + text.replace(" ", "\0" + SPACE).replace("\n", "\0\n\0")  # the same words, found faster
    return marked.split("\0")


def words_of(text: str | None) -> list[str]:
    return [word for word in split_words(text) if word]


def _joined_from_two(piece: str, ranks: dict[str, int]) -> bool:
    """Whether joining by rank has left ``piece`` in two parts when its own turn comes."""
    n, cuts = len(piece), set(range(len(piece) + 1))
    spans = [(i, j) for i in range(n - 1) for j in range(i + 2, n + 1) if piece[i:j] in ranks]
    for i, j in sorted(spans, key=lambda span: (ranks[piece[span[0]:span[1]]], span)):
        if j - i == n:
            break
        if i in cuts and j in cuts:
            cuts.difference_update(range(i + 1, j))
    return len(cuts) == 3


def joinable_pieces(pieces: Pieces) -> list[tuple[str, int, int]]:
    """Piece, length and rank, best first, of all pieces longer than a character.

    A piece that its parts don't always reach in order of rank gets rank -1: a
    single pass over the edges can't tell when to join it.
    """
    order = {score: rank for rank, score in enumerate(sorted(set(pieces.scores.values()), reverse=True))}
    ranks = {piece: order[score] for piece, score in pieces.scores.items() if len(piece) > 1}
    return [(piece, len(piece), rank if _joined_from_two(piece, ranks) else -1) for piece, rank in ranks.items()]


def _fold(edges: Column) -> Column:
    """The cuts that are left in a word, as bits, after each edge in order of rank has joined what lies between its ends."""
    one = F.lit(1).cast("long")

    def shifted(bits: Column, by: Column) -> Column:
        return F.call_function("shiftleft", bits, by.cast("int"))

    def step(cuts: Column, edge: Column) -> Column:
        start, reach = F.shiftright(edge, 6).bitwiseAND(63), shifted(one, edge.bitwiseAND(63))
        return F.when(F.bitwise_not(cuts).bitwiseAND(shifted(reach + 1, start)) == 0, cuts.bitwiseAND(F.bitwise_not(shifted(reach - 2, start)))).otherwise(cuts)

    return F.aggregate(edges, F.lit(-1).cast("long"), step)


def by_word(words: DataFrame, parts: int | None = None) -> DataFrame:
    """Spread ``words``. A few bytes of them make much work, so partitions are many and not merged by their size."""
    return words.repartition(parts or 4 * int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")


def cut_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Return word, groups and parts for each row of ``words``, which has word and groups; words must be distinct.

    ``parts`` is the word with a NUL between its pieces. Words that hold one,
    are a single character or have more than ``LONGEST_FOLDED`` are left out.
    """
    rows = [("", 0, None), *joinable_pieces(pieces)]
    table = words.sparkSession.createDataFrame(rows, "piece string, size int, rank int").withColumn("hash", F.xxhash64("piece"))
    longest = max(2, *(size for _, size, _ in rows))
    folded = words.where(F.length("word").between(2, LONGEST_FOLDED) & ~F.contains("word", F.lit("\0")))
    # Start 0 is no place in the word: its row meets the empty piece and carries the groups past the join.
    starts = folded.select("word", "groups", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    carries = F.col("start") == 0
    rests = starts.select("word", F.when(carries, F.col("groups")).alias("groups"), "start", F.substring("word", F.col("start"), F.lit(longest)).alias("rest"))
    sizes = F.when(carries, F.array(F.lit(0))).otherwise(F.sequence(F.lit(2), F.length("rest")))
    spans = rests.select("word", "groups", "start", "rest", F.explode(sizes).alias("span"))
    # Numbers are looked up faster than text; the text is compared where they agree.
    met = spans.withColumn("hash", F.xxhash64(F.substring("rest", F.lit(1), F.col("span")))).join(F.broadcast(table), "hash").where(F.startswith("rest", "piece"))
    edge = F.col("rank").cast("long") * 4096 + F.col("start") * 64 + F.col("size")
    lattice = met.groupBy("word").agg(F.flatten(F.collect_list("groups")).alias("groups"), F.sort_array(F.collect_list(edge)).alias("edges"))
    lattice = lattice.where(F.coalesce(F.get("edges", F.lit(0)), F.lit(0)) >= 0)

    @F.arrow_udf(StringType())
    def parts(words: pa.Array, cuts: pa.Array) -> pa.Array:
        found = []
        for word, bits in zip(words.to_pylist(), cuts.to_pylist()):
            at = [i for i in range(len(word) + 1) if bits >> i + 1 & 1]
            found.append("\0".join([word[i:j] for i, j in zip(at, at[1:])]))
        return pa.array(found, pa.string())

    return lattice.select("word", "groups", parts("word", _fold(F.col("edges"))).alias("parts"))


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Return word and ids for the rows of ``words`` that ``cut_words`` returns."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(parts: pa.Array) -> pa.Array:
        return pa.array([_ids(p.split("\0"), pieces) for p in parts.to_pylist()], pa.list_(pa.int32()))

    nowhere = words.withColumn("groups", F.array().cast("array<int>"))
    return cut_words(by_word(nowhere, ENCODED_PARTS), pieces).select("word", ids("parts").alias("ids"))


def _ids(parts: list[str], pieces: Pieces) -> list[int]:
    try:
        return [pieces.ids[p] for p in parts]
    except KeyError:  # a character that no piece has
        return [x for p in parts for x in ([pieces.ids[p]] if p in pieces.ids else (pieces.of_byte[b] for b in p.encode("utf-8", "replace")))]


def merge_word(word: str, pieces: Pieces) -> list[int]:
    """Ids of one word of any length: the best pair of neighbours that is a piece is joined first."""
    parts, scores = list(word), pieces.scores
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    pairs = [(-scores[p], i, p) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in scores]
    heapify(pairs)
    while pairs:
        _, i, pair = heappop(pairs)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != pair:
            continue  # one of the two has been joined with another since
        parts[i], parts[j], after[i] = pair, "", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < len(parts) and (p := parts[left] + parts[after[left]]) in scores:
                heappush(pairs, (-scores[p], left, p))
    return _ids([p for p in parts if p], pieces)


def id_code(pieces: Pieces) -> str:
    """The array type of the smallest numbers that hold every id."""
    return "H" if len(pieces.spelled) <= 1 << 16 else "i"


def short_ids(pieces: Pieces) -> Callable[[str], Column]:
    """An Arrow UDF from words with a NUL between their pieces to the bytes of their ids."""
    code = id_code(pieces)

    @F.arrow_udf(BinaryType())
    def ids(parts: pa.Array) -> pa.Array:
        return pa.array([array(code, _ids(p.split("\0"), pieces)).tobytes() for p in parts.to_pylist()], pa.binary())

    return ids


class CommonWords:
    """The commonest words with their ids: an Arrow table on the driver and on its way, a dictionary once a task asks for it.

    As Python objects they take many times the memory, which the driver would hold for as long as the texts are encoded.
    """

    def __init__(self, table: pa.Table):
        """``table`` has word and ids."""
        self.table = table

    @cached_property
    def ids(self) -> dict[str, bytes]:
        """Ids of each word as 32-bit bytes."""
        lists = self.table["ids"].combine_chunks()
        ids, borders = lists.values.to_numpy().tobytes(), (lists.offsets.to_numpy() * 4).tolist()
        return {word: ids[i:j] for word, i, j in zip(self.table["word"].to_pylist(), borders, borders[1:])}


class WordMemory(dict):
    """Ids, as 32-bit bytes, of the common words and of those that were found for a group of documents."""

    def __init__(self, common: dict[str, bytes], found: pa.ChunkedArray, pieces: Pieces):
        """``found`` has the ids of words as ``short_ids`` returns them."""
        super().__init__(common)
        self.pieces, self[""] = pieces, b""
        marked, code = [x.replace(b" ", SPACE.encode()) for x in pieces.spelled], id_code(pieces)
        for chunk in found.chunks:
            for word in chunk.to_pylist():
                ids = array(code, word)
                self[b"".join([marked[i] for i in ids]).decode()] = array("i", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        """A single character, or a word that can't be folded."""
        self[word] = array("i", merge_word(word, self.pieces)).tobytes()
        return self[word]

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, split_words(text)))


def common_words(docs: DataFrame, pieces: Pieces) -> CommonWords:
    """The commonest words in a sample of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
                if len(counts) >= HELD_WORDS:
                    yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
                    counts.clear()
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = bounded_sample(docs.where("text IS NOT NULL").select("doc_id", "text"), COUNTED_DOCUMENTS).select("text")
    words = counted.mapInArrow(count, "word string, n long").where(F.length("word") <= LONGEST_FOLDED).groupBy("word").agg(F.sum("n").alias("n"))
    words = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word")
    return CommonWords(save_table(encode_words(words, pieces), "common_words", {UNSORTED_KEYS: "100000"}).toArrow())


def other_words(docs: DataFrame, common: CommonWords) -> DataFrame:
    """Return group and word for the words of ``docs``, which has group and text, that can be folded and aren't common."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, words = array("i"), []
            for group, text in zip(batch["group"].to_pylist(), batch["text"]):
                words += [w for w in set(split_words(text.as_py())).difference(common.ids) if 1 < len(w) <= LONGEST_FOLDED and "\0" not in w]
                groups.extend([group] * (len(words) - len(groups)))
                if len(words) >= HELD_WORDS:
                    yield pa.record_batch({"group": pa.array(groups, pa.int32()), "word": pa.array(words, pa.string())})
                    groups, words = array("i"), []
            yield pa.record_batch({"group": pa.array(groups, pa.int32()), "word": pa.array(words, pa.string())})

    return docs.select("group", "text").mapInArrow(find, "group int, word string")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with each text compressed, so that the disk holds less of it while it moves."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            texts = [t.as_py().encode() if t.is_valid else b"" for t in batch["text"]]
            yield pa.record_batch({
                "group": batch["group"], "doc_id": batch["doc_id"], "size": pa.array(map(len, texts), pa.int64()),
                "text": pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
            })

    schema = StructType([docs.schema["group"], docs.schema["doc_id"]]).add("size", "long").add("text", "binary")
    return docs.select("group", "doc_id", "text").mapInArrow(pack, schema)


def portions(texts: pa.Table) -> Iterator[tuple[pa.Table, list[str]]]:
    """Rows of packed ``texts`` in order with their texts, about ``PORTION`` bytes or one longer text at a time."""
    codec, some, size, first = pa.Codec("zstd"), [], 0, 0
    for at, (length, text) in enumerate(zip(texts["size"].to_pylist(), texts["text"]), 1):
        some.append(codec.decompress(text.as_buffer(), length, asbytes=True).decode())
        size += length
        if size >= PORTION or at == len(texts):
            yield texts.slice(first, at - first), some
            some, size, first = [], 0, at


def piece_decoder(pieces: Pieces) -> Callable[[np.ndarray, np.ndarray], list[str]]:
    """A function from the ids of many texts, and the offsets of each text in them, to the texts."""
    sizes = np.array([len(x) for x in pieces.spelled])
    begins, spelled = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(pieces.spelled), np.uint8)

    def decode(ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        size = sizes[ids]
        ends = np.cumsum(size)
        found = spelled[np.repeat(begins[ids] - (ends - size), size) + np.arange(size.sum())].tobytes()
        borders = np.concatenate([[0], ends])[offsets].tolist()
        return [found[i:j].decode("utf-8", "replace")[1:] for i, j in zip(borders, borders[1:])]

    return decode


def default_model() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return doc_id, piece_ids and decoded for each row of ``docs``.

    The ids are those of the SentencePiece library for the same model, and
    ``decoded`` is the text that they stand for. A null text is empty.
    """
    pieces = read_pieces(model_file or default_model())
    common, decode = common_words(docs, pieces), piece_decoder(pieces)
    n_groups = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS + 1
    grouped = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_groups)).cast("int").alias("group"))
    words = by_word(other_words(grouped, common)).groupBy("word").agg(F.array_distinct(F.collect_list("group")).alias("groups"))
    found = save_table(cut_words(words, pieces).select("groups", short_ids(pieces)("parts").alias("ids")), "word_pieces", {UNSORTED_KEYS: "100000"})
    schema = StructType([docs.schema["doc_id"]]).add("piece_ids", ArrayType(IntegerType())).add("decoded", "string")

    def encode(texts: pa.Table, found: pa.Table) -> pa.Table:
        memory, done = WordMemory(common.ids, found["ids"], pieces), []
        for rows, some in portions(texts):
            encoded = [memory.encode(text) for text in some]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
            ids = np.frombuffer(b"".join(encoded), np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
            done.append(pa.table({"doc_id": rows["doc_id"], "piece_ids": lists, "decoded": pa.array(decode(ids, offsets), pa.string())}))
        return pa.concat_tables(done)

    sent = found.select(F.explode("groups").alias("group"), "ids")
    return packed(grouped).groupBy("group").cogroup(sent.groupBy("group")).applyInArrow(encode, schema)


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, with a digest of the text that they decode to."""
    encoded = encode_documents(read_documents(spark, folder))
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.sha2("decoded", 256).alias("decoded_sha256"))
