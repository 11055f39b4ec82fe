"""Find passwords, keys and tokens in texts.

Each task indexes its documents a block at a time: for every trigram that some
rule needs, the documents of the block that hold it. What a rule needs is
derived from its regular expression as a Boolean query over trigrams.
Intersecting and uniting the postings leaves the few documents that can match,
and the expression itself is run on those alone. A rule without any mandatory
trigram, such as a run of hexadecimal digits, scans every document.

Blocks lie where their documents do, so no text and no posting is shuffled, and
a lost task is one block to index again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.llm.corpus import read_documents
from microtab.llm.text_arrays import LOWER, Slice, slices

#: A clause holds if all trigrams of one of its alternatives occur; a query is a list of clauses that must all hold.
Clause = frozenset[frozenset[bytes]]

#: Strings followed at once when a pattern branches; beyond that they are cut into trigrams early.
MOST_STRINGS = 64
#: Bytes looked at together while indexing.
STEP = 1 << 20


def _clause(strings: set[str]) -> list[Clause]:
    """The trigrams of each string; nothing if one of them is too short to have any."""
    texts = [s.encode().lower() for s in strings]
    return [frozenset(frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts)] if all(len(t) > 2 for t in texts) else []


def _strings_of(kind, value) -> set[str] | None:
    """All texts that a single part of a pattern can match, if they are few."""
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    return {""} if kind in (op.AT, op.ASSERT, op.ASSERT_NOT) else None


def _walk(parts) -> tuple[set[str] | None, list[Clause]]:
    """All strings that a sequence can match, or else null and the clauses that they fulfil."""
    ends, clauses, whole = {""}, [], True
    for kind, value in parts:
        strings, needed = _strings_of(kind, value), []
        if kind is op.SUBPATTERN:
            strings, needed = _walk(value[-1])
        elif kind is op.BRANCH:
            ways = [_walk(way) for way in value[1]]
            if all(s is not None for s, _ in ways):
                strings = set().union(*(s for s, _ in ways))
            else:
                each = [_clause(s) if s is not None else c for s, c in ways]
                needed = [frozenset().union(*(c[0] for c in each))] if all(each) else []
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, inner = value
            strings, needed = _walk(inner)
            if strings is not None and (least, most) == (0, 1):
                strings = strings | {""}
            elif (least, most) != (1, 1):
                needed = (_clause(strings) if strings is not None else needed) if least else []
                strings = None
        if strings is not None and len(ends) * len(strings) <= MOST_STRINGS:
            ends = {end + s for end in ends for s in strings}
            continue
        clauses += _clause(ends) + (needed if strings is None else _clause(strings))
        ends, whole = {""}, False
    return (ends, []) if whole else (None, clauses + _clause(ends))


def trigram_query(pattern: str) -> list[Clause]:
    """What a text in lower case must hold for ``pattern`` to match; empty if any text might."""
    strings, clauses = _walk(_parser.parse(pattern, re.ASCII))
    return _clause(strings) if strings is not None else clauses


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like and how many characters of ``group`` make it one."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    query: list[Clause] = field(init=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "query", trigram_query(self.pattern))

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of the matches from left to right; one that is too short still takes its place."""
        return [m.span() for m in re.finditer(self.pattern, text, re.ASCII) if len(m[self.group]) >= self.least]


#: In the order in which findings at one place are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("address", r"[a-z][a-z0-9+]*://[^\s/:@]+:[^\s/:@]+@"),
)

FOUND = "array<struct<start:int,`end`:int,kind:string>>"
FOUND_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


class TrigramIndex:
    """For each of some trigrams, the texts of a block that hold it."""

    def __init__(self, trigrams: Iterable[bytes]):
        self.numbers = {trigram: i for i, trigram in enumerate(sorted(set(trigrams)), start=1)}
        self.table = np.zeros(1 << 24, np.min_scalar_type(len(self.numbers)))
        for trigram, i in self.numbers.items():
            self.table[int.from_bytes(trigram)] = i

    def postings(self, part: Slice) -> dict[bytes, np.ndarray]:
        """Ascending numbers of the texts of ``part`` that hold each trigram, upper and lower case alike."""
        pairs = []
        for first in range(0, len(part.data) - 2, STEP):
            codes = LOWER[part.data[first:first + STEP + 2]].astype(np.uint32)
            found = self.table[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
            at = np.flatnonzero(found)
            text = np.searchsorted(part.offsets, first + at, "right") - 1
            inside = first + at + 3 <= part.offsets[text + 1]
            pairs.append(np.unique(found[at][inside].astype(np.int64) * len(part) + text[inside]))
        number, text = np.divmod(np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64), len(part))
        bounds = np.searchsorted(number, np.arange(1, len(self.numbers) + 2))
        return {trigram: text[bounds[i - 1]:bounds[i]] for trigram, i in self.numbers.items()}


def candidates(query: list[Clause], postings: dict[bytes, np.ndarray], texts: int) -> np.ndarray:
    """Texts of a block that fulfil ``query``, by intersecting and uniting postings."""
    left = np.arange(texts)
    for clause in query:
        either = np.zeros(0, np.int64)
        for trigrams in clause:
            both = left
            for trigram in sorted(trigrams, key=lambda t: len(postings[t])):
                both = np.intersect1d(both, postings[trigram], assume_unique=True)
            either = np.union1d(either, both)
        left = either
    return left


@lru_cache(maxsize=4)
def index_for(rules: tuple[Rule, ...]) -> TrigramIndex:
    """The index of the trigrams that ``rules`` need, made once in each Python process."""
    return TrigramIndex(t for rule in rules for clause in rule.query for trigrams in clause for t in trigrams)


def secret_finder(rules: Iterable[Rule] = RULES):
    """A column function that lists the secrets of each text: start, end and kind, by place and then by the order of ``rules``."""
    rules = tuple(rules)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        index = index_for(rules)
        rows: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for part in slices(texts):
            postings = index.postings(part)
            for place, rule in enumerate(rules):
                for i in candidates(rule.query, postings, len(part)):
                    text = part.data[part.offsets[i]:part.offsets[i + 1]].tobytes().decode()
                    rows[part.first + i] += [(start, place, end) for start, end in rule.spans(text)]
        return pa.array([[{"start": s, "end": e, "kind": rules[p].kind} for s, p, e in sorted(row)] for row in rows], FOUND_ARROW)

    return find


def find_secrets(docs: DataFrame, into: str = "secrets", rules: Iterable[Rule] = RULES) -> DataFrame:
    """Add to each document the secrets of its ``text``; all other columns and rows stay as they are.

    Positions count code points, the end is exclusive. Matches of one rule never
    overlap, those of different rules may. A null or empty text has none. A
    column of the name ``into`` is replaced.
    """
    return docs.withColumn(into, secret_finder(rules)(F.col("text")))


def mask_secrets(docs: DataFrame, mask: str = "*", rules: Iterable[Rule] = RULES) -> DataFrame:
    """Replace every character of a secret in ``text`` by the character ``mask``; a null text stays null."""
    rules = tuple(rules)

    @F.arrow_udf("string")
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            pieces, done = [], 0
            for span in spans or []:
                start = max(done, span["start"])
                if span["end"] > start:
                    pieces += [text[done:start], mask * (span["end"] - start)]
                    done = span["end"]
            out.append("".join(pieces) + text[done:] if pieces else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", masked(F.col("text"), secret_finder(rules)(F.col("text"))))


def listed(found: Column) -> Column:
    """Findings as text, kind:start:end joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of the three basic kinds in each document, their digest, and all findings."""
    found = find_secrets(read_documents(spark, folder))
    basic = [rule.kind for rule in RULES[:3]]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, basic),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
