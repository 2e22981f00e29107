"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

The patterns are windows of consecutive benchmark words.  The search runs over
words instead of bytes: a table gives, for every block of words that ends a
stretch of the shortest pattern's length, how far the search may skip ahead
because no pattern can end earlier.  Where the shift is zero, the block's
bucket holds the patterns to try, and a direct comparison confirms them.

The search tables hold a bounded number of benchmark words.  A larger benchmark
is searched in several passes over the documents, and the passes' hits are
merged per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.storage import stored

WINDOW_WORDS = 13
BLOCK_WORDS = 3
# Benchmark words per pass: tables of roughly 100 MB in each Python worker.
PASS_WORDS = 200_000
# A document counts as contaminated if at least one word in this many is hit.
WORDS_PER_HIT = 20

# ASCII letters become lower case, every other ASCII character but digits separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and non-ASCII characters; none if null."""
    return (text or b"").translate(_WORD_BYTES).split()


@dataclass
class PatternSearch:
    """Wu-Manber tables over word sequences of at least one word."""

    patterns: dict[tuple, list] = field(default_factory=lambda: defaultdict(list))
    shortest: int = 0
    block: int = 0
    shifts: dict[tuple, int] = field(default_factory=dict)
    buckets: dict[tuple, dict] = field(default_factory=dict)

    def add(self, words: tuple, owner) -> None:
        if owner not in self.patterns[words]:
            self.patterns[words].append(owner)

    def prepare(self) -> "PatternSearch":
        self.patterns = dict(self.patterns)
        self.shortest = min(map(len, self.patterns), default=0)
        self.block = min(BLOCK_WORDS, self.shortest)
        buckets = defaultdict(lambda: defaultdict(set))
        for words in self.patterns:
            for end in range(self.block, self.shortest + 1):
                block = words[end - self.block:end]
                self.shifts[block] = min(self.shortest - end, self.shifts.get(block, self.shortest))
            buckets[words[self.shortest - self.block:self.shortest]][words[:self.shortest]].add(len(words))
        self.buckets = {block: {head: sorted(lengths) for head, lengths in heads.items()}
                        for block, heads in buckets.items()}
        return self

    def find(self, words: list) -> Iterator[tuple[int, int, list]]:
        """Start, end and owners of every occurrence of a pattern."""
        m, b, shifts = self.shortest, self.block, self.shifts
        if not m:
            return
        skip, at, n = m - b + 1, m, len(words)
        while at <= n:
            block = tuple(words[at - b:at])
            shift = shifts.get(block, skip)
            if shift:
                at += shift
                continue
            start = at - m
            for length in self.buckets[block].get(tuple(words[start:at]), ()):
                # A slice cut short by the end of the text may equal a shorter pattern.
                owners = start + length <= n and self.patterns.get(tuple(words[start:start + length]))
                if owners:
                    yield start, start + length, owners
            at += 1


def searches(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW_WORDS,
             pass_words: int = PASS_WORDS) -> Iterator[list[PatternSearch]]:
    """Search tables for the items (id, text), at most ``pass_words`` words of them at a time.

    Whole windows and items shorter than a window get tables of their own, so
    that one short item does not shorten every skip.
    """
    tables, held = [PatternSearch(), PatternSearch()], 0
    for item, text in items:
        words = words_of(text.encode()) if text else []
        for start in range(0, max(1, len(words) - window + 1) if words else 0):
            if held >= pass_words:
                yield [t.prepare() for t in tables if t.patterns]
                tables, held = [PatternSearch(), PatternSearch()], 0
            tables[len(words) < window].add(tuple(words[start:start + window]), item)
            held += 1
    if held:
        yield [t.prepare() for t in tables if t.patterns]


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def _search(tables, text: Column, before: Column) -> Column:
    """Hits of one pass, merged with those of the passes before it."""

    @arrow_udf(FOUND)
    def in_texts(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        n_words, all_spans, all_items = [], [], []
        for text, found in zip(texts.cast(pa.binary()), earlier):
            words, found = words_of(text.as_py()), found.as_py()
            spans = [(s["start"], s["end"]) for s in found["spans"]] if found else []
            items = set(found["items"]) if found else set()
            for table in tables.value:
                for start, end, owners in table.find(words):
                    spans.append((start, end))
                    items.update(o for o in owners if o is not None)
            n_words.append(len(words))
            all_spans.append([{"start": s, "end": e} for s, e in _merged(spans)])
            all_items.append(sorted(items))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(all_spans, pa.list_(span)),
             pa.array(all_items, pa.list_(pa.string()))], names=["n_words", "spans", "items"])

    return in_texts(text, before)


def _passes(docs: DataFrame, benchmark: DataFrame, window: int, pass_words: int) -> Iterator:
    """The benchmark's search tables, sent to the executors one bounded pass at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for tables in searches(items, window, pass_words):
        yield docs.sparkSession.sparkContext.broadcast(tables)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      id_col: str = "doc_id", text_col: str = "text",
                      pass_words: int = PASS_WORDS) -> DataFrame:
    """Where benchmark passages occur in each document.

    benchmark has ``item_id`` and ``text``.  A pattern is a window of
    consecutive item words; an item with fewer words is one pattern, an item
    without words none.  Returns one row per document: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any occurrence), ``spans`` (word ranges),
    ``items`` (sorted ids of the items found; an item with a null id counts
    its words but has no id to list) and ``contaminated`` (at least one word
    in twenty is hit).  A null text has no words.
    """
    none = F.lit(None).cast(FOUND)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), none.alias("found"))
    passes = 0
    for tables in _passes(docs, benchmark, window, pass_words):
        rows = stored(rows, "decontaminate") if passes else rows
        rows = rows.withColumn("found", _search(tables, F.col("text"), F.col("found")))
        passes += 1
    if not passes:
        nothing = docs.sparkSession.sparkContext.broadcast([])
        rows = rows.withColumn("found", _search(nothing, F.col("text"), F.col("found")))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (rows.select("doc_id", "found").select("doc_id", "found.n_words", hit.alias("n_hit"), "found.spans", "found.items")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      text_col: str = "text", pass_words: int = PASS_WORDS) -> DataFrame:
    """The rows of ``docs`` that are not contaminated; all columns stay, whatever their names.

    Judged as in ``benchmark_overlap``.  The rows are neither shuffled nor
    joined: each is judged where it is read.
    """
    row = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    passes = 0
    for tables in _passes(docs, benchmark, window, pass_words):
        row = stored(row, "decontaminate") if passes else row
        row = row.withColumn("found", _search(tables, F.col("row")[text_col], F.col("found")))
        passes += 1
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    clean = F.col("found").isNull() | (hit == 0) | (WORDS_PER_HIT * hit < F.col("found.n_words"))
    return row.where(clean).select("row.*")
