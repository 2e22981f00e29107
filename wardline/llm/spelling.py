"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  For every word of the vocabulary all deletions and replacements are
generated (an insertion is the deletion of the other word) and probed against
Bloom filters of the vocabulary.  The filters are sharded by word length, so a
probe only meets words it can equal, and all bits of a word lie in one 64-bit
block, so it costs one memory access.  Only the edits that a filter passes are
shuffled to an exact join with the vocabulary, which removes false positives.

The filters of one pass have a fixed largest size.  A vocabulary that needs more is
dealt into parts by hash, one pass each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import stored

# Latin letters with the accented ones of the Latin-1 block; every letter fits one byte.
WORD = re.compile("[a-zÀ-ÿ]+")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint64)

LONGEST_SHARD = 48  # longer words share one filter
BITS_PER_WORD = 24
BITS_SET = 5
LARGEST_FILTER_BYTES = 32 << 20
COUNTED_WORDS = 200_000  # distinct words that a task counts before it hands them on
PROBES_PER_STEP = 1 << 20


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs (``word, n``); A-Z are lower-cased, other letters stay as they are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                               names=["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update(WORD.findall((text.as_py() or b"").lower().decode()))
                if len(seen) > COUNTED_WORDS:
                    yield handed_on()
        yield handed_on()

    return (docs.select(F.col(text_col)).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _weights(length: int) -> np.ndarray:
    """Odd weights of the letter positions: a word's key is its weighted sum of letters."""
    powers = np.full(length, 0x9E3779B97F4A7C15, dtype=np.uint64)
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


def _letters(words: list[str], length: int) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(-1, length).astype(np.uint64)


class VocabularyFilter:
    """Blocked Bloom filters of one part of a vocabulary, one for each word length."""

    def __init__(self, words_per_length: dict[int, int], part: int = 0, parts: int = 1):
        self.part, self.parts = np.uint64(part), np.uint64(parts)
        blocks = np.zeros(LONGEST_SHARD + 1, dtype=np.int64)
        for length, n in words_per_length.items():
            blocks[min(length, LONGEST_SHARD)] += n
        self.size = -(-blocks * BITS_PER_WORD // (64 * parts))
        self.start = np.cumsum(self.size) - self.size
        self.blocks = np.zeros(int(self.size.sum()), dtype=np.uint64)

    def places(self, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each key belongs to this part, and its block and bits."""
        shard = min(length, LONGEST_SHARD)
        mixed = _mixed(keys)
        block = ((mixed >> np.uint64(32)) * np.uint64(self.size[shard]) >> np.uint64(32)).astype(np.int64) + self.start[shard]
        bits = np.zeros_like(mixed)
        for i in range(BITS_SET):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
        mine = np.ones(mixed.shape, dtype=bool) if self.parts == 1 else _mixed(mixed) % self.parts == self.part
        return mine, block, bits

    def may_hold(self, keys: np.ndarray, length: int) -> np.ndarray:
        if length < 1 or not self.size[min(length, LONGEST_SHARD)]:
            return np.zeros(keys.shape, dtype=bool)
        mine, block, bits = self.places(keys, length)
        return mine & (self.blocks[block] & bits == bits)


def _by_length(words: list[str]) -> Iterator[tuple[int, list[int]]]:
    """Positions of the words of each length, at most as many as one step can probe."""
    lengths: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        lengths.setdefault(len(word), []).append(i)
    for length, rows in lengths.items():
        step = max(1, PROBES_PER_STEP // (len(LETTERS) + length))
        yield from ((length, rows[i:i + step]) for i in range(0, len(rows), step))


def build_filter(vocabulary: DataFrame, words_per_length: dict[int, int], part: int, parts: int) -> VocabularyFilter:
    """The filter of one part of ``vocabulary.word``; its bits are set and merged by Spark."""
    found = VocabularyFilter(words_per_length, part, parts)
    layout = VocabularyFilter({}, part, parts)
    layout.size, layout.start = found.size, found.start  # tasks need no room for the bits

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for length, rows in _by_length(words):
                keys = (_letters([words[i] for i in rows], length) * _weights(length)).sum(axis=1, dtype=np.uint64)
                mine, block, bits = layout.places(keys, length)
                yield pa.RecordBatch.from_arrays([pa.array(block[mine]), pa.array(bits[mine].view(np.int64))], names=["block", "bits"])

    merged = (vocabulary.select("word").mapInArrow(set_bits, "block long, bits long")
              .groupBy("block").agg(F.expr("bit_or(bits)").alias("bits")).toArrow())
    found.blocks[merged["block"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return found


def possible_neighbours(words: list[str], length: int, bloom: VocabularyFilter) -> Iterator[tuple[int, str]]:
    """Edits of words of one length that the filter passes, as (position of the word, edited word).

    A replacement is tried only by a later letter, and of a run of equal letters
    only the last is deleted, so two near words meet exactly once.
    """
    letters = _letters(words, length)
    weights = _weights(length)
    terms = letters * weights
    keys = terms.sum(axis=1, dtype=np.uint64)
    # The letters behind a deleted one move one position to the front.
    moved = np.zeros_like(terms)
    moved[:, 1:] = letters[:, 1:] * weights[:-1]
    before = np.zeros(len(words), dtype=np.uint64)
    after = moved.sum(axis=1, dtype=np.uint64)
    for i in range(length):
        after = after - moved[:, i]
        last_of_run = letters[:, i] != letters[:, i + 1] if i + 1 < length else np.ones(len(words), dtype=bool)
        for row in np.flatnonzero(bloom.may_hold(before + after, length - 1) & last_of_run):
            yield int(row), words[row][:i] + words[row][i + 1:]
        before = before + terms[:, i]
        replaced = (keys - terms[:, i])[:, None] + (LETTERS * weights[i])[None, :]
        passed = bloom.may_hold(replaced, length) & (LETTERS[None, :] > letters[:, i, None])
        for row, letter in zip(*np.nonzero(passed)):
            yield int(row), words[row][:i] + chr(int(LETTERS[letter])) + words[row][i + 1:]


def near_words(vocabulary: DataFrame, largest_filter_bytes: int = LARGEST_FILTER_BYTES) -> DataFrame:
    """All pairs of near words, each once: ``word, n, near, near_n``."""
    lengths = {r[0]: r[1] for r in vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST_SHARD))).count().collect()}
    parts = max(1, -(-sum(lengths.values()) * BITS_PER_WORD // (8 * largest_filter_bytes)))
    found = None
    for part in range(parts):
        shared = vocabulary.sparkSession.sparkContext.broadcast(build_filter(vocabulary, lengths, part, parts))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, counts = batch.column(0).to_pylist(), batch.column(1)
                for length, rows in _by_length(words):
                    hits = list(possible_neighbours([words[i] for i in rows], length, shared.value))
                    at = pa.array([rows[i] for i, _ in hits], pa.int64())
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(at), counts.take(at), pa.array([w for _, w in hits], pa.string())],
                                                     names=["word", "n", "near"])

        passed = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        found = passed if found is None else found.union(passed)
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the end: ``word, root``.  Every pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-forms")


def spelling_forms(docs: DataFrame, shortest: int = 6, fewest: int = 5, times_as_common: int = 5, text_col: str = "text",
                   largest_filter_bytes: int = LARGEST_FILTER_BYTES) -> DataFrame:
    """The usual form of every word of at least ``shortest`` letters that occurs ``fewest`` times or more.

    Returns one row per word: ``word``, ``n`` (occurrences), ``n_near`` (near
    words), ``form`` with ``form_n`` (the commonest near word, if it occurs at least
    ``times_as_common`` times as often, else null; of equally common ones the first
    in code-point order) and ``root`` (where following forms ends; the word itself
    if it has none).

    Null and empty texts have no words, repeated rows count each time, and an
    empty table gives no rows.
    """
    vocabulary = stored(word_counts(docs, text_col).where((F.length("word") >= shortest) & (F.col("n") >= fewest)), "vocabulary")
    pairs = near_words(vocabulary, largest_filter_bytes)
    one, other = F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    commonest = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = (pairs.select(F.inline(F.array(one, other))).groupBy("word")
            .agg(F.count("near").alias("n_near"), commonest.alias("best")))
    common = -F.col("best.order") >= times_as_common * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")), "spelling")
    roots = last_forms(words.where(F.col("form").isNotNull()))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
