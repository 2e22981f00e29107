"""Text quality without hand-made labels: a weak-label model and a linear scorer.

Several overlapping heuristics vote on every document: good, bad or no opinion.
Spark counts how often each combination of votes occurs in the whole corpus.
Expectation-maximisation over those counts estimates how accurate each
heuristic is and how likely a document with given votes is good.  These
posteriors label a bounded sample, on which a linear scorer over hashed
character shapes is trained; it also judges texts on which no heuristic votes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.language import HASH_RANGE, SPARSE, sparse_column, sparse_examples
from wardline.llm.linear import SLOTS, LinearModel, ngram_counts, train

GOOD, BAD, NO_OPINION = 1, 0, -1
SAMPLE_DOCUMENTS = 6000
EM_STEPS = 200
SHAPE_GRAMS = 4


LETTER, CAPITAL, DIGIT, SENTENCE_END = 1, 2, 4, 8


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every code point, what it counts as; 0 for white space and other symbols."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for code in range(len(kinds)):
        char = chr(code)
        kinds[code] = (LETTER if char.isalpha() else DIGIT if char.isalnum() else 0) | (CAPITAL if char.isupper() else 0)
    kinds[[ord(c) for c in ".!?"]] = SENTENCE_END
    return kinds


def _three_way(value: float, bad_from: float, good_to: float) -> int:
    return BAD if value >= bad_from else GOOD if value <= good_to else NO_OPINION


def votes(text: str | None) -> tuple[int, ...]:
    """The heuristics' votes on one text, in the order of ``HEURISTICS``.

    A null text or one without words is bad to all of them.
    """
    words = (text or "").split()
    if not words:
        return (BAD,) * len(HEURISTICS)
    codes = np.frombuffer(" ".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds = _kinds()[codes]
    starts = np.r_[0, np.flatnonzero(codes == 32) + 1]
    n, size = len(words), len(codes)
    letters, capitals = int((kinds & LETTER > 0).sum()), int((kinds & CAPITAL > 0).sum())
    symbols = int((kinds & (LETTER | DIGIT) == 0).sum()) - (n - 1)
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    ends = int((kinds[np.r_[starts[1:] - 2, size - 1]] & SENTENCE_END > 0).sum())
    bare = int((np.bitwise_or.reduceat(kinds, starts) & (LETTER | DIGIT) == 0).sum())
    return (
        _three_way(capitals / max(1, letters), 0.5, 0.15),
        _three_way(symbols / size, 0.12, 0.05),
        _three_way(repeats / n, 0.15, 0.02),
        _three_way(bare / n, 0.1, 0.01),
        _three_way(1 - len(set(words)) / n, 0.7, 0.4 if n < 500 else 0.6),
        _three_way(1 - letters / size, 0.3, 0.2),
        GOOD if n >= 20 and 0.02 <= ends / n <= 0.25 else BAD if ends / n > 0.5 or (n > 100 and not ends) else NO_OPINION,
    )


HEURISTICS = ("capitals", "symbols", "repeated words", "words without letters", "few different words",
              "share of letters", "sentence ends")


@dataclass(frozen=True)
class WeakLabelModel:
    """``good``: share of good documents; ``chances[h, c, v + 1]``: heuristic h's chance of vote v on class c.

    Having no opinion is a vote like the others: a heuristic that only ever
    speaks up against bad texts says something by its silence too.
    """

    good: float
    chances: np.ndarray

    def posterior(self, ballots: np.ndarray) -> np.ndarray:
        """Probability of good for each row of votes."""
        logs = np.log(np.array([1 - self.good, self.good]))[None, :].repeat(len(ballots), axis=0)
        for h in range(ballots.shape[1]):
            logs += np.log(self.chances[h][:, ballots[:, h] + 1]).T
        logs -= logs.max(axis=1, keepdims=True)
        odds = np.exp(logs)
        return odds[:, 1] / odds.sum(axis=1)


def fit_votes(ballots: np.ndarray, counts: np.ndarray, steps: int = EM_STEPS) -> WeakLabelModel:
    """Estimate the heuristics' accuracies from how often each combination of votes occurs.

    Starts from heuristics that are mostly right when they have an opinion,
    which fixes which class is the good one.
    """
    start = np.array([[0.5, 0.4, 0.1], [0.45, 0.05, 0.5]])  # by class: no opinion, bad, good
    model = WeakLabelModel(0.7, np.repeat(start[None], ballots.shape[1], axis=0))
    for _ in range(steps):
        good = model.posterior(ballots)
        weight = np.stack([(1 - good) * counts, good * counts])
        chances = np.empty_like(model.chances)
        for h in range(ballots.shape[1]):
            cast = np.stack([weight[:, ballots[:, h] == v].sum(axis=1) for v in (NO_OPINION, BAD, GOOD)], axis=1)
            chances[h] = (cast + start * 2) / (cast + start * 2).sum(axis=1, keepdims=True)
        model = WeakLabelModel(float((weight[1].sum() + 1) / (weight.sum() + 2)), chances)
    return model


# Scripts written without spaces: Thai and Lao, Burmese, Khmer, kana, Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
WORD_BREAK = re.compile(f"([{UNSPACED}]{{2}})(?=[{UNSPACED}])")
# Their punctuation, as it is written between spaced words.
PUNCTUATION = str.maketrans({"。": ". ", "、": ", ", "，": ", ", "！": "! ", "？": "? ", "：": ": ", "；": "; ", "「": ' "', "」": '" ',
                             "『": ' "', "』": '" ', "（": " (", "）": ") ", "・": " "})
LETTERS_PER_SIGN = 3
SIGN = re.compile(f"[{UNSPACED}]")


def shape_codes(text: str) -> np.ndarray:
    """Characters by shape: a small letter, a capital, a digit, white space or the ASCII character itself.

    A word that repeats the one before it is written as one mark, so that
    repetition shows in the n-grams.  A sign of a script without spaces stands for
    several letters, so that such texts have the shapes of any other script.
    """
    unspaced = not text.isascii() and SIGN.search(text)
    if unspaced:  # as words of two signs each
        text = WORD_BREAK.sub(r"\1 ", text.translate(PUNCTUATION))
    words = text.split()
    marked = " ".join("\x01" if i and w == words[i - 1] else w for i, w in enumerate(words))
    if unspaced:
        marked = SIGN.sub(lambda sign: sign[0] * LETTERS_PER_SIGN, marked)
    codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    table = np.arange(128, dtype=np.uint32)
    table[97:123], table[65:91], table[48:58] = 97, 65, 48
    return np.where(codes < 128, table[np.minimum(codes, 127)], 97)


def _votes(texts: pa.Array) -> pa.Array:
    return pa.array([votes(t.as_py()) for t in texts], pa.list_(pa.int32()))


def _shape_counts(texts: pa.Array) -> pa.Array:
    return sparse_column([ngram_counts(shape_codes(t.as_py() or ""), SHAPE_GRAMS) for t in texts])


@dataclass(frozen=True)
class QualityModel:
    votes: WeakLabelModel
    scorer: LinearModel | None

    def score(self, text: str | None) -> float:
        """Probability that a text is good; 0 for a null text or one without words."""
        if self.scorer is None or not (text or "").strip():
            return 0.0
        return float(self.scorer.probabilities(*ngram_counts(shape_codes(text), SHAPE_GRAMS))[1])


def train_quality_model(docs: DataFrame, text_col: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit the vote model on all documents and the scorer on a sample of at most ``sample_documents``.

    The sample is drawn by a hash of the text, so copies of a text count once.
    An empty table gives a model that scores every text 0.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    ballots = texts.select(arrow_udf(_votes, "array<int>")("text").alias("votes")).groupBy("votes").count().collect()
    if not ballots:
        return QualityModel(fit_votes(np.zeros((0, len(HEURISTICS)), int), np.zeros(0), steps=1), None)
    counts = np.array([row["count"] for row in ballots])
    weak = fit_votes(np.array([row["votes"] for row in ballots]), counts)
    share = min(HASH_RANGE, int(HASH_RANGE * sample_documents / counts.sum()) + 1)
    draw = F.pmod(F.xxhash64("text"), F.lit(HASH_RANGE))
    sample = (texts.withColumn("draw", draw).where(F.col("text").isNotNull() & (F.col("draw") < share))
              .dropDuplicates(["draw"])
              .select("draw", arrow_udf(_votes, "array<int>")("text").alias("votes"), arrow_udf(_shape_counts, SPARSE)("text").alias("n"))
              .orderBy("draw").limit(sample_documents).toArrow())
    if not sample.num_rows:
        return QualityModel(weak, None)
    good = weak.posterior(np.array(sample["votes"].to_pylist()))
    return QualityModel(weak, train(sparse_examples(sample["n"]), np.stack([1 - good, good], axis=1), np.ones(SLOTS)))


def quality_scores(docs: DataFrame, model: QualityModel | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, score`` (0 to 1) and ``good`` (a score of one half or more)."""
    shared = docs.sparkSession.sparkContext.broadcast(model or train_quality_model(docs, text_col))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return (docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("score"))
            .withColumn("good", F.col("score") >= 0.5))
