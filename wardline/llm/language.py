"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted, hashed character
1- to 3-grams.  Document frequencies come from all labelled documents and are
added up by Spark; the regression itself is trained on a bounded sample; then a
temperature is fitted on sampled documents that training has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.linear import SLOTS, LinearModel, calibrate, ngram_counts, train

UNDETERMINED = "und"
# Labelled documents that training may use, over all languages.
SAMPLE_DOCUMENTS = 6000
HOLD_BACK = 5  # every fifth sampled document fits the temperature
HASH_RANGE = 1 << 30


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def letter_codes(text: str) -> np.ndarray:
    """Lower-cased letters as code points, each run of anything else as one space; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = _letters()[codes]
    if not letters.any():
        return codes[:0]
    codes = np.where(letters, codes, 32)
    return codes[letters | np.r_[True, letters[:-1]]]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, documents = np.zeros(SLOTS, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            found[ngram_counts(letter_codes(text.as_py() or ""))[0]] += 1
            documents += 1
    slots = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, slots]), pa.array(np.r_[documents, found[slots]])],
                                     names=["slot", "documents"])


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed IDF of every slot over all rows of a one-column table of texts."""
    counts = np.zeros(SLOTS + 1, dtype=np.int64)  # the last one counts the documents themselves
    rows = texts.mapInArrow(_document_counts, "slot long, documents long").groupBy("slot").agg(F.sum("documents"))
    for slot, documents in rows.collect():
        counts[slot] = documents
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


SPARSE = "struct<slots: array<int>, counts: array<int>>"


def sparse_column(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """N-gram counts of several texts as an Arrow column of type ``SPARSE``."""
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([part[i].astype(np.int32) for part in found], kind) for i in (0, 1)],
                                      names=["slots", "counts"])


def sparse_examples(column: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The slots and counts of each row of a ``SPARSE`` column, as views of its buffers."""
    found = []
    for chunk in column.chunks:
        slots, counts = chunk.field("slots"), chunk.field("counts")
        bounds = slots.offsets.to_numpy()
        shift = counts.offsets[0].as_py() - bounds[0] if len(chunk) else 0
        slots, counts = slots.values.to_numpy(), counts.values.to_numpy()
        found += [(slots[a:b], counts[a + shift:b + shift]) for a, b in zip(bounds[:-1], bounds[1:])]
    return found


def _sparse_counts(texts: pa.Array) -> pa.Array:
    return sparse_column([ngram_counts(letter_codes(t.as_py() or "")) for t in texts])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    model: LinearModel | None

    def predict(self, text: str | None) -> tuple[str, float]:
        codes = letter_codes(text or "")
        if self.model is None or not len(codes):
            return UNDETERMINED, 0.0
        chances = self.model.probabilities(*ngram_counts(codes))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn the languages of ``labelled`` (``text, lang``).

    Rows with a null language or text are left out.  The sample is drawn by a
    hash of the text (so copies of a text count once), an equal number per
    language where there are enough, and never exceeds ``sample_documents``.  Without labelled rows every text is
    undetermined.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    draw = F.pmod(F.xxhash64("text"), F.lit(HASH_RANGE))
    drawn = (labelled.select("lang", draw.alias("draw")).groupBy("lang")
             .agg(F.count_distinct("draw").alias("texts"), F.min("draw").alias("lowest")).collect())
    if not drawn:
        return LanguageModel([], None)
    languages = sorted(row["lang"] for row in drawn)
    idf = inverse_document_frequencies(labelled.select("text"))
    # A language's sample has the texts drawn below this, and at least the one drawn lowest.
    share = F.create_map(*[F.lit(x) for row in drawn for x in (row["lang"], max(
        row["lowest"] + 1, min(HASH_RANGE, int(HASH_RANGE * sample_documents / len(languages) / row["texts"]) + 1)))])
    sample = (labelled.withColumn("draw", draw).where(F.col("draw") < share[F.col("lang")])
              .dropDuplicates(["draw", "lang"]).select("lang", "draw", arrow_udf(_sparse_counts, SPARSE)("text").alias("n"))
              .orderBy("draw", "lang").limit(sample_documents).toArrow())
    labels = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()])
    examples = sparse_examples(sample["n"])
    held = np.arange(len(labels)) % HOLD_BACK == HOLD_BACK - 1
    fitted = train([e for e, h in zip(examples, held) if not h], np.eye(len(languages))[labels[~held]], idf)
    return LanguageModel(languages, calibrate(fitted, [e for e, h in zip(examples, held) if h], labels[held]))


def predicted_language(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """``struct<lang, score>``: the likeliest language and its calibrated probability.

    A null text or one without letters gets ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    return predict(text)


def _has_letters(texts: pa.Array) -> pa.Array:
    return pa.array([len(letter_codes(t.as_py() or "")) > 0 for t in texts], pa.bool_())


def drop_undetermined(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that have a language; all columns stay.

    Null texts and texts without letters have none.  A model that has learned no
    language can't name one, so it drops only these as well.
    """
    text = docs[text_col]
    return docs.where(predicted_language(docs, model, text)["lang"] != UNDETERMINED if model.languages else arrow_udf(_has_letters, "boolean")(text))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with the identified language in ``lang_col``, without the rows that have none; no other column changes.

    What the column held before may be null or wrong, so it is replaced.  A model that
    has learned no language leaves it as it is, and then only texts without letters go.
    """
    if not model.languages:
        return drop_undetermined(docs, model, text_col)
    found = docs.select("*", F.array(predicted_language(docs, model, docs[text_col])).alias("_identified"))
    # Taken out of a generator, the prediction is made once for the filter and the column.
    rows = found.select(*[docs[c] for c in docs.columns if c != lang_col], F.inline("_identified").alias("_language", "_score"))
    return rows.where(F.col("_language") != UNDETERMINED).select(
        *[F.col("_language").alias(c) if c == lang_col else docs[c] for c in docs.columns])
