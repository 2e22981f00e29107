"""The corpus operators applied to a folder of Parquet tables.

Each function takes ``(spark, root)``; ``root`` holds ``documents`` (doc_id,
text, lang, source), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text).  The operators' own results are richer; these return one flat
row per document or page, with digests in place of long lists and texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (chat, decontaminate, exact_dedup, hard_negatives, language, licenses, minhash, mixing, page_text, quality,
                          simhash, spelling)
from wardline.sources.tables import read_table

# Documents are dealt into four folds by id; this one is held out when languages are learned.
FOLDS, HELD_OUT_FOLD = 4, 2


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: words, hit words, items found and the verdict."""
    found = decontaminate.benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of the text under the loss mask, read back from the formatted text."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chat.format_conversations(turns)
            .select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                    chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in the documents, with the wording that differs from the template."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from heuristic votes."""
    return quality.quality_scores(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them takes no part in learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    model = language.train_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.predicted_language(docs, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix to target shares takes from every document."""
    return mixing.mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(read_table(spark, root, "pages"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents and the one of each text that stays."""
    return exact_dedup.find_duplicates(read_table(spark, root, "documents"))


def contrastive_negatives(vectors: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives for the vectors whose id is divisible by ``every``, searched among all."""
    return hard_negatives.mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % every == 0))


def word_forms(docs: DataFrame) -> DataFrame:
    """The usual spelling of every word of at least six letters that occurs five times or more."""
    return spelling.spelling_forms(docs).select("word", "form", "root", "n", "n_near", "form_n")


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return minhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, percent=85)
