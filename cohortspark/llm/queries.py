"""Entry points that run each operator with its production settings on the full tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size, when

from cohortspark.llm.conversations import repair_conversations, explode_repaired_turns
from cohortspark.llm.domains import DomainClassifier, fit_domain_classifier
from cohortspark.llm.extraction import extract_main_text
from cohortspark.llm.fingerprints import with_fingerprint
from cohortspark.llm.frames import sample_labelled_documents
from cohortspark.llm.lexical_search import search_top_k
from cohortspark.llm.licenses import with_licenses
from cohortspark.llm.mixing import fit_mixture, warn_of_shortfalls, with_mixing_rates
from cohortspark.llm.near_duplicates import find_near_duplicate_groups
from cohortspark.llm.paragraphs import remove_duplicate_paragraphs
from cohortspark.llm.piece_vocabulary import load_vocabulary
from cohortspark.llm.pieces import with_tokens
from cohortspark.llm.quality import with_quality
from cohortspark.llm.repeats import with_repeats_removed
from cohortspark.llm.similarity import SimilarityConfig
from cohortspark.llm.tables import read_table
from cohortspark.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from cohortspark.llm.vector_search import top_k_inner_products, quantise_embedding

# Target token share per domain: high-quality text by language, and low-quality text in any language.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.12, LOW_QUALITY: 0.04}

# A 50-word passage is about 300 bytes and is rarely shorter than this.
PASSAGE_BYTES = 250


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Return a predicate for the third of document ids held out from toxicity model training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the folder's labelled documents, excluding the holdout set."""
    return fit_toxicity(
        _read_texts(spark, folder),
        read_table(spark, folder, "labels").filter(~is_held_out()),
    )


def domain_classifier(
    spark: SparkSession, folder: str, max_labelled_rows: int = 1_000_000
) -> DomainClassifier:
    """Train a classifier for the domains in `DOMAIN_WEIGHTS` on at most `max_labelled_rows` labelled documents."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    labelled = sample_labelled_documents(
        docs, labels, "quality", max_labelled_rows
    ).withColumn("domain", domain)
    return fit_domain_classifier(labelled, list(DOMAIN_WEIGHTS))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license notices in each document."""
    return with_licenses(_read_texts(spark, folder)).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics for each document and apply the quality rules."""
    return with_quality(_read_texts(spark, folder)).drop("text")


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sampling rates and copy counts that rebalance the corpus to `DOMAIN_WEIGHTS` at its current size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixture = fit_mixture(docs, domain_classifier(spark, folder), DOMAIN_WEIGHTS)
    warn_of_shortfalls(mixture)
    return with_mixing_rates(docs, mixture).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document."""
    return with_fingerprint(_read_texts(spark, folder)).drop("text")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on four-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(
        _read_texts(spark, folder), SimilarityConfig(shingle_words=4)
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    docs = _read_texts(spark, folder).withColumn("held_out", is_held_out())
    return with_toxicity(docs, train_toxicity_model(spark, folder)).drop("text")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones, and report the removals for each document."""
    return remove_duplicate_paragraphs(_read_texts(spark, folder)).select(
        "doc_id",
        col("kept_text").alias("text"),
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        "removed_spans",
        "first_seen_in",
        "short_copy_spans",
    )


def document_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all 400-byte substrings that are repeated in the corpus, and hash each document's remaining bytes.

    Many 50-word passages are too short to be removed, so `n_repeated` counts the bytes in repeats of 250 bytes or more.
    """
    return with_repeats_removed(
        _read_texts(spark, folder), min_bytes=400, report_from=PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated",
    )


def document_tokens(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    return with_tokens(_read_texts(spark, folder), load_vocabulary(model_path)).drop(
        "text"
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the top 5 inner products with each one whose id is a multiple of `query_every`."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise_embedding("embedding").alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_inner_products(vectors, queries, k=5)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 20 matching documents for each benchmark item to identify possible contamination."""
    items = read_table(spark, folder, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    return search_top_k(_read_texts(spark, folder), items, k=20).withColumnRenamed(
        "query_id", "item_id"
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's turns after repairing its role order with minimum-cost edits."""
    return explode_repaired_turns(
        repair_conversations(read_table(spark, folder, "conversations"))
    )
