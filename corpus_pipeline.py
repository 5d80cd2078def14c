"""Training corpus pipeline: toxicity filtering, near-duplicate and substring removal, domain mixing, tokenisation.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the labelled documents used to train the models.
All stages but the last preserve the input columns, regardless of their names, and require only `doc_id` and
`text`. Every stage processes texts of any length without truncation and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when
from pyspark.sql.types import IntegerType, LongType

from cohortspark.llm.frames import WORD_PATTERN
from cohortspark.llm.mixing import fit_mixture, resample_corpus, warn_of_shortfalls
from cohortspark.llm.near_duplicates import without_near_duplicates
from cohortspark.llm.piece_vocabulary import load_vocabulary
from cohortspark.llm.pieces import with_tokens
from cohortspark.llm.queries import (
    DOMAIN_WEIGHTS,
    PASSAGE_BYTES,
    domain_classifier,
    train_toxicity_model,
)
from cohortspark.llm.repeats import with_repeats_removed
from cohortspark.llm.tables import read_table
from cohortspark.llm.toxicity import with_toxicity
from cohortspark.operators.staging import materialise

# Target fraction of input tokens to keep in the mixing stage.
TOKEN_BUDGET = 0.7


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the original row in a struct so operator output cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Texts are scored per word regardless of length. Null and empty texts are kept, null ids are allowed, and duplicate
    rows are kept or dropped together. Input columns that share a name with a scoring column are preserved.
    """
    return (
        with_toxicity(_wrap_documents(docs), train_toxicity_model(spark, sf_dir))
        .filter("predicted = 0")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near duplicates.

    Texts are compared in full, and the similarity threshold is inclusive. Exact duplicates are reduced to one row, but
    texts that are null, empty or contain no words are always kept. No column is added or replaced.
    """
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least `PASSAGE_BYTES` bytes, and drop documents this leaves with no words.

    All occurrences are removed from texts of any length, so there is no tie-breaking and duplicate rows of that size
    are all dropped. An integer `n_chars` is updated when the text changes; other columns are preserved even if their
    names collide. Rows with no removals, including null and empty texts, are unchanged. Null ids are allowed.
    """
    deduped_df = with_repeats_removed(_wrap_documents(docs), PASSAGE_BYTES)
    is_unchanged = col("n_removed") == 0
    text = col("kept_text")
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns and isinstance(
        data_type := docs.schema["n_chars"].dataType, IntegerType | LongType
    ):
        updated_row = updated_row.withField("n_chars", length(text).cast(data_type))
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return (
        deduped_df.filter(is_unchanged | text.rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the documents to `TOKEN_BUDGET` of their tokens, allocated by `DOMAIN_WEIGHTS`.

    A domain too small for its quota is kept in full with a warning; other domains still get their quotas. Sampling is
    without replacement, by a hash of id and text, so duplicate rows are kept or dropped together with no tie-breaking.
    Long texts count in full, and null or empty texts are sampled at the prior's rate. No column is replaced.
    """
    mixture = fit_mixture(
        docs,
        domain_classifier(spark, sf_dir),
        DOMAIN_WEIGHTS,
        TOKEN_BUDGET,
        max_rate=1.0,
    )
    warn_of_shortfalls(mixture)
    return resample_corpus(_wrap_documents(docs), mixture).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text, regardless of length, with SentencePiece token ids checked by round-trip decoding.

    All rows are kept, including duplicates and null ids, and identical texts get identical tokens. Null and empty
    texts have no tokens. Existing `token_ids`, `n_tokens` and `round_trip` columns are overwritten.
    """
    return with_tokens(docs, load_vocabulary()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("mixing", mix_domains),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output in the shared folder.

    Empty input produces an empty table.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
