"""Toxicity classification with class-conditional Kneser-Ney language models.

Words are split into four-character subwords so that the toxic and ordinary models generalise to inflections and
compounds of known stems. Both are interpolated Kneser-Ney bigram models that back off to the same continuation counts.
A bigram gets class-specific counts only if there is strong evidence that it is more frequent in toxic text. For all
other bigrams, especially rare ones, the pooled count is split in proportion to class size, as is the discounted mass.
Unseen text is therefore never mistaken for toxic text.

The two log-likelihoods of a text differ only in the few contexts that have a discriminative bigram, so only those are
sent to the scoring tasks. Logistic calibration converts the per-word log-likelihood ratio to a probability.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    exp,
    expr,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortspark.llm.batches import (
    iter_chunks,
    sizes_to_offsets,
    sizes_to_segment_ids,
    make_text_udf,
)
from cohortspark.llm.frames import (
    broadcast_if_small,
    sample_labelled_documents,
    evaluate_once,
    aggregate_for_skew_join,
    with_struct_fields,
    extract_words,
)
from cohortspark.llm.words import (
    HASH_MULTIPLIER,
    hash_values,
    splitmix64_mix,
    shingle_counts,
    shingle_hashes,
    split_words,
)
from cohortspark.operators.staging import collect_summary, materialise

SUBWORD_LENGTH = 4
DISCOUNT = 0.75
THRESHOLD = 0.7

# Words never contain whitespace, so these are safe to use as boundary markers.
WORD_START, WORD_END = "\t", " "
N_POSSIBLE_SUBWORDS = float(0x110000**SUBWORD_LENGTH)

_CLASSES = ("toxic", "ordinary")
_PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„–—…"
_DEDUP_SHINGLE_WORDS = 5
_DEDUP_SIMILARITY_PERCENT = 80

# Distinct word trigrams are counted with a multiresolution bitmap (Estan, Varghese and Fisk, 2003). Each level samples
# at 1/8 the rate of the previous one, so the last only saturates above twenty billion trigrams per word.
_BITMAP_BITS = 64
_BITMAP_LEVELS = 10
_LEVEL_BITS = 3
_WORD_CACHE_SIZE = 2**16
_SLOPE_PENALTY = 1e-4
_LABEL_NOISE_RATE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. `contexts` maps context -> next subword -> toxic/ordinary log-ratio, with "" as the fallback key."""

    contexts: dict[str, dict[str, float]]
    slope: float = 0.0
    intercept: float = 0.0

    def word_log_ratio(self, word: str) -> float:
        terminated_word = word + WORD_END
        context = WORD_START
        total = 0.0
        for start in range(0, len(terminated_word), SUBWORD_LENGTH):
            subword = terminated_word[start : start + SUBWORD_LENGTH]
            if ratios := self.contexts.get(context):
                total += ratios.get(subword, ratios[""])
            context = subword if start else WORD_START + subword
        return total


def _extract_word_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each occurrence's text index, word code and trigram hash (word plus neighbours).

    Words are lowercased and stripped of surrounding punctuation. Occurrences are deduplicated by trigram per text.
    """
    words = split_words(texts)
    normalised = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.cast(pa.string())), _PUNCTUATION
    ).dictionary_encode()
    codes = normalised.indices.to_numpy()[words.codes]
    is_non_empty = pc.binary_length(normalised.dictionary).to_numpy()[codes] > 0
    codes = codes[is_non_empty]
    text_indices = sizes_to_segment_ids(words.counts)[is_non_empty]

    padded = np.zeros(len(codes) + len(texts) + 1, np.uint64)
    positions = np.arange(len(codes)) + text_indices + 1
    padded[positions] = hash_values(normalised.dictionary)[codes]
    trigram_hashes = splitmix64_mix(
        (padded[positions - 1] * HASH_MULTIPLIER + padded[positions]) * HASH_MULTIPLIER
        + padded[positions + 1]
    )
    first_indices = np.unique(
        trigram_hashes + text_indices.view(np.uint64), return_index=True
    )[1]
    return (
        normalised.dictionary,
        text_indices[first_indices],
        codes[first_indices],
        trigram_hashes[first_indices],
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    counts = shingle_counts(words.counts, _DEDUP_SHINGLE_WORDS)
    hashes = shingle_hashes(words, _DEDUP_SHINGLE_WORDS)
    min_hashes = np.zeros(len(texts), np.uint64)
    min_hashes[counts > 0] = np.minimum.reduceat(
        hashes, sizes_to_offsets(counts[counts > 0])[:-1]
    )
    return pa.array(min_hashes.view(np.int64))


def _drop_near_duplicates(labelled_df: DataFrame) -> DataFrame:
    """Bucket texts by class and MinHash, then keep each bucket's first text in sort order and drop its near-duplicates."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(F.size(words) - _DEDUP_SHINGLE_WORDS + 1, lit(1))
        )
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, _DEDUP_SHINGLE_WORDS))
        )

    def meets_jaccard_threshold(sets: Column) -> Column:
        intersection_size, union_size = (
            F.size(set_op(sets[0], sets[1]))
            for set_op in (array_intersect, array_union)
        )
        return 100 * intersection_size.cast(
            "long"
        ) >= _DEDUP_SIMILARITY_PERCENT * union_size.cast("long")

    bucket_keys = ["toxic", "family"]
    min_hash = make_text_udf(lambda: _min_shingle_hash, "bigint")("text")
    keyed_df = materialise(labelled_df.withColumn("family", min_hash))
    duplicate_keys_df = broadcast_if_small(
        materialise(
            keyed_df.groupBy(bucket_keys).count().filter("count > 1").drop("count")
        )
    )
    candidates_df = keyed_df.join(duplicate_keys_df, bucket_keys)
    shingle_sets = array(
        *[
            evaluate_once(extract_words(lower(name)), hash_shingles)
            for name in ("text", "first")
        ]
    )
    pairs_df = candidates_df.join(
        aggregate_for_skew_join(
            candidates_df, bucket_keys, F.min("text").alias("first")
        ),
        bucket_keys,
    )
    deduplicated_df = pairs_df.filter(
        col("text").eqNullSafe(col("first"))
        | ~evaluate_once(shingle_sets, meets_jaccard_threshold)
    )
    singletons_df = keyed_df.join(duplicate_keys_df, bucket_keys, "left_anti")
    return singletons_df.select("text", "toxic").union(
        materialise(deduplicated_df.select("text", "toxic").distinct())
    )


def _bitmap_column_names(name: str) -> list[str]:
    return [f"{name}_{level}" for level in range(_BITMAP_LEVELS)]


def _estimate_distinct_occurrences(name: str) -> Column:
    """Estimate cardinality by linear counting from the first unsaturated bitmap onwards, corrected for sampling."""
    counts = [
        f"-{_BITMAP_BITS} * ln(1 - bit_count({bitmap}) / {_BITMAP_BITS})"
        for bitmap in _bitmap_column_names(name)
    ]
    cases = " ".join(
        f"WHEN bit_count({bitmap}) < 0.9 * {_BITMAP_BITS}"
        f" THEN {2 ** (_LEVEL_BITS * level)} * ({' + '.join(counts[level:])})"
        for level, bitmap in enumerate(_bitmap_column_names(name))
    )
    return expr(f"least({name}, round(CASE {cases} END))").alias(name)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield occurrence counts and bitmap sketches of the trigram hashes for each word and class."""
    for docs in iter_chunks(batches, "text"):
        vocabulary, text_indices, codes, trigram_hashes = _extract_word_occurrences(
            docs["text"]
        )
        is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        trailing_zeros = np.bitwise_count(~trigram_hashes & (trigram_hashes - 1))
        levels = np.minimum(trailing_zeros // _LEVEL_BITS, _BITMAP_LEVELS - 1)
        bits = np.uint64(1) << (trigram_hashes >> 58)
        columns = {"word": vocabulary}
        for name, class_mask in zip(_CLASSES, (is_toxic, ~is_toxic), strict=True):
            bitmaps = np.zeros((_BITMAP_LEVELS, len(vocabulary)), np.uint64)
            np.bitwise_or.at(
                bitmaps, (levels[class_mask], codes[class_mask]), bits[class_mask]
            )
            columns[name] = np.bincount(codes[class_mask], minlength=len(vocabulary))
            columns |= zip(
                _bitmap_column_names(name), bitmaps.view(np.int64), strict=True
            )
        yield pa.record_batch(columns).filter(
            columns["toxic"] + columns["ordinary"] > 0
        )


def count_bigrams(labelled_df: DataFrame) -> DataFrame:
    """Count how often each subword (`piece`) follows each `context` in `toxic` and `ordinary` text.

    The context is the previous subword, prefixed with `WORD_START` if it starts the word. Occurrences in the same word
    trigram are approximately deduplicated with a per-word sketch, so widely quoted passages do not inflate the counts.
    """
    aggregations = {
        column: bit_or if column != name else F.sum
        for name in _CLASSES
        for column in (name, *_bitmap_column_names(name))
    }
    schema = ", ".join(
        ["word string", *(f"{column} bigint" for column in aggregations)]
    )
    partial_counts_df = labelled_df.select("text", "toxic").mapInArrow(
        _count_words, schema
    )
    words_df = partial_counts_df.groupBy("word").agg(
        *[agg_fn(column).alias(column) for column, agg_fn in aggregations.items()]
    )

    def build_bigrams(subwords: Column) -> Column:
        def build_bigram(subword: Column, index: Column) -> Column:
            context = concat_ws(
                "", when(index <= 1, WORD_START), get(subwords, index - 1)
            )
            return struct(context.alias("context"), subword.alias("piece"))

        return transform(subwords, build_bigram)

    subword_array = regexp_extract_all(
        concat("word", lit(WORD_END)), lit(f"(?s).{{1,{SUBWORD_LENGTH}}}"), 0
    )
    bigrams_df = words_df.select(
        "word", *map(_estimate_distinct_occurrences, _CLASSES)
    ).select(*_CLASSES, inline(evaluate_once(subword_array, build_bigrams)))
    return bigrams_df.groupBy("context", "piece").agg(
        *[F.sum(name).alias(name) for name in _CLASSES]
    )


def compute_context_log_ratios(
    bigrams_df: DataFrame, min_evidence: float, min_lift: float
) -> dict[str, dict[str, float]]:
    """Compute `ToxicityModel.contexts` from the materialised output of `count_bigrams`."""
    n_bigrams, n_subwords, *class_sizes = bigrams_df.agg(
        count("*"), count_distinct("piece"), *map(F.sum, _CLASSES)
    ).first()
    if not all(class_sizes):
        return {}
    priors = {
        name: size / sum(class_sizes)
        for name, size in zip(_CLASSES, class_sizes, strict=True)
    }
    pooled = col("toxic") + col("ordinary")
    g_statistic = 2 * sum(
        coalesce(col(c) * log(col(c) / (pooled * priors[c])), lit(0.0))
        for c in _CLASSES
    )
    meets_min_lift = (
        col("toxic") / priors["toxic"]
        >= min_lift * col("ordinary") / priors["ordinary"]
    )
    is_discriminative = meets_min_lift & (g_statistic >= min_evidence)
    adjusted_counts = {
        name: (pooled - DISCOUNT)
        * when(is_discriminative, col(name) / pooled).otherwise(priors[name])
        for name in _CLASSES
    }

    context_totals_df = bigrams_df.groupBy("context").agg(
        (DISCOUNT * count("*")).alias("discounted"),
        *[F.sum(adjusted_counts[name]).alias(f"{name}_kept") for name in _CLASSES],
    )
    continuation = (
        count("*") - DISCOUNT + DISCOUNT * n_subwords / N_POSSIBLE_SUBWORDS
    ) / n_bigrams
    continuation_df = bigrams_df.groupBy("piece").agg(
        continuation.alias("continuation")
    )
    probability, backoff_weight = {}, {}
    for name in _CLASSES:
        total = col(f"{name}_kept") + priors[name] * col("discounted")
        backoff_weight[name] = priors[name] * col("discounted") / total
        probability[name] = adjusted_counts[name] / total + backoff_weight[name] * col(
            "continuation"
        )

    # For both pooled and unseen subwords, the likelihood ratio equals the ratio of the backoff weights.
    log_ratios = [
        F.round(log(by_class["toxic"] / by_class["ordinary"]), 9)
        for by_class in (probability, backoff_weight)
    ]
    discriminative_df = (
        bigrams_df.filter(is_discriminative)
        .join(continuation_df, "piece")
        .join(context_totals_df, "context")
    )
    contexts: dict[str, dict[str, float]] = {}
    for context, subword, ratio, fallback_ratio in collect_summary(
        discriminative_df.select("context", "piece", *log_ratios)
    ):
        contexts.setdefault(context, {"": fallback_ratio})[subword] = ratio
    return contexts


def _log_ratio(model: ToxicityModel) -> Column:
    """Return the toxic/ordinary log-likelihood ratio of `text`, averaged over word occurrences."""

    def make_scorer() -> Callable[[pa.Array], pa.Array]:
        score_word = lru_cache(_WORD_CACHE_SIZE)(model.word_log_ratio)

        def score_texts(texts: pa.Array) -> pa.Array:
            vocabulary, text_indices, codes, _ = _extract_word_occurrences(texts)
            ratios = np.fromiter(
                map(score_word, vocabulary.to_numpy(zero_copy_only=False)),
                float,
                len(vocabulary),
            )
            n_occurrences = np.bincount(text_indices, minlength=len(texts))
            return pa.array(
                np.bincount(text_indices, ratios[codes], len(texts))
                / np.maximum(n_occurrences, 1)
            )

        return score_texts

    return make_text_udf(make_scorer, "double")("text")


def _fit_logistic_calibration(points: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept to (value, label, weight) rows using Newton's method with step halving.

    The loss allows for label noise; otherwise one clearly toxic text labelled ordinary would flatten the curve.
    A half-weight pseudo-observation per label at 0 and a small L2 penalty keep the fit finite for any input.
    """
    values, labels, weights = np.vstack(
        [points.reshape(-1, 3), [0, 0, 0.5], [0, 1, 0.5]]
    ).T
    design = np.column_stack([values, np.ones(len(values))])
    penalty = np.diag([_SLOPE_PENALTY, 0.1])
    p_label_given_toxic = np.where(
        labels == 1, 1 - _LABEL_NOISE_RATE, _LABEL_NOISE_RATE
    )

    def predict_probabilities(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return P(toxic) and P(observed label) for each row."""
        p_toxic = (1 + np.tanh(design @ params / 2)) / 2
        return p_toxic, p_toxic * p_label_given_toxic + (1 - p_toxic) * (
            1 - p_label_given_toxic
        )

    def loss(params: np.ndarray) -> float:
        return params @ penalty @ params / 2 - weights @ np.log(
            predict_probabilities(params)[1]
        )

    params, improvement = np.zeros(2), np.inf
    while improvement > 1e-9:
        p_toxic, p_label = predict_probabilities(params)
        hessian = design.T * (weights * p_toxic * (1 - p_toxic)) @ design + penalty
        gradient = (
            design.T @ (weights * (p_toxic - p_toxic * p_label_given_toxic / p_label))
            + penalty @ params
        )
        step = np.linalg.solve(hessian, gradient)
        while (improvement := loss(params) - loss(params - step)) < 0:
            step /= 2
        params = params - step
    return float(params[0]), float(params[1])


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled_rows: int = 1_000_000,
    min_evidence: float = 20.0,
    min_lift: float = 4.0,
) -> ToxicityModel:
    """Fit a toxicity model on up to `max_labelled_rows` documents whose `toxic` label in `labels_df` is 0 or 1.

    Exact duplicates and most near-duplicates (verified by shingle similarity) are removed within each class.
    A bigram gets class-specific counts if its G-test statistic reaches `min_evidence` and it is at least `min_lift`
    times as frequent in toxic text. Null labels are ignored. If either class is missing, all texts get the same score.
    """
    labelled_df = sample_labelled_documents(
        docs_df.select("doc_id", "text"), labels_df, "toxic", max_labelled_rows
    )
    training_df = _drop_near_duplicates(
        labelled_df.select("text", (col("toxic") > 0).alias("toxic"))
    )
    model = ToxicityModel(
        compute_context_log_ratios(
            materialise(count_bigrams(training_df)), min_evidence, min_lift
        )
    )
    calibration_df = (
        training_df.select(F.round(_log_ratio(model), 3).alias("value"), "toxic")
        .groupBy("value", "toxic")
        .count()
    )
    slope, intercept = _fit_logistic_calibration(
        np.array(sorted(collect_summary(calibration_df)), float)
    )
    return replace(model, slope=slope, intercept=intercept)


def with_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the columns `score` (0 to 1), `predicted` (1 if the score is at least `threshold`) and `log_ratio`.

    Each row is scored independently on its full text, so no shuffle is needed. Text that is null or has no words gets
    a log-ratio of 0. Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    log_ratio = _log_ratio(model)
    score = 1 / (1 + exp(-(model.slope * log_ratio + model.intercept)))
    predicted = (score >= threshold).cast("int")
    return with_struct_fields(
        docs_df,
        struct(
            score.alias("score"),
            predicted.alias("predicted"),
            log_ratio.alias("log_ratio"),
        ),
    )
