"""A naive Bayes classifier over hashed byte trigrams that computes posterior domain probabilities for each text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from cohortspark.llm.batches import (
    iter_chunks,
    flatten_bytes,
    sum_segments,
    to_struct_array,
    make_text_udf,
)
from cohortspark.llm.words import word_counts
from cohortspark.operators.arrays import collect_sums, to_lists

_BUCKET_BITS = 14
_BUCKETS = 2**_BUCKET_BITS

# Trigrams are highly correlated, so cap the effective trigram count per text to avoid overconfident posteriors.
_EVIDENCE_WEIGHT = 16


def _hash_trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the trigram starting at each byte. Trigrams are truncated at the end of each text."""
    trigrams = (
        np.ndarray(len(data), "<u4", data.tobytes() + bytes(4), strides=1) & 0xFFFFFF
    )
    for n_remaining, mask in ((2, 0xFFFF), (1, 0xFF)):
        trigrams[offsets[1:][np.diff(offsets) >= n_remaining] - n_remaining] &= mask
    return (trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)).astype(np.intp)


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_chances: np.ndarray

    def membership(self, text: Column | str) -> Column:
        """Return a struct of `n_tokens` (the word count) and `posterior` (probabilities in the order of `domains`).

        Null or empty text has zero tokens, and its posterior equals the prior.
        """
        return make_text_udf(
            lambda: self._classify, "n_tokens bigint, posterior array<double>"
        )(text)

    def _classify(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        buckets = _hash_trigrams(data, offsets)
        sizes = np.diff(offsets)
        log_likelihoods = np.column_stack(
            [
                sum_segments(log_probs.take(buckets), sizes)
                for log_probs in self.log_chances
            ]
        )
        logits = (
            self.log_priors
            + log_likelihoods
            * (_EVIDENCE_WEIGHT / np.maximum(sizes, _EVIDENCE_WEIGHT))[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        posterior = to_lists(
            (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel(),
            len(self.domains),
        )
        return to_struct_array(n_tokens=word_counts(data, offsets), posterior=posterior)


def _count_trigrams(
    n_domains: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_domains * _BUCKETS)
    for docs in iter_chunks(batches, "text"):
        data, offsets = flatten_bytes(docs["text"])
        flat_indices = np.repeat(
            docs["domain"].to_numpy() * _BUCKETS, np.diff(offsets)
        ) + _hash_trigrams(data, offsets)
        counts += np.bincount(flat_indices, minlength=len(counts))
    if counts.any():
        yield pa.record_batch(
            {"domain": np.arange(n_domains), "counts": to_lists(counts, _BUCKETS)}
        )


def fit_domain_classifier(
    labelled: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Fit a classifier for `domains` in a single pass over a DataFrame of `text` and `domain`.

    Rows with a null or unlisted domain are ignored. A domain with no training text is never predicted. If there is
    no training text at all, the posterior is uniform.
    """
    encoded = labelled.select(
        "text", (array_position(lit(list(domains)), col("domain")) - 1).alias("domain")
    )
    schema = "domain bigint, counts array<double>"
    partial_counts = encoded.filter("domain >= 0").mapInArrow(
        partial(_count_trigrams, len(domains)), schema
    )
    counts = np.zeros((len(domains), _BUCKETS))
    for (domain,), sums in collect_sums(partial_counts, ["domain"], "counts").items():
        counts[domain] = sums
    totals = counts.sum(axis=1)
    is_active = (totals > 0) | (not totals.any())
    log_priors = np.where(is_active, np.log(totals + 1), -np.inf)
    return DomainClassifier(
        tuple(domains),
        log_priors,
        np.log((counts + 0.5) / (totals[:, None] + _BUCKETS / 2)),
    )
