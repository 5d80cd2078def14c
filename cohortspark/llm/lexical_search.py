"""BM25 lexical search using term-at-a-time evaluation with limited accumulators (Moffat and Zobel, 1996).

One pass computes each document's term frequencies, which also gives the corpus statistics. Each task then builds an
inverted index of its documents, one shard at a time, and reads a query's postings starting with its rarest term. Once
the combined maximum score of the remaining terms falls below the k-th best partial score, no new accumulators are
created. The long posting lists of common terms are then probed only for existing candidates, so scores stay exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, octet_length

from cohortspark.llm.batches import (
    to_binary_array,
    iter_chunks,
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from cohortspark.llm.frames import non_null_id
from cohortspark.llm.searching import HIT_SCHEMA, TopKHits, ranked_hits
from cohortspark.llm.suffixes import stable_argsort
from cohortspark.llm.words import TokenisedTexts, split_words
from cohortspark.operators.staging import materialise

# A shard is flushed once its combined count of postings and documents reaches this size.
SHARD_POSTINGS = 2**20

# Byte lookup table that maps separators to a space and leaves term bytes unchanged.
_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so ranks do not depend on summation order. k1 is in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie from 0 to 100"
            )

    @staticmethod
    def weight(doc_freq: int, n_documents: int) -> int:
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def damping(self, n_documents: int, n_terms: int) -> Column:
        """Return the length normalisation factor, computed from each document's `n_terms` column.

        It equals 1000 times the term frequency at which a term scores half its weight.
        """
        length_expr = (
            f"{self.b_percent * n_documents}BD * n_terms DIV {max(n_terms, 1)}"
        )
        return expr(f"{self.k1_tenths} * (100 - {self.b_percent} + {length_expr})")

    @staticmethod
    def scores(
        weights: np.ndarray, counts: np.ndarray, damping: np.ndarray
    ) -> np.ndarray:
        return weights * (10**9 * counts // (1000 * counts + damping))


def _tokenize(texts: pa.Array) -> TokenisedTexts:
    data, offsets = flatten_bytes(texts)
    return split_words(to_binary_array(_SEPARATOR_TO_SPACE.take(data), offsets))


def _compute_term_frequencies(
    tokens: TokenisedTexts, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the `vocabulary` terms in each text. Return term ids, counts and per-text offsets in CSR layout."""
    terms = (
        pc.index_in(tokens.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .take(tokens.codes)
    )
    in_vocab = np.flatnonzero(terms >= 0)
    pairs, counts = np.unique(
        sizes_to_segment_ids(tokens.counts)[in_vocab] << 32 | terms[in_vocab],
        return_counts=True,
    )
    return (
        pairs.astype(np.int32),
        counts,
        np.searchsorted(pairs, np.arange(len(tokens.counts) + 1) << 32),
    )


def _count_terms(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches, "text"):
        tokens = _tokenize(docs["text"])
        *flat_arrays, offsets = _compute_term_frequencies(tokens, vocabulary)
        terms, counts = (
            pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))
            for values in flat_arrays
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_terms": tokens.counts,
                "terms": terms,
                "counts": counts,
            }
        )


class InvertedIndexShard:
    """Inverted index of one shard. Each term maps to its documents, in ascending order, and its score in each."""

    def __init__(self, docs: pa.RecordBatch, weights: np.ndarray):
        terms, counts = (
            docs[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        order = stable_argsort(terms)
        terms = terms[order]
        counts = counts[order].astype(np.int64)
        self.n_docs = len(docs)
        self.holders = sizes_to_segment_ids(
            pc.list_value_length(docs["terms"]).to_numpy()
        )[order]
        self.gains = Bm25.scores(
            weights[terms], counts, docs["damping"].to_numpy()[self.holders]
        )
        self.offsets = sizes_to_offsets(np.bincount(terms, minlength=len(weights)))
        self.highest = np.zeros_like(weights)
        np.maximum.at(self.highest, terms, self.gains)

    def search(
        self, terms: np.ndarray, query_freqs: np.ndarray, threshold: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-`k` candidates and all accumulators. Only the candidates' scores are guaranteed to be exact.

        `terms` must be sorted rarest first. Scores below `threshold` are pruned, but an equal score may win the tie.
        """
        terms, query_freqs = (
            terms[self.highest[terms] > 0],
            query_freqs[self.highest[terms] > 0],
        )
        upper_bounds = np.cumsum((query_freqs * self.highest[terms])[::-1])[::-1]
        candidates = np.empty(0, np.int64)
        accumulators = np.zeros(self.n_docs, np.int64)
        for term, query_freq, upper_bound in zip(
            terms.tolist(), query_freqs.tolist(), upper_bounds.tolist(), strict=True
        ):
            postings = slice(self.offsets[term], self.offsets[term + 1])
            doc_indices = self.holders[postings]
            term_scores = self.gains[postings]
            if upper_bound >= threshold:
                candidates = np.concatenate(
                    [candidates, doc_indices[accumulators[doc_indices] == 0]]
                )
            else:
                candidates = candidates[
                    accumulators[candidates] >= threshold - upper_bound
                ]
                positions = doc_indices[:-1].searchsorted(candidates)
                positions = positions[doc_indices[positions] == candidates]
                doc_indices = doc_indices[positions]
                term_scores = term_scores[positions]
            accumulators[doc_indices] += query_freq * term_scores
            if len(candidates) >= k:
                threshold = max(
                    threshold, np.partition(accumulators[candidates], -k)[-k]
                )
            elif not len(candidates):
                break
        return candidates[accumulators[candidates] >= threshold], accumulators


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(batch["terms"].flatten())
        if size >= SHARD_POSTINGS:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _search(
    query_ids: pa.Array,
    asked: TokenisedTexts,
    weights: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    terms, query_freqs, offsets = _compute_term_frequencies(asked, asked.vocabulary)
    rarest_first = np.lexsort((-weights[terms], sizes_to_segment_ids(np.diff(offsets))))
    terms = terms[rarest_first]
    query_freqs = query_freqs[rarest_first]
    top_hits = TopKHits(len(query_ids), k)
    for docs in _iter_shards(batches):
        shard = InvertedIndexShard(docs, weights)
        doc_ids = docs["doc_id"].to_numpy()
        for query, (start, stop) in enumerate(pairwise(offsets)):
            candidates, accumulators = shard.search(
                terms[start:stop],
                query_freqs[start:stop],
                max(top_hits.floors[query], 1),
                k,
            )
            top_hits.offer(
                np.full(len(candidates), query),
                doc_ids[candidates],
                accumulators[candidates],
            )
    yield top_hits.to_batch(query_ids)


def search_top_k(
    docs: DataFrame, queries: DataFrame, k: int = 20, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the exact top `k` documents per query as `query_id`, `rank` (1-based), `doc_id` and `score`.

    `queries` must have `query_id` and `text`. Extra columns in either table are ignored. Terms are runs of ASCII
    letters, digits and non-ASCII characters, with A to Z lowercased. Texts are never truncated. A repeated query term
    counts once per occurrence. Only positive scores are returned, with ties broken by ascending `doc_id`, nulls last.

    A null or empty text has no terms, so it matches nothing and is excluded from the document count. Duplicate rows
    count as separate documents or queries. Empty input produces an empty result.
    """
    texts = docs.select(non_null_id("doc_id"), "text")

    def search_block(query_block: pa.Table) -> DataFrame:
        query_ids = query_block["query_id"].combine_chunks()
        query_tokens = _tokenize(query_block["text"].combine_chunks())
        schema = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
        term_counts_df = materialise(
            texts.mapInArrow(
                partial(_count_terms, query_tokens.vocabulary), schema
            ).filter("n_terms > 0")
        )
        n_documents, n_terms = term_counts_df.agg(
            F.count("*"), F.sum("n_terms")
        ).first()
        # Collects at most one row per distinct term in the query block.
        doc_freqs = (
            term_counts_df.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
            .to_pydict()
        )
        weights = np.zeros(len(query_tokens.vocabulary), np.int64)
        weights[doc_freqs["term"]] = [
            scoring.weight(count, n_documents) for count in doc_freqs["count"]
        ]
        scoring_df = term_counts_df.withColumn(
            "damping", scoring.damping(n_documents, n_terms or 0)
        )
        return scoring_df.mapInArrow(
            partial(_search, query_ids, query_tokens, weights, k), HIT_SCHEMA
        )

    query_df = queries.select(col("query_id").cast("long"), "text")
    return ranked_hits(
        query_df, 8 * octet_length("text").cast("long"), k, search_block
    ).withColumnRenamed("hit_id", "doc_id")
