"""Near-duplicate document detection with MinHash. See `similarity` for the signatures and search algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
)

from cohortspark.llm.batches import iter_chunks
from cohortspark.llm.frames import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    join_by_document,
    aggregate_for_skew_join,
    stage_compacted,
    stores_only_its_findings,
)
from cohortspark.llm.similarity import (
    SET_SCHEMA,
    SimilarityConfig,
    prepare_cluster_search,
    compute_set_signatures,
)
from cohortspark.llm.spans import extract_excerpts, keyed_contents
from cohortspark.llm.words import shingle_counts, shingle_hashes, split_words
from cohortspark.operators.staging import materialise


def _sketch_documents(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches, "content"):
        words = split_words(docs["content"])
        shingle_size = similarity.shingle_words
        signatures = compute_set_signatures(
            shingle_hashes(words, shingle_size),
            shingle_counts(words.counts, shingle_size),
            similarity,
        )
        keys = {name: docs[name] for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {
                **keys,
                "length": pc.binary_length(docs["content"]).cast(pa.int32()),
                **signatures,
            }
        )


@stores_only_its_findings
def _find_clusters(
    units: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    search = prepare_cluster_search(units, similarity)
    return search.finish(extract_excerpts(contents, search.wanted))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's key, `n_shingles` and `first` (the minimum key in its group, or null for singletons)."""
    contents = keyed_contents(docs)
    schema = f"doc_key bigint, text_key bigint, length int, {SET_SCHEMA}"
    signatures = contents.mapInArrow(partial(_sketch_documents, similarity), schema)
    units = materialise(
        signatures.withColumns({"start": lit(0), "node": monotonically_increasing_id()})
    )
    clusters = _find_clusters(units, contents, similarity)
    canonical_keys = aggregate_for_skew_join(
        units.join(clusters, "node"),
        ["root"],
        F.min(struct(*DOCUMENT_KEY, "node")).alias("first"),
    )
    return units.join(clusters.join(canonical_keys, "root"), "node", "left")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` (its component's minimum id) and `kept`.

    Texts of any length are compared in full, split on ASCII whitespace and with A-Z lowercased. Null, empty and blank
    texts have no shingles, match nothing and are kept. The similarity threshold is inclusive. Exactly one row per
    group is kept, even among duplicate rows, and null ids sort last. Other input columns are ignored. Empty input
    returns an empty DataFrame.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        nullif("doc_key", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "n_shingles",
        nullif(coalesce("first.doc_key", "doc_key"), lit(NULL_ID_SENTINEL)).alias(
            "component_id"
        ),
        (coalesce("first.node", "node") == col("node")).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` marks as kept, preserving all columns."""
    has_canonical_key = (col("doc_key") == col("first.doc_key")) & (
        col("text_key") == col("first.text_key")
    )
    duplicates = _assign_duplicate_groups(docs, similarity).filter("node != first.node")
    duplicate_keys = stage_compacted(
        duplicates.select(*DOCUMENT_KEY, has_canonical_key.alias("repeats_first"))
    )
    deduplicated = join_by_document(
        docs, duplicate_keys.select(*DOCUMENT_KEY), "left_anti"
    )

    # An exact duplicate of a group's canonical row shares its key, so the anti join drops both. Restore one copy.
    keys_to_restore = duplicate_keys.filter("repeats_first").select(*DOCUMENT_KEY)
    if keys_to_restore.isEmpty():
        return deduplicated
    rows_to_restore = join_by_document(docs, keys_to_restore, "left_semi")
    return deduplicated.union(rows_to_restore.dropDuplicates(["doc_id", "text"]))
