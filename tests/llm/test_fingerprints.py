from __future__ import annotations

import hashlib
import re
from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from cohortspark.llm.fingerprints import FingerprintConfig, with_fingerprint
from cohortspark.llm.queries import document_fingerprints
from cohortspark.operators.staging import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    physical_plan,
    random_text,
    shingle_set,
    read_input_table,
    with_clashing_columns,
)


def similarity_errors(
    spark, pairs: list[tuple[str, str]], scheme: FingerprintConfig
) -> np.ndarray:
    pairs_df = create_small_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, "a", "a", scheme), "b", "b", scheme
    )
    rows = collect_sorted_by_id(
        fingerprints_df.withColumn("likeness", scheme.likeness(col("a"), col("b")))
    )
    assert all(
        re.fullmatch(f"[0-9a-f]{{{scheme.bins * scheme.bits // 4}}}", row["a"])
        for row in rows
    )
    shingle_sets = [(shingle_set(a, 5), shingle_set(b, 5)) for a, b in pairs]
    return np.array(
        [
            row["likeness"] - len(a & b) / len(a | b)
            for row, (a, b) in zip(rows, shingle_sets)
        ]
    )


@pytest.mark.parametrize(
    ("n_words", "n_changes", "bits"), [(600, 40, 4), (16, 1, 4), (600, 40, 1)]
)
def test_jaccard_estimate_is_unbiased_for_full_and_mostly_empty_bins(
    spark, n_words, n_changes, bits
):
    pairs = [
        (
            random_text(seed, n_words),
            replace_random_words(random_text(seed, n_words), seed, n_changes),
        )
        for seed in range(150)
    ]
    errors = similarity_errors(spark, pairs, FingerprintConfig(bits=bits))
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.085


def reference_fingerprint(text: str | None, scheme: FingerprintConfig) -> str:
    def spark_hash(*values: bytes) -> int:
        return reduce(
            lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42
        )

    min_hashes = {}
    for shingle in shingle_set((text or "").lower(), scheme.shingle_words) or [()]:
        shingle_hash = spark_hash(*shingle) & ~1
        bin_id = (shingle_hash ^ 2**63) * scheme.bins >> 64
        min_hashes[bin_id] = min(shingle_hash, min_hashes.get(bin_id, shingle_hash))
    packed = 0
    for bin_id in range(scheme.bins):
        source_bin = min(
            min_hashes,
            key=lambda candidate: (
                candidate != bin_id,
                hashlib.sha256(f"{bin_id} {candidate}".encode()).digest(),
            ),
        )
        bin_hash = spark_hash(
            min_hashes[source_bin].to_bytes(8, "little"), bin_id.to_bytes(4, "little")
        )
        packed = packed << scheme.bits | bin_hash % 2**scheme.bits
    return f"{packed:0{scheme.bins * scheme.bits // 4}x}"


@pytest.mark.parametrize(
    "scheme",
    [FingerprintConfig(), FingerprintConfig(shingle_words=2, bins=32, bits=16)],
)
def test_fingerprints_match_reference_implementation(spark, scheme):
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, 3**seed) for seed in range(8))]
    actual = collect_sorted_by_id(
        with_fingerprint(make_documents(spark, texts), scheme=scheme)
    )
    assert [row["fingerprint"] for row in actual] == [
        reference_fingerprint(text, scheme) for text in texts
    ]


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    assert (
        similarity_errors(
            spark, [(f"a{i}", f"b{i}") for i in range(200)], FingerprintConfig()
        ).max()
        < 0.12
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000), "a b", "A\n b", "a b"]
    docs = with_clashing_columns(
        make_documents(spark, texts, [*range(len(texts) - 2), len(texts) - 3, None])
    )
    actual = collect_sorted_by_id(with_fingerprint(docs))
    fingerprints = [row["fingerprint"] for row in actual]
    assert (
        len(set(fingerprints[:3])) == len(set(fingerprints[-3:])) == 1
        and len(set(fingerprints)) == len(texts) - 4
    )
    assert_preserves_other_columns(actual, ["fingerprint"])
    assert collect_sorted_by_id(with_fingerprint(make_documents(spark, []))) == []


def test_fingerprint_covers_end_of_long_text(spark):
    prefix = random_text(1, 20_000)
    (error,) = similarity_errors(
        spark,
        [(f"{prefix} {random_text(2, 20_000)}", f"{prefix} {random_text(3, 20_000)}")],
        FingerprintConfig(),
    )
    assert abs(error) < 0.15


def test_fingerprints_sample_documents_without_python_udfs(spark, data_root):
    fingerprints_df = document_fingerprints(spark, str(data_root / "sf0.01"))
    assert not re.search("Python|Arrow", physical_plan(fingerprints_df))
    texts = read_input_table(data_root / "sf0.01")["text"].to_pylist()
    assert len(
        {
            (text, row["fingerprint"])
            for text, row in zip(
                texts, collect_sorted_by_id(fingerprints_df), strict=True
            )
        }
    ) == len(set(texts))


def test_bin_count_must_be_power_of_two():
    with pytest.raises(ValueError, match="power of two"):
        FingerprintConfig(bins=100)
