from __future__ import annotations

import warnings

import pytest

import corpus_pipeline
from cohortspark.llm.domains import fit_domain_classifier
from cohortspark.llm.tables import SCHEMAS
from cohortspark.operators.staging import create_small_dataframe, materialise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    random_text,
    read_input_table,
    with_clashing_columns,
)

PASSAGE = random_text(1, 51)

# Synthetic documents appended to the sample dataset.
EXTRA_DOCS = {
    -1: f"{random_text(2, 30)} you pathetic idiot {random_text(3, 30)} worthless scum",
    -2: replace_random_words(random_text(4, 300), 1, 2),
    -3: random_text(4, 300),
    -4: f"{random_text(5, 50)}({PASSAGE}){random_text(6, 50)}",
    -5: f"[{PASSAGE}]",
    -6: PASSAGE[:300],
    -7: random_text(7, 170_000),
    **{-10 - i: text for i, text in enumerate(EDGE_CASE_TEXTS[:-1])},
}


@pytest.fixture(scope="module")
def results(spark, data_root) -> dict[str, dict]:
    """Return the pipeline input and each stage's output, keyed by stage name and then document ID."""
    data_dir = data_root / "sf0.01"
    rows = [tuple(row.values()) for row in read_input_table(data_dir).to_pylist()]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *EXTRA_DOCS.items(),
            (-3, EXTRA_DOCS[-3]),
            (None, random_text(8, 40)),
        ]
    ]
    docs = materialise(
        with_clashing_columns(create_small_dataframe(spark, rows, SCHEMAS["documents"]))
    )
    outputs = {"input": collect_sorted_by_id(docs)}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, str(data_dir)))
        outputs[name] = collect_sorted_by_id(docs)
    assert len({row["doc_id"] for row in outputs["near_dedup"]}) == len(
        outputs["near_dedup"]
    )
    return {
        name: {row["doc_id"]: row for row in rows} for name, rows in outputs.items()
    }


def test_drops_toxic_documents_and_keeps_clean_ones(results, data_root):
    filtered = results["toxicity"]
    assert EXTRA_DOCS.keys() - filtered.keys() == {-1} and None in filtered
    labels = read_input_table(data_root / "sf0.01", "labels").to_pylist()
    assert sum(
        (row["doc_id"] in filtered) != row["toxic"] for row in labels
    ) > 0.96 * len(labels)


def test_keeps_first_document_of_each_near_duplicate_cluster(results):
    deduplicated = results["near_dedup"]
    assert (
        -3 in deduplicated
        and -2 not in deduplicated
        and {-10, -11, -12, None} <= deduplicated.keys()
    )
    texts = [row["text"] for row in deduplicated.values()]
    assert len(set(texts)) == len(texts) and all(
        row == results["input"][doc_id] for doc_id, row in deduplicated.items()
    )


def test_removes_duplicate_substrings_and_drops_emptied_documents(results):
    deduplicated = results["suffix_array_dedup"]
    expected = EXTRA_DOCS[-4].replace(PASSAGE, "")
    assert (deduplicated[-4]["text"], deduplicated[-4]["n_chars"]) == (
        expected,
        len(expected),
    )
    assert -6 in results["near_dedup"] and -6 not in deduplicated
    assert all(
        deduplicated[doc_id] == results["input"][doc_id]
        for doc_id in (-3, -7, -10, -11, -12, None)
    )


def test_mixing_downsamples_and_sampled_documents_are_encoded(results):
    deduplicated = results["suffix_array_dedup"]
    sampled = results["mixing"]
    encoded = results["sentencepiece"]
    assert 0.3 * len(deduplicated) < len(sampled) < len(deduplicated) and all(
        row == deduplicated[doc_id] for doc_id, row in sampled.items()
    )
    assert encoded.keys() == sampled.keys()
    assert all(
        row["round_trip"] and bool(row["n_tokens"]) == bool(sampled[doc_id]["text"])
        for doc_id, row in encoded.items()
    )
    assert_preserves_other_columns(list(encoded.values()), ["token_ids", "n_tokens"])


@pytest.mark.parametrize(
    ("given", "kept", "warning"),
    [
        ((600, 600), (420, 420), None),
        ((1_500, 300), (630, 300), "xyz gets 9000 tokens instead of 18900"),
        ((1_500, 1), (525, 1), "xyz gets 30 tokens"),
        ((1_500, 0), (525, 0), "xyz gets 0 tokens"),
    ],
)
def test_only_underrepresented_domain_misses_its_token_target(
    spark, monkeypatch, given, kept, warning
):
    alphabets = ["abc", "xyz"]
    labelled_df = create_small_dataframe(
        spark,
        [(random_text(0, 2_000, alphabet), alphabet) for alphabet in alphabets],
        "text string, domain string",
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "domain_classifier",
        lambda *_: fit_domain_classifier(labelled_df, alphabets),
    )
    monkeypatch.setattr(
        corpus_pipeline, "DOMAIN_WEIGHTS", dict.fromkeys(alphabets, 0.5)
    )
    docs = make_documents(
        spark,
        [
            random_text(seed, 30, alphabet)
            for alphabet, n in zip(alphabets, given)
            for seed in range(n)
        ],
    )
    with warnings.catch_warnings(
        record=True, action="always", category=RuntimeWarning
    ) as caught_warnings:
        actual = collect_sorted_by_id(corpus_pipeline.mix_domains(spark, docs, ""))
    assert [
        sum(row["text"][0] in alphabet for row in actual) for alphabet in alphabets
    ] == pytest.approx(kept, rel=0.1)
    messages = [str(w.message) for w in caught_warnings if w.category is RuntimeWarning]
    assert len(messages) == bool(warning) and all(
        warning in message for message in messages
    )


@pytest.mark.filterwarnings("ignore:The mixture misses")
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_long_and_duplicate_rows(
    spark, data_root, name, stage
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(7, 170_000)]),
        *[(20, "Said twice.")] * 2,
        *[(21, random_text(9, 90))] * 2,
    ]
    ids, texts = zip(*rows, (None, random_text(8, 40)))
    docs = with_clashing_columns(make_documents(spark, texts, ids)).selectExpr(
        "*", "'many' AS n_chars"
    )
    actual = collect_sorted_by_id(
        stage(spark, materialise(docs), str(data_root / "sf0.01"))
    )
    row_counts = [
        sum(row["doc_id"] == doc_id for row in actual)
        for doc_id in (0, 1, 7, 20, 21, None)
    ]
    if name == "mixing":
        assert {row_counts[3], row_counts[4]} <= {0, 2}
    else:
        expected_duplicate_counts = {
            "near_dedup": [1, 1],
            "suffix_array_dedup": [2, 0],
        }.get(name, [2, 2])
        assert row_counts == [1, 1, 1, *expected_duplicate_counts, 1]
    assert {row["n_chars"] for row in actual} == {"many"}
    assert_preserves_other_columns(
        actual, ["token_ids", "n_tokens"] if name == "sentencepiece" else []
    )


def test_substring_dedup_requires_only_id_and_text_columns(spark):
    actual = collect_sorted_by_id(
        corpus_pipeline.cut_repeats(
            spark, make_documents(spark, [f"a{PASSAGE}", f"{PASSAGE}b"]), ""
        )
    )
    assert actual == [{"doc_id": 0, "text": "a"}, {"doc_id": 1, "text": "b"}]


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        create_small_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.count() == 0 and "token_ids" in encoded.columns
