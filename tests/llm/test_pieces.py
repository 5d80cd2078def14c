from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from cohortspark.llm.piece_vocabulary import (
    DEFAULT_MODEL,
    SPACE_MARKER,
    load_vocabulary,
)
from cohortspark.llm.pieces import with_decoded_text, with_tokens
from cohortspark.llm.queries import document_tokens
from cohortspark.operators.staging import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    make_documents,
    random_text,
    read_input_table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_token_ids_match_sentencepiece_on_edge_cases(spark, library, vocabulary):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(int(i)).replace(SPACE_MARKER, " ") for i in vocabulary.ids
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        f"a{SPACE_MARKER}b {SPACE_MARKER}",
        *(" " * n + "a" + " " * n for n in range(40)),
        *(char * n for char in "=-a*" for n in range(1, 40)),
        *("".join(rng.choices("ab e\n.é𝔸", k=200)) for _ in range(200)),
        *("".join(rng.choices(pieces, k=40)) for _ in range(2_000)),
        "\n".join(pieces),
        random_text(1, 200_000),
        random_text(2, 50_000).replace(" ", ""),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(with_tokens(make_documents(spark, texts), vocabulary)),
        strict=True,
    ):
        assert row["token_ids"] == library.encode(text or "") and row[
            "n_tokens"
        ] == len(row["token_ids"])
        assert row["round_trip"] == (SPACE_MARKER not in (text or ""))


def test_sample_document_tokens_match_sentencepiece_and_round_trip(
    spark, data_root, library, vocabulary
):
    texts = read_input_table(data_root / "sf0.01")["text"].to_pylist()
    actual = collect_sorted_by_id(
        with_decoded_text(document_tokens(spark, str(data_root / "sf0.01")), vocabulary)
    )
    assert [row["token_ids"] for row in actual] == library.encode(texts)
    assert [row["text"] for row in actual] == texts


def test_decodes_arbitrary_token_ids(spark, library, vocabulary):
    rng = random.Random(0)
    id_sequences = [
        [],
        [1, 264, 2],
        [0, 264],
        [35, 264],
        [3 + 0xC3, 264],
        *(rng.choices(range(259, 32_000), k=9) for _ in range(50)),
    ]
    expected = [*library.decode(id_sequences), "", "a"]
    tokens_df = create_small_dataframe(
        spark,
        enumerate([*id_sequences, None, [None, -4, 264, 32_000]]),
        "doc_id long, token_ids array<int>",
    )
    assert [
        row["text"]
        for row in collect_sorted_by_id(with_decoded_text(tokens_df, vocabulary))
    ] == expected


def test_handles_duplicates_null_ids_clashing_columns_and_empty_input(
    spark, vocabulary
):
    actual = collect_sorted_by_id(
        with_tokens(
            with_clashing_columns(
                make_documents(spark, ["a", "a", None], [1, 1, None])
            ),
            vocabulary,
        )
    )
    assert [row["token_ids"] for row in actual] == [[264], [264], []]
    assert_preserves_other_columns(actual, ["token_ids", "n_tokens"])
    assert (
        collect_sorted_by_id(
            with_decoded_text(
                with_tokens(make_documents(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )
