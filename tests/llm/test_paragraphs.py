from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cohortspark.llm import frames
from cohortspark.llm.paragraphs import remove_duplicate_paragraphs
from cohortspark.llm.queries import document_repeated_paragraphs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_sorted_by_id,
    brute_force_components,
    make_documents,
    replace_random_words,
    random_text,
    shingle_set,
    read_input_table,
    with_clashing_columns,
)


def ngram_hashes(text: str, width: int) -> list[int]:
    words = text.encode().lower().split()
    return [
        hash(tuple(words[start : start + width]))
        for start in range(len(words) - width + 1)
    ]


def test_keeps_first_paragraph_of_each_brute_force_cluster(spark):
    paragraphs = [
        replace_random_words(random_text(seed % 12, 110), seed, seed % 5)
        for seed in range(120)
    ]
    texts = [f"head{i}\n{paragraph}\ntail{i}" for i, paragraph in enumerate(paragraphs)]
    actual = collect_sorted_by_id(
        remove_duplicate_paragraphs(make_documents(spark, texts), min_words=60)
    )
    roots = brute_force_components(
        [shingle_set(paragraph, 5) for paragraph in paragraphs]
    )
    expected = [
        (texts[i], []) if root == i else (f"head{i}\ntail{i}", [root])
        for i, root in enumerate(roots)
    ]
    assert [(row["kept_text"], row["first_seen_in"]) for row in actual] == expected


def test_consecutive_short_lines_are_compared_as_one_paragraph(spark):
    def wrap_words(text: str, words_per_line: int, line_end: str = "\n") -> str:
        words = text.split()
        return line_end.join(
            " ".join(words[start : start + words_per_line])
            for start in range(0, len(words), words_per_line)
        )

    long_text = random_text(1, 120)
    short_text = random_text(2, 25)
    tiny_text = random_text(3, 24)
    unique_text = wrap_words(random_text(4, 40), 8)
    cases = [
        (long_text, long_text),
        (wrap_words(replace_random_words(long_text, 1, 2), 10), ""),
        (
            f"{unique_text}\n\n{wrap_words(replace_random_words(long_text, 2, 2), 7)}",
            f"{unique_text}\n\n",
        ),
        (wrap_words(short_text, 20), wrap_words(short_text, 20)),
        (wrap_words(short_text, 20), ""),
        (wrap_words(short_text, 9, "\r\n\r\n"), ""),
        (
            f"{random_text(5, 30)}\n{wrap_words(short_text, 6)}\n{random_text(6, 30)}",
            f"{random_text(5, 30)}\n{random_text(6, 30)}",
        ),
        (wrap_words(tiny_text, 12), wrap_words(tiny_text, 12)),
        *[(wrap_words(tiny_text, 5), "")] * 6,
        (replace_random_words(tiny_text, 1, 1), replace_random_words(tiny_text, 1, 1)),
    ]
    texts, expected = zip(*cases)
    actual = collect_sorted_by_id(
        remove_duplicate_paragraphs(make_documents(spark, texts))
    )
    assert tuple(row["kept_text"] for row in actual) == expected


def test_removes_duplicate_passages_within_lines_and_preserves_other_text(spark):
    passages = [random_text(seed, 49 + 4 * seed) for seed in range(20)]
    doc_parts = [
        (
            random_text(100 + i, 170_000 if i == 39 else 80),
            passages[i % 20],
            random_text(200 + i, 80),
        )
        for i in range(40)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(300 + i, 200)}\nA short line that many pages have."
            for i in range(20)
        ),
    ]
    texts = [*map(" ".join, doc_parts), *clean_texts, *[random_text(400, 90)] * 3]
    docs = with_clashing_columns(
        make_documents(spark, texts, [*range(len(texts) - 2), len(texts) - 3, None])
    )
    actual = collect_sorted_by_id(remove_duplicate_paragraphs(docs))

    for i, (before, _, after) in enumerate(doc_parts[20:]):
        assert (actual[20 + i]["kept_text"], actual[20 + i]["first_seen_in"]) == (
            f"{before} {after}",
            [i],
        )
    assert all(
        row["kept_text"] == (row["text"] or "") and not row["n_removed"]
        for row in actual[:20] + actual[40:-1]
    )
    assert actual[-1]["kept_text"] == ""
    short_duplicates = [
        row["text"].encode()[span["start"] : span["stop"]]
        for row in actual
        for span in row["short_copy_spans"]
    ]
    assert short_duplicates == [b"A short line that many pages have."] * 19
    assert_preserves_other_columns(
        actual, ["removed_spans", "n_bytes", "n_removed", "kept_text"]
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_removes_exactly_the_words_in_previously_seen_ngrams(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    sources = [
        random_text(1, 300).split(),
        random_text(2, 120).split(),
        random_text(3, 7).split() * 30,
        ["la"] * 120,
    ]

    def sample_passage() -> list[str]:
        source = rng.choice(sources)
        start = rng.randrange(len(source) - 48)
        return (
            source[start : start + rng.choice([30, 48, 49, 50, 75, 140])]
            + random_text(rng.random(), 3).split()
        )

    seen, texts, expected = set(), [], []
    for _ in range(150):
        words = [word for _ in range(3) for word in sample_passage()]
        # These lines are too short to be paragraphs on their own, and line breaks vary between copies of a passage.
        delimited_words = [
            word + ("\n" if i % 20 == 19 else rng.choice([" ", " \t"]))
            for i, word in enumerate(words)
        ]
        texts.append("".join(delimited_words))
        for start, ngram in enumerate(ngram_hashes(texts[-1], 49)):
            if ngram in seen:
                delimited_words[start : start + 49] = [""] * 49
            seen.add(ngram)
        expected.append("".join(delimited_words))
    assert [
        row["kept_text"]
        for row in collect_sorted_by_id(
            remove_duplicate_paragraphs(make_documents(spark, texts))
        )
    ] == expected


def test_combined_paragraph_short_line_and_passage_dedup_matches_brute_force(spark):
    rng = random.Random(3)

    def make_long_line() -> str:
        passage = random_text(rng.randrange(3), 150).split()[rng.randrange(60) :][
            : rng.choice([30, 49, 90])
        ]
        line_with_passage = " ".join(
            [random_text(rng.random(), 30), *passage, random_text(rng.random(), 30)]
        )
        return rng.choice(
            [
                line_with_passage,
                replace_random_words(
                    random_text(rng.randrange(10, 25), 70),
                    rng.randrange(99),
                    rng.randrange(3),
                ),
            ]
        )

    lines = [
        line
        for _ in range(120)
        for line in (
            make_long_line(),
            random_text(rng.randrange(30, 60), rng.choice([1, 24])),
        )
    ]
    roots = brute_force_components([shingle_set(line, 5) for line in lines[::2]])
    seen, texts, expected = set(), [], []
    for first_line in range(0, len(lines), 4):
        line_indices = range(first_line, first_line + 4)
        texts.append("\n".join(lines[i] for i in line_indices))
        duplicate_mask = [
            lines[i] in lines[:i] if i % 2 else roots[i // 2] != i // 2
            for i in line_indices
            for _ in lines[i].split()
        ]
        for start, ngram in enumerate(ngram_hashes(texts[-1], 49)):
            if ngram in seen:
                duplicate_mask[start : start + 49] = [True] * 49
            seen.add(ngram)
        expected.append(
            "".join(
                word
                for word, is_duplicate in zip(
                    re.findall(r"\S+\s?", texts[-1]), duplicate_mask
                )
                if not is_duplicate
            )
        )
    actual = collect_sorted_by_id(
        remove_duplicate_paragraphs(make_documents(spark, texts), remove_short=True)
    )
    assert [row["kept_text"] for row in actual] == expected


def test_handles_empty_input(spark):
    assert (
        collect_sorted_by_id(remove_duplicate_paragraphs(make_documents(spark, [])))
        == []
    )


def test_removes_only_duplicate_passages_from_sample_documents(spark, data_root):
    texts = read_input_table(data_root / "sf0.01")["text"].to_pylist()
    actual = collect_sorted_by_id(
        document_repeated_paragraphs(spark, str(data_root / "sf0.01"))
    )
    short_ngram_counts = Counter(
        ngram for text in texts for ngram in ngram_hashes(text, 15)
    )
    seen_ngrams = set()
    seen_docs = set()
    for text, row in zip(texts, actual, strict=True):
        if (
            doc_words := tuple(text.encode().lower().split())
        ) and doc_words in seen_docs:
            assert not row["text"].strip()
        elif all(short_ngram_counts[ngram] == 1 for ngram in ngram_hashes(text, 15)):
            assert row["text"] == text
        seen_docs.add(doc_words)
        assert seen_ngrams.isdisjoint(
            set(ngram_hashes(row["text"], 50)) & set(ngram_hashes(text, 50))
        )
        seen_ngrams.update(ngram_hashes(text, 50))
    assert sum(row["n_removed"] > 0 for row in actual) > 50
