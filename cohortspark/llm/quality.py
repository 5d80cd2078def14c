"""Threshold-based text quality rules, compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortspark.llm.frames import (
    WORD_PATTERN,
    evaluate_once,
    positions,
    with_struct_fields,
    extract_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio name to its (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that for it was with on as by be at this are from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur au pas avec
    el y los las se del por con no una su para es al lo
    """.split())

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*$"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """Require `measure`, a name from `COUNT_COLUMNS` or `RATIOS`, to be between `low` and `high` inclusive."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")

    def __post_init__(self):
        if self.measure not in (*COUNT_COLUMNS, *RATIOS):
            raise ValueError(
                f"Rule {self.name} uses the unknown measure {self.measure}"
            )


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "repeat_word_ratio", high=0.5),
)

RULES = (
    Rule("odd_word_length", "mean_word_length", low=3, high=10),
    Rule("many_symbols", "symbol_ratio", high=0.1),
    Rule("few_stop_words", "stop_word_ratio", low=0.05),
    Rule("mostly_capitals", "capital_ratio", high=0.5),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
    Rule("repeated_line_text", "dup_line_char_ratio", high=0.2),
    Rule("mostly_bullets", "bullet_line_ratio", high=0.9),
    Rule("truncated_lines", "ellipsis_line_ratio", high=0.3),
)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_same_key(item: Column, other_idx: Column) -> Column:
            return key(item) == key(get(sorted_items, other_idx))

        return F.filter(
            sorted_items,
            lambda item, i: has_same_key(item, i - 1) | has_same_key(item, i + 1),
        )

    return evaluate_once(sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Integers sort much faster than strings, so n-grams are first compared by hash, with the hash packed into the high
    32 bits and the position into the low 32. Only n-grams that share a hash are then compared by text.
    """

    def pack_ngram(start: Column) -> Column:
        return shiftleft(
            xxhash64(*[words[start + i] for i in range(_NGRAM_SIZE)]), 32
        ).bitwiseOR(start)

    def unpack_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, _NGRAM_SIZE)).alias("window"),
            start.alias("start"),
        )

    def count_newly_covered(starts: Column) -> Column:
        return transform(
            starts, lambda start, i: least(lit(_NGRAM_SIZE), start - get(starts, i - 1))
        )

    packed_ngrams = transform(positions(size(words) - _NGRAM_SIZE + 1), pack_ngram)
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["window"]
    )
    return aggregate(
        evaluate_once(sort_array(duplicates["start"]), count_newly_covered),
        lit(0),
        lambda total, n: total + n,
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": count_chars(words),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*sorted(stop_words)))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "line_chars": count_chars(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_PATTERN))
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        extract_words(text),
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    measures = {name: counts[name] for name in COUNT_COLUMNS} | ratios

    def get_failed_rules(rule_set: Sequence[Rule]) -> Column:
        names = [
            when(~measures[rule.measure].between(rule.low, rule.high), rule.name)
            for rule in rule_set
        ]
        return F.filter(array(*names), lambda name: name.isNotNull())

    failed_rules = get_failed_rules([*BASE_RULES, *rules])
    return struct(
        *[counts[name].alias(name) for name in COUNT_COLUMNS],
        (size(get_failed_rules(BASE_RULES)) > 0).alias("base_failed"),
        (size(failed_rules) == 0).alias("kept"),
        failed_rules.alias("failed_rules"),
        *[ratio.alias(name) for name, ratio in ratios.items()],
    )


def with_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `base_failed` (any of `BASE_RULES` fails), `kept` (all pass), `failed_rules` and `RATIOS`.

    Words are split on ASCII whitespace, and blank lines are ignored. Each row is evaluated independently and in full,
    without a shuffle, in O(n log n) time for n words. Null and empty texts have counts and ratios of 0 and fail
    `too_short`. Thresholds are inclusive. Duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    counts = _compute_text_counts(coalesce("text", lit("")), stop_words)
    return with_struct_fields(
        docs,
        evaluate_once(counts, lambda text_counts: _evaluate_rules(text_counts, rules)),
    )
