"""License detection using conditional compression.

Text around a license keyword is compressed with each template as a raw zstandard dictionary, and with a baseline
dictionary. A template that appears in the block saves many bytes. Templates are ranked by bytes saved, and candidates
are verified with a word-level diff, because two licenses may differ by as little as a version number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, get, sort_array, struct, when

from cohortspark.llm.batches import make_text_udf
from cohortspark.llm.frames import with_struct_fields
from cohortspark.llm.license_templates import TEMPLATES, LicenseTemplate

# Every template contains a keyword. In long ones, keywords are at most 2 * `_KEYWORD_CONTEXT_SIZE` characters apart.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[sc]e|copyright|rights|permission|redistribut|public domain|warrant|liab|damage"

# Adding or removing one of these words changes a notice's license or negates it.
DISTINGUISHING_WORDS = frozenset(
    """no not never mit isc bsd apache mozilla mpl gnu lesser affero gpl lgpl agpl unlicense
    cc cc0 nc nd sa noncommercial noderivatives sharealike""".split()
)

_KEYWORD_CONTEXT_SIZE = 250
_BLOCK_CHARS = 2000
_BLOCK_CACHE_SIZE = 1024

# Disable entropy coding so that compressed sizes differ only because of dictionary matches.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "window_log": 16,
    "hash_log": 14,
    "min_match": 5,
}

# zstandard searches differently when given a dictionary, so the baseline uses one that matches nothing.
_BASELINE_DICTIONARY = bytes(32)

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")


class Notice(NamedTuple):
    license: str
    start: int
    stop: int
    saved_bytes: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]


_NOTICES_DDL = (
    "array<struct<license: string, start: bigint, stop: bigint, saved_bytes: bigint, similarity: double, "
    "missing_words: array<string>, added_words: array<string>>>"
)
_FIELD_TYPES = (
    pa.string(),
    *[pa.int64()] * 3,
    pa.float64(),
    *[pa.list_(pa.string())] * 2,
)
_NOTICES_ARROW_TYPE = pa.list_(
    pa.struct(list(zip(Notice._fields, _FIELD_TYPES, strict=True)))
)


def _normalize_word(word: str) -> str:
    word = word.lower().replace("licence", "license").removesuffix(".0")
    return word.removeprefix("v") if word[1:2].isdigit() else word


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=raw_dict)


class _TemplateMatcher:
    """Matches text against one template, using its compression dictionary and normalised words."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license = template.license
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.wording)
        ]
        encoded = " ".join(self.words).encode()
        self.compressor = _build_compressor(encoded)
        self.full_saving = len(baseline_compressor.compress(encoded)) - len(
            self.compressor.compress(encoded)
        )

    def differences(self, block_words: list[str], saved_bytes: int) -> Notice | None:
        """Return the best alignment with `block_words`, or None if no word matches. The span is in word offsets."""
        template_pos, block_pos, size = SequenceMatcher(
            None, self.words, block_words, autojunk=False
        ).find_longest_match()
        if not size:
            return None
        margin = len(self.words) // 4 + 1
        window_start = max(block_pos - template_pos - margin, 0)
        window = block_words[
            window_start : block_pos - template_pos + len(self.words) + margin
        ]
        matches = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        template_indices = {match.a + i for match in matches for i in range(match.size)}
        block_indices = {
            window_start + match.b + i for match in matches for i in range(match.size)
        }
        start, stop = min(block_indices), max(block_indices) + 1
        if start and block_words[start - 1] in ("not", "never"):
            start -= 1
        missing = [
            word for i, word in enumerate(self.words) if i not in template_indices
        ]
        added = [block_words[i] for i in range(start, stop) if i not in block_indices]
        similarity = 2 * len(template_indices) / (len(self.words) + stop - start)
        return Notice(
            self.license, start, stop, saved_bytes, similarity, missing, added
        )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_saving: float,
        min_similarity: float,
    ):
        self.plain = _build_compressor(_BASELINE_DICTIONARY)
        self.matchers = [
            _TemplateMatcher(template, self.plain) for template in templates
        ]
        self.min_saving = min_saving
        self.min_similarity = min_similarity
        self.overlap = 2 * max(
            (len(template.wording) for template in templates), default=0
        )
        self.notices_in_block = lru_cache(_BLOCK_CACHE_SIZE)(self._notices_in_block)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.notices(text) if text else [] for text in texts.to_pylist()],
            _NOTICES_ARROW_TYPE,
        )

    def notices(self, text: str) -> list[Notice]:
        """Return verified notices in descending order of bytes saved.

        When notices overlap, keep the one with the longest span weighted by squared similarity.
        """
        verified = [
            notice._replace(start=start + notice.start, stop=start + notice.stop)
            for start, stop in self._blocks(text)
            for notice in self.notices_in_block(text[start:stop])
        ]
        covered, selected = bytearray(len(text)), []
        for notice in sorted(
            verified,
            key=lambda n: (-(n.stop - n.start) * n.similarity**2, n.license, n.start),
        ):
            if not any(covered[notice.start : notice.stop]):
                covered[notice.start : notice.stop] = b"\1" * (
                    notice.stop - notice.start
                )
                selected.append(notice)
        return sorted(selected, key=lambda n: (-n.saved_bytes, n.license, n.start))

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans around keywords, splitting long ones into blocks whose overlap exceeds any template."""
        spans: list[list[int]] = []
        for keyword in re.finditer(LICENSE_KEYWORD_PATTERN, text):
            if spans and keyword.start() - _KEYWORD_CONTEXT_SIZE <= spans[-1][1]:
                spans[-1][1] = keyword.end() + _KEYWORD_CONTEXT_SIZE
            else:
                spans.append(
                    [
                        max(keyword.start() - _KEYWORD_CONTEXT_SIZE, 0),
                        keyword.end() + _KEYWORD_CONTEXT_SIZE,
                    ]
                )
        for span_start, span_stop in spans:
            for start in range(span_start, span_stop, _BLOCK_CHARS):
                yield start, min(start + _BLOCK_CHARS + self.overlap, span_stop)

    def _notices_in_block(self, block: str) -> list[Notice]:
        word_matches = list(_WORD_PATTERN.finditer(block))
        words = [_normalize_word(match[0]) for match in word_matches]
        return [
            notice._replace(
                start=word_matches[notice.start].start(),
                stop=word_matches[notice.stop - 1].end(),
            )
            for notice in self._alignments(words)
            if self._confirms(notice)
        ]

    def _alignments(self, words: list[str]) -> Iterator[Notice]:
        """Yield the candidate templates' alignments. A template may repeat, so search both sides of each match too."""
        pending = [(0, len(words), self.matchers)]
        while pending:
            span_start, span_stop, matchers = pending.pop()
            for matcher, saved_bytes in self._winners(
                words[span_start:span_stop], matchers
            ):
                if notice := matcher.differences(
                    words[span_start:span_stop], saved_bytes
                ):
                    start = span_start + notice.start
                    stop = span_start + notice.stop
                    yield notice._replace(start=start, stop=stop)
                    if notice.similarity > self.min_similarity:
                        pending += [
                            (span_start, start, [matcher]),
                            (stop, span_stop, [matcher]),
                        ]

    def _winners(
        self, words: list[str], matchers: list[_TemplateMatcher]
    ) -> list[tuple[_TemplateMatcher, int]]:
        """Return (matcher, bytes saved) for each template that meets `min_saving` on `words`, largest saving first."""
        encoded = " ".join(words).encode()
        baseline_size = len(self.plain.compress(encoded))
        savings = [
            (matcher, baseline_size - len(matcher.compressor.compress(encoded)))
            for matcher in matchers
        ]
        candidates = [
            (matcher, saved)
            for matcher, saved in savings
            if saved >= self.min_saving * matcher.full_saving
        ]
        return sorted(candidates, key=lambda candidate: -candidate[1])

    def _confirms(self, notice: Notice) -> bool:
        version_mismatch = any(word[0].isdigit() for word in notice.missing_words)
        same_terms = (
            DISTINGUISHING_WORDS.isdisjoint(notice.missing_words + notice.added_words)
            and not version_mismatch
        )
        return same_terms and notice.similarity > self.min_similarity


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_saving: float = 0.2,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add the columns `license` (from the top notice, or null), `licenses` (distinct and sorted) and `notices`.

    A template is a candidate for a block if it saves at least `min_saving` times the bytes it saves on its own text.
    It is accepted if word similarity, ignoring case and punctuation, exceeds `min_similarity` and no version number or
    word in `DISTINGUISHING_WORDS` differs. Each notice includes its span in code points and its word-level diff.

    Texts of any length are scanned in full without a shuffle, and only those containing a keyword leave the JVM. Null
    and empty texts have no notices. Ties in bytes saved are broken by license, then position. Duplicate rows are
    preserved, and empty input produces an empty result.
    """
    if undetectable := [
        template.license
        for template in templates
        if not re.search(LICENSE_KEYWORD_PATTERN, template.wording)
    ]:
        raise ValueError(
            f"These templates hold no cue word and could never be found: {undetectable}"
        )
    scan_udf = make_text_udf(
        lambda: _LicenseScanner(templates, min_saving, min_similarity), _NOTICES_DDL
    )
    notices = scan_udf(when(col("text").rlike(LICENSE_KEYWORD_PATTERN), col("text")))
    license_struct = struct(
        get(notices, 0)["license"].alias("license"),
        sort_array(array_distinct(notices["license"])).alias("licenses"),
        notices.alias("notices"),
    )
    return with_struct_fields(docs, license_struct)
