"""Licence notice detection using conditional compression.

A block that contains a template's text compresses far better with that template as zstandard's raw dictionary
than without. The bytes saved rank all templates cheaply and are robust to small edits, but cannot distinguish
version 2 from 3 or detect a negation. The top-ranked templates are therefore diffed against the block word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column

from lateboard.llm.license_templates import TEMPLATES, Template
from lateboard.llm.text import measure_texts

# Candidate blocks are the text surrounding these keyword stems. Every notice contains at least one of them.
CUE_PATTERN = r"licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain|creative\s+commons|cc0|cc[\s-]+by"
_CONTEXT_CHARS = 250
# Longer candidate spans are split into blocks of this size with 50% overlap, so each notice fits entirely in one.
_BLOCK_CHARS = 4000

# Templates that reach this fraction of the best score are shortlisted.
_MIN_RELATIVE_SAVINGS = 0.5
# Minimum word-level similarity to report a notice and to confirm it, respectively.
_REPORTED, _CONFIRMED = 0.7, 0.85
# Negations and other words that change a licence's meaning when added or omitted.
_NEGATIONS = frozenset({"not", "no", "never"})
_CRITICAL_WORDS = _NEGATIONS | {
    "non",
    "only",
    "except",
    "commercial",
    "noncommercial",
    "lesser",
    "affero",
    "nc",
    "nd",
    "sa",
}

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_CANONICAL_SPELLINGS = {"licence": "license", "v": "version"}

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bytes_saved": pa.int64(),
        "similarity": pa.float64(),
        "missing_words": pa.list_(pa.string()),
        "added_words": pa.list_(pa.string()),
        "confirmed": pa.bool_(),
    }
)
_SCAN_RESULT_SCHEMA = """licenses array<string>, notices array<struct<license string, start long, end long, bytes_saved long,
    similarity double, missing_words array<string>, added_words array<string>, confirmed boolean>>"""


class _Notice(NamedTuple):
    license: str
    start: int
    end: int
    bytes_saved: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]
    confirmed: bool


def scan_licenses(
    text: Column | str,
    templates: Sequence[Template] = TEMPLATES,
    cues: str = CUE_PATTERN,
) -> Column:
    """Return a struct of the text's ``notices`` in order and the sorted ``licenses`` of the confirmed ones.

    Each notice has its ``license``, its ``start`` and exclusive ``end`` in code points, the ``bytes_saved``, the
    word-level ``similarity``, and the exact ``missing_words`` and ``added_words``. Case, punctuation and line
    breaks are ignored. A notice is ``confirmed`` unless its similarity is low or it differs from the template in
    a number or a critical word such as "not".

    Each text is scanned in full without a shuffle, so null or duplicate ids and other columns have no effect.
    A null or empty text has no notices. Ties between templates go to the one listed first.
    """

    def scan_batch(texts: pa.Array) -> dict[str, pa.Array]:
        scanner = _Scanner(templates, cues)
        notices = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, cues, ignore_case=True)
        ).to_pylist():
            notices[row] = scanner.notices(texts[row].as_py())
        licenses = [
            sorted({notice.license for notice in row_notices if notice.confirmed})
            for row_notices in notices
        ]
        return {
            "licenses": pa.array(licenses, pa.list_(pa.string())),
            "notices": pa.array(notices, pa.list_(_NOTICE_TYPE)),
        }

    return measure_texts(text, scan_batch, _SCAN_RESULT_SCHEMA)


class _DictionaryCompressor:
    """A zstandard compressor that uses a template's normalized text as its dictionary."""

    def __init__(self, template_text: str) -> None:
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template_text)
        ]
        self.content = " ".join(self.words).encode()
        dictionary = zstandard.ZstdCompressionDict(
            self.content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)

    def compressed_size(self, content: bytes) -> int:
        return len(self._compressor.compress(content))


class _Scanner:
    def __init__(self, templates: Sequence[Template], cues: str) -> None:
        self._templates = templates
        self._cues = re.compile(cues, re.IGNORECASE)
        self._plain = _DictionaryCompressor("")

    @cached_property
    def _dictionaries(self) -> list[_DictionaryCompressor]:
        return [_DictionaryCompressor(template.wording) for template in self._templates]

    def notices(self, text: str) -> list[_Notice]:
        """Return the notices in text order, keeping the best-ranked one where they overlap."""
        candidates = (
            notice
            for start, end in self._blocks(text)
            for notice in self._in_block(text, start, end)
        )
        deduplicated: list[_Notice] = []
        for notice in sorted(candidates, key=lambda notice: notice.start):
            overlaps = deduplicated and notice.start < deduplicated[-1].end
            deduplicated.append(
                max(deduplicated.pop(), notice, key=_notice_rank_key)
                if overlaps
                else notice
            )
        return deduplicated

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        spans: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if not spans or cue.start() - _CONTEXT_CHARS > spans[-1][1]:
                spans.append([max(cue.start() - _CONTEXT_CHARS, 0), 0])
            spans[-1][1] = cue.end() + _CONTEXT_CHARS
        for start, end in spans:
            for block_start in range(
                start, max(end - _BLOCK_CHARS // 2, start + 1), _BLOCK_CHARS // 2
            ):
                yield block_start, min(block_start + _BLOCK_CHARS, end)

    def _in_block(self, text: str, start: int, end: int) -> Iterator[_Notice]:
        """Yield the block's best notice, then recurse into the text on either side of it."""
        if not self._cues.search(text, start, end):
            return
        matches = list(_WORD_PATTERN.finditer(text, start, end))
        words = [_normalize_word(match[0]) for match in matches]
        candidates = (
            _diff_against_template(*entry, words)
            for entry in self._winners(" ".join(words).encode())
        )
        if best := max(filter(None, candidates), key=_notice_rank_key, default=None):
            notice_start = matches[best.start].start()
            notice_end = matches[best.end - 1].end()
            yield best._replace(start=notice_start, end=notice_end)
            yield from self._in_block(text, start, notice_start)
            yield from self._in_block(text, notice_end, end)

    def _winners(self, block: bytes) -> Iterator[tuple[str, int, list[str]]]:
        """Yield the licence, bytes saved and words of the templates with the highest length-normalized savings."""
        baseline_size = self._plain.compressed_size(block)
        savings = [
            baseline_size - dictionary.compressed_size(block)
            for dictionary in self._dictionaries
        ]
        scores = [
            bytes_saved / len(dictionary.content)
            for bytes_saved, dictionary in zip(savings, self._dictionaries)
        ]
        for template, dictionary, bytes_saved, score in zip(
            self._templates, self._dictionaries, savings, scores
        ):
            if bytes_saved > 0 and score >= _MIN_RELATIVE_SAVINGS * max(scores):
                yield template.license, bytes_saved, dictionary.words


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _CANONICAL_SPELLINGS.get(word, word)


def _notice_rank_key(notice: _Notice) -> tuple[bool, float]:
    """Prefer confirmed notices, then a longer match over one it contains, unless its similarity is much lower."""
    return notice.confirmed, (notice.end - notice.start) * (
        notice.similarity - _REPORTED
    )


def _diff_against_template(
    license_name: str,
    bytes_saved: int,
    template_words: list[str],
    block_words: list[str],
) -> _Notice | None:
    """Diff the words around the longest match. Return a notice with word offsets, or None if too dissimilar."""
    template_pos, block_pos, match_length = SequenceMatcher(
        None, template_words, block_words, autojunk=False
    ).find_longest_match()
    if not match_length:
        return None
    margin = len(template_words) // 4 + 2
    offset = max(block_pos - template_pos - margin, 0)
    context_words = block_words[
        offset : block_pos - template_pos + len(template_words) + margin
    ]
    matches = SequenceMatcher(
        None, template_words, context_words, autojunk=False
    ).get_matching_blocks()[:-1]
    start = matches[0].b
    end = matches[-1].b + matches[-1].size
    similarity = (
        2 * sum(match.size for match in matches) / (len(template_words) + end - start)
    )
    if similarity < _REPORTED:
        return None

    alignment = {
        match.a + i: match.b + i for match in matches for i in range(match.size)
    }
    missing = [word for i, word in enumerate(template_words) if i not in alignment]
    leading_negations = [
        word
        for word in block_words[max(offset + start - 2, 0) : offset + start]
        if word in _NEGATIONS
    ]
    added = leading_negations + [
        context_words[i]
        for i in sorted(set(range(start, end)) - set(alignment.values()))
    ]
    has_critical_change = any(
        word[0].isdigit() for word in missing
    ) or not _CRITICAL_WORDS.isdisjoint(missing + added)
    confirmed = similarity >= _CONFIRMED and not has_critical_change
    return _Notice(
        license_name,
        offset + start,
        offset + end,
        bytes_saved,
        similarity,
        missing,
        added,
        confirmed,
    )
