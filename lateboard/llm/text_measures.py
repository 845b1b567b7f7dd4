"""Text metrics used by the quality rules, computed over a block of texts."""

from __future__ import annotations

import unicodedata
from enum import IntEnum

import numpy as np
import pyarrow as pa

from lateboard.llm.text import GOLDEN_GAMMA, RaggedArray, hash_spans, is_space


class CharacterClass(IntEnum):
    LOWER = 0
    UPPER = 1
    CASELESS = 2
    DIGIT = 3
    SPACE = 4
    PUNCTUATION = 5
    SYMBOL = 6
    OTHER = 7


# Characters typical of markup, tables and spam.
SYMBOLS = "#*$%&|<>"

# Maps a Unicode general category, or its one-letter major category, to a character class.
_CATEGORY_CLASSES = {
    "Ll": CharacterClass.LOWER,
    "Lu": CharacterClass.UPPER,
    "L": CharacterClass.CASELESS,
    "M": CharacterClass.CASELESS,
    "N": CharacterClass.DIGIT,
    "P": CharacterClass.PUNCTUATION,
}


def _classify_character(character: str) -> CharacterClass:
    if character in " \t\n\x0b\x0c\r":
        return CharacterClass.SPACE
    if character in SYMBOLS:
        return CharacterClass.SYMBOL
    category = unicodedata.category(character)
    return _CATEGORY_CLASSES.get(
        category, _CATEGORY_CLASSES.get(category[0], CharacterClass.OTHER)
    )


# Non-ASCII bytes map to an extra placeholder bin. Each character's UTF-8 leading byte is reclassified later.
_BYTE_CLASSES = np.array(
    [_classify_character(chr(byte)) for byte in range(128)]
    + [len(CharacterClass)] * 128,
    np.uint8,
)


def class_histograms(encoded: RaggedArray) -> np.ndarray:
    """Count the characters of each class in each text."""
    non_ascii = encoded.values[encoded.values >= 0x80].tobytes().decode()
    code_points = pa.array(
        np.frombuffer(non_ascii.encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    class_lookup = np.array(
        [_classify_character(chr(code)) for code in code_points.dictionary.to_pylist()],
        np.uint8,
    )
    classes = _BYTE_CLASSES.take(encoded.values)
    classes[encoded.values >= 0xC0] = class_lookup[code_points.indices.to_numpy()]

    counts = RaggedArray(classes, encoded.bounds).histograms(len(CharacterClass) + 1)[
        :, :-1
    ]
    # Exclude the trailing newline appended to each encoded text.
    counts[:, CharacterClass.SPACE] -= 1
    return counts


def count_duplicate_lines(encoded: RaggedArray) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    bounds = np.append(0, np.flatnonzero(encoded.values == ord("\n")) + 1)
    has_word = ~np.logical_and.reduceat(is_space(encoded.values), bounds[:-1])
    hashes = hash_spans(encoded.values, bounds[:-1], bounds[1:])
    lines = RaggedArray(hashes, np.searchsorted(bounds, encoded.bounds)).where(has_word)
    return lines.sizes - lines.distinct().sizes


def count_repeated_words(words: RaggedArray, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams = words.windows(ngram_size)
    keys = ngrams.values + ngrams.rows.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = words.window_starts(ngram_size).values[
        order[np.append(duplicate_indices, duplicate_indices + 1)]
    ]
    covered = np.zeros(len(words.values), bool)
    covered[np.add.outer(starts, np.arange(ngram_size))] = True
    return words.sums(covered)
