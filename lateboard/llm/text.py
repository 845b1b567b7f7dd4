"""Vectorized text utilities for splitting and hashing words without a per-word Python loop."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lateboard.llm.corpus import text_or_empty

# Target bytes of text per block, independent of Spark's batch size. A single longer text is never split.
BLOCK_BYTES = 1 << 20
# Map-side aggregation uses larger blocks, since duplicates within a block are shuffled only once.
COUNTING_BYTES = 4 << 20
# Word hashing needs about 20x the input size in temporary arrays. At this size they fit in the CPU cache.
_HASHING_BYTES = 128 << 10

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(
            values, np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        )

    @classmethod
    def counting(cls, sizes: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` is ``range(sizes[i])``."""
        bounds = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        return cls(np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes), bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts``, which has one entry per value, by row. Booleans are summed as integers."""
        totals = np.zeros(
            len(self.bounds) - 1, np.int64 if amounts.dtype == bool else amounts.dtype
        )
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            amounts, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_sizes(self.values[mask], self.sums(mask))

    def distinct(self) -> RaggedArray:
        """Return the sorted distinct values of each row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = values != np.roll(values, 1)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        return RaggedArray(values, self.bounds).where(is_first)

    def histograms(self, n_bins: int) -> np.ndarray:
        """Return a matrix of per-row value counts. Values must be less than ``n_bins``."""
        flat_counts = np.bincount(
            self.rows * n_bins + self.values, minlength=len(self.sizes) * n_bins
        )
        return flat_counts.reshape(-1, n_bins)

    def padded(
        self, pad_value: int, counts: np.ndarray | int, in_front: bool = False
    ) -> RaggedArray:
        indices = np.repeat(self.bounds[:-1] if in_front else self.bounds[1:], counts)
        return RaggedArray.of_sizes(
            np.insert(self.values, indices, pad_value), self.sizes + counts
        )

    def window_starts(self, width: int) -> RaggedArray:
        """Return the start index in ``values`` of each sliding window of size ``width`` within a row."""
        offsets = RaggedArray.counting(np.maximum(self.sizes - width + 1, 0))
        return RaggedArray(
            offsets.values + np.repeat(self.bounds[:-1], offsets.sizes), offsets.bounds
        )

    def windows(self, width: int) -> RaggedArray:
        """Combine each sliding window of ``width`` hashes within a row into a single hash."""
        count = max(len(self.values) - width + 1, 0)
        sizes = self.sizes
        combined = self.values[:count].copy()
        within_row = np.ones(len(self.values), bool)
        for offset in range(1, width):
            combined *= GOLDEN_GAMMA
            combined += self.values[offset : offset + count]
            within_row[self.bounds[1:][sizes >= offset] - offset] = False
        return RaggedArray.of_sizes(
            mix64(combined[within_row[:count]]), np.maximum(sizes - width + 1, 0)
        )


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, with a newline appended so that words never span two texts."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, newline
    )
    _, offsets, data = terminated.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(terminated) + 1)
    return RaggedArray(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing its 8-byte chunks, each mixed with its position."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    chunks = RaggedArray.counting((lengths + 7) >> 3)
    span_ids = chunks.rows
    offsets = chunks.values << 3
    chunk_sizes = np.minimum(lengths[span_ids] - offsets, 8)
    chunk_values = (
        uint64_view[starts[span_ids] + offsets] & _LOW_BYTE_MASKS[chunk_sizes]
    )
    return chunks.sums(
        mix64(chunk_values + (offsets + chunk_sizes).view(np.uint64) * GOLDEN_GAMMA)
    )


def hash_words(texts: pa.Array, fold_case: bool = True) -> RaggedArray:
    """Hash the words of each text, splitting on :func:`is_space`. Case folding is ASCII-only."""
    hashes = [np.empty(0, np.uint64)]
    sizes = np.empty(len(texts), np.int64)
    for offset, n_rows in _block_ranges(texts, _HASHING_BYTES):
        block = texts.slice(offset, n_rows)
        encoded = text_bytes(pc.ascii_lower(block) if fold_case else block)
        boundaries = np.flatnonzero(np.diff(is_space(encoded.values), prepend=True))
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes.append(hash_spans(encoded.values, starts, ends))
        sizes[offset : offset + n_rows] = np.diff(
            np.searchsorted(starts, encoded.bounds)
        )
    return RaggedArray.of_sizes(np.concatenate(hashes), sizes)


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_values``, or ``len(sorted_values)`` if it is not found."""
    indices = np.searchsorted(sorted_values, queries)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != queries] = len(
            sorted_values
        )
    return indices


def _block_ranges(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    """Return the row offset and row count of each block."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, offsets, counts = np.unique(
        (np.cumsum(sizes) - sizes) // block_bytes, return_index=True, return_counts=True
    )
    return zip(offsets.tolist(), counts.tolist())


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty blocks by the byte size of the ``text`` column, which must not be null."""
    for batch in batches:
        for offset, n_rows in _block_ranges(batch["text"], block_bytes):
            yield batch.slice(offset, n_rows)


def measure_texts(
    text: Column | str,
    metrics_fn: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
) -> Column:
    """Apply ``metrics_fn`` to blocks of texts, returning a ``schema`` struct per text. Nulls are treated as empty."""

    @F.arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        blocks = [
            pa.record_batch(metrics_fn(texts.slice(*span)))
            for span in _block_ranges(texts, BLOCK_BYTES)
        ]
        return pa.concat_batches(blocks).to_struct_array()

    return compute_metrics(text_or_empty(text))
