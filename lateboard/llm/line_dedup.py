"""Line deduplication over sliding windows of lines, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateboard.llm.corpus import let, deduplicate_by_id
from lateboard.operators.lookups import KEY_ROWS, join_lookup
from lateboard.workspace import materialize_as_parquet

_WHITE_SPACE = " \t\x0b\x0c\r"
# Use two hashes, because a large corpus has enough windows for a single 64-bit hash to collide.
_WINDOW_KEY = ["hash_0", "hash_1"]


def remove_duplicate_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove the lines in all but the first occurrence of each window of ``width`` consecutive lines.

    Occurrences are ordered by ``doc_id``, then by position, so duplicates within a document count too.
    Lines are trimmed of whitespace for comparison. Blank lines are skipped when building windows, and
    are removed only if they fall inside a removed window.

    Returns the columns of ``docs`` with the deduplicated ``text``, plus the following, which replace any
    existing columns of the same name:

    - ``removed_spans``: the merged ranges of removed lines, as zero-based ``first`` and ``last`` line numbers;
    - ``n_lines`` and ``n_removed_lines``: the original line count and the number of lines removed.

    A text that is null, empty or shorter than a window is unchanged; one with every line removed becomes
    empty. Null and duplicate ids are handled by :func:`~lateboard.llm.corpus.deduplicate_by_id`.
    """
    if width < 1:
        raise ValueError("A window needs at least one line.")
    docs = deduplicate_by_id(docs.drop("removed_spans", "n_lines", "n_removed_lines"))
    docs_with_spans = docs.join(_find_duplicate_spans(docs, width), "doc_id", "left")

    lines = F.split("text", "\n")
    spans = F.coalesce("removed_spans", F.array())
    return docs_with_spans.withColumns(
        {
            "text": F.when(F.isnull("removed_spans"), F.col("text")).otherwise(
                _remove_spans(lines, spans)
            ),
            "removed_spans": spans,
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
            "n_removed_lines": F.aggregate(
                spans, F.lit(0), lambda total, span: total + span.last - span.first + 1
            ),
        }
    )


def _find_duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    """Find each document's duplicate spans. Only hashes and positions are shuffled; counts are combined map-side."""
    windows = materialize_as_parquet(
        docs.select("doc_id", F.inline(_build_line_windows(F.col("text"), width)))
    )
    position = F.struct("doc_id", "first")
    window_counts = windows.groupBy(*_WINDOW_KEY).agg(
        F.min(position).alias("earliest"), F.count("*").alias(KEY_ROWS)
    )
    duplicate_keys = materialize_as_parquet(window_counts.where(F.col(KEY_ROWS) > 1))
    duplicates = join_lookup(
        windows, duplicate_keys, _WINDOW_KEY, ids=["doc_id", "first"]
    ).where(position > F.col("earliest"))
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("windows")
    )
    return duplicates_by_doc.select(
        "doc_id", let(F.col("windows"), _merge_windows).alias("removed_spans")
    )


def _build_line_windows(text: Column, width: int) -> Column:
    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.btrim(line, F.lit(_WHITE_SPACE)).alias("content"),
        )

    def build_sliding_windows(lines: Column) -> Column:
        def build_window(line: Column, index: Column) -> Column:
            contents = [lines[index + offset].content for offset in range(width)]
            hashes = (
                F.xxhash64(F.lit(seed), *contents).alias(name)
                for seed, name in enumerate(_WINDOW_KEY)
            )
            return F.struct(
                line.number.alias("first"),
                lines[index + width - 1].number.alias("last"),
                *hashes,
            )

        return F.transform(
            F.slice(lines, 1, F.greatest(F.array_size(lines) - width + 1, F.lit(0))),
            build_window,
        )

    return let(
        F.filter(
            F.transform(F.split(text, "\n"), to_line_struct),
            lambda line: line.content != "",
        ),
        build_sliding_windows,
    )


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows that overlap or are adjacent."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right.first > left.last + 1, F.lit(True))

    start_windows = F.filter(
        windows, lambda window, index: has_gap(F.get(windows, index - 1), window)
    )
    end_windows = F.filter(
        windows, lambda window, index: has_gap(window, F.get(windows, index + 1))
    )
    return F.zip_with(
        start_windows,
        end_windows,
        lambda a, b: F.struct(a.first.alias("first"), b.last.alias("last")),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    def slice_retained_lines(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(spans, lambda span: span.last + 1), 0)
        ends = F.array_append(spans.first, F.array_size(lines))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    return F.array_join(F.flatten(let(lines, slice_retained_lines)), "\n")
