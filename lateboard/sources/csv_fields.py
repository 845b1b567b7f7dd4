"""Parse CSV lines into typed columns, one Arrow batch at a time.

With dozens of fields to validate, Spark's code generation produces one very large method, which runs
several times slower than these vectorized kernels.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Field values that are parsed as null.
NULL_VALUES = ("", "NA", "NaN", "NULL")

# Metadata columns added by the readers.
_RESERVED_NAMES = ("file_name", "line_id", "line_text", "reason", "row_id")

_QUOTED_FIELD_PATTERN = r'"(?:[^"]|"")*"'
_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
_INTEGER_PATTERN = r"\A[+-]?(\d+(\.0*)?|\.0+)\z"


def column_names(header: str) -> list[str]:
    """Return lowercase column names. Invalid, reserved or duplicate names are sanitized and prefixed with ``extra_``."""
    fields = _split_lines(
        pa.array([header.removeprefix("\N{BYTE ORDER MARK}").lower()])
    ).flatten()
    names: list[str] = []
    for name in _unquote(fields).to_pylist():
        if not name.isidentifier():
            name = "extra_" + re.sub(r"\W", "_", name)
        while name in names or name in _RESERVED_NAMES:
            name = f"extra_{name}"
        names.append(name)
    return names


def parse_lines(lines: pa.Array, header: str, schema: pa.Schema) -> dict[str, pa.Array]:
    """Parse lines into the schema's columns, matched by header name, plus a rejection ``reason`` (null if valid)."""
    names = column_names(header)
    fields = _split_lines(lines)
    offsets = fields.offsets.to_numpy()
    has_wrong_field_count = np.diff(offsets) != len(names)
    has_bad_number = np.zeros(len(lines), bool)
    columns = {}
    for column in schema:
        if column.name not in names:
            columns[column.name] = pa.nulls(len(lines), column.type)
            continue
        # Columns have low cardinality, so dictionary-encode them to validate each distinct value only once.
        encoded = fields.values.take(
            pa.array(
                offsets[:-1] + names.index(column.name), mask=has_wrong_field_count
            )
        ).dictionary_encode()
        strings = _unquote(encoded.dictionary)
        strings = pc.if_else(pc.is_in(strings, pa.array(NULL_VALUES)), None, strings)
        values = _cast_strings(strings, column.type)
        cast_failed = pc.and_(strings.is_valid(), values.is_null())
        has_bad_number |= (
            cast_failed.take(encoded.indices)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        columns[column.name] = values.take(encoded.indices)
    return {
        "reason": pc.if_else(
            has_wrong_field_count,
            "field_count",
            pc.if_else(has_bad_number, "bad_number", None),
        ),
        **columns,
    }


def _split_lines(lines: pa.Array) -> pa.ListArray:
    """Split lines into fields, preserving quotes. Lines never contain LF, so it is safe as a temporary delimiter."""
    has_quotes = pc.match_substring(lines, '"')
    comma_terminated = pc.binary_join_element_wise(lines.filter(has_quotes), "", ",")
    marked = pc.replace_substring_regex(
        comma_terminated, f"(?:{_QUOTED_FIELD_PATTERN}|[^,]*),", "\\0\n"
    )
    lf_delimited = pc.replace_substring(
        pc.utf8_slice_codeunits(marked, 0, -2), ",\n", "\n"
    )
    return pc.split_pattern(
        pc.replace_with_mask(
            pc.replace_substring(lines, ",", "\n"), has_quotes, lf_delimited
        ),
        "\n",
    )


def _unquote(fields: pa.Array) -> pa.Array:
    unquoted = pc.replace_substring(pc.utf8_slice_codeunits(fields, 1, -1), '""', '"')
    return pc.if_else(
        pc.match_substring_regex(fields, rf"\A{_QUOTED_FIELD_PATTERN}\z"),
        unquoted,
        fields,
    )


def _cast_strings(strings: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Cast strings to ``data_type``.

    Numeric casts return null unless the string is a plain decimal. For int32, it must also be integral and in range.
    """
    if data_type == pa.string():
        return strings
    if data_type not in (pa.int32(), pa.float64()):
        raise TypeError(f"CSV fields must be string, int or double, not {data_type}")
    is_valid_number = pc.match_substring_regex(
        strings, _INTEGER_PATTERN if data_type == pa.int32() else _DECIMAL_PATTERN
    )
    numbers = pc.if_else(is_valid_number, pc.ascii_ltrim(strings, "+"), None).cast(
        pa.float64()
    )
    if data_type == pa.int32():
        numbers = pc.if_else(
            pc.and_(pc.greater_equal(numbers, -(2**31)), pc.less(numbers, 2**31)),
            numbers,
            None,
        )
    return numbers.cast(data_type)
