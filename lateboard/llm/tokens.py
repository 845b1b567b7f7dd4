"""Text tokenization using a vocabulary file in the ``tokenizers`` library's format."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lateboard.llm.corpus import prepare_texts
from lateboard.llm.text import RaggedArray, iter_blocks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


def tokenize(
    docs: DataFrame, max_length: int, tokenizer_file: str | None = None, eos_id: int = 1
) -> DataFrame:
    """Encode each text, append ``eos_id``, and split the ids into pieces of ``max_length`` plus any remainder.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens`` (the document's token count) and ``token_ids`` (little-endian 32-bit integers).

    The vocabulary defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. It is broadcast, so executors do not
    need the file. A null or empty text encodes to just ``eos_id``. Other columns are ignored, and null and
    duplicate document ids are handled by :func:`~lateboard.llm.corpus.deduplicate_by_id`.
    """
    config_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (config_json, _to_tiktoken_ranks(json.loads(config_json)))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(*vocabulary.value)
        for block in iter_blocks(batches):
            encoded = [encode(text) for text in block["text"].to_pylist()]
            ids = RaggedArray.of_sizes(
                np.concatenate(encoded, dtype=ID_TYPE),
                np.array([len(seq) for seq in encoded]),
            )
            yield _split_into_pieces(
                block["doc_id"].to_numpy(), ids.padded(eos_id, 1), max_length
            )

    return prepare_texts(docs).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: np.ndarray, ids: RaggedArray, max_length: int
) -> pa.RecordBatch:
    piece_indices = RaggedArray.counting(-(-ids.sizes // max_length))
    doc_tokens = ids.sizes[piece_indices.rows]
    starts = piece_indices.values * max_length
    lengths = np.minimum(doc_tokens - starts, max_length)
    offsets = np.cumulative_sum(
        lengths * ID_TYPE.itemsize, dtype=np.int32, include_initial=True
    )
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids.values)],
    )
    columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens,
        "token_ids": token_ids,
    }
    return pa.record_batch({"doc_id": doc_ids[piece_indices.rows], **columns})


def _build_encoder(config_json: str, ranks: dict | None) -> Callable[[str], np.ndarray]:
    """Build an encoder that prefers tiktoken, which produces the same ids several times faster."""
    get_fallback_tokenizer = cache(lambda: Tokenizer.from_str(config_json))
    tiktoken_encoding = ranks and tiktoken.Encoding(
        "byte_bpe", pat_str=_SPLIT_PATTERN, **ranks
    )

    def encode(text: str) -> np.ndarray:
        if tiktoken_encoding:
            # tiktoken's regex engine fails on extremely long runs of a single character class.
            with suppress(ValueError):
                return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
        return np.array(
            get_fallback_tokenizer().encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    return encode


def _to_tiktoken_ranks(config: dict) -> dict | None:
    """Convert the vocabulary for tiktoken. Return None unless it is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None

    # Byte-level BPE maps printable bytes to themselves and all other bytes to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    to_latin_1 = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    reachable_ids = set(merged_ids)
    return {
        "mergeable_ranks": {
            token.translate(to_latin_1).encode("latin-1"): token_id
            for token, token_id in model["vocab"].items()
            if len(token) == 1 or token_id in reachable_ids
        },
        "special_tokens": {token["content"]: token["id"] for token in added_tokens},
    }
