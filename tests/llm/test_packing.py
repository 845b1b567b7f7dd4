import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lateboard.llm import queries
from lateboard.llm.packing import assemble_sequences, pack
from lateboard.llm.packing_plan import non_negative_least_squares, plan_combinations
from lateboard.llm.tokens import tokenize
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    read_document_texts,
)


def get_vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(texts, path: str) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.mark.parametrize("seed", range(10))
def test_nnls_matches_brute_force_over_all_supports(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(3, size=(4, 8)).astype(float)
    target = rng.integers(-5, 30, size=4).astype(float)
    submatrices = (
        matrix[:, columns]
        for size in range(5)
        for columns in map(list, combinations(range(8), size))
    )
    fits = (
        (submatrix, np.linalg.lstsq(submatrix, target)[0]) for submatrix in submatrices
    )
    min_residual = min(
        np.linalg.norm(submatrix @ x - target)
        for submatrix, x in fits
        if (x >= 0).all()
    )
    solution = non_negative_least_squares(matrix, target)
    assert (solution >= 0).all()
    assert np.linalg.norm(matrix @ solution - target) == pytest.approx(
        min_residual, abs=1e-6
    )


@settings(max_examples=200)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 100, 10**10]), min_size=1, max_size=24))
def test_plan_packs_every_item_once_within_capacity(counts):
    packed_counts = Counter()
    for sizes, repeats in plan_combinations(np.array([0, *counts]), depth=3).items():
        assert 0 < sum(sizes) <= len(counts)
        packed_counts.update({size: repeats * sizes.count(size) for size in sizes})
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


def test_plan_is_optimal_where_greedy_packing_is_not():
    histogram = np.bincount([5, 4, 3, 3, 3, 2], minlength=11) * 1000
    assert plan_combinations(histogram, depth=3).total() == 2000
    assert plan_combinations(histogram, depth=0).total() > 2000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, as_if_large, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> here",
        *(make_text(n, n) for n in range(1, 60)),
    ]
    packed = pack(
        tokenize(make_documents(spark, texts), 100, get_vocabulary_path(name)),
        window=100,
        size_classes=32,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, window=100, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    restored = [[] for _ in texts]
    for chunk in sorted(packed.collect()):
        token_ids = np.frombuffer(sequences[chunk.sequence_id].token_ids, "<u4")
        restored[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert restored == encode(texts, get_vocabulary_path(name))
    for row in sequences.values():
        padding = np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (100 - row.n_tokens)
        )


def test_tokenize_matches_reference_on_rare_characters_and_long_runs(spark):
    characters = [
        chr(code_point) for code_point in (*range(0x3400), *range(0xE000, 0x20000, 5))
    ]
    texts = [
        "".join(f"a{char}1 {char}  {char}'s" for char in characters),
        " " * 1_050_000 + "x",
    ]
    chunks = sorted(tokenize(make_documents(spark, texts), 1 << 24).collect())
    assert [
        np.frombuffer(chunk.token_ids, "<u4").tolist() for chunk in chunks
    ] == encode(texts, get_vocabulary_path())


@pytest.mark.parametrize(
    "length, n_pieces, n_sequences",
    [("9", 2270, 10), ("if(id < 50, 2041, 7)", 100, 50)],
)
def test_short_chunks_are_packed_by_exact_length(spark, length, n_pieces, n_sequences):
    chunks = pack(
        spark.range(n_pieces).selectExpr(
            "id AS doc_id", "0 AS start", f"{length} AS length"
        )
    ).toPandas()
    assert (len(chunks), chunks.sequence_id.nunique()) == (n_pieces, n_sequences)
    assert (chunks.offset + chunks.length).max() <= 2048


def test_pack_rejects_chunk_longer_than_window(spark):
    with pytest.raises(ValueError, match="no length"):
        pack(
            spark.range(1).selectExpr("id AS doc_id", "id AS start", "9 AS length"),
            window=8,
        )


def test_job_packs_every_token_once_with_little_padding(spark, medium_dir):
    chunks = (
        queries.sequence_packing(spark, medium_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    encoded_docs = encode(read_document_texts(medium_dir), get_vocabulary_path())
    assert chunks.groupby("doc_id").length.sum().tolist() == [
        len(token_ids) for token_ids in encoded_docs
    ]
    for chunk in chunks.itertuples():
        token_ids = np.array(encoded_docs[chunk.doc_id], "<u4")
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
            len(token_ids),
        )

    lengths_by_sequence = chunks.groupby("sequence_id").length
    assert (chunks.offset + chunks.length).equals(lengths_by_sequence.cumsum())
    assert (
        0.99 * 2048
        < lengths_by_sequence.sum().mean()
        <= lengths_by_sequence.sum().max()
        <= 2048
    )
