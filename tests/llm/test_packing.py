"""Tests for token ids against the reference tokenizer and for lossless sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabscore.cluster import create_local_df
from tabscore.llm import queries, tokens
from tabscore.llm.packing import assemble_sequences, pack_pieces
from tabscore.llm.packing_plan import (
    integer_partitions,
    nonnegative_least_squares,
    plan_packing,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import read_records


def get_tokenizer_path(name=tokens.DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=tokens.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 30_000)
    rng = random.Random(6)
    encoder = tokens.ChunkEncoder(get_tokenizer_path(name).read_text())
    fragments = [
        *"   \n\t\r.,.'sa1é語😀 　\u0085 \x1c\x00",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    for n_texts in (0, 1, 900, 900, 900):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(25)))
                for _ in range(n_texts)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_integer_partitions_match_brute_force():
    candidates = (
        parts
        for n_parts in (1, 2, 3)
        for parts in combinations_with_replacement(range(12, 0, -1), n_parts)
    )
    assert sorted(integer_partitions(12, 3, 12)) == sorted(
        parts for parts in candidates if sum(parts) == 12
    )


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.poisson(0.4, (60, 20)).astype(float)
    target = rng.random(20) ** 4 * 1e9
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = matrix @ (target - solution @ matrix) / 1e9
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-8
        and np.abs(neg_gradient[solution > 0]).max() < 1e-8
    )


@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**11]), min_size=1, max_size=40))
@settings(max_examples=60, deadline=None)
def test_packing_plan_preserves_length_histogram(counts):
    packed_counts = Counter()
    for pattern in plan_packing(np.array([0, *counts])):
        assert sum(pattern.lengths) <= len(counts) and pattern.repeats > 0
        for length in pattern.lengths:
            packed_counts[length] += pattern.repeats
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_least_squares_packs_most_pieces_with_little_padding():
    lengths = (
        np.random.default_rng(7).lognormal(6.6, 0.9, 300_000).astype(int) % 2048 + 1
    )
    patterns = plan_packing(np.bincount(lengths, minlength=2049))
    n_sequences = sum(pattern.repeats for pattern in patterns)
    assert lengths.sum() / (2048 * n_sequences) > 0.99
    assert (
        sum(pattern.repeats for pattern in patterns if pattern.is_residual)
        < 0.05 * n_sequences
    )


def test_packing_query_packs_each_token_exactly_once(spark, tiny_dir):
    records = read_records(tiny_dir, "documents")
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in queries.packing(spark, tiny_dir).orderBy("start").collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for record, ids in zip(
        records, reference_token_ids(record["text"] for record in records)
    ):
        ids, pieces = np.array([*ids, 1], "<u4"), by_document[record["doc_id"]]
        assert [*(doc_piece.start for doc_piece in pieces), len(ids)] == [
            0,
            *accumulate(doc_piece.length for doc_piece in pieces),
        ]
        for doc_piece in pieces:
            assert (doc_piece.ids_crc32, doc_piece.doc_tokens) == (
                zlib.crc32(ids[doc_piece.start :][: doc_piece.length]),
                len(ids),
            )
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in by_sequence.values()):
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 2048


def test_edge_case_rows_round_trip_through_sequences(spark):
    packed_df = pack_pieces(
        tokens.tokenize_into_pieces(make_edge_case_documents(spark), window=100),
        window=100,
    ).checkpoint()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 100, pad_id=9).collect()
    }
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [9] * padding
        )
    actual = Counter(
        (
            piece.doc_id,
            piece.start + i,
            int(
                np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset + i]
            ),
        )
        for piece in packed_df.collect()
        for i in range(piece.length)
    )
    tokenized_rows = zip(
        EDGE_CASE_ROWS, reference_token_ids(row[1] for row in EDGE_CASE_ROWS)
    )
    assert actual == Counter(
        (row[0], *indexed_token)
        for row, ids in tokenized_rows
        for indexed_token in enumerate([*ids, 1])
    )


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(tokens.tokenize_into_pieces(documents(spark, []))).isEmpty()
    pieces_df = create_local_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, window=8)
