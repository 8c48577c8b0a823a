"""Tests for tokenization against the reference tokenizer and packing against sequential best fit."""

import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clubmart.llm import queries
from clubmart.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from clubmart.llm.tokens import token_pieces, tokenizer_file
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df


def sequential_bin_loads(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def assert_best_fit(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and match sequential best fit."""
    bin_loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_loads[sequence_id]
        bin_loads[sequence_id] += length
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == sequential_bin_loads(
        [length for *_, length in placements], capacity
    )


@given(st.lists(st.integers(1, 16), max_size=150), st.integers(16, 33))
@hypothesis_settings(deadline=None)
def test_packing_plan_matches_sequential_best_fit(lengths, capacity):
    placements = [
        (
            step.first_sequence + n // step.per_sequence,
            step.used + n % step.per_sequence * step.length,
            step.length,
        )
        for step in best_fit_decreasing(Counter(lengths), capacity)
        for n in range(step.end_rank - step.first_rank)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert_best_fit(placements, capacity)


def test_packing_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    assert len(best_fit_decreasing(histogram, 2048)) < 20_000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, name):
    rng, path = random.Random(2), tokenizer_file(name)
    special_token = json.loads(Path(path).read_text("utf-8"))["added_tokens"][0][
        "content"
    ]
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0\u2003\u3000aé語😀1.'",
        "'s",
        "'ll",
        "word",
        "“",
        special_token,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(8_000, 3),
        "a" + " a" * 62,
        "a" + " a" * 63,
        "a" + " a" * 126,
    ]
    packed_df = pack_pieces(
        token_pieces(make_documents(spark, texts), path, 64, end_id=7), 64
    )

    pieces_by_doc, placements = defaultdict(dict), []
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc[doc_id][piece] = token_ids[offset : offset + length]
            placements.append((sequence.sequence_id, offset, length))
    assert_best_fit(placements, 64)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        doc_pieces = [
            pieces_by_doc[doc_id][piece] for piece in range(len(pieces_by_doc[doc_id]))
        ]
        assert all(len(piece) == 64 for piece in doc_pieces[1:])
        assert sum(doc_pieces, []) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]


@pytest.mark.parametrize(
    "variant", ["as given", "an added word", "whole words unmerged"]
)
def test_token_ids_match_reference_tokenizer_across_alphabets(spark, tmp_path, variant):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    path = str(tmp_path / "tokenizer.json")
    tokenizer.add_tokens(["ana"] if variant == "an added word" else [])
    tokenizer.model.ignore_merges = variant == "whole words unmerged"
    tokenizer.save(path)
    texts = [
        f"{char}ana ban{char}ana {char}{char} the banana"
        for char in map(chr, range(0x530))
    ]
    pieces = (
        token_pieces(make_documents(spark, texts).coalesce(1), path)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces] == expected


@pytest.mark.usefixtures("large_scale_plans")
def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = 50 * [(1, "three small words")] + [(None, None), (None, "")]
    pieces_df = token_pieces(
        with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        tokenizer_file(),
        9,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS rank", "2 AS step", "'x' AS offset"), 9
    )
    assert_best_fit(packed_df.select("sequence_id", "offset", "length").collect(), 9)
    assert packed_df.filter("rank = 1 AND step = 2").count() == 52
    assert pack_pieces(pieces_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="50 pieces"):
        pack_pieces(pieces_df, 3)


def test_packed_pieces_query_matches_reference(spark, small_data_dir):
    actual = queries.packed_pieces(spark, small_data_dir).collect()
    expected = []
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for row in spark.read.parquet(f"{small_data_dir}/documents.parquet").collect():
        token_ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    row.doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in actual], 2048)
