"""Test tokenization against the reference tokenizer, and packing against sequential best-fit decreasing."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candleworks.llm import queries
from candleworks.llm.inputs import read_table
from candleworks.llm.packing import assemble_sequences, pack_best_fit
from candleworks.llm.tokens import DEFAULT_TOKENIZER, Encoder, token_pieces
from tests.llm.corpora import documents, generate_text
from tests.support import make_dataframe, collect_sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "'s",
    "'",
    "a",
    "Word",
]
FRAGMENTS += ["42", "é", "漢字", "😀", "—", ".", "<", "<|endoftext|>"]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_definition())


def pack_token_ids(tokenizer, text, *suffix_ids):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids]
    return struct.pack(f"<{len(ids)}I", *ids)


def count_sequences(rows, capacity):
    """Count the packed sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space_counts = [0] * (capacity + 1)
    num_sequences = 0
    for length in sorted(lengths, reverse=True):
        free_space = next(
            (space for space in range(length, capacity) if free_space_counts[space]),
            capacity,
        )
        num_sequences += free_space == capacity
        free_space_counts[free_space] -= 1
        free_space_counts[free_space - length] += 1
    return num_sequences


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    expected = [pack_token_ids(tokenizer, text) for text in texts]
    assert list(encoder.encode([pa.array(texts), pa.array(texts)[1:]])) == [
        expected,
        expected[1:],
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    texts = ["Some  Words here", ""]
    expected = [pack_token_ids(Tokenizer.from_str(definition), text) for text in texts]
    assert list(Encoder(definition).encode([pa.array(texts)])) == [expected]


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    pieces_df = token_pieces(
        documents(spark, [None, "", " a" * 7, " a" * 8, " a" * 15]), max_tokens=8
    )
    assert collect_sorted_rows(pieces_df.drop("ids")) == [
        (0, 0, 0, 1),
        (1, 0, 0, 1),
        (2, 0, 0, 8),
        (3, 0, 0, 1),
        (3, 1, 1, 8),
        (4, 0, 0, 8),
        (4, 1, 8, 8),
    ]


LENGTH_DISTRIBUTIONS = {
    "uniform": lambda rng: rng.randint(1, 256),
    "mostly short": lambda rng: min(256, 1 + int(rng.lognormvariate(3.5, 1))),
    "one frequent length": lambda rng: (
        37 if rng.random() < 0.6 else rng.randint(1, 256)
    ),
    "all equal": lambda rng: 50,
    "halves": lambda rng: rng.choice([127, 128, 129]),
}


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, shape):
    rng = random.Random(shape)
    lengths = [LENGTH_DISTRIBUTIONS[shape](rng) for _ in range(4000)]
    pieces_df = make_dataframe(
        spark, "doc_id long, length long", enumerate(lengths)
    ).repartition(3)
    rows = pack_best_fit(pieces_df, capacity=256, range_pieces=500).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 256) <= 1.005 * best_fit_decreasing(lengths, 256)


def test_leaves_invalid_lengths_unassigned_and_packs_each_duplicate(spark):
    lengths = [None, 0, -1, 11, 5, 5]
    pieces_df = make_dataframe(
        spark,
        "length int, offset string, _number string",
        [(length, "old", "own") for length in lengths],
    )
    packed_df = pack_best_fit(pieces_df, capacity=10)
    unassigned = [(length, None, "own") for length in (None, -1, 0, 11)]
    assert set(
        collect_sorted_rows(packed_df.select("length", "offset", "_number"))
    ) == {(5, 0, "own"), (5, 5, "own"), *unassigned}


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [generate_text(i, i * 3) for i in range(30)]
    packed_df = pack_best_fit(
        token_pieces(documents(spark, texts), max_tokens=64), capacity=64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(bytes)
    for row in packed_df.orderBy("piece").collect():
        restored[row.doc_id] += sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert restored == {
        i: pack_token_ids(tokenizer, text, 0) for i, text in enumerate(texts)
    }


def test_packs_sample_corpus_losslessly_and_efficiently(spark, sample_dir, tokenizer):
    corpus = read_table(spark, sample_dir, "documents").collect()
    token_bytes = {row.doc_id: pack_token_ids(tokenizer, row.text, 0) for row in corpus}
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert 4 * sum(row.length for row in rows) == sum(map(len, token_bytes.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            token_bytes[row.doc_id][4 * row.start : 4 * (row.start + row.length)]
        )
    assert count_sequences(rows, 2048) <= best_fit_decreasing(
        [row.length for row in rows], 2048
    )
