import os
import random
import string
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from logloom.llm import tokens
from logloom.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from logloom.llm.queries import packed_sequences
from logloom.llm.stages import TOKENIZER_FILE
from logloom.llm.tokens import tokenize_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


def vocabulary_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(documents, tokenizer_path, max_length):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in documents], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(documents, encodings, strict=True):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece_index, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def count_valid_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    return spark.createDataFrame(pa.table({"length": pa.array(lengths, pa.int64())}))


def test_packing_preserves_all_tokens_with_low_padding(spark, sample_data):
    packed = packed_sequences(spark, sample_data).collect()
    expected = reference_pieces(
        read_table_rows(sample_data, "documents", "doc_id", "text"),
        vocabulary_path(),
        2048,
    )
    assert sort_rows(row[:5] for row in packed) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        count_valid_sequences(packed, 2048)
        <= 1.01 * sum(row.length for row in packed) / 2048
    )


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_match_reference_encoding(spark, name, by_word):
    edge_case_text = (
        "It's ~ a~b ~~ é ́x <|endoftext|>y 12'll \x1c \x85 \v 　 ΟΔΟΣ " + "z" * 3000
    )
    documents = [
        *EDGE_CASE_ROWS,
        (1, edge_case_text),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, generate_text(4, 20_000) + edge_case_text),
    ]
    pieces = tokenize_documents(
        with_conflicting_columns(make_documents_df(spark, documents)),
        vocabulary_path(name),
        64,
        by_word=by_word,
    )
    assert rows(pieces) == sort_rows(
        reference_pieces(documents, vocabulary_path(name), 64)
    )


def assert_matches_reference_encoding(spark, texts, tokenizer_path):
    documents = list(enumerate(texts))
    pieces = tokenize_documents(
        make_documents_df(spark, documents).coalesce(2),
        tokenizer_path,
        512,
        by_word=True,
    )
    assert rows(pieces) == sort_rows(reference_pieces(documents, tokenizer_path, 512))


def test_mixed_case_punctuation_and_unicode_match_reference_encoding(spark):
    characters = [*map(chr, range(0x1200)), *"ΩKÅﬁ　"]
    texts = [f"A{char} a{char}, {char}Z. J{char}!? {char}" for char in characters]
    rng = random.Random(0)
    symbols = [*"aAsStTéÉİяЯ1 ̌", *string.punctuation, "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts += [
        " ".join("".join(rng.choices(symbols, k=rng.randint(1, 4))) for _ in range(50))
        for _ in range(500)
    ]
    assert_matches_reference_encoding(spark, texts, vocabulary_path())


@pytest.mark.parametrize(
    "step, other",
    [
        ("normalizer", normalizers.NFC()),
        ("pre_tokenizer", pre_tokenizers.WhitespaceSplit()),
    ],
)
def test_case_sensitive_or_whitespace_split_tokenizer_matches_reference_encoding(
    spark, tmp_path, step, other
):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer_path = str(tmp_path / "changed.json")
    setattr(tokenizer, step, other)
    tokenizer.save(tokenizer_path)
    assert_matches_reference_encoding(
        spark, [generate_text(seed) for seed in range(5)], tokenizer_path
    )


@pytest.mark.parametrize("room", [150, 1_000_000])
def test_token_ids_do_not_depend_on_cache_state(monkeypatch, room):
    monkeypatch.setattr(tokens, "_PARTS_REMEMBERED", room)
    tokenizer = Tokenizer.from_file(vocabulary_path())
    encoder = tokens._WordEncoder(tokenizer)
    for text in [generate_text(seed % 7) for seed in range(20)] + [
        text for _, text in EDGE_CASE_ROWS
    ]:
        ids, _ = encoder(pa.array([text], pa.string()))
        assert (
            ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert len(encoder.parts) <= room + 150


def test_very_long_text_is_not_truncated(spark):
    docs = make_documents_df(
        spark, [(1, "few words"), (2, "word " * 600_000), (3, "few more words")]
    ).coalesce(1)
    pieces = tokenize_documents(docs, vocabulary_path(), 2048, by_word=True)
    assert rows(pieces.groupBy("doc_id").sum("length")) == [
        (1, 3),
        (2, 600_001),
        (3, 4),
    ]


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None)
def test_best_fit_selects_fullest_bin_that_fits(sizes):
    bin_loads = {}
    for size, bin_id, offset in zip(sizes, *pack_best_fit(sizes, 20), strict=True):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max(
                [load for load in bin_loads.values() if load + size <= 20], default=0
            )
        )
        bin_loads[bin_id] = offset + size


def test_tree_merges_partially_filled_leaf_sequences(spark):
    packed = pack_pieces(
        make_pieces_df(spark, [1] * 600), capacity=1000, node_size=20, fan_in=4
    ).collect()
    assert len(packed) == 600
    assert count_valid_sequences(packed, 1000) == 1


def test_packing_across_many_leaves_is_near_optimal(spark):
    rng = random.Random(0)
    lengths = [min(200, 1 + int(rng.expovariate(1 / 50))) for _ in range(6000)]
    packed = pack_pieces(
        make_pieces_df(spark, sorted(lengths)), capacity=200, node_size=400, fan_in=4
    ).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert count_valid_sequences(packed, 200) <= 1.005 * sum(lengths) / 200


def test_invalid_lengths_and_extra_columns(spark):
    pieces = with_conflicting_columns(make_pieces_df(spark, [None, 0, 11, 10, 5, 5]))
    packed = pack_pieces(pieces, 10)
    assert sorted(packed.columns) == sorted(pieces.columns)
    assert rows(packed.select("length", "offset")) == [
        (None, None),
        (0, None),
        (5, 0),
        (5, 5),
        (10, 0),
        (11, None),
    ]
    assert (
        pack_pieces(
            tokenize_documents(make_documents_df(spark, []), vocabulary_path(), 10), 10
        ).collect()
        == []
    )


def test_pieces_round_trip_through_assembled_sequences(spark):
    documents = [(n, generate_text(n, 3 * n)) for n in range(30)]
    unpacked = []
    for row in assemble_sequences(
        pack_pieces(
            tokenize_documents(
                make_documents_df(spark, documents), vocabulary_path(), 64
            ),
            64,
        )
    ).collect():
        ends = [*row.offsets[1:], len(row.ids) // 4]
        unpacked += [
            (doc_id, row.ids[4 * start : 4 * end])
            for doc_id, start, end in zip(row.doc_ids, row.offsets, ends, strict=True)
        ]
    assert sorted(unpacked) == sorted(
        (piece[0], piece[4])
        for piece in reference_pieces(documents, vocabulary_path(), 64)
    )
