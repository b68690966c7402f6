import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomsweep.llm.jobs import default_tokenizer_path
from roomsweep.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from roomsweep.llm.tokens import TOKEN_DTYPE, TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_extra_columns,
)

FRAGMENTS = [*"aZÉÿß×.,!'<|> \n1̸́̌ \x1cJİΣ", "'s", "'LL", "<|endoftext|>", "word"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
def test_word_level_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encoder.by_word
    assert_same_ids(encoder, tokenizer, texts)


def test_latin_character_encoding_matches_tokenizer(encoder, tokenizer):
    assert_same_ids(
        encoder, tokenizer, [f"{c} a{c}, {c}{c}b." for c in map(chr, range(0x250))]
    )


def test_added_token_keeps_its_id():
    extended_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    extended_tokenizer.add_tokens(["zzyzxq"])
    assert_same_ids(
        TextEncoder(extended_tokenizer.to_str()), extended_tokenizer, ["a zzyzxq b"]
    )


def test_whitespace_preserving_tokenizer_disables_word_level_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    encoder = TextEncoder(tokenizer_json)
    assert not encoder.by_word
    assert_same_ids(encoder, Tokenizer.from_str(tokenizer_json), EDGE_CASE_TEXTS)


def test_best_fit_chooses_fullest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 12, 10, 9, 8]), 20)
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 2, 1], [19, 0, 0, 10, 12])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 20), st.lists(st.integers(0, 25), min_size=1, max_size=3)
        ),
        max_size=40,
    )
)
def test_best_fit_chooses_fullest_bin_with_capacity_and_no_key_conflict(items):
    bins, offsets = best_fit_decreasing(
        np.array([size for size, _ in items]), 20, [keys for _, keys in items]
    )
    bin_loads = defaultdict(int)
    bin_keys = defaultdict(set)
    for item_idx, (size, keys) in sorted(
        enumerate(items), key=lambda entry: (-entry[1][0], entry[1][1][0])
    ):
        eligible_bins = [
            bin_id
            for bin_id, load in bin_loads.items()
            if load + size <= 20 and not bin_keys[bin_id] & set(keys)
        ]
        assert bins[item_idx] in (eligible_bins or [item_idx])
        assert (
            offsets[item_idx]
            == bin_loads[bins[item_idx]]
            == max(map(bin_loads.get, eligible_bins), default=0)
        )
        bin_loads[bins[item_idx]] += size
        bin_keys[bins[item_idx]] |= set(keys)


def get_sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_pieces_and_sequences_contain_every_token_exactly_once(spark, tokenizer):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 3000),
        *(generate_text(rng, rng.randrange(25)) for _ in range(400)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    config = PackingConfig(capacity=64, end_id=7, fan_in=2)
    packed_df = pack_documents(
        with_extra_columns(make_documents_df(spark, rows, 8), "ids", "fill"),
        default_tokenizer_path(),
        config,
    )
    pieces, expected = packed_df.collect(), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7],
            TOKEN_DTYPE,
        )
        for start in range(0, len(ids), 64):
            expected.append(
                (
                    doc_id,
                    start // 64,
                    start,
                    len(ids[start:][:64]),
                    ids[start:][:64].tobytes(),
                )
            )
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    lengths = get_sequence_lengths(pieces, 64)
    assert len(lengths) <= 1.05 * sum(lengths) / 64

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_underfull_bins_merge_across_partitions_over_multiple_rounds(spark):
    docs_df = make_documents_df(
        spark, [(n, "a a a") for n in range(12)]
    ).repartitionByRange(12, "doc_id")
    pieces = pack_documents(
        docs_df, default_tokenizer_path(), PackingConfig(capacity=48, fan_in=2)
    ).collect()
    assert get_sequence_lengths(pieces, 48) == [48]


def test_unmergeable_bins_are_all_returned(spark):
    docs_df = make_documents_df(spark, [(n, "a " * 9) for n in range(50)])
    pieces = pack_documents(
        docs_df, default_tokenizer_path(), PackingConfig(capacity=16, fan_in=2)
    ).collect()
    assert get_sequence_lengths(pieces, 16) == [10] * 50


def test_small_bins_merge_into_large_bins_despite_partition_skew(spark):
    long_docs_df = make_documents_df(
        spark, [(n, "a " * (9 if n % 20 == 0 else 12)) for n in range(80)], 1
    )
    short_docs_df = make_documents_df(
        spark, [(n, "a " * 5) for n in range(100, 104)]
    ).repartitionByRange(4, "doc_id")
    pieces = pack_documents(
        long_docs_df.union(short_docs_df),
        default_tokenizer_path(),
        PackingConfig(capacity=16, fan_in=2),
    ).collect()
    assert sorted(get_sequence_lengths(pieces, 16)) == [13] * 76 + [16] * 4


@pytest.mark.parametrize("together", [True, False])
def test_separates_duplicates_with_minimal_overhead_regardless_of_row_order(
    spark, together
):
    rng = random.Random(42)
    rows = [(n, "a " * rng.randrange(90)) for n in range(700)] + [
        (None, "a"),
        (None, "b"),
    ]
    docs_df = make_documents_df(
        spark, [row for row in rows for _ in range(3)] if together else rows * 3, 8
    )
    baseline, separated = (
        pack_documents(
            docs_df,
            default_tokenizer_path(),
            PackingConfig(capacity=64, fan_in=4, copies_apart=enabled),
        ).collect()
        for enabled in (False, True)
    )
    assert sort_rows(piece[:5] for piece in separated) == sort_rows(
        piece[:5] for piece in baseline
    )
    assert len(
        {
            (piece.sequence_id, piece.doc_id, piece.piece, bytes(piece.ids))
            for piece in separated
        }
    ) == len(separated)
    assert len(get_sequence_lengths(separated, 64)) <= 1.01 * len(
        get_sequence_lengths(baseline, 64)
    )


def test_heavily_duplicated_row_gets_one_sequence_per_copy(spark):
    docs_df = make_documents_df(
        spark, [(1, "a")] * 30_000 + [(n, "a") for n in range(2, 50)]
    )
    pieces = pack_documents(
        docs_df, default_tokenizer_path(), PackingConfig(capacity=16, copies_apart=True)
    ).collect()
    assert len({piece.sequence_id for piece in pieces if piece.doc_id == 1}) == 30_000
    assert (
        len(pieces) == 30_048
        and len(get_sequence_lengths(pieces, 16)) <= 30_000 + 48 // 8
    )


def test_long_text_is_split_into_full_length_pieces(spark, tokenizer):
    text = generate_text(random.Random(43), 350_000)
    pieces = (
        pack_documents(make_documents_df(spark, [(1, text)]), default_tokenizer_path())
        .orderBy("piece")
        .collect()
    )
    ids = np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0], TOKEN_DTYPE
    )
    assert b"".join(piece.ids for piece in pieces) == ids.tobytes() and len(
        pieces
    ) == -(-len(ids) // 2048)


def test_empty_input(spark):
    assert (
        pack_documents(make_documents_df(spark, []), default_tokenizer_path()).count()
        == 0
    )
