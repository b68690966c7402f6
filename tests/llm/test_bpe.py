"""Tests for the byte-level BPE codec. All texts, including the invalid byte sequences, are synthetic."""

import base64
import json
import random
import sys
import tracemalloc
from itertools import pairwise, product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from roomsweep.llm import sections
from roomsweep.llm.bpe import ByteLevelCodec, decode_ids, encode_texts
from roomsweep.llm.bpe.merges import MergeTable
from roomsweep.llm.jobs import (
    BYTE_TOKENIZER,
    default_tokenizer_path,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    sort_rows,
    generate_text,
    with_extra_columns,
)

FRAGMENTS = [
    *" \n\t\r 　\x85\x1c'!.1²aßS中😀́",
    "  ",
    "'s",
    "'re",
    "'ll",
    "'l",
    "ve",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec():
    return ByteLevelCodec.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


def encode_with_codec(codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def encode_with_reference(tokenizer, texts):
    return [
        row.ids
        for row in tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def make_tokenizer(merges):
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def generate_merges(rng):
    """Generate random merge rules over a two-letter alphabet, with many ties and unreachable tokens."""
    tokens, merges = ["a", "b"], []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            tokens.append("".join(pair))
            merges.append(pair)
    return merges


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
        | st.none(),
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(codec, library, texts):
    assert encode_with_codec(codec, texts) == encode_with_reference(library, texts)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "ü", "а "])).map("".join) | st.none()
    ),
    st.integers(1, 9),
)
def test_encoding_is_independent_of_section_size(codec, library, texts, size):
    with patch.object(sections, "SECTION_BYTES", size):
        assert encode_with_codec(codec, texts) == encode_with_reference(library, texts)


def test_long_text_peak_memory_is_bounded_by_output_size(codec, monkeypatch):
    monkeypatch.setattr(sections, "SECTION_BYTES", 1 << 16)
    texts = pa.array([generate_text(random.Random(39), 20_000) * 30])
    tracemalloc.start()
    ids, _ = codec.encode(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 3 * ids.nbytes


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_codec_from_ranks_matches_tiktoken(name):
    path = resolve_tokenizer_path(name)
    special_tokens = {"<|endoftext|>": 50256}
    rng = random.Random(40)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    # Pre-tokenization regex used by byte-level tokenizers.
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    reference = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *tokens,
        *("".join(rng.choices(tokens, k=30)) for _ in range(2000)),
    ]
    codec = ByteLevelCodec.from_ranks(path, special_tokens)
    ids = encode_with_codec(codec, texts)
    assert ids == [reference.encode(text, allowed_special="all") for text in texts]
    assert codec.spelling.texts(pa.array(ids)).to_pylist() == texts


def test_pre_tokenization_matches_reference_across_unicode(codec, library):
    characters = [
        chr(codepoint)
        for codepoint in range(0, sys.maxunicode, 61)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        f"a{character}1{character}!{character} {character}'s"
        for character in characters
    ]
    assert encode_with_codec(codec, texts) == encode_with_reference(library, texts)


def test_encodes_very_long_words(codec, library):
    rng = random.Random(30)
    texts = [
        "a" * 100_001,
        "-" * 20_000,
        " " * 5000 + "x",
        "".join(rng.choices("etaoinshr", k=200_000)),
        "12" * 129,
    ]
    assert encode_with_codec(codec, texts) == encode_with_reference(library, texts)


@pytest.mark.parametrize("seed", range(12))
def test_token_pairs_are_compatible_iff_reencoding_preserves_them(seed):
    merges = generate_merges(random.Random(seed))
    tokenizer = make_tokenizer(merges)
    codec = ByteLevelCodec(json.loads(tokenizer.to_str()))
    tokens = [
        token
        for token in ["a", "b", *map("".join, merges)]
        if tokenizer.encode(token).tokens == [token]
    ]
    pairs = list(product(tokens, repeat=2))
    left, right = np.array(
        [[tokenizer.token_to_id(token) for token in pair] for pair in pairs], np.int32
    ).T
    assert codec.merges.compatible(left, right).tolist() == [
        tokenizer.encode(a + b).tokens == [a, b] for a, b in pairs
    ]

    words = [
        "".join(letters)
        for size in range(1, 11)
        for letters in product("ab", repeat=size)
    ]
    assert encode_with_codec(codec, [*words, "".join(words)]) == encode_with_reference(
        tokenizer, [*words, "".join(words)]
    )


@pytest.mark.parametrize("stretch, steps", [(1, 128), (3, 0), (7, 2)])
def test_encoding_is_independent_of_long_word_chunking(monkeypatch, stretch, steps):
    monkeypatch.setattr("roomsweep.llm.bpe.merges._STRETCH", stretch)
    monkeypatch.setattr("roomsweep.llm.bpe.merges._MOST_STEPS", steps)
    for rng in map(random.Random, range(12)):
        tokenizer = make_tokenizer(generate_merges(rng))
        runs = [
            rng.choice(["a", "b", "ab", "aab"]) * rng.choice([1, 1, 2, 40])
            for _ in range(50)
        ]
        words = ["".join(rng.choices(runs, k=rng.randrange(1, 20))) for _ in range(60)]
        assert encode_with_codec(
            ByteLevelCodec(json.loads(tokenizer.to_str())), words
        ) == encode_with_reference(tokenizer, words)


def test_long_sequences_and_runs_merge_without_heap_fallback(
    codec, library, monkeypatch
):
    rng = random.Random(46)
    texts = [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in ("ACGT", "0123456789", "etaoinshr")
    ]
    texts += [" " + "a" * 100_000, " " + "-" * 100_000, "ab" * 50_000 + "c"]
    monkeypatch.delattr(MergeTable, "_merge_by_heap")
    assert encode_with_codec(codec, texts) == encode_with_reference(library, texts)


def test_merges_only_distinct_words_that_miss_fast_path(monkeypatch):
    tokenizer = make_tokenizer([("b", "c"), ("a", "b")])
    original_merge = MergeTable.merge
    merged_lengths = []
    codec = ByteLevelCodec(json.loads(tokenizer.to_str()))

    def merge_spy(table, symbols, lengths):
        merged_lengths.extend(lengths.tolist())
        return original_merge(table, symbols, lengths)

    monkeypatch.setattr(MergeTable, "merge", merge_spy)
    texts = ["abab.abc.bcab", "abc"]
    assert encode_with_codec(codec, texts) == encode_with_reference(
        tokenizer, texts
    ) and merged_lengths == [3]


@pytest.mark.parametrize("section_bytes", [1, sections.SECTION_BYTES])
def test_added_tokens_use_longest_match_and_special_tokens_can_be_plain_text(
    monkeypatch, section_bytes
):
    monkeypatch.setattr(sections, "SECTION_BYTES", section_bytes)
    tokenizer = make_tokenizer([("a", "b")])
    tokenizer.add_special_tokens(["<s>", "<s>>"])
    tokenizer.add_tokens([AddedToken("b a", normalized=False)])
    texts = ["ab ab<s>><s> 's<", "s>", "<s>"]
    for tokenizer.encode_special_tokens in (False, True):
        codec = ByteLevelCodec(
            json.loads(tokenizer.to_str()),
            plain_specials=tokenizer.encode_special_tokens,
        )
        assert encode_with_codec(codec, texts) == encode_with_reference(
            tokenizer, texts
        )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="a normalizer.*end_of_word_suffix"):
        ByteLevelCodec.from_file(default_tokenizer_path())
    with pytest.raises(ValueError, match="two earlier ones"):
        ByteLevelCodec(json.loads(make_tokenizer([("ab", "c"), ("a", "b")]).to_str()))


def test_edge_case_rows_round_trip(spark, codec, library):
    rng = random.Random(31)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, 300, lang) for lang in SYLLABLES),
                generate_text(rng, 400_000),
            ]
        )
    )
    rows += [rows[4], (None, "no id")]
    docs_df = with_extra_columns(make_documents_df(spark, rows), "ids", "decoded")
    actual_df = decode_ids(
        encode_texts(docs_df, codec), codec, output="decoded"
    ).select("doc_id", "ids", "decoded", "_copy")
    expected = zip(rows, encode_with_reference(library, [text for _, text in rows]))
    assert sort_rows(actual_df.collect()) == sort_rows(
        (doc_id, ids, text or "", "extra") for (doc_id, text), ids in expected
    )
    assert (
        actual_df._jdf.queryExecution().optimizedPlan().toString().count("encode(") == 1
    )
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), codec), codec).count()
        == 0
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark, codec):
    docs_df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert decode_ids(encode_texts(docs_df, codec), codec).first().text == "a�b"


def test_decoding_matches_reference_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(32)
    id_lists = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(rng.randrange(30))]
        for _ in range(300)
    ]
    ids_df = spark.createDataFrame(
        enumerate([*id_lists, [50256], None, [None, -1, 64]]),
        "n int, ids array<bigint>",
    )
    actual = [row.text for row in decode_ids(ids_df, codec).orderBy("n").collect()]
    assert actual == [
        *library.decode_batch([*id_lists, [50256]], skip_special_tokens=False),
        "",
        "a",
    ]
