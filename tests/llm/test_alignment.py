import random
import tracemalloc
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roomsweep.llm import sections
from roomsweep.llm.alignment import (
    Aligner,
    SpillCounting,
    align_tokens,
    link_statistics,
    pair_counts,
)
from roomsweep.llm.alignment.aligner import ID_BITS
from roomsweep.llm.alignment.runs import (
    COUNT_DTYPE,
    BlockCodec,
    encode_link_keys,
    merge_counts,
)
from roomsweep.llm.jobs import BYTE_TOKENIZER, PIECE_TOKENIZER, resolve_tokenizer_path
from roomsweep.llm.parcels import make_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    sort_rows,
    generate_text,
    with_extra_columns,
)

WHITESPACE_TEXTS = [
    " ",
    "  ",
    "a ",
    "a  ",
    " a",
    "a" + " " * 40 + "b",
    "<s> </s><unk><0x41>",
    "a ▁b",
    "a\n b\t \r",
]


@pytest.fixture(scope="module")
def aligner():
    return Aligner.from_files(
        resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(PIECE_TOKENIZER)
    )


def reference_alignments(rows):
    """Tokenize whole texts with both libraries; return the alignments, pair counts and maximum count per A id."""
    tokenizer_a = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_TOKENIZER)
    )

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = tokenizer_b.encode(text or "")
        if b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ids = encoding.ids
        a_ends = list(accumulate(map(len, encoding.tokens)))
        b_ends = list(accumulate(len(get_piece_bytes(token_id)) for token_id in b_ids))

        def find_overlapping(ids, ends, start, end):
            return ids[bisect_left(ends, start + 1) : bisect_left(ends, end) + 1]

        links = [
            (a, b)
            for a, span in zip(a_ids, pairwise([0, *a_ends]))
            for b in find_overlapping(b_ids, b_ends, *span)
        ]
        spans = pairwise([0, *sorted(set(a_ends) & set(b_ends))])
        id_groups = (
            (
                find_overlapping(a_ids, a_ends, *span),
                find_overlapping(b_ids, b_ends, *span),
            )
            for span in spans
        )
        return (
            a_ids,
            b_ids,
            ["|".join(",".join(map(str, ids)) for ids in group) for group in id_groups],
            links,
        )

    alignments = [align(text) for _, text in rows]
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return alignments, counts, max_counts


def reference_statistics(rows):
    alignments, counts, max_counts = reference_alignments(rows)
    for (doc_id, _), (a_ids, b_ids, groups, links) in zip(rows, alignments):
        sums = sum(counts[link] == max_counts[link[0]] for link in links), sum(
            counts[link] for link in links
        )
        yield doc_id, a_ids, b_ids, ";".join(groups), len(groups), len(links), *sums


def make_edge_case_rows(rng):
    texts = [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_TEXTS,
        *(generate_text(rng, rng.randrange(80), lang) for lang in [*SYLLABLES] * 12),
    ]
    return [*enumerate(texts), *[(30, texts[30])] * 25, (None, "no id")]


@pytest.mark.parametrize(
    "counting",
    [SpillCounting(), SpillCounting(150, radix_bits=2, block_records=7, fan_in=3)],
)
def test_link_statistics_match_reference_with_single_and_tree_merge(
    spark, aligner, counting
):
    session = spark.newSession()
    rows = make_edge_case_rows(random.Random(33))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    docs_df = with_extra_columns(
        make_documents_df(session, rows), "groups", "node", "row", "part", "n_best"
    )
    actual = link_statistics(docs_df, aligner, counting=counting).collect()
    assert sort_rows(actual) == sort_rows(reference_statistics(rows))


@pytest.mark.parametrize(
    "counting",
    [SpillCounting(), SpillCounting(150, radix_bits=2, block_records=7, fan_in=3)],
)
def test_pair_counts_match_reference(spark, aligner, counting):
    session = spark.newSession()
    rows = make_edge_case_rows(random.Random(41))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    actual = pair_counts(
        with_extra_columns(make_documents_df(session, rows), "part", "best"),
        aligner,
        counting,
    ).collect()
    _, counts, max_counts = reference_alignments(rows)
    assert sort_rows(actual) == sort_rows(
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    )


@pytest.mark.parametrize("section_bytes", [1, 2, 3, 50])
def test_alignment_is_independent_of_section_size(aligner, monkeypatch, section_bytes):
    monkeypatch.setattr(sections, "SECTION_BYTES", section_bytes)
    rows = make_edge_case_rows(random.Random(42))[:30]
    actual = pa.table(
        aligner.columns(aligner.align(pa.array([text for _, text in rows])))
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        row[1:6] for row in reference_statistics(rows)
    ]


def test_round_trip_mismatch_in_any_section_drops_tokens_of_affected_text_only(
    aligner, monkeypatch
):
    monkeypatch.setattr(sections, "SECTION_BYTES", 40)
    text = generate_text(random.Random(43), 60)
    rows = list(
        enumerate(
            [text, f"▁ {text}", f"{text} ▁ {text}", text, f"{text} ▁", None, text]
        )
    )
    actual = pa.table(
        aligner.columns(aligner.align(pa.array([text for _, text in rows])))
    )
    assert [count > 0 for count in actual["n_links"].to_pylist()] == [
        True,
        False,
        False,
        True,
        False,
        False,
        True,
    ]
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        row[1:6] for row in reference_statistics(rows)
    ]


def test_link_keys_are_independent_of_section_size(aligner, monkeypatch):
    texts = pa.array([text for _, text in make_edge_case_rows(random.Random(44))])
    (unsplit,) = aligner.align(texts)
    monkeypatch.setattr(sections, "SECTION_BYTES", 100)
    keys = [encode_link_keys(section, 6) for section in aligner.align(texts)]
    assert len(keys) > 100 and np.array_equal(
        np.concatenate(keys), encode_link_keys(unsplit, 6)
    )


def test_long_text_peak_memory_is_bounded_by_output_size(aligner, monkeypatch):
    monkeypatch.setattr(sections, "SECTION_BYTES", 50_000)
    texts = pa.array([" ".join([generate_text(random.Random(45), 2000)] * 150)])
    tracemalloc.start()
    result = pa.table(aligner.columns(aligner.align(texts)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * result.nbytes


def test_handles_text_with_links_exceeding_spill_buffer(spark, aligner):
    rng = random.Random(34)
    rows = [
        (1, generate_text(rng, 180_000)),
        (2, "x" * 5000),
        (3, generate_text(rng, 50)),
    ]
    actual = link_statistics(
        make_documents_df(spark, rows), aligner, counting=SpillCounting(100_000)
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_statistics(rows))


def test_align_tokens_does_not_shuffle(spark, aligner):
    rows = make_edge_case_rows(random.Random(35))
    aligned_df = align_tokens(make_documents_df(spark, rows), aligner)
    assert sort_rows(aligned_df.collect()) == sort_rows(
        row[:6] for row in reference_statistics(rows)
    )
    assert "Exchange" not in aligned_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, aligner, rows):
    actual = link_statistics(make_documents_df(spark, rows), aligner).collect()
    assert sort_rows(actual) == [(doc_id, [], [], "", 0, 0, 0, 0) for doc_id, _ in rows]
    assert pair_counts(make_documents_df(spark, rows), aligner).count() == 0


def test_merge_counts_yields_sorted_chunks_without_splitting_a_ids():
    rng = np.random.default_rng(36)
    codec = BlockCodec()
    runs = []
    expected = Counter()
    for _ in range(20):
        pairs = np.unique(
            rng.integers(400, size=500) << ID_BITS | rng.integers(3, size=500)
        )
        counts = make_records(COUNT_DTYPE, pairs, rng.integers(1, 2**40, len(pairs)))
        expected.update(dict(counts.tolist()))
        runs.append(
            [
                codec.write(counts[start : start + 10])
                for start in range(0, len(counts), 10)
            ]
        )
    chunks = list(merge_counts(codec.in_order(runs), 100))
    assert (
        np.concatenate(chunks).tolist() == sorted(expected.items())
        and max(map(len, chunks)) < 100
    )
    assert all(
        prev["pair"][-1] >> ID_BITS < curr["pair"][0] >> ID_BITS
        for prev, curr in pairwise(chunks)
    )
