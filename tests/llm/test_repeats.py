import random
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from roomsweep.llm.parcels import FAN_OUT_SETTING
from roomsweep.llm.repeats import (
    candidates,
    find_repeats,
    kept_bytes,
    remove_repeats,
    seeds,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_extra_columns,
)


def reference_repeats(rows, length):
    """Yield each document's ID, repeated spans and remaining bytes, using a set of all previously seen windows."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                repeat_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"\1+", repeat_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )


def assert_matches_reference(spark, rows, length):
    repeats_df = find_repeats(make_documents_df(spark, rows), length)
    actual = (
        repeats_df.select("doc_id", "spans", kept_bytes(col("text"), col("spans")))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row[0], list(map(tuple, row[1])), row[2]) for row in actual] == list(
        reference_repeats(rows, length)
    )


def generate_overlapping_corpus(seed):
    rng = random.Random(seed)
    base_text = generate_text(rng, 300, "bb")
    long_text = generate_text(rng, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        long_text,
        "x" + long_text[:50_000] + "y" + long_text[50_000:],
        "ab" * 30_000,
        base_text[:90] * 3,
    ]
    for _ in range(120):
        start = rng.randrange(len(base_text))
        texts.append(
            generate_text(rng, rng.randrange(30))
            + base_text[start : start + rng.randrange(80, 260)]
            + generate_text(rng, 5)
        )
    # Repeats of exactly 99, 100 and 101 bytes.
    for size in (99, 100, 101):
        passage = generate_text(rng, 60)[:size]
        texts += [f"<{passage}>", f"[{passage}]", passage]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_repeats_match_brute_force(spark):
    assert_matches_reference(spark, generate_overlapping_corpus(5), 100)


def test_oversized_buckets_and_small_batches_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(seeds, "CROWDED_SEEDS", 6000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert_matches_reference(spark, generate_overlapping_corpus(6), 100)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_multi_hop_shuffle_does_not_affect_results(spark):
    session = spark.newSession()
    session.conf.set(FAN_OUT_SETTING, 6)
    assert_matches_reference(session, generate_overlapping_corpus(9), 100)


def test_position_overflow_fails_job(spark, monkeypatch):
    monkeypatch.setattr(candidates, "_ROW_BITS", 0)
    with pytest.raises((PySparkException, Py4JJavaError), match="more than 1 segments"):
        find_repeats(make_documents_df(spark, [(n, "a" * 200) for n in range(5000)]))


@pytest.mark.parametrize("length", [1, 13, 33, 150])
def test_other_window_lengths_match_brute_force_on_repetitive_text(spark, length):
    rng = random.Random(length)
    blocks = [
        "a" * (length // 6 + 1),
        "ab" * (length // 9 + 1),
        "é" * (length // 8 + 1) + "b",
    ]
    assert_matches_reference(
        spark,
        [(n, "".join(rng.choices(blocks, k=rng.randrange(30)))) for n in range(80)],
        length,
    )


def test_matches_never_cross_document_boundaries(spark):
    text = generate_text(random.Random(7), 60)[:150]
    assert_matches_reference(spark, [(1, text[:75]), (2, text[75:]), (3, text)], 100)


def test_removal_preserves_rows_columns_and_utf8_boundaries(spark):
    passage = generate_text(random.Random(8), 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"<ũ{passage}è>"),
        (2, f"<ũ{passage}è>"),
        (None, passage),
        (3, None),
        (1, ""),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "spans", "_spans", "doc", "digest"
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        (1, f"é{passage}é"),
        (2, "<>"),
        (2, "<>"),
        (None, ""),
        (3, None),
        (1, ""),
    ]
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0
