import base64
import math
import random
from collections import Counter
from itertools import pairwise

import pytest
import zstandard

from roomsweep.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_bands,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_extra_columns,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "$> ", "é\t"], k=rng.randrange(80)))
        for _ in range(150)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *small_vocab_texts,
                *small_vocab_texts[:5],
                generate_text(rng, 400_000),
            ]
        )
    )
    actual = (
        assess_quality(make_documents_df(spark, rows))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_rules_report_rejection_reasons_and_keep_prose_of_any_length(spark):
    rng = random.Random(2)

    def generate_noise(size):
        return base64.encodebytes(rng.randbytes(size)).decode()

    cases = [
        ("too_short", None),
        ("too_short", generate_text(rng, 9)),
        ("repeated_words", "buy it now or never " * 20),
        (
            "repetitive",
            " ".join(f"catalogue-item-number-{n}-out-of-stock" for n in range(200)),
        ),
        ("incompressible", generate_noise(6000)),
        (
            "odd_chunks",
            " ".join(f"{n}{'=' * 100}" for n in range(40)) + " " + generate_noise(4000),
        ),
        *(
            (None, generate_text(rng, n_words, lang))
            for n_words in (10, 30, 100, 1000, 20_000)
            for lang in ("aa", "cc")
        ),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )
    actual = assess_quality(docs_df).orderBy("doc_id").collect()
    assert [(row.reason, row.kept) for row in actual] == [
        (reason, reason is None) for reason, _ in cases
    ]
    raw_bytes = cases[-1][1].encode()
    assert actual[-1].compression_ratio == pytest.approx(
        len(zstandard.compress(raw_bytes, 3)) / len(raw_bytes)
    )
    assert actual[-1].n_chunks == -(-len(raw_bytes) // 1024)
    assert actual[0].compression_ratio is None


def is_compression_ratio_in_band(bands, data):
    clamped_length = min(max(len(data), bands[0][0]), bands[-1][0])
    left_knot, right_knot = next(
        pair for pair in pairwise(bands) if clamped_length <= pair[1][0]
    )
    fraction = math.log(clamped_length / left_knot[0], right_knot[0] / left_knot[0])
    low, high = (
        left_knot[i] + fraction * (right_knot[i] - left_knot[i]) for i in (1, 2)
    )
    return low <= len(zstandard.compress(data, 3)) / len(data) <= high


def reference_verdict(text, rules):
    data = (text or "").encode()
    chunks = (
        [data[:end][-1024:] for end in range(1024, len(data) + 1024, 1024)]
        if len(data) > 1024
        else []
    )
    if reference_metrics(text)[-1] or sum(
        not is_compression_ratio_in_band(rules.bands, chunk) for chunk in chunks
    ) > 0.3 * len(chunks):
        return False
    return all(
        is_compression_ratio_in_band(bands, data)
        for bands in (rules.bands, rules.fitted_bands)
        if bands
    )


def test_fitted_bands_reject_mild_noise_and_are_robust_to_near_duplicates(spark):
    rng = random.Random(49)
    clean_texts = [generate_text(rng, int(60 * 8 ** rng.random())) for _ in range(900)]
    word_lists = (generate_text(rng, 200).split() for _ in range(30))
    noisy_texts = [
        " ".join(word + rng.randbytes(rng.choice([0, 2])).hex() for word in words)
        for words in word_lists
    ]
    near_duplicates = [f"{clean_texts[0]} {number}" for number in range(2000)]
    texts = [*clean_texts, *noisy_texts, *near_duplicates, *EDGE_CASE_TEXTS]
    docs_df = with_extra_columns(
        make_documents_df(spark, enumerate(texts)), "length", "ratio"
    )
    default_rules = QualityRules()
    fitted_rules = fit_bands(docs_df)
    assessments = (
        assess_quality(docs_df, rules).select("doc_id", "kept").collect()
        for rules in (default_rules, fitted_rules)
    )
    default_verdicts, fitted_verdicts = (
        [kept for _, kept in sorted(rows)] for rows in assessments
    )
    assert default_verdicts == [
        reference_verdict(text, default_rules) for text in texts
    ] and all(default_verdicts[:2930])
    assert fitted_verdicts == [reference_verdict(text, fitted_rules) for text in texts]
    assert fitted_verdicts[:2930] == [True] * 900 + [False] * 30 + [True] * 2000


def test_fit_bands_falls_back_to_defaults_with_too_few_texts(spark):
    for rows in ([], list(enumerate(EDGE_CASE_TEXTS))):
        rules = fit_bands(make_documents_df(spark, rows))
        assert all(
            tuple(bounds) == rules.band(knot) for knot, *bounds in rules.fitted_bands
        )
        assert rules.text_band(10**6) == pytest.approx(rules.band(10**6))


def test_compression_ratio_bounds_decrease_with_length():
    lower_bounds, upper_bounds = QualityRules().band([0, 100, 1000, 10**4, 10**9])
    assert list(lower_bounds) == sorted(lower_bounds, reverse=True) and list(
        upper_bounds
    ) == sorted(upper_bounds, reverse=True)


def test_filter_leaves_valid_rows_unchanged(spark):
    valid_text = generate_text(random.Random(3), 50)
    docs_df = with_extra_columns(
        make_documents_df(
            spark,
            [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")],
        ),
        "kept",
        "reason",
    )
    assert sort_rows(drop_low_quality(docs_df).collect()) == sort_rows(
        docs_df.filter(docs_df.text == valid_text).collect()
    )
    assert assess_quality(docs_df).filter("kept").count() == 3
    assert drop_low_quality(make_documents_df(spark, [])).count() == 0
