"""Check each job's schema and values on edge-case rows against Python references. All texts and URLs are synthetic."""

import hashlib
import math
import random
import zlib
from collections import Counter
from datetime import datetime

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from roomsweep.llm import jobs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_table,
    split_lowercase_words,
    generate_text,
    split_words,
)
from tests.llm.test_alignment import reference_statistics
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_quality import reference_metrics
from tests.llm.test_repeats import reference_repeats
from tests.llm.test_scoring import reference_scores
from tests.llm.test_search import reference_top_k
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(51)
    texts = [
        (generate_text(rng, rng.choice([8, 60, 150]), lang), lang)
        for lang in [*SYLLABLES] * 30
    ]
    texts = [
        (text + " blorf zibble" * (i % 7 == 0), lang)
        for i, (text, lang) in enumerate(texts)
    ]
    texts += [
        *((text, None) for text in EDGE_CASE_TEXTS),
        *texts[:5],
        (generate_text(rng, 2500), "aa"),
    ]
    return [
        (7 * i - 50, *text, rng.choice(["web", "web", "books", "", None]))
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def vectors():
    matrix = (
        np.random.default_rng(52).normal(scale=0.2, size=(150, 6)).astype(np.float32)
    )
    return list(
        enumerate([*matrix.tolist(), *matrix[:30].tolist(), [0.0] * 6, [-0.0] * 6], -50)
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory, rows, vectors):
    data_dir = tmp_path_factory.mktemp("corpus")
    ids, embeddings = zip(
        *vectors,
        (200, None),
        (250, [None] * 6),
        (300, [math.nan] * 6),
        (301, [math.inf] * 6),
    )
    labels = {
        "quality": [1] * 80,
        "toxic": [int("blorf" in row[1]) for row in rows[:80]],
    }
    tables = {
        "documents": make_documents_table(rows),
        "embeddings": pa.table(
            {"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(pa.float32()))}
        ),
        "labels": pa.table(
            {
                "doc_id": [row[0] for row in rows[:80]],
                **{k: np.int32(v) for k, v in labels.items()},
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def result(df, schema):
    """Assert that the leading columns match ``schema`` and return their rows, sorted."""
    fields = [tuple(field.split()) for field in schema.split(", ")]
    assert df.dtypes[: len(fields)] == fields
    return sorted(df.select(*dict(fields)).collect())


def sha256_hex(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def quantise_vectors(vectors):
    return [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in vectors
    ]


def test_language_model_scores(spark, folder, rows):
    count_fields = "n_tokens bigint, n_known bigint, train_tokens bigint"
    schema = f"doc_id bigint, held_out boolean, {count_fields}, base_score double, score double"
    train_texts = [text for doc_id, text, *_ in rows if assign_fold(doc_id, 10)]
    train_tokens = sum(len(split_words(text)) + 1 for text in train_texts)
    scores = reference_scores(train_texts, [r[1] for r in rows], 2)
    assert result(jobs.language_model_scores(spark, folder), schema) == [
        (
            row[0],
            not assign_fold(row[0], 10),
            n_tokens,
            n_known,
            train_tokens,
            pytest.approx(base_score),
            pytest.approx(score, 0.02, 1.5),
        )
        for row, (n_tokens, n_known, base_score, score) in zip(rows, scores)
    ]


def test_repeated_passages(spark, folder, rows):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert result(jobs.repeated_passages(spark, folder), schema) == [
        (
            doc_id,
            len((row[1] or "").encode()),
            sum(length for _, length in spans),
            len(spans),
            sha256_hex(deduplicated),
        )
        for row, (doc_id, spans, deduplicated) in zip(
            rows, reference_repeats([row[:2] for row in rows], 100)
        )
    ]


def test_source_mix(spark, folder, rows):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    actual = result(jobs.source_mix(spark, folder), schema)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for (_, text, _, source), row in zip(rows, actual, strict=True):
        assert row.size == len(split_words(text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        source_sizes[source] += row.size
        sampled_sizes[source] += row.taken
    targets = reference_targets(source_sizes)
    assert [row[2:4] for row in actual] == [
        (source_sizes[row[3]], pytest.approx(targets[row[3]])) for row in rows
    ]
    assert sampled_sizes == pytest.approx(
        targets, abs=max(row.size for row in actual) / 2
    )


def test_quality_report(spark, folder, rows):
    count_fields = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    actual = result(
        jobs.quality_report(spark, folder),
        f"doc_id bigint, {count_fields}, base_failed boolean, kept boolean",
    )
    assert actual == [
        (doc_id, *reference_metrics(text), not reference_metrics(text)[-1])
        for doc_id, text, *_ in rows
    ]


def test_near_duplicates(spark, folder, rows):
    def compute_simhash(words):
        shingles = [
            words[start : start + 3]
            for start in range(max(len(words) - 2, bool(words)))
        ]
        hashes = [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )

    fingerprints, groups = {
        row[0]: compute_simhash(split_lowercase_words(row[1])) for row in rows
    }, []
    for doc_id, bits in fingerprints.items():
        matches = [
            group
            for group in groups
            if any(
                (bits ^ fingerprints[other_id]).bit_count() <= 3 for other_id in group
            )
        ]
        groups = [
            *(group for group in groups if group not in matches),
            {doc_id}.union(*matches),
        ]
    actual = result(
        jobs.near_duplicates(spark, folder),
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    assert actual == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    )


def test_judged_captures(spark, tmp_path):
    rng, conn = random.Random(53), duckdb.connect()
    patterns = [
        host + path
        for host in ("a.test", "www.a.test", "b.test")
        for path in ("", "/x", "/x/y", "/z")
    ]
    times = [datetime(2025, 3, 9, hour) for hour in range(12)]
    rules = zip(
        rng.choices(patterns, k=25),
        rng.choices(["block", "allow", "remove"], k=25),
        rng.choices(times, k=25),
    )
    urls = [None, *(f"https://{pattern}" for pattern in patterns)] * 10
    tables = {
        "url_list": pa.table(list(zip(*rules)), ["pattern", "action", "effective_at"]),
        "captures": pa.table(
            {
                "page_id": range(130),
                "url": urls,
                "fetched_at": rng.choices(times, k=130),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
        conn.register(name, table)
    assert_matches_sql(
        jobs.judged_captures(spark, str(tmp_path)), conn, "judged_captures"
    )


def test_packed_pieces(spark, folder, rows):
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    actual = result(
        jobs.packed_pieces(spark, folder),
        f"{schema}, sequence_id bigint, offset bigint",
    )
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())
    encoded = (
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0])
        for row in rows
    )
    pieces = [
        (doc_id, start, np.array(ids[start:][:2048], "<u4"))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    assert [row[:5] for row in actual] == [
        (doc_id, start // 2048, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in pieces
    ]
    assert (
        len(get_sequence_lengths(actual, 2048))
        <= sum(row.length for row in actual) // 2048 + 2
    )


def test_toxicity_scores(spark, folder, rows):
    actual = result(
        jobs.toxicity_scores(spark, folder),
        "doc_id bigint, toxic boolean, toxic_score double",
    )
    assert [row[:2] for row in actual] == [
        (doc_id, "blorf" in (text or "")) for doc_id, text, *_ in rows
    ]


def test_nearest_vectors(spark, folder, vectors):
    queries = [row for row in quantise_vectors(vectors) if row[0] % 50 == 0]
    actual = result(
        jobs.nearest_vectors(spark, folder),
        "query_id bigint, rank int, vec_id bigint, score bigint",
    )
    assert actual == sorted(reference_top_k(queries, quantise_vectors(vectors), 5))


def test_document_languages(spark, folder, rows):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    for (doc_id, text, lang, _), row in zip(
        rows, result(jobs.document_languages(spark, folder), schema), strict=True
    ):
        allowed = (
            [lang]
            if lang
            else SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert (
            row[:2] == (doc_id, assign_fold(doc_id, 4) == 2)
            and row.lang_pred in allowed
            and 0 <= row.score <= 1
        )


def test_whitened_embeddings(spark, folder, vectors):
    metric_fields = "whitened double, explained double, identity_error double"
    schema = (
        f"vec_id bigint, component int, n bigint, deviation bigint, {metric_fields}"
    )
    actual, (ids, matrix) = result(
        jobs.whitened_embeddings(spark, folder), schema
    ), zip(*quantise_vectors(vectors))
    distinct = np.unique(matrix, axis=0)
    eigvals, eigvecs = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (matrix - distinct.mean(axis=0)) @ eigvecs[:, ::-1] / np.sqrt(eigvals[::-1])
    )
    expected = expected[:, :4] * np.sign(
        expected[0, :4] * [row.whitened for row in actual[:4]]
    )
    deviations = ((len(distinct) * np.array(matrix) - distinct.sum(axis=0)) ** 2).sum(
        axis=1
    )
    variance_ratios = eigvals[::-1] / eigvals.sum()
    assert actual == [
        (
            vec_id,
            i + 1,
            151,
            deviation,
            pytest.approx(whitened[i]),
            pytest.approx(variance_ratios[i]),
            pytest.approx(0),
        )
        for vec_id, deviation, whitened in zip(ids, deviations, expected)
        for i in range(4)
    ]


def test_token_round_trips(spark, folder, rows):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    encoded = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in rows
    )
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert result(jobs.token_round_trips(spark, folder), schema) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]


def test_token_alignments(spark, folder, rows):
    count_fields = ", ".join(
        f"{name} bigint"
        for name in "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    )
    assert result(
        jobs.token_alignments(spark, folder), f"{count_fields}, groups_sha256 string"
    ) == [
        (doc_id, len(a_ids), len(b_ids), *sums, groups and sha256_hex(groups))
        for doc_id, a_ids, b_ids, groups, *sums in reference_statistics(
            [row[:2] for row in rows]
        )
    ]


@pytest.mark.parametrize(
    "job", [jobs.whitened_embeddings, jobs.token_round_trips, jobs.token_alignments]
)
def test_empty_input_returns_no_rows(spark, folder, tmp_path, job):
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}")[:0], tmp_path / name)
    assert job(spark, str(tmp_path)).collect() == []
