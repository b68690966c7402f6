import random
from collections import Counter

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from roomsweep.llm.jobs import default_tokenizer_path
from roomsweep.sources.tables import overwrite_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_documents_table,
    generate_text,
    with_extra_columns,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(23)
    passage = generate_text(rng, 60)
    clean_rows = [
        (n, generate_text(rng, 150), None, ["books", "code", "web", None][n % 4])
        for n in range(40)
    ]
    injected_rows = [
        (50, None, None, None),
        (51, "spam " * 100, None, "web"),
        clean_rows[0],
        (52, clean_rows[1][1].upper(), None, "web"),
        (53, generate_text(rng, 100) + "(" + passage, None, "books"),
        (54, (prefix := generate_text(rng, 100) + "[") + passage, None, "books"),
    ]
    pq.write_table(
        make_documents_table(clean_rows + injected_rows), tmp_path / "documents.parquet"
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    tables = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema.equals(DOCUMENT_SCHEMA) for table in tables)
    filtered_ids, deduped_ids, span_deduped_ids, mixed_ids = (
        sorted(table["doc_id"].to_pylist()) for table in tables
    )
    assert filtered_ids == [0, *range(40), 52, 53, 54]
    assert deduped_ids == span_deduped_ids == [*range(40), 53, 54]
    texts = {
        row["doc_id"]: row["text"]
        for row in tables[2].to_pylist()
        if row["n_chars"] == len(row["text"])
    }
    assert texts == {
        row[0]: row[1] for row in [*clean_rows, injected_rows[4], (54, prefix)]
    }
    assert mixed_ids.count(54) == 2 and 60 <= len(mixed_ids) <= 66

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        n: copies * (len(tokenizer.encode(texts[n])) + 1)
        for n, copies in Counter(mixed_ids).items()
    }
    assert len(
        {(piece.sequence_id, piece.doc_id, piece.piece) for piece in pieces}
    ) == len(pieces)


def test_every_stage_handles_long_text_and_column_name_collisions(spark, tmp_path):
    rng = random.Random(50)
    rows = [
        (1, generate_text(rng, 300_000), None, "web"),
        (None, generate_text(rng, 100), None, None),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows),
        "_key",
        "_spans",
        "_word",
        "doc",
        "fingerprint",
        "kept",
        "size",
        "stays",
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, overwrite_table(
            stage(spark, docs_df, ""), str(tmp_path), name
        )
        assert docs_df.columns == input_df.columns and set(docs_df.collect()) == set(
            input_df.collect()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    text_counts = Counter(row.text for row in docs_df.collect())
    expected_tokens = sum(
        count * (len(tokenizer.encode(text)) + 1) for text, count in text_counts.items()
    )
    assert (
        pack_stage(spark, docs_df, "").groupBy().sum("length").first()[0]
        == expected_tokens
    )


def test_empty_input_produces_no_pieces(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
