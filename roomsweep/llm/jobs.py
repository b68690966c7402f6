"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    when,
)

from roomsweep.llm.alignment import Aligner, link_statistics
from roomsweep.llm.bpe import ByteLevelCodec, decode_ids, encode_texts
from roomsweep.llm.frames import checkpoint_and_free_shuffle
from roomsweep.llm.languages import identify_languages, train_language_model
from roomsweep.llm.mixing import MixConfig, count_copies, cyclic_weights
from roomsweep.llm.ngram_model import train_ngram_model
from roomsweep.llm.packing import pack_documents
from roomsweep.llm.quality import assess_quality, fit_bands
from roomsweep.llm.repeats import find_repeats, kept_bytes
from roomsweep.llm.scoring import score_texts
from roomsweep.llm.search import quantise, top_k_inner_products
from roomsweep.llm.simhash import find_near_duplicate_groups
from roomsweep.llm.toxicity import score_toxicity, train_toxicity_model
from roomsweep.llm.url_lists import apply_url_rules
from roomsweep.llm.whitening import (
    fit_whitening,
    compute_identity_error,
    scaled_deviation,
    whiten,
)
from roomsweep.operators.cleaning import with_columns_evaluated_once

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "captures": "page_id bigint, url string, fetched_at timestamp_ntz",
    "url_list": "pattern string, action string, effective_at timestamp_ntz",
    "embeddings": "vec_id bigint, embedding array<double>",
}

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

TRAINING_MIX = MixConfig(cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer used to pack training sequences."""
    return resolve_tokenizer_path("word_bpe_49k.json")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a bigram model trained on 90% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 10)
    model = train_ngram_model(docs.filter(~held_out))
    train_tokens = lit(model.summary.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed from each document by deduplicating repeated 100-byte passages."""
    text, spans = col("text"), col("spans")
    return find_repeats(read_corpus_table(spark, data_dir, "documents"), 100).select(
        "doc_id",
        coalesce(octet_length(text), lit(0)).cast("bigint").alias("n_bytes"),
        aggregate(
            spans["length"], lit(0).cast("bigint"), lambda total, length: total + length
        ).alias("n_removed"),
        size(spans).cast("bigint").alias("n_spans"),
        sha2(kept_bytes(text, spans), 256).alias("kept_sha256"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, mix: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return count_copies(read_corpus_table(spark, data_dir, "documents"), mix)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the rules, with bands fitted to the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(docs, fit_bands(docs)).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def judged_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each row of ``captures`` against the ``url_list`` rules in effect when the page was fetched."""
    return apply_url_rules(
        *(read_corpus_table(spark, data_dir, name) for name in ("captures", "url_list"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path or default_tokenizer_path(),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a classifier chain that first predicts spam, using low-quality labels as spam labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - col("quality")
    )
    model = train_toxicity_model(docs, labels, ["spam", "toxic"])
    return score_toxicity(docs, model).select(
        "doc_id", "toxic", "toxic_score", "spam", "spam_score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by quantised inner product for each ``vec_id`` divisible by 50."""
    vectors = _read_quantised_embeddings(spark, data_dir)
    return top_k_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    languages = array_join("languages.lang", " ").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Return each quantised embedding's whitened coordinate per leading component, fitted on deduplicated vectors."""
    vectors = _read_quantised_embeddings(spark, data_dir).filter(
        col("vector").isNotNull()
    )
    distinct_vectors = checkpoint_and_free_shuffle(vectors.select("vector").distinct())
    model = fit_whitening(distinct_vectors, components)
    whitened = whiten(vectors, model).withColumn(
        "deviation", scaled_deviation(col("vector"), model.centre)
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.centre.count).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained)[col("pos")].alias("explained"),
        lit(compute_identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with SHA-256 digests of the token ids and the decoded text."""
    codec = ByteLevelCodec.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return decode_ids(
        encode_texts(read_corpus_table(spark, data_dir, "documents"), codec), codec
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report frequency statistics for the alignment links."""
    aligner = Aligner.from_files(
        *(
            resolve_tokenizer_path(name, tokenizer_dir)
            for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
        )
    )
    summary_columns = {
        "doc_id": col("doc_id"),
        "n_a": size("a_ids").cast("bigint"),
        "n_b": size("b_ids").cast("bigint"),
        "n_groups": col("n_groups"),
        "n_links": col("n_links"),
    }
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    link_stats = link_statistics(
        read_corpus_table(spark, data_dir, "documents"),
        aligner,
        summary_columns | {"groups_sha256": digest},
    )
    return link_stats.select(*summary_columns, "n_best", "count_sum", "groups_sha256")


def _read_quantised_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return with_columns_evaluated_once(
        embeddings, vector=quantise(col("embedding"), 256)
    ).select("vec_id", "vector")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
