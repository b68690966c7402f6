"""Tests for the shared helpers that shuffle small records in batches and avoid shuffling document text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, nullif

from roomsweep.llm import frames
from roomsweep.llm.parcels import (
    DEFAULT_FAN_OUT,
    FAN_OUT_SETTING,
    ShuffleRouter,
    build_parcel_table,
    unpack_records,
)
from tests.llm.corpora import with_extra_columns

INT64_DTYPE = np.dtype(np.int64)


@pytest.mark.parametrize("destinations", [1000, 10**6, 10**9])
def test_batch_count_and_overhead_are_bounded_for_any_destination_count(
    spark, destinations
):
    records = np.random.default_rng(45).integers(2**63, size=500_000)
    batches = ShuffleRouter.to(spark, destinations, INT64_DTYPE).send(
        records % destinations, records, 0
    )
    assert len(batches) <= DEFAULT_FAN_OUT and batches.nbytes < 1.5 * records.nbytes


def test_multi_hop_shuffle_delivers_every_record_exactly_once(spark):
    session = spark.newSession()
    records = np.random.default_rng(46).integers(2**63, size=(12, 2000))
    session.conf.set(FAN_OUT_SETTING, 5)
    router = ShuffleRouter.to(session, 101, INT64_DTYPE)
    sent_tables = [
        router.send(sender_records % 101, sender_records, sender)
        for sender, sender_records in enumerate(records)
    ]
    sent_tables.append(build_parcel_table(np.array([-3]), np.array([7]), 0))
    delivered_table = router.deliver(
        session.createDataFrame(pa.concat_tables(sent_tables))
    ).toArrow()
    batches = (delivered_table[i : i + 1] for i in range(len(delivered_table)))
    actual = [
        (batch["address"][0].as_py(), record)
        for batch in batches
        for record in unpack_records(batch["parcel"], INT64_DTYPE)
    ]
    assert len(router.spans) == 3
    assert sorted(actual) == sorted(
        [(-3, 7), *((record % 101, record) for record in records.ravel())]
    )


def test_key_filter_splits_rows_without_shuffle(spark, monkeypatch):
    df = with_extra_columns(
        spark.range(20_000).select(nullif("id", lit(0)).alias("id")), "_word", "_mask"
    )
    keys_df = df.filter("id IS NULL OR id % 10 = 0").select("id")
    unmatched_df, candidates_df = frames.split_by_keys(df, col("id"), keys_df)
    ids = [row.id or 0 for row in candidates_df.collect()]
    assert (
        set(range(0, 20_000, 10)) <= set(ids)
        and len(ids) < 2400
        and unmatched_df.count() == 20_000 - len(ids)
    )
    assert (
        unmatched_df.columns == df.columns
        and unmatched_df.rdd.getNumPartitions() == df.rdd.getNumPartitions()
    )

    monkeypatch.setattr(frames, "MAX_FILTER_WORDS", 8)
    assert [
        split_df.count() for split_df in frames.split_by_keys(df, col("id"), keys_df)
    ] == [0, 20_000]


def test_checkpoint_frees_shuffle_files_without_affecting_other_queries(
    spark, monkeypatch
):
    def get_cleanup_mode(df):
        return df._jdf.queryExecution().shuffleCleanupMode().toString()

    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df: (get_cleanup_mode(df), get_cleanup_mode(df.select("*"))),
    )
    assert frames.checkpoint_and_free_shuffle(spark.range(1)) == (
        "RemoveShuffleFiles",
        get_cleanup_mode(spark.range(1).select("*")),
    )
