"""Tests that the weekly jobs avoid unnecessary shuffles of large tables."""

from roomsweep import Dataset
from roomsweep.operators import allocation
from roomsweep.operators.rota import to_rota_records
from roomsweep.plans.standard import two_week_picks
from roomsweep.workspace import materialize


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def steps(df, operator_name):
    return [
        line for line in get_executed_plan(df).splitlines() if operator_name in line
    ]


def test_listings_are_shuffled_once_and_span_arrays_are_not_shuffled(data, monkeypatch):
    session = data.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    dataset = Dataset(session, data.data_dir)
    monkeypatch.setattr(allocation, "materialize", lambda df: df)
    queues_df = allocation.prepare_allocation(
        dataset.shifts, dataset.rooms, dataset.bookings
    ).queues
    assert not [
        step
        for step in steps(queues_df, "Exchange hashpartitioning")
        if "zone#" in step
    ]
    assert (
        "Exchange"
        not in get_executed_plan(queues_df)
        .split("functions=[collect_list")[1]
        .split("partial_collect_list")[0]
    )


def test_rota_split_and_numbering_use_single_shuffle(data):
    picks_df = materialize(two_week_picks(data.shifts, data.rooms, data.bookings))
    assert len(steps(to_rota_records(picks_df), "Exchange")) == 1
