"""All URLs and credentials in these tests are synthetic."""

import random
from datetime import datetime, timedelta

from roomsweep.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from tests.llm.corpora import sort_rows, with_extra_columns

ENTRY_SCHEMA = "pattern string, action string, effective_at timestamp_ntz"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(days_since_epoch):
    return datetime(1970, 1, 1) + timedelta(days=days_since_epoch)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example", "block", day(1)),
        ("a.example/", "allow", day(1)),
        ("a.example", "block", day(1)),
        ("a.example", "remove", day(2)),
        ("https://a.example.", " Allow", day(400)),
        ("a.example", "ponder", day(500)),
        ("a.example", None, day(500)),
        ("a.example", "block", None),
        (None, "block", day(0)),
    ]
    assert sort_rows(
        build_validity_intervals(spark.createDataFrame(entries, ENTRY_SCHEMA)).collect()
    ) == [
        ("a.example", "", "allow", 400 * 86400, None),
        ("a.example", "", "block", 86400, 2 * 86400),
    ]


def test_url_rules_return_expected_decisions(spark):
    entries = [
        ("bad.example", "block", day(10)),
        ("bad.example", "remove", day(20)),
        ("bad.example/help", "allow", day(12)),
        ("late.example", "block", day(90)),
    ]
    cases = [
        ("http://bad.example", day(10) - timedelta(seconds=1), False, None),
        ("http://bad.example", day(10), True, "bad.example"),
        ("http://bad.example", day(10), True, "bad.example"),
        ("http://bad.example", day(20), False, None),
        (
            " HTTPS://user:word@WWW.Bad.Example.:8080/x?y#z",
            day(15),
            True,
            "bad.example",
        ),
        ("http://notbad.example/?next=bad.example", day(15), False, None),
        ("http://bad.example@fine.example/", day(15), False, None),
        ("bad.example/help/faq", day(11), True, "bad.example"),
        ("bad.example/help/faq", day(12), False, "bad.example/help"),
        ("bad.example/helpless", day(12), True, "bad.example"),
        (
            "http://" + "x." * 5000 + "bad.example" + "/y" * 5000,
            day(12),
            True,
            "bad.example",
        ),
        ("http://late.example", None, True, "late.example"),
        ("http://bad.example", None, False, None),
        ("", day(15), False, None),
        (None, day(15), False, None),
    ]
    captures_df = with_extra_columns(
        spark.createDataFrame([case[:2] for case in cases], CAPTURE_SCHEMA),
        "host",
        "time",
        "action",
    )
    result_df = apply_url_rules(
        captures_df, spark.createDataFrame(entries, ENTRY_SCHEMA)
    )
    actual = result_df.select("url", "fetched_at", "blocked", "rule", "host").collect()
    assert sort_rows(actual) == sort_rows((*case, "extra") for case in cases)


def test_url_rules_match_reference_implementation(spark):
    rng = random.Random(15)
    hosts = ["example", "a.example", "b.a.example", "c.example"]
    paths = ["", "/x", "/x/y", "/xy"]

    def random_timestamp():
        # Sample around a DST transition and the Unix epoch, with offsets ranging from seconds to years.
        base_time = rng.choice([datetime(2025, 3, 9, 2, 30), day(0)])
        return base_time + timedelta(
            seconds=rng.randint(-9, 9) * 16 ** rng.randrange(7)
        )

    entries = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(ACTIONS), random_timestamp())
        for _ in range(400)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), random_timestamp()) for _ in range(600)
    ]

    def compute_expected_row(host, path, fetched_at):
        latest_actions = {}
        for rule_host, rule_path, action, effective_at in sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        ):
            if (
                effective_at <= fetched_at
                and f".{host}".endswith(f".{rule_host}")
                and f"{path}/".startswith(f"{rule_path}/")
            ):
                latest_actions[
                    len(rule_host), len(rule_path), rule_host + rule_path
                ] = action
        best_match = max(
            (
                pattern
                for pattern, action in latest_actions.items()
                if action != "remove"
            ),
            default=None,
        )
        return (
            f"http://{host}{path}",
            fetched_at,
            latest_actions.get(best_match) == "block",
            best_match and best_match[2],
            latest_actions.get(best_match),
        )

    result_df = apply_url_rules(
        spark.createDataFrame(
            [
                (f"http://{host}{path}", fetched_at)
                for host, path, fetched_at in captures
            ],
            CAPTURE_SCHEMA,
        ),
        spark.createDataFrame(
            [(host + path, *rest) for host, path, *rest in entries], ENTRY_SCHEMA
        ),
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        compute_expected_row(*capture) for capture in captures
    )


def test_handles_empty_rules_and_empty_captures(spark):
    captures_df = spark.createDataFrame(
        [("http://a.example", day(1))], "url string, fetched_at timestamp"
    )
    entries_df = spark.createDataFrame([("a.example", "block", day(0))], ENTRY_SCHEMA)
    assert [
        row.blocked
        for row in apply_url_rules(captures_df, entries_df.limit(0)).collect()
    ] == [False]
    assert apply_url_rules(captures_df.limit(0), entries_df).count() == 0
