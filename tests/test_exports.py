"""Tests for reading CSV exports. All data is synthetic."""

import bz2
import csv
import gzip
import io
from random import Random

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from roomsweep.functions.text import MISSING_MARKERS
from roomsweep.kernels import quotes
from roomsweep.operators.cleaning import clean_bookings
from roomsweep.operators.skew import GROUP_LIMIT_SETTING
from roomsweep.sources import csv_files, exports
from roomsweep.sources.csv_files import normalize_headers
from roomsweep.sources.sheets import conform_columns
from tests.support import assert_same_rows, collect_sorted, working_bytes

SHIFT_HEADER = ["person", "day", "start", "end"]


def write_csv(path, rows, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows(rows)
    return str(path)


@pytest.mark.parametrize("table", exports.LAYOUTS)
def test_round_trip_preserves_data(spark, data, tmp_path, table):
    layout = exports.LAYOUTS[table]
    exports.write_export(data.raw(table).repartition(3), layout, str(tmp_path))
    loaded_df = exports.read_export(spark, layout, str(tmp_path))
    raw_rows = data.raw(table).select(*loaded_df.columns).collect()
    assert_same_rows(
        loaded_df,
        (
            [None if value in MISSING_MARKERS else value for value in row]
            for row in raw_rows
        ),
    )


def test_resolves_columns_by_name(spark, tmp_path):
    rows = [
        ["end", "Day", "", "day", "note.1", "start", "person", ""],
        ["2", "x", "x", "M", "x", "1", " Ana", "x"],
    ]
    shifts = exports.read_shifts(spark, write_csv(tmp_path / "shifts.csv", rows))
    assert collect_sorted(shifts) == [(1, exports.DEFAULT_SITE, " Ana", "M", "1", "2")]


def test_room_headers_are_normalized_and_type_is_optional(spark, tmp_path):
    rows = [[" PRIORITY", "Zone ", "Complete 25Live Room Name"], ["1", "NA", "A 1"]]
    rooms = exports.read_rooms(spark, write_csv(tmp_path / "rooms.csv", rows))
    assert collect_sorted(
        rooms, "room_name", "zone_name", "priority_text", "room_type"
    ) == [("A 1", None, "1", "")]


def test_coordinate_headers_are_normalized(spark, tmp_path):
    path = write_csv(
        tmp_path / "map.csv", [[" Building ", "LAT", "Long "], ["A", "1.50", "2"]]
    )
    assert collect_sorted(exports.read_coordinates(spark, path)) == [
        (1, 0, "A", "1.50", "2")
    ]


def test_error_reports_missing_column(spark, tmp_path):
    path = write_csv(tmp_path / "shifts.csv", [["person", "Day", "start", "end"]])
    with pytest.raises(ValueError, match="lacks the column 'day'"):
        exports.read_shifts(spark, path)


def test_rejects_file_without_header(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the column 'person'"):
        exports.read_shifts(spark, write_csv(tmp_path / "shifts.csv", [[]]))


def test_non_numeric_site_id_fails_job(spark, tmp_path):
    path = write_csv(
        tmp_path / "shifts.csv",
        [["site_id", *SHIFT_HEADER], ["north", "Ana", "M", "1", "2"]],
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="site_id of a line is no whole number"
    ):
        exports.read_shifts(spark, path).collect()


def test_pushed_down_filter_is_not_evaluated_on_header(spark, tmp_path):
    path = write_csv(
        tmp_path / "shifts.csv",
        [["shift_seq", "site_id", *SHIFT_HEADER], [1, 7, "Ana", "M", "1", "2"]],
    )
    sites = spark.range(9).toDF("site_id")
    assert collect_sorted(
        exports.read_shifts(spark, path).join(sites, "site_id"), "site_id", "person"
    ) == [(7, "Ana")]


def test_resolves_column_order_per_file(spark, tmp_path):
    write_csv(tmp_path / "site_id=1" / "a.csv", [SHIFT_HEADER, ["Ana", "M", "1", "2"]])
    write_csv(
        tmp_path / "site_id=1" / "b c.csv",
        [SHIFT_HEADER[::-1], ["4", "3", "W", "Bo"]],
        "utf-8-sig",
    )
    write_csv(
        tmp_path / "site_id=2" / "a.csv",
        [["", "x\ny", *SHIFT_HEADER], ["", "", "Cy", "F", "5", "6"]],
    )
    assert collect_sorted(exports.read_shifts(spark, str(tmp_path))) == [
        (1, 1, "Ana", "M", "1", "2"),
        (1, 2, "Cy", "F", "5", "6"),
        (2, 1, "Bo", "W", "3", "4"),
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_resolves_booking_headers_per_file(spark, tmp_path, encoding):
    header = list(exports.BOOKINGS_LAYOUT.required.values())
    write_csv(tmp_path / "a.csv", [header, ["Confirmed", *"12345"]], encoding)
    write_csv(
        tmp_path / "b.csv", [["Note", *header], ["x", "Confirmed", *"12345"]], encoding
    )
    write_csv(tmp_path / "c.csv", [header[::-1], [*"54321", "Confirmed"]], encoding)
    bookings = collect_sorted(
        exports.read_bookings(spark, str(tmp_path)), "booking_id", "status", "locations"
    )
    assert [row[1:] for row in bookings] == [("Confirmed", "5")] * 3 and len(
        set(bookings)
    ) == 3


def test_preserves_embedded_newlines_and_strips_record_terminators(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'person,day,start,end\r\n"a\r\nb",M,"c\rd\n",2\r\n\r\n5" tall,M,1,"e\r\n\r\n""f""\r"\r\nshort,M\r\n'
        b'long,M,1,2,3\r\nlast,M,1,"open'
    )
    assert collect_sorted(
        exports.read_shifts(spark, str(tmp_path)).drop("site_id")
    ) == [
        (1, "a\r\nb", "M", "c\rd\n", "2"),
        (2, '5" tall', "M", "1", 'e\r\n\r\n"f"\r'),
        (3, "short", "M", None, None),
        (4, "long", "M", "1", "2"),
        (5, "last", "M", "1", "open"),
    ]


def test_reads_multiline_header(spark, tmp_path):
    rows = [
        ["complete 25live room name", "zone", "priority", "note\n" * 120, "type"],
        ["A 1", "x", "1", "", "Lab"],
    ]
    assert collect_sorted(
        exports.read_rooms(spark, write_csv(tmp_path / "rooms.csv", rows)), "room_type"
    ) == [("Lab",)]


def test_resolves_sequence_numbers_per_site(spark, tmp_path):
    rows_with_seq = [
        ["shift_seq", *SHIFT_HEADER],
        [20, "late", "", "", ""],
        [10, "early", "", "", ""],
    ]
    rows_without_seq = [SHIFT_HEADER, ["only", "", "", ""]]
    write_csv(tmp_path / "site_id=1" / "a.csv", rows_with_seq)
    write_csv(tmp_path / "site_id=2" / "a.csv", rows_without_seq)
    shifts = exports.read_shifts(spark, str(tmp_path))
    assert collect_sorted(shifts, "site_id", "shift_seq", "person") == [
        (1, 10, "early"),
        (1, 20, "late"),
        (2, 1, "only"),
    ]
    write_csv(tmp_path / "site_id=1" / "b.csv", rows_without_seq)
    with pytest.raises(ValueError, match="only some files of site 1"):
        exports.read_shifts(spark, str(tmp_path))


@pytest.mark.parametrize("piece_size", ["700", "4k", "1m"])
def test_rows_and_sequence_numbers_are_independent_of_split_size(
    spark, tmp_path, piece_size
):
    session = spark.newSession()
    row_counts = {1: 600, 2: 5}
    rng = Random(0)
    session.conf.set("spark.sql.files.maxPartitionBytes", piece_size)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    tokens = ["p", ",", '"', "\n", "\r\n", "a,b,c,d\n"]
    people = [
        "".join(rng.choices(tokens, k=rng.randrange(6))) or None for _ in range(600)
    ]
    people[300] = "a cell that is longer than a piece\n" * 60

    for site, count in row_counts.items():
        rows = [[person, "", "", ""] for person in people[:count]]
        write_csv(tmp_path / f"site_id={site}" / "sheet.csv", [SHIFT_HEADER, *rows])
    expected = [
        (site, seq, person)
        for site, count in row_counts.items()
        for seq, person in enumerate(people[:count], 1)
    ]
    assert (
        collect_sorted(
            exports.read_shifts(session, str(tmp_path)),
            "site_id",
            "shift_seq",
            "person",
        )
        == expected
    )


def test_reads_multi_megabyte_record_across_splits(spark, tmp_path):
    session = spark.newSession()
    people = ["before", ('a "long", long note ' * 500 + "\r\n") * 300, "after"]
    session.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    path = write_csv(
        tmp_path / "shifts.csv",
        [SHIFT_HEADER, *([person, "M", "1", "2"] for person in people)],
    )
    assert collect_sorted(
        exports.read_shifts(session, path), "shift_seq", "person"
    ) == list(enumerate(people, 1))


def test_reads_header_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    path = write_csv(
        tmp_path / "shifts.csv",
        [["note\n" * 500, *SHIFT_HEADER], ["", "Ana", "M", "1", "2"]],
    )
    assert collect_sorted(exports.read_shifts(session, path)) == [
        (1, exports.DEFAULT_SITE, "Ana", "M", "1", "2")
    ]


@pytest.mark.parametrize("limit", [1_000_000, 64])
def test_parses_stray_quotes_and_mixed_line_endings_like_csv_module(
    spark, tmp_path, limit
):
    session = spark.newSession()
    rng = Random(0)
    expected = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set(GROUP_LIMIT_SETTING, limit)
    # Generate deliberately malformed CSV text.
    tokens = ["p", "é", " ", "\\", "\uffff", ",", ",", '"', '"', "\n", "\r", "\r\n"]
    for site, size in enumerate([40, 3000, 6000]):
        body = "".join(rng.choices(tokens, k=size)) + "p"
        (tmp_path / f"site_id={site}").mkdir()
        (tmp_path / f"site_id={site}" / "sheet.csv").write_bytes(
            f"person,day,start,end\r{body}".encode()
        )
        for seq, row in enumerate(
            filter(None, csv.reader(io.StringIO(body, newline=""))), 1
        ):
            expected.append(
                (seq, site, *(value or None for value in [*row, "", "", ""][:4]))
            )
    assert_same_rows(exports.read_shifts(session, str(tmp_path)), expected)


def test_reads_single_bookings_file_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    rows = [
        ["booking_id", *exports.BOOKINGS_LAYOUT.required.values()],
        *([i, *"12345", f"A\n{i}"] for i in range(500)),
    ]
    bookings = exports.read_bookings(session, write_csv(tmp_path / "all.csv", rows))
    assert bookings.rdd.getNumPartitions() > 4
    assert collect_sorted(bookings, "booking_id", "locations") == [
        (i, f"A\n{i}") for i in range(500)
    ]


def test_preserves_row_order_across_files_with_different_headers(spark, tmp_path):
    session = spark.newSession()
    names = [f"p{i}" for i in range(200)]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(GROUP_LIMIT_SETTING, 16)
    write_csv(
        tmp_path / "a.csv",
        [[], SHIFT_HEADER, *([name, "", "", ""] for name in names[:100])],
    )
    write_csv(
        tmp_path / "b.csv",
        [SHIFT_HEADER[::-1], *(["", "", "", name] for name in names[100:])],
    )
    assert collect_sorted(
        exports.read_shifts(session, str(tmp_path)), "shift_seq", "person"
    ) == list(enumerate(names, 1))


@pytest.mark.parametrize("limit", [1_000_000, 16])
def test_numbers_rows_per_site_in_multi_site_files(spark, tmp_path, limit):
    session = spark.newSession()
    sites = Random(1).choices([1, 1, 2, 3], k=300)
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set(GROUP_LIMIT_SETTING, limit)
    rows = [[site, f"p\n{i}", "", "", ""] for i, site in enumerate(sites)]
    write_csv(tmp_path / "a.csv", [["site_id", *SHIFT_HEADER], *rows[:200]])
    write_csv(tmp_path / "b.csv", [["site_id", *SHIFT_HEADER], *rows[200:]])
    expected = [
        (site, sites[: i + 1].count(site), f"p\n{i}") for i, site in enumerate(sites)
    ]
    assert collect_sorted(
        exports.read_shifts(session, str(tmp_path)), "site_id", "shift_seq", "person"
    ) == sorted(expected)


def test_changing_split_size_before_collect_preserves_rows(spark, tmp_path):
    session = spark.newSession()
    people = [f"p\n{i}" for i in range(400)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    path = write_csv(
        tmp_path / "shifts.csv",
        [SHIFT_HEADER, *([person, "M", "1", "2"] for person in people)],
    )
    shifts = exports.read_shifts(session, path)
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    assert shifts.sparkSession is session and shifts._jdf.sparkSession().equals(
        session._jsparkSession
    )
    assert collect_sorted(shifts, "shift_seq", "person") == list(enumerate(people, 1))


def test_finds_header_after_splits_of_blank_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    write_csv(
        tmp_path / "a.csv", [[]] * 900 + [SHIFT_HEADER, [], ["Ana", "M", "1", "2"]]
    )
    write_csv(tmp_path / "b.csv", [[]] * 900)
    write_csv(tmp_path / "c.csv", [SHIFT_HEADER, ["Bo", "M", "1", "2"]])
    assert collect_sorted(
        exports.read_shifts(session, str(tmp_path)), "shift_seq", "person"
    ) == [(1, "Ana"), (2, "Bo")]


def test_only_multiline_records_are_shuffled_or_materialized(spark, tmp_path):
    session, rng = spark.newSession(), Random(2)
    session.conf.set("spark.sql.files.maxPartitionBytes", "512k")
    titles = [
        rng.randbytes(500).hex() + ("\nmore" if i % 200 == 0 else ", more")
        for i in range(4000)
    ]
    rows = (
        [i, ["Confirmed", "Cancelled"][i % 2], *"123456", title]
        for i, title in enumerate(titles)
    )
    path = write_csv(
        tmp_path / "all.csv",
        [["booking_id", *exports.BOOKINGS_LAYOUT.headers.values()], *rows],
    )
    with working_bytes(spark) as bytes_written:
        assert collect_sorted(
            exports.read_bookings(session, path), "booking_id", "event_title"
        ) == list(enumerate(titles))
    assert bytes_written() < sum(map(len, titles)) / 50


@pytest.mark.parametrize(
    "lines_per_cell, scans", [(1, 1), (5, 1), (6, 1), (7, 2), (400, 2)]
)
def test_scans_once_unless_split_starts_deep_in_multiline_field(
    spark, tmp_path, monkeypatch, lines_per_cell, scans
):
    people = [
        "\n".join([f"p{i}"] * lines_per_cell) for i in range(4000 // lines_per_cell)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    monkeypatch.setattr(csv_files, "MAX_DOUBTFUL_LINES", 5)
    path = write_csv(
        tmp_path / "shifts.csv",
        [SHIFT_HEADER, *([person, "M", "1", "2"] for person in people)],
    )
    shifts = exports.read_shifts(session, path)
    assert (
        shifts._jdf.queryExecution().sparkPlan().toString().count("FileScan text")
        == scans
    )
    assert collect_sorted(shifts, "shift_seq", "person") == list(enumerate(people, 1))


@pytest.mark.parametrize("batch_size", [1, 7, 20])
def test_quote_state_is_independent_of_batch_size_and_flags_last_line_per_split(
    batch_size,
):
    splits = pa.array([5] * 40 + [3] + [9] * 59)
    flags = pa.array(
        Random(4).choices(
            [0, quotes.OPENS, quotes.STAYS, quotes.OPENS | quotes.STAYS], k=100
        ),
        pa.int8(),
    )
    batches = (
        (splits[i : i + batch_size], flags[i : i + batch_size])
        for i in range(0, 100, batch_size)
    )
    states = pa.concat_arrays(quotes.follow_quotes(batches))
    assert [states] == list(quotes.follow_quotes([(splits, flags)]))
    assert [i for i, state in enumerate(states.to_pylist()) if state["last"]] == [
        39,
        40,
        99,
    ]


@pytest.mark.parametrize("suffix, codec", [("gz", gzip), ("bz2", bz2)])
def test_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path, suffix, codec):
    session, rng = spark.newSession(), Random(3)
    session.conf.set("spark.sql.files.maxPartitionBytes", "30k")
    people = [
        "\n".join(rng.randbytes(20).hex() for _ in range(1 + i % 5))
        for i in range(4000)
    ]
    write_csv(
        tmp_path / "a.csv",
        [SHIFT_HEADER, *([person, "M", "1", "2"] for person in people)],
    )
    write_csv(tmp_path / "export" / "b.csv", [SHIFT_HEADER, ["last", "M", "1", "2"]])
    (tmp_path / "export" / f"a.csv.{suffix}").write_bytes(
        codec.compress((tmp_path / "a.csv").read_bytes(), 1)
    )
    shifts = exports.read_shifts(session, str(tmp_path / "export"))
    assert collect_sorted(shifts, "shift_seq", "person") == list(
        enumerate([*people, "last"], 1)
    )


def test_cleaning_prunes_unused_columns_and_skips_parsing_cancelled_rows(
    spark, tmp_path
):
    header = ["booking_id", *exports.BOOKINGS_LAYOUT.headers.values()]
    rows = [
        header,
        [1, "Confirmed", *"1234567"],
        ["no number", "Cancelled", *"1234567"],
    ]
    cleaned_df = clean_bookings(
        exports.read_bookings(spark, write_csv(tmp_path / "all.csv", rows))
    )
    assert collect_sorted(cleaned_df, "booking_id", "room") == [(1, "5")]
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "event_title" not in plan
        and "Exchange hashpartitioning" not in plan
        and "RoundRobin" not in plan
    )


def test_load_report_counts_cells_and_code_points(spark, tmp_path):
    path = write_csv(
        tmp_path / "shifts.csv",
        [SHIFT_HEADER, ["\U0001d400é", "NA", "", ""], [" NA", "", "", ""]],
    )
    report = exports.build_load_report(spark, {"worker_shifts": path})
    assert collect_sorted(report.filter("column_name IN ('person', 'day_code')")) == [
        ("worker_shifts", 0, "day_code", 2, 2, 0),
        ("worker_shifts", 0, "person", 2, 0, 5),
    ]


def test_bind_sheet_matches_read_export(spark, tmp_path):
    sheets = {
        "worker_shifts": [
            ["Day", "shift_seq", *SHIFT_HEADER, "a.b", "day"],
            ["x", 4, "NA", "M", "", " 2", "x", "x"],
        ],
        "room_listings": [
            [
                "ROOM_SEQ",
                " Site_ID",
                " PRIORITY",
                "Zone ",
                "zone",
                "Complete 25Live Room Name",
            ],
            [1, 7, 2.9, "N/A", "x", " A 1"],
        ],
    }
    for table, (header, row) in sheets.items():
        expected_df = exports.read_export(
            spark, exports.LAYOUTS[table], write_csv(tmp_path / table, [header, row])
        )
        actual_df = exports.bind_sheet(
            spark.createDataFrame([row]).toDF(*header), exports.LAYOUTS[table]
        )
        assert actual_df.dtypes == expected_df.dtypes and collect_sorted(
            actual_df
        ) == collect_sorted(expected_df)


def test_bind_sheet_requires_sequence_column(spark):
    with pytest.raises(ValueError, match="lacks the column 'shift_seq', 'end'"):
        exports.bind_sheet(
            spark.createDataFrame([("Ana", "M", "1")], SHIFT_HEADER[:3]),
            exports.SHIFTS_LAYOUT,
        )


def test_normalize_headers(spark):
    assert normalize_headers(spark.range(1).toDF(" Room Name\t")).columns == [
        "room name"
    ]


def test_conform_columns_orders_and_fills(spark):
    assert collect_sorted(conform_columns(spark.range(1), ["note", "id"])) == [("", 0)]
