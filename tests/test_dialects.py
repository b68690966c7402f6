"""Tests for non-default CSV dialects and malformed exports. All values and corrupted text are synthetic."""

import csv
import io
from random import Random

import pytest

from roomsweep.cli import main
from roomsweep.sources import exports
from roomsweep.sources.dialects import Dialect
from tests.support import assert_same_rows, read_sheet_rows, collect_sorted


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    return session


@pytest.mark.parametrize(
    "dialect",
    [
        Dialect(";", "cp1252"),
        Dialect("\t", "mac_roman", "\r"),
        Dialect("|", line_end="\r"),
    ],
    ids=repr,
)
def test_parser_matches_csv_module_on_random_text(small_splits, tmp_path, dialect):
    delimiter = dialect.delimiter
    tokens = [
        "p",
        "é",
        "“",
        "€",
        " ",
        "\\",
        ",",
        delimiter,
        delimiter,
        '"',
        '"',
        "\n",
        "\r",
        "\r\n",
    ]
    body = "".join(Random(0).choices(tokens, k=5000)) + "p"
    header = delimiter.join(exports.SHIFTS_LAYOUT.headers.values())
    (tmp_path / "a.csv").write_bytes(f"{header}\r\n{body}".encode(dialect.encoding))
    rows = filter(None, csv.reader(io.StringIO(body, newline=""), delimiter=delimiter))
    expected = [
        (record_no, 0, *(field or None for field in [*row, "", "", ""][:4]))
        for record_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        exports.read_shifts(small_splits, str(tmp_path), dialect), expected
    )


def test_file_with_cr_line_endings_is_split_across_partitions(small_splits, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"person,day,start,end\r" + b"".join(b"p%d,M,1,2\r" % i for i in range(400))
    )
    shifts_df = exports.read_shifts(small_splits, str(tmp_path), Dialect(line_end="\r"))
    rows = collect_sorted(
        shifts_df.selectExpr("shift_seq", "person", "spark_partition_id()")
    )
    assert [row[:2] for row in rows] == [(i + 1, f"p{i}") for i in range(400)]
    assert len({row[2] for row in rows}) > 4


@pytest.mark.parametrize(
    "options",
    [
        *({"delimiter": delimiter} for delimiter in ("", ";;", '"', "\n", "d")),
        *(
            {"encoding": encoding}
            for encoding in ("utf-16", "shift_jis", "cp037", "no such")
        ),
        {"line_end": "\r\n"},
    ],
)
def test_rejects_unsupported_dialect(options):
    with pytest.raises(ValueError):
        Dialect(**options)


def test_reports_each_csv_error_with_its_location(small_splits, tmp_path):
    valid_records = b'1,7,"two\nlines, ""quoted""",5" tall,,\r\n' * 50
    malformed_records = [
        b"2,7,Lee, Ana,M,1,2\n",
        b"3,8,Bo,M\n\n",
        b'4,7,"Cy "C" Doe",M,1,2\n',
        b"x,7,Ren\xe9e,M,1,2,3\n",
        b'5,7,"Di,M,1,2\n' + b"6,7,Ed,M,1,2\n" * 200,
    ]
    (tmp_path / "a.csv").write_bytes(
        b"shift_seq,site_id,person,day,start,end\n"
        + valid_records
        + b"".join(malformed_records)
    )
    (tmp_path / "b.csv").write_bytes(b"person,day,start,end\nAna,M,1,2\nBo,M,1,2,3,4\n")
    report_df = exports.build_malformed_csv_report(
        small_splits, {"worker_shifts": str(tmp_path)}
    )
    assert collect_sorted(
        report_df.selectExpr("right(file, 5)", "record_no", "flaw", "site_id", "row_id")
    ) == [
        ("a.csv", 51, "extra_cells", 7, 2),
        ("a.csv", 52, "missing_cells", 8, 3),
        ("a.csv", 53, "stray_quote", 7, 4),
        ("a.csv", 54, "extra_cells", 7, None),
        ("a.csv", 54, "unreadable_bytes", 7, None),
        ("a.csv", 55, "unclosed_quote", 7, 5),
        ("b.csv", 2, "extra_cells", None, None),
    ]


def test_reports_unclosed_quote_in_header(spark, tmp_path):
    (tmp_path / "site_id=3").mkdir()
    (tmp_path / "site_id=3" / "a.csv").write_text(
        'person,day,start,end,"note\nAna,M,1,2,\n'
    )
    report_df = exports.build_malformed_csv_report(
        spark, {"worker_shifts": str(tmp_path)}
    )
    assert collect_sorted(report_df, "site_id", "record_no", "flaw") == [
        (3, 0, "unclosed_quote")
    ]


def test_well_formed_csv_with_edge_case_values_reports_no_errors(spark, data, tmp_path):
    paths = {table: str(tmp_path / table) for table in exports.LAYOUTS}
    for table, path in paths.items():
        exports.write_export(data.raw(table), exports.LAYOUTS[table], path)
    assert collect_sorted(exports.build_malformed_csv_report(spark, paths)) == []


def test_strict_mode_with_custom_dialect_fails_before_overwriting_output(
    spark, tmp_path, capsys
):
    booking_record = "Confirmed;Mon;1/5/2026;9:00 AM;9:50 AM;ÎLE 1, ÎLE 3\r"
    csv_contents = {
        "bookings": ";".join(exports.BOOKINGS_LAYOUT.required.values())
        + "\r"
        + booking_record,
        "shifts": "person;day;start;end\rRenée;M;2026-01-05 09:00;2026-01-05 10:00\r",
        "rooms": ";".join(exports.ROOMS_LAYOUT.required.values())
        + "\rÎLE 1;Süd;1\rÎLE 2;Süd;1\rÎLE 3;Süd;1\r",
    }
    options = [
        "--delimiter",
        ";",
        "--encoding",
        "cp1252",
        "--line-end",
        "cr",
        "--output",
        str(tmp_path / "out"),
    ]
    for name, text in csv_contents.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode("cp1252"))
        options += [f"--{name}", str(tmp_path / f"{name}.csv")]
    main(["one-week", "--strict", *options], spark)

    (tmp_path / "bookings.csv").write_bytes(
        csv_contents["bookings"].replace("Mon;", '"Mon;').encode("cp1252")
    )
    with pytest.raises(
        ValueError, match="Record 1 of .*bookings.csv is damaged: unclosed_quote"
    ):
        main(["one-week", "--strict", *options], spark)
    rows = read_sheet_rows(tmp_path / "out" / "one_week_plan" / "site_id=0")[1:]
    assert [(row[0], row[4], row[6]) for row in rows] == [("Renée", "ÎLE 2", "Süd")]

    main(["check-exports", *options], spark)
    assert "flaws found: 1" in capsys.readouterr().out
