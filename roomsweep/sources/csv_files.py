"""Parallel CSV reader that maps columns by header name and preserves cell contents.

Spark's built-in reader assigns a multiline CSV file to a single task, normalizes quoted line breaks, and applies
one header to all files. This module reads the files as splittable text instead.

A task cannot know whether its split starts inside a quoted field. The first scan therefore summarizes each split
for both cases: its final quote state and the number of records that start in it. Running totals over these
summaries resolve each split's actual initial state and record offset. A second scan can then parse, filter
and prune single-line records without a shuffle.

Only multiline records are materialized and shuffled. The first scan saves their fragments for both cases.
An extra scan is needed only when a record with very many lines crosses a split boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    explode,
    expr,
    lit,
    ltrim,
    make_valid_utf8,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from roomsweep.functions.csv_syntax import (
    truncate_at_carriage_return,
    goes_on_after_quotes,
    has_unclosed_quote,
    split_on_carriage_returns,
    stays_in_quotes,
    unquote_cell,
    split_raw_cells,
)
from roomsweep.functions.literals import literal_array
from roomsweep.functions.text import strip_text
from roomsweep.kernels import quotes
from roomsweep.operators.skew import (
    find_large_groups,
    get_group_limit,
    with_running_total,
)
from roomsweep.sources.dialects import DEFAULT_DIALECT, Dialect
from roomsweep.workspace import materialize

# Spreadsheet-style CSV: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Above this limit, use a shuffle join. Each summary is about 150 bytes, and this many 128 MB splits cover 128 TB.
MAX_BROADCAST_SPLITS = 1_000_000

# Maximum lines saved per split in case it starts inside quotes. If more are needed, the input is rescanned.
MAX_DOUBTFUL_LINES = 100

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lowercase the column names of a sheet loaded by another reader."""
    return df.toDF(*(header.strip().lower() for header in df.columns))


class CsvFiles:
    """Reader for a CSV file or a directory of files with individual headers. Construction scans the files once.

    ``titles`` maps output column names to CSV headers, and ``tidy`` strips and lowercases the file headers before
    matching. Partition directories (``<header>=<value>``) also provide columns. Lines may end in LF, CRLF or CR,
    and empty lines are skipped. A record may span any number of splits, and an unclosed quote extends to
    the end of its file.

    Attributes:
        in_folders: columns read from partition directories.
        found: columns present in at least one file.
        lacking: columns missing from at least one file. Files with no records count only if there are no others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        titles: Mapping[str, str],
        tidy: bool,
        dialect: Dialect = DEFAULT_DIALECT,
    ) -> None:
        text_df = _with_fixed_splits(spark).read.text(path, lineSep=dialect.line_end)
        self.in_folders = [
            name for name, header in titles.items() if header in text_df.columns[1:]
        ]
        self._titles = {
            name: header
            for name, header in titles.items()
            if name not in self.in_folders
        }
        partition_exprs = [
            f"string(`{titles[name]}`) AS `{name}`" for name in self.in_folders
        ]
        self._lines = _lines(spark, text_df, partition_exprs, dialect)
        self._dialect = dialect

        positions = _places(tuple(self._titles.values()), tidy, dialect.delimiter)
        self._aside = materialize(_extract_boundary_lines(self._lines, self.in_folders))
        summaries = _summarize_splits(self._aside, self.in_folders).withColumn(
            "_header", positions
        )
        self._splits = materialize(_resolve_split_boundaries(summaries))
        self._facts = self._gather_facts()
        if self._facts.cut_header:
            headers = (
                self._records(self._splits, [])
                .filter("_record = 1")
                .select("_file", positions.alias("_places"))
            )
            self._splits = materialize(
                self._splits.drop("_places").join(headers, "_file", "left")
            )
            self._facts = self._gather_facts()

        self.found = {
            *self.in_folders,
            *(name for name, found in zip(self._titles, self._facts.in_any) if found),
        }
        self.lacking = {
            name for name, found in zip(self._titles, self._facts.in_all) if not found
        }
        if not self._facts.splits and not text_df.inputFiles():
            self.lacking = set()

    def rows(self, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Return the requested columns as strings, with ``has_<name>`` flags for their presence in the source file.

        If ``partition_by`` is given (a possibly empty subset of ``in_folders``), add ``_number``, a 1-based row
        number within each partition, ordered by file name and position.
        """
        splits = self._splits
        file_cols = ["_places", *self.in_folders]
        number_cols = []
        if partition_by is not None:
            splits = self._with_offsets(partition_by)
            file_cols = [*file_cols, "_offset"]
            number_cols = [(col("_offset") + col("_record")).alias("_number")]
        # The generator blocks predicate pushdown, which would apply later filters to the header and reparse each record.
        cells = explode(
            when(
                col("_record") > 1,
                array(split_raw_cells(col("_text"), self._dialect.delimiter)),
            )
        )
        return (
            self._records(splits, file_cols)
            .withColumn("_cells", cells)
            .select(
                *_map_cells_to_columns(tuple(self._titles)),
                *self.in_folders,
                *(lit(True).alias(f"has_{name}") for name in self.in_folders),
                *number_cols,
            )
        )

    def flaws(self) -> DataFrame:
        """Return one row per record and ``flaw``, with the ``file``, ``record_no`` and requested columns.

        The header is record 0. Reported issues are ``extra_cells`` and ``missing_cells`` (relative to the header),
        ``unclosed_quote`` (the field consumes the rest of the file), ``stray_quote`` (text follows a closing quote)
        and ``unreadable_bytes`` (bytes that are invalid in the encoding or were already replaced by U+FFFD).
        """
        text = col("_text")
        cells = col("_cells")
        delimiter = self._dialect.delimiter
        cell_count_diff = size(cells) - element_at("_places", -1)
        is_unclosed = has_unclosed_quote(text, delimiter)
        checks = {
            "extra_cells": cell_count_diff > 0,
            "missing_cells": (cell_count_diff < 0) & ~is_unclosed,
            "unclosed_quote": is_unclosed,
            "stray_quote": exists(cells, goes_on_after_quotes),
            "unreadable_bytes": make_valid_utf8(text).contains("\ufffd"),
        }
        issues = array_compact(
            array(*(when(condition, issue) for issue, condition in checks.items()))
        )
        return (
            self._records(
                self._splits.withColumnRenamed("_path", "file"),
                ["file", "_places", *self.in_folders],
            )
            .withColumn("_cells", explode(array(split_raw_cells(text, delimiter))))
            .withColumn("_flaws", explode(array(issues)))
            .select(
                "*",
                (col("_record") - 1).alias("record_no"),
                explode("_flaws").alias("flaw"),
            )
            .select(
                "file",
                "record_no",
                "flaw",
                *_map_cells_to_columns(tuple(self._titles)),
                *self.in_folders,
            )
        )

    def _gather_facts(self) -> Row:
        presence_checks = [f"_places[{i}] >= 0" for i in range(len(self._titles))]
        return self._splits.selectExpr(
            "count(*) AS splits",
            "bool_or(_has_pieces) AS has_pieces",
            f"bool_or(_inside AND _doubtful > {MAX_DOUBTFUL_LINES}) AS missed_pieces",
            "bool_or(_start > 0 AND _before <= int(_inside)) AS cut_header",
            f"array({', '.join(f'bool_or({check})' for check in presence_checks)}) AS in_any",
            f"array({', '.join(f'bool_and({check})' for check in presence_checks)}) AS in_all",
        ).first()

    def _records(self, splits: DataFrame, file_cols: Sequence[str]) -> DataFrame:
        """Return each record's ``_text``, its ``_record`` number within its ``_file``, and the file-level columns."""
        splits, key = splits.select(
            "_split", "_file", "_inside", "_before", *file_cols
        ), ["_file", "_record", *file_cols]

        def resolve_lines(lines: DataFrame, state_flag: str) -> DataFrame:
            return (
                lines.drop(*self.in_folders)
                .join(
                    (
                        broadcast(splits)
                        if self._facts.splits <= MAX_BROADCAST_SPLITS
                        else splits
                    ),
                    "_split",
                )
                .selectExpr(
                    "*",
                    f"{_decode_state_sql('if(_inside, _states.inside, _states.outside)')} AS _state",
                )
                .selectExpr("*", "_before + _state.records AS _record")
                .filter(f"_state.{state_flag}")
            )

        single_line_df = resolve_lines(self._lines, "whole").select(
            *key, truncate_at_carriage_return(col("_text")).alias("_text")
        )
        if not self._facts.has_pieces:
            return single_line_df
        fragments_df = resolve_lines(
            self._lines if self._facts.missed_pieces else self._aside, "piece"
        )
        return single_line_df.union(
            fragments_df.groupBy(*key).agg(
                self._dialect.own_line_ends(_concat_record_lines()).alias("_text")
            )
        )

    def _with_offsets(self, partition_by: Sequence[str]) -> DataFrame:
        """Return the splits with an ``_offset`` that converts per-file record numbers to per-partition row numbers."""
        splits = self._splits.withColumn("_sheet", struct(lit(0), *partition_by))
        exceeds_limit = self._facts.splits > get_group_limit(splits.sparkSession)
        large_groups = find_large_groups(splits, ["_sheet"]) if exceeds_limit else None
        row_count = expr("greatest(_after, 1) - greatest(_before, 1)")
        totals_df = with_running_total(
            splits, ["_sheet"], ["_path", "_start"], row_count, "_offset", large_groups
        )
        return totals_df.withColumn("_offset", col("_offset") - col("_after"))


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Create a session whose file splits are stable across scans, even if settings change or executors are lost."""
    session = spark.newSession()
    settings = {
        _MIN_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _lines(
    spark: SparkSession, text: DataFrame, folder_values: list[str], dialect: Dialect
) -> DataFrame:
    """Return each line's ``_text``, ``_split`` and ``_states``. ``_start`` and ``_line`` order lines within a file."""
    metadata_exprs = (
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _start",
    )
    # A union inherits the session of its left input, so the empty DataFrame rebinds the result to ``spark``.
    text = (
        spark.range(1)
        .filter("false")
        .select()
        .unionByName(text.selectExpr("value", *metadata_exprs, *folder_values), True)
    )
    parts, flags, states = _line_columns(dialect)
    return (
        text.select("*", parts)
        .selectExpr(
            "*",
            "xxhash64(_path, _start) AS _split",
            "monotonically_increasing_id() AS _line",
        )
        .withColumn("_flags", flags)
        .withColumn("_states", states)
    )


def _extract_boundary_lines(
    lines: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Select header lines, potential record fragments, and the state (without text) of each split's last line."""
    outside = _decode_state_sql("_states.outside")
    inside = _decode_state_sql("_states.inside")
    in_header = (
        f"_start = 0 AND {outside}.records = 1 AND ({outside}.whole OR {outside}.piece)"
    )
    maybe_fragment = (
        f"_start > 0 AND {inside}.piece AND _states.doubtful <= {MAX_DOUBTFUL_LINES}"
    )
    needs_text = f"{outside}.piece OR {maybe_fragment} OR {in_header}"
    location_cols = (
        "_path",
        "_start",
        "_split",
        "_line",
        "_part",
        *(f"`{name}`" for name in partition_cols),
    )
    return lines.filter(f"_states.last OR {needs_text}").selectExpr(
        *location_cols,
        "_states",
        f"{in_header} AS _in_header",
        f"if({needs_text}, _text, NULL) AS _text",
    )


def _summarize_splits(
    boundary_lines: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return one row per split with its final ``_states`` and, for a file's first split, the header ``_text``."""
    return (
        boundary_lines.filter("_states.last OR _in_header")
        .withColumns(
            {
                "_state": expr(_decode_state_sql("_states.outside")),
                "_text": expr("if(_in_header, _text, NULL)"),
            }
        )
        .repartition("_path")
        .groupBy("_path", "_start", "_split", *partition_cols)
        .agg(
            expr("max_by(_states, _line) AS _states"),
            expr("bool_or(_state.any_piece) AS _has_pieces"),
            nullif(_concat_record_lines(), lit("")).alias("_text"),
        )
    )


def _resolve_split_boundaries(summaries: DataFrame) -> DataFrame:
    """Determine whether each split starts ``_inside`` quotes, and the record counts ``_before`` and ``_after`` it.

    Records are counted where they start. A split whose final quote state is independent of its initial state
    resets the running state. Each subsequent split that opens a quote toggles it.
    """
    file_window = "OVER (PARTITION BY _path ORDER BY _start)"
    opens_quote, stays_open = (
        f"int({_decode_state_sql(f'_states.{initial}')}.open)"
        for initial in ("outside", "inside")
    )
    record_count = (
        f"{_decode_state_sql('if(_inside, _states.inside, _states.outside)')}.records"
    )
    return (
        summaries.selectExpr(
            "*",
            f"sum({opens_quote}) {file_window} AS _flips",
            f"first(_header) {file_window} AS _places",
        )
        .selectExpr(
            "*",
            f"(_flips - max(if({opens_quote} = {stays_open}, _flips - {opens_quote}, 0)) {file_window}) % 2 = 1 AS _open",
        )
        .selectExpr("*", f"lag(_open, 1, false) {file_window} AS _inside")
        .selectExpr(
            "*",
            f"sum({record_count}) {file_window} AS _after",
            "_states.doubtful AS _doubtful",
        )
        .selectExpr(
            "*", f"_after - {record_count} AS _before", "xxhash64(_path) AS _file"
        )
        .drop("_states", "_text", "_header", "_flips", "_open")
    )


def _decode_state_sql(state: str) -> str:
    """Build a SQL expression that decodes a line's bit-packed state into a struct."""
    return f"""named_struct(
        'open', {state} & {quotes.OPEN} > 0,
        'whole', {state} & {quotes.WHOLE} > 0,
        'piece', {state} & {quotes.PIECE} > 0,
        'any_piece', {state} & {quotes.ANY_PIECE} > 0,
        'records', shiftright({state}, {quotes.STATE_BITS}))"""


@cache
def _line_columns(dialect: Dialect) -> tuple[Column, Column, Column]:
    line = col("_text")
    checks = {
        quotes.OPENS: has_unclosed_quote(line, dialect.delimiter),
        quotes.STAYS: stays_in_quotes(line, dialect.delimiter),
        quotes.EMPTY: line.isin("", "\r"),
    }
    return (
        posexplode(split_on_carriage_returns(dialect.usual_line(col("value")))).alias(
            "_part", "_text"
        ),
        sum(condition.cast("int") * flag for flag, condition in checks.items()).cast(
            "tinyint"
        ),
        arrow_udf(quotes.follow_quotes, quotes.STATES_TYPE).asNondeterministic()(
            "_split", "_flags"
        ),
    )


@cache
def _concat_record_lines() -> Column:
    """Build an aggregate that joins a record's lines in order, skipping nulls and dropping the final line ending."""
    text = when(col("_state.open"), col("_text")).otherwise(
        truncate_at_carriage_return(col("_text"))
    )
    # Prefix each line with its preceding LF. Records never start with LF, so the leading one is safe to trim.
    line = struct(
        "_start", "_line", concat(expr(r"if(_part = 0, '\n', '')"), text).alias("text")
    )
    return ltrim(array_join(sort_array(collect_list(line))["text"], ""), lit("\n"))


@cache
def _places(titles: tuple[str, ...], tidy: bool, delimiter: str) -> Column:
    """Return the index of each title in the header ``_text`` (-1 if missing), followed by the column count."""
    # Only letters in the requested headers affect matching, and ``lower`` takes a second to load its case tables.
    letters = "".join(
        sorted(letter for letter in set("".join(titles)) if len(letter.upper()) == 1)
    )

    def parse_header_cell(cell: Column) -> Column:
        return (
            translate(strip_text(unquote_cell(cell)), letters.upper(), letters)
            if tidy
            else unquote_cell(cell)
        )

    headers = transform(split_raw_cells(col("_text"), delimiter), parse_header_cell)
    positions = transform(
        literal_array(titles),
        lambda header: (array_position(headers, header) - 1).cast("int"),
    )
    return concat(positions, array(size(headers)))


@cache
def _map_cells_to_columns(names: tuple[str, ...]) -> Sequence[Column]:
    value_cols = (
        unquote_cell(expr(f"get(_cells, _places[{i}])")).alias(name)
        for i, name in enumerate(names)
    )
    return *value_cols, *(
        expr(f"_places[{i}] >= 0").alias(f"has_{name}") for i, name in enumerate(names)
    )
