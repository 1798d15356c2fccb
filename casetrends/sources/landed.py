"""Case files as landed: header binding, validation and typing.

Input is a DataFrame of lines ``(path, line_no, line)``, with ``line`` the raw
bytes (Latin-1) or text of one line without its newline. That is what
:func:`casetrends.sources.files.read_landed_files` yields for files on storage
and what a landing log table already holds.

How a file is read:

* only paths whose file name is ``<yyMMdd>COVID19MEXICO.csv`` are case files;
* a trailing carriage return is dropped and empty lines are skipped;
* line 1 is the header; fields bind to the declared columns **by name**, so
  files may order their columns freely and carry undeclared ones;
* fields split on commas, double quotes enclose a field and a doubled quote
  inside stands for one (``from_csv`` with ``escape='"'``);
* a file is invalid when its header lacks a declared column or any integer field
  is not an optional minus sign and digits; an invalid file yields no rows.

The plan never groups the lines of one file into one task: the headers (one row
per file) are joined to the lines, broadcast when their size is checked to be
small, and file validity is a partial aggregate of bad lines joined back the
same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends.functions.fields import date_sql, integer_form_sql, integer_ok_sql, integer_sql, text_sql
from casetrends.functions.names import is_case_file, snapshot_date, snapshot_id
from casetrends.operators.sizing import broadcast_if_small
from casetrends.schema import CASE_COLUMNS, DATE_COLUMNS, INTEGER_COLUMNS, TEXT_COLUMNS, TYPED_COLUMNS
from casetrends.sources.files import run_writes, write_line_files

PROBLEM_SCHEMA = "path string, line_no bigint, column_name string, value string, problem string"

# Per-file rows are joined by broadcast while they stay below this size.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_HEADER_ROW_BYTES = 512

# Parsing and typing 20,000 lines takes about a second; fewer than 2,000 aren't worth a task.
_LINES_PER_TASK = 20_000
_FEW_LINES = 2_000

# The declared columns' fields travel as arrays in declared order. One expression over an
# array stands for one per column, which Spark would plan and compile anew for every load.
_PLACE = {c: i for i, c in enumerate(CASE_COLUMNS)}
_INTEGER_PLACES = f"array({', '.join(str(_PLACE[c]) for c in INTEGER_COLUMNS)})"
_INTEGER = {c: i for i, c in enumerate(INTEGER_COLUMNS)}


def case_file_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, text)`` of the case files: decoded, CR dropped, empty lines skipped."""
    line = F.col("line")
    if isinstance(lines.schema["line"].dataType, T.BinaryType):
        line = F.decode(line, "ISO-8859-1")
    text = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return (
        lines.where(is_case_file("path"))
        .select("path", "line_no", text.alias("text"))
        .where(F.col("text") != "")
    )


def _header_names(text: Column) -> Column:
    """Header fields: split on commas outside double quotes, enclosing quotes removed."""
    unquoted = F.transform(F.split(text, r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'), lambda x: F.regexp_replace(x, r'^"(.*)"$', "$1"))
    return F.transform(unquoted, lambda x: F.replace(x, F.lit('""'), F.lit('"')))


def headers(case_lines: DataFrame) -> DataFrame:
    """One row per case file: its header names and how they match the declared columns.

    Returns ``path, snapshot_date, names, n_fields, missing, extra, declared_order``.
    """
    declared = F.array(*[F.lit(c) for c in CASE_COLUMNS])
    # The one-element explode keeps Spark from splitting the header again for every name looked up in it.
    h = case_lines.where(F.col("line_no") == 1).select("path", F.explode(F.array(_header_names(F.col("text")))).alias("names"))
    in_declared = F.filter("names", lambda x: F.array_contains(declared, x))
    return h.select(
        "path",
        snapshot_date(snapshot_id("path")).alias("snapshot_date"),
        "names",
        F.size("names").cast("int").alias("n_fields"),
        F.filter(declared, lambda c: ~F.array_contains(F.col("names"), c)).alias("missing"),
        F.filter("names", lambda x: ~F.array_contains(declared, x)).alias("extra"),
        (in_declared == declared).alias("declared_order"),
    )


def _line_problems_sql(valid) -> str:
    """The integer fields of a bound line that ``valid`` refuses, as an array of structs."""
    names, field = f"array({', '.join(repr(c) for c in CASE_COLUMNS)})", "get(__raw, i)"
    return (
        f"transform(filter({_INTEGER_PLACES}, i -> get(__places, i) > 0 AND NOT {valid(field)}), "
        f"i -> named_struct('column_name', get({names}, i), 'value', coalesce({field}, ''), 'problem', "
        f"CASE WHEN {integer_form_sql(field)} THEN 'out_of_range' ELSE 'not_integer' END))"
    )


def problem_rows(rows: DataFrame) -> DataFrame:
    """``path, line_no, column_name, value, problem``: one row per entry of ``problems``."""
    return rows.select("path", "line_no", F.explode("problems").alias("p")).select("path", "line_no", "p.column_name", "p.value", "p.problem")


def missing_columns(files: DataFrame, *others: str) -> DataFrame:
    """As :func:`problem_rows`, one row per column that a file of ``files`` (``path, missing``) lacks, with the ``others`` of its columns."""
    return files.select(
        "path",
        F.lit(1).cast("bigint").alias("line_no"),
        F.explode("missing").alias("column_name"),
        F.lit(None).cast("string").alias("value"),
        F.lit("missing_column").alias("problem"),
        *others,
    )


class BoundLines:
    """Data lines of case files with each declared column's raw field bound by name.

    ``rows`` has ``path, line_no``; ``__raw``, the text of each declared column's field
    (NULL when the header lacks it or the line is short); ``__integers``, the values of the
    integer columns; ``__places``, where the header has each column, from 1, or 0; and
    ``__line_ok``, false when an integer field of the line is not an integer.
    ``headers`` is the per-file table of :func:`headers`. With ``spread`` the lines are
    dealt out before they are parsed, so that the work doesn't follow how they were stored.
    """

    def __init__(self, lines: DataFrame, spread: bool = False):
        case_lines = case_file_lines(lines)
        self.headers = headers(case_lines)
        # One small job: the widest header and the numbers of files and lines.
        first = F.col("line_no") == 1
        stats = case_lines.agg(F.max(F.when(first, F.size(_header_names(F.col("text"))))), F.count_if(first), F.count(F.lit(1))).first()
        self.width, self.n_files = max(int(stats[0] or 0), 1), int(stats[1])
        self._small = self.n_files * _HEADER_ROW_BYTES <= BROADCAST_LIMIT_BYTES

        declared = ", ".join(f"'{c}'" for c in CASE_COLUMNS)
        layout = self.headers.selectExpr("path", f"transform(array({declared}), c -> CAST(array_position(names, c) AS INT)) AS __places")
        schema = ", ".join(f"_c{i} string" for i in range(self.width))
        data = case_lines.where(F.col("line_no") > 1)
        if spread:
            cores = lines.sparkSession.sparkContext.defaultParallelism
            tasks = max(min(cores, int(stats[2]) // _FEW_LINES), int(stats[2]) // _LINES_PER_TASK)
            data = data.repartition(tasks + 1, "path", "line_no")
        joined = data.join(self._maybe_broadcast(layout), "path")
        # One-element explodes keep the parse and the binding single steps:
        # filters on the fields stop above them instead of repeating them.
        records = joined.selectExpr(
            "path", "line_no", "__places", f"explode(array(from_csv(text, '{schema}', map('escape', '\"', 'mode', 'PERMISSIVE')))) AS __rec"
        )
        fields = ", ".join(f"__rec._c{i}" for i in range(self.width))
        bound = records.selectExpr(
            "path",
            "line_no",
            "__places",
            f"explode(transform(array(array({fields})), f -> transform(__places, p -> CASE WHEN p > 0 THEN get(f, p - 1) END))) AS __raw",
        )
        typed = bound.selectExpr("*", f"transform({_INTEGER_PLACES}, i -> {integer_sql('get(__raw, i)')}) AS __integers")
        ok = f"forall(zip_with({_INTEGER_PLACES}, __integers, (i, n) -> get(__places, i) = 0 OR n IS NOT NULL), ok -> ok)"
        self.rows = typed.selectExpr("*", f"{ok} AS __line_ok")

    def _maybe_broadcast(self, per_file: DataFrame) -> DataFrame:
        return F.broadcast(per_file) if self._small else per_file

    def problems(self, ranges: bool = True) -> DataFrame:
        """Every reason a case file is unloadable: ``path, line_no, column_name, value, problem``.

        ``problem`` is ``missing_column``, ``not_integer``, or ``out_of_range`` for an integer beyond 64 bits,
        which is left out without ``ranges``.
        """
        bad = F.expr(_line_problems_sql(integer_ok_sql if ranges else integer_form_sql))
        return missing_columns(self.headers).unionByName(problem_rows(self.rows.where(~F.col("__line_ok")).select("path", "line_no", bad.alias("problems"))))

    def refused_files(self) -> DataFrame:
        """``path`` of each invalid case file, once."""
        by_header = self.headers.where(F.size("missing") > 0).select("path")
        by_lines = self.rows.where(~F.col("__line_ok")).select("path").distinct()
        return by_header.unionByName(by_lines).distinct()

    def checked_rows(self) -> DataFrame:
        """Every data line, typed, with its ``problems``: an array that is empty for a line that can be stored."""
        return self.typed(self.rows, extra=[f"CASE WHEN __line_ok THEN array() ELSE {_line_problems_sql(integer_ok_sql)} END AS problems"])

    def checked_files(self, rows: DataFrame) -> DataFrame:
        """One row per case file: ``path, snapshot_date``, the ``missing`` columns, ``refused`` and ``n_rows``, the lines of ``rows``, its :meth:`checked_rows`, that it yields."""
        lines = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("problems")).alias("bad"))
        refused = (F.size("missing") > 0) | (F.coalesce("bad", F.lit(0)) > 0)
        files = self.headers.join(lines, "path", "left").select("path", "snapshot_date", "missing", refused.alias("refused"), F.coalesce("n", F.lit(0)).alias("n"))
        return files.select("path", "snapshot_date", "missing", "refused", F.when(F.col("refused"), 0).otherwise(F.col("n")).cast("bigint").alias("n_rows"))

    def valid_rows(self) -> DataFrame:
        """Bound lines of the valid case files only."""
        return self.rows.join(self._maybe_broadcast(self.refused_files()), "path", "left_anti")

    def typed(self, rows: DataFrame | None = None, columns=CASE_COLUMNS, extra: Sequence[str] = ()) -> DataFrame:
        """``path, line_no``, the requested declared columns, typed, and ``extra`` expressions over ``rows``."""
        rows = self.valid_rows() if rows is None else rows
        out = []
        for c in columns:
            if c in TEXT_COLUMNS:
                v = text_sql(f"get(__raw, {_PLACE[c]})")
            elif c in DATE_COLUMNS:
                v = date_sql(f"get(__raw, {_PLACE[c]})")
            else:
                v = f"get(__integers, {_INTEGER[c]})"
            out.append(f"{v} AS {c}")
        return rows.selectExpr("path", "line_no", *out, *extra)


def read_case_lines(lines: DataFrame, columns: Sequence[str] = CASE_COLUMNS, report: str | None = None) -> DataFrame:
    """Typed case rows of every valid case file, with ``path`` and ``line_no``.

    With ``report`` a folder, the problems that invalid files have are written there as Parquet, one row per line and
    column at fault; the files are then refused by that report, so the check runs only once.
    """
    bound = BoundLines(lines)
    if report is None:
        return bound.typed(columns=columns)
    bound.problems().write.parquet(report)
    refused = lines.sparkSession.read.schema(PROBLEM_SCHEMA).parquet(report).select("path").distinct()
    return bound.typed(bound.rows.join(broadcast_if_small(refused), "path", "left_anti"), columns)


def apply_schema(lines: DataFrame, report: str | None = None) -> DataFrame:
    """Integer and text columns of every valid case file, typed by column name."""
    return read_case_lines(lines, TYPED_COLUMNS, report)


def parse_dates(lines: DataFrame) -> DataFrame:
    """The four date columns of every data line of every case file, valid or not."""
    b = BoundLines(lines)
    return b.typed(rows=b.rows, columns=DATE_COLUMNS)


def validate_case_files(lines: DataFrame) -> DataFrame:
    """One row per missing column and per field of an integer column that is not written as an integer."""
    return BoundLines(lines).problems(ranges=False)


def quarantine_files(lines: DataFrame, problems: DataFrame, root: str) -> tuple[int, int]:
    """Writes the files that ``problems`` names under ``root`` as they landed; returns the number of files and lines."""
    refused = problems.select("path").distinct()
    kept = lines.join(broadcast_if_small(refused), "path", "left_semi").select(F.col("path").alias("file"), "line_no", "line")
    return run_writes(write_line_files(kept, root))


def describe_headers(lines: DataFrame) -> DataFrame:
    """One row per case file describing its header against the declared columns."""
    return headers(case_file_lines(lines)).drop("names")
