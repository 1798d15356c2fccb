"""Test helpers: small hand-built case files (every value in them is made up),
a DuckDB view of a folder of tables, and order-free row comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from casetrends.schema import CASE_COLUMNS, DATE_COLUMNS, TEXT_COLUMNS


def case_row(**over) -> dict:
    """One made-up case record with every declared column, as text fields."""
    row = {}
    for c in CASE_COLUMNS:
        if c in TEXT_COLUMNS:
            row[c] = "X"
        elif c in DATE_COLUMNS:
            row[c] = "2021-02-01"
        else:
            row[c] = "1"
    row["ENTIDAD_UM"] = "9"
    row.update({k: str(v) for k, v in over.items()})
    return row


def csv_lines(rows: list[dict], columns=CASE_COLUMNS) -> list[str]:
    """Header and data lines of a case file with ``columns`` in that order."""
    out = [",".join(f'"{c}"' for c in columns)]
    for r in rows:
        out.append(",".join(r.get(c, "") for c in columns))
    return out


def lines_frame(spark, files: dict[str, list[str]]):
    """``path, line_no, line`` (Latin-1 bytes) of the given files."""
    data = [(p, i + 1, ln.encode("latin-1")) for p, lines in files.items() for i, ln in enumerate(lines)]
    return spark.createDataFrame(data, "path string, line_no bigint, line binary")


def duck(tables_dir: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples, so order and float noise do not matter."""
    return Counter(tuple(norm(x) for x in r) for r in rows)
