"""The case-file parser against Python's csv module on randomly generated awkward fields."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from builders import case_row, lines_frame
from casetrends.schema import CASE_COLUMNS, DATE_COLUMNS, TEXT_COLUMNS
from casetrends.sources.landed import read_case_lines

ALPHABET = 'ab ,"\'ñé;0-9'


def _text(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def _int(rng: random.Random) -> str:
    v = str(rng.randint(-99, 999))
    return rng.choice(["", " ", "  "]) + v + rng.choice(["", " "])


def _date(rng: random.Random) -> str:
    return rng.choice(["2021-02-03", "2020-12-31", "9999-99-99", "", "03/02/2021", "2021-02-30", "2021-2-3"])


def _expected(raw: dict) -> dict:
    out = {}
    for c in CASE_COLUMNS:
        v = raw[c]
        if c in TEXT_COLUMNS:
            out[c] = v if v != "" else None
        elif c in DATE_COLUMNS:
            try:
                out[c] = dt.date.fromisoformat(v) if len(v) == 10 else None
            except ValueError:
                out[c] = None
        else:
            out[c] = int(v.strip())
    return out


def test_random_rows_parse_as_the_csv_module_reads_them(spark):
    rng = random.Random(20210207)
    header = list(CASE_COLUMNS)
    rng.shuffle(header)  # columns bind by name, whatever their order
    rows = []
    for i in range(300):
        r = case_row()
        for c in CASE_COLUMNS:
            r[c] = _text(rng) if c in TEXT_COLUMNS else _date(rng) if c in DATE_COLUMNS else _int(rng)
        r["ID_REGISTRO"] = f"id{i}-" + _text(rng)
        rows.append(r)
    buf = io.StringIO()
    w = csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
    w.writerow(header)
    for r in rows:
        w.writerow([r[c] for c in header])
    lines = buf.getvalue().split("\n")[:-1]
    got = read_case_lines(lines_frame(spark, {"r/210207COVID19MEXICO.csv": lines})).collect()
    assert len(got) == len(rows)
    by_line = {g["line_no"]: g for g in got}
    for k, r in enumerate(rows):
        g = by_line[k + 2]
        assert {c: g[c] for c in CASE_COLUMNS} == _expected(r), f"line {k + 2}: {lines[k + 1]!r}"
