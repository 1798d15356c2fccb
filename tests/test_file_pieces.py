"""Large landed files read in pieces give the same numbered lines as when read whole."""

from __future__ import annotations

import pytest

from casetrends.sources.files import TASK_BYTES, listed_file_lines, reading_tasks

FILES = {
    "a/borders.csv": b"ab\ncdefg\n\nh\n0123456789012345678901234567\nxy\r\nlast",
    "b/closed.csv": b"1234567\n1234567\n",
    "b/empty.csv": b"",
    "c/newlines.csv": b"\n" * 17,
}


@pytest.mark.parametrize("split_bytes", [1, 3, 8, 1000])
def test_lines_are_numbered_across_pieces(spark, tmp_path, split_bytes):
    want = {}
    for name, data in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
        lines = data.split(b"\n")
        want |= {(name, k + 1): line for k, line in enumerate(lines[:-1] if not lines[-1] else lines)}
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(str(tmp_path)).select("path", "length")
    found = listed_file_lines(listing, str(tmp_path), split_bytes).collect()
    assert {(r.path, r.line_no): bytes(r.line) for r in found} == want and len(found) == len(want)


def test_small_files_share_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert reading_tasks(spark, 1000 * cores, 1000) == 4 * cores
    assert reading_tasks(spark, 3, 1000) == 3
    assert reading_tasks(spark, 1000 * cores, 100 * cores * TASK_BYTES) == 100 * cores
    assert reading_tasks(spark, 0, 0) == 1
