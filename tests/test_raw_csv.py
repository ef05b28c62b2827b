"""Large CSV exports are read by several tasks, with the records of a read in one task."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from pathlib import Path

import pytest

from starmart.schemas import RAW_SOURCES
from starmart.sources import raw as raw_io


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _made_up_export(seed: int, line_end: str) -> str:
    """Made-up records of odd fields: line breaks, quotes, commas and stray quotes in plain text."""
    pick = random.Random(seed)
    plain = ["", " ", "007", "a b", 'inch 5"', " x ", "é😀", 'q"']
    quoted = ["", "a,b", "x\ny", "x\r\n\r\ny", '""', 'say ""hi""', '\n"",\n', ",\n,", "\n\n", "long " * 40]
    after = ["", "", "", "", " ", 'tail"s']
    lines = ["id,text,note"]
    for i in range(120):
        fields = [pick.choice(plain) if pick.random() < 0.6 else f'"{pick.choice(quoted)}"{pick.choice(after)}' for _ in "ab"]
        lines.append(",".join([str(i), *fields]))
        if pick.random() < 0.1:
            lines.append("")
    return line_end.join(lines) + line_end


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [150, 1000])
def test_a_large_file_is_split_between_records(spark, line_end, split_bytes):
    folder = Path(tempfile.mkdtemp(prefix="starmart-test-"))
    for seed in (1, 2):
        (folder / f"part-{seed}.csv").write_text(_made_up_export(seed, line_end), newline="")
    whole = raw_io.read_raw_csv(spark, str(folder))
    split = raw_io.read_raw_csv(spark, str(folder), split_bytes=split_bytes)
    assert whole.rdd.getNumPartitions() <= 2 < 6 <= split.rdd.getNumPartitions()
    assert split.columns == whole.columns == ["id", "text", "note"]
    assert _rows(split) == _rows(whole)
    assert split.count() == 240


def test_carriage_returns_alone_end_lines(spark):
    path = Path(tempfile.mkdtemp(prefix="starmart-test-"), "old.csv")
    path.write_text("id,text\r1,a\r2,b\r", newline="")
    assert _rows(raw_io.read_raw_csv(spark, str(path), split_bytes=5)) == Counter([("1", "a"), ("2", "b")])


def test_ingest_counts_the_records_of_split_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="starmart-test-"))
    (folder / "large.csv").write_text(_made_up_export(3, "\n"), newline="")
    tables, report = raw_io.ingest_raw_sources(spark, str(folder), dict.fromkeys(RAW_SOURCES, "large.csv"), split_bytes=2000)
    assert {r.source: r.row_count for r in report.collect()} == dict.fromkeys(RAW_SOURCES, 120)
    assert all(t.rdd.getNumPartitions() > 1 for t in tables.values())
