"""The records of large CSV files, found by several tasks although fields may hold line breaks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Workers may run without this package, so its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was open before it."""
    if '"' not in line:
        return quoted
    at = 0
    while True:
        if quoted:
            at = line.find('"', at)
            while at >= 0 and line.startswith('""', at):
                at = line.find('"', at + 2)
            if at < 0:
                return True
            # Text between the closing quote and the comma is taken as it is, quotes included.
            at = line.find(",", at) + 1
            if not at:
                return False
        if not line.startswith('"', at):
            at = line.find(',"', at) + 1
            if not at:
                return False
        at, quoted = at + 1, True


def csv_records(spark: SparkSession, path: str, split_bytes: int) -> DataFrame | None:
    """Each record of the CSV files under ``path`` as one text ``value``, without headers and empty lines.

    A split of a file may begin inside a quoted field. A first pass finds how
    each split ends, both if it begins inside a field and if it does not; in
    file order, this settles how each one begins. A record belongs to the split
    that it begins in, and its rest is fetched from the heads of the next ones.
    Only these heads and one row per split pass through the driver. Returns
    None if a file ends its lines with carriage returns alone.
    """
    lines = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={
            "textinputformat.record.delimiter": "\n",
            "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes),
            "mapreduce.input.fileinputformat.input.dir.nonrecursive.ignore.subdirs": "true",
        },
    )

    def survey(index: int, rows: Iterator[tuple[int, str]]) -> Iterator[tuple]:
        first_line, if_closed, if_open = None, False, True
        for offset, line in rows:
            if first_line is None:
                # A file's first line shows how its lines end.
                first_line = (offset == 0, line.endswith("\r"), offset == 0 and "\r" in line[:-1])
            if_closed, if_open = ends_quoted(line, if_closed), ends_quoted(line, if_open)
        if first_line is not None:
            yield index, *first_line, if_closed, if_open

    starts: dict[int, tuple[bool, bool, bool]] = {}
    quoted = returns = False
    for index, opens_file, ends_in_return, lone_returns, if_closed, if_open in sorted(
        lines.mapPartitionsWithIndex(survey).collect()
    ):
        if lone_returns:
            return None
        if opens_file:
            quoted, returns = False, ends_in_return
        starts[index] = (opens_file, quoted, returns)
        quoted = if_open if quoted else if_closed

    def head(rows: Iterator[tuple[int, str]]) -> Iterator[tuple[str, bool]]:
        taken, is_open = [], True
        for _, line in rows:
            taken.append(line)
            is_open = ends_quoted(line, True)
            if not is_open:
                break
        yield "\n".join(taken), is_open

    inside = [index for index, (_, is_open, _) in starts.items() if is_open]
    heads = dict(zip(inside, spark.sparkContext.runJob(lines, head, inside) if inside else [], strict=True))
    rests: dict[int, list[str]] = {}
    owner = -1
    for index in starts:
        text, is_open = heads.get(index, ("", False))
        if index in heads:
            rests.setdefault(owner, []).append(text)
        if not is_open:
            owner = index

    def records(index: int, rows: Iterator[tuple[int, str]]) -> Iterator[str]:
        _, quoted, _ = starts.get(index, (False, False, False))
        in_head, record = quoted, []
        for _, line in rows:
            quoted = ends_quoted(line, quoted)
            if not in_head:
                record.append(line)
                if not quoted:
                    yield "\n".join(record)
                    record = []
            in_head = in_head and quoted
        if record:
            yield "\n".join(record + rests.get(index, []))

    def data_records(index: int, rows: Iterator[tuple[int, str]]) -> Iterator[str]:
        header_due, _, returns = starts.get(index, (False, False, False))
        for record in records(index, rows):
            # Where lines end in both characters, Spark's reader takes the pair for one line feed in fields too.
            text = f"{record}\n".replace("\r\n", "\n")[:-1] if returns else record
            if text and not header_due:
                yield text
            header_due = header_due and not text

    return spark.createDataFrame(lines.mapPartitionsWithIndex(data_records), "string", verifySchema=False)
