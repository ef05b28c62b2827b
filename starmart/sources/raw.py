"""Reading the raw marketplace sources.

Raw sources arrive either as the Parquet copies of the exports or as the
headered CSV exports themselves. Both read as all-string tables; cleaning
decides what each text means.
"""

from __future__ import annotations

import re
from functools import reduce
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import ALL_RAW_TABLES, RAW_SOURCES, REQUIRED_COLUMNS
from starmart.sources.csv_records import csv_records


def join_path(base: str, name: str) -> str:
    """``base``/``name`` whether or not ``base`` ends in a slash (URIs too)."""
    return base.rstrip("/") + "/" + name


def read_raw_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table stored as ``<base>/<name>.parquet``, every column as text."""
    df = spark.read.parquet(join_path(base, f"{name}.parquet"))
    if all(f.dataType.typeName() == "string" for f in df.schema.fields):
        return df
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


class RawTables(Mapping[str, DataFrame]):
    """Raw tables under one folder, each read on first access.

    A job touching five of the nine sources never lists or opens the rest.
    """

    def __init__(self, spark: SparkSession, base: str, names: Iterable[str]):
        self._spark, self._base, self._names = spark, base, tuple(names)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_raw_table(self._spark, self._base, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_raw_tables(spark: SparkSession, base: str, names: Iterable[str] = RAW_SOURCES) -> RawTables:
    """The named raw tables stored as Parquet under ``base``, read lazily."""
    return RawTables(spark, base, names)


def read_all_raw_tables(spark: SparkSession, base: str) -> RawTables:
    """All nine raw tables, geolocation included."""
    return read_raw_tables(spark, base, ALL_RAW_TABLES)


CSV_SPLIT_BYTES = 128 * 1024 * 1024
RAW_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_raw_csv(
    spark: SparkSession, path: str, multi_line: bool = True, split_bytes: int = CSV_SPLIT_BYTES
) -> DataFrame:
    """Read a headered CSV export as all-string columns.

    Quoted fields keep commas, doubled quotes and line breaks; leading zeros
    and surrounding spaces survive; an empty field reads as NULL. Spark reads
    a multi-line file in one task, so when a file is larger than
    ``split_bytes``, its records are found by several tasks (``csv_records``).
    That takes one more pass over the files, which ``multi_line=False`` saves
    for exports known to hold no line breaks inside fields.
    """
    options = {**RAW_CSV_OPTIONS, "multiLine": str(multi_line).lower()}
    whole = spark.read.options(header=True, inferSchema=False, **options).csv(path)
    if not multi_line or not whole.columns or "," in path:  # Hadoop takes a comma for a list of paths
        return whole
    files = spark.read.format("binaryFile").load(path)
    in_partitions = files.columns[-1] != "content"
    if in_partitions or files.filter(F.col("length") > split_bytes).isEmpty():
        return whole
    records = csv_records(spark, path, split_bytes)
    if records is None:
        return whole
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in whole.columns)
    return records.select(F.from_csv("value", schema, options).alias("record")).select("record.*")


def missing_columns(df: DataFrame, source: str) -> list[str]:
    """Required columns of ``source`` that ``df`` lacks, in their listed order."""
    have = set(df.columns)
    return [c for c in REQUIRED_COLUMNS.get(source, ()) if c not in have]


def check_required_columns(raw: Mapping[str, DataFrame]) -> None:
    """Fail before any work when a source lacks a column cleaning needs."""
    problems = {name: missing_columns(df, name) for name, df in raw.items()}
    problems = {k: v for k, v in problems.items() if v}
    if problems:
        detail = "; ".join(f"{k}: {', '.join(v)}" for k, v in sorted(problems.items()))
        raise ValueError(f"raw sources lack required columns: {detail}")


# Sources read record by record across line breaks inside quoted fields. A
# caller who knows that a source never holds line breaks in its fields can
# leave it out, which saves a pass over its large files.
MULTI_LINE_SOURCES = RAW_SOURCES


def ingest_raw_sources(
    spark: SparkSession,
    prefix: str,
    files: dict[str, str] | None = None,
    multi_line_sources: tuple[str, ...] = MULTI_LINE_SOURCES,
    split_bytes: int = CSV_SPLIT_BYTES,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the eight raw CSV sources under one local or object-store prefix.

    ``files`` maps each source to its file or folder name under the prefix
    (default ``<source>.csv``); files over ``split_bytes`` are read by several
    tasks. Returns the string tables and a report with
    one row per source: ``source``, ``row_count`` (records, a multi-line
    record counted once) and ``missing_columns`` (required columns absent
    from the header, comma-separated, empty when none).
    """
    files = files or {s: f"{s}.csv" for s in RAW_SOURCES}
    tables: dict[str, DataFrame] = {}
    counts = []
    for source in RAW_SOURCES:
        df = read_raw_csv(spark, join_path(prefix, files[source]), source in multi_line_sources, split_bytes)
        tables[source] = df
        counts.append(
            df.groupBy().count().select(
                F.lit(source).alias("source"),
                F.col("count").alias("row_count"),
                F.lit(",".join(missing_columns(df, source))).alias("missing_columns"),
            )
        )
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return tables, report



def load_csv_mapped(
    spark: SparkSession, folder: str, pattern: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Load the headered CSV files in ``folder`` whose names match ``pattern``.

    ``mapping`` maps file column names to table column names; the result
    has the table columns, as text, in mapping order. Blank lines are
    skipped. A line with the wrong number of fields fails the whole load
    (nothing is returned), so a bad file never half-loads.
    """
    from starmart.sources.star_io import list_files

    names = re.compile(pattern)
    paths = [p for p in list_files(spark, folder) if names.fullmatch(p.rsplit("/", 1)[-1])]
    if not paths:
        schema = ", ".join(f"`{t}` string" for t in mapping.values())
        return spark.createDataFrame([], schema)

    def read(files: list[str]) -> DataFrame:
        return (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(files)
        )

    # A read takes the header of its first file for all, so files are read by header.
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        by_header.setdefault(tuple(read([path]).columns), []).append(path)
    parts = []
    for header, files in by_header.items():
        # Every column is read, so the field-count check sees whole lines.
        checked = read(files).select(*[F.col(f"`{c}`") for c in header])
        parts.append(checked.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()]))
    return reduce(DataFrame.unionByName, parts)


# Types a raw column is tested for, most specific first, with the SQL test
# a present value must pass ({c} is the column).
DISCOVERED_TYPES = {
    "int": "{c} RLIKE '^[+-]?[0-9]+$' AND try_cast({c} AS int) IS NOT NULL",
    "bigint": "{c} RLIKE '^[+-]?[0-9]+$' AND try_cast({c} AS bigint) IS NOT NULL",
    "double": "{c} RLIKE '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$'",
    "timestamp": (
        "{c} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?$' "
        "AND try_cast({c} AS timestamp_ntz) IS NOT NULL"
    ),
    "boolean": "lower({c}) IN ('true', 'false')",
}


def discover_schema(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, position, column_name, data_type)`` suggested by a text table's values.

    A column's type is the first of int, bigint, double, timestamp and
    boolean that every non-empty value reads as, else string. One
    aggregation counts, per column and type, the present values that fail.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        c = f"`{name}`"
        present = f"{c} IS NOT NULL AND {c} != ''"
        aggs.append(F.expr(f"count(CASE WHEN {present} THEN 1 END) AS n{i}"))
        for t, test in DISCOVERED_TYPES.items():
            fails = f"{present} AND NOT coalesce({test.format(c=c)}, false)"
            aggs.append(F.expr(f"count(CASE WHEN {fails} THEN 1 END) AS {t}{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, name in enumerate(df.columns):
        choice = "'string'"
        for t in reversed(list(DISCOVERED_TYPES)):
            choice = f"CASE WHEN n{i} > 0 AND {t}{i} = 0 THEN '{t}' ELSE {choice} END"
        rows.append(f"named_struct('position', {i + 1}, 'column_name', '{name}', 'data_type', {choice})")
    out = counts.select(F.expr(f"inline(array({', '.join(rows)}))"))
    return out.select(F.lit(table_name).alias("table_name"), "position", "column_name", "data_type")


def discover_raw_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Suggested types of every column of every raw table, in file order."""
    parts = [discover_schema(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "position")
