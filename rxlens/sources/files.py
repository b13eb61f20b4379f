"""File readers: Parquet, CSV (as text or with inferred types) and landing folders.

A landing folder may hold data files of several formats plus marker files
(``_SUCCESS``, ``.crc`` and other names starting with ``_`` or ``.``).  Files
are listed through Hadoop's ``FileSystem`` so any Hadoop-supported store works,
and the rows themselves are always read by Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.sources.records import multi_line_csv

# File name endings recognised in a landing folder, and the reader for each.
FORMAT_BY_SUFFIX = {
    ".parquet": "parquet",
    ".orc": "orc",
    ".csv": "csv",
    ".csv.gz": "csv",
    ".csv.bz2": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".json.gz": "json",
    ".json.bz2": "json",
}


# How landed CSV files are written: a header line, nulls as \N so that an
# empty text value stays distinct from a missing one, and ISO-8601 times with
# microseconds and zone.
LANDED_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files with their embedded schema."""
    return spark.read.parquet(*paths)


def scan_csv(spark: SparkSession, paths, schema: T.StructType | None = None, header: bool = True) -> DataFrame:
    """Read CSV as text: every column a string unless ``schema`` says otherwise.

    With Spark's default options an empty field, quoted or not, reads as null;
    files written with :data:`LANDED_CSV_OPTIONS` keep '' apart from null.
    """
    reader = spark.read.option("header", header).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(paths)


def scan_csv_inferred(spark: SparkSession, paths, header: bool = True) -> DataFrame:
    """Read CSV and infer each column's type from its values (one extra pass)."""
    return (
        spark.read.option("header", header)
        .option("inferSchema", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(paths)
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, jpath, jpath.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop filesystem."""
    _, _, jpath, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def _is_marker(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def _format_of(name: str) -> str | None:
    lower = name.lower()
    for suffix in sorted(FORMAT_BY_SUFFIX, key=len, reverse=True):
        if lower.endswith(suffix):
            return FORMAT_BY_SUFFIX[suffix]
    return None


def list_data_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Data files of a folder grouped by format; a plain file is its own folder.

    Sub-folders are read too; marker files and folders are not.  Raises
    ``ValueError`` when there is no data file or one of an unknown format.
    Spark's own output folders (``x.parquet/part-*``) count as one file of the
    folder's format.
    """
    jvm, conf, jpath, fs = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        raise ValueError(f"landing folder does not exist: {folder}")
    status = fs.getFileStatus(jpath)
    entries = [status] if status.isFile() else list(fs.listStatus(jpath))
    by_format: dict[str, list[str]] = {}
    unknown = []
    while entries:
        st = entries.pop()
        name = st.getPath().getName()
        if _is_marker(name):
            continue
        fmt = _format_of(name)
        if fmt is None:
            if st.isDirectory():
                entries += list(fs.listStatus(st.getPath()))
                continue
            unknown.append(name)
            continue
        by_format.setdefault(fmt, []).append(st.getPath().toString())
    if unknown:
        raise ValueError(f"unknown file format in {folder}: {', '.join(sorted(unknown)[:5])}")
    if not by_format:
        raise ValueError(f"no data files in {folder}")
    return by_format


def _csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    jvm, conf, jpath, fs = _hadoop_fs(spark, path)
    stream = fs.open(jpath)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(jpath)
    raw = codec.createInputStream(stream) if codec is not None else stream
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(raw, "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    line = line.lstrip("﻿")
    return tuple(part.strip().strip('"') for part in line.split(","))


def _conform(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """Pick the schema's columns by name and cast them to the schema's types."""
    have = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"{source}: required columns missing: {', '.join(missing)}")
    return df.select(
        *[F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def _same_columns(spark: SparkSession, folder: str, schema: T.StructType | None, multi_line: bool) -> Iterator[DataFrame]:
    """The folder's files, those with the same columns together."""
    for fmt, files in sorted(list_data_files(spark, folder).items()):
        if fmt == "json":
            yield (spark.read if schema is None else spark.read.schema(schema)).json(files)
            continue

        def columns(path: str, fmt: str = fmt) -> object:
            return _csv_header(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path).schema.simpleString()

        groups: dict[object, list[str]] = {}
        with ThreadPoolExecutor(max_workers=16) as pool:
            for path, own in zip(files, pool.map(columns, files), strict=True):
                groups.setdefault(own, []).append(path)
        for own, paths in groups.items():
            if fmt == "csv":
                # All columns are parsed, so that a row with too few or too many values is always noticed.
                options = {**LANDED_CSV_OPTIONS, "mode": "FAILFAST", "columnPruning": "false"}
                text = T.StructType([T.StructField(h, T.StringType()) for h in own])
                yield multi_line_csv(spark, paths, own, options) if multi_line else spark.read.options(**options).schema(text).csv(paths)
            else:
                yield spark.read.format(fmt).load(paths)


def scan_folder(spark: SparkSession, folder: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read every data file of a landing folder and union the files by column name.

    With ``schema`` every file is conformed to it by name: extra columns are
    dropped, a missing one is an error, and CSV columns are read as text then
    cast.  CSV files are grouped by their header line, so files whose columns
    come in another order are still read correctly.  Without ``schema``,
    self-describing formats keep their embedded schema.

    A CSV row with too few or too many values is an error.  Quoted values that
    hold line breaks need ``multi_line``, which reads the CSV files twice and
    shuffles their lines by file block (:mod:`rxlens.sources.records`).
    """
    parts = [
        df if schema is None else _conform(df, schema, folder) for df in _same_columns(spark, folder, schema, multi_line)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=schema is None)
    return out


def scan_layouts(spark: SparkSession, folder: str, layouts: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Read a folder whose files have different layouts: each layout's files as one table.

    A file belongs to the first layout whose columns it has; one that fits none is an error.
    """
    found: dict[str, DataFrame] = {}
    for df in _same_columns(spark, folder, None, False):
        have = {c.lower() for c in df.columns}
        name = next((n for n, schema in layouts.items() if have >= {c.lower() for c in schema.names}), None)
        if name is None:
            raise ValueError(f"{folder}: files with columns {', '.join(df.columns[:5])}, ... have none of the known layouts")
        part = _conform(df, layouts[name], folder)
        found[name] = found[name].unionByName(part) if name in found else part
    return found


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"