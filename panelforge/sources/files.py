"""CSV landings, the trusted Parquet zone and the refined exports.

Conventions shared by every reader and writer:

* CSV is UTF-8 with a header; every column is text and an empty field is null.
  Embedded quotes are doubled (``escape='"'``), as pandas and most tools write
  them, and surrounding blanks are kept on write (Spark trims them by default).
* Only CSV files with the same header share a scan: a scan over several paths
  matches columns by position, not by header name, so files with different
  headers would be silently misaligned.
* The trusted zone is Parquet partitioned by series keys.  It is read back with
  an explicit schema that declares the keys as text, so ``007`` stays ``007``,
  null keys stay null and an empty zone still has a schema.
* Overwrite scope is set on every partitioned write, so session settings
  cannot change it: trusted and refined zones are replaced whole, raw datasets
  one by one.
"""

from __future__ import annotations

import csv
import logging
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

CSV_READ_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"', "mode": "PERMISSIVE"}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

SERIES_KEYS = ("indicator", "country")

TRUSTED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("avg_value", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Source:
    """One landed file: where it is, the label its rows get, whether it must exist."""

    path: str
    label: str
    required: bool = True


# ------------------------------------------------------------ file system


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def list_data_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files anywhere under ``folder`` (hidden and marker files skipped)."""
    fs, hpath = _jvm_path(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        name = p.getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        if any(part.startswith(("_", ".")) for part in p.toUri().getPath().split("/")):
            continue
        out.append(p.toUri().getPath())
    return sorted(out)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly inside ``folder`` (hidden and marker files skipped)."""
    fs, hpath = _jvm_path(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(st.getPath().toString())
    return sorted(out)


def _qualified(path: str) -> str:
    """``path`` as scheme, host and normal path, so that all spellings of one place are equal.

    A path without a scheme lies in the default file system of the session.
    """
    parts = urlsplit(path)
    if not parts.scheme:
        session = SparkSession.getActiveSession()
        default = session._jsc.hadoopConfiguration().get("fs.defaultFS") if session else "file:///"
        parts = urlsplit(default)._replace(path=path)
    return f"{parts.scheme}://{parts.netloc}{posixpath.normpath('/' + parts.path.lstrip('/'))}"


def rename(spark: SparkSession, source: str, target: str) -> str:
    """Give the file ``source`` the path ``target`` in the same file system; returns that path."""
    fs, old = _jvm_path(spark, source)
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if not fs.rename(old, new):
        raise RuntimeError(f"could not rename {source} to {target}")
    return new.toString()


def check_output_path(output: str, inputs: Iterable[str]) -> None:
    """Reject an output path that equals or contains an input path."""
    out = _qualified(output)
    for i in inputs:
        src = _qualified(i)
        if src == out or src.startswith(out.rstrip("/") + "/"):
            raise ValueError(f"output path {output!r} equals or contains input {i!r}")


# ------------------------------------------------------------ CSV sources


GLOB_CHARACTERS = "\\*?[]{}"


def literal_path(path: str) -> str:
    """``path`` with glob characters escaped, so names with brackets read as given."""
    return "".join("\\" + ch if ch in GLOB_CHARACTERS else ch for ch in path)


def names_in_header(line: str) -> list[str] | None:
    """Column names in a header line; None if names are blank or occur twice, which Spark resolves by rules of its own."""
    names = next(csv.reader([line.removeprefix("\ufeff")]))
    distinct = {name.lower() for name in names}
    return names if len(distinct) == len(names) and "" not in distinct else None


def header_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Column names in the first line of a CSV file, or of the first file with data in a folder.

    Only that line is read.  None if there is no header or ``names_in_header`` finds none.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for file in [path] if is_file(spark, path) else list_files(spark, path):
        fs, hpath = _jvm_path(spark, file)
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
        stream = fs.open(hpath)
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        )
        try:
            line = reader.readLine()
        finally:
            reader.close()
        if line:
            return names_in_header(line)
    return None


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """One CSV file or folder, every column as text, empty fields as null.

    The header is read here, so that planning many files starts no Spark job for each.
    ``multi_line`` allows quoted line breaks at the cost of one task per file.
    """
    return _scan_csv(spark, path, None if multi_line else header_columns(spark, path), multi_line)


def _scan_csv(spark: SparkSession, path: str | list[str], names: list[str] | None, multi_line: bool = False) -> DataFrame:
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
    if names:
        reader = reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in names]))
    return reader.csv(literal_path(path) if isinstance(path, str) else [literal_path(p) for p in path])


def read_csv_files(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Many CSV files, given by name or by a folder above them, as one table for each header among them.

    One job finds the headers, so that the number of scans and the plan don't
    grow with the number of files.  Files without any line give no table.
    """
    if not paths:
        return []
    # Listing so many files is a job with a task for each, unless it is told otherwise.
    tasks = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism)}
    with scoped_conf(spark, tasks):
        lines = spark.read.option("recursiveFileLookup", True).text([literal_path(p) for p in paths])
        first = (
            lines.where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
            .select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place"))
            .groupBy("file")
            .agg(F.min_by("value", "place").alias("header"))
        )
        files_of: dict[str, list[str]] = {}
        for row in first.orderBy("file").collect():
            files_of.setdefault(row.header, []).append(unquote(row.file))
        return [_scan_csv(spark, files, names_in_header(header)) for header, files in files_of.items()]


def tag_source(df: DataFrame, label: str, col: str = "indicator") -> DataFrame:
    """Set a constant label on every row, replacing any existing ``col``."""
    return df.withColumn(col, F.lit(label))


def union_by_name(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """UNION ALL matching columns by name; missing columns become null."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def missing_sources(spark: SparkSession, sources: Sequence[Source]) -> list[Source]:
    return [s for s in sources if not path_exists(spark, s.path)]


def load_sources(
    spark: SparkSession,
    sources: Sequence[Source],
    required_columns: Sequence[str] = ("date", "value"),
) -> tuple[DataFrame | None, list[Source]]:
    """Read every source on its own, tag it with its label and union by name.

    Absent optional sources are skipped; absent required ones fail the load
    with an error naming all of them.  A source whose header lacks one of
    ``required_columns`` is logged, since its rows cannot survive cleaning.
    Returns the union (None when nothing was loaded) and the skipped sources.
    """
    absent = missing_sources(spark, sources)
    blocking = [s for s in absent if s.required]
    if blocking:
        names = ", ".join(s.path for s in blocking)
        raise FileNotFoundError(f"required sources are missing: {names}")
    frames = []
    for s in sources:
        if s in absent:
            log.warning("optional source %s is absent and skipped", s.path)
            continue
        df = read_csv(spark, s.path)
        lacking = [c for c in required_columns if c not in df.columns]
        if lacking:
            log.warning("source %s has no %s column; its rows will not survive cleaning", s.path, "/".join(lacking))
        frames.append(tag_source(df, s.label))
    return (union_by_name(frames) if frames else None), absent


# ------------------------------------------------------------ raw zone


def write_raw_datasets(
    df: DataFrame,
    root: str,
    dataset_col: str = "dataset",
    keep_dataset_col: str | None = None,
) -> None:
    """Land rows as one CSV dataset per value of ``dataset_col`` under ``root``.

    Only the datasets present in ``df`` are replaced (dynamic overwrite); the
    others stay.  ``keep_dataset_col`` names a copy of the key kept inside the
    files (the label column of labelled datasets).
    """
    out = df
    if keep_dataset_col:
        out = out.withColumn(keep_dataset_col, F.col(dataset_col))
    # Rebalance rather than hash-repartition: a dataset holding a large share
    # of the rows is split over several tasks (and files) instead of one.
    with partitioned_write_conf(df.sparkSession):
        (
            out.hint("rebalance", dataset_col)
            .write.options(**CSV_WRITE_OPTIONS)
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy(dataset_col)
            .csv(root)
        )


def empty_raw_dataset(spark: SparkSession, root: str, dataset: str, columns: Sequence[str], dataset_col: str = "dataset") -> None:
    """Replace one dataset with a header-only file, so stale rows cannot survive."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    folder = f"{root.rstrip('/')}/{dataset_col}={escape_partition_value(dataset)}"
    (
        spark.createDataFrame([], schema)
        .coalesce(1)
        .write.options(**CSV_WRITE_OPTIONS)
        .mode("overwrite")
        .csv(folder)
    )


def escape_partition_value(value: str) -> str:
    """Directory name Spark uses for a partition value."""
    from urllib.parse import quote

    special = set('"#%\'*/:=?\\\x7f{[]}^') | {chr(i) for i in range(0x20)}
    return "".join(quote(ch, safe="") if ch in special else ch for ch in value)


# ------------------------------------------------------------ trusted zone

# A partitioned write costs per file as well as per byte.  Adaptive execution
# coalesces shuffle partitions by bytes only, which on a small zone leaves one
# task opening every series directory in turn.  Lowering the floor of a
# coalesced partition lets it keep the cluster's parallelism; once the zone is
# large, the advisory partition size governs as usual.
WRITE_MIN_PARTITION_SIZE = "16KB"


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def partitioned_write_conf(spark: SparkSession):
    return scoped_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": WRITE_MIN_PARTITION_SIZE}
    )


def write_trusted(df: DataFrame, path: str, keys: Sequence[str] = SERIES_KEYS) -> None:
    """Replace the whole trusted zone with ``df``, one directory per series.

    The rebalance hint clusters rows by series so each directory gets few
    files, while adaptive execution still splits a hot series across tasks.
    """
    with partitioned_write_conf(df.sparkSession):
        (
            df.hint("rebalance", *keys)
            .write.option("partitionOverwriteMode", "static")
            .mode("overwrite")
            .partitionBy(*keys)
            .parquet(path)
        )


def read_trusted(
    spark: SparkSession, path: str, schema: T.StructType = TRUSTED_SCHEMA, indicator: str | None = None
) -> DataFrame:
    """The trusted zone with both series keys recovered as text.

    With ``indicator``, only the directories of that indicator are read.
    """
    zone = (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(path)
        .select("indicator", "country", *[f.name for f in schema.fields if f.name not in SERIES_KEYS])
    )
    return zone if indicator is None else zone.where(F.col("indicator") == indicator)


# ------------------------------------------------------------ refined zone


def write_summary_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the summary as CSV parts with a header."""
    df.write.options(**CSV_WRITE_OPTIONS).mode("overwrite").csv(path)


def read_summary_csv(spark: SparkSession, path: str, schema: T.StructType = SUMMARY_SCHEMA) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_single_json(df: DataFrame, path: str, file_name: str | None = None) -> str:
    """Write ``df`` as exactly one JSON Lines file in ``path``; return its path.

    The summary has one row per series, so a single final task is cheap.  With
    ``file_name`` the part file is renamed, giving a fixed published name.
    """
    df.repartition(1).write.mode("overwrite").json(path)
    parts = list_files(df.sparkSession, path, ".json")
    if len(parts) != 1:
        raise RuntimeError(f"expected one JSON file in {path}, found {len(parts)}")
    if not file_name:
        return parts[0]
    return rename(df.sparkSession, parts[0], f"{path.rstrip('/')}/{file_name}")


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = SUMMARY_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).json(path)
