"""Reading inputs and writing the job's outputs.

File-system checks go through Hadoop's ``FileSystem`` so that the same code works on
local disks, HDFS and object stores. Outputs are replaced, never appended. The fact is
written to one of a few version folders and published by a small pointer file, so readers
keep seeing the last successful fact until a new one is complete and checked.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger import schemas as S

_POINTER = "_current"
# The published version, the one before it, which readers may still use, and the next.
KEPT_VERSIONS = 3


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_fx_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a rate seed CSV (``currency,rate_to_usd`` with a header) with an explicit schema."""
    return spark.read.csv(path, header=True, schema=S.RATES_SCHEMA, mode="FAILFAST")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is, or holds at any depth, a non-hidden data file."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write ``reject_line`` values as headerless text files under one folder, replacing it."""
    rejects.select("reject_line").write.mode("overwrite").text(path)


def write_silver(records: DataFrame, path: str) -> None:
    """Write nested Silver records as Parquet, replacing the previous output."""
    records.write.mode("overwrite").parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read every Silver file under ``path``; fail when there is none."""
    if not has_data_files(spark, path):
        raise FileNotFoundError(f"no Silver data under {path}")
    return spark.read.parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file from the driver."""
    fs, target, _ = _hadoop_fs(spark, path)
    out = fs.create(target, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_pointer(spark: SparkSession, root: str) -> dict | None:
    """What the pointer file under ``root`` says, or None if nothing has been published there."""
    fs, path, jvm = _hadoop_fs(spark, f"{root.rstrip('/')}/{_POINTER}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_pointer(spark: SparkSession, root: str, content: dict) -> None:
    """Replace the pointer file under ``root``: written aside first and renamed, so readers see the old or the new one."""
    base = root.rstrip("/")
    written = f"{base}/.{_POINTER}.{uuid.uuid4().hex}"
    write_text(spark, written, json.dumps(content))
    fs, aside, jvm = _hadoop_fs(spark, written)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{base}/{_POINTER}"))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(aside), target, options)


def stage_version(df: DataFrame, root: str) -> str:
    """Write ``df`` under ``root`` without publishing it, and return its path.

    A table has ``KEPT_VERSIONS`` folders that are written in turn, so storage doesn't grow with the
    number of runs. The published version is never overwritten, and of the others the oldest is; a
    reader may go on with a version while the next one is made.
    """
    spark, base = df.sparkSession, root.rstrip("/")
    fs, path, _ = _hadoop_fs(spark, base)
    written = {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(path)} if fs.exists(path) else {}
    current = published_version(spark, root)
    free = [name for name in (f"version={n}" for n in range(KEPT_VERSIONS)) if name != current]
    target = f"{base}/{min(free, key=lambda name: (written.get(name, 0), name))}"
    df.write.mode("overwrite").parquet(target)
    return target


def publish_version(spark: SparkSession, path: str) -> None:
    """Make the version staged at ``path`` the current one of its table."""
    root, version = path.rsplit("/", 1)
    write_pointer(spark, root, {"version": version})


def replace_table(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the current version of the table at ``root`` and return the stored rows.

    Readers see the former version until the new one is complete, and may go on reading it.
    """
    publish_version(spark, stage_version(df, root))
    return read_published(spark, root)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a work folder, for the run that made it."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, such as a table of several part files."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def published_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the published version under ``root``, or None before the first publish."""
    pointer = read_pointer(spark, root)
    return pointer["version"] if pointer else None


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the current published version under ``root``."""
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{version}")


def read_text_lines(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Read raw text files as ``(file_name, line_no, line)`` with exact 1-based line numbers.

    All files at any depth under ``path`` are read; ``file_name`` is their path below ``relative_to``,
    by default below ``path`` itself. Only a line feed ends a line; blank lines count.

    Each input split is read in order, so within a split ``monotonically_increasing_id``
    grows by one per line. A small per-split aggregate gives each split its first id and
    line count; a running sum over the splits of a file then yields the line offset. Only
    that per-split summary (one row per split) is windowed and sent to the tasks; the lines
    themselves are not shuffled.
    The text source drops a UTF-8 byte-order mark at the very start of a file, which only
    touches line 1 (the header, which the jobs skip). Input files must not change while the
    job runs: the scan is read twice and must split the same way both times.
    """
    fs, root, _ = _hadoop_fs(spark, relative_to or path)
    prefix = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    raw = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines")
    )
    ordered = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    # File paths come as URIs, in which a plus sign stands for itself.
    full = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    splits = splits.select(
        "file_path",
        "block_start",
        F.substr(full, F.locate(prefix, full) + F.lit(len(prefix))).alias("file_name"),
        (F.coalesce(F.sum("lines").over(ordered), F.lit(0)) - F.col("first_id") + 1).alias("shift"),
    )
    return raw.join(F.broadcast(splits), ["file_path", "block_start"]).select(
        "file_name", (F.col("row_id") + F.col("shift")).alias("line_no"), "line"
    )
