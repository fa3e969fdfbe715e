"""Sinks: views, fully replaced tables and the delimited session export.

Every written table goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (see :func:`shared_dir`) unless a path is given, so
executors on any node can read it back and a lost executor never loses it.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Raises if it is unset: writing intermediate tables to a machine-local
    folder would break as soon as a task ran on another node.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "clickflow", f"{job}-{uuid.uuid4().hex[:12]}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result as a temporary view (lazy; nothing is computed)."""
    df.createOrReplaceTempView(name)
    return df


def _is_replaceable(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is absent, empty, or a table a Spark write completed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return True
    if not fs.getFileStatus(hpath).isDirectory():
        return False
    return len(fs.listStatus(hpath)) == 0 or fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def write_mart(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a fully replaced Parquet table and return it read back.

    Only a previously written table (or nothing) is ever replaced: a folder
    holding anything else is refused rather than deleted. Reading back cuts
    the lineage: downstream plans start from the stored files instead of
    recomputing the whole graph. Columns named in ``partition_by`` keep their
    types and come last.
    """
    if not _is_replaceable(df.sparkSession, path):
        raise FileExistsError(f"{path} holds something other than a written table; not replacing it")
    writer = df.write.mode("overwrite").option("compression", "zstd")  # ids in hex take half the space
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_marts(tables: dict[str, tuple[DataFrame, str]], parallelism: int = 4) -> dict[str, DataFrame]:
    """Write several independent tables, up to ``parallelism`` jobs at a time.

    Each entry maps a name to (DataFrame, path). Independent jobs submitted
    together keep every executor busy while another job waits on a narrow
    stage; Spark's scheduler interleaves their tasks. Returns the stored
    tables read back, by name.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(write_mart, df, path) for name, (df, path) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


# CSV options shared by the writer and the reader so text survives unchanged:
# RFC 4180 quoting and no whitespace trimming. NULL is written as an unquoted
# empty field and the empty string as a quoted one ("").
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# The reader reports a quoted empty field as this marker, which is then mapped
# back to the empty string; an unquoted empty field stays NULL.
_EMPTY_MARKER = "\u0001clickflow-empty\u0001"


def export_csv(df: DataFrame, path: str) -> None:
    """Write delimited text with a header row (one file per partition).

    Like :func:`write_mart`, it replaces only an earlier export, never a
    folder holding anything else.
    """
    if not _is_replaceable(df.sparkSession, path):
        raise FileExistsError(f"{path} holds something other than a written export; not replacing it")
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text written by :func:`export_csv` with an explicit schema."""
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARKER)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def session_csv(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Export the flat session table as CSV and read it back typed."""
    export_csv(df, path)
    return read_csv(df.sparkSession, path, schema if schema is not None else df.schema)
