"""Reading raw sources, CSV seeds and published tables.

Raw sources are parquet tables named after the source inside one folder.
They are conformed to the declared schema: a column stored with another type
is cast, and any value that cannot take its declared type fails the load with
an error that names the source and the column.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from kpiforge.sources.schemas import RAW_SCHEMAS

# CSV options shared by seed export and reload, so a reload gives the same rows:
# an unquoted empty field is NULL while an empty string is written as "", no
# white space is trimmed, and stamps keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "escape": '"',
}


class SourceLoadError(ValueError):
    """A raw source holds a value that cannot take its declared type."""


def _keeps_value(col: Column, dtype: DataType) -> Column:
    """Whether ``col`` can take the type and, for numbers, has the same value afterwards."""
    taken = col.try_cast(dtype)
    if isinstance(dtype, NumericType):
        exact = col.cast("string").try_cast("decimal(38,10)")
        return F.coalesce(taken.cast("decimal(38,10)") == exact, F.lit(False))
    return taken.isNotNull()


def conform(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Columns already stored with the declared type pass through untouched. For
    the others a ``try_cast`` is checked: if any non-NULL value fails to cast or
    a number loses digits (an id of 1.7, a price of 9.999), the load fails with
    :class:`SourceLoadError` naming the source.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceLoadError(f"source {source!r} lacks declared columns {missing}")
    to_cast = [f for f in schema.fields if present[f.name] != f.dataType]
    if to_cast:
        bad = df.select(
            *[
                F.count_if(F.col(f.name).isNotNull() & ~_keeps_value(F.col(f.name), f.dataType)).alias(f.name)
                for f in to_cast
            ]
        ).first()
        failed = [name for name, n in bad.asDict().items() if n]
        if failed:
            raise SourceLoadError(f"source {source!r}: values that cannot take their declared type in {failed}")
    return df.select(
        *[
            (F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw parquet source from ``folder`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return conform(spark.read.parquet(os.path.join(folder, f"{name}.parquet")), schema, name)


_EMPTY_MARK = "\u0000"


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load headered UTF-8 CSV with a declared schema; malformed input raises.

    An unquoted empty field is NULL and a quoted one (``""``) an empty
    string. The CSV reader would fold both into NULL, so quoted empties are
    read as a NUL mark first and turned back into empty strings. ``path`` is a
    CSV file or folder, or a seed written by :func:`write_seed`.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .schema(schema)
        .csv(current_folder(spark, path) or path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


# Replaceable tables. Each write goes to a new folder of its own, and a row of the switch log then
# makes it the current one. A write that fails leaves the old rows readable, and can be repeated.
# Old versions are kept. One job at a time may write to a table.
_SWITCH_LOG = "_switches"
_SWITCH_SCHEMA = "number bigint, version string"


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A Parquet table, or None where there is no such folder; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_row(spark: SparkSession, path: str, schema: str, values: tuple) -> None:
    """Add one row to a Parquet table as one file, so that readers see it whole or not at all."""
    spark.createDataFrame([values], schema).coalesce(1).write.mode("append").parquet(path)


def _last_switch(spark: SparkSession, path: str) -> tuple[int, str | None] | None:
    log = read_if_exists(spark, f"{path}/{_SWITCH_LOG}", _SWITCH_SCHEMA)
    if log is None:
        return None
    last = log.agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
    return (0, None) if last is None else (last.number, last.version)


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Folder with the plain files of a replaceable table's last complete write; None if there is none."""
    last = _last_switch(spark, path)
    return None if last is None or last[1] is None else f"{path}/{last[1]}"


def _replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    last = _last_switch(spark, path)
    if last is None:
        try:
            spark.read.option("recursiveFileLookup", "true").text(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            raise FileExistsError(f"{path} exists and was not written by this library; refusing to write there")
        last = (0, None)
        # Marks the folder as ours, so that a first write that fails can be repeated.
        append_row(spark, f"{path}/{_SWITCH_LOG}", _SWITCH_SCHEMA, last)
    version = f"version-{uuid.uuid4().hex}"
    write(f"{path}/{version}")
    append_row(spark, f"{path}/{_SWITCH_LOG}", _SWITCH_SCHEMA, (last[0] + 1, version))


def write_seed(df: DataFrame, path: str) -> None:
    """Write headered UTF-8 CSV, replacing earlier output in ``path``; see :func:`current_folder` for the files."""
    _replace(df.sparkSession, path, lambda folder: df.write.options(**CSV_OPTIONS).csv(folder))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name for ad-hoc SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Store a model as Parquet, replacing what :func:`read_table` gave before only once the write is complete."""
    _replace(df.sparkSession, path, lambda folder: df.write.partitionBy(*partition_by).parquet(folder))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`publish_table` last stored in ``path``."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table in {path}")
    return spark.read.parquet(folder)


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    On a cluster this must name storage every executor can reach. Only a local
    session without the setting gets a fresh scratch folder, which is then
    registered as its checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    root = tempfile.mkdtemp(prefix="kpiforge-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under :func:`work_root` for one run."""
    return os.path.join(work_root(spark), "kpiforge", purpose, uuid.uuid4().hex)
