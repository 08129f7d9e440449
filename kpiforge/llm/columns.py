"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kpiforge.sources.tables import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder that all executors share, and read it back.

    Cuts the lineage: later steps re-read the files instead of recomputing, also after the
    loss of an executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
