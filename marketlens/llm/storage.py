"""Cut points between the steps of an operator, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then read the result instead of computing it again, also after an executor is
    lost, and read only the columns they need.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
