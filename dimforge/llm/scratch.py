"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A stored table cuts the lineage: what reads it survives the loss of any executor and
never repeats the work before it.  Each call writes a new folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dimforge.sources.storage import checkpoint_root, delete_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return it as read back."""
    path = f"{checkpoint_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dropped(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned in this run, once nothing reads them any more."""
    for df in tables:
        for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
            delete_folder(df.sparkSession, folder)
