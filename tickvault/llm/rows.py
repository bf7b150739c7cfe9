"""Small helpers shared by the corpus operators: row ids, key columns and shared-folder tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.session import new_workspace
from tickvault.sources.tables import read_table


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def keyed_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Just the key and the text, under fixed names, so other columns of the input can't clash."""
    return docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later stages start from the files, so a lost executor costs no more than the running stage.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
