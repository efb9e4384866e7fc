"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_kept: list = []


def keep_in_worker(make: Callable, argument):
    """``make(argument)``, kept from task to task in a Python worker until another is asked for.

    Only one is kept at a time, so that the stages of a pipeline don't add up their memory.
    """
    if not _kept or _kept[:2] != [make, argument]:
        _kept.clear()
        _kept.extend([make, argument, make(argument)])
    return _kept[2]


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from learning: its key's CRC-32 falls into the given fold."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def without_columns(df: DataFrame, *names: str) -> DataFrame:
    """The frame without columns that an operator is about to add (compared as Spark does)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
