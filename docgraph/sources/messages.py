"""Message tables: one row per message as a topic consumer sees it.

``(topic, partition, offset)`` names a message; a redelivered message is the same row again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.schema import MESSAGE_COLUMNS

MESSAGE_KEY = ["topic", "partition", "offset"]

# Table of each topic in a folder of message tables.
TOPIC_TABLES = {
    "metadata": "meta_messages",
    "reviews": "review_messages",
    "questions": "question_messages",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """The message table of one topic, with the five message columns."""
    return read_table(spark, data_dir, TOPIC_TABLES[topic]).select(*MESSAGE_COLUMNS)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message once. Copies of a message are identical rows, so any copy serves.

    Planned as a hash aggregate on the message key with a map-side partial step, so a message
    delivered many times is collapsed before the shuffle.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def with_seq(df: DataFrame) -> DataFrame:
    """Adds ``seq``, the order of a message among those of one key: (offset, partition)."""
    return df.withColumn("seq", F.struct(F.col("offset").alias("offset"),
                                         F.col("partition").alias("partition")))
