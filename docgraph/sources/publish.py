"""Publishing messages: clean standard-JSON records and topic folders for file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docgraph.schema import MESSAGE_COLUMNS


def clean_metadata_messages(records: DataFrame) -> DataFrame:
    """Valid metadata records as standard JSON, keyed by asin, one row per source message.

    ``records`` are decoded, valid, distinct records. The value holds exactly the fields present
    in the source (absent fields stay absent; text is decoded, so an escaped character is the
    character itself). Messages of one key keep their (partition, offset) order.
    """
    fields = [c for c in ("asin", "title", "description", "price", "imUrl", "brand", "salesRank",
                          "categories", "related")]
    # to_json drops null fields, which are exactly the absent ones for a decoded record.
    related = F.when(F.col("related").isNotNull(), F.col("related"))
    value = F.to_json(F.struct(*[F.col(c) if c != "related" else related.alias("related")
                                 for c in fields]), {"ignoreNullFields": "true"})
    return records.select("partition", "offset", F.col("asin").alias("key"), value.alias("value"))


def write_topic(messages: DataFrame, folder: str, partitions: int | None = None) -> None:
    """Append keyed messages (partition, offset, key, value) to a Parquet topic folder.

    Like a keyed topic, messages are spread by a hash of the key, so every message of one key
    lands in the same output partition, sorted by its source order (offset, partition).
    """
    n = partitions or int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (messages.repartition(n, "key").sortWithinPartitions("key", "offset", "partition")
     .write.mode("append").parquet(folder))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send keyed messages (key, value) to a Kafka topic (needs the Kafka connector).

    Kafka's partitioner keeps the messages of one key in one partition and in send order.
    """
    (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def publish_in_arrival_order(messages: DataFrame, folder: str, blocks: int = 8) -> int:
    """Append a backlog to a topic folder in ``blocks`` successive writes of arrival-time ranges.

    Each write holds the messages of every partition that arrived within one time range (in a
    partition, offsets grow with arrival time, so each key keeps its order). A file stream that
    reads the folder oldest file first, ``partitions`` files per trigger, then sees the messages
    in the order they arrived. Returns the number of topic partitions (files per block).
    """
    seconds = F.col("timestamp").cast("double")
    bounds = messages.agg(F.min(seconds).alias("lo"), F.max(seconds).alias("hi"),
                          F.countDistinct("partition").alias("n")).first()
    if bounds["lo"] is None:
        return 0
    span = (bounds["hi"] - bounds["lo"]) / blocks
    laid = messages.select(*MESSAGE_COLUMNS)
    for block in range(blocks):
        lo = bounds["lo"] + block * span
        upper = seconds <= bounds["hi"] if block == blocks - 1 else seconds < lo + span
        part = laid.where((seconds >= lo) & upper)
        (part.repartition(bounds["n"], "partition").sortWithinPartitions("offset")
         .write.mode("append").parquet(folder))
    return bounds["n"]
