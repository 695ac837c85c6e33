"""Publishing records to a message topic.

``publish`` writes string keys and values with the Kafka sink and waits for
acknowledgement from all in-sync replicas (``acks=all``). Without brokers,
``publish_to_folder`` keeps the same records (key, value as UTF-8 bytes)
in a Parquet folder, which ``read_published`` reads back as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_records(df: DataFrame, key: str | None, value: str) -> DataFrame:
    cols = [F.col(value).cast("string").alias("value")]
    if key is not None:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def publish(df: DataFrame, servers: str, topic: str, key: str | None = "key",
            value: str = "value") -> None:
    (as_records(df, key, value).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .option("kafka.acks", "all").save())


def publish_stream(stream: DataFrame, servers: str, topic: str, checkpoint: str,
                   key: str | None = None, value: str = "value"):
    return (as_records(stream, key, value).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("kafka.acks", "all").option("checkpointLocation", checkpoint))


def publish_to_folder(df: DataFrame, path: str, key: str | None = "key",
                      value: str = "value") -> None:
    recs = as_records(df, key, value)
    recs = recs.select(*[F.col(c).cast("binary").alias(c) for c in recs.columns])
    recs.write.mode("append").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    recs = spark.read.parquet(path)
    return recs.select(*[F.col(c).cast("string").alias(c) for c in recs.columns])
