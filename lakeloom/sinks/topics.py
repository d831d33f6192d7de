"""Message-topic writers: Kafka, or a folder of record files with Kafka's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.sources.topics import kafka_connector_error


def publish(
    messages: DataFrame,
    topic: str,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Append ``key, value`` messages to ``topic``.

    Kafka assigns partitions and offsets; the producer inside each task batches
    sends. For a file topic the rows are appended under ``path`` with a
    ``topic`` column, partitioned by topic.
    """
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if fmt == "kafka":
        try:
            out.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        except Exception as exc:
            raise kafka_connector_error(exc) from exc
        return
    (
        out.withColumn("topic", F.lit(topic))
        .write.mode("append")
        .partitionBy("topic")
        .format(fmt)
        .options(**(options or {}))
        .save(path)
    )
