"""Kafka sources and sinks for text records.

Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath.
"""

from dataclasses import dataclass
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

KAFKA_PREFIX = "kafka://"

# A record's seq is encoded as offset * MAX_TOPIC_PARTITIONS + partition.
MAX_TOPIC_PARTITIONS = 100_000


@dataclass(frozen=True)
class Topic:
    """A Kafka topic with its bootstrap servers and optional consumer group."""

    brokers: str
    name: str
    group: str | None = None

    @classmethod
    def at(cls, address: str) -> "Topic":
        """Parse an address of the form ``kafka://host:9092,host:9092/name?group=consumers``."""
        url = urlsplit(address)
        name = url.path.strip("/")
        if not (address.startswith(KAFKA_PREFIX) and url.netloc and name):
            raise ValueError(f"Expected {KAFKA_PREFIX}brokers/topic, got {address!r}.")
        return cls(url.netloc, name, parse_qs(url.query).get("group", [None])[0])

    def reader_options(self, from_latest: bool, batch_rows: int) -> dict[str, str]:
        """Return the Kafka source options, limiting each micro-batch to ``batch_rows`` records."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            "maxOffsetsPerTrigger": str(batch_rows),
        }
        if self.group:
            options["kafka.group.id"] = self.group
        return options

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.name}

    def stream(
        self, spark: SparkSession, from_latest: bool, batch_rows: int
    ) -> DataFrame:
        """Read the topic as a stream of ``(seq, line)`` rows."""
        options = self.reader_options(from_latest, batch_rows)
        return records_as_lines(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, records: DataFrame) -> None:
        """Publish each ``value`` as an unkeyed record with at-least-once delivery."""
        records.select("value").write.format("kafka").options(
            **self.writer_options()
        ).save()


def records_as_lines(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``(seq, line)``. ``seq`` is unique and increases per partition."""
    limit_error = raise_error(
        lit(f"A topic can have at most {MAX_TOPIC_PARTITIONS} partitions.")
    )
    partition = when(
        col("partition") < MAX_TOPIC_PARTITIONS, col("partition")
    ).otherwise(limit_error)
    return records.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + partition).alias("seq"),
        col("value").cast("string").alias("line"),
    )
