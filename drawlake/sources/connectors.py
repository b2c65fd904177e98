"""Kinesis and Kafka streaming sources. Each requires its connector JAR on the cluster classpath.

Both readers return the columns of the corresponding stored table, so every job can run on a stream or a table.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lpad

# Kinesis sequence numbers are decimal strings of up to this many digits.
SEQUENCE_DIGITS = 129


@dataclass(frozen=True)
class ChangeStream:
    """A Kinesis stream of CDC records. Option names vary by connector; ``options`` overrides the defaults."""

    name: str
    endpoint: str
    region: str
    position: str = "earliest"
    connector: str = "kinesis"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the connector options."""
        return {
            "streamName": self.name,
            "endpointUrl": self.endpoint,
            "region": self.region,
            "initialPosition": self.position,
            "startingPosition": self.position,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream the records, with the payload in the binary column ``data``.

        Sequence numbers overflow every numeric type, so they are zero-padded to sort lexicographically.
        """
        records = (
            spark.readStream.format(self.connector)
            .options(**self.reader_options())
            .load()
        )
        return records.select(
            lpad("sequenceNumber", SEQUENCE_DIGITS, "0").alias("sequence_number"),
            col("partitionKey").alias("partition_key"),
            col("approximateArrivalTimestamp").alias("arrived_at"),
            "data",
        )


@dataclass(frozen=True)
class LogTopic:
    """A Kafka topic of firewall log lines, accessed over TLS with SASL/PLAIN authentication.

    Passwords are excluded from ``repr``, and broker hostnames are verified.
    """

    name: str
    servers: str
    user: str
    password: str = field(repr=False)
    truststore: str
    truststore_password: str = field(repr=False)
    position: str = "latest"
    records_per_batch: int | None = None
    connector: str = "kafka"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the connector options. They contain passwords, so do not log them."""
        jaas_config = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f"username={_quote_jaas_value(self.user)} password={_quote_jaas_value(self.password)};"
        )
        options = {
            "subscribe": self.name,
            "startingOffsets": self.position,
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": jaas_config,
            "kafka.ssl.truststore.location": self.truststore,
            "kafka.ssl.truststore.password": self.truststore_password,
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return {**options, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream the records, with the payload in the binary column ``value``."""
        records = (
            spark.readStream.format(self.connector)
            .options(**self.reader_options())
            .load()
        )
        return records.select(
            col("offset").alias("log_offset"),
            col("partition").cast("bigint").alias("log_partition"),
            col("key").cast("string").alias("message_key"),
            col("timestamp").alias("arrived_at"),
            "value",
        )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
