"""Read Kafka topics as message streams. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.sources.tables import SCHEMAS

# Number of low bits in a message ID that hold the Kafka partition; the high bits hold the offset.
_PARTITION_BITS = 16
_MESSAGES_PER_CORE = 2_000_000


def stream_kafka(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Read ``kafka://host:port/topic?option=value`` as a stream with a message table's schema.

    The ``layout`` option sets the sensor message layout; all others are passed to the connector.
    By default, the first run starts from the earliest offsets and micro-batch size is capped.
    """
    parsed_url = urlsplit(url)
    options = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": _MESSAGES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        **dict(parse_qsl(parsed_url.query)),
    }
    layout = options.pop("layout", "optional")
    kafka_df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", parsed_url.netloc)
        .options(subscribe=parsed_url.path.lstrip("/"), includeHeaders=True, **options)
        .load()
    )
    return to_message_table(kafka_df, table, layout)


def to_message_table(
    kafka_df: DataFrame, table: str, layout: str = "optional"
) -> DataFrame:
    """Map Kafka records to the schema of one of the three message tables."""
    deduplicated_headers_sql = """transform(array_distinct(headers.key), name ->
        (name, string(element_at(filter(headers, header -> header.key = name), -1).value)))"""
    return (
        kafka_df.selectExpr(
            f"shiftleft(offset, {_PARTITION_BITS}) | partition AS message_id",
            "timestamp AS publish_time",
            "value AS payload",
            r"translate(base64(value), '\r\n', '') AS data_b64",
            f"to_json(map_from_entries({deduplicated_headers_sql})) AS attributes_json",
        )
        .withColumn("layout", F.lit(layout))
        .select(StructType.fromDDL(SCHEMAS[table]).names)
    )
