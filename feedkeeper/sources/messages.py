"""Message topic and landing area: reading, decoding, publishing and parsing.

The topic is any source with Kafka's columns (``key, value, topic, partition,
offset, timestamp, timestampType``). On a cluster it is Kafka
(``format="kafka"``); the same code runs over Parquet folders with those
columns, which is how it is exercised without a broker.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.text import (
    OBJECT_START_PATTERN,
    STRICT_JSON,
    encode_json,
    is_blank,
    json_field,
    parse_json_object,
)
from feedkeeper.schemas import RAW_FIELDS, RAW_MESSAGE, TOPIC_MESSAGE, string_struct
from feedkeeper.sources.lines import as_written

DEFAULT_TOPIC = "customer-records"


def read_topic(spark: SparkSession, path_or_servers: str, topic: str | None = DEFAULT_TOPIC,
               fmt: str = "parquet", stream: bool = False, options: dict | None = None) -> DataFrame:
    """Subscribe to a topic, as a batch or as a stream from the earliest offsets.

    With ``fmt="kafka"`` the first argument is the bootstrap servers and the
    broker filters the topic. With a file format it is a folder of messages,
    filtered to ``topic`` here (``None`` keeps every topic).
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", path_or_servers)
        names = ("subscribe", topic) if topic is not None else ("subscribePattern", ".*")
        reader = reader.option(*names).option("startingOffsets", "earliest")
        df = reader.options(**opts).load()
    else:
        reader = spark.readStream if stream else spark.read
        df = reader.format(fmt).schema(TOPIC_MESSAGE).options(**opts).load(path_or_servers)
        if topic is not None:
            df = df.where(F.col("topic") == topic)
    return df


def decode_messages(df: DataFrame, keep_key: bool = True) -> DataFrame:
    """Decode key and value bytes to UTF-8 text, keeping topic, position and time."""
    cols = ["topic", "partition", "offset", "timestamp"]
    if keep_key:
        cols.append(F.col("key").cast("string").alias("key"))
    cols.append(F.col("value").cast("string").alias("value"))
    return df.select(*cols)


def encode_messages(records: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Add ``value``: each record as UTF-8 JSON with every field, nulls included."""
    return records.withColumn("value", encode_json(*fields))


def publish_messages(messages: DataFrame, target: str, topic: str = DEFAULT_TOPIC,
                     fmt: str = "parquet", options: dict | None = None) -> None:
    """Send ``value`` to the topic with no key.

    Kafka's sink takes ``topic``, ``key`` and ``value`` columns and assigns
    partition, offset and time itself. A file target stands in for a topic:
    each writing task acts as one partition, rows get increasing offsets within
    it and the time of the write, so a later read sees what a consumer would.
    Offsets go on from the greatest one stored, so a position never repeats.
    """
    keyless = messages.select(F.lit(None).cast("binary").alias("key"), "value",
                              F.lit(topic).alias("topic"))
    if fmt == "kafka":
        (keyless.write.options(**(options or {})).format("kafka")
                .option("kafka.bootstrap.servers", target).save())
        return
    try:
        last = messages.sparkSession.read.format(fmt).load(target).agg(F.max("offset")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None  # the topic's first messages
    first = 0 if last is None else last + 1
    stamped = keyless.select(
        "key", "value", "topic",
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + first).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    stamped.write.options(**(options or {})).mode("append").format(fmt).save(target)


def land_values(df: DataFrame) -> DataFrame:
    """The message values as text, unparsed: what the landing area stores."""
    return df.where(F.col("value").isNotNull()).select(F.col("value").cast("string").alias("value"))


def read_messages(spark: SparkSession, path: str, schema=RAW_MESSAGE) -> DataFrame:
    """Read JSON-lines message files with a fixed schema, one row per non-blank line.

    Keys match exactly, unknown keys are dropped, missing keys are null and a
    line that is not a JSON object gives a row of nulls; only a line's first
    object is read. Adds ``spool_file`` (the file's path).
    """
    return (spark.read.schema(schema).options(**STRICT_JSON).json(path)
                 .select(as_written("_metadata.file_path").alias("spool_file"),
                         *[f.name for f in schema.fields]))


def parse_messages(lines: DataFrame, text_col: str = "line", keep=("spool_file", "line_no")) -> DataFrame:
    """Parse JSON message lines into the eight-field raw schema, without cleansing.

    Blank lines are skipped; a line that is not a JSON object gives a row of
    nulls, so nothing else is lost.
    """
    staged = lines.where(~is_blank(text_col)).select(
        *keep, parse_json_object(text_col, RAW_MESSAGE).alias("_json"))
    return staged.select(*keep, *[json_field("_json", RAW_MESSAGE, n).alias(n) for n in RAW_FIELDS])


def unparsed_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Lines that are not blank and do not start with a complete JSON object.

    The parser's corrupt-record column flags text it could not read as an
    object; a line that opens with anything but white space and '{' (a
    byte-order mark, 'null', 'not json') is flagged as well. Text after a
    complete object does not count against a line.
    """
    schema = string_struct(("_corrupt_record",))
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt_record"}
    corrupt = F.from_json(F.col(text_col), schema, options)["_corrupt_record"]
    starts = F.col(text_col).rlike(OBJECT_START_PATTERN)
    return lines.where(~is_blank(text_col) & (~starts | corrupt.isNotNull()))
