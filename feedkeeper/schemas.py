"""Declared schemas of the customer feed.

Every stage reads with an explicit schema: nothing is inferred, so a new key in
a message or a missing file never changes a column's type.
"""

from pyspark.sql import types as T

# Field order of a raw customer message as the publisher sends it.
RAW_FIELDS = ("id", "first_name", "last_name", "email", "gender", "ip_address", "date", "country")

# Field order of a curated record: country, date and address are cleansed,
# renamed where they gain a capital, and moved last.
CURATED_FIELDS = ("id", "first_name", "last_name", "email", "gender", "Country", "Date", "ip_address")


def string_struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType(), True) for name in fields])


RAW_MESSAGE = string_struct(RAW_FIELDS)
CURATED_RECORD = string_struct(CURATED_FIELDS)

# The columns a message source delivers (the layout of a Kafka topic).
TOPIC_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# A text file held as rows: one row per line, numbered from 1.
SPOOL_LINE = T.StructType([
    T.StructField("spool_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

PUBLISH_LEDGER_LINE = T.StructType([
    T.StructField("host", T.StringType(), False),
    T.StructField("ledger_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

PROCESSED_LEDGER_LINE = T.StructType([
    T.StructField("host", T.StringType(), False),
    T.StructField("processed_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

CURATED_LINE = T.StructType([
    T.StructField("day_dir", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

SOURCE_RECORD = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("id", T.LongType(), True),
    *[T.StructField(n, T.StringType(), True) for n in RAW_FIELDS[1:]],
])

# Delivery status values written to the publish ledger.
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"

# Feed liveness labels.
STREAMING = "Streaming Now"
NOT_STREAMING = "Not Streaming Now"
