"""Schemas of the inputs and outputs.

Interactions are the typed events every detector reads; verdicts are one row
per address; registry rows are verdicts as the bot registry stores them.
"""

from pyspark.sql import types as T

INTERACTION_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("ip", T.StringType(), True),
        T.StructField("interaction_type", T.StringType(), True),
    ]
)

INTERACTION_COLUMNS = [f.name for f in INTERACTION_SCHEMA.fields]

# Raw records of the event topic, as Spark's Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType(), True),
        T.StructField("high_click_ratio", T.BooleanType(), True),
        T.StructField("too_many_requests", T.BooleanType(), True),
        T.StructField("too_many_categories", T.BooleanType(), True),
        T.StructField("click_view_ratio", T.DoubleType(), True),
        T.StructField("request_count", T.LongType(), True),
        T.StructField("category_count", T.LongType(), True),
    ]
)

# Running totals of an address in one category.
CATEGORY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("requests", T.LongType(), True),
        T.StructField("clicks", T.LongType(), True),
        T.StructField("views", T.LongType(), True),
    ]
)

# Bot registry rows: the registry names the flags plainly and the numbers *_amount.
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType(), False),
        T.StructField("ratio", T.BooleanType(), False),
        T.StructField("tot_requests", T.BooleanType(), False),
        T.StructField("tot_categories", T.BooleanType(), False),
        T.StructField("register_date", T.LongType(), False),
        T.StructField("ratio_amount", T.DoubleType(), False),
        T.StructField("tot_requests_amount", T.LongType(), False),
        T.StructField("tot_categories_amount", T.LongType(), False),
    ]
)

REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]

# Consumer payload keys, in the consumer's own spelling.
CONSUMER_KEYS = {"time": "unix_time", "category": "category_id", "ip": "ip", "type": "interactionType"}
# Traffic-logger payload keys: the type key is spelled differently and times are seconds.
LOGGER_KEYS = {"time": "unix_time", "category": "category_id", "ip": "ip", "type": "type"}


def with_batch_id(schema: T.StructType) -> T.StructType:
    """The schema of a per-micro-batch table: the rows plus their ``batch_id`` partition."""
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])


LANDED_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields[:3], *INTERACTION_SCHEMA.fields])
MARKED_SCHEMA = T.StructType(
    [*LANDED_SCHEMA.fields, T.StructField("known_bot", T.BooleanType(), True), T.StructField("registered_at", T.LongType(), True)]
)
QUARANTINE_SCHEMA = T.StructType(
    [*MESSAGE_SCHEMA.fields[:3], T.StructField("value", T.BinaryType(), True), T.StructField("reason", T.StringType(), True)]
)
PUBLISHED_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
WINDOWED_VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        *VERDICT_SCHEMA.fields,
    ]
)

DECODED_RECORD_SCHEMA = T.StructType(
    [*MESSAGE_SCHEMA.fields[:3], T.StructField("value", T.BinaryType(), True), *INTERACTION_SCHEMA.fields,
     T.StructField("status", T.StringType(), True)]
)
PARSED_LINE_SCHEMA = T.StructType(
    [*LOG_LINE_SCHEMA.fields, *INTERACTION_SCHEMA.fields, T.StructField("status", T.StringType(), True)]
)
