"""Declared schemas of the inputs and facts.  Nothing is inferred."""

from pyspark.sql import types as T

# One broker message with its envelope: (topic, topic_partition, record_offset)
# names the message; value is the payload text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# A dictionary file read one line per row.
LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

# Key-value store dump: one row per hash field, or per scalar key (field null).
STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The SQL table of successful recharge money per hour.
HOUR_MONEY_SCHEMA = T.StructType(
    [
        T.StructField("ch_time", T.StringType()),
        T.StructField("chargefee", T.DoubleType()),
        T.StructField("charge_count", T.LongType()),
    ]
)

# Top-level JSON fields of a recharge notification, all read as text.
RECHARGE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("serviceName", T.StringType()),
        T.StructField("bussinessRst", T.StringType()),
        T.StructField("chargefee", T.StringType()),
        T.StructField("requestId", T.StringType()),
        T.StructField("provinceCode", T.StringType()),
    ]
)

# Top-level JSON fields of a phone top-up, all read as text.
TOPUP_JSON_SCHEMA = T.StructType(
    [
        T.StructField("openid", T.StringType()),
        T.StructField("phoneNum", T.StringType()),
        T.StructField("money", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("log", T.StringType()),
    ]
)

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)
# Wide enough for cents and for the full digits of stored means.
STORE_VALUE = T.DecimalType(38, 18)
