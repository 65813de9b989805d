"""Fixed schemas of the event contract and of every table the pipeline reads or writes.

Nothing is inferred: readers pass these schemas, so a file with a drifted type fails loudly
instead of changing a result silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of the producer's event contract, in contract order.
EVENT_FIELDS = [
    T.StructField("session_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("device_category", T.StringType()),
    T.StructField("os_browser", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("cart_total", T.FloatType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.FloatType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("transaction_id", T.StringType()),
]
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType(EVENT_FIELDS)

# Fields the contract requires on every event.
REQUIRED_EVENT_COLUMNS = ["event_id", "event_timestamp", "event_name"]
# Fields whose absence routes an otherwise valid event to the dead letters.
ROUTING_COLUMNS = ["user_id", "cart_total"]

# Broker coordinates carried by delivered rows.
BROKER_FIELDS = [
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
]
BROKER_COLUMNS = [f.name for f in BROKER_FIELDS]
CLICKSTREAM_SCHEMA = T.StructType(EVENT_FIELDS + BROKER_FIELDS)

# Raw records of the event topic before decoding.
TOPIC_SCHEMA = T.StructType(BROKER_FIELDS + [T.StructField("kafka_value", T.BinaryType())])

# Landed raw events and dead letters (partition column last).
RAW_EVENT_SCHEMA = T.StructType(EVENT_FIELDS + [
    T.StructField("ts", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])
# The same rows as the lake stores them: staging needs the broker position to pick between copies.
LANDED_EVENT_SCHEMA = T.StructType(EVENT_FIELDS + BROKER_FIELDS + [
    T.StructField("ts", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])
DEAD_LETTER_SCHEMA = T.StructType(EVENT_FIELDS + [T.StructField("event_date", T.DateType())])

# Per-user revenue of closed one-minute windows, as landed by the stream.
REVENUE_MINUTES_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("total_revenue", T.FloatType()),
    T.StructField("event_date", T.StringType()),
])

# Revenue windows as the streaming ingest lands them (partition column last).
RAW_REVENUE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("event_date", T.DateType()),
])

# Staged events: one row per event id, in the order the staging view publishes them.
STAGED_COLUMNS = [
    "session_id", "client_id", "user_id", "ip_address", "device_category", "os_browser",
    "utm_source", "event_id", "event_time", "event_name", "page_url", "product_id", "category",
    "price", "quantity", "cart_total", "transaction_id", "event_date",
]

# Type 2 history tables.
HISTORY_FIELDS = [
    T.StructField("scd_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
]
USER_ATTRIBUTES = ["client_id", "ip_address", "device_category", "os_browser", "utm_source"]
USER_HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["client_id", "user_id", "ip_address",
                                                 "device_category", "os_browser", "utm_source"]]
    + HISTORY_FIELDS
)
PRODUCT_ATTRIBUTES = ["category", "price"]
PRODUCT_HISTORY_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.FloatType()),
] + HISTORY_FIELDS)

# Fact tables.
FACT_EVENT_COLUMNS = ["session_id", "user_id", "client_id", "event_id", "event_time", "event_name"]
FACT_PURCHASE_COLUMNS = ["session_id", "event_id", "user_id", "transaction_id", "product_id",
                         "quantity", "cart_total", "event_time", "event_name"]

# Funnel steps as the producer names them.
PAGE_VIEW = "page_view"
VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
BEGIN_CHECKOUT = "begin_checkout"
PURCHASE = "purchase"
DROP = "drop"

TABLE_SCHEMAS = {
    "clickstream": CLICKSTREAM_SCHEMA,
    "shop_clicks": CLICKSTREAM_SCHEMA,
    "event_messages": TOPIC_SCHEMA,
    "revenue_minutes": REVENUE_MINUTES_SCHEMA,
    "user_history": USER_HISTORY_SCHEMA,
    "product_history": PRODUCT_HISTORY_SCHEMA,
}
