"""txnpulse: transaction-log analytics on Apache Spark.

Decodes raw broker messages (recharge notifications, phone top-ups, shop
orders, text lines), enriches them with dimension lookups, and keeps running
totals per time bucket, region, category and phone, on tables and on
Structured Streaming alike.
"""

__version__ = "0.1.0"
