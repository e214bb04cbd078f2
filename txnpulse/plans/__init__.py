"""Ready-made queries over a folder of input tables.

Each query is a function of ``(spark, folder)`` returning a DataFrame.  The
folder holds one Parquet table per input: ``recharge_feed``, ``topup_feed``,
``order_feed``, ``text_feed``, ``province_lines``, ``ip_range_lines``,
``store_hashes`` and ``hour_money``.
"""
