"""Compact time columns (``yyyyMMddHHmm``) to epoch milliseconds and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnpulse.config import use_utc
from txnpulse.functions.parsing import compact_minute_instant


def normalize_compact_times(df: DataFrame, columns: list[str], gap: tuple[str, str] | None = None) -> DataFrame:
    """For each named column add ``<col>_ms`` (the UTC minute as epoch
    milliseconds, null unless the text is 12 digits naming a real time) and
    ``<col>_text`` (that instant formatted back as ``yyyyMMddHHmm``).  With
    ``gap=(a, b)`` also add ``gap_ms``: a's milliseconds minus b's, signed."""
    use_utc(df.sparkSession)
    out = df
    for c in columns:
        ts = compact_minute_instant(F.col(c))
        out = out.withColumn(f"{c}_ms", F.unix_millis(ts)).withColumn(f"{c}_text", F.date_format(ts, "yyyyMMddHHmm"))
    if gap is not None:
        a, b = gap
        out = out.withColumn("gap_ms", F.col(f"{a}_ms") - F.col(f"{b}_ms"))
    return out
