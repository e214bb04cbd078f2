"""The result of a decoder: valid facts and quarantined rejects."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Decoded(NamedTuple):
    """Both halves come from one parsed frame, so together they hold every
    input row exactly once."""

    parsed: DataFrame
    facts: DataFrame
    rejects: DataFrame


def message_columns(feed: DataFrame) -> list[str]:
    """What a parsed row keeps of its message: position, text, and time of arrival if the feed has it."""
    return [name for name in ("topic_partition", "record_offset", "record_ts", "value") if name != "record_ts" or name in feed.columns]


def split_parsed(parsed: DataFrame, fact_columns: list) -> Decoded:
    """Separate a frame carrying ``reject_reason`` into facts and rejects."""
    facts = parsed.where(F.col("reject_reason").isNull()).select(*fact_columns)
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
        "topic_partition", "record_offset", "value", "reject_reason"
    )
    return Decoded(parsed, facts, rejects)
