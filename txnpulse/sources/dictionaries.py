"""Dictionary files: the province code list and the IPv4 range table.

Both are small, fixed-size files read line by line.  They are validated once
when loaded; lines that cannot be used are listed with a reason instead of
being silently dropped or crashing a batch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnpulse.schemas import LINE_SCHEMA

MAX_IPV4 = 4294967295

# Width of the address buckets used to turn the range lookup into an
# equi-join: an address falls in bucket ip >> BUCKET_BITS.
BUCKET_BITS = 16


class Loaded(NamedTuple):
    """A validated dimension and the lines refused while loading it."""

    table: DataFrame
    rejects: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A dictionary file stored as a one-column table of lines."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def load_province_dictionary(lines: DataFrame) -> Loaded:
    """Province lines ``<code> <name>`` into a code-to-name table.

    Empty lines are skipped.  A line is split on each single space: field 0
    is the code and field 1 the name, later fields are ignored.  A line with
    an empty code or no name is malformed.  Exact repeated lines count once.
    A code given with two or more different names is a conflict, and none of
    its lines load, because joining on it would multiply fact rows.

    One shuffle groups the well-formed lines by code; a code's distinct
    lines are few (the file is a small fixed-size dictionary).
    """
    parts = F.split(F.col("line"), " ", -1)
    parsed = lines.where(F.col("line") != "").select(
        "line",
        F.get(parts, 0).alias("province_code"),
        F.get(parts, 1).alias("province"),
    )
    malformed = (F.col("province_code") == "") | F.col("province").isNull() | (F.col("province") == "")
    by_code = (
        parsed.where(~malformed)
        .groupBy("province_code")
        .agg(
            F.count_distinct("province").alias("names"),
            F.min("province").alias("province"),
            F.collect_set("line").alias("lines"),
        )
    )
    table = by_code.where(F.col("names") == 1).select("province_code", "province")
    rejects = (
        parsed.where(malformed).select("line").distinct().select("line", F.lit("malformed").alias("reason"))
        .unionByName(
            by_code.where(F.col("names") > 1).select(F.explode("lines").alias("line"), F.lit("conflict").alias("reason"))
        )
    )
    return Loaded(table, rejects)


def _range_fields(lines: DataFrame) -> DataFrame:
    body = lines.where((F.col("line") != "") & ~F.col("line").startswith("#"))
    parts = F.split(F.col("line"), r"\|", -1)
    start_txt = F.get(parts, 2)
    end_txt = F.get(parts, 3)
    start = start_txt.try_cast("long")
    end = end_txt.try_cast("long")
    well = (
        (F.size(parts) >= 7)
        & F.coalesce(start_txt.rlike("^[0-9]+$"), F.lit(False))
        & F.coalesce(end_txt.rlike("^[0-9]+$"), F.lit(False))
        & start.isNotNull()
        & end.isNotNull()
        & (start <= end)
        & (end <= F.lit(MAX_IPV4))
    )
    return body.select(
        "line",
        F.coalesce(well, F.lit(False)).alias("well_formed"),
        start.alias("ip_start"),
        end.alias("ip_end"),
        F.get(parts, 6).alias("region"),
    )


def explode_buckets(ranges: DataFrame, bits: int = BUCKET_BITS) -> DataFrame:
    """One row per (range, address bucket it touches)."""
    return ranges.withColumn(
        "bucket",
        F.explode(F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits))),
    )


def load_ip_ranges(lines: DataFrame, bits: int = BUCKET_BITS) -> Loaded:
    """Pipe-separated range lines into inclusive numeric ranges with a region.

    Empty lines and lines starting with '#' are skipped.  A line is well
    formed when it has at least 7 fields, fields 2 and 3 are digits only and
    start <= end <= 4294967295.  Well-formed ranges that share any address
    with another one are all refused, since a lookup must find one range.

    Overlaps are found without pairing ranges: each distinct interval is
    spread over the address buckets it touches, and within a bucket, sorted
    by start, an interval overlaps another exactly when an earlier one ends
    at or after its start, or the next one starts at or before its end.
    Every bucket is a separate window partition, so no task sees the whole
    table.
    """
    fields = _range_fields(lines)
    well = fields.where("well_formed")
    intervals = well.groupBy("ip_start", "ip_end").agg(F.count("*").alias("copies"))
    by_bucket = Window.partitionBy("bucket").orderBy("ip_start", "ip_end")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (
        explode_buckets(intervals, bits)
        .select(
            "ip_start",
            "ip_end",
            "copies",
            (
                F.coalesce(F.max("ip_end").over(before) >= F.col("ip_start"), F.lit(False))
                | F.coalesce(F.lead("ip_start").over(by_bucket) <= F.col("ip_end"), F.lit(False))
            ).alias("hit"),
        )
        .groupBy("ip_start", "ip_end")
        .agg((F.max("hit") | (F.max("copies") > 1)).alias("overlap"))
    )
    marked = well.join(flagged, ["ip_start", "ip_end"])
    table = marked.where(~F.col("overlap")).select("ip_start", "ip_end", "region")
    rejects = fields.where(~F.col("well_formed")).select("line", F.lit("malformed").alias("reason")).unionByName(
        marked.where("overlap").select("line", F.lit("overlap").alias("reason"))
    )
    return Loaded(table, rejects)
