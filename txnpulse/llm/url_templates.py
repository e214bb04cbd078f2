"""Web addresses judged by rules and by what is known of their path templates.

Paths of one host form a tree of segments.  Level by level, segments that vary
freely become wildcards, and so do sibling branches whose labelled pages are
alike.  A template is rejected if the smoothed share of bad pages among its
labelled ones is high.  Rules label the pages that they fit, the quality of
their visible text all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnpulse.llm.page_text import visible_text
from txnpulse.llm.quality_classifier import KEPT_FROM, ByteNetwork, fit_network, quality_labels
from txnpulse.llm.shared_tables import written
from txnpulse.llm.words import text_slices

MANY_CHILDREN, SMALL_SHARE = 20, 0.05
"""Below a node with many different segments, those with a small share of its pages are wildcards."""

LEAST_LABELLED, LIKE_SIBLINGS = 5, 1.96
"""Branches with so many labelled pages are merged unless they differ from their siblings by so many standard errors."""

PRIOR_BAD, PRIOR_WEIGHT, REJECT_FROM = 0.5, 4.0, 0.8
"""A template's share of bad pages is smoothed as if it had more pages at the prior share."""


@dataclass(frozen=True)
class UrlRule:
    """Blocks or allows a host with its subdomains below a path; written ``host/path``."""

    text: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, below = self.text.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + below)


RULES = (UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"), UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow"))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def _segments(path: Column) -> Column:
    """Segments of a path; those that hold a number or a long code are wildcards from the start."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike(r"[0-9]|^[0-9a-fA-F-]{16,}$"), "*").otherwise(s))


def template_tree(pages: DataFrame) -> DataFrame:
    """Templates of the paths in ``pages`` (``host``, ``segments``, ``bad``: 1, 0 or null where unknown).

    One row for each host and segments, with their ``template`` and the
    template's smoothed ``bad_share``.  Pages are counted before anything is
    shuffled, so a host with many pages costs no more than its paths.  Each
    level handles only paths that go on and have others below the same node.
    """
    nodes = pages.groupBy("host", "segments").agg(F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    nodes = written(nodes.withColumn("template", F.lit("")).withColumn("goes_on", F.size("segments") > 0), "url-paths")
    finished, level = nodes.where("not goes_on"), 0
    while not (nodes := nodes.where("goes_on")).isEmpty():
        here = nodes.withColumn("segment", F.get("segments", F.lit(level)))
        branches = here.groupBy("host", "template", "segment").agg(F.count("*").alias("paths"), *(F.sum(c).alias(c) for c in ("pages", "labelled", "bad")))
        known = F.col("labelled") >= LEAST_LABELLED
        parents = branches.groupBy("host", "template").agg(
            F.count("*").alias("children"), F.sum("paths").alias("all_paths"), F.sum("pages").alias("all_pages"), F.count(F.when(known, 1)).alias("known_children"),
            F.sum(F.when(known, F.col("labelled"))).alias("all_labelled"), F.sum(F.when(known, F.col("bad"))).alias("all_bad"))
        share = F.col("all_bad") / F.col("all_labelled")
        error = F.sqrt(share * (1 - share) / F.col("labelled"))
        varies = (F.col("children") >= MANY_CHILDREN) & (F.col("pages") < SMALL_SHARE * F.col("all_pages"))
        alike = known & (F.col("known_children") > 1) & (F.abs(F.col("bad") / F.col("labelled") - share) <= LIKE_SIBLINGS * error)
        wild, alone = varies | F.coalesce(alike, F.lit(False)), F.col("all_paths") == 1
        marked = branches.join(parents, ["host", "template"]).where(wild | alone).select("host", "template", "segment", alone.alias("alone"))
        rest = F.array_join(F.slice("segments", level + 1, F.size("segments")), "/")
        step = F.when(F.col("alone"), rest).when(~F.col("alone"), "*").otherwise(F.col("segment"))
        nodes = here.join(marked, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", F.lit("/"), step))
        nodes = nodes.withColumn("goes_on", ~F.coalesce("alone", F.lit(False)) & (F.size("segments") > level + 1)).drop("segment", "alone")
        nodes = written(nodes, "url-templates")
        finished, level = finished.unionByName(nodes.where("not goes_on")), level + 1
    purity = finished.groupBy("host", "template").agg(((F.sum("bad") + PRIOR_BAD * PRIOR_WEIGHT) / (F.sum("labelled") + PRIOR_WEIGHT)).alias("bad_share"))
    return finished.select("host", "segments", "template").join(purity, ["host", "template"])


def label_pages(pages: DataFrame, network: ByteNetwork) -> DataFrame:
    """Replace ``html`` by ``bad_text``: 1 if the network rejects a page's visible text, else 0; null without any text."""
    own = pages.drop("bad_text")
    kept = [c for c in own.columns if c != "html"]
    schema = T.StructType([*own.select(kept).schema.fields, T.StructField("bad_text", T.IntegerType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, _, _ in text_slices(batch.column("html")):
                part = batch.slice(first, stop - first)
                texts = [visible_text(html.as_py() or "") for html in part.column("html")]
                scores = np.concatenate([network.scores(data, offsets) for _, _, data, offsets in text_slices(pa.array(texts, pa.string()))])
                bad = pa.array((scores < KEPT_FROM).astype(np.int32), mask=np.array([not text for text in texts]))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), bad], names=schema.names)

    return own.mapInArrow(label, schema)


def judge_addresses(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, bad: Column | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and ``verdict`` to pages with a ``url``.

    The longest rule that fits decides; pages without a rule are blocked if
    their template is rejected.  Templates are judged from the rules' verdicts
    and, for pages without a rule, from ``bad``: 1, 0 or null where unknown.  Null addresses and those without ``://`` have an
    empty host and path; repeated rows are each judged; columns of pages named
    like an added one are replaced.
    """
    host, path = address_parts(F.col("url"))
    own = pages.drop("host", "path", "rule", "template", "bad_share", "verdict", "segments", "bad")
    parsed = own.withColumn("host", host).withColumn("path", path)
    by_text = F.lit(None).cast("int") if bad is None else bad
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, ruled = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(ruled)
    judged = parsed.withColumn("rule", rule).withColumn("verdict", ruled).withColumn("segments", _segments(F.col("path")))
    tree = template_tree(judged.select("host", "segments", F.coalesce((F.col("verdict") == "block").cast("int"), by_text).alias("bad")))
    by_template = F.when(F.col("bad_share") >= REJECT_FROM, "block").otherwise("allow")
    return judged.join(tree, ["host", "segments"], "left").select(*own.columns, "host", "path", "rule", "template", "bad_share", F.coalesce("verdict", by_template).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    network = fit_network(spark.read.parquet(f"{folder}/documents.parquet"), quality_labels(spark, folder))
    pages = label_pages(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), network)
    pages = written(pages, "page-labels")  # read twice below, while texts are scored once
    return judge_addresses(pages, bad=F.col("bad_text")).select("page_id", "host", "path", "rule", "verdict", "template", "bad_share")
