"""Known licences recognised by a digest of their canonical text.

Texts that differ only in case, punctuation, line breaks, titles, copyright lines
or equivalent spellings have one digest.  Whole texts are joined to the known
digests, and so is each line, since many texts carry a one-line notice.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.llm.shared_tables import written

# Spellings that licence matching treats as the same, each with the one kept here.
EQUIVALENT = (
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("analyse", "analyze"), ("artefact", "artifact"),
    ("authorisation", "authorization"), ("authorised", "authorized"), ("calibre", "caliber"), ("cancelled", "canceled"),
    ("centre", "center"), ("emphasised", "emphasized"), ("favour", "favor"), ("favourite", "favorite"), ("fulfil", "fulfill"),
    ("fulfilment", "fulfillment"), ("initialise", "initialize"), ("judgement", "judgment"), ("labelling", "labeling"),
    ("labour", "labor"), ("licence", "license"), ("maximise", "maximize"), ("modelled", "modeled"), ("modelling", "modeling"),
    ("offence", "offense"), ("optimise", "optimize"), ("organisation", "organization"), ("organise", "organize"),
    ("practise", "practice"), ("programme", "program"), ("realise", "realize"), ("recognise", "recognize"),
    ("signalling", "signaling"), ("sub license", "sublicense"), ("sub licence", "sublicense"), ("sublicence", "sublicense"), ("utilisation", "utilization"),
    ("whilst", "while"), ("wilful", "willful"), ("non commercial", "noncommercial"), ("per cent", "percent"), ("copyright owner", "copyright holder"),
)

NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
)


_TITLE_NAMES = "mit|isc|bsd|0bsd|apache|gnu|mozilla|mpl|gpl|lgpl|zlib|expat|x11|creative commons|cc0|artistic|[023][ -]clause|zero[ -]clause|simplified|new|modified|revised"
_TITLE_WORDS = "lesser|library|general|public|free|documentation|software|legal|code|universal|license|licence|clause|version|v?[0-9.]+|january|february|june|november|or|the|" + _TITLE_NAMES

HEADING = (
    r"\A(?:[^\p{L}\p{N}\n©(]*+(?:"
    r"\n"
    r"|copyright\b(?:(?!everyone\s|\n\s*+\n)[\s\S]){0,400}+(?=everyone\s)"
    r"|\(?(?:copyright\b|©|\(?c\)|all rights reserved\b)[^\n]*+(?:\n|\z)"
    r"|\(?https?://\S*+[^\p{L}\p{N}\n]*+(?:\n|\z)"
    rf"|\(?(?:the )?(?:{_TITLE_NAMES}|version|january|february|june|november)\b[^\p{{L}}\p{{N}}\n]*+(?:(?:(?:{_TITLE_WORDS})\b|https?://\S*+)[^\p{{L}}\p{{N}}\n]*+)*+(?:\n|\z)"
    r"))++")
"""Titles, addresses, copyright and empty lines above the first line of a licence proper, in lower case."""

OWNER_LINE = r"(?m)^[^\p{L}\p{N}\n©(]*+(?:copyright[^\p{L}\p{N}\n©(]*+(?:\(c\)|©|[12][0-9]{3}\b|(?:yyyy|year)\b)|©|\(c\)[^\p{L}\p{N}\n]*+[12][0-9]{3}\b|all rights reserved\b)[^\n]*+$"
"""A copyright line further down: it names a year or has a sign, unlike a wrapped sentence on copyright."""


LAST_TERM = "END OF TERMS AND CONDITIONS"


def with_digest(df: DataFrame, text: str) -> DataFrame:
    """Replace a text column by ``text_digest``, of its canonical form; '' without any word.

    The canonical form has the lower-cased words of a text, without titles and
    copyright lines and with one spelling of each word.  Each step is a column of its
    own, so that Spark computes it once.
    """
    proper = F.regexp_replace(F.regexp_replace(F.lower(text), HEADING, ""), OWNER_LINE, " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(proper, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    one_spelling = F.col("plain")
    for other, kept in EQUIVALENT:
        one_spelling = F.replace(one_spelling, F.lit(f" {other} "), F.lit(f" {kept} "))
    varied = F.col("plain").rlike(r" (?:" + "|".join(other for other, _ in EQUIVALENT) + r") ")
    spelled = df.withColumn("plain", plain).drop(text).withColumn("spelled", F.when(varied, one_spelling).otherwise(F.col("plain")))
    words = F.trim("spelled")
    found = F.when(F.col("spelled").rlike(r"[^ ]"), F.sha2(words, 256))
    return spelled.withColumn("text_digest", F.coalesce(found, F.lit(""))).drop("plain", "spelled")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Licence texts and notices that come with this package: ``license_id``, ``text``.

    Texts with advice on their use after the last term are known without it, too.
    A file's name is its licence's id, followed by ``_`` and a variant if there are several.
    """
    texts = [(f.name.removesuffix(".txt").partition("_")[0], f.read_text("utf-8")) for f in resources.files("txnpulse.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    texts += [(name, text[:text.index(LAST_TERM)] + end) for name, text in texts if LAST_TERM in text for end in ("", LAST_TERM)]
    return spark.createDataFrame(sorted(texts) + list(NOTICES), "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``text_digest``, ``license_id`` and ``notices`` to docs (``doc_id``, ``text``).

    ``license_id`` names the licence that the whole text is, else null;
    ``notices`` lists, sorted, the licences that single lines are.  Where known
    texts share a digest, the smallest id counts.  Null and empty texts have
    no digest and no licence; repeated rows are each matched, and rows with one
    doc_id share their notices; columns named like an added one are replaced.
    """
    own = docs.drop("text_digest", "license_id", "notices", "plain", "spelled")
    digests = with_digest(known.select("license_id", "text"), "text").where("text_digest <> ''").groupBy("text_digest").agg(F.min("license_id").alias("license_id"))
    digests = written(digests, "license-digests")  # read back, its filter isn't pushed to the texts, to hash them twice
    whole = with_digest(own, "text").join(digests, "text_digest", "left")
    lines = own.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    notices = with_digest(lines, "line").join(digests, "text_digest")
    notices = notices.groupBy("doc_id").agg(F.sort_array(F.collect_set("license_id")).alias("notices")).withColumnRenamed("doc_id", "notice_doc")
    found = whole.join(notices, F.col("doc_id").eqNullSafe(F.col("notice_doc")), "left")
    kept = [c for c in own.columns if c != "text"]
    return found.select(*kept, F.nullif("text_digest", F.lit("")).alias("text_digest"), "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document is, and those whose notices it carries."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), known_licenses(spark))
