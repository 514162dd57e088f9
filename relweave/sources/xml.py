"""Publication XML: one ``<Article PMID=...>`` element per record.

Records arrive either as XML files (``read_article_texts`` cuts them into
records) or as a table of element texts. Both are parsed into one declared
schema, so a single author is still a list and missing elements are nulls. The
text of an element is all its character data: markup inside it is removed,
entities are decoded and surrounding white space stays. A record that is not
well-formed is marked and has no values; it never ends the job.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.sources.files import number_file_rows

ARTICLE_TYPE = pa.struct([
    ("malformed", pa.bool_()), ("PMID", pa.int64()), ("has_journal", pa.bool_()), ("has_title", pa.bool_()),
    ("issn", pa.string()), ("journal_title", pa.string()), ("year", pa.string()), ("month", pa.string()),
    ("medline_date", pa.string()), ("article_title", pa.string()),
    ("authors", pa.list_(pa.struct([("last_name", pa.string()), ("fore_name", pa.string()),
                                    ("initials", pa.string())])))])

ARTICLE_SCHEMA = (
    "malformed boolean, PMID long, has_journal boolean, has_title boolean, issn string, journal_title string, "
    "year string, month string, medline_date string, article_title string, "
    "authors array<struct<last_name: string, fore_name: string, initials: string>>")

RECORD_COLUMNS = ["record_id", "PMID", "has_journal", "has_title", "issn", "journal_title", "year", "month",
                  "medline_date", "article_title", "authors"]

END_TAG = "</Article>"
MALFORMED = {"malformed": True, "has_journal": False, "has_title": False, "authors": []}


def _text(parent: ElementTree.Element | None, path: str) -> str | None:
    element = None if parent is None else parent.find(path)
    return None if element is None else "".join(element.itertext())


def _pmid(article: ElementTree.Element) -> int | None:
    digits = article.get("PMID", "").strip()
    return int(digits) if digits.isascii() and digits.isdigit() and len(digits) <= 18 else None


def article_values(xml: str | None) -> dict:
    """The values of one record's text; an author's last name is the first child, whatever its tag."""
    try:
        article = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return MALFORMED
    journal = article.find("PubDetails/Journal")
    date = None if journal is None else journal.find("JournalIssue[1]/PubDate")
    return {
        "malformed": False, "PMID": _pmid(article), "has_journal": journal is not None,
        "has_title": article.find("PubDetails/ArticleTitle") is not None,
        "issn": _text(journal, "ISSN"), "journal_title": _text(journal, "Title"),
        "year": _text(date, "Year"), "month": _text(date, "Month"), "medline_date": _text(date, "MedlineDate"),
        "article_title": _text(article, "PubDetails/ArticleTitle"),
        "authors": [{"last_name": _text(author, "*"), "fore_name": _text(author, "ForeName"),
                     "initials": _text(author, "Initials")}
                    for author in article.findall("PubDetails/AuthorList[1]/Author")]}


def parse_article_column(xml: pa.Array) -> pa.Array:
    return pa.array([article_values(text) for text in xml.to_pylist()], ARTICLE_TYPE)


def parse_articles(records: DataFrame) -> DataFrame:
    """``records`` with the values of their ``xml`` in its place, and ``malformed``."""
    parsed = records.withColumn("_a", F.arrow_udf(parse_article_column, ARTICLE_SCHEMA)("xml")).drop("xml")
    return parsed.select(*[c for c in parsed.columns if c != "_a"], "_a.*")


def parse_article_records(records: DataFrame) -> DataFrame:
    """One nested row per record of ``record_id, xml``; a malformed one has no journal, title or authors."""
    return parse_articles(records.select("record_id", "xml")).select(*RECORD_COLUMNS)


def read_article_texts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name, record_no, record_id, xml``: the records of uncompressed UTF-8 XML files.

    A record runs from an ``Article`` start tag to the next end tag, or to the
    end of the file where none follows. Files are cut at the end tags, so
    several tasks can share a large one. ``record_no`` counts a file's records,
    ``record_id`` those of all files by name.
    """
    parts = spark.read.option("lineSep", END_TAG).text(paths)
    starts = F.col("value").rlike(r"<Article[\s/>]")
    # Each part had an end tag, unless the file is too small to hold that of its last part.
    ends = (parts.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_size").alias("_size"),
                         (F.octet_length("value") + len(END_TAG)).alias("_bytes"), starts.alias("_starts"),
                         F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("_place"))
            .groupBy("file_name", "_size").agg(F.sum("_bytes").alias("_closed"), F.max_by("_starts", "_place").alias("_starts"))
            .select("file_name", (F.col("_starts") & (F.col("_size") < F.col("_closed"))).alias("_open")))
    records = number_file_rows(parts.filter(starts), "record_id")
    last = records.groupBy("file_name").agg(F.max("record_no").alias("_last"))
    text = F.regexp_extract("value", r"(?s)<Article[\s/>].*", 0)
    return records.join(ends.join(last, "file_name"), "file_name").select(
        "file_name", "record_no", "record_id",
        F.when(F.col("_open") & (F.col("record_no") == F.col("_last")), text)
        .otherwise(F.concat(text, F.lit(END_TAG))).alias("xml"))


def read_article_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The parsed records of XML files, with ``file_name``, ``record_no``, ``record_id`` and ``malformed``."""
    return parse_articles(read_article_texts(spark, paths))
