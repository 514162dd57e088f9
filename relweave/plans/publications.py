"""Publication XML to a normalised store, fact tables and co-author analyses.

Records are taken in ``record_id`` order. A record is kept when it has a
journal and an article title and its PMID was not kept before; kept records
are numbered ``k = 1, 2, ...``. The store has four tables:

* ``Articles``: PMID, JournalID, ArticleTitle.
* ``Journals``: one row per (journal title, ISSN, publication date) with the
  normalised Year, Month and Quarter; JournalID is the ``k`` of its first record.
* ``Authors``: one row per distinct (LastName, ForeName, Initials); AuthorID is
  the number of its first mention, mentions being counted over kept records in
  order and then in list order (so ids have gaps).
* ``Article_Author``: distinct (PMID, AuthorID) links.

Numbering uses range-bucketed running counts (``relweave.operators.sequence``)
instead of a global window; dimension rows are chosen with partial aggregates,
so a journal or author that appears on a large share of the records is
combined on the map side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.functions.text import double_apostrophes, month_quarter
from relweave.operators.dedupe import first_by
from relweave.operators.graph import min_label_components
from relweave.operators.sequence import prefix_sums
from relweave.operators.snapshots import SnapshotTable
from relweave.session import materialize, work_dir
from relweave.sources.tables import Tables
from relweave.sources.xml import parse_article_records, parse_articles, read_article_texts

JOURNAL_KEY = ["Title", "ISSN", "PubDate"]
AUTHOR_KEY = ["LastName", "ForeName", "Initials"]
BLANK = " "


def normalise_pub_dates(df: DataFrame) -> DataFrame:
    """Add PubDate, pub_year, pub_month, pub_quarter from ``year``, ``month`` and ``medline_date``.

    A MedlineDate wins: its characters 1-8, 1-4 and 6-8. Otherwise the year and
    the month, a missing month being one space (and the quarter then too).
    Without either, all four are null.
    """
    m, y, mo = F.col("medline_date"), F.col("year"), F.col("month")
    month_out = F.when(m.isNotNull(), F.substring(m, 6, 3)).when(y.isNotNull(), F.coalesce(mo, F.lit(BLANK)))
    return df.select(
        "*",
        F.when(m.isNotNull(), F.substring(m, 1, 8))
        .when(y.isNotNull(), F.concat(y, F.lit(" "), F.coalesce(mo, F.lit(BLANK)))).alias("PubDate"),
        F.when(m.isNotNull(), F.substring(m, 1, 4)).when(y.isNotNull(), y).alias("pub_year"),
        month_out.alias("pub_month"),
        F.when(m.isNull() & y.isNotNull() & mo.isNull(), F.lit(BLANK))
        .otherwise(month_quarter(month_out)).alias("pub_quarter"))


def classify_records(records: DataFrame) -> DataFrame:
    """Parsed records with ``reason`` (null when kept): no_journal, no_title or repeat.

    The first complete record per PMID is a partial aggregate joined back on
    PMID (null-safe, so records without a PMID form one group).
    """
    complete = records.filter(F.col("has_journal") & F.col("has_title"))
    firsts = complete.groupBy(F.col("PMID").alias("_pmid")).agg(F.min("record_id").alias("_first"))
    joined = records.join(firsts, F.col("PMID").eqNullSafe(F.col("_pmid")), "left").drop("_pmid")
    return joined.withColumn(
        "reason",
        F.when(~F.col("has_journal"), "no_journal").when(~F.col("has_title"), "no_title")
        .when(F.col("record_id") != F.col("_first"), "repeat")).drop("_first")


@dataclass
class PublicationStore:
    articles: DataFrame
    journals: DataFrame
    authors: DataFrame
    article_authors: DataFrame
    skipped: DataFrame
    kept: DataFrame        # kept records with k and the first mention number

    def tables(self) -> dict[str, DataFrame]:
        return {"Articles": self.articles, "Journals": self.journals, "Authors": self.authors,
                "Article_Author": self.article_authors}


def mentions_of(kept: DataFrame) -> DataFrame:
    """One row per author mention of kept records, with its global mention number and name triple."""
    exploded = kept.select("PMID", "mention_base", F.posexplode("authors").alias("pos", "a"))
    return exploded.select(
        "PMID", (F.col("mention_base") + F.col("pos") + F.lit(1)).alias("mention"),
        F.col("a.last_name").alias("LastName"),
        F.coalesce(F.col("a.fore_name"), F.lit(BLANK)).alias("ForeName"),
        F.coalesce(F.col("a.initials"), F.lit(BLANK)).alias("Initials"))


def attach_ids(rows: DataFrame, dim: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """Join ``id_col`` of ``dim`` on a multi-column key whose nulls match nulls."""
    renamed = dim.select(id_col, *[F.col(k).alias(f"_d_{k}") for k in key])
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_d_{k}"))
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "left").drop(*[f"_d_{k}" for k in key])


@dataclass
class PriorStore:
    """What earlier deliveries left: their journals, authors, kept PMIDs and counters."""

    journals: DataFrame
    authors: DataFrame
    pmids: DataFrame
    records_kept: int
    mentions: int


def _anti_null_safe(rows: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    renamed = known.select(*[F.col(k).alias(f"_d_{k}") for k in key])
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_d_{k}"))
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "left_anti")


def build_store(records: DataFrame, prior: PriorStore | None = None) -> PublicationStore:
    """The four store tables from parsed records (``parse_article_records`` output).

    With ``prior`` (earlier deliveries), records whose PMID was kept before
    are repeats, record and mention numbers continue from the counters, and
    journals and authors already known keep their ids; the returned tables
    then hold only the new rows.
    """
    classified = classify_records(records)
    if prior is not None:
        seen = prior.pmids.select(F.col("PMID").alias("_pmid")).distinct().withColumn("_seen", F.lit(True))
        classified = classified.join(seen, F.col("PMID").eqNullSafe(F.col("_pmid")), "left").drop("_pmid").withColumn(
            "reason", F.when(F.col("reason").isNull() & F.col("_seen").isNotNull(), F.lit("repeat"))
            .otherwise(F.col("reason"))).drop("_seen")
    k_start = 1 + (prior.records_kept if prior else 0)
    mention_start = prior.mentions if prior else 0
    kept = classified.filter(F.col("reason").isNull()).drop("reason")
    kept = prefix_sums(kept, ["record_id"], {"_pos": (F.lit(1), True), "_before": (F.size("authors"), False)})
    kept = materialize(normalise_pub_dates(
        kept.withColumn("k", F.col("_pos") + F.lit(k_start - 1))
        .withColumn("mention_base", F.col("_before") + F.lit(mention_start)).drop("_pos", "_before")))
    journal_rows = kept.select(F.col("journal_title").alias("Title"), F.col("issn").alias("ISSN"), "PubDate",
                               F.col("pub_year").alias("Year"), F.col("pub_month").alias("Month"),
                               F.col("pub_quarter").alias("Quarter"), "k")
    journals = first_by(journal_rows, JOURNAL_KEY, ["k"], keep=["k", "Year", "Month", "Quarter"] + JOURNAL_KEY) \
        .select(F.col("k").alias("JournalID"), "ISSN", "Title", "PubDate", "Year", "Month", "Quarter")
    mentions = mentions_of(kept)
    authors = (mentions.groupBy(*AUTHOR_KEY).agg(F.min("mention").alias("AuthorID"))
               .select("AuthorID", *AUTHOR_KEY))
    all_journals, all_authors = journals, authors
    if prior is not None:
        journals = _anti_null_safe(journals, prior.journals, JOURNAL_KEY)
        authors = _anti_null_safe(authors, prior.authors, AUTHOR_KEY)
        all_journals = prior.journals.select(*journals.columns).unionByName(journals)
        all_authors = prior.authors.select(*authors.columns).unionByName(authors)
    article_rows = kept.select("PMID", "k", F.col("article_title").alias("ArticleTitle"),
                               F.col("journal_title").alias("Title"), F.col("issn").alias("ISSN"), "PubDate")
    articles = attach_ids(article_rows, all_journals, JOURNAL_KEY, "JournalID").select("PMID", "JournalID", "ArticleTitle")
    article_authors = attach_ids(mentions, all_authors, AUTHOR_KEY, "AuthorID").select("PMID", "AuthorID").distinct()
    skipped = classified.filter(F.col("reason").isNotNull()).select("record_id", "PMID", "reason")
    return PublicationStore(articles, journals, authors, article_authors, skipped, kept)


def record_outcomes(parsed: DataFrame, store: PublicationStore) -> DataFrame:
    """What became of each record: malformed, the reason for skipping it, or kept with its article's values.

    ``author_ids`` lists an article's authors in the order of their first mention on it.
    """
    mentions = attach_ids(mentions_of(store.kept), store.authors, AUTHOR_KEY, "AuthorID")
    firsts = mentions.groupBy("PMID", "AuthorID").agg(F.min("mention").alias("mention"))
    author_ids = F.transform(F.array_sort(F.collect_list(F.struct("mention", "AuthorID"))), lambda m: m["AuthorID"])
    lists = firsts.groupBy("PMID").agg(author_ids.alias("author_ids"))
    kept = store.kept.select("record_id", "PMID", F.col("article_title").alias("ArticleTitle"))
    kept = attach_ids(attach_ids(kept, store.articles, ["PMID"], "JournalID"), lists, ["PMID"], "author_ids")
    kept = kept.withColumn("author_ids", F.coalesce("author_ids", F.array().cast("array<bigint>")))
    outcome = F.when(F.col("malformed"), "malformed").otherwise(F.coalesce("reason", F.lit("kept")))
    return (parsed.select("file_name", "record_no", "record_id", "malformed")
            .join(store.skipped.select("record_id", "reason"), "record_id", "left").join(kept, "record_id", "left")
            .select("file_name", "record_no", outcome.alias("outcome"), "PMID", "JournalID", "ArticleTitle", "author_ids"))


def load_article_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Load publication XML files, taken by name, and return the outcome of every record.

    The four tables, the outcomes and the texts of malformed records are committed together.
    """
    texts = read_article_texts(spark, paths)
    parsed = materialize(parse_articles(texts))
    store = build_store(parsed.filter(~F.col("malformed")))
    broken = parsed.filter("malformed").select("record_id")
    table = SnapshotTable(spark, work_dir(spark, "publication-files"))
    version = table.commit_many(store.tables() | {
        "Outcomes": record_outcomes(parsed, store), "Malformed": texts.join(broken, "record_id", "left_semi")})
    return table.read("Outcomes", version)


class PublicationDeliveries:
    """The publication store fed by successive XML deliveries under ``root``.

    Each delivery appends its new Articles, Journals, Authors and links, and
    stores the record and mention counters it reached; earlier rows are
    never rewritten and a committed delivery is not loaded twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        from relweave.operators.snapshots import AppendTable
        self.store = AppendTable(spark, root)

    def prior(self, batch: int) -> PriorStore | None:
        earlier = [b for b in self.store.batches() if b < batch]
        if not earlier:
            return None
        marks = self.store.marks(earlier[-1])
        return PriorStore(self.store.read("Journals", earlier), self.store.read("Authors", earlier),
                          self.store.read("Articles", earlier).select("PMID"),
                          marks["records_kept"], marks["mentions"])

    def load(self, records: DataFrame, batch: int) -> bool:
        """Load parsed records as delivery ``batch``; False when it is already committed."""
        if self.store.has(batch):
            return False
        prior = self.prior(batch)
        new = build_store(records, prior)
        counts = new.kept.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("authors")), F.lit(0))).first()
        marks = {"records_kept": (prior.records_kept if prior else 0) + counts[0],
                 "mentions": (prior.mentions if prior else 0) + counts[1]}
        frames = dict(new.tables())
        frames["skipped"] = new.skipped
        self.store.append(frames, batch, marks)
        return True

    def table(self, name: str, with_batch: str | None = None) -> DataFrame:
        return self.store.read(name, with_batch=with_batch)


# --- fact tables and analyses ------------------------------------------------------------

def coauthor_pairs(article_authors: DataFrame) -> DataFrame:
    """Every unordered pair of authors sharing an article, with the number of shared articles.

    The pair list is the result itself: an article with n authors yields
    n(n-1)/2 pairs. The self-join is on PMID, so the largest join group is the
    largest author list; pairs are then counted per pair.
    """
    a = article_authors.select("PMID", F.col("AuthorID").alias("author_a"))
    b = article_authors.select("PMID", F.col("AuthorID").alias("author_b"))
    return (a.join(b, "PMID").filter(F.col("author_a") < F.col("author_b"))
            .groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("shared_articles")))


def refresh_author_facts(facts: DataFrame, authors: DataFrame, article_authors: DataFrame,
                         new_links: DataFrame) -> DataFrame:
    """Author facts brought up to date after new links, recomputing only the authors they can affect.

    Affected authors are those on the new links' articles and everyone who
    shares an article with them; their facts are recomputed from all links of
    the articles they are on. Other rows are kept. ``changed`` marks rows whose
    values differ from ``facts`` or that are new.
    """
    on_new = new_links.select("AuthorID").distinct()
    their_articles = article_authors.join(on_new, "AuthorID", "left_semi").select("PMID").distinct()
    affected = article_authors.join(their_articles, "PMID", "left_semi").select("AuthorID").distinct()
    affected_articles = article_authors.join(affected, "AuthorID", "left_semi").select("PMID").distinct()
    local_links = article_authors.join(affected_articles, "PMID", "left_semi")
    recomputed = author_facts(authors, local_links).join(affected, "AuthorID", "left_semi")
    old = facts.select("AuthorID", *[F.col(c).alias(f"_old_{c}") for c in ["AuthorName", "NumArticles", "NumCoAuthors"]])
    same = None
    for c in ["AuthorName", "NumArticles", "NumCoAuthors"]:
        e = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = e if same is None else same & e
    fresh = (recomputed.join(old, "AuthorID", "left")
             .withColumn("changed", F.col("_old_NumArticles").isNull() | ~same)
             .select("AuthorID", "AuthorName", "NumArticles", "NumCoAuthors", "changed"))
    kept = facts.join(affected, "AuthorID", "left_anti").withColumn("changed", F.lit(False))
    return kept.select(*fresh.columns).unionByName(fresh)


def author_facts(authors: DataFrame, article_authors: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per author with a link: display name, distinct articles, distinct co-authors.

    Articles are counted on the (distinct) links; co-authors are the degree of
    the author in the pair table, so no row-expanding distinct aggregate runs
    over the self-join.
    """
    pairs = pairs if pairs is not None else coauthor_pairs(article_authors)
    articles = article_authors.groupBy("AuthorID").agg(F.countDistinct("PMID").alias("NumArticles"))
    ends = (pairs.select(F.col("author_a").alias("AuthorID"))
            .unionByName(pairs.select(F.col("author_b").alias("AuthorID"))))
    degree = ends.groupBy("AuthorID").agg(F.count(F.lit(1)).alias("NumCoAuthors"))
    name = F.concat(double_apostrophes(F.col("LastName")), F.lit(", "), F.col("ForeName"), F.lit(" "), F.col("Initials"))
    return (articles.join(authors.select("AuthorID", name.alias("AuthorName")), "AuthorID")
            .join(degree, "AuthorID", "left")
            .select("AuthorID", "AuthorName", "NumArticles",
                    F.coalesce("NumCoAuthors", F.lit(0)).cast("long").alias("NumCoAuthors")))


def journal_facts(journals: DataFrame, articles: DataFrame) -> DataFrame:
    """Per (ISSN, journal title): articles, distinct years, and integer averages per year, quarter, month.

    Articles are counted per (ISSN, Title, Year) first and regrouped, so the
    distinct-year count needs no distinct aggregate.
    """
    joined = articles.select("JournalID").join(journals.select("JournalID", "ISSN", "Title", "Year"), "JournalID")
    per_year = joined.groupBy("ISSN", "Title", "Year").agg(F.count(F.lit(1)).alias("_n"))
    facts = per_year.groupBy("ISSN", F.col("Title").alias("JournalName")).agg(
        F.sum("_n").cast("long").alias("numsum"), F.count("Year").alias("yearnum"))
    return facts.select(
        "ISSN", "JournalName", "numsum", "yearnum",
        F.when(F.col("yearnum") > 0, F.expr("numsum div yearnum")).cast("long").alias("AvgNumOfArticlesPerYear"),
        F.expr("numsum div 4").cast("long").alias("AvgNumOfArticlesPerQuarter"),
        F.expr("numsum div 12").cast("long").alias("AvgNumOfArticlesPerMonth"))


def issue_coverage(journals: DataFrame) -> DataFrame:
    """Per journal (ISSN and title), the years it has issues in, and the runs of years missing between them.

    A year is four digits, so a journal's list is short however many issues it has.
    """
    year = F.when(F.col("Year").rlike(r"\A[0-9]{4}\z"), F.col("Year")).cast("int")
    years = journals.groupBy("ISSN", F.col("Title").alias("JournalName")).agg(F.sort_array(F.collect_set(year)).alias("years"))
    earlier = F.slice("years", F.lit(1), F.greatest(F.size("years") - 1, F.lit(0)))
    later = F.slice("years", F.lit(2), F.greatest(F.size("years") - 1, F.lit(0)))
    between = F.zip_with(earlier, later, lambda a, b: F.struct((a + 1).alias("first_year"), (b - 1).alias("last_year")))
    return years.withColumn("gaps", F.filter(between, lambda gap: gap["first_year"] <= gap["last_year"]))


def top_authors(facts: DataFrame, k: int = 10) -> DataFrame:
    return (facts.orderBy(F.col("NumArticles").desc(), F.col("AuthorID").asc()).limit(k)
            .select("AuthorID", "AuthorName", "NumArticles"))


def top_journal(facts: DataFrame) -> DataFrame:
    return (facts.filter(F.col("AvgNumOfArticlesPerYear").isNotNull())
            .orderBy(F.col("AvgNumOfArticlesPerYear").desc(), F.col("ISSN").asc_nulls_last(),
                     F.col("JournalName").asc())
            .limit(1).select("ISSN", "JournalName", "AvgNumOfArticlesPerYear"))


def journal_fact_null_issn(facts: DataFrame) -> DataFrame:
    """Journal fact rows whose key part ISSN is null (reported, not dropped)."""
    return facts.filter(F.col("ISSN").isNull()).select("JournalName", "numsum")


def coauthor_components(article_authors: DataFrame) -> DataFrame:
    """Collaboration clusters: smallest reachable AuthorID and cluster size per linked author."""
    labels = min_label_components(article_authors, "AuthorID", "PMID")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("AuthorID", "component", "component_size")


def coauthor_distances(article_authors: DataFrame, source: int | None = None) -> DataFrame:
    """Steps of shared articles from ``source`` to every linked author, and the author one step nearer (``via``).

    ``source`` is the author with the most articles if not given. The search goes
    outwards one step at a time. An article is left out once it is reached, as
    all its authors then have their distance; so each step reads only what is
    still unreached, and is staged. Authors out of reach have no distance.
    """
    links = materialize(article_authors.select("PMID", "AuthorID").filter("PMID is not null and AuthorID is not null").distinct())
    start = links.filter(F.col("AuthorID") == source) if source is not None else (
        links.groupBy("AuthorID").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "AuthorID"))
    frontier = materialize(start.limit(1).select("AuthorID", F.lit(0).alias("distance"), F.lit(None).cast("long").alias("via")))
    reached, rest, step = frontier, links, 0
    while not frontier.isEmpty():
        step += 1
        articles = materialize(rest.join(frontier.select("AuthorID"), "AuthorID").groupBy("PMID").agg(F.min("AuthorID").alias("via")))
        nearer = rest.join(articles, "PMID").groupBy("AuthorID").agg(F.min("via").alias("via"))
        frontier = materialize(nearer.join(frontier.select("AuthorID"), "AuthorID", "left_anti")
                               .select("AuthorID", F.lit(step).alias("distance"), "via"))
        reached = reached.unionByName(frontier)
        rest = materialize(rest.join(articles, "PMID", "left_anti"))
    return article_authors.select("AuthorID").distinct().join(reached, "AuthorID", "left")


def duplicate_pmids(records: DataFrame, parsed: DataFrame) -> DataFrame:
    """PMIDs on two or more raw records: records, distinct texts, first record, distinct files.

    Repeats are found by a count per PMID first; only the records of repeated
    PMIDs take part in the exact comparison of their texts.
    """
    ids = parsed.select("record_id", "PMID").filter(F.col("PMID").isNotNull())
    repeated = ids.groupBy("PMID").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("PMID")
    rows = ids.join(repeated, "PMID", "left_semi").join(records.select("record_id", "file_name", "xml"), "record_id")
    return rows.groupBy("PMID").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("xml").alias("n_versions"),
        F.min("record_id").alias("first_record_id"), F.countDistinct("file_name").alias("files"))


# --- jobs -------------------------------------------------------------------------------

def parse_article_records_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_article_records(Tables(spark, base).article_xml)


def parsed_records_job(spark: SparkSession, base: str) -> DataFrame:
    """The parsed records, staged since the load reads them several times."""
    return materialize(parse_article_records_job(spark, base))


def store_job(spark: SparkSession, base: str) -> PublicationStore:
    return build_store(parsed_records_job(spark, base))


def pub_articles_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the store, write its four tables as one commit, return the written Articles."""
    table = SnapshotTable(spark, work_dir(spark, "publications"))
    version = table.commit_many(store_job(spark, base).tables())
    return table.read("Articles", version)


def pub_journals_job(spark: SparkSession, base: str) -> DataFrame:
    return store_job(spark, base).journals


def pub_authors_job(spark: SparkSession, base: str) -> DataFrame:
    return store_job(spark, base).authors


def pub_article_authors_job(spark: SparkSession, base: str) -> DataFrame:
    return store_job(spark, base).article_authors


def pub_skipped_records_job(spark: SparkSession, base: str) -> DataFrame:
    return classify_records(parsed_records_job(spark, base)).filter(F.col("reason").isNotNull()).select(
        "record_id", "PMID", "reason")


def author_facts_job(spark: SparkSession, base: str) -> DataFrame:
    """Compute the author facts, write the AuthorFacts table, return it as written."""
    store = store_job(spark, base)
    links = materialize(store.article_authors)
    facts = author_facts(store.authors, links)
    table = SnapshotTable(spark, work_dir(spark, "author-facts"))
    return table.commit(facts, "AuthorFacts")


def journal_facts_job(spark: SparkSession, base: str) -> DataFrame:
    """Compute the journal facts, write the JournalFacts table, return it as written."""
    store = store_job(spark, base)
    table = SnapshotTable(spark, work_dir(spark, "journal-facts"))
    return table.commit(journal_facts(store.journals, store.articles), "JournalFacts")


def top_authors_job(spark: SparkSession, base: str) -> DataFrame:
    store = store_job(spark, base)
    return top_authors(author_facts(store.authors, materialize(store.article_authors)))


def top_journal_job(spark: SparkSession, base: str) -> DataFrame:
    store = store_job(spark, base)
    return top_journal(journal_facts(store.journals, store.articles))


def journal_fact_null_issn_job(spark: SparkSession, base: str) -> DataFrame:
    store = store_job(spark, base)
    return journal_fact_null_issn(journal_facts(store.journals, store.articles))


def journal_issue_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return issue_coverage(pub_journals_job(spark, base))


def coauthor_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    return coauthor_pairs(materialize(store_job(spark, base).article_authors))


def coauthor_components_job(spark: SparkSession, base: str) -> DataFrame:
    return coauthor_components(materialize(store_job(spark, base).article_authors))


def coauthor_distances_job(spark: SparkSession, base: str) -> DataFrame:
    return coauthor_distances(materialize(store_job(spark, base).article_authors))


def pub_duplicate_pmids_job(spark: SparkSession, base: str) -> DataFrame:
    records = Tables(spark, base).article_xml
    return duplicate_pmids(records, parse_article_records(records))


class AuthorFactDeltas:
    """The author fact table kept as deltas: a full first version, then only the rows that changed."""

    def __init__(self, spark: SparkSession, root: str):
        from relweave.operators.snapshots import AppendTable
        self.store = AppendTable(spark, root)

    def write(self, rows: DataFrame, batch: int) -> bool:
        return self.store.append({"AuthorFacts": rows.select(*FACT_COLUMNS)}, batch)

    def read(self) -> DataFrame:
        """Current facts: per AuthorID the row of the latest delta that holds it."""
        rows = self.store.read("AuthorFacts", with_batch="_batch").withColumn("_order", -F.col("_batch"))
        return first_by(rows, ["AuthorID"], ["_order"], keep=FACT_COLUMNS)


FACT_COLUMNS = ["AuthorID", "AuthorName", "NumArticles", "NumCoAuthors"]
