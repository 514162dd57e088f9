"""The publication store as tables of a database, and a profile of every author published from them.

Authors, their links to articles and the profiles are stored in buckets of
AuthorID, so the joins by author need no shuffle. Building again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relweave.plans.publications import PublicationStore, author_facts, coauthor_pairs, store_job
from relweave.session import materialize, work_dir
from relweave.sources.catalog import add_rows, create_table

#: Table: (columns, key, the column that it is joined on)
TABLES = {
    "Articles": ("PMID long, JournalID long, ArticleTitle string", ["PMID"], None),
    "Journals": ("JournalID long, ISSN string, Title string, PubDate string, Year string, Month string, Quarter string", ["JournalID"], None),
    "Authors": ("AuthorID long, LastName string, ForeName string, Initials string", ["AuthorID"], "AuthorID"),
    "Article_Author": ("PMID long, AuthorID long", ["PMID", "AuthorID"], "AuthorID"),
}
PROFILES = ("AuthorID long, AuthorName string, NumArticles long, NumCoAuthors long, first_year int, last_year int, "
            "main_journal string, closest_coauthor long, shared_articles long")


def store_tables(store: PublicationStore, database: str, location: str) -> None:
    """Create ``database`` and its publication tables if they are absent, and add the rows that they lack."""
    spark = store.articles.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, rows in store.tables().items():
        columns, key, join_on = TABLES[name]
        create_table(spark, f"{database}.{name}", columns, join_on)
        add_rows(rows, f"{database}.{name}", key, join_on)


def best_of(rows: DataFrame, key: str, *order) -> DataFrame:
    """The first row of each ``key`` in ``order``; every task passes on one row a key."""
    return rows.withColumn("_place", F.row_number().over(Window.partitionBy(key).orderBy(*order))).filter("_place = 1").drop("_place")


def author_profiles(spark: SparkSession, database: str) -> DataFrame:
    """Per author: facts, first and last year, the journal with most of the articles and the closest co-author."""
    articles, journals, authors, links = (spark.table(f"{database}.{name}") for name in TABLES)
    pairs = materialize(coauthor_pairs(links))
    facts = author_facts(authors, links, pairs)
    year = F.when(F.col("Year").rlike(r"\A[0-9]{4}\z"), F.col("Year")).cast("int").alias("year")
    issues = articles.join(journals, "JournalID").select("PMID", year, "Title")
    counts = materialize(links.join(issues, "PMID").groupBy("AuthorID", "Title").agg(
        F.count("*").alias("n"), F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    years = counts.groupBy("AuthorID").agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    main = best_of(counts.filter("Title is not null").select("AuthorID", "n", F.col("Title").alias("main_journal")),
                   "AuthorID", F.desc("n"), "main_journal").drop("n")
    both = pairs.select(F.col("author_a").alias("AuthorID"), F.col("author_b").alias("closest_coauthor"), "shared_articles").unionByName(
        pairs.select(F.col("author_b").alias("AuthorID"), F.col("author_a").alias("closest_coauthor"), "shared_articles"))
    closest = best_of(both, "AuthorID", F.desc("shared_articles"), "closest_coauthor")
    return facts.join(years, "AuthorID", "left").join(main, "AuthorID", "left").join(closest, "AuthorID", "left")


def publish_profiles(spark: SparkSession, database: str) -> DataFrame:
    """Write the profiles as table ``AuthorProfiles`` of ``database`` and return it."""
    name = f"{database}.AuthorProfiles"
    create_table(spark, name, PROFILES, "AuthorID")
    add_rows(author_profiles(spark, database), name, ["AuthorID"], "AuthorID")
    return spark.table(name)


def author_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    location = work_dir(spark, "publications")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    store_tables(store_job(spark, base), database, location)
    return publish_profiles(spark, database)
