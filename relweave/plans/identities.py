"""Authors who are one person under several spellings.

Names are folded first: letter case, accents, apostrophes, hyphens and spaces
around them don't tell people apart. A spelling that lacks a part, the fore name
or the middle initials, takes it from the others that agree with it on all the
parts it has, but only if these all say the same. So ``Hill, S`` joins
``Hill, Sam`` where no other fore name with S goes with Hill, and never links
Sam with Sue. Spellings with equal parts are then one person. A last name alone
says too little and joins only its own other spellings.

All steps are aggregates and joins over distinct names; no two names are ever
compared as a pair.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.plans.publications import AUTHOR_KEY, store_job
from relweave.session import materialize


def fold_name(name: str | None) -> str:
    """``name`` in lower case, without accents and apostrophes, its parts separated by single spaces."""
    letters = [c for c in unicodedata.normalize("NFKD", (name or "").casefold()) if not unicodedata.combining(c)]
    return " ".join("".join(c if c.isalnum() else "" if c in "'’`" else " " for c in letters).split())


def folded(name: Column) -> Column:
    return F.arrow_udf(lambda names: pa.array([fold_name(n) for n in names.to_pylist()], pa.string()), "string")(name)


def name_parts(authors: DataFrame) -> DataFrame:
    """``AuthorID`` with ``last``, ``first`` (initial), ``fore`` (name) and ``middle`` (initials); null where not given."""
    names = authors.select("AuthorID", folded(F.col("LastName")).alias("last"), F.split(folded(F.col("ForeName")), " ").alias("_fore"),
                           F.replace(folded(F.col("Initials")), F.lit(" "), F.lit("")).alias("_initials"))
    spelt = F.array_join(F.transform("_fore", lambda part: F.substring(part, 1, 1)), "")
    letters = F.when(F.length("_initials") >= F.length(spelt), F.col("_initials")).otherwise(spelt)
    fore = F.get("_fore", F.lit(0))
    first = F.substring(F.when(fore != "", fore).otherwise(letters), 1, 1)
    return names.select(
        "AuthorID", "last", F.nullif(first, F.lit("")).alias("first"), F.when(F.length(fore) > 1, fore).alias("fore"),
        F.nullif(F.substring(letters, 2, 1000), F.lit("")).alias("middle"))


def fill_agreed(names: DataFrame, part: str, keys: list[str], beside: str | None = None) -> DataFrame:
    """``names`` with a missing ``part`` taken from the names with the same ``keys``, if they give just one.

    A name that has the part ``beside`` takes nothing from names that have it too: they differ there.
    """
    known = names.filter(F.col(part).isNotNull())
    other = F.max(beside) if beside else F.lit(None)
    given = known.groupBy(*keys).agg(F.min(part).alias("_low"), F.max(part).alias("_high"), other.alias("_other"))
    agreed = given.filter("_low = _high").select(*keys, F.col("_low").alias("_agreed"), "_other")
    fits = F.col("_other").isNull() | (F.col(beside).isNull() if beside else F.lit(True))
    return names.join(agreed, keys, "left").withColumn(part, F.coalesce(part, F.when(fits, F.col("_agreed")))).drop("_agreed", "_other")


def author_identities(authors: DataFrame, article_authors: DataFrame) -> DataFrame:
    """Each author with ``person_id``, the smallest AuthorID of the person, and the person's spellings and distinct articles."""
    names = materialize(name_parts(authors))
    names = materialize(fill_agreed(names, "fore", ["last", "first", "middle"]))
    names = materialize(fill_agreed(names, "fore", ["last", "first"], beside="middle"))
    names = materialize(fill_agreed(names, "middle", ["last", "first", "fore"]))
    person = ["last", *[F.coalesce(c, F.lit("")).alias(c) for c in ("first", "fore", "middle")]]
    named = names.select("AuthorID", *person)
    keys = ["last", "first", "fore", "middle"]
    people = named.groupBy(*keys).agg(F.min("AuthorID").alias("person_id"), F.count("*").alias("num_spellings"))
    placed = materialize(named.join(people, keys).select("AuthorID", "person_id", "num_spellings"))
    articles = (article_authors.join(placed, "AuthorID").select("person_id", "PMID").distinct()
                .groupBy("person_id").agg(F.count("*").alias("num_articles")))
    return (authors.select("AuthorID", *AUTHOR_KEY).join(placed, "AuthorID").join(articles, "person_id", "left")
            .select("AuthorID", *AUTHOR_KEY, "person_id", "num_spellings", F.coalesce("num_articles", F.lit(0)).cast("long").alias("num_articles")))


def author_identities_job(spark: SparkSession, base: str) -> DataFrame:
    store = store_job(spark, base)
    return author_identities(materialize(store.authors), store.article_authors)
