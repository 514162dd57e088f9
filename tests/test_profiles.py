"""Author profiles from catalog tables against a plain count over the publication store."""

import os
from collections import Counter, defaultdict

from relweave.plans import profiles, publications


def test_profiles_and_second_run(spark, tmp_path):
    store = publications.store_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    profiles.store_tables(store, "profiles_test", str(tmp_path / "db"))
    found = {r.AuthorID: r for r in profiles.publish_profiles(spark, "profiles_test").collect()}

    journals = {r.JournalID: r for r in store.journals.collect()}
    issue = {r.PMID: journals[r.JournalID] for r in store.articles.collect()}
    works, people = defaultdict(set), defaultdict(set)
    for r in store.article_authors.collect():
        works[r.AuthorID].add(r.PMID)
        people[r.PMID].add(r.AuthorID)
    assert set(found) == set(works)
    for author, pmids in works.items():
        years = [int(y) for y in (issue[p].Year for p in pmids) if y and len(y) == 4 and y.isascii() and y.isdigit()]
        titles = Counter(issue[p].Title for p in pmids if issue[p].Title is not None)
        others = Counter(o for p in pmids for o in people[p] if o != author)
        closest = min(((-n, o) for o, n in others.items()), default=(None, None))
        r = found[author]
        assert (r.NumArticles, r.NumCoAuthors) == (len(pmids), len(others))
        assert (r.first_year, r.last_year) == ((min(years), max(years)) if years else (None, None))
        assert r.main_journal == min(((-n, t) for t, n in titles.items()), default=(0, None))[1]
        assert (r.closest_coauthor, r.shared_articles) == (closest[1], closest[0] and -closest[0])

    sizes = {t: spark.table(f"profiles_test.{t}").count() for t in [*profiles.TABLES, "AuthorProfiles"]}
    profiles.store_tables(store, "profiles_test", str(tmp_path / "db"))
    profiles.publish_profiles(spark, "profiles_test")
    assert sizes == {t: spark.table(f"profiles_test.{t}").count() for t in sizes}
    # joins by author read the buckets where they lie
    joined = spark.table("profiles_test.Article_Author").hint("merge").join(spark.table("profiles_test.Authors"), "AuthorID")
    plan = joined.groupBy("AuthorID").count()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
