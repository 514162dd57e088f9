"""The publication store and its facts against a record-by-record Python build of the same tables."""

import os
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd
import pytest

from relweave.plans import publications as P
from relweave.sources.xml import article_values, parse_article_records
from tests.compare import normalise

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _text(el):
    return None if el is None else "".join(el.itertext())


def parse(xml):
    root = ET.fromstring(xml)
    try:
        pmid = int(root.get("PMID"))
    except (TypeError, ValueError):
        pmid = None
    d = root.find("PubDetails")
    journal = d.find("Journal") if d is not None else None
    title = d.find("ArticleTitle") if d is not None else None
    pub = journal.find("JournalIssue[1]/PubDate") if journal is not None else None
    authors = []
    author_list = d.find("AuthorList") if d is not None else None
    if author_list is not None:
        for a in author_list.findall("Author"):
            kids = list(a)
            authors.append((_text(kids[0]) if kids else None, _text(a.find("ForeName")), _text(a.find("Initials"))))
    return dict(PMID=pmid, has_journal=journal is not None, has_title=title is not None,
                issn=_text(journal.find("ISSN")) if journal is not None else None,
                journal_title=_text(journal.find("Title")) if journal is not None else None,
                year=_text(pub.find("Year")) if pub is not None else None,
                month=_text(pub.find("Month")) if pub is not None else None,
                medline=_text(pub.find("MedlineDate")) if pub is not None else None,
                article_title=_text(title), authors=authors)


def pub_date(r):
    m, y, mo = r["medline"], r["year"], r["month"]
    if m is not None:
        month = m[5:8]
        return m[:8], m[:4], month, (str((MONTHS.index(month)) // 3 + 1) if month in MONTHS else None)
    if y is not None:
        month = mo if mo is not None else " "
        quarter = " " if mo is None else (str(MONTHS.index(mo) // 3 + 1) if mo in MONTHS else None)
        return f"{y} {month}", y, month, quarter
    return None, None, None, None


def build(records):
    kept_pmids, journals, authors, links, articles, skipped = set(), {}, {}, set(), [], []
    k = mention = 0
    for record_id, xml in records:
        r = parse(xml)
        if not r["has_journal"]:
            skipped.append((record_id, r["PMID"], "no_journal"))
            continue
        if not r["has_title"]:
            skipped.append((record_id, r["PMID"], "no_title"))
            continue
        if r["PMID"] in kept_pmids:
            skipped.append((record_id, r["PMID"], "repeat"))
            continue
        kept_pmids.add(r["PMID"])
        k += 1
        date, year, month, quarter = pub_date(r)
        key = (r["journal_title"], r["issn"], date)
        if key not in journals:
            journals[key] = (k, r["issn"], r["journal_title"], date, year, month, quarter)
        articles.append((r["PMID"], journals[key][0], r["article_title"]))
        for last, fore, initials in r["authors"]:
            mention += 1
            name = (last, fore if fore is not None else " ", initials if initials is not None else " ")
            authors.setdefault(name, mention)
            links.add((r["PMID"], authors[name]))
    return articles, list(journals.values()), [(i, *n) for n, i in authors.items()], sorted(links), skipped


def facts(journal_rows, article_rows, author_rows, links):
    by_author, by_article = defaultdict(set), defaultdict(set)
    for pmid, aid in links:
        by_author[aid].add(pmid)
        by_article[pmid].add(aid)
    names = {a[0]: a[1:] for a in author_rows}
    author_facts = []
    for aid, pmids in by_author.items():
        last, fore, initials = names[aid]
        co = set().union(*(by_article[p] for p in pmids)) - {aid}
        author_facts.append((aid, last.replace("'", "''") + ", " + fore + " " + initials, len(pmids), len(co)))
    jid = {j[0]: j for j in journal_rows}
    groups = defaultdict(list)
    for _, journal_id, _ in article_rows:
        j = jid[journal_id]
        groups[(j[1], j[2])].append(j[4])
    journal_facts = []
    for (issn, title), years in groups.items():
        n, y = len(years), len({v for v in years if v is not None})
        journal_facts.append((issn, title, n, y, n // y if y else None, n // 4, n // 12))
    return author_facts, journal_facts


def components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_article = defaultdict(list)
    for pmid, aid in links:
        by_article[pmid].append(aid)
        find(aid)
    for aids in by_article.values():
        for a in aids[1:]:
            ra, rb = find(a), find(aids[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {a: find(a) for a in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return [(a, c, size[c]) for a, c in comp.items()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param, "article_xml.parquet")
    pdf = pd.read_parquet(path).sort_values("record_id")
    want = build(list(zip(pdf.record_id, pdf.xml)))
    store = P.build_store(parse_article_records(spark.read.parquet(path)))
    return want, store


def test_store_tables(both):
    (articles, journals, authors, links, skipped), store = both
    assert normalise(store.articles.collect()) == normalise(articles)
    assert normalise(store.journals.collect()) == normalise(journals)
    assert normalise(store.authors.collect()) == normalise(authors)
    assert normalise(store.article_authors.collect()) == normalise(links)
    assert normalise(store.skipped.collect()) == normalise(skipped)


def test_facts(both):
    (articles, journals, authors, links, _), store = both
    author_facts, journal_facts = facts(journals, articles, authors, links)
    got_authors = P.author_facts(store.authors, store.article_authors)
    assert normalise(got_authors.collect()) == normalise(author_facts)
    got_journals = P.journal_facts(store.journals, store.articles)
    assert normalise(got_journals.collect()) == normalise(journal_facts)
    top = sorted(author_facts, key=lambda r: (-r[2], r[0]))[:10]
    assert [tuple(r) for r in P.top_authors(got_authors).collect()] == [t[:3] for t in top]
    best = sorted([j for j in journal_facts if j[4] is not None],
                  key=lambda j: (-j[4], j[0] is None, j[0] or "", j[1]))[0]
    assert [tuple(r) for r in P.top_journal(got_journals).collect()] == [(best[0], best[1], best[4])]


def test_pairs_and_components(both):
    (_, _, _, links, _), store = both
    by_article = defaultdict(list)
    for pmid, aid in links:
        by_article[pmid].append(aid)
    pairs = defaultdict(int)
    for aids in by_article.values():
        for a in aids:
            for b in aids:
                if a < b:
                    pairs[(a, b)] += 1
    got = P.coauthor_pairs(store.article_authors)
    assert got.count() == len(pairs)
    assert normalise(got.collect()) == normalise([(a, b, n) for (a, b), n in pairs.items()])
    assert normalise(P.coauthor_components(store.article_authors).collect()) == normalise(components(links))


def test_date_rules(spark):
    rows = [("1975", "Jun", None), ("1975", None, None), ("1975", "06", None), (None, None, "1976 Oct-Dec"),
            (None, None, "1975-1976"), (None, None, None)]
    df = spark.createDataFrame(rows, "year string, month string, medline_date string")
    got = [tuple(r)[3:] for r in P.normalise_pub_dates(df).collect()]
    assert got == [("1975 Jun", "1975", "Jun", "2"), ("1975  ", "1975", " ", " "), ("1975 06", "1975", "06", None),
                   ("1976 Oct", "1976", "Oct", "4"), ("1975-197", "1975", "197", None), (None, None, None, None)]


def test_small_records(spark):
    xml = [
        '<Article PMID="1"><PubDetails><Journal><ISSN>1</ISSN><JournalIssue><PubDate><Year>1975</Year>'
        '<Month>Jun</Month></PubDate></JournalIssue><Title>J</Title></Journal><ArticleTitle>A <i>b</i> &amp; c'
        '</ArticleTitle><AuthorList><Author><LastName>O\'Hara</LastName><ForeName>Sam</ForeName><Initials>S'
        '</Initials></Author><Author><CollectiveName>Group</CollectiveName></Author>'
        '<Author><LastName>O\'Hara</LastName><ForeName>Sam</ForeName><Initials>S</Initials></Author>'
        '</AuthorList></PubDetails></Article>',
        '<Article PMID="2"><PubDetails><ArticleTitle>No journal</ArticleTitle></PubDetails></Article>',
        '<Article PMID="3"><PubDetails><Journal><Title>J</Title></Journal></PubDetails></Article>',
        '<Article PMID="1"><PubDetails><Journal><Title>J</Title></Journal><ArticleTitle>x</ArticleTitle>'
        '</PubDetails></Article>',
        '<Article PMID="4">\n  <PubDetails>\n  <Journal><Title>K</Title></Journal>\n  <ArticleTitle>T</ArticleTitle>'
        '</PubDetails></Article>',
    ]
    records = spark.createDataFrame(list(enumerate(xml, start=1)), "record_id long, xml string")
    parsed = {r.record_id: r for r in parse_article_records(records).collect()}
    assert parsed[1].article_title == "A b & c" and parsed[1].issn == "1"
    assert [tuple(a) for a in parsed[1].authors] == [("O'Hara", "Sam", "S"), ("Group", None, None),
                                                     ("O'Hara", "Sam", "S")]
    assert parsed[5].authors == [] and parsed[5].journal_title == "K"
    store = P.build_store(parse_article_records(records))
    assert {r.record_id: r.reason for r in store.skipped.collect()} == {2: "no_journal", 3: "no_title", 4: "repeat"}
    assert sorted(tuple(r) for r in store.authors.collect()) == [(1, "O'Hara", "Sam", "S"), (2, "Group", " ", " ")]
    assert sorted(tuple(r) for r in store.article_authors.collect()) == [(1, 1), (1, 2)]
    assert sorted(tuple(r)[:2] for r in store.articles.collect()) == [(1, 1), (4, 2)]
    names = {r.AuthorID: r.AuthorName for r in P.author_facts(store.authors, store.article_authors).collect()}
    assert names == {1: "O''Hara, Sam S", 2: "Group,    "}


def test_the_first_issue_counts_even_without_a_date():
    issues = "<JournalIssue/><JournalIssue><PubDate><Year>1980</Year></PubDate></JournalIssue>"
    found = article_values(f"<Article><PubDetails><Journal>{issues}<Title>J</Title></Journal></PubDetails></Article>")
    assert found["has_journal"] and found["year"] is None
