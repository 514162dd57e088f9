"""Rows of deliveries that come as several files: their order, their columns and their broken records."""

from relweave.plans.publications import load_article_files
from relweave.plans.strikes import StrikeDeliveries, load_strike_files
from relweave.sources.xml import read_article_files, read_article_texts


def test_xml_records_follow_file_name_then_place(spark, tmp_path):
    for name, pmids in (("a", range(2)), ("b", range(100, 900))):
        body = "".join(f'<Article PMID="{p}"><PubDetails/></Article>' for p in pmids)
        (tmp_path / f"{name}.xml").write_text(f"<Publications>{body}</Publications>", encoding="utf-8")
    got = sorted((r.record_id, r.PMID) for r in read_article_files(spark, str(tmp_path)).collect())
    assert got == list(enumerate([*range(2), *range(100, 900)], 1))


def test_xml_large_file_is_shared_by_tasks(spark, tmp_path):
    body = "".join(f'<Article PMID="{p}"><PubDetails><ArticleTitle>é</ArticleTitle></PubDetails></Article>\n'
                   for p in range(3000))
    (tmp_path / "a.xml").write_text(f"<Publications>{body}</Publications>", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_article_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.record_no, r.PMID) for r in rows) == list(enumerate(range(3000), 1))


def test_xml_malformed_and_cut_off_records(spark, tmp_path):
    good = '<Article PMID="1"><PubDetails/></Article>'
    files = {
        "a": f'<P>{good}<Article PMID="2"><b></Article>{good}</Article><Article PMID="3">R & D</Article></P>',
        "b": f'<P>{good}<Article PMID="4"><PubDetails/>',
        "c": f"<P>{good}{good}",
        "d": f'<P><Article PMID="5"><PubDetails/>{good}</P>',
        "e": "<P></P>",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.xml").write_text(text, encoding="utf-8")
    texts = {(r.file_name[-5], r.record_no): r.xml for r in read_article_texts(spark, str(tmp_path)).collect()}
    assert texts["b", 2] == '<Article PMID="4"><PubDetails/>' and texts["c", 2] == good
    rows = read_article_files(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(r.file_name[-5], r.record_no, r.malformed) for r in rows] == [
        ("a", 1, False), ("a", 2, True), ("a", 3, False), ("a", 4, True),
        ("b", 1, False), ("b", 2, True), ("c", 1, False), ("c", 2, False), ("d", 1, True)]


def test_strike_files_load_once_however_often_delivered(spark, tmp_path):
    columns = ["rid", "aircraft", "airport", "flight_date", "airline", "origin", "flight_phase", "sky_conditions",
               "pilot_warned_flag", "altitude_ft"]
    flight = "Plane,Field,3/7/2006 0:00,{},Ohio,Climb,Overcast,Y,"
    text = "\n".join([",".join(columns), "5," + flight.format("Wings"), "NA," + flight.format("Wings"),
                      "6," + flight.format("Military"), "7," + flight.format("Wings")])
    for name in ("1", "2"):
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    rows = load_strike_files(spark, str(tmp_path)).collect()
    assert sorted((r.rid, r.file_name[-5:], r.record_no, r.altitude, r.origin) for r in rows) == [
        (5, "1.csv", 1, "", 1), (7, "1.csv", 4, "", 1)]


def test_article_files_outcomes(spark, tmp_path):
    def article(pmid, *names):
        authors = "".join(f"<Author><LastName>{n}</LastName></Author>" for n in names)
        return (f'<Article PMID="{pmid}"><PubDetails><Journal><Title>J</Title></Journal><ArticleTitle>T</ArticleTitle>'
                f'<AuthorList>{authors}</AuthorList></PubDetails></Article>')
    (tmp_path / "1.xml").write_text(f"<P>{article(1, 'A', 'B')}<Article>&</Article>{article(1, 'C')}</P>")
    (tmp_path / "2.xml").write_text(f"<P>{article(2, 'C', 'B', 'A', 'C')}{article(3)}<Article/></Article></P>")
    rows = load_article_files(spark, str(tmp_path)).collect()
    assert sorted(((r.file_name[-5], r.record_no, r.outcome, r.JournalID, r.author_ids) for r in rows)) == [
        ("1", 1, "kept", 1, [1, 2]), ("1", 2, "malformed", None, None), ("1", 3, "repeat", None, None),
        ("2", 1, "kept", 1, [3, 2, 1]), ("2", 2, "kept", 1, []), ("2", 3, "malformed", None, None)]
