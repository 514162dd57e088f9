"""XML files read by the XML source give the same records as parsing the element texts."""

from relweave.sources.xml import parse_article_records, read_article_files

RECORDS = [
    '<Article PMID="11"><PubDetails><Journal><ISSN>1</ISSN><ISSN>2</ISSN><JournalIssue><PubDate><Year>1980</Year>'
    '</PubDate></JournalIssue><Title>J</Title></Journal><ArticleTitle>T one</ArticleTitle><AuthorList><Author>'
    '<LastName>Solo</LastName><ForeName>Han</ForeName></Author></AuthorList></PubDetails></Article>',
    '<Article PMID="12"><PubDetails><Journal><JournalIssue><PubDate><MedlineDate>1975-1976</MedlineDate></PubDate>'
    '</JournalIssue><Title>K</Title></Journal><ArticleTitle>T two</ArticleTitle></PubDetails></Article>',
]


def test_files_match_texts(spark, tmp_path):
    for i, rec in enumerate(RECORDS):
        (tmp_path / f"part{i}.xml").write_text(f"<Publications>\n{rec}\n</Publications>\n", encoding="utf-8")
    from_files = read_article_files(spark, str(tmp_path))
    texts = spark.createDataFrame(list(enumerate(RECORDS)), "record_id long, xml string")
    from_texts = parse_article_records(texts)
    cols = [c for c in from_texts.columns if c != "record_id"]
    got = sorted((tuple(r) for r in from_files.select(*cols).collect()), key=repr)
    want = sorted((tuple(r) for r in from_texts.select(*cols).collect()), key=repr)
    assert got == want
    one = [r for r in from_files.collect() if r.PMID == 11][0]
    assert len(one.authors) == 1 and one.issn == "1" and one.file_name.endswith("part0.xml")


def test_text_of_elements(spark):
    xml = ('<Article PMID="7"><PubDetails><Journal><ISSN/><Title>R &amp; <b>D</b> </Title></Journal>'
           '<ArticleTitle>x<i>2</i></ArticleTitle><AuthorList><Author><ForeName>Ann</ForeName>'
           '<LastName>L</LastName></Author><Author><LastName>A<i>b</i>c</LastName></Author><Author/></AuthorList>'
           '</PubDetails></Article>')
    rows = spark.createDataFrame([(1, xml), (2, "<Article>R & D</Article>"), (3, None)], "record_id long, xml string")
    one, broken, missing = parse_article_records(rows).orderBy("record_id").collect()
    assert (one.issn, one.journal_title, one.article_title) == ("", "R & D ", "x2")
    assert [tuple(a) for a in one.authors] == [("Ann", "Ann", None), ("Abc", None, None), (None, None, None)]
    assert not broken.has_journal and broken.authors == [] and not missing.has_title
