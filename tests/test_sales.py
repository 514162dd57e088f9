"""Albums sold together, and journals' years, on small made-up tables."""

from collections import Counter
from itertools import permutations

from relweave.plans.media import albums_bought_together
from relweave.plans.publications import issue_coverage


def test_large_baskets_are_paired_in_pieces(spark):
    baskets = {1: range(40), 2: range(0, 40, 2), 3: [0, 1], 4: [7]}
    lines = spark.createDataFrame([(100 * i + a, i, a) for i, albums in baskets.items() for a in albums] * 2,
                                  "invoice_line_id long, invoice_id long, track_id long")
    tracks = spark.createDataFrame([(a, a if a != 5 else None) for a in range(50)], "track_id long, album_id long")
    albums = spark.createDataFrame([(a, f"t{a}") for a in range(3)], "album_id long, title string")
    shared = Counter(pair for b in baskets.values() for pair in permutations([a for a in b if a != 5], 2))
    expected = set()
    for album in range(40):
        partners = sorted((-n, b) for (a, b), n in shared.items() if a == album)[:3]
        expected |= {(album, i, b, f"t{b}" if b < 3 else None, -n) for i, (n, b) in enumerate(partners, 1)}
    top = albums_bought_together(lines, tracks, albums, piece=6)
    assert {tuple(r) for r in top.collect()} == expected
    # every task keeps its best partners of an album before they are brought together
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()


def test_gaps_between_years(spark):
    years = ["1976", "1975", "1979", "1981", "1976", "197", None, " ", "1980\n"]
    rows = [("i", "A", y) for y in years] + [(None, "A", "2000"), (None, "B", None), (None, "B", "2O01")]
    got = {(r.ISSN, r.JournalName): (r.years, [tuple(g) for g in r.gaps])
           for r in issue_coverage(spark.createDataFrame(rows, "ISSN string, Title string, Year string")).collect()}
    assert got == {("i", "A"): ([1975, 1976, 1979, 1981], [(1977, 1978), (1980, 1980)]), (None, "A"): ([2000], []), (None, "B"): ([], [])}
