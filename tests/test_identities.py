"""Author identities on made-up names whose owners are known."""

import random
from collections import defaultdict

from relweave.plans import identities
from relweave.plans.publications import BLANK

NAMES = "AuthorID long, LastName string, ForeName string, Initials string"


def people_of(spark, spellings):
    authors = spark.createDataFrame([(i, *(part or BLANK for part in name)) for i, name in enumerate(spellings, 1)], NAMES)
    links = spark.createDataFrame([(7, i) for i in range(1, len(spellings) + 1)] + [(100 + i, i) for i in range(1, len(spellings) + 1)],
                                  "PMID long, AuthorID long")
    return identities.author_identities(authors, links)


def test_missing_parts_join_only_what_agrees(spark):
    names = [("Hill", "Sam", "S"), ("HILL", None, "S"), ("Hïll", "Sam", None), ("Hill", None, None),
             ("Lee", "Sam", "S"), ("Lee", "Sue", "S"), ("Lee", None, "S"), ("Lee", "Tom", "T"), (" Lee", None, "T."),
             ("O'Hara-Li", "Ann Bo", "AB"), ("OHara Li", None, "A B"), ("O’Hara Li", "Ann", "A"), ("O'Hara Li", "Ann", "AC"),
             ("Ng", "Kim", "KA"), ("Ng", "Kim", "KB"), ("Ng", "Kim", "K"), ("Ng", None, "KC"), (None, None, None)]
    found = people_of(spark, names).orderBy("AuthorID").collect()
    assert [r.person_id for r in found] == [1, 1, 1, 4, 5, 6, 7, 8, 8, 10, 10, 12, 13, 14, 15, 16, 17, 18]
    assert found[0].num_spellings == 3 and found[0].num_articles == 4 and found[3].num_articles == 2


def test_planted_variants(spark):
    rng = random.Random(9)
    parts = ["bel", "dor", "fen", "gal", "hás", "jun", "kel", "lor", "mür", "nal", "oro", "per", "rin", "sol", "tam", "vel"]

    def word():
        return "".join(rng.choice(parts) for _ in range(2)).capitalize()

    owners = [(word(), word()) for _ in range(600)]
    spellings = {}
    for owner, (last, fore) in enumerate(dict.fromkeys(owners)):
        for variant in [(last, fore, fore[0]), (last.upper(), fore, fore[0]), (identities.fold_name(last), fore, None), (last, None, fore[0])]:
            spellings.setdefault(variant, set()).add(owner)
    order = list(spellings)
    groups = defaultdict(list)
    for r in people_of(spark, order).collect():
        groups[r.person_id].append(spellings[order[r.AuthorID - 1]])
    # a spelling that several people use belongs to none of them
    mixed = [g for g in groups.values() if len(g) > 1 and not set.intersection(*g)]
    joined = sum(len(g) - 1 for g in groups.values())
    possible = len(order) - len(dict.fromkeys(owners))
    assert not mixed and joined >= 0.9 * possible
