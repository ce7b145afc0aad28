"""Which pages of one template are compared with each other."""

import random
from collections import Counter

from skyledger.llm import linking, near_duplicates
from skyledger.llm.overlap import pairs_between_parts


def test_all_similar_multisets_are_paired(spark):
    draw = random.Random(4)
    sets = {}
    for key in range(240):
        base = draw.randrange(4) * 100
        some = Counter({base + e: draw.choice([1, 1, 1, 2, 5]) if key % 3 else 1 for e in range(draw.randint(25, 40))})
        for _ in range(draw.randint(0, 6)):
            some[draw.choice([base + draw.randrange(40), 1000 + draw.randrange(2000)])] += 1
        sets[key] = some
    want = {(a, b) for b in sets for a in range(b) if a % 5 != b % 5 and (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total()}
    elements = spark.createDataFrame([(key, e, n) for key, some in sets.items() for e, n in some.items()], "id long, element long, n long")
    parts = spark.createDataFrame([(key, key % 5) for key in sets], "id long, part long")
    found = {(r.a, r.b) for r in pairs_between_parts(elements, parts, 0.8).collect()}
    assert len(want) > 100 and want <= found


def test_pages_that_differ_too_much_are_not_compared_one_by_one(spark, monkeypatch):
    # Made up for the test: pages of one template, each with 7 of 200 words changed, which leaves them at about 0.7.
    draw = random.Random(6)
    pages = []
    for key in range(300):
        words = [f"w{i}" for i in range(200)]
        for place in range(draw.randrange(20), 200, 28):
            words[place] = f"x{key}y{place}"
        pages.append((key, " ".join(words)))
    compared, store = [], linking.materialize

    def counted(rows, purpose):
        stored = store(rows, purpose)
        if purpose == "pairs":
            compared.append(stored.count())
        return stored
    monkeypatch.setattr(linking, "materialize", counted)
    near_duplicates.classes(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert sum(compared) < 20 * len(pages)
