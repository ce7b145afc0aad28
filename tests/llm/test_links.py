"""Near copies that no single centre connects, against a comparison of all pairs."""

import collections
import random

import pytest

from skyledger.llm import near_duplicates, repeated_lines


def classes_by_all_pairs(texts, similar):
    parent = {key: key for key in texts}

    def top(key):
        while parent[key] != key:
            key = parent[key]
        return key
    keys = sorted(texts)
    for i, b in enumerate(keys):
        for a in keys[:i]:
            if top(a) != top(b) and similar(texts[a], texts[b]):
                one, other = sorted([top(a), top(b)])
                parent[other] = one
    return {key: top(key) for key in keys}


def runs(text):
    words = text.split()
    return collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


@pytest.mark.parametrize("changes", [(2, 4), (3, 4)])
def test_pages_of_one_template_just_above_and_below_the_threshold(spark, changes):
    # Made up for the test: pages that differ from a template, which isn't among them, in a few words each.
    draw = random.Random(5)
    template = [f"w{i}" for i in range(200)]
    texts = {}
    for key in range(150):
        words = list(template)
        for place in draw.sample(range(200), draw.randint(*changes)):
            words[place] = f"x{draw.random()}".replace(".", "")
        texts[key] = " ".join(words)
    shingled = {key: runs(text) for key, text in texts.items()}
    want = classes_by_all_pairs(shingled, lambda x, y: (x & y).total() >= 0.8 * (x | y).total())
    found = near_duplicates.classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert 1 < len(set(want.values())) < len(want)
    assert {r.doc_id: r.class_id for r in found} == want


@pytest.mark.parametrize("length", [4, 10, 20, 50])
def test_lines_with_a_changed_word_are_found(spark, length):
    # Made up for the test: 300 lines, and a copy of each with one word changed, added or left out.
    draw = random.Random(length)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8)))
    vocabulary = [word() for _ in range(3000)]
    lines = [[draw.choice(vocabulary) for _ in range(length)] for _ in range(300)]
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    for i, line in enumerate(lines):
        place = draw.randrange(length)
        changed = [[draw.choice(vocabulary)], [draw.choice(vocabulary), line[place]], []][i % 3 if length > 4 else 0]
        rows.append((1000 + i, " ".join(line[:place] + changed + line[place + 1:])))
    texts = {key: line for key, line in rows if len(line) >= 20}
    similar = {key for key, line in texts.items() if key >= 1000 and (other := texts.get(key - 1000)) and 5 * _distance(line, other) <= max(len(line), len(other))}
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).where("n_removed = 1").collect()
    gone = {r.doc_id for r in found}
    assert gone <= similar and len(gone) >= 0.95 * len(similar)


def _distance(one, other):
    row = list(range(len(other) + 1))
    for i, x in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_lines_of_a_group_whose_centre_has_no_near_copy(spark):
    # Made up for the test: all lines share four words, and of the last word only five pairs are near copies.
    draw = random.Random(3)
    ends = ["".join(draw.choices("abcdefghijklmnop", k=40)) for _ in range(60)]
    ends += [end[:-1] + "z" for end in ends[:5]]
    lines = [(i, f"these words are shared {end}") for i, end in enumerate(ends)]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(lines, "doc_id long, text string"))
    assert {r.doc_id for r in found.where("n_removed = 1").collect()} == set(range(60, 65))
