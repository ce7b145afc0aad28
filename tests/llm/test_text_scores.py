import random
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from skyledger.llm.text_scores import ORDER, SYMBOLS, score_texts, trie_scores
from skyledger.sources.tables import find_files


def test_strings_are_scored_by_the_longest_context_that_knows_them(spark):
    # Random strings of four letters, a third of them never learnt.
    draw = random.Random(3)
    counts = {bytes(draw.choices(b"abcd", [6, 3, 2, 1], k=ORDER + 1)): draw.choice([0, 1, 5]) for _ in range(400)}
    followers = defaultdict(Counter)
    for string, n in counts.items():
        for first in range(ORDER + 1):
            followers[string[first:-1]] += Counter({string[-1]: n})

    def score(string, excluded=frozenset()):
        seen = {symbol: n for symbol, n in followers[string[:-1]].items() if symbol not in excluded}
        all_ = sum(seen.values()) + len(seen)
        if string[-1] in seen:
            return log10(seen[string[-1]] / all_)
        shorter = score(string[1:], excluded | set(seen)) if len(string) > 1 else -log10(SYMBOLS - len(excluded | set(seen)))
        return (log10(len(seen) / all_) if seen else 0) + shorter

    scored = trie_scores(spark.createDataFrame([(int.from_bytes(s), n) for s, n in counts.items()], "key long, n long"))
    assert {r.key.to_bytes(ORDER + 1): r.value for r in scored.collect()} == pytest.approx({s: score(s) for s in counts})
    # Each length of strings is joined once with the next shorter one, so long strings are not shuffled again for every context.
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("Join ") == ORDER


def test_counts_are_removed_once_the_probabilities_are_known(spark):
    stored = lambda: find_files(spark, f"{spark.sparkContext.getCheckpointDir()}/corpus-counts*")
    before = stored()
    scored = score_texts(spark.createDataFrame([(1, "one two"), (2, "two three")], "doc_id long, text string"), F.lit(True))
    assert stored() == before
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in scored.collect()} == {1: (3, 3), 2: (3, 3)}
