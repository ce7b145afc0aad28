"""Find licence notices by a positional index of the words that licences use.

Every template is a short notice with a key phrase that has to stand in the text
word for word. One pass over the texts writes each document's postings: which
licence words it holds, and where. From them come the words' document
frequencies. The rarest word of a key phrase then decides which templates a
document is compared with at all. Where the postings of a phrase's words, each
shifted back by its place in the phrase, meet, the phrase stands; how many of
the whole notice's words stand in place around it gives the score.

All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import kept_columns, text_of
from skyledger.sources.tables import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """``label`` is reported; ``phrase`` has to stand in ``notice``, lower case, words separated by one space."""

    label: str
    phrase: str
    notice: str


def phrase(label: str, words: str) -> Template:
    return Template(label, words, words)


#: Phrases that are reported at every place where they stand.
PHRASES = [phrase("cc-by", "cc by"), phrase("gpl", "general public license"), phrase("reserved", "all rights reserved")]

#: Opening or defining words of common licence notices.
NOTICES = [
    Template("mit", "mit license", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Template("gpl-3.0", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Template("gpl-2.0", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Template("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    Template("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    Template("cc0", "cc0 1 0 universal", "cc0 1 0 universal public domain dedication"),
]


def _postings(docs: DataFrame, text: str, vocabulary: list[str], kept: list[str]) -> DataFrame:
    """For each document its word count and ``hits``: for each licence word the ascending places where it stands."""
    words = F.array_remove(F.split(F.lower(text_of(text)), SEPARATORS), "")
    found = docs.select(*kept, words.alias("_words")).select(
        *kept, F.size("_words").cast("long").alias("n_words"),
        F.array_compact(F.transform("_words", lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("at"))))).alias("_found"))
    present = F.array_distinct(F.transform("_found", lambda x: x["word"]))
    return found.select(*kept, "n_words", F.transform(present, lambda w: F.struct(w.alias("word"), F.transform(
        F.filter("_found", lambda x: x["word"] == w), lambda x: x["at"]).alias("at"))).alias("_hits"))


def _places(word: str, offset: int) -> Column:
    """Where a phrase would start, judged by one of its words."""
    at = F.get(F.filter("_hits", lambda h: h["word"] == word), 0)["at"]
    return F.coalesce(F.transform(at, lambda p: p - offset), F.array().cast("array<int>"))


def _starts(words: list[str], rarest: str) -> Column:
    """Ascending starts of the places where ``words`` stand consecutively."""
    first = words.index(rarest)
    starts = _places(rarest, first)
    for offset, word in enumerate(words):
        if offset != first:
            starts = F.array_intersect(starts, _places(word, offset))
    return F.when(F.exists("_hits", lambda h: h["word"] == rarest), F.array_sort(starts)).otherwise(F.array().cast("array<int>"))


def _in_place(template: Template, starts: Column) -> Column:
    """Share of the notice's words that stand in place around the found key phrases, on average."""
    notice = template.notice.split()
    before = template.notice[:template.notice.index(template.phrase)].count(" ")
    rest = [(w, i - before) for i, w in enumerate(notice) if not before <= i < before + len(template.phrase.split())]
    if not rest:
        return F.when(F.size(starts) > 0, F.lit(1.0)).otherwise(0.0)
    standing = sum((F.size(F.array_intersect(starts, _places(w, offset))) for w, offset in rest), F.lit(0))
    whole = len(notice) - len(rest)
    return F.when(F.size(starts) > 0, (whole + standing / F.size(starts)) / len(notice)).otherwise(0.0)


def scan_licenses(docs: DataFrame, text: str = "text", phrases: list[Template] = PHRASES,
                  notices: list[Template] = NOTICES) -> DataFrame:
    """Replace the text by the licence notices that stand in it.

    Added columns: ``n_words``; ``places`` (array of label and start, in words from
    0, of every place of ``phrases``); ``labels`` (sorted distinct labels of all
    templates found); ``score`` (0 to 1: the best share of a notice's words that stand
    in place; 0 without a label). A NULL or empty text has no words and no labels.
    Only A-Z are treated as equal to a-z.
    """
    templates = [*phrases, *notices]
    vocabulary = sorted({w for t in templates for w in t.notice.split()})
    kept = kept_columns(docs, ["n_words", "places", "labels", "score", text])
    index = materialize(_postings(docs, text, vocabulary, kept), "license-postings")
    # One row for each word of the templates, however many documents there are.
    documents = {r["word"]: r["n"] for r in index.select(F.explode("_hits.word").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    rarest = lambda words: min(words, key=lambda w: (documents.get(w, 0), w))
    starts = {t: f"_starts{i}" for i, t in enumerate(templates)}
    found = index.select(*kept, "n_words", "_hits", *[_starts(t.phrase.split(), rarest(t.phrase.split())).alias(c) for t, c in starts.items()])
    labelled = lambda t: F.transform(starts[t], lambda s: F.struct(F.lit(t.label).alias("label"), s.cast("long").alias("start")))
    places = F.flatten(F.array(*[labelled(t) for t in phrases]))
    labels = F.array_compact(F.array(*[F.when(F.size(starts[t]) > 0, F.lit(t.label)) for t in templates]))
    return found.select(*kept, "n_words", places.alias("places"), F.array_sort(F.array_distinct(labels)).alias("labels"),
                        F.greatest(*[_in_place(t, F.col(starts[t])) for t in templates]).alias("score"))
