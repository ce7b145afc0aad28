"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each rule measures one fault of a text as a share from 0 to 1 and rejects a
document above a cutoff. The cutoffs are learnt from labelled documents, for
every stratum (such as a language) by itself: going from lenient to strict, a
cutoff is taken as long as an exact binomial test shows that it rejects fewer
good documents than allowed. A stratum with too few labels to show that of any
cutoff is tested on the labels of all strata. The tests of all rules and strata
share one error probability (Bonferroni), and the walk from lenient to strict
stops at the first cutoff that fails, which needs no further correction.

All of it runs as DataFrame expressions. The text is read once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from skyledger.llm.columns import PRINTED_WORD, WHITE_SPACE, kept_columns, printed_words, text_of
from skyledger.sources.tables import materialize

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: The faults that the rules measure, as shares of a text.
RULES = ["symbols", "repeated_lines", "repeated_words", "capitals", "long_words"]

#: Cutoffs are tried at these steps, from 1 (rejects nothing) downwards.
STEPS = 40


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once: a one-element array gives it a name."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in ``words``.

    ``words`` must be a column, not an expression, as it is read at several places.
    Few texts repeat more than a handful of windows; only those sort all their
    windows with their places.
    """
    hashes = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(places: Column) -> Column:
        """Words under windows that start at these places, in ascending order."""
        return F.aggregate(
            places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
            lambda a: a["n"].cast("long"))

    def places_of(all_: Column, repeated: Column) -> Column:
        return F.array_compact(F.transform(all_, lambda h, i: F.when(F.array_contains(repeated, h), i)))

    def sorted_places(all_: Column) -> Column:
        same = lambda found, x, j: F.coalesce(F.get(found, j)["h"] == x["h"], F.lit(False))
        shared = lambda found: F.filter(found, lambda x, j: F.when(j > 0, same(found, x, j - 1)).otherwise(False) | same(found, x, j + 1))
        ordered = F.sort_array(F.transform(all_, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.sort_array(F.transform(_bound(ordered, shared), lambda x: x["at"]))

    repeated = lambda all_: F.array_distinct(_bound(F.sort_array(all_), lambda s: F.filter(
        s, lambda h, j: F.when(j > 0, F.get(s, j - 1) == h).otherwise(False))))
    return _bound(hashes, lambda all_: F.when(F.size(F.array_distinct(all_)) == F.size(all_), F.lit(0).cast("long")).otherwise(
        _bound(repeated(all_), lambda r: F.when(F.size(r) <= 16, covered(places_of(all_, r))).otherwise(covered(sorted_places(all_))))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and the share of each fault to every document.

    Counts (long): ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words inside 3-word windows
    found twice or more). Shares (double, 0 to 1): one for each of ``RULES``. A NULL
    or empty text has no words and shares of 0.
    """
    names = [*COUNTS, *RULES]
    kept = kept_columns(docs, names)
    body = text_of(text)
    count_of = lambda pattern: (F.length(body) - F.length(F.regexp_replace(body, pattern, ""))).cast("long")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(PRINTED_WORD))
    split_up = docs.select(
        *kept, printed_words(body).alias("_words"), lines.alias("_lines"),
        F.length(F.regexp_replace(body, WHITE_SPACE, "")).cast("long").alias("_chars"),
        count_of(r"[#*$%&|<>]+").alias("_symbols"), count_of("[A-Z]+").alias("_capitals"))
    counted = split_up.select(
        *kept, F.size("_words").cast("long").alias("n_words"), F.col("_chars").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"), F.size("_lines").alias("_n_lines"), F.col("_capitals"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"))
    share = lambda part, whole: F.when(whole > 0, F.least(F.lit(1.0), part / whole)).otherwise(0.0)
    return counted.select(
        *kept, *COUNTS,
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbols"),
        share(F.col("n_dup_lines"), F.col("_n_lines")).alias("repeated_lines"),
        share(F.col("n_repeat_words"), F.col("n_words")).alias("repeated_words"),
        share(F.col("_capitals"), F.col("word_chars")).alias("capitals"),
        # A mean word length of 40 characters counts as 1.
        share(F.col("word_chars"), 40 * F.col("n_words")).alias("long_words"))


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Probability of at most ``hits`` successes in ``trials`` tries at the given success rate.

    Summed in logarithms, as (1 - rate) ** trials is too small for a double in large samples.
    """
    odds = math.log(rate / (1 - rate))
    first = trials * math.log1p(-rate)

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((trials - i + 1) / i) + odds
        return F.struct(term.alias("term"), (F.greatest(a["total"], term) + F.log1p(F.exp(-F.abs(a["total"] - term)))).alias("total"))

    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda a: a["total"]))


def _rejected(holdout: DataFrame, *by: str) -> DataFrame:
    """Good documents (``good``) and those among them that each step's cutoff rejects (``rejected``), by rule and ``by``."""
    sizes = holdout.groupBy(*by, "rule", "step").agg(F.sum("n").alias("n")).groupBy(*by, "rule").agg(
        F.sum("n").alias("good"), F.map_from_entries(F.collect_list(F.struct("step", "n"))).alias("at"))
    tried = sizes.select(*by, "rule", "good", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(STEPS)), lambda s: F.coalesce(F.element_at("at", s), F.lit(0)))).alias("step", "n"))
    return tried.select(*by, "rule", "good", "step", F.sum("n").over(W.partitionBy(*by, "rule").orderBy("step")).alias("rejected"))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, key: str = "doc_id",
                   lost: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest safe cutoff of every rule, one row for each stratum.

    ``labels`` has ``key`` and ``quality`` (1: good). With probability 1 - ``error``,
    no stratum with enough labels loses more than the share ``lost`` of its good
    documents to all rules together. A stratum has enough if they could prove that of a
    cutoff that rejects none of them: about 1,500 good ones for four strata. For the
    others the promise holds over all strata together, and a cutoff must not reject more
    than the allowed share of the stratum's own labelled ones. If all labels together are
    too few, the cutoff is 1, which rejects nothing. Of several labels for one document
    the lowest counts; labels without a key or quality are left out.
    """
    good = (labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("quality").alias("quality"))
            .where(F.col("quality") == 1).select(F.col(key).alias("_key")))
    strata = measured.groupBy(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")).agg(F.lit(1).alias("one"))
    # A document of step s has a share above the cutoffs (STEPS - i) / STEPS for i from s on.
    step = lambda rule: (STEPS + 1 - F.ceil(F.col(rule) * STEPS)).cast("int")
    holdout = materialize(
        measured.join(good, measured[key] == good["_key"], "left_semi")
        .select(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), step(r).alias("step")) for r in RULES])).alias("x"))
        .groupBy("stratum", "x.rule", "x.step").agg(F.count("*").alias("n")), "label-counts")
    rate = lost / len(RULES)
    n_strata = F.broadcast(strata.agg(F.count("*").alias("n_strata")))  # one row
    risk = error / (len(RULES) * (F.col("n_strata") + 1))  # one more for all strata together

    def safe(rejected: str, good: str) -> Column:
        few = F.col(rejected) < F.col(good) * rate
        return F.coalesce(few & (F.when(few, binomial_tail(F.col(rejected), F.col(good), rate)) <= risk), F.lit(False))

    everywhere = F.broadcast(_rejected(holdout).select("rule", "step", F.col("good").alias("all_good"), F.col("rejected").alias("all_rejected")))
    enough = F.coalesce(F.col("good") * math.log1p(-rate) <= F.log(risk), F.lit(False))
    own_allow = F.coalesce(F.col("rejected") <= F.col("good") * rate, F.lit(True))
    judged = (strata.join(everywhere, F.lit(True)).join(_rejected(holdout, "stratum"), ["stratum", "rule", "step"], "left").join(n_strata, F.lit(True))
              .withColumn("safe", F.when(enough, safe("rejected", "good")).otherwise(own_allow & safe("all_rejected", "all_good")))
              .withColumn("safe", F.min("safe").over(W.partitionBy("stratum", "rule").orderBy("step"))))
    found = (judged.where("safe").groupBy("stratum").pivot("rule", RULES).agg(F.max("step")))
    cutoff = lambda rule: ((STEPS - F.coalesce(F.col(rule), F.lit(0))) / STEPS).alias(f"max_{rule}")
    return strata.join(found, "stratum", "left").select("stratum", *[cutoff(r) for r in RULES])


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str, least_words: int = 50) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` and ``kept`` to measured documents.

    A document fails the base rule with fewer than ``least_words`` words or with over
    half its words in repeated windows. ``failed_rule`` names the first learnt rule
    that it breaks, else NULL.
    """
    kept = kept_columns(measured, ["base_failed", "failed_rule", "kept"])
    limits = cutoffs.withColumnRenamed("stratum", "_stratum")
    rows = measured.join(limits, F.coalesce(F.col(stratum).cast("string"), F.lit("")) == F.col("_stratum"), "left")
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = F.coalesce(*[F.when(F.col(r) > F.col(f"max_{r}"), F.lit(r)) for r in RULES])
    return rows.select(*kept, base.alias("base_failed"), failed.alias("failed_rule"), (~base & failed.isNull()).alias("kept"))
