"""Text operators against brute-force versions, over small tables with nulls, empty texts and repeated rows."""

import collections
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import (decontamination, jobs, language_id, license_scan, mixing, near_duplicates, quality_rules, repeated_lines,
                           repeated_text, text_scores, token_files)
from skyledger.sources import scratch_folder

PLAIN = "the old mill by the river was built long before anyone in the village could read or write a single word of it"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, PLAIN), (2, PLAIN), (3, PLAIN.replace("river", "lake") + " and so on"), (4, None), (5, ""), (6, " \t\n"), (7, "é" * 60 + "ab" * 90),
            (8, "All RIGHTS, reserved. CC-BY cc by; " + PLAIN), (9, "x y z " * 30), (10, "#$% <b> " + PLAIN + "\nsame line here\nsame line here"), (10, "another text under one key")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("N_Words", F.lit("clash")).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.lit("a")))


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_licence_phrases_are_found_at_every_place(docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert sorted(map(tuple, found[8].places)) == [("cc-by", 3), ("cc-by", 5), ("reserved", 0)]
    assert found[4].n_words == 0 and found[4].labels == [] and found[1].score == 0


def test_passages_of_ten_words(spark, docs):
    items = spark.createDataFrame([("q1", PLAIN), ("q2", "x y"), ("q3", None), ("q4", "not there at all")], "item_id string, text string")
    found = {(r.doc_id, r.n_words): r for r in decontamination.find_passages(docs, items).collect()}
    assert found[1, len(words(PLAIN))].n_hit == len(words(PLAIN))
    assert found[9, 90]["items"] == ["q2"] and found[9, 90].n_hit == 60
    assert found[4, 0].n_hit == 0 and found[4, 0].spans == []


def test_mix_meets_targets_and_reruns_agree(docs):
    first, again = (sorted(map(tuple, mixing.mix(docs).select("doc_id", "text", "source", "size", "target", "copies").collect()), key=str) for _ in range(2))
    assert first == again and all(0 <= r[5] <= 2 for r in first)
    total = sum(r[3] for r in first)
    assert sum({r[2]: r[4] for r in first}.values()) == pytest.approx(1.5 * total)


def test_strings_of_100_bytes_that_start_earlier_are_cut(docs):
    seen, want = set(), []
    for key, text in sorted(((r.doc_id, r.text or "") for r in docs.collect())):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        want.append((key, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    got = sorted((r.doc_id, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect())
    assert got == sorted(want)


def test_copies_and_near_copies_share_a_class(spark):
    base = " ".join(f"w{i}" for i in range(200))
    rows = [(1, base), (2, base), (3, base.replace("w100", "other")), (4, " ".join(f"v{i}" for i in range(200))), (5, None), (6, "")]
    got = {r.doc_id: r.class_id for r in near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_repeated_lines_keep_their_first_occurrence(spark):
    rows = [(1, PLAIN + "\nshort"), (2, PLAIN.upper() + "\nshort"), (3, None), (4, "")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (PLAIN + "\nshort", 2, 0), 2: ("short", 2, 1), 3: (None, 0, 0), 4: ("", 1, 0)}


def test_quality_measures(docs):
    def brute(text):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        lines = [x for x in text.split("\n") if x.strip()]
        inside = {i + k for i, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for k in range(3)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)
    got = [tuple(r) for r in quality_rules.measure(docs).select("text", *quality_rules.COUNTS).collect()]
    assert all(r[1:] == brute(r[0]) for r in got)


def test_learnt_cutoffs_reject_symbol_junk_and_keep_good_texts(spark):
    # Made up for the test: plain texts, all labelled good, and the same kind of text with symbols strewn in.
    plain = lambda i: " ".join(f"word{i * 7 + k}" for k in range(60))
    rows = [(i, plain(i), "de" if i % 20 == 0 else "en") for i in range(2000)]
    rows += [(2000 + i, plain(i).replace(" ", " #$%&| "), lang) for i, lang in enumerate(["de", "en", "fr", None])]
    measured = quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    cutoffs = quality_rules.choose_cutoffs(measured, spark.range(2000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")), "lang")
    judged = quality_rules.judge(measured, cutoffs, "lang").where("not base_failed").collect()
    assert len(judged) == len(rows)
    assert all(r.kept == (r.doc_id < 2000) and r.failed_rule == (None if r.kept else "symbols") for r in judged)


def test_binomial_tail(spark):
    p = spark.range(1).select(quality_rules.binomial_tail(F.lit(2).cast("long"), F.lit(100).cast("long"), 0.05)).first()[0]
    assert p == pytest.approx(0.1182630, abs=1e-6)


def test_scores_count_known_words(docs):
    rows = text_scores.score_texts(docs, F.col("doc_id") <= 3).collect()
    by_key = {r.doc_id: r for r in rows if r.doc_id < 10}
    assert by_key[4].n_tokens == 1 and by_key[1].n_known == by_key[1].n_tokens == len(PLAIN.split()) + 1
    assert by_key[1].score > by_key[7].score and all(r.score < 0 for r in rows)


def test_scores_see_five_bytes_back(spark):
    rows = [(i, "pabcd1" if i % 2 else "rabcd2") for i in range(100)] + [(100, "pabcd1"), (101, "pabcd2")]
    scored = text_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100)
    score = {r.doc_id: r.score for r in scored.where("doc_id >= 100").collect()}
    assert score[100] > score[101] + 1


def test_languages_on_held_out_documents(spark, sf01):
    found = jobs.document_languages(spark, sf01).where("held_out").join(spark.read.parquet(sf01 + "/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, all_ = found.where("lang_pred <> 'und'").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right > 0.95 * all_
    assert language_id.identify(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string"), None).where("lang_pred = 'und'").count() == 2


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    path, tokenizer = scratch_folder(spark, "tokens"), Tokenizer.from_file(jobs.tokenizer_file())
    token_files.write_tokens(docs, path, jobs.tokenizer_file(), 2)
    start, want = 0, []
    for key, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.checksums(token_files.read_tokens(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == want


def test_words_are_looked_up_once_for_all_their_capitals_and_marks():
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    pieces = ["Word", "word,", "WORD?!", "d9.", "é.", "...", "x-y!", "[UNK]", "[unk],"]
    looked_up, plain = [], encoder._plain
    encoder._plain = lambda word: looked_up.append(word) or plain(word)
    got = [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode(pa.array(pieces, pa.large_string()))]
    assert got == [encoder.tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces]
    assert looked_up.count("word") == 1


@pytest.mark.parametrize("run", [license_scan.scan_licenses, mixing.mix, repeated_text.remove_repeats, near_duplicates.classes,
                                 repeated_lines.remove_repeated_lines, quality_rules.measure, lambda d: text_scores.score_texts(d, F.lit(True))])
def test_empty_tables(docs, run):
    assert run(docs.where("false")).count() == 0


@pytest.mark.parametrize("run", [
    license_scan.scan_licenses, lambda d: decontamination.find_passages(d, d.select(F.lit("q").alias("item_id"), "text")), mixing.mix, repeated_text.remove_repeats,
    repeated_lines.remove_repeated_lines, quality_rules.measure])
def test_other_columns_pass_whatever_their_names(spark, run):
    docs = spark.createDataFrame([(1, PLAIN), (2, PLAIN), (None, None)], "doc_id long, text string").withColumn("source", F.lit("s"))
    names = ["id", "of", "epochs", "a.b", "start in"]
    found = run(docs.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)]))
    assert [r[n] for r in found.collect() for n in names] == [*range(5)] * 3


def test_token_files_hold_columns_of_any_name(spark):
    path = scratch_folder(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([(1, "a b", 5)], "doc_id long, text string, `x.y` int"), path, jobs.tokenizer_file(), 2)
    assert token_files.checksums(token_files.read_tokens(spark, path)).first()["x.y"] == 5


def test_pipeline_keeps_clean_documents_once_and_drops_leaks(spark, tmp_path):
    # Made up for the test: 40 texts, a copy of one, one with a benchmark passage, one that is too short.
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(80))
    leak = " ".join(f"answer{k}" for k in range(12))
    docs = [(i, text(i), "en", "web", 10) for i in range(40)] + [(40, text(3), "en", "web", 10), (41, text(41) + " " + leak, "en", "web", 10), (42, "short", None, None, 5)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    times = collections.Counter(r.doc_id for r in found)
    assert set(times) <= set(range(40)) and len(times) == 40 and max(times.values()) == 2
    assert sum(r.n_tokens for r in found) == max(r.start + r.n_tokens for r in found)
