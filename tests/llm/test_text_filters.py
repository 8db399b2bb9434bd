"""Text operators against brute-force versions on small and odd texts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import compression, contamination, language, pii, quality

ODD = [None, "", " \n\t", "\u00a0", "é", "a", "🙂 🙂", "x" * 200_000, "word " * 20_000]


def table(spark, texts, extra="found string, stats string"):
    return spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], f"doc_id long, text string, {extra}")


def brute_overlap(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    hit, found = set(), set()
    for name, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), item or ""))
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at:at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("chars", [contamination.AUTOMATON_CHARS, 60])
def test_benchmark_passages(spark, chars):
    pick = random.Random(1)
    line = lambda n: "".join(pick.choice(["a", "B", "é7", "It's", "c"]) + pick.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(1, line(9)), (2, line(3)), (3, None), (4, "..."), (5, line(12)), (10, "É a")]
    texts = ODD[:7] + [line(pick.randint(0, 60)) for _ in range(60)] + [f"start {items[0][1]} end {items[4][1]}"]
    docs = table(spark, texts)
    rows = contamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), window=4,
                                        automaton_chars=chars).orderBy("doc_id").collect()
    assert rows[0].__fields__ == ["doc_id", "text", "stats", "found"]
    for text, row in zip(texts, rows):
        assert (row.found.n_words, row.found.n_hit, row.found["items"]) == brute_overlap(text, items, 4)
        inside = [text[s.start:s.end] for s in row.found.spans]
        assert sum(len(contamination.words_of(t)) for t in inside) == row.found.n_hit


def test_no_benchmark_and_no_documents(spark):
    docs, none = table(spark, ["0 a", None]), spark.createDataFrame([], "item_id long, text string")
    assert [r.found.n_hit for r in contamination.find_benchmark(docs, none).collect()] == [0, 0]
    assert contamination.find_benchmark(docs.limit(0), none).count() == 0


def test_repeated_words():
    pick = random.Random(2)
    for _ in range(500):
        words = [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randint(0, 40))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i for i, w in enumerate(windows) if windows.count(w) > 1}
        assert compression.repeated_words(words) == len({i + k for i in again for k in range(5)})


def test_compression_verdicts(spark):
    pick = random.Random(3)
    prose = " ".join("".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(1, 9))) for _ in range(900))
    noise = "".join(chr(pick.randint(48, 111)) for _ in range(6000))
    repeated = prose + "the same line again\n" * 300
    rows = table(spark, ODD + [prose, noise, repeated, "a\nb\na\n\n\na b\n#$"])
    got = rows.withColumn("stats", compression.compression_stats(rows)).orderBy("doc_id").collect()
    assert [r.stats.band_ok for r in got[-4:-1]] == [True, False, False]
    assert got[-1].stats[:4] == (6, 7, 2, 1)
    assert got[0].stats[:5] == got[1].stats[:5] == (0, 0, 0, 0, 0)


def brute_spans(text):
    digits = lambda t: re.sub(r"[^0-9]", "", t)
    card = lambda d: sum((v := int(c) * (1 + i % 2)) - 9 * (v > 9) for i, c in enumerate(reversed(d))) % 10 == 0
    yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
    yield from (("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(x) <= 255 for x in m.group().split(".")))
    yield from (("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                if 13 <= len(digits(m.group())) <= 19 and card(digits(m.group())))
    yield from (("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m.group())) <= 15)


def test_limits_are_learned_from_good_texts(spark):
    pick = random.Random(12)
    word = lambda: "".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(2, 9)))
    texts = [" ".join(word() + " |" * (i % 4 == 0) for _ in range(pick.randint(150, 1200))) for i in range(1600)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1400)] + [(1600, 1), (1601, 1), (5, None)], "doc_id long, quality int")
    bands = compression.learn_bands(docs, labels)
    assert [b[0] for b in bands] == sorted({b[0] for b in bands}) and bands[0][0] == 0
    kept = [r[0].band_ok for r in docs.orderBy("doc_id").select(compression.compression_stats(docs, bands=bands)).collect()]
    assert sum(kept[i] for i in range(1400, 1600) if i % 4) >= 147 and sum(kept[i] for i in range(1400, 1600, 4)) <= 15
    assert [b for b in compression.learn_bands(docs, labels.limit(0))] == list(compression.BANDS)


def test_secrets_need_a_word_nearby():
    # keys made up for this test
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    found = lambda text: [(text[a:b], score >= pii.ACCEPTED) for kind, a, b, score in pii.proposals(text) if kind == "secret"]
    assert found(f'token = "{key}" and more') == [(key, True)] and found(f"commit {key}.") == [(key, False)]
    assert found("the password is averyveryverylongword here") == [] and found("-----BEGIN RSA PRIVATE KEY-----")[0][1]


def test_personal_data_forms():
    pick = random.Random(4)
    for letters in ("a@.b_%", "0125.", "01 -", "+0 ().-1", "a0@. +-", "é1a@.+"):
        for _ in range(3000):
            text = "".join(pick.choice(letters) for _ in range(pick.randint(0, 45)))
            assert [s[:3] for s in pii.proposals(text) if s[0] in pii.KINDS[:4]] == list(brute_spans(text))


def test_personal_data_needs_checksums_and_context(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE88 3704 0044 0532 0130 00.", "my SSN is 123-45-6789", "order 123-45-6789",
             "part 12345678", "Konto 12345678", "é x@y.com", None]
    docs = table(spark, texts)
    rows = docs.select("doc_id", pii.find_personal_data(docs).alias("found")).orderBy("doc_id").collect()
    assert [[s.kind for s in r.found] for r in rows] == [["iban"], [], ["national_id"], [], [], ["account"], ["email"], []]
    assert rows[6].found[0][1:3] == (2, 9)


def sample_language(name, n, pick):
    words = {"xx": ["lo", "mira", "casa", "verde", "sol"], "yy": ["und", "haus", "grün", "schnee", "zeit"],
             "zz": ["the", "which", "green", "why", "youth"]}[name]
    return " ".join(pick.choice(words) for _ in range(n))


def test_languages_and_mixtures(spark):
    pick = random.Random(5)
    known = [(i, sample_language(lang, 40, pick), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 30)] + [(99, "a b", None), (98, None, "xx")]
    docs = spark.createDataFrame(known, "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    assert model.names == ["xx", "yy", "zz"]
    texts = [sample_language(lang, 30, pick) for lang in ("xx", "yy", "zz")] + [
        sample_language("xx", 150, pick) + " " + sample_language("yy", 60, pick), "12 ?!"] + ODD[:4]
    test = table(spark, texts)
    found = [{s.lang: s.share for s in r[0]} for r in test.orderBy("doc_id").select(language.languages(test, model)).collect()]
    assert [list(f) for f in found[:4]] == [["xx"], ["yy"], ["zz"], ["xx", "yy"]]
    assert 0.6 < found[3]["xx"] < 0.8 and found[4:] == [{}] * 5


def test_quality_by_neighbours(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("etaoinsh") for _ in range(pick.randint(2, 8)))
    texts = [" ".join(word() + ("" if i % 3 else "!!$$") for _ in range(60)) for i in range(300)]
    docs = table(spark, texts + ODD, "quality string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(250, None)], "doc_id long, quality int")
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality.quality(docs, quality.learn_quality(docs, labels))).collect()]
    assert sum((s >= 0.5) == (i % 3 > 0) for i, s in enumerate(scores[200:300], 200)) >= 97
    assert all(0 <= s <= 1 for s in scores) and scores[300:302] == [0.0, 0.0]


def test_quality_keeps_four_thousand_neighbours(spark):
    docs = spark.range(4100).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), "id").alias("text"))
    model = quality.learn_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    assert model.points.shape[0] == 4000 and model.axes.shape[0] == 4096


def test_limits_are_learned_from_every_good_text(spark):
    short = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"))
    long = spark.range(40_000, 40_030).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.sha2((F.col("id") + i).cast("string"), 256) for i in range(5)]).alias("text"))
    docs = short.union(long)
    bands = compression.learn_bands(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert next(high for start, _, high in reversed(bands) if start <= 324) < 2.5      # 30 texts are just enough for a limit of their own


def test_texts_are_compressed_before_labels_are_joined(spark, capsys):
    docs = table(spark, ["", None, "abc " * 100, "abc " * 100, "é"])
    good = spark.createDataFrame([(0,), (1,), (2,), (4,)], "doc_id long")
    rated = compression.labelled_ratios(docs, good)
    stats = docs.where("doc_id in (2, 4)").select(compression.compression_stats(docs)["ratio"].alias("ratio"))
    assert sorted(r.ratio for r in rated.collect()) == sorted(r.ratio for r in stats.collect())
    capsys.readouterr()
    rated.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Join") < plan.index("ArrowEvalPython")      # the plan lists later steps first
