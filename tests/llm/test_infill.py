"""Fill-in-the-middle examples: cuts, forms and exact restoring."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm.infill import TOKEN, fill_in_middle, restore, token_ends

TEXTS = [None, "", " ", "one", " two  words \n", "has <M> inside", "żółć 😀 mixed space end\t", "tie tie tie tie", "a < b <P c S> d"]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab \n\t é😀")))
def test_one_match_finds_every_token(text):
    tokens = re.findall(TOKEN, text)
    assert [text[a:b] for a, b in zip([0, *token_ends(text)], token_ends(text))] == tokens


def test_outputs_restore_to_their_texts(spark):
    rows = [(i, t, "x") for i in range(40) for t in TEXTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infill string")
    made = fill_in_middle(docs, changed=90)
    assert made.columns == ["doc_id", "text", "infill"]
    out = made.select("text", "infill.*", restore(F.col("infill.output"), F.col("infill.form")).alias("restored")).collect()
    assert len(out) == len(rows)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        assert r.restored == (r.text or "")
        if r.form == "plain":
            assert r.output == (r.text or "") and r.prefix_chars is None and r.middle_chars is None
        else:
            prefix, middle = r.text[:r.prefix_chars], r.text[r.prefix_chars:][:r.middle_chars]
            suffix = r.text[len(prefix + middle):]
            assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
            assert "<M>" not in r.text


def test_equal_rows_give_equal_results_and_shares_hold(spark):
    docs = spark.range(4000).select(F.col("id").alias("k"), F.lit("some words to cut in two places").alias("body"))
    made = fill_in_middle(docs.unionByName(docs), key="k", text="body", changed=50, suffix_first=80)
    assert made.distinct().count() == 4000
    forms = {r.form: r.n / 8000 for r in made.groupBy("infill.form").agg(F.count("*").alias("n")).collect()}
    assert abs(forms["plain"] - 0.5) < 0.04 and abs(forms["spm"] - 0.4) < 0.04 and abs(forms["psm"] - 0.1) < 0.03


def test_long_and_absent_texts(spark):
    long = "Word and " * 300_000
    made = fill_in_middle(spark.createDataFrame([(n, long) for n in range(6)], "doc_id long, text string"), changed=100)
    rows = made.select("infill.n", (restore(F.col("infill.output"), F.col("infill.form")) == F.col("text")).alias("same")).collect()
    assert all(r.n == 600_001 and r.same for r in rows)
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
