"""Hilbert shards and the source mix against their definitions."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import mixing, sharding
from tillroll.llm.numbering import number_rows

SCHEMA = "doc_id long, source string, n_chars long, shard string"


def rows(n):
    return [(i, None if i % 17 == 0 else f"src{i % 5 if i % 3 else 0}", None if i % 13 == 0 else i * 37 % 101, "old") for i in range(n)]


def test_curve_visits_every_cell_in_single_steps(spark):
    for n, bits in ((2, 3), (3, 2), (1, 3)):
        names = [f"x{i}" for i in range(n)]
        points = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=n)), ", ".join(f"{x} int" for x in names))
        found = sharding.with_hilbert_index(points, names, bits, "h").collect()
        order = [r[:n] for r in sorted(found, key=lambda r: r.h)]
        assert sorted(r.h for r in found) == list(range(1 << bits * n))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(order, order[1:]))


def test_shards_are_even_gapless_and_close(spark):
    df = spark.createDataFrame(rows(503), SCHEMA)
    found = sharding.hilbert_shards(df, ["source", "n_chars"], ["doc_id"], 24).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r)
    assert sorted(r.doc_id for r in found) == list(range(503)) and sorted(slots) == list(range(24))
    assert {len(s) for s in slots.values()} == {20, 21}
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in slots.values())
    assert sum(len({r.source for r in s}) for s in slots.values()) < 24 * 6 / 2     # a filter on source skips most shards


def test_texts_that_differ_at_the_end_have_their_own_steps(spark):
    names = ["crawl-2024-10", "crawl-2024-11", "crawl-2024-12", "wiki", None]
    df = spark.createDataFrame([(i, names[i % 5], i) for i in range(500)], SCHEMA.replace(", shard string", ""))
    steps = df.select("source", sharding.quantised(df, ["source"])[0].alias("step")).distinct().collect()
    found = {r.source: r.step for r in steps}
    assert len(steps) == 5 and [found[s] for s in names[:4]] == [0, 1, 2, 3] and found[None] == 0


def test_few_equal_and_no_rows(spark):
    few = sharding.hilbert_shards(spark.createDataFrame(rows(5), SCHEMA), ["source", "n_chars"], ["doc_id"], 24).collect()
    assert len({r.shard for r in few}) == 5 and {r.slot for r in few} == {0}
    same = spark.createDataFrame([(1, None, None, None)] * 48, SCHEMA)
    assert set(Counter(r.shard for r in sharding.hilbert_shards(same, ["source", "n_chars"], ["doc_id"], 24).collect()).values()) == {2}
    assert sharding.hilbert_shards(same.limit(0), ["source", "n_chars"], ["doc_id"], 24).count() == 0


def test_written_shards_read_back(spark, tmp_path):
    df = sharding.hilbert_shards(spark.createDataFrame(rows(100), SCHEMA), ["source", "n_chars"], ["doc_id"], 4)
    sharding.write_shards(df, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, back.select(df.columns).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_numbers_have_no_gaps(spark):
    df = spark.range(400).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("g"))
    for parts in (1, 7, 1024):
        groups = defaultdict(list)
        for r in number_rows(df, "g", ["id"], "n", parts).collect():
            groups[r.g].append(r.n)
        assert all(sorted(n) == list(range(len(n))) for n in groups.values()) and len(groups["hot"]) == 134


def test_each_source_stays_within_a_block_of_its_share(spark):
    sizes = {"a": 600, "b": 350, "c": 90, None: 260}
    docs = spark.createDataFrame([(i, s, 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))],
                                 "doc_id long, source string, mix int")
    targets = {"a": 0.5, "b": 0.25, "c": 0.05, None: 0.2}
    weights = spark.createDataFrame(list(targets.items()), "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, ["doc_id"], block_rows=5, period=400).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(1300))
    blocks = {r.mix.slot: r for r in mixed}
    assert all(r.mix.release <= r.mix.slot < r.mix.deadline for r in mixed)
    assert len({(r.mix.slot, r.mix.row) for r in mixed}) == 1300
    done = Counter()
    for slot in range(min(max(s for s, r in blocks.items() if r.source == name) for name in sizes)):
        done[blocks[slot].source] += 1
        assert all(abs(done[s] - w * (slot + 1)) < 1 for s, w in targets.items())


def test_skewed_weights_hold_over_many_periods(spark):
    targets = {"s0": 0.5, **{f"s{i}": 0.5 * i / 190 for i in range(1, 20)}}
    names = [s for s, w in targets.items() for _ in range(round(11_400 * w))]
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, source string")
    weights = spark.createDataFrame(list(targets.items()), "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, ["doc_id"], block_rows=1, period=100).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(11_400)) and len({r.mix.slot for r in mixed}) == 11_400
    assert all(r.mix.release <= r.mix.slot < r.mix.deadline for r in mixed)
    runs, done = {r.mix.slot: r.source for r in mixed}, Counter()
    first_end = min(max(slot for slot, s in runs.items() if s == name) for name in targets)
    assert first_end > 10_000
    for slot in range(first_end):
        done[runs[slot]] += 1
        assert all(abs(done[s] - w * (slot + 1)) < 1 for s, w in targets.items())


def test_mix_is_stored_in_order_and_keeps_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(i % 40, f"s{i % 3}") for i in range(80)], "doc_id long, source string")
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(docs), ["doc_id"], block_rows=2)
    assert sorted(mixing.in_mixed_order(mixed).collect()) == sorted(docs.collect())
    none = docs.limit(0)
    assert mixing.mix_sources(none, mixing.tempered_weights(none), ["doc_id"]).count() == 0


def test_every_shard_of_the_corpus_reads_in_the_target_mix(spark):
    sizes = {"a": 6400, "b": 1600}      # square roots 80 and 40: two thirds and one third
    names = [s for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, s, f"l{i % 3}", i * 37 % 1009) for i, s in enumerate(names)],
                                 "doc_id long, source string, lang string, n_chars long")
    mixed = corpus_pipeline.order_by_target_mix(spark, docs, "")
    found = corpus_pipeline.assign_shards(spark, mixed, "")
    assert set(found.columns) == {*docs.columns, "shard", "slot"}
    shards, place = defaultdict(list), {r.doc_id: (r.mix.slot, r.mix.row) for r in mixed.collect()}
    for r in sorted(found.collect(), key=lambda r: r.slot):
        shards[r.shard].append(r)
    assert sum(map(len, shards.values())) == 8000 and len(shards) == corpus_pipeline.SHARDS
    for rows_of_shard in shards.values():
        assert [r.slot for r in rows_of_shard] == list(range(len(rows_of_shard)))
        places = [place[r.doc_id] for r in rows_of_shard]
        assert places == sorted(places)
        start = Counter(r.source for r in rows_of_shard[:150])
        assert 0.5 < start["a"] / 150 < 0.83
