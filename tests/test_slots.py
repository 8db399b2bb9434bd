"""Day-part slots against a per-row loop over the schedule, on the odd table copy."""

from __future__ import annotations

import os

from tillroll.operators import clean
from tillroll.plans import queries as q
from tillroll.sources.tables import read_table


def _first_range(ranges, minute):
    for sid, label, start, end in ranges:
        if clean_minutes(start) <= minute < clean_minutes(end):
            return sid, label
    return None, None


def clean_minutes(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 60 + int(m)


def test_main_slots_follow_first_matching_range(spark, odd_dir):
    ranges = clean.slot_ranges(read_table(spark, odd_dir, "slot_schedules"), "main")
    rows = q.assign_slots(spark, odd_dir).select("ts_local", "slot_id", "slot_label").collect()
    assert rows
    for r in rows:
        want = (None, None) if r.ts_local is None else _first_range(ranges, r.ts_local.hour * 60 + r.ts_local.minute)
        assert (r.slot_id, r.slot_label) == want


def test_minute_dimension_has_every_minute(spark, odd_dir):
    ranges = clean.slot_ranges(read_table(spark, odd_dir, "slot_schedules"), "main")
    dim = {r._minute: r.slot_id for r in clean.minute_slots(spark, ranges).collect()}
    assert sorted(dim) == list(range(1440))
    for minute, sid in dim.items():
        assert sid == _first_range(ranges, minute)[0]


def test_slot_lines_keep_row_count(spark, odd_dir):
    raw = read_table(spark, odd_dir, "receipt_lines")
    assert q.assign_slots(spark, odd_dir).count() == raw.count()
    assert os.path.isdir(odd_dir)


def test_the_first_of_many_ranges_wins(spark):
    rows = [("main", i, f"slot {i}", f"{(i * 7) % 24:02d}:{i % 60:02d}", f"{(i * 7) % 24 + 1:02d}:{i % 60:02d}", i) for i in range(20_000)]
    rows += [("main", -1, "all", "00:00", "24:00", 15_000), ("main", -2, "never", "10:00", "10:00", -5), ("other", -3, "other", "00:00", "24:00", -9)]
    table = spark.createDataFrame(rows, "schedule string, slot_id int, label string, start_time string, end_time string, range_ord int")
    in_order = [r[1:5] for r in sorted(rows, key=lambda r: r[5]) if r[0] == "main"]
    found = {r._minute: r.slot_id for r in clean.minute_slots(spark, clean.slot_ranges(table.repartition(4), "main")).collect()}
    assert found == {minute: _first_range(in_order, minute)[0] for minute in range(1440)}
