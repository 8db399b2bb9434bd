"""Spark queries against their DuckDB reference SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tillroll.plans import queries as q
from tillroll.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    "normalize_columns": q.normalize_columns,
    "drop_unused_columns": q.drop_unused_columns,
    "null_fractions": q.null_fractions,
    "ingest_manifest": q.ingest_manifest,
    "duplicate_report": q.duplicate_report,
    "normalize_ean": q.normalize_ean,
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    cols, want = _duck(path, REFERENCE_SQL[name])
    got_df = QUERIES[name](spark, path)
    assert got_df.columns == cols
    got = Counter(tuple(_norm(v) for v in r) for r in got_df.collect())
    assert got == Counter(tuple(_norm(v) for v in r) for r in want)


def test_shop_slot_kpis_against_brute_force(spark, small_dir):
    """Per (shop, slot) basket KPIs recomputed in plain Python from the typed lines."""
    from collections import defaultdict
    rows = q._typed(spark, small_dir).select("sklep_id", "basket_id", "slot_id", "line_value_gross", "qty").collect()
    baskets = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in rows:
        if r.sklep_id is None or r.basket_id is None or r.slot_id is None:
            continue
        b = baskets[(r.sklep_id, r.basket_id, r.slot_id)]
        b[0] += r.line_value_gross or 0
        b[1] += r.qty or 0
    groups = defaultdict(list)
    for (shop, _, slot), (value, items) in baskets.items():
        groups[(shop, slot)].append((value, items))
    want = {k: (len(v), float(sum(x for x, _ in v)) / len(v), float(sum(y for _, y in v)) / len(v))
            for k, v in groups.items()}
    got = {(r.shop_id, r.slot_id): (r.receipts, r.avg_basket_value, r.avg_items_per_receipt)
           for r in q.shop_slot_kpis(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, (n, value, items) in want.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(value, abs=1e-6)  # decimal averages keep 7 places
        assert got[k][2] == pytest.approx(items, abs=1e-6)
