"""One register of products: barcodes and name spellings that occur together belong to the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.session import store


def product_register(rows: DataFrame) -> DataFrame:
    """(kind, key, product, product_keys) for every barcode and name of ``rows`` (``ean_key``, ``name_key``).

    Keys on one row belong together, and so do keys that a chain of rows links. ``product`` is the name on the most rows, the first
    by code points on a tie, and null for barcodes that never stand beside a name. Empty keys count as null and link nothing.
    """
    ean, name = F.nullif("ean_key", F.lit("")), F.nullif("name_key", F.lit(""))
    pairs = store(rows.select(F.concat(F.lit("ean:"), ean).alias("ean"), F.concat(F.lit("name:"), name).alias("name"))
                  .groupBy("ean", "name").agg(F.count(F.lit(1)).alias("n")), "key-pairs")
    roots = connected_components(pairs.where("ean is not null and name is not null").select("ean", "name"))
    keys = pairs.select(F.explode(F.array("ean", "name")).alias("node"), "n").where("node is not null").groupBy("node").agg(F.sum("n").alias("n"))
    placed = store(keys.join(roots, "node", "left").select("node", "n", F.coalesce("root", "node").alias("root")), "placed-keys")
    spelled = F.when(F.col("node").startswith("name:"), F.struct((-F.col("n")).alias("n"), F.substring("node", 6, 1 << 30).alias("name")))
    products = placed.groupBy("root").agg(F.min(spelled)["name"].alias("product"), F.count(F.lit(1)).alias("product_keys"))
    return placed.join(products, "root").select(F.substring_index("node", ":", 1).alias("kind"), F.expr("substring(node, instr(node, ':') + 1)").alias("key"),
                                                "product", "product_keys")
