"""Products that the same customers order, to choose what to offer next.

Similarity is the share of common customers among those who have at least one of two products.  Customers with
few products are counted pair by pair.  A guest account or a reseller may have most of the catalogue, and its
pairs would outnumber all others, so such wide customers are counted by group: products that the same wide customers
have form a group, and any product shares equally many wide customers with each member.  Among members that it
shares no other customer with, those with the fewest customers are the most similar, so the first few
of a group are enough, and the result is still exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.sinks import save_table

# A customer with more different products than this is wide.  The result does not depend on it.
WIDE = 100
COMPANIONS = 5


def product_name(text: str):
    """A product's name in capitals and without outer spaces; NULL when nothing is left."""
    name = F.upper(F.trim(F.col(text)))
    return F.when(name != "", name)


def baskets_by_width(current: DataFrame, wide: int) -> DataFrame:
    """Every customer ``c`` and product ``p`` that they ordered, with ``wide`` true for a wide customer, else NULL."""
    owned = current.select(F.col("ID_CLIENTE").alias("c"), product_name("PRODUTO").alias("p")).where("c IS NOT NULL AND p IS NOT NULL").distinct()
    wide_ones = owned.groupBy("c").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > wide).select("c", F.lit(True).alias("wide"))
    return owned.join(wide_ones, "c", "left")


def product_companions(current: DataFrame, folder: str, wide: int = WIDE, top: int = COMPANIONS) -> DataFrame:
    """The ``top`` products most similar to each product: ``produto``, ``companheiro``, ``posicao``, ``comuns``, ``semelhanca``.

    ``current`` has one row per order.  Ties go to the companion first in binary order.  A product whose
    customers have nothing else is left out.  Tables that several steps read are written to the new folder ``folder`` first.
    """
    def saved(df: DataFrame, name: str) -> DataFrame:
        save_table(df, f"{folder}/{name}", "error")
        return current.sparkSession.read.parquet(f"{folder}/{name}")

    owned = saved(baskets_by_width(current, wide), "owned")
    of_wide = owned.where("wide").select("c", "p")

    group = F.sha2(F.array_join(F.array_sort(F.collect_list(F.when(F.col("wide"), F.col("c").cast("string")))), ","), 256)
    products = saved(owned.groupBy("p").agg(F.count(F.lit(1)).alias("buyers"), group.alias("g")), "products")
    group_owners = of_wide.join(products, "p").select("c", "g").distinct()
    shared = saved(of_wide.join(group_owners, "c").groupBy("p", "g").agg(F.count(F.lit(1)).alias("by_wide")), "shared")

    baskets = owned.where("wide IS NULL").groupBy("c").agg(F.collect_list("p").alias("ps")).where(F.size("ps") > 1)
    pairs = baskets.select(F.explode("ps").alias("p"), "ps").select("p", F.explode("ps").alias("q")).where("p <> q")
    counted = pairs.groupBy("p", "q").agg(F.count(F.lit(1)).alias("by_others"))
    # One more than needed, since a product may stand in its own group.
    place = F.row_number().over(Window.partitionBy("g").orderBy("buyers", "p"))
    first = products.withColumn("place", place).where(F.col("place") <= top + 1).select("g", F.col("p").alias("q"))
    likely = shared.join(first, "g").where("p <> q").select("p", "q", F.lit(0).cast("long").alias("by_others"))

    candidates = counted.unionByName(likely).groupBy("p", "q").agg(F.sum("by_others").alias("by_others"))
    candidates = candidates.join(products.select(F.col("p").alias("q"), F.col("buyers").alias("q_buyers"), "g"), "q")
    candidates = candidates.join(shared, ["p", "g"], "left").join(products.select("p", "buyers"), "p")
    common = F.col("by_others") + F.coalesce("by_wide", F.lit(0))
    scored = candidates.select("p", "q", common.alias("comuns"), (common / (F.col("buyers") + F.col("q_buyers") - common)).alias("semelhanca"))
    ranked = scored.withColumn("posicao", F.row_number().over(Window.partitionBy("p").orderBy(F.desc("semelhanca"), "q"))).where(F.col("posicao") <= top)
    return ranked.select(F.col("p").alias("produto"), F.col("q").alias("companheiro"), "posicao", "comuns", "semelhanca")
