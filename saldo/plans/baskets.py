"""What customers buy together: frequent product sets and recommendations.

A customer's basket is the set of products, by normalised name, in all of their
sales.  The empty name is a product; sales without a product or a customer
don't count, and amounts and repeated sales don't matter.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.operators.sequence import sequential_index
from saldo.plans.sales import spelling_dictionary
from saldo.session import materialize, passing_tables
from saldo.tables import read_table

MIN_SHARE = 0.1     # share of the customers that a frequent set reaches

RANKS = 10          # recommendations for each customer
TASTE_BASKET = 100  # products of a basket that still tells a taste
SURPRISE = 4.0      # standard deviations above chance that make two products related
ROUNDING = 1e-9     # more than sums of affinities are off by


def basket_items(ventas: DataFrame) -> DataFrame:
    """``cliente_id, producto_norm``, each pair once."""
    bought = ventas.where("cliente_id IS NOT NULL AND producto IS NOT NULL").select(
        "cliente_id", "producto").distinct()
    return (bought.join(spelling_dictionary(bought), "producto")
            .select("cliente_id", "producto_norm").distinct())


# ------------------------------------------------------ frequent sets

def frequent_product_sets(ventas: DataFrame, min_share: float = MIN_SHARE
                          ) -> DataFrame:
    """Every set of two or more products that at least ``min_share`` of the
    customers have all bought.

    Only products that are frequent by themselves can be in such a set, so
    baskets are reduced to those first: on average a basket has at most
    1 / ``min_share`` times as many of them as products.  Returns ``products``
    (sorted), ``customers``, ``share`` and ``lift``, the share against what it
    would be if customers chose each product independently.
    """
    items = materialize(basket_items(ventas), "basket_items")
    n = items.select("cliente_id").distinct().count()
    # A share of exactly the bound counts, whatever the rounding.
    enough = F.col("customers") >= F.lit(min_share * n * (1 - 1e-12))
    single = materialize(items.groupBy("producto_norm").agg(
        F.count(F.lit(1)).alias("customers")).where(enough), "frequent_products")
    baskets = (items.join(single.select("producto_norm"), "producto_norm")
               .groupBy("cliente_id").agg(F.collect_list("producto_norm").alias("items")))
    rows = max(baskets.count(), 1)
    support = min(1.0, max(0.0, (min_share * n - 0.5) / rows))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    sets = (found.where(F.size("items") > 1)
            .select(F.array_sort("items").alias("products"), F.col("freq").alias("customers"))
            .where(enough))
    alone = single.select("producto_norm", (F.col("customers") / n).alias("alone"))
    return (sets.withColumn("producto_norm", F.explode("products"))
            .join(alone, "producto_norm").groupBy("products", "customers")
            .agg(F.product("alone").alias("chance"))
            .select("products", "customers", (F.col("customers") / n).alias("share"),
                    (F.col("customers") / n / F.col("chance")).alias("lift")))


# ------------------------------------------------------ recommendations

def hide_one_product(items: DataFrame) -> DataFrame:
    """``cliente_id, hidden, kept``: of each customer with k >= 2 products, in
    order of their names, the one at place ``cliente_id`` modulo k, and the others."""
    baskets = items.groupBy("cliente_id").agg(
        F.array_sort(F.collect_list("producto_norm")).alias("all")).where(F.size("all") > 1)
    place = F.pmod("cliente_id", F.size("all")).cast("int")
    return baskets.select(
        "cliente_id", F.get("all", place).alias("hidden"),
        F.filter("all", lambda x, i: i != place).alias("kept"))


def related_products(baskets: DataFrame, popularity: DataFrame) -> DataFrame:
    """``place, other, affinity``: products bought together more often than
    chance explains, by their places in the order of popularity.

    ``baskets`` has ``places``, the products of each customer.  Customers who buy
    much buy more of everything, so what chance explains grows with the products
    in a basket times the others beside them.  Baskets of over TASTE_BASKET
    products hold nearly everything and tell no taste.
    """
    size = F.size("places").cast("double")
    tellers = baskets.where(size <= TASTE_BASKET)
    beside, bought = tellers.agg(F.sum(size * (size - 1)), F.sum(size)).first()
    together = (tellers.select(F.explode("places").alias("place"), "places")
                .select("place", F.explode("places").alias("other"))
                .where("place <> other").groupBy("place", "other")
                .agg(F.count(F.lit(1)).alias("both")))
    buyers = popularity.select("place", "buyers")
    chance = (F.col("a.buyers") * F.col("b.buyers")
              * F.lit((beside or 0.0) / (bought or 1.0) ** 2))
    return (together.alias("t").join(buyers.alias("a"), "place")
            .join(buyers.alias("b"), F.col("other") == F.col("b.place"))
            .where(F.col("both") - chance > SURPRISE * F.sqrt(chance + 1))
            .select("t.place", "other", F.log((F.col("both") + 1) / (chance + 1))
                    .alias("affinity")))


def competing_products(baskets: DataFrame, popularity: DataFrame, related: DataFrame
                       ) -> DataFrame:
    """``cliente_id, place, affinity``: the ten most popular products that each
    customer lacks, and what their own products add to those related to them.

    A related product that can't outdo the ten, even if it went with all that the
    customer has, is left out; ``reach`` is the best score it can have.
    """
    last = F.least(F.size("places") + RANKS, F.lit(popularity.count())).cast("long")
    lacked = baskets.withColumn("popular", F.array_except(
        F.sequence(F.lit(1).cast("long"), last), "places"))
    tenth = popularity.select(F.col("place").alias("tenth"), F.log("buyers").alias("to_beat"))
    # All rows of a customer stay in one part from here on.
    customers = (lacked.withColumn("tenth", F.get("popular", F.lit(RANKS - 1)))
                 .join(tenth, "tenth", "left").drop("tenth").repartition("cliente_id"))
    popular = customers.select("cliente_id", F.explode(F.slice("popular", 1, RANKS))
                               .alias("place"), F.lit(0.0).alias("affinity"))
    competing = (customers.select("cliente_id", "to_beat", "places",
                                  F.explode("places").alias("place"))
                 .join(related, "place")
                 .where(F.col("to_beat").isNull() | (F.col("reach") >= F.col("to_beat")))
                 .where(~F.array_contains("places", F.col("other")))
                 .select("cliente_id", F.col("other").alias("place"),
                         F.col("affinity") / F.size("places")))
    return popular.union(competing)


def customer_product_recommendations(ventas: DataFrame) -> DataFrame:
    """Ten products for each customer that they haven't bought, best first.

    One product of each customer is hidden (``hidden``) and never learned from.
    Products compete by their number of buyers, raised by how strongly they go
    with what the customer has on average.  A customer's related products compete
    with the ten most popular ones they lack, so that there are ten while that
    many products exist.  Returns ``cliente_id, rank, producto_norm, hidden``.
    """
    with passing_tables(ventas.sparkSession):
        held = materialize(hide_one_product(basket_items(ventas)), "held_baskets", keep=True)
        counts = held.select(F.explode("kept").alias("producto_norm")).groupBy(
            "producto_norm").agg(F.count(F.lit(1)).alias("buyers"))
        popularity = materialize(sequential_index(
            counts, [F.desc("buyers"), F.asc("producto_norm")], name="place"),
            "popularity", keep=True)
        placed = held.select("cliente_id", F.explode("kept").alias("producto_norm")).join(
            popularity, "producto_norm")
        baskets = materialize(placed.groupBy("cliente_id").agg(
            F.collect_list("place").alias("places")), "placed_baskets", keep=True)
        # The best score that a product can reach with any customer.
        most = F.max("affinity").over(Window.partitionBy("other"))
        related = materialize(related_products(baskets, popularity).withColumn("most", most)
                              .join(popularity.select(F.col("place").alias("other"), "buyers"),
                                    "other")
                              .select("place", "other", "affinity", (F.log("buyers") + F.col(
                                  "most") + ROUNDING).alias("reach")),
                              "related_products", keep=True)

    scored = (competing_products(baskets, popularity, related).groupBy("cliente_id", "place")
              .agg(F.sum("affinity").alias("affinity")).join(popularity, "place"))
    best = Window.partitionBy("cliente_id").orderBy(
        F.desc(F.log("buyers") + F.col("affinity")), "place")
    return (scored.withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= RANKS)
            .join(held.select("cliente_id", "hidden"), "cliente_id")
            .select("cliente_id", "rank", "producto_norm", "hidden"))


# ------------------------------------------------------ table bindings

def frequent_product_sets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_product_sets(read_table(spark, data_dir, "ventas"))


def customer_product_recommendations_query(spark: SparkSession, data_dir: str
                                           ) -> DataFrame:
    return customer_product_recommendations(read_table(spark, data_dir, "ventas"))
