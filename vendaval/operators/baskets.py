"""Market basket analysis. An order's basket is its set of product names.

Counts are exact and include every order, regardless of size.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import running_sums
from vendaval.distributed.skew import lookup_join
from vendaval.frames import union_all
from vendaval.session import shuffle_partitions
from vendaval.sources.scratch import materialize

# Baskets with more products than this are split into blocks of about this size to generate pairs.
BLOCK_PRODUCTS = 256
# Number of low bits in a product code that flag which of the largest baskets contain the product.
MASK_BITS = 8


def compute_pair_affinity(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs found in at least `min_orders` baskets, with confidence and lift.

    Three optimizations limit skew from large baskets. Products below the minimum support are pruned
    first. Up to `min_orders` - 1 of the largest baskets are excluded from pair generation: a
    frequent pair must also occur in another basket, so it is generated there and then checked
    against the excluded baskets with a bitmask. Other large baskets are split into blocks that are
    paired in separate tasks. The masks are embedded in the product codes, so pairs below the
    minimum support are dropped before any are materialized or joined.
    """
    items, order_count = _basket_items(fact)
    large_baskets = materialize(
        items.groupBy("order_id").count().filter(F.col("count") > BLOCK_PRODUCTS)
    )
    largest_baskets = large_baskets.orderBy(F.desc("count")).take(
        min(min_orders - 1, MASK_BITS)
    )
    excluded_ids = [basket.order_id for basket in largest_baskets]
    products = materialize(
        _encode_products(_frequent_products(items, min_orders), items, excluded_ids)
    )
    encoded_items = lookup_join(
        items.filter(~F.col("order_id").isin(excluded_ids)), products, ["product_name"]
    )

    excluded_count = F.bit_count(
        F.col("a").bitwiseAND(F.col("b")).bitwiseAND((1 << MASK_BITS) - 1)
    )
    support_count = F.col("count") + excluded_count
    pairs = _count_pairs(
        materialize(encoded_items.select("order_id", "product")), large_baskets
    )
    pairs = pairs.filter(support_count >= min_orders)
    for side in "ab":
        product_counts = products.select("product", "product_name", "orders")
        lookup = product_counts.toDF(side, f"product_{side}", f"orders_{side}")
        pairs = lookup_join(materialize(pairs), lookup, [side])

    product_structs = [
        F.expr(f"struct(product_{side} AS name, orders_{side} AS orders)")
        for side in "ab"
    ]
    first = F.least(*product_structs)
    second = F.greatest(*product_structs)
    confidence = support_count / first["orders"]
    return pairs.select(
        first["name"].alias("product_a"),
        second["name"].alias("product_b"),
        support_count.alias("pair_orders"),
        first["orders"].alias("orders_a"),
        second["orders"].alias("orders_b"),
        confidence.alias("confidence_a_to_b"),
        (confidence * order_count / second["orders"]).alias("lift"),
    )


def find_frequent_itemsets(
    fact: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of two or more products in at least `min_orders` and `min_support` of baskets.

    Each pass extends only the frequent itemsets, by one product. Baskets are reduced to the codes
    of their frequent products, whose number `min_support` keeps small, and identical baskets are
    merged into one weighted row. Products are added in ascending order of frequency to minimize the
    candidates per itemset.
    """
    items, order_count = _basket_items(fact)
    threshold = max(min_orders, ceil(order_count * min_support))
    frequent = _frequent_products(items, threshold)
    sort_cols = ["orders", "product_name"]
    products = materialize(running_sums(frequent, [], sort_cols, {"product": F.lit(1)}))
    prefixes = (
        lookup_join(items, products, ["product_name"])
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(F.col("product").cast("int"))).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
        .withColumn("members", F.array().cast("array<int>"))
        .transform(_extend_itemsets)
        .transform(_prune_extension_candidates)
        .hint("rebalance")
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = _extend_itemsets(materialize(prefixes))
        counts = candidates.groupBy("members").agg(
            F.sum("baskets").alias("order_count")
        )
        levels.append(materialize(counts.filter(F.col("order_count") >= threshold)))
        frequent_candidates = lookup_join(
            candidates, levels[-1], ["members"], "left_semi"
        )
        prefixes = _prune_extension_candidates(frequent_candidates)
    members = union_all(levels).select(
        "*", F.explode(F.col("members").cast("array<long>")).alias("product")
    )
    return (
        lookup_join(members, products, ["product"])
        .groupBy("members", "order_count")
        .agg(F.sort_array(F.collect_list("product_name")).alias("products"))
        .select(
            "products",
            F.size("members").alias("set_size"),
            "order_count",
            (F.col("order_count") / order_count).alias("support"),
        )
    )


def _basket_items(fact: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (order, product) pairs and the number of orders."""
    items = materialize(fact.select("order_id", "product_name").distinct())
    return items, items.select("order_id").distinct().count()


def _frequent_products(items: DataFrame, min_orders: int) -> DataFrame:
    product_counts = items.groupBy("product_name").agg(F.count("*").alias("orders"))
    return product_counts.filter(F.col("orders") >= min_orders)


def _encode_products(
    products: DataFrame, items: DataFrame, order_ids: list[str]
) -> DataFrame:
    """Add a unique `product` code whose low bits flag which of `order_ids` contain the product."""
    position = F.array_position(
        F.lit(order_ids).cast("array<string>"), F.col("order_id")
    )
    item_bits = items.filter(F.col("order_id").isin(order_ids)).withColumn(
        "bit", position.cast("int") - 1
    )
    masks = item_bits.groupBy("product_name").agg(F.expr("bit_or(1L << bit) AS mask"))
    code = F.monotonically_increasing_id() * (1 << MASK_BITS) + F.coalesce(
        "mask", F.lit(0)
    )
    return (
        products.join(masks, "product_name", "left")
        .withColumn("product", code)
        .drop("mask")
    )


def _count_pairs(encoded_items: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each pair of product codes `a` < `b`.

    Each unit of work pairs one block of a basket with itself or with one other block.
    """
    block_count = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_PRODUCTS).alias("blocks")
    block = F.col("block")
    other_block = F.col("partner")
    blocks = materialize(
        lookup_join(encoded_items, large_baskets, ["order_id"], "left")
        .groupBy(
            "order_id",
            block_count,
            F.pmod(F.hash("product"), block_count).alias("block"),
        )
        .agg(F.collect_list("product").alias("products"))
        .filter((F.size("products") > 1) | (F.col("blocks") > 1))
    )
    within_block_pairs = blocks.select(
        "products", F.posexplode("products").alias("index", "one")
    ).select("one", F.explode(F.slice("products", 1, F.col("index"))).alias("other"))
    block_pairs = blocks.filter(F.col("blocks") > 1).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    join_keys = ["order_id", "low", "high"]
    lower = block_pairs.filter(block < other_block).select(
        "order_id", block, other_block, "products"
    )
    upper = block_pairs.filter(block > other_block).select(
        "order_id", other_block, block, "products"
    )
    cross_block_pairs = (
        lower.toDF(*join_keys, "ones")
        .repartition(shuffle_partitions(encoded_items.sparkSession), *join_keys)
        .join(upper.toDF(*join_keys, "others"), join_keys)
        .select(F.explode("ones").alias("one"), "others")
        .select("one", F.explode("others").alias("other"))
    )
    pair = (F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
    return within_block_pairs.union(cross_block_pairs).groupBy(*pair).count()


def _extend_itemsets(sets: DataFrame) -> DataFrame:
    extended = sets.select("*", F.posexplode("rest").alias("index", "added"))
    return extended.withColumn("members", F.array_append("members", F.col("added")))


def _prune_extension_candidates(extended: DataFrame) -> DataFrame:
    suffix = F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest")
    return extended.select("members", suffix, "baskets").filter(F.size("rest") > 0)
