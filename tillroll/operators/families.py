"""Product families: groups of products that are bought together.

The affinity pairs form a graph whose edges weigh as many baskets as the pair
shares.  Families are the groups of that graph with high modularity: more weight
inside them than their products' weights alone would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored

# A family joins its best partner only if that gains at least this share of the
# partner's own best merge; lower values need fewer rounds but merge more loosely.
JOIN_SHARE = 0.3


def _both_ways(affinity: DataFrame) -> DataFrame:
    """Each pair seen from both of its products."""
    ends = F.explode(
        F.array(
            F.struct(F.col("antecedent").alias("a"), F.col("antecedent_desc").alias("description"), F.col("consequent").alias("b")),
            F.struct(F.col("consequent").alias("a"), F.col("consequent_desc").alias("description"), F.col("antecedent").alias("b")),
        )
    )
    return affinity.select(ends.alias("end"), "pair_baskets").select("end.*", F.col("pair_baskets").alias("weight"))


def _merges(products: DataFrame, edges: DataFrame, total: int) -> DataFrame:
    """Which family (``a``) joins which (``into``) in this round.

    Two families that are each other's best partner merge, and others whose best
    partner is the first of such two join them.  None is both joined and joining.
    """
    weights = products.groupBy("family").agg(F.sum("weight").alias("weight"))
    share = lambda end: weights.select(F.col("family").alias(end), (F.col("weight") / F.lit(float(total))).alias(f"share_{end}"))
    gain = F.col("weight") / F.lit(float(total)) - F.col("share_a") * F.col("share_b")
    gains = edges.join(share("a"), "a").join(share("b"), "b").select("a", "b", gain.alias("gain")).where("gain > 0")
    # Ties go to the pair of codes, so both ends of a pair rank it alike.
    best = F.max(F.struct("gain", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))).alias("best")
    chosen = stored(
        gains.groupBy("a").agg(best).select("a", "best.gain", F.when(F.col("a") == F.col("best.low"), F.col("best.high")).otherwise(F.col("best.low")).alias("b"))
    )
    partner = chosen.select(F.col("a").alias("b"), F.col("b").alias("back"), F.col("gain").alias("partner_gain"))
    centres = chosen.join(partner, "b").where("back = a AND a < b").select("a", "gain")
    joining = chosen.join(centres, "a", "left_anti").join(centres.select(F.col("a").alias("b"), F.col("gain").alias("centre_gain")), "b")
    return joining.where(F.col("gain") >= JOIN_SHARE * F.col("centre_gain")).select("a", F.col("b").alias("into"))


def _moved(table: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """``table`` with the families in ``column`` replaced by those they joined."""
    renamed = merges.withColumnRenamed("a", column)
    return table.join(renamed, column, "left").withColumn(column, F.coalesce("into", column)).drop("into")


def product_families(affinity: DataFrame) -> DataFrame:
    """One row per product of ``affinity`` (a stored table) with its family.

    Every product starts alone.  In each round families merge along the pairs that
    raise modularity most, many at once, until no merge raises it.  A family is
    therefore always connected by its own pairs, and the order of rows doesn't matter.
    ``family`` is its smallest stock code.
    """
    pairs = _both_ways(affinity)
    products = stored(
        pairs.groupBy("a").agg(F.min("description").alias("description"), F.sum("weight").alias("weight")).withColumn("family", F.col("a")).withColumnRenamed("a", "stock_code")
    )
    edges = pairs.select("a", "b", "weight")
    total = products.agg(F.sum("weight")).first()[0]
    while total:
        merges = stored(_merges(products, edges, total))
        if merges.isEmpty():
            break
        products = stored(_moved(products, "family", merges))
        edges = _moved(_moved(edges, "a", merges), "b", merges).where("a <> b")
        edges = stored(edges.groupBy("a", "b").agg(F.sum("weight").alias("weight")))
    families = products.groupBy("family").agg(F.min("stock_code").alias("first"), F.count(F.lit(1)).alias("n_products"))
    return products.join(families, "family").select("stock_code", "description", F.col("first").alias("family"), "n_products")
