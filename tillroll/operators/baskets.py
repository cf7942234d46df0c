"""Market-basket analysis: item support, pair counts, affinity rules,
recommendations and cross-sell opportunity.

A basket is one invoice; its items are its distinct stock codes (exact,
case-sensitive).  ``N`` is the number of baskets, ``n_a`` the baskets
holding item a and ``n_ac`` those holding both a and c.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money_units, round_half_away, sum_units
from ..sources.tables import broadcast_if_small, parallelism, stored

# Partners that an item is sent on with at once when pairs are counted, so that a row
# stays small however large its basket is.
PAIR_CHUNK_ITEMS = 64


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (invoice_no, stock_code): quantity and repeated lines are ignored."""
    return lines.select("invoice_no", "stock_code").distinct()


def basket_items(lines: DataFrame) -> DataFrame:
    """One row per (invoice, product) with the line statistics the product marts need.

    Support, labels, mean prices, the basket total and the pairs are all
    derived from this one aggregate, so the lines are scanned and shuffled
    once per job.

    Lines seldom repeat a product within an invoice, so summing them up before the
    shuffle would only sort them all in the tasks that read them.
    """
    return lines.repartition("invoice_no", "stock_code").groupBy("invoice_no", "stock_code").agg(
        F.min("description").alias("_desc"),
        F.sum(money_units(F.col("unit_price"))).alias("_price_units"),
        F.count(F.lit(1)).alias("_lines"),
    )


def product_stats(items: DataFrame) -> DataFrame:
    """Per product: baskets holding it, smallest label and unweighted mean line price.

    Items are counted per label first: a product has few, and no task sorts its items for the smallest.
    """
    labels = items.groupBy("stock_code", "_desc").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_price_units").alias("_price_units"), F.sum("_lines").alias("_lines")
    )
    return labels.groupBy("stock_code").agg(
        F.sum("_n").cast("long").alias("n_baskets"),
        F.min("_desc").alias("description"),
        (sum_units(F.col("_price_units")) / F.sum("_lines")).alias("avg_unit_price"),
    )


def basket_total(lines: DataFrame) -> DataFrame:
    """One row: ``total_baskets``, the number of distinct invoices."""
    return lines.agg(F.count_distinct("invoice_no").cast("long").alias("total_baskets"))


def _total_from_items(items: DataFrame) -> DataFrame:
    # A basket's items are brought together first, or each task would hold nearly all invoice numbers.
    return basket_total(items.select("invoice_no").repartition("invoice_no"))


def item_support(lines: DataFrame) -> DataFrame:
    """Baskets holding each product, with the total basket count on every row.

    The total is a one-row aggregate, attached by a broadcast cross join.
    """
    items = basket_items(lines)
    return (
        product_stats(items)
        .crossJoin(F.broadcast(_total_from_items(items)))
        .select("stock_code", "n_baskets", "total_baskets")
    )


def product_catalog(lines: DataFrame) -> DataFrame:
    """One label (smallest non-NULL description) and the unweighted mean price per product.

    The mean is an exact fixed-point sum over the line count, so it does not
    depend on row order.
    """
    return product_stats(basket_items(lines)).select("stock_code", "description", "avg_unit_price")


def _frequent_items(items: DataFrame, stats: DataFrame, min_baskets: int) -> DataFrame:
    """Basket items whose product is in at least ``min_baskets`` baskets.

    A pair can never be in more baskets than either of its items, so items
    below the threshold cannot be part of a kept pair (Agrawal and Srikant,
    1994); dropping them first loses nothing.
    """
    pairs_input = items.select("invoice_no", "stock_code")
    if min_baskets <= 1:
        return pairs_input
    frequent = stats.where(F.col("n_baskets") >= min_baskets).select("stock_code")
    return pairs_input.join(frequent, "stock_code", "left_semi")


def numbered_products(stats: DataFrame) -> DataFrame:
    """``stock_code`` and its number ``_no``, from the product in the fewest baskets on.

    The window runs over one row per product, never over lines or baskets.
    """
    return stats.select("stock_code", F.row_number().over(Window.orderBy("n_baskets", "stock_code")).alias("_no"))


def shared_baskets(items: DataFrame, products: DataFrame, chunk_items: int = PAIR_CHUNK_ITEMS, new: str | None = None) -> DataFrame:
    """Baskets that hold both products, per pair of numbers ``_a`` and ``_c``.

    ``items`` has one row per (invoice_no, stock_code), ``products`` are
    ``numbered_products``; items of other products are left out.  With ``new``, a boolean
    column of the items, only pairs with at least one new item count, and a
    pair can have two rows, one per order of its numbers.

    Each item is sent to the task of its own product, together with the items of
    its basket that follow it, ``chunk_items`` at a time.  A task so holds the counts of its
    own products only, and every pair is counted where it arrives.  Items follow one
    another from the rarest product on: a very common one is mostly sent along with
    others and seldom has to receive, and no basket is counted in a single task.
    """
    is_new = F.col(new) if new else F.lit(True)
    numbered = items.where(F.col("invoice_no").isNotNull()).join(products, "stock_code").select("invoice_no", "_no", is_new.alias("_new"))
    first = F.sort_array(F.collect_list(F.when(F.col("_new"), F.col("_no"))))
    rest = F.collect_list(F.when(~F.col("_new"), F.col("_no"))) if new else F.array().cast("array<int>")
    held = numbered.groupBy("invoice_no").agg(first.alias("_first"), rest.alias("_rest"))
    held = held.select(F.size("_first").alias("_n_first"), F.concat("_first", "_rest").alias("_held"))
    n = F.size("_held")
    senders = held.where((n > 1) & (F.col("_n_first") > 0)).select(
        "_held", F.explode(F.sequence(F.lit(1), F.least(F.col("_n_first"), n - 1))).alias("_at")
    )
    parts = senders.select("_held", "_at", F.explode(F.sequence(F.col("_at") + 1, n, F.lit(chunk_items))).alias("_from"))
    sent = parts.select(F.element_at("_held", F.col("_at")).alias("_a"), F.slice("_held", F.col("_from"), F.lit(chunk_items)).alias("_partners"))
    pairs = sent.repartition("_a").select("_a", F.explode("_partners").alias("_c"))
    return pairs.groupBy("_a", "_c").agg(F.count(F.lit(1)).cast("long").alias("pair_baskets"))


def named_pairs(counts: DataFrame, products: DataFrame) -> DataFrame:
    """``shared_baskets`` by stock code; ``antecedent`` is the smaller code in binary string order."""
    one = products.select(F.col("_no").alias("_a"), F.col("stock_code").alias("_code_a"))
    other = products.select(F.col("_no").alias("_c"), F.col("stock_code").alias("_code_c"))
    return counts.join(one, "_a").join(other, "_c").select(
        F.least("_code_a", "_code_c").alias("antecedent"), F.greatest("_code_a", "_code_c").alias("consequent"), "pair_baskets"
    )


def pair_counts(lines: DataFrame, min_pair_baskets: int = 25, chunk_items: int = PAIR_CHUNK_ITEMS) -> DataFrame:
    """Baskets shared by each unordered product pair, kept at or above a threshold.

    ``antecedent`` is the smaller code in binary string order.  Every pair of
    a basket counts, however large the basket (see ``shared_baskets`` for how
    the pairs are spread over tasks).
    """
    return pairs_from_items(basket_items(lines), min_pair_baskets, chunk_items)


def pairs_from_items(items: DataFrame, min_pair_baskets: int = 25, chunk_items: int = PAIR_CHUNK_ITEMS) -> DataFrame:
    """``pair_counts`` from the per-(invoice, product) table of ``basket_items``."""
    return _pair_counts(items, stored(product_stats(items)), min_pair_baskets, chunk_items)


def _pair_counts(items: DataFrame, stats: DataFrame, min_pair_baskets: int, chunk_items: int = PAIR_CHUNK_ITEMS) -> DataFrame:
    """Pairs in at least ``min_pair_baskets`` baskets; ``stats`` is a stored table of ``product_stats``.

    A pair can never be in more baskets than either of its items, so products
    below the threshold cannot be part of a kept pair (Agrawal and Srikant,
    1994); leaving them out first loses nothing.
    """
    products = stored(numbered_products(stats.where(F.col("n_baskets") >= min_pair_baskets)))
    counts = shared_baskets(items, products, chunk_items)
    return named_pairs(counts.where(F.col("pair_baskets") >= min_pair_baskets), products)


def product_affinity(lines: DataFrame, min_pair_baskets: int = 25, min_lift: float = 1.0) -> DataFrame:
    """Association rules with support, confidence and lift, kept when rounded lift > ``min_lift``.

    support = n_ac/N (4 places), confidence = n_ac/n_a (3 places),
    lift = (n_ac/n_a)/(n_c/N) (2 places); the threshold applies to the
    rounded lift, so 1.004 is dropped.
    """
    return affinity_from_items(basket_items(lines), min_pair_baskets, min_lift)


def affinity_from_items(
    items: DataFrame, min_pair_baskets: int = 25, min_lift: float = 1.0, stats: DataFrame | None = None
) -> DataFrame:
    """``product_affinity`` from the per-(invoice, product) table of ``basket_items``.

    The items table is read by several branches (product statistics, basket
    total, pairs); callers running at scale pass a stored copy so the lines
    are scanned once.  ``stats``, if given, is a stored table of the items'
    ``product_stats``.  The per-product lookups are joins on that product-level
    table, which AQE broadcasts when it is small.
    """
    stats = stats if stats is not None else stored(product_stats(items))
    pairs = _pair_counts(items, stats, min_pair_baskets)
    side_a = stats.select(
        F.col("stock_code").alias("antecedent"), F.col("n_baskets").alias("n_a"), F.col("description").alias("antecedent_desc")
    )
    side_c = stats.select(
        F.col("stock_code").alias("consequent"), F.col("n_baskets").alias("n_c"), F.col("description").alias("consequent_desc")
    )
    joined = pairs.join(side_a, "antecedent").join(side_c, "consequent").crossJoin(F.broadcast(_total_from_items(items)))
    n_ac = F.col("pair_baskets").cast("double")
    confidence = n_ac / F.col("n_a")
    lift = round_half_away(confidence / (F.col("n_c").cast("double") / F.col("total_baskets")), 2)
    return joined.select(
        "antecedent",
        "antecedent_desc",
        "consequent",
        "consequent_desc",
        "pair_baskets",
        round_half_away(n_ac / F.col("total_baskets"), 4).alias("support"),
        round_half_away(confidence, 3).alias("confidence"),
        lift.alias("lift"),
    ).where(F.col("lift") > min_lift)


def product_group_affinity(
    lines: DataFrame, catalog: DataFrame, min_pair_baskets: int = 25, min_lift: float = 1.0
) -> DataFrame:
    """Association rules between merchandise groups instead of single codes.

    Single codes are often too sparse to pass the pair threshold, while a
    merchandising view asks which ranges sell together.  Each line takes the
    product group of its code from ``catalog`` (matched case-insensitively,
    as lines may carry a lower-case code); a code missing from the catalog
    falls in the group ``unlisted``, so every basket still counts in N.  A
    basket's items are then its distinct groups, and support, confidence and
    lift follow the product rules exactly.

    The catalog is a fixed product list; it is broadcast only after its row
    count is checked, and joined by a shuffle otherwise.
    """
    groups = catalog.groupBy(F.upper("stock_code").alias("_code")).agg(F.min("product_group").alias("_group"))
    grouped = lines.join(broadcast_if_small(groups), F.upper(lines["stock_code"]) == F.col("_code"), "left").select(
        "invoice_no",
        F.coalesce(F.col("_group"), F.lit("unlisted")).alias("stock_code"),
        F.coalesce(F.col("_group"), F.lit("unlisted")).alias("description"),
        "unit_price",
    )
    rules = affinity_from_items(basket_items(grouped), min_pair_baskets, min_lift)
    return rules.select(
        F.col("antecedent").alias("antecedent_group"),
        F.col("consequent").alias("consequent_group"),
        "pair_baskets",
        "support",
        "confidence",
        "lift",
    )


def recommendations(affinity: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` complements per product from affinity pairs in both directions.

    The reverse row keeps the pair's forward confidence n_ac/n_a unchanged.
    Ranking: lift desc, confidence desc, recommended code asc.  Spark applies
    the per-product limit before the shuffle (WindowGroupLimit), so a
    product in very many pairs sends at most ``k`` rows per partition.
    """
    def direction(product: str, recommended: str) -> Column:
        return F.struct(
            F.col(product).alias("product"),
            F.col(f"{product}_desc").alias("product_desc"),
            F.col(recommended).alias("recommended"),
            F.col(f"{recommended}_desc").alias("recommended_desc"),
            "lift",
            "confidence",
        )

    both = F.array(direction("antecedent", "consequent"), direction("consequent", "antecedent"))
    order = Window.partitionBy("product").orderBy(F.desc("lift"), F.desc("confidence"), F.asc("recommended"))
    return (
        affinity.select(F.inline(both))
        .withColumn("rec_rank", F.row_number().over(order).cast("long"))
        .where(F.col("rec_rank") <= k)
    )


def strong_rules(affinity: DataFrame, min_lift: float = 3.0) -> DataFrame:
    return affinity.where(F.col("lift") >= min_lift).select(
        "antecedent", "consequent", "lift", "pair_baskets"
    )


def missed_baskets(lines: DataFrame, affinity: DataFrame, min_lift: float = 3.0) -> DataFrame:
    """One row per (strong rule, basket) holding the antecedent but not the consequent.

    The result has many times more rows than there are basket items, so it is never
    shuffled: each basket travels as one list of its products, meets the
    rules of each product it holds, and drops those whose consequent is on its list.
    A basket appears once per rule it misses.
    """
    held = baskets(lines).groupBy("invoice_no").agg(F.collect_list("stock_code").alias("_held"))
    rules = strong_rules(affinity, min_lift).groupBy("antecedent").agg(F.collect_list(F.struct("consequent", "lift")).alias("_rules"))
    holding = held.select("invoice_no", "_held", F.explode("_held").alias("antecedent")).join(broadcast_if_small(rules), "antecedent")
    missed = F.filter("_rules", lambda rule: ~F.array_contains(F.col("_held"), rule["consequent"]))
    return holding.select("antecedent", "invoice_no", F.inline(missed)).select("antecedent", "consequent", "lift", "invoice_no")


def crosssell_opportunity(
    lines: DataFrame | None, affinity: DataFrame, min_lift: float = 3.0, stats: DataFrame | None = None
) -> DataFrame:
    """Per consequent: missed baskets, mean lift over them, and a gross revenue ceiling.

    A rule misses exactly n_a - n_ac baskets (those holding a but not c), so
    the missed baskets need not be listed: each rule contributes that count,
    and the mean lift is weighted by it.  This holds because ``affinity`` is
    built from the same ``lines`` (``stats``, if given, is a stored table of
    their ``product_stats``); ``crosssell_from_missed`` aggregates an
    explicit missed-basket table instead.  Lift carries two decimals, so the
    weighted mean is computed exactly in hundredths.
    """
    stats = stats if stats is not None else stored(product_stats(basket_items(lines)))
    support = stats.select(F.col("stock_code").alias("antecedent"), F.col("n_baskets").alias("n_a"))
    rules = strong_rules(affinity, min_lift).join(support, "antecedent")
    weighted = rules.select(
        "consequent",
        (F.col("n_a") - F.col("pair_baskets")).alias("_missed"),
        F.round(F.col("lift") * 100).cast("long").alias("_lift_c"),
    ).where(F.col("_missed") > 0)
    per_product = weighted.groupBy("consequent").agg(
        F.sum("_missed").alias("missed_baskets"),
        F.sum(F.col("_missed") * F.col("_lift_c")).alias("_lift_sum_c"),
    )
    return _opportunity(per_product, stats)


def crosssell_from_missed(missed: DataFrame, lines: DataFrame) -> DataFrame:
    """``crosssell_opportunity`` computed by aggregating explicit missed-basket rows."""
    per_product = missed.groupBy("consequent").agg(
        F.count(F.lit(1)).alias("missed_baskets"),
        F.sum(F.round(F.col("lift") * 100).cast("long")).alias("_lift_sum_c"),
    )
    return _opportunity(per_product, product_stats(basket_items(lines)))


def _opportunity(per_product: DataFrame, stats: DataFrame) -> DataFrame:
    catalog = stats.select(
        F.col("stock_code").alias("consequent"), "description", "avg_unit_price"
    )
    missed = F.col("missed_baskets")
    return per_product.join(catalog, "consequent").select(
        F.col("consequent").alias("recommend_code"),
        F.col("description").alias("recommend_desc"),
        missed.cast("long").alias("missed_baskets"),
        round_half_away(F.col("_lift_sum_c") / (missed * F.lit(100.0)), 1).alias("avg_lift"),
        round_half_away(missed * F.col("avg_unit_price"), 2).alias("gross_revenue_ceiling"),
    )


def top_affinity(affinity: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` highest-lift pairs (ties by codes), labelled, with their position.

    The global sort is a top-k (TakeOrderedAndProject); positions are
    numbered over the at most ``n`` rows it returns.
    """
    top = affinity.orderBy(F.desc("lift"), F.asc("antecedent"), F.asc("consequent")).limit(n)
    order = Window.orderBy(F.desc("lift"), F.asc("antecedent"), F.asc("consequent"))
    return top.select(
        F.row_number().over(order).cast("long").alias("position"),
        "antecedent_desc",
        "consequent_desc",
        "pair_baskets",
        "support",
        "confidence",
        "lift",
    )


def top_crosssell(opportunity: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` largest revenue ceilings (ties by code), labelled, with their position."""
    top = opportunity.orderBy(F.desc("gross_revenue_ceiling"), F.asc("recommend_code")).limit(n)
    order = Window.orderBy(F.desc("gross_revenue_ceiling"), F.asc("recommend_code"))
    return top.select(
        F.row_number().over(order).cast("long").alias("position"),
        "recommend_desc",
        "missed_baskets",
        "avg_lift",
        "gross_revenue_ceiling",
    )


def crosssell_capture(opportunity: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue ceiling x each capture-rate scenario, one row per (product, scenario).

    Every pairing is part of the result; without scenarios there is none.
    """
    scenarios = rates.select("scenario", F.col("capture_rate").cast("double"))
    paired = opportunity.select("recommend_code", "gross_revenue_ceiling").crossJoin(scenarios)
    return paired.select(
        "recommend_code",
        "scenario",
        "capture_rate",
        round_half_away(F.col("gross_revenue_ceiling") * F.col("capture_rate"), 2).alias("captured_revenue"),
    )


def customer_recommendations(lines: DataFrame, recs: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each customer: complements of what they own, not owned yet.

    A product that several owned ones point to counts once, through the
    strongest of them (``because_of``).  ``recs`` is a stored table of
    ``recommendations``.  Each customer has at most one row per product, however
    often they bought it.

    The recommendations are numbered by strength once, over at most a few rows per
    product.  A customer's products then come together once; each adds itself with the
    number 0 and its complements with theirs, so a smallest number of 0 marks what is owned.
    Texts are added to the rows that remain.
    """
    strength = Window.orderBy(F.desc("lift"), F.desc("confidence"), "recommended", "product")
    numbered = stored(recs.withColumn("_no", F.row_number().over(strength)))
    offers = numbered.groupBy("product").agg(F.collect_list(F.struct("_no", "recommended")).alias("_offers"))
    owned = lines.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("stock_code").alias("product")).distinct()
    owned = owned.repartition(parallelism(lines.sparkSession), "customer_id").join(broadcast_if_small(offers), "product", "left")
    itself = F.array(F.struct(F.lit(0).alias("_no"), F.col("product").alias("recommended")))
    reached = owned.select("customer_id", F.inline(F.concat(itself, F.coalesce("_offers", F.array()))))
    best = reached.groupBy("customer_id", "recommended").agg(F.min("_no").alias("_no")).where(F.col("_no") > 0)
    order = Window.partitionBy("customer_id").orderBy("_no")
    ranked = best.withColumn("rec_rank", F.row_number().over(order).cast("long")).where(F.col("rec_rank") <= k)
    details = numbered.select("_no", "recommended_desc", F.col("product").alias("because_of"), "lift", "confidence")
    return ranked.join(details, "_no").select(
        "customer_id", "rec_rank", "recommended", "recommended_desc", "because_of", "lift", "confidence"
    )


def product_bundles(items: DataFrame, min_baskets: int = 25, min_share: float = 0.01) -> DataFrame:
    """Sets of three or more products that share enough baskets, found by FP-growth.

    A set needs ``min_baskets`` baskets and ``min_share`` of all.  ``items`` is a
    stored table of ``basket_items``.  Products below the threshold and baskets
    with fewer than three others can't add to a set and are left out first.
    """
    stats = product_stats(items).select("stock_code", "n_baskets")
    total = _total_from_items(items).first().total_baskets
    needed = max(min_baskets, math.ceil(Fraction(str(min_share)) * total), 1)
    frequent = _frequent_items(items, stats, needed)
    grouped = frequent.groupBy("invoice_no").agg(F.collect_set("stock_code").alias("items")).where(F.size("items") >= 3)
    grouped = stored(grouped.select("items"))
    n = grouped.count()
    if n < needed:
        sets = grouped.select("items", F.lit(0).cast("long").alias("freq")).limit(0)
    else:
        # FP-growth rounds its share up to a number of baskets; half a basket less can't miss it.
        sets = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / n).fit(grouped).freqItemsets
    bundles = sets.where(F.size("items") >= 3).select(F.array_sort("items").alias("items"), F.col("freq").alias("n_baskets"))
    single = bundles.select("items", "n_baskets", F.explode("items").alias("stock_code")).join(
        stats.withColumnRenamed("n_baskets", "n_item"), "stock_code"
    )
    shares = single.groupBy("items", "n_baskets").agg(F.sort_array(F.collect_list(F.col("n_item") / F.lit(total))).alias("shares"))
    by_chance = F.aggregate("shares", F.lit(1.0), lambda product, share: product * share)
    support = F.col("n_baskets") / F.lit(total)
    return shares.select(
        "items",
        F.size("items").alias("n_items"),
        "n_baskets",
        round_half_away(support, 4).alias("support"),
        round_half_away(support / by_chance, 2).alias("lift"),
    )
