"""Measures for pricing and promotion: price changes, products to promote, returning users, ways to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplens.functions.time import DAY_MS, HOUR_MS, utc_day
from shoplens.operators.catalog import latest_stock
from shoplens.operators.sequences import running_before

COUNTED = {"views": "view", "purchases": "purchase"}


def price_change_impact(clean: DataFrame, changes: DataFrame, period_ms: int = DAY_MS) -> DataFrame:
    """Views, purchases and revenue of a product in the period before each price change and in the one after.

    ``changes`` has product_id, log_offset, changed_at, old_price and new_price. A period's
    totals are the difference of running totals at its ends, so no event is paired with
    the changes near it. Revenue is summed as decimals with ten places, which keeps the
    differences exact; a value of 10^20 or more is no price and adds nothing.
    """
    sold = F.when(F.col("event_type") == "purchase", F.col("value").try_cast("decimal(30,10)"))
    events = clean.select("product_id", F.unix_millis("event_time").alias("ms"), F.lit(1).alias("place"),
                          *[(F.col("event_type") == kind).cast("long").alias(name) for name, kind in COUNTED.items()], sold.alias("revenue"))
    changed = F.unix_millis("changed_at")
    # An end of a period stands before the events of the same millisecond, which belong to what follows it.
    ends = changes.select("product_id", "log_offset", F.posexplode(F.array(changed - period_ms, changed, changed + period_ms)).alias("end", "ms"),
                          F.lit(0).alias("place"))
    measures = [*COUNTED, "revenue"]
    totals = running_before(events.unionByName(ends, allowMissingColumns=True), ["product_id"], ["ms", "place"],
                            F.floor(F.col("ms") / HOUR_MS), {f"{m}_so_far": m for m in measures}, gather=F.sum)
    at = lambda m, end: F.max(F.when(F.col("end") == end, F.col(f"{m}_so_far")))
    periods = totals.filter("place = 0").groupBy("log_offset").agg(
        *[(at(m, last) - at(m, last - 1)).cast("double" if m == "revenue" else "long").alias(f"{m}_{side}")
          for m in measures for side, last in (("before", 1), ("after", 2))])
    return changes.select("product_id", "log_offset", "changed_at", "old_price", "new_price").join(periods, "log_offset").select(
        "product_id", "log_offset", "changed_at", "old_price", "new_price", *[f"{m}_{side}" for m in measures for side in ("before", "after")])


def group_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per group (null is a group): the mean of the middle two if their number is even.

    The rows are counted per distinct value first, so a group's window holds few rows however large the group is.
    """
    order = Window.partitionBy(group).orderBy(value)
    counts = (rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_upto", F.sum("_n").over(order)).withColumn("_all", F.sum("_n").over(Window.partitionBy(group))))
    reached = lambda place: F.min(F.when(F.col("_upto") >= place, F.col(value)))
    return counts.groupBy(group).agg(((reached(F.ceil(F.col("_all") / 2)) + reached(F.floor(F.col("_all") / 2) + 1)) / 2).alias("median"))


def promotion_candidates(conversion: DataFrame, metadata: DataFrame, stock: DataFrame) -> DataFrame:
    """Products in stock that as many users view as their category's median, but fewer buy than in the category as a whole.

    ``conversion`` has viewers, converters and purchase_rate per product; products without metadata do not count.
    """
    products = conversion.join(metadata.select("product_id", "name", "category", "base_price"), "product_id")
    rates = products.groupBy("category").agg((F.sum("converters") / F.sum("viewers")).alias("category_rate"))
    category = rates.join(group_medians(products, "category", "viewers").withColumnRenamed("category", "_c"),
                          F.col("category").eqNullSafe(F.col("_c"))).select(F.col("category").alias("_category"), "category_rate", "median")
    units = latest_stock(stock).groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("total_stock"))
    return (products.join(category, F.col("category").eqNullSafe(F.col("_category"))).join(units, "product_id")
            .filter((F.col("total_stock") > 0) & (F.col("viewers") >= F.col("median")) & (F.col("purchase_rate") < F.col("category_rate")))
            .select("product_id", "name", "category", "base_price", "viewers", "purchase_rate", "category_rate", "total_stock"))


def user_retention(clean: DataFrame) -> DataFrame:
    """Per first day of users and whole days since: how many of them were active."""
    days = clean.filter("user_id is not null").select("user_id", utc_day(F.col("event_time")).alias("day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active on its day 0.
    everyone = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return (active.withColumn("cohort_users", everyone).withColumn("retention", F.col("active_users") / F.col("cohort_users"))
            .select("cohort_day", "day_number", "cohort_users", "active_users", "retention"))


def purchase_journeys(clean: DataFrame) -> DataFrame:
    """Per purchase of a product by a user: their views and carts of it since their purchase before, and the time since the first.

    Redelivered events count once, and purchases at the same instant are one. Each view or cart
    looks up the next purchase at or after it, so no purchase is paired with all of a user's events.
    """
    once = clean.filter("user_id is not null").select("user_id", "product_id", "event_type", "event_time", "value").distinct()
    bought = F.col("event_type") == "purchase"
    events = once.select("*", F.unix_millis("event_time").alias("ms"), (~bought).alias("look"), F.when(bought, F.col("event_time")).alias("bought_at"))
    # Latest first, and purchases before the looks of the same instant, which belong to them.
    following = running_before(events, ["user_id", "product_id"], [F.desc("ms"), "look"], F.floor(F.col("ms") / HOUR_MS),
                               {"next_bought": "bought_at"}, gather=F.min, backwards=True)
    journeys = (following.withColumn("purchased_at", F.coalesce("bought_at", "next_bought")).filter("purchased_at is not null")
                .groupBy("user_id", "product_id", "purchased_at")
                .agg(F.sum(F.when(~F.col("look"), F.col("value"))).alias("revenue"),
                     F.count_if(F.col("event_type") == "view").alias("views"), F.count_if(F.col("event_type") == "cart").alias("carts"),
                     F.min(F.when(F.col("look"), F.col("event_time"))).alias("first_touch")))
    return journeys.withColumn("time_to_purchase_ms", F.unix_millis("purchased_at") - F.unix_millis("first_touch"))
