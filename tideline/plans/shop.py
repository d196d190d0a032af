"""Jobs over the shop catalog and the JSON browse log."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import register_epoch_function
from tideline.operators import aggregates, changelog, joins, pairs, patterns, windows
from tideline.operators.parsing import validate_browse_log
from tideline.operators.ordered import count_below, cut_hot_keys, last_known
from tideline.plans import common
from tideline.plans.common import browse_events, table
from tideline.session import materialize

SESSION_GAP_MS = 30 * 60 * 1000

# Goods per category, most first.
CATEGORY_COUNT_SQL = """
SELECT category, count(1) AS counts
FROM {view}
GROUP BY category
ORDER BY counts DESC
"""

# Epoch milliseconds of each valid browse event, through the registered SQL function.
EVENT_EPOCH_SQL = """
SELECT log_id, event_time, {fn}(event_time) AS epoch_ms
FROM {view}
"""


def goods_category_counts(spark: SparkSession, data_dir: str, view: str = "goods") -> DataFrame:
    """Number of goods per category (null is one category), most first, in SQL."""
    table(spark, data_dir, "goods").createOrReplaceTempView(view)
    return spark.sql(CATEGORY_COUNT_SQL.format(view=view))


def brand_price_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total list price per brand, brands compared exactly."""
    return aggregates.keyed_sum(table(spark, data_dir, "goods"), ["brand"], "list_price", "price_sum")


def browse_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed browse events of the JSON log, each line once; unparsable lines are left out."""
    return browse_events(spark, data_dir)


def browse_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable browse lines, once each, with the reason they were set aside."""
    return validate_browse_log(table(spark, data_dir, "browse_log"))[1]


def write_browse_validation(spark: SparkSession, data_dir: str, valid_path: str, quarantine_path: str) -> None:
    """Write valid browse events and the quarantine as two Parquet tables."""
    common.write_validated(validate_browse_log(common.parse_input(spark, data_dir, "browse_log")), valid_path, quarantine_path)


def browse_event_epoch(spark: SparkSession, data_dir: str, view: str = "browse_events") -> DataFrame:
    """Each event's date-time text as epoch milliseconds, through a registered SQL function."""
    fn = register_epoch_function(spark)
    browse_events(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(EVENT_EPOCH_SQL.format(fn=fn, view=view))


def _with_goods_id(events: DataFrame) -> DataFrame:
    """Parse the goods id out of 'product_<n>' (decimal, no leading zeros); other ids get null."""
    pid = F.col("product_id")
    ok = F.coalesce(pid.rlike(r"^product_(0|[1-9][0-9]*)\z"), F.lit(False))
    return events.withColumn("goods_id", F.when(ok, F.regexp_extract(pid, r"^product_([0-9]+)", 1)
                                                .try_cast("bigint")))


def inner_join_browse_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (browse event, goods row) pair the event's product id names."""
    events = _with_goods_id(browse_events(spark, data_dir)).where(F.col("goods_id").isNotNull())
    goods = table(spark, data_dir, "goods").select("goods_id", "brand", "category")
    joined = joins.inner_join(events, goods, on="goods_id")
    return joined.select("log_id", "user_id", "product_id", "goods_id", "brand", "category")


def browse_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and purchase count per goods category from 'buy' events, highest revenue first."""
    buys = _with_goods_id(browse_events(spark, data_dir).where(F.col("event_type") == "buy")) \
        .where(F.col("goods_id").isNotNull())
    goods = table(spark, data_dir, "goods").select("goods_id", "category")
    joined = joins.inner_join(buys, goods, on="goods_id")
    return (joined.groupBy("category")
            .agg(F.sum("product_price").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
            .orderBy(F.desc_nulls_last("revenue")))


def timed_events(spark: SparkSession, data_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Valid browse events whose date-time text can be read, with it as ``epoch_ms``."""
    fn = register_epoch_function(spark)
    return (browse_events(spark, data_dir, also).withColumn("epoch_ms", F.expr(f"{fn}(event_time)"))
            .where(F.col("epoch_ms").isNotNull()))


def browse_user_sessions(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per user, event and distinct-product counts per session split by 30 minutes of inactivity."""
    events, chunk = cut_hot_keys(materialize(timed_events(spark, data_dir)), ["user_id"], ["epoch_ms"], common.HOT_ROWS)
    return windows.sessions(events, ["user_id"], "epoch_ms", "log_id", gap_ms, chunk, [
        F.count(F.lit(1)).alias("events"), F.count_distinct("product_id").alias("products")])


def category_distinct_changelog(spark: SparkSession, data_dir: str, view: str = "goods_stream") -> DataFrame:
    """Each distinct goods category once, as additions of a changelog."""
    table(spark, data_dir, "goods").createOrReplaceTempView(view)
    distinct = spark.sql(f"SELECT DISTINCT category FROM {view}")
    return changelog.add_only(distinct)


def hash_field_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final content of the key-value hashes: per (hash, field), the value of the last write.

    Null values are never written; the write with the greatest update id wins.
    """
    writes = table(spark, data_dir, "kv_updates").where(F.col("value").isNotNull())
    return aggregates.last_write_wins(writes, ["hash_name", "field"], "value", "update_id")


def products_also_bought(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """For each product, the ten others that most of its buyers also bought, for recommendations."""
    buys = browse_events(spark, data_dir).where(F.col("event_type") == "buy")
    together = pairs.pair_counts(buys, "user_id", "product_id", out="users")
    ranked = aggregates.top_ranked(together, ["product_id"], [F.desc("users"), F.asc("also_product_id")], most)
    return ranked.select("product_id", "rank", "also_product_id", "users")


def trending_products(spark: SparkSession, data_dir: str, most: int = 3, size_ms: int = 3_600_000,
                      slide_ms: int = 300_000) -> DataFrame:
    """The three most viewed products of each hour, renewed every five minutes, for a shop's front page."""
    viewed = timed_events(spark, data_dir).where(F.col("event_type") == "browse")
    views = windows.sliding_counts(viewed, ["product_id"], "epoch_ms", size_ms, slide_ms, out="views")
    ranked = aggregates.top_ranked(views, ["window_start_ms"], [F.desc("views"), F.asc("product_id")], most)
    return ranked.select("window_start_ms", "rank", "product_id", "views")


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goods category, how many users browsed, then put something in the cart, then bought: where buyers are lost."""
    events = _with_goods_id(timed_events(spark, data_dir)).where(F.col("goods_id").isNotNull())
    goods = table(spark, data_dir, "goods").select("goods_id", "category")
    placed = joins.inner_join(events, goods, on="goods_id")
    reached = patterns.ordered_steps(placed, ["user_id", "category"], "event_type", ["epoch_ms", "log_id"],
                                     ["browse", "cart", "buy"])
    return reached.groupBy("category").agg(*(F.count_if(F.col("reached") == i).alias(name) for i, name in enumerate(
        ["browsed_users", "carted_users", "bought_users"], 1)))


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each campaign earned: every purchase counts for the campaign through which its buyer last came.

    Events name a campaign in their field ``ref``.  Purchases of buyers who came through none are summed under null.
    """
    events = timed_events(spark, data_dir, also=["ref"]).withColumn("ref", F.nullif("ref", F.lit("")))
    order = ["epoch_ms", "log_id"]
    events, chunk = cut_hot_keys(materialize(events), ["user_id"], order, common.HOT_ROWS)
    credited = last_known(events, ["user_id"], order, chunk, "ref", out="campaign").where(F.col("event_type") == "buy")
    buyers = credited.groupBy("campaign", "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("product_price").alias("revenue"))
    return buyers.groupBy("campaign").agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("buyers"),
                                          F.sum("revenue").alias("revenue"))


def abandoned_carts(spark: SparkSession, data_dir: str, idle_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Users who left over half an hour ago with goods in their cart, and the goods' value, for reminders.

    A product lies in the cart if the user's latest 'cart' or 'buy' event of it is 'cart'; that event's price counts.
    """
    kind = F.col("event_type")
    products = materialize(timed_events(spark, data_dir).groupBy("user_id", "product_id").agg(
        F.max("epoch_ms").alias("seen"),
        F.max(F.when(kind.isin("cart", "buy"), F.struct(
            "epoch_ms", "log_id", kind.alias("kind"), F.col("product_price").alias("price")))).alias("latest")))
    now = products.agg(F.max("seen")).first()[0]
    inside = F.col("latest.kind") == "cart"
    carts = products.groupBy("user_id").agg(
        F.max("seen").alias("last_seen_ms"),
        F.sort_array(F.collect_list(F.when(inside, F.col("product_id")))).alias("products"),
        F.sum(F.when(inside, F.col("latest.price"))).alias("cart_value"))
    return carts.where((F.size("products") > 0) & (F.lit(now).cast("bigint") - F.col("last_seen_ms") > idle_ms))


def buyer_value_scores(spark: SparkSession, data_dir: str, grades: int = 5) -> DataFrame:
    """Every buyer graded from 1 to 5 by how recently, how often and for how much they bought, to pick whom to offer what.

    The grade tells what share of all buyers have a smaller value, so equal buyers get equal grades.
    """
    buys = timed_events(spark, data_dir).where(F.col("event_type") == "buy")
    cents = F.coalesce(F.round(F.round("product_price", 2) * 100).try_cast("bigint"), F.lit(0))
    buyers = materialize(buys.groupBy("user_id").agg(
        F.max("epoch_ms").alias("last_buy_ms"), F.count(F.lit(1)).alias("purchases"), F.sum(cents).alias("spent_cents")))
    total = buyers.count()
    values = {"last_buy_ms": "recency_score", "purchases": "frequency_score", "spent_cents": "money_score"}
    for value, score in values.items():
        buyers = count_below(buyers, value, out="_below").withColumn(
            score, F.expr(f"cast(1 + ({grades} * _below) div {max(total, 1)} as int)")).drop("_below")
    return buyers.select("user_id", *values, *values.values())
