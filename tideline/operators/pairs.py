"""Which items occur together: pairs counted over the groups (buyers, baskets, sessions) that hold both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize


def pair_counts(df: DataFrame, group: str, item: str, out: str = "groups", block: int = 1000) -> DataFrame:
    """``(item, also_item, out)``: for every two items found in one group, the number of groups that hold both.

    Each pair is given both ways round; repeats within a group count once, rows with a null group or item not at all.
    A group of n items makes n * (n - 1) / 2 pairs.  So that a group with very many items isn't one task's work, its
    items are dealt into blocks of about ``block``, and every two blocks are paired on their own.
    """
    held = materialize(df.select(F.col(group).alias("_group"), F.col(item).alias("_item")).dropna().distinct())
    large = (held.groupBy("_group").agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks")).where("_blocks > 1"))
    dealt = (held.join(large, "_group", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
             .withColumn("_own", F.pmod(F.xxhash64("_item"), F.col("_blocks"))))
    own, blocks = F.col("_own"), F.col("_blocks")
    upper = dealt.select("_group", F.col("_item").alias("_a"), own.alias("_first"),
                         F.explode(F.sequence(own, blocks - 1)).alias("_second"))
    lower = dealt.select("_group", F.col("_item").alias("_b"), F.explode(F.sequence(F.lit(0).cast("bigint"), own)).alias("_first"),
                         own.alias("_second"))
    pairs = upper.join(lower, ["_group", "_first", "_second"]).where((F.col("_first") < F.col("_second")) | (F.col("_a") < F.col("_b")))
    counted = pairs.groupBy(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")).agg(F.count(F.lit(1)).alias(out))
    ways = F.array(F.struct(F.col("_a").alias(item), F.col("_b").alias(f"also_{item}")),
                   F.struct(F.col("_b").alias(item), F.col("_a").alias(f"also_{item}")))
    return counted.select(F.inline(ways), out)
