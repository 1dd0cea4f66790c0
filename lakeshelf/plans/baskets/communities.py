"""Families of products that sell together, for shelf layout and joint promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.baskets.receipts import products_sold_together
from lakeshelf.session import rewritten
from lakeshelf.sources import feeds

MIN_LIFT = 3
# Rounds in which single products change groups; merging goes on until nothing gains.
MOVE_ROUNDS = 6


def _stored(table: DataFrame) -> DataFrame:
    return rewritten(table, "communities")


def product_links(receipt_lines: DataFrame, min_lift: int = MIN_LIFT) -> DataFrame:
    """Products (``a`` < ``b``) bought together at least ``min_lift`` times as often
    as chance would have it; ``weight`` is the number of common baskets.

    The lift is compared in whole numbers, so no pair is lost to rounding.
    """
    def exact(column: str):
        return F.col(column).cast("decimal(18,0)")

    return (products_sold_together(receipt_lines)
            .where(exact("baskets") * exact("all_baskets")
                   >= exact("holding_a") * exact("holding_b") * min_lift)
            .select("a", "b", F.col("baskets").alias("weight")))


class _Graph:
    """Weighted links and the steps that improve a grouping of their products.

    A grouping is a table (product_id, community).  It is scored by modularity:
    the share of link weight inside groups, less the share expected if products
    were linked at random.  Gains are scaled by 2 W^2, W being the weight of all
    links.  Sums are over whole numbers and ties go to the smaller id, so the
    order of rows makes no difference.
    """

    def __init__(self, links: DataFrame):
        self.links = _stored(links)
        self.ends = _stored(self.links.union(self.links.select("b", "a", "weight"))
                                .toDF("product_id", "other", "weight"))
        self.strength = _stored(self.ends.groupBy("product_id")
                                    .agg(F.sum("weight").alias("strength")))
        self.total = float(self.links.agg(F.sum("weight")).first()[0] or 0)

    def singles(self) -> DataFrame:
        return self.strength.select("product_id", F.col("product_id").alias("community"))

    def _sizes(self, groups: DataFrame) -> DataFrame:
        return (groups.join(self.strength, "product_id").groupBy("community")
                .agg(F.sum("strength").alias("size")))

    def move(self, groups: DataFrame, rounds: int = MOVE_ROUNDS) -> DataFrame:
        """Let products change to the neighbouring group that gains most.

        In each round only half of the products may move, dealt anew by hash;
        otherwise two neighbours could keep swapping places.
        """
        moved_before = True
        for turn in range(rounds):
            sizes = self._sizes(groups)
            movable = (groups.where(F.pmod(F.xxhash64("product_id", F.lit(turn // 2)), F.lit(2))
                                    == turn % 2)
                       .withColumnRenamed("community", "home").join(self.strength, "product_id"))
            near = (self.ends.join(groups.withColumnRenamed("product_id", "other"), "other")
                    .groupBy("product_id", "community").agg(F.sum("weight").alias("shared")))
            # A product's own group is an option too, also without a link into it.
            options = (near.unionByName(groups.withColumn("shared", F.lit(0).cast("long")))
                       .groupBy("product_id", "community").agg(F.sum("shared").alias("shared"))
                       .join(movable, "product_id").join(sizes, "community"))
            at_home = F.col("community") == F.col("home")
            others = F.col("size") - F.when(at_home, F.col("strength")).otherwise(0)
            gain = F.col("shared") * (2 * self.total) - others.cast("double") * F.col("strength")
            best = (options.groupBy("product_id")
                    .agg(F.max(F.struct(gain.alias("gain"), at_home.alias("stay"),
                                        (-F.col("community")).alias("low"))).alias("best"))
                    .where(~F.col("best.stay"))
                    .select("product_id", (-F.col("best.low")).alias("_to")))
            groups = _stored(groups.join(best, "product_id", "left").select(
                "product_id", F.coalesce("_to", "community").alias("community"),
                F.col("_to").isNotNull().alias("_moved")))
            moved = not groups.where("_moved").isEmpty()
            groups = groups.drop("_moved")
            if turn % 2 and not moved and not moved_before:  # neither half gains
                break
            moved_before = moved
        return groups

    def merge(self, groups: DataFrame) -> DataFrame:
        """Join pairs of groups that are each other's best partner until no pair gains."""
        while True:
            sizes = _stored(self._sizes(groups))
            end_a, end_b = (groups.toDF(end, f"group_{end}") for end in ("a", "b"))
            between = (self.links.join(end_a, "a").join(end_b, "b")
                       .where(F.col("group_a") != F.col("group_b"))
                       .groupBy(F.least("group_a", "group_b").alias("low"),
                                F.greatest("group_a", "group_b").alias("high"))
                       .agg(F.sum("weight").alias("shared"))
                       .join(sizes.toDF("low", "size_low"), "low")
                       .join(sizes.toDF("high", "size_high"), "high"))
            gain = (F.col("shared") * (2 * self.total)
                    - F.col("size_low").cast("double") * F.col("size_high"))
            choices = (between.select(F.explode(F.array("low", "high")).alias("community"),
                                      gain.alias("gain"), (-F.col("low")).alias("low"),
                                      (-F.col("high")).alias("high"))
                       .where(F.col("gain") > 0).groupBy("community")
                       .agg(F.max(F.struct("gain", "low", "high")).alias("pair")))
            # Chosen from both sides.
            agreed = _stored(choices.groupBy("pair.low", "pair.high")
                                 .agg(F.count(F.lit(1)).alias("sides")).where("sides = 2")
                                 .select((-F.col("high")).alias("community"),
                                         (-F.col("low")).alias("_to")))
            if agreed.isEmpty():
                return groups
            groups = _stored(groups.join(agreed, "community", "left").select(
                "product_id", F.coalesce("_to", "community").alias("community")))

    def connected(self, groups: DataFrame) -> DataFrame:
        """Split groups that do not hang together by links of their own; each part
        is named after its smallest product."""
        inside = _stored(
            self.ends.join(groups, "product_id")
            .join(groups.toDF("other", "other_community"), "other")
            .where(F.col("community") == F.col("other_community")).select("product_id", "other"))
        labels = self.singles()
        while True:
            seen = (inside.join(labels.withColumnRenamed("product_id", "other"), "other")
                    .groupBy("product_id").agg(F.min("community").alias("_seen")))
            lower = labels.join(seen, "product_id", "left").select(
                "product_id", "community", F.least("community", "_seen").alias("_low"))
            # A label is a product of the same part, so its own label can be taken over.
            ahead = lower.select(F.col("product_id").alias("_low"), F.col("_low").alias("_next"))
            step = _stored(lower.join(ahead, "_low").select(
                "product_id", F.col("_next").alias("community"),
                (F.col("_next") != F.col("community")).alias("_changed")))
            labels = step.drop("_changed")
            if step.where("_changed").isEmpty():
                return labels


def product_communities(links: DataFrame) -> DataFrame:
    """Each linked product with its group and the weight of its links, in all and
    inside the group.

    Products first move between groups one by one, then whole groups merge,
    then products move once more between the merged groups.  A group that moves
    have torn apart is split at last, which can only raise the score.  Only totals per
    group and the products' own links are exchanged, so the work of a round
    grows with the number of links.
    """
    graph = _Graph(links)
    groups = graph.merge(graph.move(graph.singles()))
    groups = graph.connected(graph.merge(graph.move(groups)))
    inside = F.when(F.col("community") == F.col("other_community"), F.col("weight")).otherwise(0)
    return (graph.ends.join(groups, "product_id")
            .join(groups.toDF("other", "other_community"), "other")
            .groupBy("product_id", "community")
            .agg(F.sum("weight").alias("weight"), F.sum(inside).alias("inside_weight")))


def product_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product families from the landed receipts."""
    return product_communities(product_links(feeds.read_table(spark, data_dir,
                                                              feeds.RECEIPT_LINES)))
