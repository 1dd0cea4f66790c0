"""Behaviour segments (k-means on recency, frequency and spend) and
product recommendations from customers' own interactions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.measures import finite_sum
from lakeshelf.functions.text import with_normalized
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize

SEGMENTS = 4
SEED = 42
# Interest shown by each online event type (purchases are handled apart).
INTEREST_WEIGHTS = {"view": 1.0, "wishlist_add": 2.0, "add_to_cart": 3.0}
TOP_RECOMMENDATIONS = 10


def rfm_values(clean: DataFrame) -> DataFrame:
    """Recency in days, number of sales and spend per known customer.

    Materialized: k-means passes over it once per iteration.
    """
    rows = (clean.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("sale_date", F.to_date("timestamp")))
    per_customer = materialize(
        rows.groupBy("customer_id")
        .agg(F.max("sale_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
             finite_sum("validated_revenue").alias("monetary")))
    as_of = per_customer.agg(F.max("_last")).first()[0]
    return materialize(per_customer.select(
        "customer_id", F.datediff(F.lit(as_of), "_last").cast("int").alias("recency_days"),
        "frequency", "monetary"))


def segment_features(rfm: DataFrame) -> DataFrame:
    """Recency, log frequency and log spend as model inputs."""
    return rfm.withColumns({"_recency": F.col("recency_days").cast("double"),
                            "_log_frequency": F.log1p("frequency"),
                            "_log_monetary": F.log1p(F.greatest("monetary", F.lit(0.0)))})


def fit_segments(rfm: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> PipelineModel:
    """Standardize the three features and cluster them with k-means||."""
    assembler = VectorAssembler(inputCols=["_recency", "_log_frequency", "_log_monetary"],
                                outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    return Pipeline(stages=[assembler, scaler, kmeans]).fit(segment_features(rfm))


def customer_segments(clean: DataFrame, k: int = SEGMENTS,
                      seed: int = SEED) -> tuple[DataFrame, PipelineModel]:
    """Each customer's segment (0..k-1) with the values it was built from."""
    rfm = rfm_values(clean)
    model = fit_segments(rfm, k, seed)
    assigned = model.transform(segment_features(rfm))
    return (assigned.select("customer_id", F.col("segment").cast("int").alias("segment"),
                            "recency_days", "frequency", "monetary"), model)


def purchased_pairs(clean_events: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """(customer, product) pairs already bought online or in a store."""
    online = (clean_events.where(F.lower(F.trim("event_type")) == "purchase")
              .select("customer_id", "product_id"))
    store = clean_sales.select("customer_id", "product_id")
    return (online.unionByName(store)
            .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
            .distinct())


def product_recommendations(clean_events: DataFrame, clean_sales: DataFrame,
                            top: int = TOP_RECOMMENDATIONS) -> DataFrame:
    """Up to ``top`` products per customer, not yet bought.

    First come products the customer viewed, wishlisted or put in a cart
    (score: weighted interactions, one point or more); then the best sellers
    of the customer's favourite store category (score below one, falling
    with the product's rank).  Ties go to the smaller product id.

    A customer who already bought ``n`` products is offered the first
    ``top + n`` sellers, so ``top`` of them are left after removing what was
    bought, however much that is.
    """
    kind = F.lower(F.trim("event_type"))
    weight = F.lit(0.0)
    for name, value in INTEREST_WEIGHTS.items():
        weight = F.when(kind == name, F.lit(value)).otherwise(weight)
    interest = (clean_events.where(F.col("customer_id").isNotNull()
                                   & F.col("product_id").isNotNull()
                                   & kind.isin(*INTEREST_WEIGHTS))
                .groupBy("customer_id", "product_id").agg(F.sum(weight).alias("score"))
                .withColumn("source", F.lit("interest")))

    sales = with_normalized(clean_sales.where(F.col("category").isNotNull()), "category")
    by_category = (sales.groupBy("category", "product_id")
                   .agg(F.sum("quantity").alias("_units")))
    best = Window.partitionBy("category").orderBy(F.col("_units").desc(), "product_id")
    sellers = by_category.withColumn("_rank", F.row_number().over(best))
    bought = purchased_pairs(clean_events, clean_sales)
    owned = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_owned"))
    spend = (sales.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", "category").agg(F.sum("quantity").alias("_units")))
    favourite = (spend.withColumn("_pick", F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.col("_units").desc(), "category")))
        .where(F.col("_pick") == 1).select("customer_id", "category"))
    offered = favourite.join(owned, "customer_id").select(
        "customer_id", "category",
        F.explode(F.sequence(F.lit(1), (F.col("_owned") + top).cast("int"))).alias("_rank"))
    filler = (offered.join(sellers, ["category", "_rank"])
              .select("customer_id", "product_id",
                      (F.lit(1.0) / (F.col("_rank") + 1)).alias("score"),
                      F.lit("popular").alias("source")))

    candidates = (interest.unionByName(filler)
                  .join(bought, ["customer_id", "product_id"], "left_anti"))
    best_source = Window.partitionBy("customer_id", "product_id").orderBy(F.col("score").desc())
    candidates = (candidates.withColumn("_keep", F.row_number().over(best_source))
                  .where(F.col("_keep") == 1).drop("_keep"))
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return (candidates.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("customer_id", "rank", "product_id", "score", "source"))


def customer_segments_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer behaviour segments from the landed sales."""
    return customer_segments(silver.silver_sales(spark, data_dir))[0]


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations from the landed events and sales."""
    return product_recommendations(silver.silver_events(spark, data_dir),
                                   silver.silver_sales(spark, data_dir))
