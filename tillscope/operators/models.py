"""Learned and statistical models over the loyalty data, built on Spark ML.

Features are computed with DataFrame aggregations; model fitting uses Spark
ML estimators (k-means, logistic and linear regression, alternating least
squares), which train in parallel over the partitions of the feature table.
Only model parameters (centres, coefficients, factor vectors) are held by the
driver, never the data.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillscope.config import RETURN, SALE
from tillscope.operators.best_products import best_unbought
from tillscope.operators.customers import customer_scores, sale_lines
from tillscope.sources.storage import shared_root

KMEANS_FEATURES = ("prod_count_coeff", "visits_count_coeff", "buy_sum_coeff")


# --- k-means segments ----------------------------------------------------------------

def customer_kmeans_segments(lines: DataFrame, k: int = 6, seed: int = 11, max_iter: int = 200) -> DataFrame:
    """Cluster the cards by their three activity coefficients with k-means.

    Spark ML brings the centres close in at most ``max_iter`` iterations.  Further
    ones follow until no card changes its cluster, however many that takes: every
    centre is then the mean of its cards and every card sits with its nearest
    centre.  Clusters are numbered by the ascending sum of their centre's
    coordinates; ``distance`` is the Euclidean distance to the card's centre.
    """
    shared_root(lines.sparkSession)
    columns = ["card_id", *KMEANS_FEATURES]
    known = reduce(and_, [F.col(c).isNotNull() for c in columns])
    points = customer_scores(lines).filter(known).select(columns).checkpoint()
    vectors = VectorAssembler(inputCols=list(KMEANS_FEATURES), outputCol="features").transform(points)
    # Sums differ in their last digits with the order of their parts, so centres at rest still move by that much.
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, initMode="k-means||", featuresCol="features").fit(vectors)
    centres = sorted(([float(v) for v in c] for c in model.clusterCenters()), key=sum)
    before, moved = F.lit(-1), True
    while moved:
        nearest = _nearest(centres)[0]
        clusters = {r.cluster: r for r in points.groupBy(nearest.alias("cluster")).agg(
            F.count_if(nearest != before).alias("moved"), *[F.avg(c).alias(c) for c in KMEANS_FEATURES]).collect()}
        moved = any(r.moved for r in clusters.values())
        if moved:
            centres = sorted(([clusters[i][c] for c in KMEANS_FEATURES] if i in clusters else centre
                              for i, centre in enumerate(centres)), key=sum)
            before = nearest
    cluster, distance2 = _nearest(centres)
    return points.select("card_id", cluster.alias("cluster"), F.sqrt(distance2).alias("distance"))


def _nearest(centres: list[list[float]]) -> tuple[Column, Column]:
    """The number of the nearest centre, the lowest of several, and the squared distance to it."""
    distances = F.array(*[sum((F.col(c) - v) * (F.col(c) - v) for c, v in zip(KMEANS_FEATURES, centre)) for centre in centres])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int"), F.array_min(distances)


# --- purchase propensity -------------------------------------------------------------

PROPENSITY_FEATURES = ("log_lines", "log_receipts", "log_days", "months", "log_recency", "log_spend",
                       "log_recent_lines", "log_last_month_lines", "log_returns")


def _card_features(lines: DataFrame, cutoff: Column) -> DataFrame:
    """Per card, activity features from its lines dated before ``cutoff``.

    Sale lines are reduced to receipts and then to days, so nothing distinct is counted on the lines.
    """
    before = lines.filter(F.col("card_id").isNotNull() & (F.col("sale_date") < cutoff))
    receipts = before.filter(F.col("receipt_type") == SALE).groupBy("card_id", "sale_date", "receipt_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    days = receipts.groupBy("card_id", "sale_date").agg(
        F.sum("lines").alias("lines"), F.count("receipt_id").alias("receipts"), F.sum("amount").alias("amount"))

    def lines_since(day: Column) -> Column:
        return F.sum(F.when(F.col("sale_date") >= day, F.col("lines")).otherwise(F.lit(0)))

    feats = days.groupBy("card_id").agg(
        F.sum("lines").alias("lines"), F.sum("receipts").alias("receipts"), F.count(F.lit(1)).alias("days"),
        F.count_distinct(F.date_format("sale_date", "yyyy-MM")).alias("months"),
        F.datediff(cutoff, F.max("sale_date")).alias("recency"), F.sum("amount").alias("spend"),
        lines_since(F.date_sub(cutoff, 28)).alias("recent_lines"),
        lines_since(F.add_months(cutoff, -1)).alias("last_month_lines"))
    returns = (before.filter(F.col("receipt_type") == RETURN).groupBy("card_id")
               .agg(F.count(F.lit(1)).alias("returns")))
    out = feats.join(returns, "card_id", "left").fillna(0, ["returns"])

    def log1p(c: str) -> Column:
        return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))

    return out.select("card_id", "lines", *[log1p(c).alias(f"log_{c}") for c in (
        "lines", "receipts", "days", "recency", "spend", "recent_lines", "last_month_lines", "returns")],
        F.col("months").cast("double").alias("months"))


def next_month_purchase_propensity(lines: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Score every card active before the last month by its chance to buy in that month.

    The label is a sale line in the last calendar month of the data; the
    features use only earlier lines.  A logistic regression is fitted on
    cards whose id is not a multiple of ``holdout_mod``; those are kept aside
    to measure the score.
    """
    target = F.trunc(lines.select(F.max("sale_date")).scalar(), "month")
    feats = _card_features(lines, target)
    buyers = (lines.filter((F.col("receipt_type") == SALE) & (F.col("sale_date") >= target)
                           & F.col("card_id").isNotNull())
              .select("card_id").distinct().withColumn("label", F.lit(1.0)))
    data = feats.join(buyers, "card_id", "left").fillna(0.0, ["label"])
    vectors = VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="raw").transform(data)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train = vectors.filter(F.pmod(F.col("card_id"), F.lit(holdout_mod)) != 0)
    scaler_model = scaler.fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200) \
        .fit(scaler_model.transform(train))
    scored = model.transform(scaler_model.transform(vectors))
    return scored.select("card_id", F.get(vector_to_array("probability"), 1).alias("score"))


def holdout_auc(scores: DataFrame, lines: DataFrame, score_col: str = "score", holdout_mod: int = 5) -> float:
    """Area under the ROC curve of ``score_col`` on held-out cards (id a multiple of ``holdout_mod``)."""
    target = F.trunc(lines.select(F.max("sale_date")).scalar(), "month")
    buyers = (lines.filter((F.col("receipt_type") == SALE) & (F.col("sale_date") >= target)
                           & F.col("card_id").isNotNull())
              .select("card_id").distinct().withColumn("label", F.lit(1.0)))
    held = (scores.filter(F.pmod(F.col("card_id"), F.lit(holdout_mod)) == 0)
            .join(buyers, "card_id", "left").fillna(0.0, ["label"])
            .select(F.col(score_col).cast("double").alias("rawPrediction"), "label"))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC").evaluate(held)


def baseline_propensity(lines: DataFrame) -> DataFrame:
    """The reference score: number of earlier sale lines."""
    target = F.trunc(lines.select(F.max("sale_date")).scalar(), "month")
    return _card_features(lines, target).select("card_id", F.col("lines").cast("double").alias("score"))


# --- store daily sales forecast -----------------------------------------------------------

def store_daily_series(lines: DataFrame) -> DataFrame:
    """Per store and every date of the data's range: the day's sale amount, 0 without sales."""
    bounds = lines.select(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    first, last = bounds.select("first").scalar(), bounds.select("last").scalar()
    stores = lines.filter(F.col("store_id").isNotNull()).select("store_id").distinct()
    grid = stores.select("store_id", F.explode(F.sequence(first, last)).alias("sale_date"))
    daily = (lines.filter((F.col("receipt_type") == SALE) & F.col("store_id").isNotNull())
             .groupBy("store_id", "sale_date").agg(F.sum("amount").alias("amount")))
    return (grid.join(daily, ["store_id", "sale_date"], "left")
            .select("store_id", "sale_date", F.coalesce("amount", F.lit(0.0)).alias("actual")))


def store_daily_sales_forecast(lines: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast each store's last ``horizon`` days from the days before.

    Daily store sales are skewed by occasional large baskets and show no
    weekday pattern, so the forecast is the median of all the store's days
    before, which minimises absolute error better than a mean.
    """
    series = store_daily_series(lines)
    last = lines.select(F.max("sale_date")).scalar()
    cut = F.date_sub(last, horizon - 1)
    train = series.filter(F.col("sale_date") < cut)
    level = train.groupBy("store_id").agg(F.median("actual").alias("forecast"))
    test = series.filter(F.col("sale_date") >= cut)
    return test.join(level, "store_id", "left").select(
        "store_id", "sale_date", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), "actual")


def baseline_daily_forecast(lines: DataFrame, horizon: int = 14) -> DataFrame:
    """The reference forecast: the store's mean over its last 28 earlier dates."""
    series = store_daily_series(lines)
    last = lines.select(F.max("sale_date")).scalar()
    cut = F.date_sub(last, horizon - 1)
    train = series.filter((F.col("sale_date") < cut) & (F.col("sale_date") >= F.date_sub(cut, 28)))
    level = train.groupBy("store_id").agg(F.avg("actual").alias("forecast"))
    return series.filter(F.col("sale_date") >= cut).join(level, "store_id", "left").select(
        "store_id", "sale_date", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), "actual")


# --- customer spend forecast -------------------------------------------------------------

SPEND_FEATURES = ("log_spend", "log_recent_spend", "log_receipts", "log_days", "log_recency", "months")


def _card_history(cards: DataFrame, lines: DataFrame, recent: Column, end: Column) -> DataFrame:
    """Every card with features of all its sales before ``end``; zeros for a card without any.

    Lines are reduced to receipts first, so the distinct counts run on few rows.
    """
    sales = lines.filter(F.col("card_id").isNotNull() & (F.col("sale_date") < end) & (F.col("receipt_type") == SALE))
    receipts = sales.groupBy("card_id", "receipt_id", "sale_date").agg(F.sum("amount").alias("amount"))
    days = receipts.groupBy("card_id", "sale_date").agg(F.sum("amount").alias("amount"), F.count("receipt_id").alias("receipts"))
    late = F.when(F.col("sale_date") >= recent, F.col("amount"))
    history = days.groupBy("card_id").agg(
        F.sum("amount").alias("spend"), F.sum(late).alias("recent_spend"), F.sum("receipts").alias("receipts"),
        F.count(F.lit(1)).alias("days"), F.datediff(end, F.max("sale_date")).alias("recency"),
        F.count_distinct(F.trunc("sale_date", "month")).cast("double").alias("months"))
    logs = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"log_{c}")
            for c in ("spend", "recent_spend", "receipts", "days", "recency")]
    return cards.join(history, "card_id", "left").select(
        "card_id", F.coalesce("recent_spend", F.lit(0.0)).alias("recent_spend"), *logs,
        F.coalesce("months", F.lit(0.0)).alias("months"))


def customer_spend_forecast(lines: DataFrame, members: DataFrame, quarter_months: int = 3) -> DataFrame:
    """Forecast the sale spend of every card, on the lines or among the members, over the quarter after the data.

    A linear model learns the last quarter's spend from all sales before it and
    is applied to all sales.  Forecasts are floored at 0.
    """
    last = lines.select(F.max("sale_date")).scalar()
    end = F.date_add(F.lit(last), 1)
    mid = F.add_months(end, -quarter_months)
    start = F.add_months(end, -2 * quarter_months)
    cards = (lines.select("card_id").unionByName(members.select(F.col("client_id").alias("card_id")))
             .filter(F.col("card_id").isNotNull()).distinct())
    now = _card_history(cards, lines, mid, end)
    label = now.select("card_id", F.col("recent_spend").alias("label"))
    train = _card_history(cards, lines, start, mid).join(label, "card_id")
    assembler = VectorAssembler(inputCols=list(SPEND_FEATURES), outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(assembler.transform(train))
    scored = model.transform(assembler.transform(now))
    return scored.select("card_id", F.col("recent_spend").alias("last_quarter_spend"),
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_spend"))


# --- recommendations ---------------------------------------------------------------------

def dense_index(keys: DataFrame, key: str, buckets: int = 1024) -> DataFrame:
    """(key, idx) with idx = 0..n-1 over the distinct non-NULL keys, computed in parallel.

    Keys are spread over hash buckets; each bucket numbers its keys, and a
    bucket's offset is the number of keys in the buckets before it (a
    ``buckets``-row table), so no step gathers all keys in one task.
    """
    distinct = keys.filter(F.col(key).isNotNull()).select(key).distinct().withColumn(
        "_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    counts = distinct.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.sum("_n").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["_offset"])
    numbered = distinct.withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1)
    return (numbered.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
            .select(key, (F.col("_offset") + F.col("_pos")).cast("int").alias("idx")))


def customer_product_recommendations(lines: DataFrame, catalog: DataFrame, top: int = 10, rank: int = 16,
                                     seed: int = 3) -> DataFrame:
    """Ten products per card that it has not bought, from implicit-feedback ALS.

    Preferences are the card's sale lines per product.  ALS factorises the
    card-product matrix in parallel blocks; the ``top`` products of each card
    are the best by its scores among all that the card has not bought.
    """
    shared_root(lines.sparkSession)
    bought = (sale_lines(lines).filter(F.col("card_id").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("card_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("strength")))
    cards = dense_index(bought, "card_id").withColumnRenamed("idx", "user")
    prods = dense_index(bought, "product_id").withColumnRenamed("idx", "item")
    # Stored, because the model and the search for unbought products both read it.
    ratings = bought.join(cards, "card_id").join(prods, "product_id").checkpoint()
    model = ALS(rank=rank, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=10.0, userCol="user",
                itemCol="item", ratingCol="strength", coldStartStrategy="drop", seed=seed).fit(ratings)
    card_factors = model.userFactors.join(ratings.select("card_id", F.col("user").alias("id")).distinct(), "id")
    product_factors = model.itemFactors.join(ratings.select("product_id", F.col("item").alias("id")).distinct(), "id")
    best = best_unbought(card_factors, product_factors, ratings.select("card_id", "product_id"), top)
    order = Window.partitionBy("card_id").orderBy(F.desc("score"), F.asc("product_id"))
    ranked = best.withColumn("position", F.row_number().over(order))
    names = catalog.select("product_id", "product_name")
    return ranked.join(names, "product_id", "left").select(
        "card_id", F.col("position").cast("int").alias("position"), "product_id", "product_name",
        F.col("score").cast("double").alias("score"))


def mean_absolute_error(df: DataFrame) -> float:
    value = df.select(F.avg(F.abs(F.col("forecast") - F.col("actual")))).first()[0]
    return float("nan") if value is None else float(value)

