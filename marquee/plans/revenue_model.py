"""Predicting a movie's revenue from its other catalog data."""

from __future__ import annotations

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import Tables

log = logging.getLogger(__name__)

#: Of movies with a known revenue, those with an id divisible by this are kept from training.
TEST_EVERY = 5
#: Keeps logarithms of extreme amounts within what a double can hold again.
LARGEST = 1e300


def _known(c: Column) -> Column:
    """NULL for NULL, NaN and infinite values."""
    return F.when(F.abs(c) <= LARGEST, c)


def _features(catalog: DataFrame) -> dict[str, Column]:
    """Numbers that may tell the revenue. One that is missing is 0 and marked as missing."""
    amounts = {
        "votes": F.log1p(F.greatest(F.col("vote_count"), F.lit(0))),
        "rating": _known(F.col("vote_average")),
        "popularity": F.log1p(F.greatest(_known(F.col("popularity")), F.lit(0.0))),
        "runtime": F.log1p(F.greatest(_known(F.col("runtime")), F.lit(0.0))),
        "year": (F.year("release_date") - 2000) / 10,
    }
    out = {"_budget": F.log(F.least(F.col("budget_musd"), F.lit(LARGEST))),
           "_franchise": F.col("belongs_to_collection").isNotNull().cast("double")}
    for name, amount in amounts.items():
        out[f"_{name}"] = F.coalesce(amount.cast("double"), F.lit(0.0))
        out[f"_no_{name}"] = amount.isNull().cast("double")
    return out


def predicted_revenue(catalog: DataFrame) -> DataFrame:
    """``id``, ``split``, ``revenue_musd`` and ``predicted_revenue_musd`` of all movies with a budget.

    The logarithm of revenue is fitted by linear regression, in one distributed pass over all training
    movies. ``split`` is ``new`` without a revenue above 0, else ``test`` or ``train``. Predictions
    are NULL only if there is nothing to learn from.
    """
    revenue, budget = F.col("revenue_musd"), F.col("budget_musd")
    split = F.when(~F.coalesce((revenue > 0) & ~F.isnan(revenue), F.lit(False)), "new") \
        .when(F.col("id") % TEST_EVERY == 0, "test").otherwise("train")
    features = _features(catalog)
    movies = catalog.filter((budget > 0) & ~F.isnan(budget)).select(
        "id", split.alias("split"), "revenue_musd",
        *[expression.alias(name) for name, expression in features.items()])
    train = movies.filter("split = 'train'") \
        .withColumn("_target", F.log(F.least("revenue_musd", F.lit(LARGEST))))
    if train.isEmpty():
        return movies.select("id", "split", "revenue_musd",
                             F.lit(None).cast("double").alias("predicted_revenue_musd"))
    assemble = VectorAssembler(inputCols=list(features), outputCol="_features")
    model = LinearRegression(featuresCol="_features", labelCol="_target", predictionCol="_log",
                             regParam=1e-3, solver="normal").fit(assemble.transform(train))
    limit = F.lit(690.0)
    prediction = F.exp(F.greatest(-limit, F.least(F.col("_log"), limit)))
    return model.transform(assemble.transform(movies)).select(
        "id", "split", "revenue_musd", prediction.alias("predicted_revenue_musd"))


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """One row over the test movies: their number, the mean of |ln(predicted / actual)|, and the same if
    the median revenue of the training movies were predicted for each."""
    median = predicted.filter("split = 'train'") \
        .select(F.percentile_approx("revenue_musd", 0.5)).scalar()
    actual = F.log("revenue_musd")
    return predicted.filter("split = 'test'").withColumn("_median", median).agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg(F.abs(F.log("predicted_revenue_musd") - actual)).alias("error"),
        F.avg(F.abs(F.log("_median") - actual)).alias("constant_error"))


def predict_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the revenue of every catalog movie with a budget, and report the error."""
    predicted = predicted_revenue(Tables(spark, tables_dir).catalog())
    log.info("revenue prediction: %s", prediction_errors(predicted).first())
    return predicted
