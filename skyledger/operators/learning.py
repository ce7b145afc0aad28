"""Models learned from the booking tables with Spark ML.

Both models are MLlib pipelines: categorical columns are indexed (unseen and
NULL values share one extra index) and one-hot encoded, then fitted by a
distributed optimiser whose per-iteration work is a tree aggregation over
all rows; only the coefficient vector, whose size is set by the number of
distinct categories, passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import blank_to_null
from skyledger.operators.common import distinct_airlines, distinct_flights
from skyledger.operators.inventory import admit_bookings
from skyledger.operators.skew import join_unique
from skyledger.sources.tables import materialize

#: Encoded rows stay in memory while a model is fitted and take many times their size in files, so tasks are cut by rows.
ROWS_PER_TASK = 500_000

ROUTE_FEATURES = ["departure_code", "arrival_code", "airline_name", "aircraft_type"]


def _encoder(categorical: list[str], numeric: list[str]) -> list:
    # One indexer for all columns: their category counts come from a single pass.
    stages: list = [StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical],
                                  handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                                outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric, outputCol="features",
                                  handleInvalid="keep"))
    return stages


def held_out_split(rows: DataFrame, key_columns: list[str], seed: int,
                   train_tenths: int = 8) -> tuple[DataFrame, DataFrame]:
    """Split rows about ``train_tenths``:rest by a seeded hash of ``key_columns``.

    The side of a row depends only on its values, so a recomputed partition
    lands every row on the same side without the sort a random split needs;
    repeated rows stay together, so none is both trained on and held out.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_columns], F.lit(seed)), F.lit(10))
    return rows.filter(bucket < train_tenths), rows.filter(bucket >= train_tenths)


def flight_features(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per flight with its route, carrier name and aircraft type."""
    names = distinct_airlines(airlines).select("airline_id", "airline_name")
    return (distinct_flights(flights).join(names, "airline_id", "left")
            .select("flight_id", "seats_free", *ROUTE_FEATURES))


def in_even_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` dealt over so many tasks that none fits a model to more than ``ROWS_PER_TASK`` of them."""
    needed = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(needed) if needed > rows.sparkSession.sparkContext.defaultParallelism else rows


@dataclass
class Fitted:
    model: PipelineModel
    held_out_metric: float
    scored: DataFrame


def predict_sellout(flights: DataFrame, airlines: DataFrame, requests: DataFrame, seed: int = 7) -> Fitted:
    """Learn whether a flight sells out from route, carrier, aircraft and demand.

    Demand is the number of distinct requests naming the flight; the label
    says whether first-come-first-served admission of those requests leaves
    no free seat. The model is fitted on about 80% of flights, chosen by a
    seeded hash of the flight id; its area under the ROC curve is measured on
    the rest, and every flight is scored.
    """
    demand = requests.dropDuplicates(["request_seq"]).groupBy("flight_id").agg(F.count(F.lit(1)).alias("demand"))
    taken = (admit_bookings(requests, flights).filter("admitted").groupBy("flight_id")
             .agg(F.count(F.lit(1)).alias("taken")))
    rows = (flight_features(flights, airlines).join(demand, "flight_id", "left").join(taken, "flight_id", "left")
            .withColumn("demand", F.coalesce(F.col("demand"), F.lit(0)).cast("double"))
            .withColumn("seats", F.col("seats_free").cast("double"))
            .withColumn("sold_out", (F.col("seats_free") - F.coalesce(F.col("taken"), F.lit(0)) <= 0))
            .withColumn("label", F.col("sold_out").cast("double"))
            .withColumn("demand_per_seat", F.col("demand") / F.greatest(F.col("seats"), F.lit(1.0))))
    rows = materialize(rows, "sellout-training-rows")
    train, test = held_out_split(rows, ["flight_id"], seed)
    pipeline = Pipeline(stages=_encoder(ROUTE_FEATURES, ["demand", "seats", "demand_per_seat"])
                        + [LogisticRegression(maxIter=50, regParam=0.001)])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    scored = (model.transform(rows)
              .select("flight_id", "demand", "seats_free", "sold_out",
                      vector_to_array("probability")[1].alias("sellout_probability"),
                      (F.col("prediction") == 1.0).alias("predicted_sold_out")))
    return Fitted(model, auc, scored)


def predict_fare(tickets: DataFrame, flights: DataFrame, airlines: DataFrame, requests: DataFrame,
                 seed: int = 7) -> Fitted:
    """Learn ticket prices from cabin, aircraft type, route and carrier; price requests.

    Fitted on about 80% of sold tickets, chosen by a seeded hash; the
    held-out metric is R² on the rest.
    """
    feats = flight_features(flights, airlines).drop("seats_free")
    # Every fitting pass scans these rows, so they are joined once and stored.
    priced = tickets.select("ticket_id", "flight_id", "cabin", F.col("price").cast("double").alias("label"))
    sold = materialize(join_unique(priced, feats, "flight_id", ["ticket_id"], "inner").drop("ticket_id"), "fare-training-rows")
    train, test = held_out_split(sold, sold.columns, seed)
    train = in_even_tasks(train)
    # L-BFGS: each iteration is one distributed pass and the driver holds only
    # vectors as long as the feature count, which grows with the airports; the
    # normal equations would need a dense square of that size on the driver.
    pipeline = Pipeline(stages=_encoder(["cabin", *ROUTE_FEATURES], [])
                        + [LinearRegression(solver="l-bfgs", maxIter=20, tol=1e-4, regParam=0.01,
                                            elasticNetParam=0.0)])
    model = pipeline.fit(train)
    r2 = RegressionEvaluator(metricName="r2").evaluate(model.transform(test))
    asked = join_unique(requests.select("request_seq", "flight_id", blank_to_null("cabin").alias("cabin")).dropDuplicates(["request_seq"]),
                        feats, "flight_id", ["request_seq"])
    scored = model.transform(asked).select("request_seq", "flight_id", "cabin",
                                           F.col("prediction").alias("predicted_price"))
    return Fitted(model, r2, scored)
