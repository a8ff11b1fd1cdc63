"""Models learned from the observation history and scored on pending responses.

Both models are Spark ML pipelines: features are built with native
expressions, training and scoring are distributed, and nothing is collected
to the driver.

* ``next_hour_temperature``: the temperature one hour ahead.  The model
  learns the change from the previous hour (so with no signal it falls back
  to persistence) from the previous hour's measurements and the hour of day,
  which carries the daily cycle.
* ``rain_classifier``: whether an observation is rainy, by logistic
  regression on standardised humidity, cloud cover, pressure and
  temperature and their pairwise products (rain needs humid *and* cloudy).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.documents import is_rainy
from zonecast.plans.fetch_log import flatten_observations
from zonecast.plans.observations import history
from zonecast.session import checkpoint_root
from zonecast.sources import tables
from zonecast.sources.locations import location_lines

HOUR = 3600
MEASURES = ["temp", "temp_min", "temp_max", "humidity", "clouds", "pressure", "speed"]


def pending_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened pending responses with the city slug of their line."""
    lines = location_lines(tables.locations(spark, folder)).select("line_id", "city")
    return flatten_observations(spark, folder).join(lines, "line_id")


def _previous_hour(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` joined with the known measurements of their city one hour earlier."""
    prev = known.select(
        "city",
        (F.col("collect_timestamp") + HOUR).alias("collect_timestamp"),
        *[F.col(c).alias(f"prev_{c}") for c in MEASURES],
    )
    return rows.join(prev, ["city", "collect_timestamp"])


def _hour_features(df: DataFrame) -> DataFrame:
    filled = df
    for c in MEASURES:
        filled = filled.withColumn(f"prev_{c}", F.coalesce(F.col(f"prev_{c}").cast("double"), F.col("prev_temp")))
    return filled.withColumn("hour_of_day", F.hour(F.timestamp_seconds("collect_timestamp")).cast("double"))


def next_hour_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour-ahead temperature forecasts for pending responses, with persistence for reference."""
    checkpoint_root(spark)
    # The history is read by several joins and the fit; it is one row per
    # city and hour, so it is materialised once in the shared folder rather
    # than re-derived from the raw zone by every pass.
    obs = history(spark, folder).select("city", "collect_timestamp", *MEASURES).checkpoint()
    pending = pending_observations(spark, folder).where(F.col("collect_timestamp").isNotNull())
    kept = pending.groupBy("city", "collect_timestamp").agg(
        F.min_by(F.struct(*MEASURES), F.struct("run_id", "line_id")).alias("_p")
    ).select("city", "collect_timestamp", *[F.col(f"_p.{c}").alias(c) for c in MEASURES])
    known = obs.unionByName(kept.join(obs.select("city", "collect_timestamp"), ["city", "collect_timestamp"], "left_anti"))
    known = known.where(F.col("temp").isNotNull())

    train = _hour_features(_previous_hour(obs.where(F.col("temp").isNotNull()), known))
    train = train.withColumn("delta", F.col("temp") - F.col("prev_temp")).checkpoint()
    test = _hour_features(_previous_hour(kept.where(F.col("temp").isNotNull()), known))

    features = [f"prev_{c}" for c in MEASURES]
    model = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hour_of_day"], outputCols=["hour_vec"], dropLast=False, handleInvalid="keep"),
            VectorAssembler(inputCols=["hour_vec", *features], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="delta", regParam=0.01, elasticNetParam=0.0),
        ]
    ).fit(train)
    scored = model.transform(test)
    return scored.select(
        "city",
        "collect_timestamp",
        "temp",
        "prev_temp",
        (F.col("prev_temp") + F.col("prediction")).alias("predicted_temp"),
    )


RAIN_FEATURES = ["humidity", "clouds", "pressure", "temp"]


def rain_classifier(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Probability of rain for every pending response with all four measurements."""
    complete = F.lit(True)
    for c in RAIN_FEATURES:
        complete = complete & F.col(c).isNotNull()
    train = history(spark, folder).where(complete & F.col("main_weather").isNotNull())
    train = train.select(*[F.col(c).cast("double") for c in RAIN_FEATURES], is_rainy("main_weather").cast("double").alias("label"))
    # Scaling and every optimiser pass read the training rows; materialise
    # them once in the shared folder instead of re-deriving them each pass.
    checkpoint_root(spark)
    train = train.checkpoint()
    test = flatten_observations(spark, folder).where(complete & F.col("main_weather").isNotNull())
    test = test.select(
        "run_id", "line_id", *[F.col(c).cast("double") for c in RAIN_FEATURES], is_rainy("main_weather").alias("actual")
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=RAIN_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
            PolynomialExpansion(inputCol="scaled", outputCol="features", degree=2),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200),
        ]
    ).fit(train)
    p_rain = vector_to_array("probability")[1]
    scored = model.transform(test)
    return scored.select("run_id", "line_id", p_rain.alias("p_rain"), (p_rain >= threshold).alias("predicted"), "actual")
