"""Learned estimates over trips: fare, duration and zone demand.

Models are Spark ML pipelines, trained and scored on executors; the fitted
pipeline is saved under the shared folder so later runs can load it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.timekeys import iso_weekday, seconds_between, truncate_ntz, validate_window
from tripyard.session import new_run_dir
from tripyard.sources.tables import read_source_table

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DEFAULT_SPLIT = dt.date(2032, 3, 1)


def usable_trips(trips: DataFrame) -> DataFrame:
    """Standard-rate trips with a positive duration and plausible distance
    and fare, with the model features added."""
    return trips.where(
        (F.col(DROPOFF) > F.col(PICKUP))
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < 100)
        & (F.col("fare_amount") > 0)
        & (F.col("fare_amount") < 500)
        & (F.col("ratecodeid") == 1)
    ).withColumns(
        {
            "duration_minutes": seconds_between(PICKUP, DROPOFF) / F.lit(60.0),
            "pickup_hour": F.hour(PICKUP),
            "pickup_weekday": iso_weekday(F.to_date(PICKUP)),
        }
    )


def _pipeline(numeric: list[str], label: str) -> Pipeline:
    categorical = ["pulocationid", "dolocationid", "pickup_hour", "pickup_weekday"]
    encoder = OneHotEncoder(
        inputCols=categorical, outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep", dropLast=False
    )
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features")
    # Huber loss keeps the fit steady against the few trips with absurd
    # durations or charges; a light L2 penalty keeps the 500-odd one-hot
    # zone weights from overfitting short training windows.
    regression = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction", loss="huber", maxIter=100, regParam=0.01
    )
    return Pipeline(stages=[encoder, assembler, regression])


def _save(model: PipelineModel, spark: SparkSession, model_path: str | None, purpose: str) -> str | None:
    if model_path is None:
        model_path = new_run_dir(spark, purpose)
    model.write().overwrite().save(model_path)
    return model_path


def _split(spark, tables_dir, split_date):
    split, _ = validate_window(split_date, split_date)
    usable = usable_trips(read_source_table(spark, tables_dir, "trip_records"))
    train = usable.where(F.col("source_day") < F.lit(split))
    test = usable.where(F.col("source_day") >= F.lit(split))
    return train, test


def fare_estimate_model(
    spark: SparkSession, tables_dir: str, split_date=DEFAULT_SPLIT, model_path: str | None = None
) -> DataFrame:
    """Fit fare from distance, duration, zones, hour and weekday on folders
    before ``split_date``; score the folders from it on."""
    train, test = _split(spark, tables_dir, split_date)
    model = _pipeline(["trip_distance", "duration_minutes"], "fare_amount").fit(train)
    _save(model, spark, model_path, "fare-model")
    return model.transform(test).select(
        "source_day", "source_file", PICKUP, "trip_distance", "fare_amount", F.col("prediction").alias("predicted_fare")
    )


def duration_estimate_model(
    spark: SparkSession, tables_dir: str, split_date=DEFAULT_SPLIT, model_path: str | None = None
) -> DataFrame:
    """Fit trip minutes from distance, zones, hour and weekday on folders
    before ``split_date``; score the folders from it on."""
    train, test = _split(spark, tables_dir, split_date)
    model = _pipeline(["trip_distance"], "duration_minutes").fit(train)
    _save(model, spark, model_path, "duration-model")
    return model.transform(test).select(
        "source_day",
        "source_file",
        PICKUP,
        "trip_distance",
        "duration_minutes",
        F.col("prediction").alias("predicted_minutes"),
    )


def demand_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 7, data_end=None) -> DataFrame:
    """Seasonal forecast of pickups per zone and hour for the days after the data.

    For every zone of the lookup and every future hour, the forecast is the
    mean number of pickups in that hour of that weekday over the whole
    history: from the first landed folder day to ``data_end`` (default: the
    last one). Hours without a pickup in the history forecast zero.
    """
    trips = read_source_table(spark, tables_dir, "trip_records")
    first, last = trips.agg(F.min("source_day"), F.max("source_day")).first()
    start, end = validate_window(first or data_end, data_end or last)
    days = spark.range((end - start).days + 1).select(
        iso_weekday(F.date_add(F.lit(start), F.col("id").cast("int"))).alias("weekday")
    )
    lo = F.lit(start.isoformat() + " 00:00:00").cast("timestamp_ntz")
    origin = F.lit((end + dt.timedelta(days=1)).isoformat() + " 00:00:00").cast("timestamp_ntz")
    profile = (
        trips.where((F.col(PICKUP) >= lo) & (F.col(PICKUP) < origin))
        .groupBy("pulocationid", iso_weekday(F.to_date(PICKUP)).alias("weekday"), F.hour(PICKUP).alias("hour"))
        .agg(F.count(F.lit(1)).alias("pickups"))
        .join(days.groupBy("weekday").agg(F.count(F.lit(1)).alias("times")), "weekday")
        .select("pulocationid", "weekday", "hour", (F.col("pickups") / F.col("times")).alias("forecast_pickups"))
    )
    zones = read_source_table(spark, tables_dir, "taxi_zones").select(F.col("locationid").alias("pulocationid")).distinct()
    future = zones.withColumn("id", F.explode(F.sequence(F.lit(0), F.lit(horizon_days * 24 - 1)))).select(
        "pulocationid", (origin + F.make_dt_interval(hours=F.col("id"))).alias("hour_start")
    )
    slots = future.select(
        "*", iso_weekday(F.to_date("hour_start")).alias("weekday"), F.hour("hour_start").alias("hour")
    )
    return slots.join(profile, ["pulocationid", "weekday", "hour"], "left").select(
        "pulocationid",
        truncate_ntz("hour_start", "hour").alias("hour_start"),
        F.coalesce("forecast_pickups", F.lit(0.0)).alias("forecast_pickups"),
    )
