"""Models scored on held-out pending responses beat their simple baselines."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonecast.plans import models


def test_rain_classifier_beats_majority_class(spark, sf001):
    scored = models.rain_classifier(spark, sf001)
    stats = scored.agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
        F.avg(F.col("actual").cast("double")).alias("rain_rate"),
        F.count("*").alias("n"),
    ).first()
    assert stats.n > 100
    majority = max(stats.rain_rate, 1 - stats.rain_rate)
    assert stats.accuracy >= majority + 0.05


def test_next_hour_temperature_beats_persistence(spark, sf001):
    scored = models.next_hour_temperature(spark, sf001)
    stats = scored.agg(
        F.avg(F.abs(F.col("predicted_temp") - F.col("temp"))).alias("mae"),
        F.avg(F.abs(F.col("prev_temp") - F.col("temp"))).alias("persistence"),
        F.count("*").alias("n"),
    ).first()
    assert stats.n > 50
    assert stats.mae < stats.persistence
