"""Statistics over observations, on documents made up for the tests."""

from __future__ import annotations

import json

import duckdb
import pytest

from tests.conftest import rows_of
from zonecast.plans import observations


def test_correlation_is_null_where_a_value_never_changes(spark, tmp_path):
    hour = 1_711_321_200
    weather = {  # city: (humidity, temperature, clouds) of each hour
        "steady": [(50, 280.0, 10), (50, 281.0, 20), (50, 283.0, 40)],
        "clear": [(50, 280.0, 0), (60, 281.0, 0), (70, 282.0, 0)],
        "short": [(50, 280.0, 10), (50, 281.0, 20)],
    }
    rows = []
    for city, hours in weather.items():
        for i, (humidity, temp, clouds) in enumerate(hours):
            seen = {"dt": hour + 3600 * i, "main": {"humidity": humidity, "temp": temp}, "clouds": {"all": clouds}}
            rows.append((f"raw/2024-03-25/0{i}/00/{city}.json", len(rows), json.dumps({"city": city, "list": [seen]})))
    objects = spark.createDataFrame(rows, "object_key string, version_id long, body string")
    objects.selectExpr("object_key", "version_id", "timestamp'2024-03-25 12:00:00' AS landed_at", "body").write.parquet(f"{tmp_path}/raw_objects.parquet")

    got = {r.city: tuple(r)[1:] for r in observations.city_weather_correlations(spark, str(tmp_path)).collect()}
    assert got == {"steady": (3, None, 3, None), "clear": (3, pytest.approx(1.0), 3, None), "short": (2, None, 2, None)}

    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW raw_objects AS SELECT * FROM read_parquet('{tmp_path}/raw_objects.parquet/*.parquet')")
    assert rows_of((c, *v) for c, v in got.items()) == rows_of(con.execute(observations.HUMIDITY_CORRELATIONS_SQL).fetchall())
