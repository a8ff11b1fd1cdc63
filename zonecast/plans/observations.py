"""Analytics over the business observation history.

The history holds one row per (city, collect_timestamp): every current raw
object is flattened to its first observation, and when several objects carry
the same city and observation time the one from the newest slot wins
(``zonecast.operators.business.observations``).  Because the key contains
the observation hour, a city's series holds at most one row per distinct
observation time, so per-city windows below are bounded by the hours of the
collected span, not by how often a place was written.

Aggregates are expressed with built-in functions so Spark combines them
partially before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.documents import is_rainy
from zonecast.functions.geo import parse_coordinate
from zonecast.operators import business, versions
from zonecast.sources import tables

HOUR = 3600
DAY = 86400
# HLL sketch size for approximate distinct counts: 2^14 buckets, about 0.8%
# standard error; exact while the sketch is in its list or set mode.
HLL_LG_K = 14
# Rank accuracy of approximate percentiles: an error of 1/accuracy in rank.
PERCENTILE_ACCURACY = 10_000


def backfill_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Business rows of every current object whose body is a JSON object.

    Bodies are flattened before the last-write shuffle, so only the business
    columns are shuffled (``business.current_business_rows``).
    """
    return business.current_business_rows(tables.raw_objects(spark, folder))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The observation history: one business row per (city, collect_timestamp)."""
    return business.observations(backfill_rows(spark, folder))


def _series_window() -> Window:
    return Window.partitionBy("city").orderBy("collect_timestamp")


def daily_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and day: observations and temperature, humidity and wind statistics."""
    obs = history(spark, folder)
    return obs.groupBy("city", "date_partition").agg(
        F.count("*").alias("observations"),
        F.min("temp_min").alias("min_temp"),
        F.max("temp_max").alias("max_temp"),
        F.avg("temp").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("speed").alias("max_speed"),
    )


def condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and distinct cities per day and main weather condition."""
    obs = history(spark, folder)
    return obs.groupBy("date_partition", "main_weather").agg(
        F.count("*").alias("observations"), F.count_distinct("city").alias("cities")
    )


def approx_distinct_cities_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cities per day with mergeable HLL sketches; exact row counts."""
    obs = history(spark, folder)
    return obs.groupBy("date_partition").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("city", HLL_LG_K)).alias("cities"),
        F.count("*").alias("observations"),
    )


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per city."""
    obs = history(spark, folder).where(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    per_city = obs.groupBy("city").agg(q.alias("q"), F.count("*").alias("samples"))
    return per_city.select(
        "city",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
        "samples",
    )


def city_weather_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of humidity with temperature and with cloud cover, per city."""
    obs = history(spark, folder)

    def paired(x: str, y: str, label: str) -> list:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        hx = F.when(both, F.col(x).cast("double"))
        hy = F.when(both, F.col(y).cast("double"))
        return [
            F.count_if(both).alias(f"n_{label}"),
            F.covar_pop(hx, hy).alias(f"_c_{label}"),
            F.stddev_pop(hx).alias(f"_sx_{label}"),
            F.stddev_pop(hy).alias(f"_sy_{label}"),
        ]

    stats = obs.groupBy("city").agg(*paired("humidity", "temp", "temp"), *paired("humidity", "clouds", "clouds"))

    def guarded(label: str):
        # F.corr raises for a city whose values never change.
        spread = F.when(F.col(f"n_{label}") >= 3, F.col(f"_sx_{label}") * F.col(f"_sy_{label}"))
        return F.try_divide(f"_c_{label}", spread)

    return stats.select(
        "city",
        "n_temp",
        guarded("temp").alias("corr_humidity_temp"),
        "n_clouds",
        guarded("clouds").alias("corr_humidity_clouds"),
    )


def grid_cell_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily observations per one-degree latitude/longitude cell."""
    obs = history(spark, folder)
    lat = parse_coordinate("latitude", 90)
    lon = parse_coordinate("longitude", 180)
    located = obs.select("*", lat.alias("_lat"), lon.alias("_lon")).where(
        F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    )
    return located.groupBy(
        "date_partition",
        F.floor("_lat").cast("int").alias("lat_cell"),
        F.floor("_lon").cast("int").alias("lon_cell"),
    ).agg(F.count_distinct("city").alias("cities"), F.count("*").alias("observations"), F.avg("temp").alias("avg_temp"))


def hottest_per_day_top10(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` hottest observations of each day.

    ``row_number() <= k`` lets Spark insert a partial window group limit
    before the shuffle, so each task forwards at most ``k`` rows per day.
    """
    obs = history(spark, folder).where(F.col("temp").isNotNull())
    w = Window.partitionBy("date_partition").orderBy(F.desc("temp"), F.asc("city"), F.asc("collect_timestamp"))
    ranked = obs.select("date_partition", "city", "collect_timestamp", "temp", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "date_partition", F.col("rank").cast("int"), "city", "collect_timestamp", "temp"
    )


def stale_cities(spark: SparkSession, folder: str, max_lag_seconds: int = DAY) -> DataFrame:
    """Cities whose newest observation lags the newest overall by more than a day."""
    obs = history(spark, folder)
    per_city = obs.groupBy("city").agg(F.max("collect_timestamp").alias("last_collect"))
    newest = per_city.agg(F.max("last_collect")).scalar()
    lag = newest - F.col("last_collect")
    return per_city.where(lag > max_lag_seconds).select(
        "city", "last_collect", F.floor(lag / HOUR).cast("bigint").alias("hours_behind")
    )


def temperature_anomalies(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Observations at least ``threshold`` population standard deviations from their city's mean."""
    obs = history(spark, folder).where(F.col("temp").isNotNull())
    stats = obs.groupBy("city").agg(F.avg("temp").alias("_mean"), F.stddev_pop("temp").alias("_sd"))
    joined = obs.select("city", "collect_timestamp", "temp").join(stats, "city")
    z = (F.col("temp") - F.col("_mean")) / F.col("_sd")
    return joined.where((F.col("_sd") > 0) & (F.abs(F.col("temp") - F.col("_mean")) >= threshold * F.col("_sd"))).select(
        "city", "collect_timestamp", "temp", z.alias("z")
    )


def temperature_jumps(spark: SparkSession, folder: str, min_delta: float = 5.0) -> DataFrame:
    """Hour-over-hour temperature changes of at least ``min_delta`` kelvin.

    The previous hour is found by an equi-join on (city, time - 3600): the
    key is unique per side, so no group is ever gathered in one task.
    """
    obs = history(spark, folder).where(F.col("temp").isNotNull()).select("city", "collect_timestamp", "temp")
    prev = obs.select(
        "city", (F.col("collect_timestamp") + HOUR).alias("collect_timestamp"), F.col("temp").alias("prev_temp")
    )
    joined = obs.join(prev, ["city", "collect_timestamp"])
    delta = F.col("temp") - F.col("prev_temp")
    return joined.where(F.abs(delta) >= min_delta).select(
        "city", "collect_timestamp", "prev_temp", "temp", delta.alias("delta")
    )


def rolling_24h_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour mean temperature, window (t - 86400, t], for every observation."""
    obs = history(spark, folder).select("city", "collect_timestamp", "temp")
    w = _series_window().rangeBetween(-(DAY - 1), 0)
    samples = F.count("temp").over(w)
    return obs.select(
        "city",
        "collect_timestamp",
        "temp",
        samples.alias("samples"),
        F.avg("temp").over(w).alias("avg_temp_24h"),
    )


def weather_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive (condition, next condition) pairs over all cities."""
    obs = history(spark, folder).select("city", "collect_timestamp", "main_weather")
    pairs = obs.select(
        F.col("main_weather").alias("from_main"), F.lead("main_weather").over(_series_window()).alias("to_main")
    )
    return (
        pairs.where(F.col("from_main").isNotNull() & F.col("to_main").isNotNull())
        .groupBy("from_main", "to_main")
        .agg(F.count("*").alias("transitions"))
    )


def rain_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of consecutive rainy hourly observations per city."""
    obs = history(spark, folder).select("city", "collect_timestamp", "main_weather")
    w = _series_window()
    rainy = F.coalesce(is_rainy("main_weather"), F.lit(False))
    prev_rainy = F.lag(rainy).over(w)
    prev_ts = F.lag("collect_timestamp").over(w)
    continues = F.coalesce(prev_rainy & (F.col("collect_timestamp") - prev_ts == HOUR), F.lit(False))
    flagged = obs.select("city", "collect_timestamp", rainy.alias("rainy"), (rainy & ~continues).alias("starts"))
    numbered = flagged.select(
        "city", "collect_timestamp", "rainy", F.sum(F.col("starts").cast("int")).over(w).alias("spell_no")
    )
    return (
        numbered.where("rainy")
        .groupBy("city", "spell_no")
        .agg(
            F.min("collect_timestamp").alias("spell_start"),
            F.max("collect_timestamp").alias("spell_end"),
            F.count("*").alias("hours"),
        )
        .drop("spell_no")
    )


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours missing between consecutive observations of each city."""
    obs = history(spark, folder).select("city", "collect_timestamp")
    nxt = F.lead("collect_timestamp").over(_series_window())
    pairs = obs.select("city", F.col("collect_timestamp").alias("a"), nxt.alias("b"))
    gaps = pairs.where(F.col("b") - F.col("a") > HOUR)
    return gaps.select(
        "city",
        (F.col("a") + HOUR).alias("gap_start"),
        (F.col("b") - HOUR).alias("gap_end"),
        (F.floor((F.col("b") - F.col("a")) / HOUR) - 1).cast("bigint").alias("missing_hours"),
    )


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every city resampled to a complete hourly series from its first to last observation.

    The hourly grid is generated per city with ``sequence``; grid rows and
    observations are merged in time order so the last known temperature,
    including one observed between grid hours, carries into each hour.
    """
    obs = history(spark, folder).select("city", "collect_timestamp", "temp")
    bounds = obs.groupBy("city").agg(F.min("collect_timestamp").alias("f"), F.max("collect_timestamp").alias("l"))
    grid = bounds.select("city", F.explode(F.sequence("f", "l", F.lit(HOUR).cast("bigint"))).alias("t")).select(
        "city", "t", F.lit(1).alias("kind"), F.lit(None).cast("double").alias("temp"), F.lit(False).alias("seen")
    )
    points = obs.select("city", F.col("collect_timestamp").alias("t"), F.lit(0).alias("kind"), "temp", F.lit(True).alias("seen"))
    merged = points.unionByName(grid)
    w = Window.partitionBy("city").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.select(
        "city",
        "t",
        "kind",
        F.last("temp", ignorenulls=True).over(w).alias("carried"),
        F.max(F.when(F.col("seen"), F.col("t"))).over(w).alias("last_seen"),
    )
    return carried.where(F.col("kind") == 1).select(
        "city",
        F.col("t").alias("hour_epoch"),
        F.coalesce(F.col("last_seen") == F.col("t"), F.lit(False)).alias("observed"),
        F.col("carried").alias("temp"),
    )


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Observation counts per city, 16 compass sectors and four speed bands."""
    obs = history(spark, folder).where(F.col("deg").isNotNull() & F.col("speed").isNotNull())
    sector = F.floor(F.pmod(F.col("deg") + F.lit(11.25), F.lit(360.0)) / 22.5).cast("int")
    speed = F.col("speed")
    band = F.when(speed < 2, 0).when(speed < 5, 1).when(speed < 10, 2).otherwise(3)
    return obs.groupBy("city", sector.alias("sector"), band.alias("speed_band")).agg(F.count("*").alias("observations"))


def observation_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Observations carried by two or more objects, and whether their temperatures disagree."""
    rows = backfill_rows(spark, folder).where(F.col("city").isNotNull() & F.col("collect_timestamp").isNotNull())
    grouped = rows.groupBy("city", "collect_timestamp").agg(
        F.count("*").alias("copies"),
        F.count_distinct("temp").alias("distinct_temps"),
        F.max_by("object_key", F.struct("slot_ts", "landed_at", "version_id")).alias("latest_key"),
    )
    return grouped.where(F.col("copies") >= 2)


def city_coordinate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned (type-2) history of each city's coordinates as seen in landed objects."""
    from zonecast.operators.history import coordinate_periods

    rows = backfill_rows(spark, folder).where(F.col("city").isNotNull())
    return coordinate_periods(rows.select("city", "slot_ts", "object_key", "latitude", "longitude"))


# Reference SQL (DuckDB, tables registered as views) for queries above.
_HISTORY = "WITH " + versions.CURRENT_OBJECTS_CTE + ", " + business.HISTORY_CTE

DAILY_CITY_SUMMARY_SQL = (
    _HISTORY
    + """
SELECT city, date_partition, count(*) AS observations, min(temp_min) AS min_temp, max(temp_max) AS max_temp,
       avg(temp) AS avg_temp, avg(humidity) AS avg_humidity, max(speed) AS max_speed
FROM obs GROUP BY city, date_partition
"""
)

CONDITIONS_PER_DAY_SQL = (
    _HISTORY
    + """
SELECT date_partition, main_weather, count(*) AS observations, count(DISTINCT city) AS cities
FROM obs GROUP BY date_partition, main_weather
"""
)

GAPS_BETWEEN_OBSERVATIONS_SQL = (
    _HISTORY
    + """
, p AS (SELECT city, collect_timestamp AS a, lead(collect_timestamp) OVER (PARTITION BY city ORDER BY collect_timestamp) AS b
        FROM obs)
SELECT city, a + 3600 AS gap_start, b - 3600 AS gap_end, ((b - a) // 3600 - 1)::BIGINT AS missing_hours
FROM p WHERE b - a > 3600
"""
)

WIND_SECTORS_SQL = (
    _HISTORY
    + """
SELECT city, floor(((deg + 11.25) % 360) / 22.5)::INT AS sector,
       CASE WHEN speed < 2 THEN 0 WHEN speed < 5 THEN 1 WHEN speed < 10 THEN 2 ELSE 3 END AS speed_band,
       count(*) AS observations
FROM obs WHERE deg IS NOT NULL AND speed IS NOT NULL GROUP BY ALL
"""
)

HOURLY_JUMPS_SQL = (
    _HISTORY
    + """
SELECT o.city, o.collect_timestamp, p.temp AS prev_temp, o.temp, o.temp - p.temp AS delta
FROM obs o JOIN obs p ON p.city = o.city AND p.collect_timestamp = o.collect_timestamp - 3600
WHERE o.temp IS NOT NULL AND p.temp IS NOT NULL AND abs(o.temp - p.temp) >= 5.0
"""
)

BUSINESS_HISTORY_SQL = _HISTORY + "SELECT * FROM obs"

STALE_CITIES_SQL = (
    _HISTORY
    + """
, last AS (SELECT city, max(collect_timestamp) AS last_collect FROM obs GROUP BY city),
m AS (SELECT max(collect_timestamp) AS newest FROM obs)
SELECT city, last_collect, ((newest - last_collect) // 3600)::BIGINT AS hours_behind
FROM last, m WHERE newest - last_collect > 86400
"""
)

TEMPERATURE_ANOMALIES_SQL = (
    _HISTORY
    + """
, s AS (SELECT city, avg(temp) AS mu, stddev_pop(temp) AS sd FROM obs WHERE temp IS NOT NULL GROUP BY city)
SELECT o.city, o.collect_timestamp, o.temp, (o.temp - s.mu) / s.sd AS z
FROM obs o JOIN s USING (city)
WHERE o.temp IS NOT NULL AND s.sd > 0 AND abs(o.temp - s.mu) >= 3 * s.sd
"""
)

HOTTEST_PER_DAY_SQL = (
    _HISTORY
    + """
, r AS (SELECT date_partition, city, collect_timestamp, temp,
               row_number() OVER (PARTITION BY date_partition ORDER BY temp DESC, city, collect_timestamp) AS rank
        FROM obs WHERE temp IS NOT NULL)
SELECT date_partition, rank::INT AS rank, city, collect_timestamp, temp FROM r WHERE rank <= 10
"""
)

TRAILING_DAY_MEAN_SQL = (
    _HISTORY
    + """
SELECT city, collect_timestamp, temp, count(temp) OVER w AS samples, avg(temp) OVER w AS avg_temp_24h
FROM obs
WINDOW w AS (PARTITION BY city ORDER BY collect_timestamp RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
"""
)

CONDITION_TRANSITIONS_SQL = (
    _HISTORY
    + """
, p AS (SELECT main_weather AS from_main,
               lead(main_weather) OVER (PARTITION BY city ORDER BY collect_timestamp) AS to_main FROM obs)
SELECT from_main, to_main, count(*) AS transitions FROM p
WHERE from_main IS NOT NULL AND to_main IS NOT NULL GROUP BY from_main, to_main
"""
)

RAIN_SPELLS_SQL = (
    _HISTORY
    + """
, f AS (SELECT city, collect_timestamp AS t,
               coalesce(main_weather IN ('Rain', 'Drizzle', 'Thunderstorm'), false) AS rainy FROM obs),
s AS (SELECT city, t, rainy,
             rainy AND NOT coalesce(lag(rainy) OVER w AND t - lag(t) OVER w = 3600, false) AS starts
      FROM f WINDOW w AS (PARTITION BY city ORDER BY t)),
n AS (SELECT city, t, rainy, sum(starts::INT) OVER (PARTITION BY city ORDER BY t) AS spell_no FROM s)
SELECT city, min(t) AS spell_start, max(t) AS spell_end, count(*) AS hours
FROM n WHERE rainy GROUP BY city, spell_no
"""
)

GRID_CELLS_SQL = (
    _HISTORY
    + """
, c AS (SELECT *,
          CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS lat,
          CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS lon
        FROM obs)
SELECT date_partition, floor(lat)::INT AS lat_cell, floor(lon)::INT AS lon_cell,
       count(DISTINCT city) AS cities, count(*) AS observations, avg(temp) AS avg_temp
FROM c WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
"""
)

REPEATED_OBSERVATIONS_SQL = (
    _HISTORY
    + """
SELECT city, collect_timestamp, count(*) AS copies, count(DISTINCT temp) AS distinct_temps,
       arg_max(object_key, (slot_ts, landed_at, version_id)) AS latest_key
FROM rows WHERE city IS NOT NULL AND collect_timestamp IS NOT NULL
GROUP BY city, collect_timestamp HAVING count(*) >= 2
"""
)

HUMIDITY_CORRELATIONS_SQL = (
    _HISTORY
    + """
, s AS (SELECT city,
          count(*) FILTER (WHERE humidity IS NOT NULL AND temp IS NOT NULL) AS n_temp,
          corr(humidity, temp) AS c_t, var_pop(humidity) FILTER (WHERE temp IS NOT NULL) AS vh_t,
          var_pop(temp) FILTER (WHERE humidity IS NOT NULL) AS vt,
          count(*) FILTER (WHERE humidity IS NOT NULL AND clouds IS NOT NULL) AS n_clouds,
          corr(humidity, clouds) AS c_c, var_pop(humidity) FILTER (WHERE clouds IS NOT NULL) AS vh_c,
          var_pop(clouds) FILTER (WHERE humidity IS NOT NULL) AS vc
        FROM obs GROUP BY city)
SELECT city, n_temp, CASE WHEN n_temp >= 3 AND vh_t > 0 AND vt > 0 THEN c_t END AS corr_humidity_temp,
       n_clouds, CASE WHEN n_clouds >= 3 AND vh_c > 0 AND vc > 0 THEN c_c END AS corr_humidity_clouds
FROM s
"""
)

HOURLY_GRID_SQL = (
    _HISTORY
    + """
, b AS (SELECT city, min(collect_timestamp) AS f, max(collect_timestamp) AS l FROM obs GROUP BY city),
g AS (SELECT city, unnest(range(f, l + 1, 3600)) AS h FROM b),
known AS (SELECT city, collect_timestamp, temp FROM obs WHERE temp IS NOT NULL)
SELECT g.city, g.h AS hour_epoch, o.city IS NOT NULL AS observed, k.temp
FROM g
LEFT JOIN obs AS o ON o.city = g.city AND o.collect_timestamp = g.h
ASOF LEFT JOIN known AS k ON k.city = g.city AND k.collect_timestamp <= g.h
"""
)

COORDINATE_PERIODS_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + """
, objects AS (SELECT object_key, slot_ts, CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AS is_doc, body
             FROM cur),
docs AS (SELECT object_key, slot_ts, CASE WHEN is_doc THEN json_extract_string(body, '$.city') END AS city,
                CASE WHEN is_doc THEN json_extract_string(body, '$.latitude') END AS latitude,
                CASE WHEN is_doc THEN json_extract_string(body, '$.longitude') END AS longitude
         FROM objects WHERE is_doc),
marked AS (
  SELECT city, slot_ts, object_key, latitude, longitude,
         CASE WHEN row_number() OVER w > 1 AND (lag(latitude) OVER w IS NOT DISTINCT FROM latitude)
                   AND (lag(longitude) OVER w IS NOT DISTINCT FROM longitude) THEN 0 ELSE 1 END AS starts
  FROM docs WHERE city IS NOT NULL
  WINDOW w AS (PARTITION BY city ORDER BY slot_ts, object_key)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY city ORDER BY slot_ts, object_key
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period_no
  FROM marked),
periods AS (
  SELECT city, period_no, min(slot_ts) AS valid_from, any_value(latitude) AS latitude, any_value(longitude) AS longitude
  FROM numbered GROUP BY city, period_no)
SELECT city, period_no::INTEGER AS period_no, valid_from, latitude, longitude,
       lead(valid_from) OVER (PARTITION BY city ORDER BY period_no) AS valid_to,
       lead(valid_from) OVER (PARTITION BY city ORDER BY period_no) IS NULL AS is_current
FROM periods
"""
)
