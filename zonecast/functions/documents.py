"""Weather documents: the JSON text a provider returns for one location.

A document holds ``list``, a time series of observations, of which the jobs
use the first element.  The raw zone stores the document tagged with the
location's ``city`` slug and its ``latitude``/``longitude`` text.

Parsing is done by ``from_json`` against a fixed schema: it is native, prunes
to the fields a plan needs, and reads whole numbers into double fields as
doubles.  ``from_json`` turns malformed text into a row of NULLs rather than
NULL, so every accessor first checks that the text is a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions.slots import epoch_to_date

WEATHER_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

OBSERVATION = T.StructType(
    [
        T.StructField("dt", T.LongType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("pressure", T.LongType()),
                    T.StructField("humidity", T.LongType()),
                    T.StructField("temp_min", T.DoubleType()),
                    T.StructField("temp_max", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType()), T.StructField("deg", T.LongType())])),
        T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
        T.StructField("weather", T.ArrayType(WEATHER_ENTRY)),
    ]
)

ALERT = T.StructType(
    [
        T.StructField("issuer", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

DOCUMENT = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("list", T.ArrayType(OBSERVATION)),
        T.StructField("alerts", T.ArrayType(ALERT)),
    ]
)

# The flat business table, in its published column order.
BUSINESS_COLUMNS = [
    ("city", "string"),
    ("latitude", "string"),
    ("longitude", "string"),
    ("main_weather", "string"),
    ("main_weather_description", "string"),
    ("temp", "double"),
    ("feels_like", "double"),
    ("pressure", "bigint"),
    ("humidity", "bigint"),
    ("temp_min", "double"),
    ("temp_max", "double"),
    ("speed", "double"),
    ("deg", "bigint"),
    ("clouds", "bigint"),
    ("collect_timestamp", "bigint"),
    ("date_partition", "string"),
]
BUSINESS_NAMES = [name for name, _ in BUSINESS_COLUMNS]
BUSINESS_DDL = ", ".join(f"{name} {kind}" for name, kind in BUSINESS_COLUMNS)

# Main weather conditions counted as rain.
RAINY_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text: Column | str) -> Column:
    """True when the text is exactly one JSON value, false otherwise (never NULL).

    The parser stops at the end of the first value, so the text is parsed as
    the first element of an array that goes on with the text's own hash: the
    hash is found behind it only if the value ends where the text does.
    Single quotes and repeated field names are refused.
    """
    t = _col(text)
    mark = F.xxhash64(t)
    parsed = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "bigint") == mark, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object, false otherwise (never NULL); see ``is_json``."""
    return F.coalesce(_col(text).rlike("^\\s*\\{"), F.lit(False)) & is_json(text)


def parse_document(text: Column | str, schema: T.StructType = DOCUMENT) -> Column:
    """Typed document, or NULL when the text is not a JSON object."""
    t = _col(text)
    return F.when(is_json_object(t), F.from_json(t, schema))


def first_observation(doc: Column) -> Column:
    """Element 0 of the document's ``list``; NULL when absent or empty."""
    return F.get(doc.getField("list"), 0)


def first_weather(obs: Column) -> Column:
    """Element 0 of an observation's ``weather``; NULL when absent or empty."""
    return F.get(obs.getField("weather"), 0)


def observation_columns(obs: Column) -> list[Column]:
    """Measurement columns of one observation, in business order."""
    weather = first_weather(obs)
    main = obs.getField("main")
    return [
        weather.getField("main").alias("main_weather"),
        weather.getField("description").alias("main_weather_description"),
        main.getField("temp").alias("temp"),
        main.getField("feels_like").alias("feels_like"),
        main.getField("pressure").alias("pressure"),
        main.getField("humidity").alias("humidity"),
        main.getField("temp_min").alias("temp_min"),
        main.getField("temp_max").alias("temp_max"),
        obs.getField("wind").getField("speed").alias("speed"),
        obs.getField("wind").getField("deg").alias("deg"),
        obs.getField("clouds").getField("all").alias("clouds"),
        obs.getField("dt").alias("collect_timestamp"),
    ]


def business_columns(doc: Column) -> list[Column]:
    """The 16 business columns of a parsed document (first observation only)."""
    obs = first_observation(doc)
    return [
        doc.getField("city").alias("city"),
        doc.getField("latitude").alias("latitude"),
        doc.getField("longitude").alias("longitude"),
        *observation_columns(obs),
        epoch_to_date(obs.getField("dt")).alias("date_partition"),
    ]


def first_dt(text: Column | str) -> Column:
    """``dt`` of the first list element of a JSON text, NULL when absent."""
    return first_observation(parse_document(text)).getField("dt")


def is_rainy(main_weather: Column | str) -> Column:
    return _col(main_weather).isin(*RAINY_CONDITIONS)


def to_document(c: Column) -> Column:
    """Serialise to one line of JSON, keeping null fields."""
    return F.to_json(c, {"ignoreNullFields": "false"})
