"""Queries over the raw zone's object log: keys, versions, slots and documents.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.  "Current objects" are the last writes of keys
shaped ``raw/<date>/<hour>/<minute>/<city>.json`` with a real slot time
(``zonecast.operators.versions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.documents import first_observation, is_json, is_json_object, parse_document
from zonecast.functions.slots import DATE_SHAPE, RAW_PREFIX, key_part, raw_object_slot, slot_time
from zonecast.operators import versions
from zonecast.operators.asof import asof_join
from zonecast.operators.quality import check_report_row
from zonecast.sources import tables


def current(spark: SparkSession, folder: str, columns: dict[str, Column] | None = None) -> DataFrame:
    """Current raw objects; with ``columns``, those values instead of the body."""
    return versions.current_objects(tables.raw_objects(spark, folder), columns)


def keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every key's surviving write (latest landing, then greater version) and its write count."""
    return versions.keep_last(tables.raw_objects(spark, folder))


def key_prefix_filter(spark: SparkSession, folder: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Distinct stored keys under a prefix, compared case-sensitively."""
    raw = tables.raw_objects(spark, folder)
    return raw.select("object_key").where(F.col("object_key").startswith(prefix)).distinct()


def list_raw_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The object listing: key, last modification time and size of the current version."""
    sized = tables.raw_objects(spark, folder).select(
        "object_key", "version_id", "landed_at", F.octet_length("body").cast("bigint").alias("size_bytes")
    )
    cur = versions.latest_write(sized, ["object_key"], ["landed_at", "size_bytes"])
    return cur.select("object_key", F.col("landed_at").alias("last_modified"), "size_bytes")


def _raw_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.raw_objects(spark, folder)
    return raw.select("object_key").where(F.col("object_key").startswith(RAW_PREFIX)).distinct()


def parse_slot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Slot parts (folders 1 to 3) and slot time of every distinct raw key."""
    keys = _raw_keys(spark, folder)
    parts = keys.select(
        "object_key",
        key_part("object_key", 1).alias("date"),
        key_part("object_key", 2).alias("hour"),
        key_part("object_key", 3).alias("minute"),
    )
    return parts.withColumn("slot_ts", slot_time("date", "hour", "minute"))


def latest_slot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest slot named by raw keys, as its original folder texts.

    Slots compare as times, not text; equal times written differently go to
    the lexicographically smallest key.  No valid key gives one row of NULLs.
    This is a global arg-min, partially aggregated in every task.
    """
    keys = _raw_keys(spark, folder).where(F.size(F.split("object_key", "/")) >= 4)
    parsed = keys.select(
        "object_key",
        key_part("object_key", 1).alias("date"),
        key_part("object_key", 2).alias("hour"),
        key_part("object_key", 3).alias("minute"),
    ).withColumn("ts", slot_time("date", "hour", "minute"))
    best = parsed.where(F.col("ts").isNotNull()).agg(
        F.min_by(F.struct("date", "hour", "minute"), F.struct((-F.unix_seconds("ts")).alias("t"), "object_key")).alias("s")
    )
    return best.select("s.date", "s.hour", "s.minute")


def check_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw key's date folder must be a real ``yyyy-M-d`` date (year not 0000)."""
    keys = _raw_keys(spark, folder).where(F.size(F.split("object_key", "/")) >= 4)
    value = key_part("object_key", 1)
    valid = value.rlike(DATE_SHAPE) & ~value.startswith("0000") & F.try_to_date(value, "yyyy-M-d").isNotNull()
    failing = F.count_if(value.isNotNull() & ~F.coalesce(valid, F.lit(False)))
    return keys.agg(failing.alias("observed")).select(*check_report_row("date_format", "date", F.col("observed") == 0))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """No current object may lack a top-level city (bodies that are not objects count as NULL)."""
    cur = current(spark, folder, {"city": parse_document("body").getField("city")})
    return cur.agg(F.count_if(F.col("city").isNull()).alias("observed")).select(
        *check_report_row("not_null", "city", F.col("observed") == 0)
    )


def _objects_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder, {}).groupBy("slot_ts").agg(F.count("*").alias("row_count"))


def check_row_count(spark: SparkSession, folder: str, lo: int = 1, hi: int = 7000) -> DataFrame:
    """Per slot: its number of current objects lies in [lo, hi]."""
    per_slot = _objects_per_slot(spark, folder)
    return per_slot.select("slot_ts", "row_count", F.col("row_count").between(lo, hi).alias("success"))


def check_completeness(spark: SparkSession, folder: str, n: int = 27) -> DataFrame:
    """Per slot: exactly ``n`` current objects (rows, not distinct cities)."""
    per_slot = _objects_per_slot(spark, folder)
    return per_slot.select("slot_ts", "row_count", (F.col("row_count") == n).alias("success"))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Keys written more than once, with repeats, versions and distinct bodies."""
    digested = tables.raw_objects(spark, folder).select(
        "object_key", "version_id", "landed_at", F.sha2(F.col("body").cast("binary"), 256).alias("digest")
    )
    per_key = digested.groupBy("object_key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("version_id").alias("versions"),
        F.count_distinct("digest").alias("distinct_bodies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_key.where(F.col("row_count") > 1)


def slot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot: current objects, all writes of those keys, landing window and bytes."""
    raw = tables.raw_objects(spark, folder)
    keyed = raw.select(
        "object_key", "version_id", "landed_at", "body", raw_object_slot("object_key").alias("slot_ts")
    ).where(F.col("slot_ts").isNotNull())
    per_key = keyed.groupBy("object_key", "slot_ts").agg(
        F.max_by(F.struct("landed_at", F.octet_length("body").alias("bytes")), F.struct("landed_at", "version_id")).alias(
            "cur"
        ),
        F.count_distinct("version_id").alias("writes"),
    )
    return per_key.groupBy("slot_ts").agg(
        F.count("*").alias("objects"),
        F.sum("writes").alias("writes"),
        F.min("cur.landed_at").alias("first_landed"),
        F.max("cur.landed_at").alias("last_landed"),
        F.sum(F.col("cur.bytes").cast("bigint")).alias("total_bytes"),
    )


def date_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Each current object's partition date, from its first observation's time."""
    dt = first_observation(parse_document("body")).getField("dt")
    cur = current(spark, folder, {"date_partition": F.from_unixtime(dt, "yyyy-MM-dd")})
    return cur.select("object_key", "date_partition")


def first_observation_query(spark: SparkSession, folder: str) -> DataFrame:
    """First observation of each current document: list size, its time and weather mains."""
    doc = parse_document("body")
    obs = first_observation(doc)
    cur = current(
        spark,
        folder,
        {
            "is_object": is_json_object("body"),
            "_n": F.size(doc.getField("list")),
            "first_dt": obs.getField("dt"),
            "weather_mains": F.transform(obs.getField("weather"), lambda w: w.getField("main")),
        },
    ).where("is_object")
    return cur.select(
        "object_key",
        F.when(F.col("_n") >= 0, F.col("_n")).cast("int").alias("list_size"),
        "first_dt",
        "weather_mains",
        F.get("weather_mains", 0).alias("first_main"),
    )


def scan_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """All current objects read with one merged schema; bodies that are not objects are corrupt."""
    doc = parse_document("body")
    obs = first_observation(doc)
    size = F.size(doc.getField("list"))
    cur = current(
        spark,
        folder,
        {
            "corrupt": ~is_json_object("body"),
            "city": doc.getField("city"),
            "latitude": doc.getField("latitude"),
            "longitude": doc.getField("longitude"),
            "list_size": F.when(size >= 0, size).cast("int"),
            "first_dt": obs.getField("dt"),
            "first_temp": obs.getField("main").getField("temp"),
        },
    )
    return cur.where(F.col("object_key").endswith(".json")).select(
        "object_key", "corrupt", "city", "latitude", "longitude", "list_size", "first_dt", "first_temp"
    )


def latest_slot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Current objects of the newest slot only."""
    raw = tables.raw_objects(spark, folder)
    slot = raw_object_slot("object_key")
    # A key names its slot, so older slots are dropped before their bodies are parsed.
    newest = raw.where(slot == raw.agg(F.max(slot)).scalar())
    doc = parse_document("body")
    cur = versions.current_objects(newest, {"city": doc.getField("city"), "first_dt": first_observation(doc).getField("dt")})
    return cur.select("object_key", "city", "first_dt")


def all_list_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of each current document's observation list as a flat row.

    Only the fields the rows keep are taken out of each list element before
    the last-write shuffle; the list is exploded after it.
    """
    doc = parse_document("body")
    kept = F.transform(
        doc.getField("list"),
        lambda o: F.struct(
            o.getField("dt").alias("dt"),
            o.getField("main").getField("temp").alias("temp"),
            o.getField("main").getField("humidity").alias("humidity"),
            F.get(o.getField("weather"), 0).getField("main").alias("main_weather"),
        ),
    )
    cur = current(spark, folder, {"is_doc": doc.isNotNull(), "city": doc.getField("city"), "obs_list": kept})
    exploded = cur.where("is_doc").select("object_key", "city", F.posexplode("obs_list").alias("idx", "obs"))
    return exploded.select(
        "object_key",
        F.col("idx").cast("int").alias("idx"),
        "city",
        F.col("obs.dt").alias("dt"),
        F.col("obs.temp").alias("temp"),
        F.col("obs.humidity").alias("humidity"),
        F.col("obs.main_weather").alias("main_weather"),
    )


def weather_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per alert carried by a current document, with the size of its text.

    Text sizes are measured before the last-write shuffle, so the alert
    texts themselves never travel through it.
    """
    doc = parse_document("body")
    measured = F.transform(
        doc.getField("alerts"),
        lambda a: F.struct(
            a.getField("issuer").alias("issuer"),
            a.getField("event").alias("event"),
            F.char_length(a.getField("text")).cast("bigint").alias("text_chars"),
            F.when(
                a.getField("text").isNotNull(), F.size(F.regexp_extract_all(a.getField("text"), F.lit(r"\S+"), 0))
            ).cast("bigint").alias("words"),
        ),
    )
    cur = current(spark, folder, {"city": doc.getField("city"), "alerts": measured})
    exploded = cur.where(F.col("alerts").isNotNull()).select(
        "object_key", "city", F.posexplode("alerts").alias("idx", "a")
    )
    return exploded.select(
        "object_key",
        F.col("idx").cast("int").alias("idx"),
        "city",
        F.col("a.issuer").alias("issuer"),
        F.col("a.event").alias("event"),
        F.col("a.text_chars").alias("text_chars"),
        F.col("a.words").alias("words"),
    )


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that landed after a newer slot had already started landing.

    A slot is visible from its first landing on.  For an object of slot s
    landed at t, the newest slot visible just before t is an as-of lookup of
    the running maximum slot over first-landing times; the object is late
    when that slot is newer than s.  The per-slot table is bounded by the
    number of slots, so its running maximum is one small ordered window.
    """
    cur = current(spark, folder, {})
    slots = cur.groupBy("slot_ts").agg(F.min("landed_at").alias("first_landed"))
    running = slots.select(
        "first_landed",
        F.max("slot_ts").over(Window.orderBy("first_landed").rowsBetween(Window.unboundedPreceding, 0)).alias("seen_max"),
    )
    objs = cur.select("object_key", "slot_ts", "landed_at")
    joined = asof_join(objs, running, "landed_at", "first_landed", ["seen_max"], tie_order=["seen_max"], strict=True)
    late = joined.where(F.col("seen_max") > F.col("slot_ts"))
    return late.select(
        "object_key",
        "slot_ts",
        "landed_at",
        F.col("seen_max").alias("newer_slot_ts"),
        (F.unix_seconds("landed_at") - F.unix_seconds("slot_ts")).alias("delay_seconds"),
    )


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions of ``raw/`` keys that cannot be processed, with the first reason."""
    raw = tables.raw_objects(spark, folder).where(F.col("object_key").startswith(RAW_PREFIX))
    cur = versions.current_versions(raw)
    reason = (
        F.when(raw_object_slot("object_key").isNull(), F.lit("bad_key"))
        .when(is_json_object("body"), F.lit(None))
        .when(~is_json("body"), F.lit("not_json"))
        .otherwise(F.lit("not_object"))
    )
    return cur.select("object_key", "version_id", "landed_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, serialise back to one line keeping nulls, parse again; nothing is lost."""
    cur = current(spark, folder).where(is_json_object("body"))
    first = F.try_parse_json("body")
    text = F.to_json(first)
    second = F.try_parse_json(text)
    staged = cur.select(
        "object_key", F.to_json(first).alias("_t1"), text.alias("_text"), second.alias("_v2")
    )
    return staged.select(
        "object_key",
        F.try_variant_get("_v2", "$.city", "string").alias("city"),
        F.try_variant_get("_v2", "$.list[0].dt", "bigint").alias("first_dt"),
        F.try_variant_get("_v2", "$.list[0].main.feels_like", "double").alias("first_feels_like"),
        (F.col("_t1") == F.to_json("_v2")).alias("same"),
        (~F.col("_text").rlike("[\\r\\n]")).alias("one_line"),
    )


def asof_run_for_object(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute every current object to the latest run triggered at or before it landed."""
    from zonecast.functions.slots import payload_epoch

    cur = current(spark, folder, {}).select("object_key", "slot_ts", "landed_at")
    runs = tables.run_events(spark, folder).select(
        "run_id", "triggered_at", payload_epoch("payload").alias("run_slot_epoch")
    )
    joined = asof_join(cur, runs, "landed_at", "triggered_at", ["run_id", "run_slot_epoch"], tie_order=["run_id"])
    matches = F.when(F.col("run_id").isNotNull(), F.coalesce(F.col("run_slot_epoch") == F.unix_seconds("slot_ts"), F.lit(False)))
    return joined.select("object_key", "slot_ts", "landed_at", "run_id", matches.alias("slot_matches"))


def json_type(value: Column) -> Column:
    """JSON type of a variant value: null, boolean, integer, decimal, string, array or object."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == "VOID", F.lit("null"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lower(t))
    )


def _fields(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def _typed_paths(v: Column) -> Column:
    """Distinct (path, json_type) pairs of one document.

    Paths are the top-level fields, and the fields of the first observation
    as ``list.<field>``, one level deeper (``list.<field>.<sub>``) for
    object fields other than ``weather``.
    """

    def entry(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), json_type(value).alias("json_type"))

    def first_field(e: Column) -> Column:
        name = F.concat(F.lit("list."), e["key"])
        sub = F.when(e["key"] != "weather", _fields(e["value"]))
        below = F.transform(F.map_entries(sub), lambda s: entry(F.concat(name, F.lit("."), s["key"]), s["value"]))
        return F.when(sub.isNull(), F.array(entry(name, e["value"]))).otherwise(below)

    top = F.transform(F.map_entries(_fields(v)), lambda e: entry(e["key"], e["value"]))
    first = F.flatten(F.transform(F.map_entries(_fields(F.try_variant_get(v, "$.list[0]", "variant"))), first_field))
    return F.array_distinct(F.concat(top, F.coalesce(first, F.slice(top, 1, 0))))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot day: which top-level and first-observation fields documents carry, by JSON type.

    Each write's typed paths are worked out where it is read, so the
    last-write shuffle carries a short list of paths instead of the body.
    """
    raw = tables.raw_objects(spark, folder)
    parsed = raw.select("object_key", "version_id", "landed_at", "body", F.try_parse_json("body").alias("v"))
    v = F.col("v")
    cur = versions.current_objects(
        parsed, {"is_object": is_json_object("body"), "paths": F.when(v.isNotNull(), _typed_paths(v))}
    )
    docs = cur.where(F.col("is_object") & F.col("paths").isNotNull()).select(
        F.to_date("slot_ts").alias("day"), F.explode("paths").alias("p")
    )
    return docs.groupBy("day", F.col("p.path").alias("path"), F.col("p.json_type").alias("json_type")).agg(
        F.count("*").alias("documents")
    )


# Reference SQL (DuckDB, tables registered as views) stating what the
# queries above return; tests compare each query with its statement.
LAST_WRITE_PER_KEY_SQL = """
SELECT object_key,
       arg_max(version_id, landed_at::VARCHAR || lpad(version_id::VARCHAR, 20, '0')) AS version_id,
       timezone('UTC', max(landed_at)) AS landed_at,
       count(DISTINCT version_id) AS writes
FROM raw_objects GROUP BY object_key
"""

KEYS_UNDER_PREFIX_SQL = "SELECT DISTINCT object_key FROM raw_objects WHERE starts_with(object_key, 'raw/')"

OBJECT_LISTING_SQL = """
SELECT object_key, timezone('UTC', landed_at) AS last_modified, strlen(body)::BIGINT AS size_bytes
FROM raw_objects
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, version_id DESC) = 1
"""

SLOT_KEY_PARTS_SQL = """
WITH k AS (SELECT DISTINCT object_key, string_split(object_key, '/') AS p FROM raw_objects
           WHERE starts_with(object_key, 'raw/'))
SELECT object_key, p[2] AS date, p[3] AS hour, p[4] AS minute,
       CASE WHEN regexp_full_match(p[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(p[2], '0000')
                 AND regexp_full_match(p[3], '[0-9]{1,2}') AND regexp_full_match(p[4], '[0-9]{1,2}')
            THEN try_strptime(p[2] || ' ' || p[3] || ':' || p[4], '%Y-%m-%d %H:%M') END AS slot_ts
FROM k
"""

REPEATED_KEYS_SQL = """
SELECT object_key, count(*) AS row_count, count(DISTINCT version_id) AS versions,
       count(DISTINCT body) AS distinct_bodies,
       timezone('UTC', min(landed_at)) AS first_landed, timezone('UTC', max(landed_at)) AS last_landed
FROM raw_objects GROUP BY object_key HAVING count(*) > 1
"""

ROWS_PER_SLOT_IN_RANGE_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + """
SELECT slot_ts, count(*) AS row_count, count(*) BETWEEN 1 AND 7000 AS success FROM cur GROUP BY slot_ts
"""
)

ROWS_PER_SLOT_COMPLETE_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + """
SELECT slot_ts, count(*) AS row_count, count(*) = 27 AS success FROM cur GROUP BY slot_ts
"""
)

SLOT_INVENTORY_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + """
, writes AS (SELECT slot_ts, count(DISTINCT version_id) AS writes FROM timed WHERE slot_ts IS NOT NULL GROUP BY slot_ts)
SELECT c.slot_ts, count(*) AS objects, any_value(w.writes) AS writes, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, sum(strlen(body))::BIGINT AS total_bytes
FROM cur c JOIN writes w USING (slot_ts) GROUP BY c.slot_ts
"""
)

FIRST_OBSERVATION_DATE_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + """
SELECT object_key,
       CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
            THEN strftime(timezone('UTC', to_timestamp(TRY_CAST(json_extract_string(body, '$.list[0].dt') AS BIGINT))),
                          '%Y-%m-%d') END AS date_partition
FROM cur
"""
)

LATE_OBJECTS_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + """
, f AS (SELECT slot_ts, min(landed_at) AS first_landed FROM cur GROUP BY slot_ts)
SELECT c.object_key, c.slot_ts, c.landed_at, max(f.slot_ts) AS newer_slot_ts,
       (epoch_ms(c.landed_at) // 1000 - epoch_ms(c.slot_ts) // 1000)::BIGINT AS delay_seconds
FROM cur c JOIN f ON f.slot_ts > c.slot_ts AND f.first_landed < c.landed_at
GROUP BY c.object_key, c.slot_ts, c.landed_at
"""
)

RUN_PER_OBJECT_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + """
, r AS (SELECT run_id, timezone('UTC', triggered_at) AS trig,
               TRY_CAST(json_extract_string(payload, '$.date') AS BIGINT) AS e FROM run_events),
p AS (SELECT c.object_key, arg_max(r.run_id, (r.trig, r.run_id)) AS run_id
      FROM cur c JOIN r ON r.trig <= c.landed_at GROUP BY c.object_key)
SELECT c.object_key, c.slot_ts, c.landed_at, p.run_id,
       CASE WHEN p.run_id IS NOT NULL THEN coalesce(r.e = epoch(c.slot_ts)::BIGINT, false) END AS slot_matches
FROM cur c LEFT JOIN p USING (object_key) LEFT JOIN r ON r.run_id = p.run_id
"""
)

NEWEST_SLOT_SQL = """
WITH k AS (SELECT DISTINCT object_key, string_split(object_key, '/') AS p FROM raw_objects
           WHERE starts_with(object_key, 'raw/') AND len(string_split(object_key, '/')) >= 4),
t AS (SELECT object_key, p[2] AS date, p[3] AS hour, p[4] AS minute,
             CASE WHEN regexp_full_match(p[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(p[2], '0000')
                       AND regexp_full_match(p[3], '[0-9]{1,2}') AND regexp_full_match(p[4], '[0-9]{1,2}')
                  THEN try_strptime(p[2] || ' ' || p[3] || ':' || p[4], '%Y-%m-%d %H:%M') END AS ts
      FROM k),
best AS (SELECT date, hour, minute FROM t WHERE ts IS NOT NULL ORDER BY ts DESC, object_key LIMIT 1)
SELECT b.date, b.hour, b.minute FROM (SELECT 1) AS one LEFT JOIN best AS b ON true
"""

DATE_FOLDER_FORMAT_SQL = """
WITH v AS (SELECT DISTINCT object_key, string_split(object_key, '/')[2] AS d FROM raw_objects
           WHERE starts_with(object_key, 'raw/') AND len(string_split(object_key, '/')) >= 4)
SELECT 'date_format' AS check_name, 'date' AS column_name, count(*) AS observed, count(*) = 0 AS success
FROM v
WHERE d IS NOT NULL
  AND NOT coalesce(regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(d, '0000')
                   AND try_strptime(d, '%Y-%m-%d') IS NOT NULL, false)
"""

# A body counts as a document only when it is valid JSON whose top level is an object.
_DOCUMENT_BODY = "CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'"

MISSING_CITY_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + f"""
SELECT 'not_null' AS check_name, 'city' AS column_name,
       count_if(CASE WHEN {_DOCUMENT_BODY} THEN json_extract_string(body, '$.city') END IS NULL) AS observed,
       observed = 0 AS success
FROM cur
"""
)

FIRST_OBSERVATION_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + f"""
, docs AS (SELECT object_key, body FROM cur WHERE {_DOCUMENT_BODY}),
firsts AS (
  SELECT object_key,
         CASE WHEN json_type(body, '$.list') = 'ARRAY' THEN json_array_length(body, '$.list')::INTEGER END AS list_size,
         TRY_CAST(json_extract_string(body, '$.list[0].dt') AS BIGINT) AS first_dt,
         CASE WHEN json_type(body, '$.list[0]') = 'OBJECT' AND json_type(body, '$.list[0].weather') = 'ARRAY'
              THEN list_transform(CAST(json_extract(body, '$.list[0].weather') AS JSON[]),
                                  lambda w: json_extract_string(w, '$.main')) END AS weather_mains
  FROM docs)
SELECT object_key, list_size, first_dt, weather_mains, weather_mains[1] AS first_main FROM firsts
"""
)

MERGED_SCAN_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + f"""
, docs AS (SELECT object_key, coalesce({_DOCUMENT_BODY}, false) AS is_doc, body FROM cur
           WHERE ends_with(object_key, '.json'))
SELECT object_key, NOT is_doc AS corrupt,
       CASE WHEN is_doc THEN json_extract_string(body, '$.city') END AS city,
       CASE WHEN is_doc THEN json_extract_string(body, '$.latitude') END AS latitude,
       CASE WHEN is_doc THEN json_extract_string(body, '$.longitude') END AS longitude,
       CASE WHEN is_doc AND json_type(body, '$.list') = 'ARRAY' THEN json_array_length(body, '$.list')::INTEGER END
         AS list_size,
       CASE WHEN is_doc THEN TRY_CAST(json_extract_string(body, '$.list[0].dt') AS BIGINT) END AS first_dt,
       CASE WHEN is_doc THEN TRY_CAST(json_extract_string(body, '$.list[0].main.temp') AS DOUBLE) END AS first_temp
FROM docs
"""
)

LIST_ELEMENTS_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + f"""
, docs AS (SELECT object_key, json_extract_string(body, '$.city') AS city,
                  CAST(json_extract(body, '$.list') AS JSON[]) AS elements
           FROM cur WHERE {_DOCUMENT_BODY} AND json_type(body, '$.list') = 'ARRAY'),
rows AS (SELECT object_key, city, unnest(elements) AS e, unnest(range(len(elements))) AS idx FROM docs)
SELECT object_key, idx::INTEGER AS idx, city,
       TRY_CAST(json_extract_string(e, '$.dt') AS BIGINT) AS dt,
       TRY_CAST(json_extract_string(e, '$.main.temp') AS DOUBLE) AS temp,
       TRY_CAST(json_extract_string(e, '$.main.humidity') AS BIGINT) AS humidity,
       json_extract_string(e, '$.weather[0].main') AS main_weather
FROM rows
"""
)

ALERTS_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + f"""
, docs AS (SELECT object_key, json_extract_string(body, '$.city') AS city,
                  CAST(json_extract(body, '$.alerts') AS JSON[]) AS alerts
           FROM cur WHERE {_DOCUMENT_BODY} AND json_type(body, '$.alerts') = 'ARRAY'),
rows AS (SELECT object_key, city, unnest(alerts) AS a, unnest(range(len(alerts))) AS idx FROM docs),
texts AS (SELECT object_key, idx, city, json_extract_string(a, '$.issuer') AS issuer,
                 json_extract_string(a, '$.event') AS event, json_extract_string(a, '$.text') AS text FROM rows)
SELECT object_key, idx::INTEGER AS idx, city, issuer, event, length(text)::BIGINT AS text_chars,
       CASE WHEN text IS NOT NULL THEN len(regexp_extract_all(text, '\\S+'))::BIGINT END AS words
FROM texts
"""
)
