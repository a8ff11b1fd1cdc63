"""Each query against its reference SQL, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import rows_of
from zonecast.plans import fetch_log, locations, observations, raw_zone, runs

TABLES = ["locations", "run_events", "raw_objects", "fetch_attempts"]

CASES = {
    "keep_last": (raw_zone.keep_last, raw_zone.LAST_WRITE_PER_KEY_SQL),
    "key_prefix_filter": (raw_zone.key_prefix_filter, raw_zone.KEYS_UNDER_PREFIX_SQL),
    "list_raw_keys": (raw_zone.list_raw_keys, raw_zone.OBJECT_LISTING_SQL),
    "parse_slot_keys": (raw_zone.parse_slot_keys, raw_zone.SLOT_KEY_PARTS_SQL),
    "duplicate_landings": (raw_zone.duplicate_landings, raw_zone.REPEATED_KEYS_SQL),
    "check_row_count": (raw_zone.check_row_count, raw_zone.ROWS_PER_SLOT_IN_RANGE_SQL),
    "check_completeness": (raw_zone.check_completeness, raw_zone.ROWS_PER_SLOT_COMPLETE_SQL),
    "slot_inventory": (raw_zone.slot_inventory, raw_zone.SLOT_INVENTORY_SQL),
    "date_partition": (raw_zone.date_partition, raw_zone.FIRST_OBSERVATION_DATE_SQL),
    "late_landings": (raw_zone.late_landings, raw_zone.LATE_OBJECTS_SQL),
    "asof_run_for_object": (raw_zone.asof_run_for_object, raw_zone.RUN_PER_OBJECT_SQL),
    "latest_slot": (raw_zone.latest_slot, raw_zone.NEWEST_SLOT_SQL),
    "check_date_format": (raw_zone.check_date_format, raw_zone.DATE_FOLDER_FORMAT_SQL),
    "check_not_null": (raw_zone.check_not_null, raw_zone.MISSING_CITY_SQL),
    "first_observation": (raw_zone.first_observation_query, raw_zone.FIRST_OBSERVATION_SQL),
    "scan_raw_json": (raw_zone.scan_raw_json, raw_zone.MERGED_SCAN_SQL),
    "all_list_elements": (raw_zone.all_list_elements, raw_zone.LIST_ELEMENTS_SQL),
    "weather_alerts": (raw_zone.weather_alerts, raw_zone.ALERTS_SQL),
    "run_slots": (runs.run_slots, runs.RUN_SLOT_CHECK_SQL),
    "slot_keys": (runs.slot_keys, runs.SLOT_GLOBS_SQL),
    "run_gaps": (runs.run_gaps, runs.UNCOLLECTED_HOURS_SQL),
    "run_slot_conflicts": (runs.run_slot_conflicts, runs.SHARED_SLOTS_SQL),
    "coordinate_validation": (locations.coordinate_validation, locations.COORDINATE_REASONS_SQL),
    "fetch_error_summary": (fetch_log.fetch_error_summary, fetch_log.OUTCOMES_PER_DAY_SQL),
    "retry_effectiveness": (fetch_log.retry_effectiveness, fetch_log.ATTEMPTS_NEEDED_SQL),
    "request_urls": (fetch_log.request_urls, fetch_log.REQUEST_URLS_SQL),
    "http_fetch": (fetch_log.http_fetch, fetch_log.ATTEMPT_OUTCOMES_SQL),
    "daily_city_summary": (observations.daily_city_summary, observations.DAILY_CITY_SUMMARY_SQL),
    "condition_counts": (observations.condition_counts, observations.CONDITIONS_PER_DAY_SQL),
    "observation_gaps": (observations.observation_gaps, observations.GAPS_BETWEEN_OBSERVATIONS_SQL),
    "wind_rose": (observations.wind_rose, observations.WIND_SECTORS_SQL),
    "temperature_jumps": (observations.temperature_jumps, observations.HOURLY_JUMPS_SQL),
    "history": (observations.history, observations.BUSINESS_HISTORY_SQL),
    "stale_cities": (observations.stale_cities, observations.STALE_CITIES_SQL),
    "temperature_anomalies": (observations.temperature_anomalies, observations.TEMPERATURE_ANOMALIES_SQL),
    "hottest_per_day_top10": (observations.hottest_per_day_top10, observations.HOTTEST_PER_DAY_SQL),
    "rolling_24h_temperature": (observations.rolling_24h_temperature, observations.TRAILING_DAY_MEAN_SQL),
    "weather_transitions": (observations.weather_transitions, observations.CONDITION_TRANSITIONS_SQL),
    "rain_spells": (observations.rain_spells, observations.RAIN_SPELLS_SQL),
    "grid_cell_summary": (observations.grid_cell_summary, observations.GRID_CELLS_SQL),
    "observation_dedup": (observations.observation_dedup, observations.REPEATED_OBSERVATIONS_SQL),
    "city_weather_correlations": (observations.city_weather_correlations, observations.HUMIDITY_CORRELATIONS_SQL),
    "hourly_gap_fill": (observations.hourly_gap_fill, observations.HOURLY_GRID_SQL),
    "city_coordinate_history": (observations.city_coordinate_history, observations.COORDINATE_PERIODS_SQL),
    "fetch_with_retry": (fetch_log.fetch_with_retry, fetch_log.RETRY_SEQUENCES_SQL),
    "lookup_join": (fetch_log.lookup_join, fetch_log.LOOKUP_PAIRS_SQL),
}


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    query, sql = CASES[name]
    got = query(spark, folder).collect()
    expected = duckdb_rows(folder, sql)
    assert len(got) == len(expected)
    assert rows_of(got) == rows_of(expected)
