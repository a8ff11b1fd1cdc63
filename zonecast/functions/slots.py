"""Slots: the (date, hour, minute) that names one hourly collection batch.

A slot appears in three forms, all handled here with native expressions:

* epoch seconds, carried in a run event payload ``{"date": "<epoch>"}``
  (the value may be a JSON string or a bare number);
* zero-padded UTC text parts ``yyyy-MM-dd``, ``HH``, ``mm``;
* the folders of a raw object key ``raw/<date>/<hour>/<minute>/<city>.json``.

Every time conversion assumes the session time zone is UTC (see
``zonecast.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "raw/"
# A raw object key: raw/<date>/<hour>/<minute>/<city>.json with a non-empty city.
RAW_KEY_PATTERN = r"^raw/([^/]*)/([^/]*)/([^/]*)/([^/]+)\.json$"
# Shapes accepted for the key's parts, mirroring strptime('%Y-%m-%d %H:%M'):
# four-digit year, one- or two-digit month, day, hour and minute.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
CLOCK_SHAPE = r"^[0-9]{1,2}$"
SLOT_TEXT_FORMAT = "yyyy-M-d H:m"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_part(key: Column | str, index: int) -> Column:
    """Part ``index`` of a key split on ``/``; NULL when the key is shorter."""
    return F.get(F.split(_col(key), "/"), index)


def slot_time(date: Column | str, hour: Column | str, minute: Column | str) -> Column:
    """UTC timestamp of slot text parts, or NULL when they are not a real time.

    Unpadded parts are accepted; year 0000, extra digits, blanks and
    impossible dates give NULL.
    """
    d, h, m = _col(date), _col(hour), _col(minute)
    shaped = (
        d.rlike(DATE_SHAPE)
        & ~d.startswith("0000")
        & h.rlike(CLOCK_SHAPE)
        & m.rlike(CLOCK_SHAPE)
    )
    parsed = F.try_to_timestamp(F.concat(d, F.lit(" "), h, F.lit(":"), m), F.lit(SLOT_TEXT_FORMAT))
    return F.when(shaped, parsed)


def raw_object_slot(key: Column | str) -> Column:
    """Slot time of a raw object key, NULL unless it is a well-formed object key."""
    k = _col(key)
    shaped = k.rlike(RAW_KEY_PATTERN)
    return F.when(
        shaped,
        slot_time(
            F.regexp_extract(k, RAW_KEY_PATTERN, 1),
            F.regexp_extract(k, RAW_KEY_PATTERN, 2),
            F.regexp_extract(k, RAW_KEY_PATTERN, 3),
        ),
    )


def payload_epoch(payload: Column | str) -> Column:
    """Epoch seconds in a run event payload, string or number; NULL if unparsable."""
    return F.get_json_object(_col(payload), "$.date").try_cast("bigint")


def slot_date(epoch: Column | str) -> Column:
    return F.date_format(F.timestamp_seconds(_col(epoch)), "yyyy-MM-dd")


def slot_hour(epoch: Column | str) -> Column:
    return F.date_format(F.timestamp_seconds(_col(epoch)), "HH")


def slot_minute(epoch: Column | str) -> Column:
    return F.date_format(F.timestamp_seconds(_col(epoch)), "mm")


def previous_hour_epoch(ts: Column | str) -> Column:
    """The previous full hour of a time: minus 60 minutes, truncated, as epoch seconds."""
    shifted = _col(ts) - F.expr("INTERVAL 60 MINUTES")
    return F.unix_seconds(F.date_trunc("hour", shifted))


def slot_folder(epoch: Column | str) -> Column:
    """``raw/yyyy-MM-dd/HH/mm/`` for an epoch; NULL when the epoch is NULL."""
    e = _col(epoch)
    return F.concat(
        F.lit(RAW_PREFIX), slot_date(e), F.lit("/"), slot_hour(e), F.lit("/"), slot_minute(e), F.lit("/")
    )


def object_key(epoch: Column | str, city: Column | str) -> Column:
    """Raw object key of a city in a slot.  ``concat`` keeps NULLs NULL."""
    return F.concat(slot_folder(epoch), _col(city), F.lit(".json"))


def slot_glob(epoch: Column | str) -> Column:
    """Glob selecting every object of a slot."""
    return F.concat(slot_folder(epoch), F.lit("*.json"))


def epoch_to_date(epoch: Column | str) -> Column:
    """UTC ``yyyy-MM-dd`` of epoch seconds."""
    return F.from_unixtime(_col(epoch), "yyyy-MM-dd")


def request_url(base: str, latitude: Column | str, longitude: Column | str, epoch: Column | str) -> Column:
    """History request for one hour of one place: ``base?lat=..&lon=..&type=hour&start=..&cnt=1``.

    No credential is part of the URL; the transport adds it when sending.
    """
    return F.concat(
        F.lit(base + "?lat="),
        _col(latitude),
        F.lit("&lon="),
        _col(longitude),
        F.lit("&type=hour&start="),
        _col(epoch).cast("string"),
        F.lit("&cnt=1"),
    )
