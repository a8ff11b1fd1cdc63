"""Tagging a JSON document with top-level fields.

The document is parsed into a variant object and viewed as a
``map<string, variant>``; keys being set are removed, the tags are added,
and the map is serialised back to one line of JSON.  Every other field,
nested or not, is carried unchanged, and JSON nulls are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_variant(c: Column) -> Column:
    return F.try_variant_get(F.to_variant_object(F.struct(c.alias("v"))), "$.v", "variant")


def tag_document(body: Column | str, tags: dict[str, Column]) -> Column:
    """JSON text of ``body`` with each tag set as a top-level field (NULL if not an object)."""
    b = F.col(body) if isinstance(body, str) else body
    fields = F.try_variant_get(F.try_parse_json(b), "$", "map<string,variant>")
    names = list(tags)
    kept = F.map_filter(fields, lambda k, _: ~k.isin(*names))
    added = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[_as_variant(tags[n]) for n in names]))
    return F.to_json(F.to_variant_object(F.map_concat(kept, added)))


def top_level_fields(body: Column | str) -> Column:
    """Distinct top-level field names of a JSON object text."""
    b = F.col(body) if isinstance(body, str) else body
    return F.array_distinct(F.json_object_keys(b))
