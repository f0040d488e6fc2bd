"""POI display class, label priority and attribute refinements as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storey.functions.vocabulary import (
    CLASS_PRIORITY,
    CLASS_SUBCLASSES,
    DEFAULT_PRIORITY,
    DETAIL_SUBCLASS,
    POI_FLAG_KEYS,
    STATION_CLASS_KEYS,
    STOP_MODES,
    UNNAMED_PRIORITY,
)


def poi_class(subclass: Column, mapping_key: Column) -> Column:
    """Display class by the first matching rule.

    ``amenity=university`` is ``college``; then the class lists in order (the
    station classes also check the key); keys ``door`` and ``entrance`` give
    ``entrance``; keys ``emergency``, ``craft`` and ``aeroway`` give the key;
    otherwise the subclass itself.
    """
    # "station" is in no class list, so the rules on stations can stand before the lists
    first = F.when((mapping_key == "amenity") & (subclass == "university"), F.lit("college"))
    for cls, key in STATION_CLASS_KEYS.items():
        first = first.when((subclass == "station") & (mapping_key == key), F.lit(cls))
    by_subclass: dict[str, str] = {}
    for cls, subs in CLASS_SUBCLASSES:
        for sub in subs or ():
            by_subclass.setdefault(sub, cls)
    last = F.when(mapping_key.isin("door", "entrance"), F.lit("entrance"))
    last = last.when(mapping_key.isin("emergency", "craft", "aeroway"), mapping_key).otherwise(subclass)
    return F.coalesce(first, _literal_map(by_subclass)[subclass], last)


def _literal_map(values: dict) -> Column:
    """A constant map; looking a value up adds far less generated code than one branch per key."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def class_priority(cls: Column) -> Column:
    return F.coalesce(_literal_map(CLASS_PRIORITY)[cls], F.lit(DEFAULT_PRIORITY))


def poi_priority(raw_name: Column, cls: Column) -> Column:
    """Label priority: 2000 for a name of exactly '', else the class priority (NULL names too)."""
    return F.when(raw_name == "", F.lit(UNNAMED_PRIORITY)).otherwise(class_priority(cls))


def is_poi(tags: Column) -> Column:
    """True when the tag map has any POI key; NULL for a NULL map."""
    return F.arrays_overlap(F.map_keys(tags), F.array(*[F.lit(k) for k in POI_FLAG_KEYS]))


def refined_subclass(subclass: Column, detail: dict[str, Column]) -> Column:
    """Replace generic subclasses by their detail column ('' gives NULL)."""
    expr = None
    for sub, col_name in DETAIL_SUBCLASS.items():
        value = F.nullif(detail[col_name], F.lit(""))
        expr = F.when(subclass == sub, value) if expr is None else expr.when(subclass == sub, value)
    return expr.otherwise(subclass)


def stop_mode_rank(subclass: Column) -> Column:
    """1-based position of a transit mode, best first; NULL for other subclasses."""
    return F.nullif(F.array_position(F.array(*[F.lit(m) for m in STOP_MODES]), subclass).cast("int"), F.lit(0))


def is_stop(subclass: Column) -> Column:
    return subclass.isin(STOP_MODES)
