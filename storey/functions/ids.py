"""Public ids, signed internal ids and tile feature keys.

One signed id space names every element: node ``n`` is ``n``, way ``n`` is
``-n`` and relation ``n`` is ``-n - 10^17``.  Public ids read ``node:n``,
``way:n`` or ``relation:n``.  All arithmetic is exact 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storey.model import RELATION_OFFSET


def _offset() -> Column:
    return F.lit(RELATION_OFFSET).cast("bigint")


def signed_id(elem_type: Column, elem_id: Column) -> Column:
    """Signed internal id of an element given its type and raw id."""
    return (
        F.when(elem_type == "node", elem_id)
        .when(elem_type == "way", -elem_id)
        .when(elem_type == "relation", -elem_id - _offset())
    )


def element_type_of(osm_id: Column) -> Column:
    return F.when(osm_id < -_offset(), F.lit("relation")).when(osm_id < 0, F.lit("way")).otherwise(F.lit("node"))


def element_id_of(osm_id: Column) -> Column:
    return F.when(osm_id < -_offset(), -osm_id - _offset()).when(osm_id < 0, -osm_id).otherwise(osm_id)


def global_id(osm_id: Column) -> Column:
    """Public id ``type:number`` of a signed id."""
    return F.concat(element_type_of(osm_id), F.lit(":"), element_id_of(osm_id).cast("string"))


def resolve_global_id(gid: Column) -> Column:
    """Signed id of a public id; NULL when the number part does not parse.

    The prefix is the text before the first ``:``, the number the text between
    the first and second ``:``.  ``relation`` and ``way`` are recognised
    exactly; any other prefix reads as a node.
    """
    prefix = F.substring_index(gid, ":", 1)
    has_colon = F.instr(gid, ":") > 0
    number_text = F.when(has_colon, F.split_part(gid, F.lit(":"), F.lit(2))).otherwise(F.lit(""))
    parsed = _parse_long(number_text)
    negated = F.try_subtract(F.lit(0).cast("bigint"), parsed)
    return (
        F.when(gid.isNull(), F.lit(None).cast("bigint"))
        .when(prefix == "relation", F.try_subtract(negated, _offset()))
        .when(prefix == "way", negated)
        .otherwise(parsed)
    )


def _parse_long(text: Column) -> Column:
    """Integer with optional surrounding spaces and sign; NULL otherwise or on overflow."""
    trimmed = F.trim(text)
    ok = trimmed.rlike(r"^[+-]?[0-9]+\z")
    return F.when(ok, trimmed.try_cast("bigint"))


def feature_key(osm_id: Column, is_polygon: Column) -> Column:
    """Numeric tile feature id: ``10 * id`` for points; polygons ``-10 * id + 4`` or ``10 * id + 1``."""
    return (
        F.when(~is_polygon, osm_id * 10)
        .when(osm_id < 0, -osm_id * 10 + 4)
        .otherwise(osm_id * 10 + 1)
    )
