"""Name fallbacks and derived name tags as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A letter outside the Latin script.
NON_LATIN_LETTER = r"[\p{L}&&[^\p{IsLatin}]]"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def poi_names(name: Column, name_en: Column, name_de: Column, ref: Column) -> dict[str, Column]:
    """POI style: '' names become NULL; English and German fall back to the name."""
    return {
        "name": F.nullif(name, F.lit("")),
        "name_en": F.coalesce(_nonempty(name_en), name),
        "name_de": F.coalesce(_nonempty(name_de), name, name_en),
        "ref": F.nullif(ref, F.lit("")),
    }


def label_names(name: Column, name_en: Column, name_de: Column, ref: Column) -> dict[str, Column]:
    """Area label style: NULL names become ''; English and German fall back to the name."""
    return {
        "name": F.coalesce(name, F.lit("")),
        "name_en": F.coalesce(_nonempty(name_en), name),
        "name_de": F.coalesce(_nonempty(name_de), name),
        "ref": F.coalesce(ref, F.lit("")),
    }


def has_non_latin(text: Column) -> Column:
    return text.rlike(NON_LATIN_LETTER)


def name_tag_additions(name: Column, name_en: Column, int_name: Column, existing_latin: Column | None) -> Column:
    """Map of the derived name tags with non-NULL values.

    ``name:latin`` is the first non-empty of name, name:en, int_name without a
    non-Latin letter; ``name:nonlatin`` is the name if it has one; ``name_int``
    is the first non-empty of int_name, name:en, name:latin, name.
    """

    def latin_candidate(c: Column) -> Column:
        return F.when((c != "") & ~has_non_latin(c), c)

    latin = F.coalesce(latin_candidate(name), latin_candidate(name_en), latin_candidate(int_name))
    latin_for_int = latin if existing_latin is None else F.coalesce(existing_latin, latin)
    nonlatin = F.when(has_non_latin(name), name)
    name_int = F.coalesce(_nonempty(int_name), _nonempty(name_en), _nonempty(latin_for_int), _nonempty(name))
    return F.map_filter(
        F.map_from_arrays(
            F.array(F.lit("name:latin"), F.lit("name:nonlatin"), F.lit("name_int")),
            F.array(latin, nonlatin, name_int),
        ),
        lambda k, v: v.isNotNull(),
    )


def enriched_name_tags(tags: Column) -> Column:
    """The tag map plus ``name:latin``, ``name:nonlatin`` and ``name_int`` where absent.

    Existing keys keep their values and NULL results add no key.
    """
    added = name_tag_additions(tags["name"], tags["name:en"], tags["int_name"], tags["name:latin"])
    return F.map_concat(tags, F.map_filter(added, lambda k, v: ~F.map_contains_key(tags, k)))


def has_enriched_tags(tags: Column) -> Column:
    return (
        F.map_contains_key(tags, "name:latin")
        | F.map_contains_key(tags, "name:nonlatin")
        | F.map_contains_key(tags, "name_int")
    )


def set_tag(tags: Column, key: str, value: Column) -> Column:
    """Tag map with ``key`` set to ``value`` (replacing any previous value)."""
    return F.map_concat(F.map_filter(tags, lambda k, v: k != key), F.create_map(F.lit(key), value))


def tags_text(tags: Column) -> Column:
    """Tag map as ``key=value`` entries sorted by key and joined by ';'."""
    return F.array_join(
        F.transform(F.array_sort(F.map_entries(tags)), lambda e: F.concat(e.getField("key"), F.lit("="), e.getField("value"))),
        ";",
    )
