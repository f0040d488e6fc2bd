"""The word index behind a search box for places."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storey.plans.base import IndoorData
from storey.session import read_elements

#: Tags that hold names or numbers of a place, besides every ``name:*``.
TEXT_TAGS = ["name", "int_name", "name_int", "ref"]


@F.pandas_udf(T.StringType())
def fold(texts: pd.Series) -> pd.Series:
    """Texts in compatible Unicode form with full case folding, so that spellings compare equal."""
    form = lambda text: unicodedata.normalize("NFKC", text)
    return texts.map(lambda text: form(form(text).casefold()), na_action="ignore")


def place_words(places: DataFrame) -> DataFrame:
    """``(word, source, osm_id)``: the distinct words of each place of ``places(source, osm_id, tags)``.

    A word is a run of letters, marks and numbers.  Places without any give no row.
    """
    named = F.map_filter("tags", lambda key, _: key.isin(TEXT_TAGS) | key.startswith("name:"))
    texts = places.select("source", "osm_id", F.array_join(F.map_values(named), "\n").alias("text")).where("text <> ''")
    words = F.regexp_extract_all(fold("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return texts.select(F.explode(F.array_distinct(words)).alias("word"), "source", "osm_id").distinct()


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word by which a POI or a labelled area can be found, in any language."""
    data = IndoorData(read_elements(spark, data_dir))
    areas = data.area_points.select(F.lit("area").alias("source"), "osm_id", "tags")
    return place_words(data.pois.select("source", "osm_id", "tags").unionByName(areas))
