"""Filters of documents lose no text that has no stand-in, whatever the ids."""

import numpy as np

from storey.llm import benchmarks, exact_copies, languages, near_duplicates

LONG = " ".join(f"word{i}" for i in range(60))



def table(spark, rows):
    return spark.createDataFrame([(*r, {"a": 1}) for r in rows], "doc_id long, text string, kept map<string,int>").repartition(3)


def texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_repeated_and_null_ids_keep_their_other_texts(spark):
    docs = table(spark, [(1, "same text"), (5, "same  text"), (5, "another text"), (None, "same\ntext!"), (None, "alone"), (7, None)])
    out = exact_copies.drop_copies(docs)
    assert out.columns == docs.columns
    assert texts(out) == sorted([(5, "same  text"), (5, "another text"), (None, "same\ntext!"), (None, "alone"), (7, None)], key=str)


def test_near_duplicates_of_a_repeated_id(spark):
    other = LONG.replace("word", "thing")
    docs = table(spark, [(1, LONG + " end"), (3, other + " end"), (5, LONG), (5, other), (None, LONG + " more"), (9, "")])
    out = texts(near_duplicates.drop_near_duplicates(docs))
    assert out == sorted([(1, LONG + " end"), (3, other + " end"), (9, "")], key=str)


def test_leaks_of_a_repeated_id(spark):
    item = "this made up question has ten words in a row"
    docs = table(spark, [(5, f"see: {item}!"), (5, "clean"), (None, item), (None, "clean too"), (6, None)])
    out = benchmarks.drop_contaminated(docs, spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert texts(out) == sorted([(5, "clean"), (None, "clean too"), (6, None)], key=str)


def test_languages_of_a_repeated_id(spark):
    rng = np.random.default_rng(2)
    words = {"aa": ["kala", "maja", "tuli"], "bb": ["strom", "fluss", "berg"]}
    rows = [(i, " ".join(rng.choice(words[k], 30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = table(spark, [(5, "123 456"), (5, "kala maja tuli kala"), (None, "..."), (None, "berg strom fluss"), (6, None)])
    assert texts(languages.drop_rejected(docs, model)) == sorted([(5, "kala maja tuli kala"), (None, "berg strom fluss")], key=str)
