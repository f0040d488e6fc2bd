import random

from storey.llm.languages import predict, train


def made_up(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_rejection(spark, odd_texts):
    # Two made-up languages.
    rng, kinds = random.Random(3), {"aa": ["ka", "lo", "mi", "tu", "ñe"], "bb": ["sch", "ung", "ver", "öl", "ein"]}
    rows = [(k, made_up(rng, kinds[lang], rng.choice([3, 30, 300])), lang) for k in range(400) for lang in [rng.choice(list(kinds))]]
    labelled = spark.createDataFrame(rows[:300], "doc_id long, text string, lang string")
    model = train(labelled, epochs=4)
    rest = spark.createDataFrame(rows[300:], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predict(rest, model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang in rows[300:]]
    assert sum(right) >= 98 and sum(r.accepted for r in got.values()) >= 97
    odd = [r for r in predict(spark.createDataFrame(list(enumerate([*odd_texts, "123 €"])), "doc_id long, text string"), model).collect()]
    assert len(odd) == len(odd_texts) + 1 and all(0 <= r.score <= 1 for r in odd)
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {0, 1, 2, len(odd_texts)}


def test_no_labels(spark):
    model = train(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))
    assert predict(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).first().lang_pred == "und"
