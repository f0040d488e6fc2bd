import random
import re

from storey.llm.personal_data import KINDS, find, luhn, pattern_spans, personal_data, train

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain(text):
    """The patterns one after another over the whole text."""
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15][kind]
            if good:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_on_made_up_strings():
    rng = random.Random(4)
    parts = ["a@b.c", "@", "x.y+z@mail-1.example.com", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (20) 7946-0958", "+", " ", "é", "7", ".", "-", "12345678", "\n", "a", "(", "@b.cc"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert pattern_spans(text)[0] == plain(text), text


def test_repeated_numbers_share_a_label(spark, odd_texts):
    # Made-up numbers; the phone number returns without its country code, in the second text it stands alone.
    texts = ["call +44 20 7946 0958 now", "card 4111 1111 1111 1111 or mail a@b.example", "order 1234567 of 2024", "at 10.20.30.40 there"] * 20
    weights = train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = [(0, "Call +44 20 7946 0958. Or 020 7946 0958, ref 55512345678."), (1, "Or 020 7946 0958."), *enumerate(odd_texts, 2)]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string"), weights).collect()}
    assert got[0].spans == "phone:5:21,phone:26:39" and got[0].n_phone == 1 and got[1].spans == "phone:3:16" and got[1].n_phone == 0
    assert len(got) == len(rows) and all(got[i].spans == "" for i in range(2, len(rows)))
    assert len(KINDS) == 4 and train(spark.createDataFrame([], "doc_id long, text string"))["skip"] > 0


def test_numbers_without_a_pattern(spark):
    # Made-up numbers: order numbers, dates and cards that fail their checksum stay unlabelled, also when repeated.
    texts = ["call +1 (555) 123-4567 now", "card 4111 1111 1111 1111", "card 4111 1111 1111 1112", "order 55512345678 of 2024"] * 20
    weights = train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = lambda text: [(text[a:b], KINDS[kind]) for a, kind, b in find(text, weights)[1]]
    assert spans("a@b.example or (555) 765-4321, again (555) 765-4321") == [("a@b.example", "email"), *[("555) 765-4321", "phone")] * 2]
    assert spans("55512345679 and 55512345679, 4111 1111 1111 1112, 2024-01-15 10:30, 1914-1918") == []


def test_training_counts_whole_texts(spark):
    # Made-up numbers: the phone numbers follow more than a thousand order numbers.
    text = "order 1234567, " * 1200 + "call +44 20 7946 0958, " * 1200
    weights = train(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert find("Or 020 7946 0958.", weights)[1] == [(3, 3, 16)]
