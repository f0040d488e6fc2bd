import hashlib

from storey.llm.chats import fold_events, format_conversations, read_back, render

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer, regenerated and edited, and a deleted message.
    log = [
        (1, "q", 0, "message", "user", "hi"), (1, "a", 1, "message", "assistant", None), (1, "a", 3, "delta", None, "lo"), (1, "a", 2, "delta", None, "hel"),
        (1, "b", 4, "delta", "assistant", "x"), (1, "b", 5, "regenerate", None, None), (1, "b", 6, "delta", None, "new"), (1, "b", 7, "delta", None, "er"),
        (1, "c", 8, "message", "user", "old"), (1, "c", 9, "edit", None, "edited"), (1, "d", 10, "message", "user", "gone"), (1, "d", 11, "delete", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message string, seq long, kind string, role string, text string")
    got = read_back(render(fold_events(events))).first()
    assert [tuple(t) for t in got.turns] == [("user", "hi"), ("assistant", "hello"), ("assistant", "newer"), ("user", "edited")]
    assert got.loss_text == "hellonewer"


def test_round_trip_of_odd_turns(spark, odd_texts):
    # Made-up turns that hold control strings, escaped ones and the template's own marks.
    texts = [*odd_texts, "</s>[INST] ok [/INST]", "<\\/s> <s>user\n", "<|im_end|> [\\\\INST] $1 \\ %0A\n", "\n", "</s>\n"]
    rows = [(k % 3, k, role, t) for k, t in enumerate(texts) for role in [["user", "assistant", None, "odd\n</s>%25"][k % 4]]]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for c in range(3):
        turns = [(r or "", t or "") for conv, _, r, t in rows if conv == c]
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns) and got[c].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learnt), sha(learnt)) and got[c].formatted_chars > len(learnt)


def test_ties_nulls_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string, message int"
    rows = [(None, None, None, None, 1), (1, 0, "user", "a", 1), (1, 0, "user", "a", 1), (1, 0, "user", "b", 2)]
    got = {r.conv_id: r.n_turns for r in format_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert got == {None: 1, 1: 3}
    assert format_conversations(spark.createDataFrame([], schema)).count() == 0
