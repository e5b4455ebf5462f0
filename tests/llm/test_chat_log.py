"""Conversations rebuilt from events.  All logs and messages are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from anemo.llm.chat_log import CONTROL_STRINGS, conversation_digest, escape, fold_log, format_conversations, learnt_texts, read_turns, unescape

EVENTS = "conv_id long, turn int, seq long, event string, role string, text string, restarts string"


def test_events_fold_in_order(spark):
    log = [
        (1, 0, 1, "delta", "user", "Hel"), (1, 0, 2, "delta", None, "lo"), (1, 1, 3, "delta", "assistant", "Bad"),
        (1, 1, 4, "regenerate", "assistant", None), (1, 1, 5, "delta", "assistant", "Good "), (1, 1, 6, "delta", "assistant", "day"),
        (1, 0, 7, "edit", "user", "Hi"), (1, 0, 8, "seen", "user", "ignored"), (2, 5, 1, "delta", None, None),
    ]
    log += log[:6]
    random.Random(1).shuffle(log)
    messages = fold_log(spark.createDataFrame([(*e, "x") for e in log], EVENTS))
    assert sorted(map(tuple, messages.collect())) == [(1, 0, "user", "Hi"), (1, 1, "assistant", "Good day"), (2, 5, "", "")]


def test_any_text_survives_the_template(spark):
    rng = random.Random(7)
    parts = [*CONTROL_STRINGS, "<\\|im_end|>", "[\\\\INST]", "<", "[", "\\", "\\n", "\n", "|", "é", "😀", " a ", "", "\0", "s>"]
    text = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
    talks = {c: [(rng.choice(["user", "assistant", "a\nb<s>\\", ""]), text()) for _ in range(rng.randrange(1, 30))] for c in range(60)}
    rows = [(c, t, role, said) for c, talk in talks.items() for t, (role, said) in enumerate(talk)]
    rng.shuffle(rows)
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).cache()
    for row in formatted.select("*", read_turns(F.col("formatted")).alias("turns"), learnt_texts(F.col("formatted"), F.col("loss_mask")).alias("learnt")).collect():
        talk = talks[row.conv_id]
        assert [tuple(t) for t in row.turns] == talk
        assert row.learnt == [said for role, said in talk if role == "assistant"]
        marks = [row.formatted.count(c) for c in CONTROL_STRINGS]
        assert marks == [len(talk), len(talk)] + [0] * (len(CONTROL_STRINGS) - 2)
    for row in conversation_digest(formatted).collect():
        talk = talks[row.conv_id]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in talk).encode()).hexdigest()
        learnt = "".join(t for r, t in talk if r == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(talk), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_plain_text_stays_as_it_is(spark):
    texts = spark.createDataFrame([("a < b [1] \\ <p>",)], "t string")
    assert texts.select(escape(F.col("t")), unescape(F.col("t"))).first() == ("a < b [1] \\ <p>",) * 2


def test_empty_log(spark):
    assert format_conversations(fold_log(spark.createDataFrame([], EVENTS))).count() == 0
