"""Chat events folded and rendered, and read back.  All chat turns here are made up for the test."""

import hashlib

from keyfold.llm import chat

EVENTS = [
    # conversation, message, seq, kind, role, text
    (1, 0, 1, "delta", "user", "Hi "), (1, 0, 2, "delta", None, "there"), (1, 1, 3, "delta", "assistant", "draft"),
    (1, 1, 4, "regenerate", "assistant", None), (1, 1, 6, "delta", None, "wor"), (1, 1, 7, "delta", None, "ds \\ <|end|>"),
    (1, 0, 5, "edit", None, "Hello"), (1, 2, 8, "delta", "user", "gone"), (1, 2, 9, "delete", None, None),
    (1, 3, 10, "delete", None, None), (1, 3, 11, "delta", "assistant", "back"),
    (2, None, 1, None, None, None), (None, 1, None, "delta", "user", "no id"),
]


def test_events_fold_into_final_messages(spark):
    events = spark.createDataFrame(EVENTS[::-1], "conversation long, message long, seq long, kind string, role string, text string")
    got = {(r["conversation"], r["message"]): (r["role"], r["text"]) for r in chat.fold_events(events.repartition(3)).collect()}
    assert got == {
        (1, 0): ("user", "Hello"), (1, 1): ("assistant", "words \\ <|end|>"), (1, 3): ("assistant", "back"),
        (2, None): ("", ""), (None, 1): ("user", "no id"),
    }


def test_rendered_conversations_read_back(spark):
    texts = [
        "</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "\\", "\\\\<", "<|text|><|turn|>", "|end|>", "é𝒳\n", "", "[INST", "<<SYS>>", "$1\\$2",
        "<", "[", "\\<|", "<|" * 3, "<s>" * 2,
    ]
    rows = [(k, m, r, t) for k in range(3) for m, (r, t) in enumerate((r, t) for t in texts for r in ("user", "assistant", "a<|text|>b"))]
    rendered = chat.render(spark.createDataFrame(rows, "conversation long, message long, role string, text string"))
    turns = [(r, t) for t in texts for r in ("user", "assistant", "a<|text|>b")]
    for r in rendered.withColumn("back", chat.read_turns(rendered["formatted"])).collect():
        assert [tuple(t) for t in r["back"]] == turns
        assert r["formatted"].count("<|end|>") == len(turns)
        assert not any(c in r["formatted"] for c in ("[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>"))
    learned = "".join(texts)
    for r in chat.digests(rendered).collect():
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_no_events(spark):
    events = spark.createDataFrame([], "conversation long, message long, seq long, kind string, role string, text string")
    assert chat.digests(chat.render(chat.fold_events(events))).count() == 0
