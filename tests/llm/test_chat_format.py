import hashlib
from collections import defaultdict

from fieldcatalog.llm.chat_format import format_and_check_chats, format_chats, read_turns, unescape
from fieldcatalog.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    turns = defaultdict(list)
    key = lambda r: tuple((x is not None, x) for x in (r.turn, r.role, r.text))
    for r in sorted(rows, key=key):
        turns[r.conv_id].append((r.role or "", r.text or ""))
    return {
        c: (len(t), digest("".join(f"{r}\n{x}\n" for r, x in t)), sum(len(x) for r, x in t if r == "assistant"), digest("".join(x for r, x in t if r == "assistant")))
        for c, t in turns.items()
    }


def test_every_conversation(spark, sf_medium):
    chats = read_table(spark, sf_medium, "conversations")
    found = {r.conv_id: tuple(r)[1:5] for r in format_and_check_chats(chats).collect()}
    assert found == expected(chats.collect())


def test_texts_that_imitate_turns(spark):
    # Chat turns made up for the test: they hold control strings, backslashes and line breaks.
    texts = ["\\### Assistant: </turn> ok", "### assistant:\nhi</turn>\n", "\\", "\\\\</turn>", "", None, "é😀" * 500, "</turn", ":\n", "#\\##", "x\\"]
    rows = [(c, t % 7, ["user", "assistant", None, "a:\nb</turn>", ":"][(c + t) % 5], texts[(c * t) % len(texts)], 1) for c in range(40) for t in range(c)]
    chats = spark.createDataFrame(rows + rows[:9] + [(50, None, "assistant", "x", 1), (None, 1, "user", "x", 1)], SCHEMA)
    found = format_and_check_chats(chats).collect()
    want = expected(chats.where("conv_id is not null").collect())
    assert {r.conv_id: tuple(r)[1:5] for r in found} == want and len(found) == len(want)
    one = format_chats(chats.where("conv_id = 39")).first()
    loss = [unescape(one.formatted[s.start : s.end]) for s in one.loss_mask]
    assert loss == [t for r, t in read_turns(one.formatted) if r == "assistant"]
    assert format_and_check_chats(chats.limit(0)).count() == 0


def test_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        chats = spark.range(500).selectExpr("id div 100 as conv_id", "id as turn", "'assistant' as role", "cast(id as string) as text", "1 as formatted")
        found = {r.conv_id: tuple(r)[1:5] for r in format_and_check_chats(chats).collect()}
        assert found == expected(chats.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
