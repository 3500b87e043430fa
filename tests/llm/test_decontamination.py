import random

from fieldcatalog.llm import decontamination
from fieldcatalog.llm.decontamination import PieceScanner, benchmark_matches, benchmark_matches_job, edit_budget
from fieldcatalog.llm.shingles import normal_words
from fieldcatalog.sources.tables import read_table
from tests.llm.test_edit_distance import table


def test_stored_documents(spark, sf_medium):
    norm = lambda t: " ".join(normal_words(t))
    docs = [(r.doc_id, norm(r.text)) for r in read_table(spark, sf_medium, "documents").collect()]
    items = [(r.item_id, norm(r.text)) for r in read_table(spark, sf_medium, "benchmark").collect()]
    found = {(r.doc_id, r.item_id): r.distance for r in benchmark_matches_job(spark, sf_medium).collect()}
    exact = {(d, i) for d, text in docs for i, item in items if item in text}
    assert exact and {k for k, e in found.items() if e == 0} == exact


def test_edited_passages(spark, monkeypatch):
    # Passages made up for the test, with up to twice the allowed edits.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 7)))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(8)]
    rows = []
    for d in range(160):
        text = list(items[d % 8][1])
        for _ in range(rng.randrange(2 * edit_budget(items[0][1]))):
            k = rng.randrange(len(text))
            text[k : k + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(2))
        rows.append((d, " ".join([word() for _ in range(20)] + ["".join(text)] + [word() for _ in range(20)])))
    want = {(d, d % 8): min(table(items[d % 8][1], " ".join(normal_words(t)), True)) for d, t in rows}
    want = {k: e for k, e in want.items() if e <= edit_budget(items[k[1]][1])}
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.distance for r in benchmark_matches(docs, bench).collect()} == want
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    assert {(r.doc_id, r.item_id): r.distance for r in benchmark_matches(docs, bench).collect()} == want


def test_items_that_repeat_words():
    # Items and texts made up for the test, from so few words that pieces are found in many places.
    rng = random.Random(9)
    words = ["la", "ti", "tion", "er", "re"]
    for _ in range(400):
        item = " ".join(rng.choices(words, k=rng.randrange(14, 40)))
        passage = list(item)
        for _ in range(rng.randrange(edit_budget(item) + 3)):
            k = rng.randrange(len(passage))
            passage[k : k + rng.randrange(2)] = rng.choices("aeirt", k=rng.randrange(2))
        text = " ".join([*rng.choices(words, k=rng.randrange(30)), "".join(passage), *rng.choices(words, k=rng.randrange(30))])
        text = " ".join(normal_words(text))
        want = min(table(item, text, True))
        found = PieceScanner([(1, item)]).find(text)
        if len(item) >= decontamination.SHORT:
            assert [x[1] for x in found] == [want] * (want <= edit_budget(item))


def test_short_items_in_longer_texts():
    # Questions and texts made up for the test.
    scanner = PieceScanner([(1, "What is a noun?"), (2, "noun"), (3, "Who wrote it")])
    assert scanner.find("Quiz: what is a noun? Nounless.") == [(1, 0, 14, False), (2, 0, 4, False)]
    assert scanner.find("Nouns: what is a nounless text?") == [] and scanner.find("Who wrote it?") == [(3, 0, 12, True)]


def test_odd_rows(spark):
    long_item = "The quick brown fox, it is said, jumps over the lazy dog again"
    docs = [(1, None), (2, ""), (3, "Yes!"), (4, "yes and no"), (5, "a " * 100_000 + long_item.upper()), (5, "a " * 100_000 + long_item.upper()), (6, long_item * 3)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in docs], "doc_id int, text string, item_id int")
    bench = spark.createDataFrame([(1, "yes", 0), (2, None, 0), (3, "", 0), (None, long_item, 0), (4, long_item, 0), (4, long_item, 0)], "item_id int, text string, doc_id int")
    assert sorted(map(tuple, benchmark_matches(docs, bench).collect())) == [(3, 1, 0, 3, True), (4, 1, 0, 3, False), (5, 4, 0, 60, False), (6, 4, 0, 60, False)]
    assert benchmark_matches(docs.limit(0), bench).count() == benchmark_matches(docs, bench.limit(0)).count() == 0
