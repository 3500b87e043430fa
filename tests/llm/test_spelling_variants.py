import random
import re
from collections import Counter, defaultdict

import pytest

from fieldcatalog.llm import spelling_variants as S

ALPHABET = "abcdeéÿ"


def one_error(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def expected(counts):
    near = defaultdict(list)
    for a in counts:
        for b in counts:
            if one_error(a, b):
                near[a].append(b)
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


@pytest.mark.parametrize("block, narrow", [(100_000, 64), (40, 2)])
def test_variants_equal_brute_force(spark, monkeypatch, block, narrow):
    monkeypatch.setattr(S, "BLOCK", block)
    monkeypatch.setattr(S, "NARROW", narrow)
    pick = random.Random(7)
    # Words made up for the test: dense, so that many are near; some very long.
    words = {"".join(pick.choices(ALPHABET[: pick.choice([2, 7])], k=pick.choice([5, 5, 6, 6, 7, 8, 11]))) for _ in range(700)}
    words |= {"a" * 3000, "a" * 2999, "a" * 1500 + "b" + "a" * 1499, "ab" * 4, "ab" * 4 + "a"}
    words |= {"abcab" + "".join(pick.choices(ALPHABET, k=5)) for _ in range(150)}
    counts = {w: pick.choice([3, 4, 9, 20, 60, 61, 1000]) for w in words}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    found = [tuple(r) for r in S.spelling_variants(table).collect()]
    assert len(found) == len(counts)
    assert set(found) == expected(counts)


def test_words_of_texts(spark):
    texts = ["Éclair ÉCLAIR éclair", None, "", "Hello, hello-HELLO. hell", "naïve" * 900, "word1word word naïve", "Ünder × ünder"] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    lower = lambda w: "".join(c.lower() if c < "\x80" else c for c in w)
    want = Counter(lower(w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 5)
    assert {r.word: r.n for r in S.word_counts(docs).collect()} == {w: n for w, n in want.items() if n >= 3}
    assert S.spelling_variants(S.word_counts(docs.limit(0))).count() == 0
