import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np

from fieldcatalog.llm.links import shared_keys
from fieldcatalog.llm.near_duplicates import near_duplicate_classes, near_duplicates, near_duplicates_job, text_keys
from fieldcatalog.llm.shingles import REGISTERS, shingles, signatures
from fieldcatalog.sources.tables import read_table


def brute_classes(rows):
    """Smallest id of each text's class, comparing all pairs that share a shingle."""
    sets, parent = {}, {}
    for i, text in rows:
        w = re.findall(r"\w+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in {p for h in holders.values() for p in combinations(sorted(h), 2)}:
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            parent[y] = x
    return {i: top(i) for i in sets}


def agreement(found, want):
    return np.mean([found[i] == want[i] for i in want])


def test_stored_documents(spark, sf_medium):
    want = brute_classes([(r.doc_id, r.text) for r in read_table(spark, sf_medium, "documents").collect()])
    found = {r.doc_id: r.class_id for r in near_duplicates_job(spark, sf_medium).collect()}
    assert agreement(found, want) > 0.995 and len(found) == len(want)


def edited(rng, words, edits):
    words = list(words)
    for k in rng.sample(range(len(words)), edits):
        words[k] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_large_group_of_variants(spark):
    # Made-up variants of one text, many of them too far from it but close to another variant.
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    rows = [(0, " ".join(base))] + [(i, edited(rng, base, 1 + i % 6)) for i in range(1, 150)]
    rows += [(1000 + i, edited(rng, text.split(), 1)) for i, text in rows[100:]]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert agreement(found, brute_classes(rows)) > 0.97


def test_every_link_of_a_large_group(spark):
    # Made-up texts with one key: pairs that share three edits of a common text and have two more each.
    rng = random.Random(2)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(0, 240, 2):
        places = rng.sample(range(0, 200, 6), 7)
        for j, own in ((i, places[:5]), (i + 1, places[:3] + places[5:])):
            rows.append((j, " ".join(f"e{i if k in places[:3] else j}x{k}" if k in own else w for k, w in enumerate(base))))
    texts = spark.createDataFrame(rows, "id long, text string")
    shared = shared_keys(texts.selectExpr("1L as key", "id"))
    found = {r.id: r.label for r in near_duplicate_classes(shared, texts).collect()}
    assert found == brute_classes(rows) == {i: i - i % 2 for i in range(240)}


def test_registers_agree_as_often_as_weighted_shingles():
    texts = [[f"{w}{i}" for w in side] for side in ("abcdefghijklmno", "abcdefghijklxyz") for i in range(200)]
    registers = signatures(*shingles(texts), 400).reshape(2, 200, REGISTERS)
    assert abs((registers[0] == registers[1]).mean() - 8 / 14) < 0.02


def test_repeated_passages_share_a_band():
    # Made-up texts; the second of each pair repeats a passage twenty times.
    once = [[f"w{i}x{k}" for k in range(300)] for i in range(100)]
    often = [t[:30] * 20 + t[30:] for t in once]
    assert all(np.intersect1d(a, b).size for a, b in zip(text_keys(once), text_keys(often)))


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "?!"), (4, "One two"), (5, "one, two."), (6, "one two three"), (7, "x " * 90_000), (8, "X " * 90_000 + "!"), (None, "one two")]
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in rows * 2], "doc_id long, text string, id int, words string")
    found = near_duplicates(docs).collect()
    assert len(found) == 18 and {r.doc_id: r.class_id for r in found if r.doc_id} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7}
    assert near_duplicates(docs.limit(0)).count() == 0
