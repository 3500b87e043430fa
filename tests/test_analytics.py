"""Graph, sketch, similarity and model jobs checked against brute force."""

import itertools
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcatalog.operators import graph as G
from fieldcatalog.operators import text_analytics as T
from fieldcatalog.plans import analytics_jobs as J
from fieldcatalog.sources.tables import read_table
from tests.oracle import assert_matches_sql


@pytest.fixture(scope="module")
def entries(spark, sf_small):
    return read_table(spark, sf_small, "naming_entries")


def _links(entries):
    return [(r.source, r.target) for r in G.edges(entries).collect()]


def test_edges_match_sql(spark, sf_medium):
    assert_matches_sql(J.related_field_edges_job(spark, sf_medium), sf_medium, J.RELATED_EDGES_SQL)


def test_components_match_union_find(entries):
    links = _links(entries)
    names = {r.name for r in G.vertices(entries, G.edges(entries)).collect()}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in names:
        members[find(n)].append(n)
    want = {}
    for group in members.values():
        for n in group:
            want[n] = (min(group, key=lambda s: s.encode("utf-8")), len(group))
    got = {r.name: (r.component, r.component_size) for r in G.connected_components(entries).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(entries):
    links = _links(entries)
    names = sorted({r.name for r in G.vertices(entries, G.edges(entries)).collect()})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    out = Counter(s for s, _ in links)
    for s, t in links:
        m[idx[t], idx[s]] += 1.0 / out[s]
    dangling = np.array([1.0 if out[x] == 0 else 0.0 for x in names])
    g = 0.85 * (m + np.outer(np.ones(n), dangling) / n) + 0.15 / n
    w, v = np.linalg.eig(g)
    x = np.real(v[:, np.argmax(np.real(w))])
    x = x / x.sum()
    got = {r.name: r.rank for r in G.pagerank(entries).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - x[idx[k]]) / x[idx[k]] for k in names) < 1e-4


def _norm_words(name):
    if name is None:
        return []
    name = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", name)
    folded = "".join(c for c in unicodedata.normalize("NFD", name) if ord(c) < 128)
    return re.findall(r"[a-z0-9]+", folded.lower())


def test_near_duplicates_are_exact(entries):
    names = {}
    for r in entries.select("logical_name_of_the_field_spa").collect():
        words = _norm_words(r[0])
        if words:
            names[" ".join(words)] = set(words)
    want = {}
    for a, b in itertools.combinations(sorted(names, key=lambda s: s.encode()), 2):
        sa, sb = names[a], names[b]
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want[(a, b)] = j
    got = {(r.name_a, r.name_b): r.jaccard for r in T.near_duplicate_names(entries).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_names_with_common_words_are_not_paired(spark):
    # Made-up names: short and long ones that differ in a few words, and many with the same common words.
    rng = random.Random(3)
    names = {" ".join(rng.sample([f"w{i}" for i in range(n + 2)], n)) for n in (1, 2, 4, 5, 6, 9, 10, 13, 14, 15, 16, 20) for _ in range(12)}
    names |= {f"common {a} {b}" for a in "abcdefghijkl" for b in "mnopqrstuvwx"}
    sets = {n: frozenset(n.split()) for n in names}
    want = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sorted(names), 2)}
    want = {pair: j for pair, j in want.items() if j >= 0.8}
    rows = spark.createDataFrame([(n,) for n in names], "logical_name_of_the_field_spa string")
    found = T.near_duplicate_names(rows).collect()
    assert {(r.name_a, r.name_b): r.jaccard for r in found} == want and len(found) == len(want)
    different = T.normalized_names(rows).select("set", F.size("set").alias("size")).distinct()
    met = T._similar_short_sets(different, 0.8).collect()
    assert met and all(len({*r.a} & {*r.b}) >= 0.8 * len({*r.a} | {*r.b}) for r in met)


def _terms(text):
    import regex

    return regex.findall(r"[\p{L}\p{Nd}]+", unicodedata.normalize("NFC", text).lower()) if text else []


def test_sketches_within_their_bounds(entries):
    rows = entries.select(
        "functional_grouping_of_physical_fields_level_1", "field_description_spa"
    ).collect()
    per_group = defaultdict(set)
    occ = Counter()
    for g, d in rows:
        per_group[g].update(_terms(d))
        occ.update(_terms(d))
    got = {r.group: r.approx_terms for r in T.approx_distinct_terms(entries).collect()}
    assert set(got) == set(per_group)
    for g, terms in per_group.items():
        assert abs(got[g] - len(terms)) <= 0.05 * max(len(terms), 1)
    top = {r.term: r.approx_occurrences for r in T.approx_top_terms(entries).collect()}
    assert len(top) == min(20, len(occ))
    twentieth = sorted(occ.values(), reverse=True)[min(20, len(occ)) - 1]
    for term, est in top.items():
        assert abs(est - occ[term]) <= 0.01 * occ[term]
        assert occ[term] >= 0.98 * twentieth


def test_length_quantiles_rank_error(spark, entries):
    from fieldcatalog.operators.catalog import catalog_rows

    cat = catalog_rows(entries)
    lengths = defaultdict(list)
    for r in cat.select("type_naming", "field_description_spa").collect():
        if r[1] is not None:
            lengths[r[0]].append(len(r[1]))
    for r in T.approx_length_quantiles(cat).collect():
        values = sorted(lengths[r.type_naming])
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            assert lo - 0.01 * len(values) <= q * len(values) <= hi + 0.01 * len(values) + 1


def test_classifier_held_out_accuracy(spark, sf_medium):
    from pyspark.sql import functions as F

    from fieldcatalog.operators.dictionary import SNAKE_CASE
    from fieldcatalog.operators.learn import train_suffix_classifier

    e = read_table(spark, sf_medium, "naming_entries")
    holdout = F.col("field_code_id").endswith("0") & ~F.col("global_naming_field").startswith("core_")
    _, accuracy, predicted = train_suffix_classifier(e, holdout)
    assert accuracy >= 0.9
    convention = F.coalesce(F.col("global_naming_field").rlike(SNAKE_CASE), F.lit(False))
    assert predicted.count() == e.where(~convention).count()


def test_document_jobs(spark, sf_medium):
    assert_matches_sql(
        J.document_keyword_search_job(spark, sf_medium), sf_medium, J.DOCUMENT_KEYWORD_SEARCH_SQL
    )
    flags = J.document_email_flags_job(spark, sf_medium).collect()
    docs = {r.doc_id: r.text for r in read_table(spark, sf_medium, "documents").collect()}
    email = re.compile(r"[\w.+-]*[\w.-]@(\w+\.)+\w{2,}", re.ASCII)
    want = []
    for doc_id, text in docs.items():
        if text is None:
            continue
        tokens = [t for t in re.findall(r"[^ \t\n\x0b\f\r]+", text) if re.search(r".@.", t, re.S)]
        for i, t in enumerate(tokens, 1):
            want.append((doc_id, i, t, email.fullmatch(t) is not None))
    assert sorted(tuple(r) for r in flags) == sorted(want)
