"""Golden value cases, a randomized repair property and plan checks."""

import random

from pyspark.sql import functions as F

from fieldcatalog.operators import repair as R
from fieldcatalog.operators.search import search_top_k
from fieldcatalog.sources.delimited import join_fields

E = '"u@example.com"'


def test_end_of_record_lines(spark):
    # Made-up export lines ending (or not) in an owner email.
    ends = ['x~"ana@example.com"', "x~ana@example.com", 'x~"ana@example.com"~']
    not_ends = ["x~ana@example.mx", "x~a@example.com", 'x~"ana@my-host.com"', "x~texto", "~~~", ""]
    df = spark.createDataFrame([(v,) for v in ends + not_ends], "value string")
    flags = [r.e for r in df.select(R.end_marker(F.col("value")).alias("e")).collect()]
    assert flags == [True] * len(ends) + [False] * len(not_ends)


def test_delimited_join_is_verbatim(spark):
    # Made-up row: padded text, empty and null fields, a quoted email.
    df = spark.createDataFrame([(" a ", "", None, E)], "a string, b string, c string, d string")
    assert df.select(join_fields(df.columns).alias("v")).first().v == f" a ~~~{E}"


def test_header_names_are_normalized_without_trimming(spark):
    df = spark.createDataFrame([("f", "Field Code ID~Mexico-Mark of Use~A - B~~")], "file string, header string")
    got = [r.column_name for r in R.normalize_header_names(df).orderBy("position").collect()]
    assert got == ["field_code_id", "mexico_mark_of_use", "a___b"]


def test_breaking_records_at_safe_places_and_repairing_returns_them(spark):
    """Made-up records of width 4 (the last field an owner email) written as
    lines, broken inside text fields at random places, with blank lines,
    repeated lines and sparse line numbers; repair must give them back."""
    rng = random.Random(11)
    width = 4
    records = []
    for i in range(300):
        text = "".join(rng.choice("abcdé fgh") for _ in range(rng.randint(0, 30)))
        records.append([str(i), f"name_{i}", text, f'"owner{i % 7}@example.com"'])
    rows = [("f.csv", 5, "ID~NAME~TEXT~USER")]
    line_no = 5
    for rec in records:
        line = "~".join(rec)
        cuts = []
        text_start = len(rec[0]) + len(rec[1]) + 2
        text_end = text_start + len(rec[2])
        if rec[2] and rng.random() < 0.4:
            cuts = sorted(rng.sample(range(text_start, text_end + 1), k=min(2, len(rec[2]) + 1)))
        pieces, prev = [], 0
        for c in cuts:
            pieces.append(line[prev:c])
            prev = c
        pieces.append(line[prev:])
        for piece in pieces:
            line_no += rng.randint(1, 10**6)
            rows.append(("f.csv", line_no, piece))
            if rng.random() < 0.05:
                rows.append(("f.csv", line_no, piece))
            if rng.random() < 0.05 and piece is not pieces[-1]:
                line_no += 1
                rows.append(("f.csv", line_no, ""))
    df = spark.createDataFrame(rows, "file string, line_no long, value string").repartition(7)
    rep = R.repair(df, width=width)
    got = [list(r.fields) for r in rep.records.orderBy("line_no", "seq").collect()]
    assert got == records
    assert rep.rejects.count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_plan_is_jvm_only_top_k(spark):
    cat = spark.createDataFrame(
        [("C1", "YES", "date", "a_date", "FECHA DE ALTA", "x")],
        "field_code_id string, mexico_mark_of_use string, type_naming string, "
        "global_naming_field string, logical_name_of_the_field_spa string, field_description_spa string",
    )
    plan = _plan(search_top_k(cat, ["fecha", "alta"], 100, fold=True))
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan


def test_prefix_scan_windows_are_bounded_blocks(spark):
    """Every window of the scan is partitioned by a block of the order
    column, or (at the top level) ordered by one: none runs over all the
    raw lines of a file."""
    from fieldcatalog.operators.scan import exclusive_scan

    rows = [("f.csv", i, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "file string, line_no long, v long")
    plan = _plan(exclusive_scan(df, ["file"], "line_no", {"s": ("v", "sum")}))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 4
    assert all("_blk" in line for line in windows)
    assert "EvalPython" not in plan


def test_only_broken_fields_are_grouped(spark):
    # Made-up export lines: fields broken once, twice and at a delimiter, a blank line, and an open end.
    lines = ["A~B~C", "1~on", "", "e~te", f"xt~{E}", f"2~b~c~{E}", "3~", f"d~{E}", "4~e"]
    df = spark.createDataFrame([("f.csv", 3 * k, v) for k, v in enumerate(lines)], "file string, line_no long, value string")
    fields = R.stretch_fields(R.repair(df, width=4))
    got = {}
    for r in fields.orderBy("line_no", "field_index").collect():
        got.setdefault(r.line_no, []).append((r.field_index, r.value))
    want = {3: ["1", "one", "text", E], 15: ["2", "b", "c", E], 18: ["3", "d", E], 24: ["4", "e"]}
    assert got == {k: list(enumerate(v, 1)) for k, v in want.items()}
    # Whole fields reach the result without being grouped.
    plan = fields._jdf.queryExecution().optimizedPlan().toString()
    whole = plan.split("\n:- ")[1].split("\n+- ")[0]
    assert "Generate posexplode" in whole and "collect_list" not in whole
