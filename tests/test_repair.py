import pytest

from fieldcatalog.operators import repair as R
from fieldcatalog.sources.tables import read_table
from tests import repair_reference as ref


@pytest.fixture(scope="module")
def lines(spark, sf_medium):
    df = read_table(spark, sf_medium, "export_lines")
    return df, [tuple(r) for r in df.select("file", "line_no", "value").collect()]


def test_record_scope_matches_brute_force(spark, lines):
    df, raw = lines
    want_records, want_rejects = ref.repair(raw)
    rep = R.repair(df)
    got = sorted((r.file, r.line_no, r.seq, tuple(r.fields)) for r in rep.records.collect())
    assert got == sorted(want_records)
    got_rej = sorted(tuple(r) for r in rep.rejects.collect())
    assert got_rej == sorted(want_rejects)


def test_file_scope_matches_brute_force(spark, lines):
    df, raw = lines
    want_records, want_rejects = ref.repair_file_scope(raw)
    records, rejects = R.repair_file_scope(df)
    got = sorted((r.file, r.seq, tuple(r.fields)) for r in records.collect())
    assert got == sorted(want_records)
    assert sorted(tuple(r) for r in rejects.collect()) == sorted(want_rejects)


E = '"u@example.com"'


@pytest.mark.parametrize(
    "body,records,rejects",
    [
        ([f"1~a~{E}", f"2~~{E}"], [("1", "a", E), ("2", "", E)], []),
        (["1~fecha de", "", f"alta~{E}"], [("1", "fecha dealta", E)], []),
        (["1~a~x~", f"2~b~{E}"], [("1", "a", "x"), ("2", "b", E)], []),
        (["1~a~x", f"2~b~{E}", f"3~c~{E}"], [("3", "c", E)], [5]),
        ([f'1~"a~b"~{E}', f"2~c~{E}"], [("2", "c", E)], [4]),
        ([f"1~a~{E}", "2~b"], [("1", "a", E)], [2]),
        ([], [], []),
    ],
)
def test_hand_written_repairs(spark, body, records, rejects):
    # Made-up export lines: width 3, 'E' is a quoted owner email.
    rows = [("f.csv", 0, "A~B~C")] + [("f.csv", i + 1, v) for i, v in enumerate(body)]
    df = spark.createDataFrame(rows, "file string, line_no long, value string")
    rep = R.repair(df, width=3)
    got = [tuple(r.fields) for r in rep.records.orderBy("line_no", "seq").collect()]
    assert got == records
    assert sorted(r.n_fields for r in rep.rejects.collect()) == rejects


def test_repeated_lines_and_sparse_numbers(spark):
    rows = [("g.csv", 10**15, "H~H~H")]
    vals = [f"1~a~{E}", "2~b", f"~{E}"]
    for i, v in enumerate(vals):
        rows.append(("g.csv", 10**15 + (i + 1) * 10**9, v))
        rows.append(("g.csv", 10**15 + (i + 1) * 10**9, v))
    df = spark.createDataFrame(rows, "file string, line_no long, value string")
    rep = R.repair(df, width=3)
    assert sorted(tuple(r.fields) for r in rep.records.collect()) == [("1", "a", E), ("2", "b", E)]


def test_fields_without_gluing_match_split_of_glued_text(spark, lines):
    df, _ = lines
    glued = R.split_record_fields(R.reassemble(df))
    pieces = R.stretch_fields(R.repair(df))
    assert sorted(tuple(r) for r in glued.collect()) == sorted(tuple(r) for r in pieces.collect())


def test_delimited_part_files_each_start_with_header(spark, tmp_path):
    import glob

    from pyspark.sql import functions as F

    from fieldcatalog.sources.delimited import write_lines_with_header

    # Made-up lines, including an empty one and one holding '~'.
    rows = [("a~b",), ("",), ("x~~y",), ("z",)] * 5
    df = spark.createDataFrame(rows, "value string").repartition(4)
    out = str(tmp_path / "text")
    write_lines_with_header(df, "H1~H2", out)
    files = [f for f in glob.glob(out + "/**/part-*", recursive=True)]
    assert files
    for f in files:
        assert open(f, encoding="utf-8").read().split("\n")[0] == "H1~H2"
    got = spark.read.text(out).where(F.col("value") != "H1~H2").count()
    assert got == len(rows)
    none = str(tmp_path / "none")
    write_lines_with_header(df.limit(0), "H1~H2", none)
    assert [r.value for r in spark.read.text(none).collect()] == ["H1~H2"]
