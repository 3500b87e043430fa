import datetime as dt

from fieldcatalog.operators import repair as R
from fieldcatalog.plans.export_jobs import catalog_from_records, merge_deliveries_job, newest_records
from fieldcatalog.sources.tables import read_table


def newest(records, times):
    """Field code to its last delivered record, by plain comparison."""
    out = {}
    for r in records:
        at = times.get(r.file)
        order = (at is not None, at or dt.datetime.min, r.file.encode(), r.line_no, r.seq)
        if r.field_code_id not in out or order > out[r.field_code_id][0]:
            out[r.field_code_id] = order, (*r[3:4], r[4] or None, *r[5:], r.file, at)
    return sorted((row for _, row in out.values()), key=repr)


def test_newest_delivery_wins(spark, sf_small):
    lines, manifest = (read_table(spark, sf_small, t) for t in ("export_lines", "export_files"))
    records = catalog_from_records(R.repair(lines).records).collect()
    times = {}
    for r in manifest.collect():
        if r.exported_at and r.exported_at > times.get(r.file, dt.datetime.min):
            times[r.file] = r.exported_at
    got = merge_deliveries_job(spark, sf_small)
    assert got.columns[0] == "field_code_id" and got.columns[-2:] == ["file", "exported_at"]
    assert sorted(map(tuple, got.collect()), key=repr) == newest(records, times)


def test_ties_and_files_without_a_time(spark):
    # Records made up for the test: one code, delivered by several files.
    def record(file, line_no, seq, mark):
        return file, line_no, seq, ["", "DF1", "a_b", *[""] * 3, "N", "D", *[""] * 16, mark]

    schema = "file string, line_no long, seq int, fields array<string>"
    times = [("a", dt.datetime(2024, 1, 1)), ("b", dt.datetime(2024, 1, 1)), ("z", None)]
    manifest = spark.createDataFrame(times, "file string, exported_at timestamp")
    rows = [record("a", 9, 1, "YES"), record("b", 1, 1, "NO"), record("b", 1, 2, ""), record("z", 5, 1, "NO"), record("zz", 5, 1, "NO")]
    for order in (rows, rows[::-1]):
        found = newest_records(spark.createDataFrame(order, schema), manifest).collect()
        assert [tuple(r) for r in found] == [("DF1", None, "b", "a_b", "N", "D", "b", times[1][1])]
    found = newest_records(spark.createDataFrame(rows[3:], schema), manifest).collect()
    assert [(r.file, r.exported_at) for r in found] == [("zz", None)]
