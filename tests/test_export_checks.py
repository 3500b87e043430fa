"""Header drift and duplicate deliveries on made-up export lines."""

def test_header_normalization_and_drift(spark, tmp_path):
    from fieldcatalog.plans.export_jobs import header_drift_job

    # Made-up header lines and a made-up three-column schema.
    headers = {
        "ok.csv": "ID~FIELD CODE-ID~USER~",
        "bom.csv": "\ufeffID~FIELD CODE ID~USER",
        "renamed.csv": "ID~FIELD CODE ID~USER E-MAIL",
        "extra.csv": "ID~FIELD CODE ID~USER~NOTE",
        "short.csv": "ID~FIELD CODE ID",
    }
    rows = [(f, 0, h) for f, h in headers.items()] + [(f, 1, "x") for f in headers]
    folder = tmp_path / "t"
    folder.mkdir()
    spark.createDataFrame(rows, "file string, line_no long, value string").write.parquet(
        str(folder / "export_lines.parquet")
    )
    schema = [("all", i, c, "string", True) for i, c in enumerate(["id", "field_code_id", "user"], 1)]
    schema.append(("min", 1, "field_code_id", "string", True))
    spark.createDataFrame(
        schema, "schema_name string, position int, column_name string, data_type string, nullable boolean"
    ).write.parquet(str(folder / "export_schema.parquet"))
    got = {r.file: tuple(r)[1:] for r in header_drift_job(spark, str(folder)).collect()}
    assert got == {
        "bom.csv": (3, 1, 1, "\ufeffid"),
        "renamed.csv": (3, 1, 3, "user_e_mail"),
        "extra.csv": (4, 1, 4, "note"),
        "short.csv": (2, 1, 3, None),
    }


def test_duplicate_deliveries_group_identical_files(spark, tmp_path):
    from fieldcatalog.plans.export_jobs import duplicate_deliveries_job

    # Made-up deliveries: b is a resend of a (one line delivered twice),
    # c differs in one line, d is alone.
    rows = []
    for f in ["a.csv", "b_resend.csv"]:
        rows += [(f, 0, "H~H"), (f, 1, "1~x"), (f, 2, "2~y")]
    rows.append(("b_resend.csv", 2, "2~y"))
    rows += [("c.csv", 0, "H~H"), ("c.csv", 1, "1~x"), ("c.csv", 2, "2~z")]
    rows += [("d.csv", 0, "H~H")]
    folder = tmp_path / "t"
    folder.mkdir()
    spark.createDataFrame(rows, "file string, line_no long, value string").write.parquet(
        str(folder / "export_lines.parquet")
    )
    got = {tuple(r) for r in duplicate_deliveries_job(spark, str(folder)).collect()}
    assert got == {("a.csv", "a.csv", 2), ("b_resend.csv", "a.csv", 2)}
