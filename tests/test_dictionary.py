import unicodedata

import pytest

from fieldcatalog.plans import dictionary_jobs as J
from fieldcatalog.sources.tables import read_table
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (J.country_table_schemas_job, J.COUNTRY_TABLE_SCHEMAS_SQL),
    (J.dedup_entries_job, J.DEDUP_ENTRIES_SQL),
    (J.conflicting_entries_job, J.CONFLICTING_ENTRIES_SQL),
    (J.mark_of_use_summary_job, J.MARK_OF_USE_SUMMARY_SQL),
    (J.security_summary_job, J.SECURITY_SUMMARY_SQL),
    (J.naming_convention_violations_job, J.NAMING_CONVENTION_VIOLATIONS_SQL),
    (J.country_usage_unpivot_job, J.COUNTRY_USAGE_UNPIVOT_SQL),
    (J.country_format_conflicts_job, J.COUNTRY_FORMAT_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dictionary_job_matches_reference_sql(spark, sf_medium, job, sql):
    assert_matches_sql(job(spark, sf_medium), sf_medium, sql)


def _py_terms(text):
    import regex

    if text is None:
        return []
    return regex.findall(r"[\p{L}\p{Nd}]+", unicodedata.normalize("NFC", text).lower())


def test_term_frequency_matches_python(spark, sf_small):
    pdf = read_table(spark, sf_small, "naming_entries").select("field_description_spa").toPandas()
    occ, rows = {}, {}
    for text in pdf["field_description_spa"]:
        terms = _py_terms(text)
        for t in terms:
            occ[t] = occ.get(t, 0) + 1
        for t in set(terms):
            rows[t] = rows.get(t, 0) + 1
    got = {r.term: (r.n_rows, r.n_occurrences) for r in J.description_term_frequency_job(spark, sf_small).collect()}
    assert got == {t: (rows[t], occ[t]) for t in occ}


def test_dates_parse_only_whole_known_formats(spark):
    from fieldcatalog.functions.dates import parse_mixed_date

    # Made-up date texts in accepted and rejected spellings.
    values = ["2024-03-01", "01/03/2024", "01-03-24", "20240301", "2024-03-01 10:11:12",
              "2024-02-30", "N/A", "", None, "2024-3-1", "2024-03-01T10:11:12", "29/02/2023"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_mixed_date("v").alias("d")).collect()]
    iso = [str(d) if d else None for d in got]
    assert iso == ["2024-03-01", "2024-03-01", "2024-03-01", "2024-03-01", "2024-03-01",
                   None, None, None, None, None, None, None]


def test_fold_matches_python_nfd(spark, sf_small):
    from fieldcatalog.functions.text import fold_ascii_text

    got = J.entries(spark, sf_small).select("logical_name_of_the_field_spa", "field_description_spa")
    from fieldcatalog.functions.text import fold_ascii

    out = got.select(
        "field_description_spa", fold_ascii("field_description_spa").alias("f")
    ).collect()
    for r in out:
        assert r.f == fold_ascii_text(r.field_description_spa)


def test_fold_examples(spark):
    from fieldcatalog.functions.text import fold_ascii

    values = ["  Canción ", "AÑO", "Straße", "¿Qué?", "\tfecha\n", "€ 5", None,
              "operación"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.f for r in df.select(fold_ascii("v").alias("f")).collect()]
    assert got == ["Cancion", "ANO", "Strae", "Que?", "fecha", " 5", None, "operacion"]


def test_suffix_and_email_examples(spark):
    from fieldcatalog.functions.text import is_email, strip_quote_pair, type_suffix

    names = ["a_b", "a_b__", "abc", "", "___", None, " customer_limit_desc "]
    df = spark.createDataFrame([(v,) for v in names], "v string")
    assert [r.s for r in df.select(type_suffix("v").alias("s")).collect()] == [
        "b", "b", "abc", "", "", None, "desc "]
    # Made-up owner values, well formed and not.
    good = ["ana@example.com", "a.b+c@mail.example.mx", "a-b_c@example.com", '"ana@example.com"']
    bad = ["ana+@example.com", "ana@my-host.com", "ana@example.c", "ana@example",
           "añá@example.com", "ana@example.com\n", '"ana@example.com', ""]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    flags = [r.e for r in df.select(is_email(strip_quote_pair("v")).alias("e")).collect()]
    assert flags == [True] * len(good) + [False] * len(bad)


def test_write_delimited_round_trip(spark, sf_small):
    df = J.entries(spark, sf_small)
    lines = rows_of(J.write_delimited_job(spark, sf_small))
    expected = []
    for r in df.collect():
        expected.extend("~".join("" if v is None else v for v in r).split("\n"))
    assert sorted(x[0] for x in lines) == sorted(expected)
