"""Text files to the stored catalog, and records bound to their columns."""

import pytest
from pyspark.sql import types as T

from fieldcatalog.plans import export_jobs as J
from fieldcatalog.sources.schema_file import load_schema
from fieldcatalog.sources.tables import read_table
from tests import repair_reference as ref

COLUMNS = [
    "field_code_id", "global_naming_field", "mexico_mark_of_use",
    "logical_name_of_the_field_spa", "field_description_spa", "user",
]


def test_schema_file(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType(), False)])
    (tmp_path / "schema.json").write_text(schema.json())
    assert load_schema(spark, str(tmp_path / "schema.json")) == schema


@pytest.fixture(scope="module")
def expected_records(spark, sf_small):
    raw = [tuple(r) for r in read_table(spark, sf_small, "export_lines").select("file", "line_no", "value").collect()]
    return ref.repair(raw)[0]


def test_records_are_bound_by_position(spark, sf_small, expected_records):
    bound = J.bind_schema_job(spark, sf_small)
    assert bound.columns[3:6] == ["id", "field_code_id", "global_naming_field"] and len(bound.columns) == 59
    assert sorted(map(tuple, bound.collect())) == sorted((f, n, s, *fields) for f, n, s, fields in expected_records)


def test_exports_are_written_back_as_clean_lines(spark, sf_small, expected_records):
    assert sorted(r[0] for r in J.export_delimited_job(spark, sf_small).collect()) == sorted("~".join(r[3]) for r in expected_records)


def test_ingested_catalog(spark, sf_small, expected_records):
    suffix = lambda name: name.rstrip("_").rsplit("_", 1)[-1]
    want = [(f[1], f[24] or None, suffix(f[2]), f[2], f[6], f[7]) for *_, f in expected_records]
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, J.ingest_catalog_job(spark, sf_small).collect()), key=key) == sorted(want, key=key)
