"""Profiling, governance and export jobs over the wide dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.operators import dictionary as D
from fieldcatalog.operators.catalog import COUNTRIES
from fieldcatalog.operators.translation import learn_translations, suggest_names, translation_accuracy
from fieldcatalog.session import materialize, work_path
from fieldcatalog.sources.delimited import (
    join_fields,
    read_lines_without_header,
    write_lines_with_header,
)
from fieldcatalog.sources.schema_file import write_schemas
from fieldcatalog.sources.tables import read_table


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "naming_entries")


def dedup_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary without exact repeated rows."""
    return D.dedup_entries(entries(spark, data_dir))


def conflicting_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field codes defined more than once with different content."""
    return D.conflicting_entries(entries(spark, data_dir))


def duplicate_naming_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical names shared by several field codes."""
    return D.duplicate_naming_names(entries(spark, data_dir))


def mark_of_use_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark-of-use values tabulated for every unit."""
    return D.mark_of_use_summary(entries(spark, data_dir))


def country_usage_unpivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dictionary row and country."""
    return D.country_usage(entries(spark, data_dir))


def country_format_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes stored in different Parquet formats by the countries using them."""
    return D.country_format_conflicts(entries(spark, data_dir))


def security_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and codes per security class, label and status."""
    return D.security_summary(entries(spark, data_dir))


def parse_entry_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration and modification dates parsed from mixed formats."""
    return D.parse_entry_dates(entries(spark, data_dir))


def entries_modified_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and codes per month of last modification."""
    return D.entries_modified_per_month(entries(spark, data_dir))


def missing_translations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing English names and descriptions per functional group."""
    return D.missing_translations(entries(spark, data_dir))


def naming_convention_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose physical name is not lower snake_case."""
    return D.naming_convention_violations(entries(spark, data_dir))


def tag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage of every physical-field tag."""
    return D.tag_counts(entries(spark, data_dir))


def hierarchy_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows under every level of the hierarchy paths."""
    return D.hierarchy_rollup(entries(spark, data_dir))


def owner_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners with email validity and the fields each owns."""
    return D.owner_emails(entries(spark, data_dir))


def entry_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule checks of every row; failing rows are written to a quarantine
    folder with their broken rules."""
    checked = D.entry_validation(entries(spark, data_dir))
    quarantine = work_path(spark, "entry-quarantine")
    checked.where(~F.col("is_valid")).write.mode("errorifexists").parquet(quarantine)
    return checked


def description_term_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and occurrences of every term of the Spanish descriptions."""
    return D.description_term_frequency(entries(spark, data_dir))


def country_table_schemas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns that each country uses. Also writes a JSON schema file for
    each country, and the columns without a type to a folder of their own."""
    columns = materialize(D.country_columns(entries(spark, data_dir)), "country-columns")
    typed = columns.where("data_type is not null").withColumnRenamed("country", "owner")
    write_schemas(typed, COUNTRIES, work_path(spark, "country-schemas"))
    columns.where("data_type is null").write.json(work_path(spark, "untyped-columns"))
    return columns


def suggest_english_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """English names for the fields that have only a Spanish one. The learned
    word translations and their held-out accuracy are saved."""
    held = F.coalesce(F.col("field_code_id").endswith("0"), F.lit(False))
    rows = entries(spark, data_dir)
    model = materialize(learn_translations(rows.where(~held)), "word-translations")
    accuracy = translation_accuracy(model, rows.where(~held), rows.where(held))
    accuracy.write.json(work_path(spark, "translation-accuracy"))
    return suggest_names(model, rows)


def write_delimited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dictionary as verbatim '~'-delimited text part files, each
    with the header line, and return the record lines read back."""
    df = entries(spark, data_dir)
    header = "~".join(df.columns)
    path = work_path(spark, "dictionary-text")
    write_lines_with_header(df.select(join_fields(df.columns).alias("value")), header, path)
    return read_lines_without_header(spark, path, header)


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

_STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

DEDUP_ENTRIES_SQL = "SELECT DISTINCT * FROM naming_entries"

CONFLICTING_ENTRIES_SQL = """
WITH v AS (SELECT field_code_id, count(*) AS n_versions
           FROM (SELECT DISTINCT * FROM naming_entries) GROUP BY field_code_id),
r AS (SELECT field_code_id, count(*) AS n_rows FROM naming_entries GROUP BY field_code_id)
SELECT r.field_code_id, n_rows, n_versions FROM r JOIN v USING (field_code_id)
WHERE n_versions >= 2
"""

MARK_OF_USE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{u}' AS unit, {u}_mark_of_use AS mark, count(*) AS n_rows FROM naming_entries GROUP BY 2"
    for u in ["global_projects", "mexico", "spain", "argentina", "peru", "usa", "colombia",
              "holding", "paraguay", "uruguay", "venezuela"]
)

SECURITY_SUMMARY_SQL = """
SELECT security_class, security_label, security_status, count(*) AS n_rows,
       count(DISTINCT field_code_id) AS n_fields
FROM naming_entries GROUP BY ALL
"""

NAMING_CONVENTION_VIOLATIONS_SQL = """
SELECT field_code_id, global_naming_field FROM naming_entries
WHERE global_naming_field IS NULL
   OR NOT regexp_full_match(global_naming_field, '[a-z][a-z0-9]*(_[a-z0-9]+)+')
"""

COUNTRY_USAGE_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT field_code_id, '{c}' AS country, {c}_mark_of_use AS mark_of_use, "
    f"{c}_format_hdfs_avro AS format_avro, {c}_format_hdfs_parquet AS format_parquet FROM naming_entries"
    for c in ["mexico", "spain", "argentina", "peru", "usa", "colombia", "holding", "paraguay",
              "uruguay", "venezuela"]
)

COUNTRY_FORMAT_CONFLICTS_SQL = f"""
WITH u AS ({COUNTRY_USAGE_UNPIVOT_SQL}),
f AS (SELECT DISTINCT field_code_id, format_parquet FROM u
      WHERE mark_of_use = 'YES' AND format_parquet IS NOT NULL AND format_parquet <> '')
SELECT field_code_id, count(*)::INTEGER AS n_formats, list_sort(list(format_parquet)) AS formats
FROM f GROUP BY field_code_id HAVING count(*) >= 2
"""


# Unicode white space (Java's (?U)\s) spelled for RE2.
_WS = r"[\t\n\x0B\f\r\x85\p{Z}]"
_EMAIL_RE2 = r"[\w.+-]*[\w.-]@(\w+\.)+\w{2,}"


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _unquote_sql(c: str) -> str:
    return (
        f"CASE WHEN length({c}) >= 2 AND starts_with({c}, '\"') AND ends_with({c}, '\"') "
        f"THEN substr({c}, 2, length({c}) - 2) ELSE {c} END"
    )


FLAG_EMAILS_SQL = f"""
SELECT field_code_id, "user", regexp_full_match({_unquote_sql('"user"')}, '{_EMAIL_RE2}') AS is_email
FROM naming_entries
"""

PROJECT_CATALOG_SQL = r"""
SELECT field_code_id, mexico_mark_of_use,
       regexp_replace(rtrim(global_naming_field, '_'), '(?s)^.*_', '') AS type_naming,
       global_naming_field, logical_name_of_the_field_spa, field_description_spa
FROM naming_entries
"""

HIERARCHY_ROLLUP_SQL = f"""
WITH s AS (
  SELECT list_filter(list_transform(string_split(hierarchy, '/'), lambda x: {_strip_sql('x')}),
                     lambda x: x <> '') AS segs
  FROM naming_entries WHERE hierarchy IS NOT NULL),
d AS (SELECT segs, unnest(range(1, len(segs) + 1)) AS depth FROM s WHERE len(segs) > 0)
SELECT depth::INTEGER AS depth, array_to_string(segs[1:depth], '/') AS path, count(*) AS n_rows
FROM d GROUP BY ALL
"""

OWNER_EMAILS_SQL = f"""
WITH o AS (SELECT lower({_strip_sql(_unquote_sql('"user"'))}) AS owner, field_code_id FROM naming_entries)
SELECT owner, regexp_full_match(owner, '{_EMAIL_RE2}') AS is_email, count(*) AS n_rows,
       count(DISTINCT field_code_id) AS n_fields
FROM o WHERE owner IS NOT NULL AND owner <> '' GROUP BY owner
"""

TAG_COUNTS_SQL = f"""
WITH t AS (
  SELECT field_code_id,
         list_distinct(list_filter(
           list_transform(regexp_split_to_array(tags_physical_fields, '[;,|]'), lambda x: lower({_strip_sql('x')})),
           lambda x: x <> '')) AS tags
  FROM naming_entries),
u AS (SELECT field_code_id, unnest(tags) AS tag FROM t)
SELECT tag, count(*) AS n_rows, count(DISTINCT field_code_id) AS n_fields FROM u GROUP BY tag
"""

MISSING_TRANSLATIONS_SQL = f"""
SELECT functional_grouping_of_physical_fields_level_1 AS "group", count(*) AS n_rows,
  count(*) FILTER (WHERE coalesce({_strip_sql('logical_name_of_the_field_spa')}, '') <> ''
                     AND coalesce({_strip_sql('logical_name_of_the_field_eng')}, '') = '') AS n_missing_name,
  count(*) FILTER (WHERE coalesce({_strip_sql('field_description_spa')}, '') <> ''
                     AND coalesce({_strip_sql('field_description_eng')}, '') = '') AS n_missing_description
FROM naming_entries GROUP BY 1
"""

DUPLICATE_NAMING_NAMES_SQL = f"""
WITH n AS (SELECT DISTINCT lower({_strip_sql('global_naming_field')}) AS name, field_code_id FROM naming_entries)
SELECT name, count(*) AS n_codes, list_sort(list(field_code_id)) AS codes
FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY name HAVING count(*) >= 2
"""

ENTRY_VALIDATION_SQL = f"""
WITH c AS (
  SELECT field_code_id,
    list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(field_code_id, 'DF[0-9]{{10}}'), false) THEN 'code' END,
      CASE WHEN global_naming_field IS NULL
             OR regexp_replace(rtrim(global_naming_field, '_'), '(?s)^.*_', '') = '' THEN 'suffix' END,
      CASE WHEN NOT coalesce(regexp_full_match({_unquote_sql('"user"')}, '{_EMAIL_RE2}'), false) THEN 'user' END,
      CASE WHEN mexico_mark_of_use IS NOT NULL AND mexico_mark_of_use NOT IN ('', 'YES', 'NO') THEN 'mark' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM naming_entries)
SELECT field_code_id, failed, len(failed) = 0 AS is_valid FROM c
"""

_DATE_SQL = """
CASE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE
  WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({c}, '%d/%m/%Y')::DATE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')::DATE
  WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%d-%m-%y')::DATE
  WHEN regexp_full_match({c}, '\\d{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE
END
"""

PARSE_ENTRY_DATES_SQL = f"""
WITH p AS (
  SELECT field_code_id, {_DATE_SQL.format(c='date_of_registration')} AS registered_on,
         {_DATE_SQL.format(c='date_of_last_modification')} AS modified_on
  FROM naming_entries)
SELECT field_code_id, registered_on, modified_on, modified_on < registered_on AS modified_before_registered
FROM p
"""

ENTRIES_MODIFIED_PER_MONTH_SQL = f"""
WITH p AS (SELECT field_code_id, {_DATE_SQL.format(c='date_of_last_modification')} AS m FROM naming_entries)
SELECT date_trunc('month', m)::DATE AS month, count(*) AS n_rows, count(DISTINCT field_code_id) AS n_fields
FROM p WHERE m IS NOT NULL GROUP BY 1
"""

DESCRIPTION_TERM_FREQUENCY_SQL = r"""
WITH t AS (
  SELECT regexp_extract_all(lower(nfc_normalize(field_description_spa)), '[\p{L}\p{Nd}]+') AS terms
  FROM naming_entries WHERE field_description_spa IS NOT NULL),
o AS (SELECT unnest(terms) AS term FROM t),
r AS (SELECT unnest(list_distinct(terms)) AS term FROM t)
SELECT o.term, r.n_rows, o.n_occurrences
FROM (SELECT term, count(*) AS n_occurrences FROM o GROUP BY term) o
JOIN (SELECT term, count(*) AS n_rows FROM r GROUP BY term) r USING (term)
"""

_COUNTRY_USES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS country, global_naming_field AS column_name, {c}_format_hdfs_parquet AS f "
    f"FROM naming_entries WHERE {c}_mark_of_use = 'YES'"
    for c in COUNTRIES
)

COUNTRY_TABLE_SCHEMAS_SQL = rf"""
WITH g AS (
  SELECT country, column_name, coalesce(list_sort(list(DISTINCT f) FILTER (f <> '')), []) AS formats
  FROM ({_COUNTRY_USES_SQL}) WHERE regexp_full_match(column_name, '[a-z][a-z0-9]*(_[a-z0-9]+)+') GROUP BY ALL)
SELECT *, CASE WHEN len(formats) = 1 THEN CASE formats[1]
    WHEN 'STRING' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'INT32' THEN 'integer' WHEN 'INT64' THEN 'long'
    WHEN 'TIMESTAMP_MILLIS' THEN 'timestamp' WHEN 'BINARY' THEN 'binary'
    ELSE CASE WHEN regexp_full_match(formats[1], 'DECIMAL\(\d+,\d+\)') THEN lower(formats[1]) END END END AS data_type
FROM g
"""
