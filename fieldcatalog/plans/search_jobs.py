"""Catalog search jobs over the wide dictionary table ``naming_entries``.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame; jobs that must store data first (the partitioned catalog)
write it under the session's checkpoint folder before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.functions.text import fold_ascii, is_email, strip_quote_pair, type_suffix
from fieldcatalog.operators.catalog import catalog_rows, project_catalog
from fieldcatalog.operators.search import (
    keyword_search,
    match_all_groups,
    match_any_column,
    match_any_term,
    order_results,
    search_top_k,
    top_k,
)
from fieldcatalog.session import work_path
from fieldcatalog.sources.catalog_store import scan_catalog, write_partitioned
from fieldcatalog.sources.tables import read_table

# The application's standing search: fields about registration dates.
FLAGSHIP_GROUPS = ["fecha", "alta"]
FLAGSHIP_K = 100
FULL_SEARCH_GROUPS = ["customer,account", "date"]


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "naming_entries")


def project_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six searchable catalog columns of every dictionary row."""
    return project_catalog(entries(spark, data_dir))


def derive_suffix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type suffix (last '_' token) of every physical field name."""
    return entries(spark, data_dir).select(
        "field_code_id",
        "global_naming_field",
        type_suffix("global_naming_field").alias("type_naming"),
    )


def flag_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each row's owner is a well-formed email (one pair of enclosing
    double quotes removed first)."""
    return entries(spark, data_dir).select(
        "field_code_id", "user", is_email(strip_quote_pair("user")).alias("is_email")
    )


def fold_ascii_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical names and descriptions folded to plain ASCII."""
    return entries(spark, data_dir).select(
        "field_code_id",
        fold_ascii("logical_name_of_the_field_spa").alias("logical_name_folded"),
        fold_ascii("field_description_spa").alias("description_folded"),
    )


def match_any_term_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions mentioning 'alta' or 'baja' anywhere, ignoring case."""
    return (
        entries(spark, data_dir)
        .where(match_any_term("field_description_spa", "alta,baja"))
        .select("field_code_id", "field_description_spa")
    )


def match_all_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical names mentioning 'fecha' and one of 'alta' or 'apertura'."""
    return (
        entries(spark, data_dir)
        .where(match_all_groups("logical_name_of_the_field_spa", ["fecha", "alta,apertura"]))
        .select("field_code_id", "logical_name_of_the_field_spa")
    )


def match_any_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where the logical name or the description, on its own, mentions
    both 'fecha' and 'alta'."""
    cols = ["logical_name_of_the_field_spa", "field_description_spa"]
    return (
        entries(spark, data_dir)
        .where(match_any_column(cols, ["fecha", "alta"]))
        .select("field_code_id", *cols)
    )


def keyword_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row about account balances or amounts, unordered."""
    return keyword_search(catalog_rows(entries(spark, data_dir)), ["cuenta", "saldo,importe"])


def order_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row numbered in catalog order."""
    return order_results(catalog_rows(entries(spark, data_dir)))


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 catalog rows in catalog order."""
    return top_k(catalog_rows(entries(spark, data_dir)), FLAGSHIP_K)


def store_catalog(spark: SparkSession, data_dir: str) -> str:
    """Write the dictionary's catalog as partitioned Parquet under a new
    working folder and return its path."""
    path = work_path(spark, "catalog")
    write_partitioned(project_catalog(entries(spark, data_dir)), path)
    return path


def write_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog partitioned by mark of use and read it back."""
    return scan_catalog(spark, store_catalog(spark, data_dir))


def scan_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a stored catalog with its fixed six-string schema."""
    return scan_catalog(spark, store_catalog(spark, data_dir))


def search_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the stored catalog searched for 'fecha' and 'alta', first
    100 hits in catalog order."""
    catalog = scan_catalog(spark, store_catalog(spark, data_dir))
    return search_top_k(catalog, FLAGSHIP_GROUPS, FLAGSHIP_K)


def search_folded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accent-insensitive search for descriptions of operations or loans."""
    return search_top_k(
        catalog_rows(entries(spark, data_dir)),
        ["descripcion", "operacion,prestamo"],
        FLAGSHIP_K,
        fold=True,
    )


def search_full_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 dictionary rows where any one of the columns mentions a date
    and a customer or an account: the most restricted first, then by English name."""
    name = F.col("logical_name_of_the_field_eng")
    order = [
        F.col("security_label").desc_nulls_last(),
        F.length(name).asc_nulls_first(),
        name.asc_nulls_first(),
        F.col("field_code_id").asc_nulls_first(),
    ]
    shown = ["field_code_id", "logical_name_of_the_field_eng", "security_label"]
    hits = keyword_search(entries(spark, data_dir), FULL_SEARCH_GROUPS)
    return top_k(hits, FLAGSHIP_K, order=order, columns=shown).select("rank", *shown)


def partition_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows per mark-of-use value, exposing partition skew."""
    return catalog_rows(entries(spark, data_dir)).groupBy("mexico_mark_of_use").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def suffix_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows per (type suffix, mark of use)."""
    return (
        catalog_rows(entries(spark, data_dir))
        .groupBy("type_naming", "mexico_mark_of_use")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their own names. Tests compare the
# jobs with these.

CATALOG_ROWS_SQL = r"""
SELECT field_code_id,
       nullif(mexico_mark_of_use, '') AS mexico_mark_of_use,
       regexp_replace(rtrim(global_naming_field, '_'), '(?s)^.*_', '') AS type_naming,
       global_naming_field, logical_name_of_the_field_spa, field_description_spa
FROM naming_entries
"""

CATALOG_ORDER_SQL = """
mexico_mark_of_use DESC NULLS LAST, type_naming ASC NULLS FIRST,
length(logical_name_of_the_field_spa) ASC NULLS FIRST,
global_naming_field ASC NULLS FIRST, field_code_id ASC NULLS FIRST,
field_description_spa ASC NULLS FIRST
"""


def _all_columns_match(groups: list[str]) -> str:
    cols = [
        "field_code_id", "mexico_mark_of_use", "type_naming", "global_naming_field",
        "logical_name_of_the_field_spa", "field_description_spa",
    ]
    per_col = [
        "(" + " AND ".join(f"regexp_matches(lower({c}), '{g}')" for g in groups) + ")"
        for c in cols
    ]
    return " OR ".join(per_col)


KEYWORD_SEARCH_SQL = f"""
WITH c AS ({CATALOG_ROWS_SQL})
SELECT * FROM c WHERE {_all_columns_match(['cuenta', 'saldo|importe'])}
"""

SEARCH_CATALOG_SQL = f"""
WITH c AS ({CATALOG_ROWS_SQL}),
h AS (SELECT * FROM c WHERE {_all_columns_match(['fecha', 'alta'])})
SELECT *, CAST(row_number() OVER (ORDER BY {CATALOG_ORDER_SQL}) AS INTEGER) AS rank
FROM h QUALIFY rank <= 100
"""

TOP_K_SQL = f"""
WITH c AS ({CATALOG_ROWS_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY {CATALOG_ORDER_SQL}) AS INTEGER) AS rank
FROM c QUALIFY rank <= 100
"""

ORDER_RESULTS_SQL = f"""
WITH c AS ({CATALOG_ROWS_SQL})
SELECT *, row_number() OVER (ORDER BY {CATALOG_ORDER_SQL}) AS position FROM c
"""

PARTITION_ROW_COUNTS_SQL = f"""
WITH c AS ({CATALOG_ROWS_SQL})
SELECT mexico_mark_of_use, count(*) AS n_rows FROM c GROUP BY ALL
"""

SUFFIX_DISTRIBUTION_SQL = f"""
WITH c AS ({CATALOG_ROWS_SQL})
SELECT type_naming, mexico_mark_of_use, count(*) AS n_rows FROM c GROUP BY ALL
"""

DERIVE_SUFFIX_SQL = r"""
SELECT field_code_id, global_naming_field,
       regexp_replace(rtrim(global_naming_field, '_'), '(?s)^.*_', '') AS type_naming
FROM naming_entries
"""

MATCH_ANY_TERM_SQL = """
SELECT field_code_id, field_description_spa FROM naming_entries
WHERE regexp_matches(lower(field_description_spa), 'alta|baja')
"""

MATCH_ALL_GROUPS_SQL = """
SELECT field_code_id, logical_name_of_the_field_spa FROM naming_entries
WHERE regexp_matches(lower(logical_name_of_the_field_spa), 'fecha')
  AND regexp_matches(lower(logical_name_of_the_field_spa), 'alta|apertura')
"""

MATCH_ANY_COLUMN_SQL = """
SELECT field_code_id, logical_name_of_the_field_spa, field_description_spa
FROM naming_entries
WHERE (regexp_matches(lower(logical_name_of_the_field_spa), 'fecha')
       AND regexp_matches(lower(logical_name_of_the_field_spa), 'alta'))
   OR (regexp_matches(lower(field_description_spa), 'fecha')
       AND regexp_matches(lower(field_description_spa), 'alta'))
"""

SEARCH_FULL_DICTIONARY_SQL = """
SELECT row_number() OVER o AS rank, field_code_id, logical_name_of_the_field_eng, security_label
FROM naming_entries e
WHERE len(list_filter(json_extract_string(to_json(e), '$.*'),
          lambda v: regexp_matches(v, '(?i)customer|account') AND regexp_matches(v, '(?i)date'))) > 0
WINDOW o AS (ORDER BY security_label DESC NULLS LAST, length(logical_name_of_the_field_eng) NULLS FIRST,
             logical_name_of_the_field_eng NULLS FIRST, field_code_id NULLS FIRST)
ORDER BY rank LIMIT 100
"""
