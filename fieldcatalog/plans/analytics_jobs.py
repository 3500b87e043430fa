"""Link-graph, sketch, similarity and model jobs over the dictionary, and
the same text operators applied to free-text documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.functions.text import EMAIL_PATTERN, fold_ascii
from fieldcatalog.operators import graph as G
from fieldcatalog.operators import learn as L
from fieldcatalog.operators import text_analytics as T
from fieldcatalog.operators.catalog import catalog_rows
from fieldcatalog.operators.search import match_any_term
from fieldcatalog.session import work_path
from fieldcatalog.sources.tables import read_table


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "naming_entries")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def related_field_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-field links and whether each points at a defined field."""
    return G.resolved_edges(entries(spark, data_dir))


def dangling_related_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-field references to names nobody defines."""
    return G.dangling_targets(entries(spark, data_dir))


def related_field_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of physical names connected through related-field links."""
    return G.connected_components(entries(spark, data_dir))


def related_field_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of physical names in the related-field link graph."""
    return G.pagerank(entries(spark, data_dir))


def approx_distinct_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary of Spanish descriptions per functional group."""
    return T.approx_distinct_terms(entries(spark, data_dir))


def approx_description_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate description length percentiles per type suffix."""
    return T.approx_length_quantiles(catalog_rows(entries(spark, data_dir)))


def approx_top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent description terms, in one sketch pass."""
    return T.approx_top_terms(entries(spark, data_dir))


def near_duplicate_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of logical names sharing at least 80% of their words."""
    return T.near_duplicate_names(entries(spark, data_dir))


def suffix_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type suffix predicted from logical names where the physical name
    gives none. The model and its held-out accuracy are saved. Names of shared
    core fields don't follow from their texts, so they are no test of it."""
    holdout = F.col("field_code_id").endswith("0") & ~F.col("global_naming_field").startswith("core_")
    model, accuracy, predicted = L.train_suffix_classifier(entries(spark, data_dir), holdout)
    out = work_path(spark, "suffix-classifier")
    model.write().save(f"{out}/model")
    spark.createDataFrame([(accuracy,)], "heldout_accuracy double").write.json(f"{out}/metrics")
    return predicted


def description_topic_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of every description, to spot overlapping dictionary areas."""
    return L.topic_clusters(entries(spark, data_dir))


def document_keyword_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents mentioning 'ción' or 'heit', accents significant."""
    return documents(spark, data_dir).where(match_any_term("text", "ción,heit")).select("doc_id")


# Token: a maximal run of characters other than space, tab, line feed,
# vertical tab, form feed and carriage return.
TOKEN = r"[^ \t\n\x0B\f\r]+"


def document_email_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email-like tokens of every document, flagged when well formed."""
    tokens = F.filter(
        F.regexp_extract_all("text", F.lit(TOKEN), 0), lambda t: t.rlike("(?s).@.")
    )
    return (
        documents(spark, data_dir)
        .select("doc_id", F.posexplode(tokens).alias("pos", "token"))
        .select(
            "doc_id",
            (F.col("pos") + 1).cast("int").alias("n"),
            "token",
            F.col("token").rlike(EMAIL_PATTERN).alias("is_email"),
        )
    )


def fold_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document text folded to plain ASCII."""
    return documents(spark, data_dir).select("doc_id", fold_ascii("text").alias("text_folded"))


# Reference SQL (DuckDB) for the jobs above.

# Unicode white space (Java's (?U)\s) spelled for RE2.
_WS = r"[\t\n\x0B\f\r\x85\p{Z}]"

RELATED_EDGES_SQL = rf"""
WITH src AS (
  SELECT regexp_replace(global_naming_field, '^{_WS}+|{_WS}+$', '', 'g') AS source,
         list_distinct(list_filter(
            list_transform(string_split(related_fields, ','),
                           lambda t: regexp_replace(t, '^{_WS}+|{_WS}+$', '', 'g')),
            lambda t: t <> '')) AS targets
  FROM naming_entries),
e AS (SELECT source, unnest(targets) AS target FROM src WHERE source IS NOT NULL AND source <> ''),
d AS (SELECT DISTINCT regexp_replace(global_naming_field, '^{_WS}+|{_WS}+$', '', 'g') AS name
      FROM naming_entries)
SELECT source, target, target IN (SELECT name FROM d WHERE name IS NOT NULL) AS resolved,
       count(*) AS n_rows
FROM e GROUP BY ALL
"""

DOCUMENT_KEYWORD_SEARCH_SQL = """
SELECT doc_id FROM documents WHERE regexp_matches(lower(text), 'ción|heit')
"""

DANGLING_RELATED_FIELDS_SQL = rf"""
WITH e AS ({RELATED_EDGES_SQL})
SELECT target, count(DISTINCT source) AS n_sources FROM e WHERE NOT resolved GROUP BY target
"""
