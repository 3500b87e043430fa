"""Jobs over delivered dictionary exports: repair, profile, bind, ingest."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.functions.text import type_suffix
from fieldcatalog.operators import repair as R
from fieldcatalog.operators.catalog import CATALOG_COLUMNS, empty_mark_as_null, project_catalog
from fieldcatalog.operators.search import search_top_k
from fieldcatalog.session import work_path
from fieldcatalog.sources.catalog_store import scan_catalog, write_partitioned
from fieldcatalog.sources.delimited import read_lines_without_header, write_lines_with_header
from fieldcatalog.sources.lines import scan_lines
from fieldcatalog.sources.schema_file import load_schema
from fieldcatalog.sources.tables import read_table

# Record positions (0-based) of the catalog columns in a 56-field export.
CATALOG_POSITIONS = {
    "field_code_id": 1,
    "mexico_mark_of_use": 24,
    "global_naming_field": 2,
    "logical_name_of_the_field_spa": 6,
    "field_description_spa": 7,
}


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def schema_columns(spark: SparkSession, data_dir: str, name: str = "all") -> list[str]:
    """Column names of a positional export schema, in position order.

    The schema table is metadata of fixed size (one row per column), so it
    is read on the driver.
    """
    rows = (
        read_table(spark, data_dir, "export_schema")
        .where(F.col("schema_name") == name)
        .select("position", "column_name")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [r.column_name for r in rows]


def _quarantine(spark: SparkSession, rejects: DataFrame, purpose: str) -> str:
    path = work_path(spark, purpose)
    rejects.write.parquet(path)
    return path


def repair_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired 56-field records; rejected stretches and normalized header
    names are written beside them."""
    rep = R.repair(export_lines(spark, data_dir))
    _quarantine(spark, rep.rejects, "export-rejects")
    R.normalize_header_names(rep.headers).write.parquet(work_path(spark, "export-headers"))
    return rep.records


def repair_export_file_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records cut by whole-file field count; short last groups are
    written to a reject folder."""
    records, rejects = R.repair_file_scope(export_lines(spark, data_dir))
    _quarantine(spark, rejects, "export-file-scope-rejects")
    return records


def mark_record_ends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which body lines close a record."""
    _, body = R.annotate_lines(export_lines(spark, data_dir))
    return body.select("file", "line_no", "is_end")


def reassemble_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glued text of every stretch of body lines."""
    return R.reassemble(export_lines(spark, data_dir))


def split_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every '~' field of every stretch, one row per field."""
    return R.stretch_fields(R.repair(export_lines(spark, data_dir)))


def regroup_fixed_width_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per stretch, or its rejection."""
    rep = R.repair(export_lines(spark, data_dir))
    return rep.stretches.select("file", "line_no", "n_fields", "n_records", "rejected")


def reject_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches that could not be cut into whole records."""
    return R.reject_report(R.repair(export_lines(spark, data_dir)))


def normalize_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized column names of every file's header."""
    return R.normalize_header_names(R.file_headers(export_lines(spark, data_dir)))


def header_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose normalized header disagrees with the export schema."""
    names = R.normalize_header_names(R.file_headers(export_lines(spark, data_dir)))
    expected = spark.createDataFrame(
        list(enumerate(schema_columns(spark, data_dir), start=1)),
        "position int, expected string",
    )
    n_expected = F.lit(expected.count())
    counts = names.groupBy("file").agg(F.count(F.lit(1)).cast("int").alias("n_names"))
    positions = counts.select(
        "file", "n_names",
        F.explode(F.sequence(F.lit(1), F.greatest("n_names", n_expected))).alias("position"),
    )
    compared = (
        positions.join(names, ["file", "position"], "left")
        .join(F.broadcast(expected), "position", "left")
        .where(
            ~F.coalesce(F.col("column_name") == F.col("expected"), F.lit(False))
        )
    )
    return compared.groupBy("file", "n_names").agg(
        F.count(F.lit(1)).cast("int").alias("n_mismatches"),
        F.min_by(F.struct("position", "column_name"), "position").alias("first"),
    ).select(
        "file", "n_names", "n_mismatches",
        F.col("first.position").alias("first_mismatch"),
        F.col("first.column_name").alias("header_name"),
    )


def bind_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """Records bound by position to the named columns."""
    return records.select(
        "file", "line_no", "seq",
        *[F.col("fields")[i].alias(name) for i, name in enumerate(columns)],
    )


def bind_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired records bound to the 56 columns of the export schema."""
    rep = R.repair(export_lines(spark, data_dir))
    return bind_records(rep.records, schema_columns(spark, data_dir))


def export_delimited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired records written back as clean one-line '~' text with a
    header in every part file; the record lines read back."""
    rep = R.repair(export_lines(spark, data_dir))
    header = "~".join(schema_columns(spark, data_dir))
    path = work_path(spark, "export-text")
    write_lines_with_header(
        rep.records.select(F.array_join("fields", "~").alias("value")), header, path
    )
    return read_lines_without_header(spark, path, header)


def export_file_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, stretches, records, rejects and multi-line repairs per file."""
    lines = export_lines(spark, data_dir)
    rep = R.repair(lines)
    n_lines = lines.select("file", "line_no").distinct().groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"))
    per_file = rep.stretches.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_stretches"),
        F.sum("n_records").cast("long").alias("n_records"),
        F.count(F.when(F.col("rejected"), 1)).alias("n_rejected"),
        F.count(F.when(~F.col("rejected") & (F.col("n_lines") > 1), 1)).alias("n_multiline"),
    )
    return n_lines.join(per_file, "file", "left").select(
        "file", "n_lines",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ["n_stretches", "n_records", "n_rejected", "n_multiline"]],
    )


def duplicate_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once with identical content.

    A file's content fingerprint is its line count plus two order-free sums
    of independent 64-bit hashes of its distinct (line_no, value) pairs, so
    files are grouped by one aggregation instead of being compared pairwise.
    """
    d = R.distinct_lines(export_lines(spark, data_dir))
    h1 = F.xxhash64("line_no", "value").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("content"), "value", "line_no").cast("decimal(38,0)")
    prints = d.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    groups = prints.groupBy("n", "h1", "h2").agg(
        F.min("file").alias("first_copy"), F.count(F.lit(1)).cast("int").alias("n_copies")
    ).where(F.col("n_copies") >= 2)
    return prints.join(groups, ["n", "h1", "h2"]).select("file", "first_copy", "n_copies")


def manifest_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files present in the landed lines, the manifest, or both."""
    landed = (
        export_lines(spark, data_dir).select("file", "line_no").distinct()
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .withColumn("in_lines", F.lit(True))
    )
    manifest = read_table(spark, data_dir, "export_files").select(
        "file", "received_at", F.lit(True).alias("in_manifest")
    )
    return landed.join(manifest, "file", "full").select(
        "file",
        F.coalesce("in_lines", F.lit(False)).alias("in_lines"),
        F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        "received_at",
    )


LATE_AFTER_SECONDS = 7 * 24 * 3600


def late_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than a week after they were produced."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("exported_at")
    return (
        read_table(spark, data_dir, "export_files")
        .where(lag_us > LATE_AFTER_SECONDS * 1_000_000)
        .select(
            "file", "country", "exported_at", "received_at",
            (lag_us / 3_600_000_000).cast("double").alias("lag_hours"),
        )
    )


def catalog_from_records(records: DataFrame) -> DataFrame:
    """file, line_no, seq and the six catalog columns of repaired records."""
    p = CATALOG_POSITIONS
    return records.select(
        "file", "line_no", "seq",
        F.col("fields")[p["field_code_id"]].alias("field_code_id"),
        F.col("fields")[p["mexico_mark_of_use"]].alias("mexico_mark_of_use"),
        type_suffix(F.col("fields")[p["global_naming_field"]]).alias("type_naming"),
        F.col("fields")[p["global_naming_field"]].alias("global_naming_field"),
        F.col("fields")[p["logical_name_of_the_field_spa"]].alias("logical_name_of_the_field_spa"),
        F.col("fields")[p["field_description_spa"]].alias("field_description_spa"),
    )


def ingest_lines(
    lines: DataFrame, columns: list[str], path: str, delimiter: str = R.DELIMITER
) -> None:
    """Repair export lines, bind their records to the named columns, and
    replace the stored catalog at ``path`` with six of them. Stretches that
    can't be repaired are written to a quarantine folder."""
    rep = R.repair(lines, width=len(columns), delimiter=delimiter)
    _quarantine(lines.sparkSession, rep.rejects, "ingest-rejects")
    write_partitioned(project_catalog(bind_records(rep.records, columns)), path)


def ingest(spark: SparkSession, data_dir: str, path: str) -> None:
    """Ingest the table of export lines into the stored catalog at ``path``."""
    ingest_lines(export_lines(spark, data_dir), schema_columns(spark, data_dir), path)


def ingest_text_exports(
    spark: SparkSession, folder: str, schema_file: str, path: str, delimiter: str = R.DELIMITER
) -> None:
    """Ingest every text file in ``folder`` and the folders in it into the
    stored catalog at ``path``. The JSON file ``schema_file`` names the columns
    of a record, in order."""
    ingest_lines(scan_lines(spark, folder), load_schema(spark, schema_file).fieldNames(), path, delimiter)


def ingest_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken exports to the stored, partitioned six-column catalog."""
    path = work_path(spark, "ingested-catalog")
    ingest(spark, data_dir, path)
    return scan_catalog(spark, path)


def ingest_and_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports, then run the standing search on the result."""
    path = work_path(spark, "ingested-catalog")
    ingest(spark, data_dir, path)
    return search_top_k(scan_catalog(spark, path), ["fecha", "alta"], 100)


def newest_records(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """The record of each field code that was delivered last: its catalog
    columns, file and exported_at.

    Files without a time in the manifest are older than all others. Ties go to
    the larger file name, line and record number. The winner is an aggregate
    that every map task reduces first, so a code in every delivery is no
    burden, and the order in which files are read doesn't matter.
    """
    times = manifest.groupBy("file").agg(F.max("exported_at").alias("exported_at"))
    # Nulls are the smallest values in a comparison of structs.
    newest = F.max_by(
        F.struct(*CATALOG_COLUMNS[1:], "file", "exported_at"), F.struct("exported_at", "file", "line_no", "seq")
    )
    return (
        empty_mark_as_null(catalog_from_records(records))
        .join(times, "file", "left")
        .groupBy("field_code_id")
        .agg(newest.alias("newest"))
        .select("field_code_id", "newest.*")
    )


def merge_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current dictionary from all export deliveries, the newest record of
    each field winning; stretches that can't be repaired go to a quarantine folder."""
    rep = R.repair(export_lines(spark, data_dir), width=len(schema_columns(spark, data_dir)))
    _quarantine(spark, rep.rejects, "merge-rejects")
    return newest_records(rep.records, read_table(spark, data_dir, "export_files"))


INCREMENTAL_SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


INGESTED_SCHEMA = (
    "file string, line_no bigint, seq int, field_code_id string, type_naming string, "
    "global_naming_field string, logical_name_of_the_field_spa string, "
    "field_description_spa string, run string, mexico_mark_of_use string"
)


def _committed(spark: SparkSession, state_path: str, folder: str, schema: str) -> DataFrame:
    """Rows of ``folder`` that committed runs wrote; none before the first run."""
    try:
        runs = spark.read.schema("run string").parquet(f"{state_path}/committed_runs")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state_path}/{folder}").join(runs, "run", "left_semi")


def ingested_catalog(spark: SparkSession, state_path: str) -> DataFrame:
    """Everything that :func:`incremental_ingest` has stored in ``state_path``."""
    stored = _committed(spark, state_path, "catalog", INGESTED_SCHEMA)
    return stored.select("run", "file", "line_no", "seq", *CATALOG_COLUMNS)


def incremental_ingest(
    spark: SparkSession, data_dir: str, state_path: str, since: dt.datetime
) -> DataFrame:
    """Append the catalog rows of export files that landed after ``since``
    and are not yet recorded as ingested in ``state_path``.

    Only new files' lines are repaired. Nothing written earlier is rewritten
    or deleted: each run writes its rows and its list of files under its own
    ``run=<id>``, and last one row that commits the run. Readers see committed
    runs only, so what a crashed run left behind never counts, whichever files
    the next run finds. Files without a manifest row are listed in a
    skipped-files folder; rejected stretches go to quarantine. Returns this
    run's rows.
    """
    manifest = read_table(spark, data_dir, "export_files")
    lines = export_lines(spark, data_dir)
    done = _committed(spark, state_path, "ingested_files", "file string, run string")
    new_files = (
        manifest.where(F.col("received_at") > F.lit(since))
        .select("file")
        .distinct()
        .join(done, "file", "left_anti")
    )
    run_id = uuid.uuid4().hex
    if not new_files.isEmpty():
        run = f"run={run_id}"
        files_path = f"{state_path}/ingested_files/{run}"
        new_files.write.parquet(files_path)
        new_files = spark.read.schema("file string").parquet(files_path)
        lines.select("file").distinct().join(manifest.select("file"), "file", "left_anti").write.parquet(
            f"{state_path}/skipped_without_manifest/{run}"
        )
        rep = R.repair(lines.join(new_files, "file", "left_semi"))
        rep.rejects.write.parquet(f"{state_path}/rejects/{run}")
        catalog_from_records(rep.records).hint("rebalance", "mexico_mark_of_use").write.partitionBy(
            "mexico_mark_of_use"
        ).parquet(f"{state_path}/catalog/{run}")
        # One row in one file: it is there or it isn't.
        spark.range(1).coalesce(1).select(F.lit(run_id).alias("run")).write.mode("append").parquet(
            f"{state_path}/committed_runs"
        )
    return ingested_catalog(spark, state_path).where(F.col("run") == run_id).drop("run")


def incremental_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files received after 2025-01-01 into an append-only catalog."""
    return incremental_ingest(spark, data_dir, work_path(spark, "incremental"), INCREMENTAL_SINCE)


# Reference SQL (DuckDB) for the jobs above whose result SQL can state.

LATE_EXPORTS_SQL = """
SELECT file, country, exported_at, received_at,
       epoch_us(received_at - exported_at) / 3600000000.0 AS lag_hours
FROM export_files WHERE epoch_us(received_at - exported_at) > 604800000000
"""

MANIFEST_RECONCILIATION_SQL = """
WITH l AS (SELECT file, count(DISTINCT line_no) AS n_lines FROM export_lines GROUP BY file)
SELECT coalesce(l.file, m.file) AS file, l.file IS NOT NULL AS in_lines, m.file IS NOT NULL AS in_manifest,
       coalesce(l.n_lines, 0) AS n_lines, m.received_at
FROM l FULL OUTER JOIN export_files m ON l.file = m.file
"""

NORMALIZE_HEADERS_SQL = r"""
WITH h AS (SELECT file, arg_min(value, line_no) AS header FROM export_lines GROUP BY file),
n AS (SELECT file, string_split(rtrim(header, '~'), '~') AS names FROM h)
SELECT file, i::INTEGER AS position, regexp_replace(lower(names[i]), '[\s\-]', '_', 'g') AS column_name
FROM n, range(1, len(names) + 1) t(i)
"""

# Stretches: body lines numbered by the ends before them in their file.
_STRETCH_SQL = r"""
WITH d AS (SELECT DISTINCT file, line_no, value FROM export_lines),
b AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY line_no) AS rn FROM d),
e AS (
  SELECT file, line_no, value,
    coalesce(regexp_full_match(
      CASE WHEN length(split_part(rtrim(value, '~'), '~', -1)) >= 2
           THEN substr(split_part(rtrim(value, '~'), '~', -1), 2,
                       length(split_part(rtrim(value, '~'), '~', -1)) - 2) ELSE '' END,
      '[\w.+-]*[\w.-]@(\w+\.)+\w{2,}'), false) AS is_end
  FROM b WHERE rn > 1),
s AS (
  SELECT *, coalesce(sum(is_end::INTEGER) OVER (PARTITION BY file ORDER BY line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stretch
  FROM e)
"""

MARK_RECORD_ENDS_SQL = _STRETCH_SQL + "SELECT file, line_no, is_end FROM s"

REASSEMBLE_RECORDS_SQL = _STRETCH_SQL + """
SELECT file, min(line_no) AS line_no, max(line_no) AS last_line_no, count(*)::INTEGER AS n_lines,
       string_agg(value, '' ORDER BY line_no) AS record
FROM s GROUP BY file, stretch
"""

REGROUP_FIXED_WIDTH_SQL = _STRETCH_SQL + """
, t AS (SELECT file, min(line_no) AS line_no,
              (sum(length(value) - length(replace(value, '~', ''))) + 1)::INTEGER AS n_fields
        FROM s GROUP BY file, stretch)
SELECT file, line_no, n_fields,
       CASE WHEN n_fields % 56 = 0 THEN (n_fields // 56)::INTEGER ELSE 0 END AS n_records,
       n_fields % 56 <> 0 AS rejected
FROM t
"""
