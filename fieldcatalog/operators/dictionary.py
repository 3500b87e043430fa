"""Profiling and governance operators over the wide dictionary.

Every operator takes the 56-column dictionary DataFrame and returns a
DataFrame; all of them are projections, explodes and grouped aggregations,
so Spark combines partial aggregates before any shuffle and a hot key (a
field code with many versions, a very common tag) never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcatalog.functions.dates import parse_mixed_date
from fieldcatalog.functions.text import (
    is_email,
    strip_quote_pair,
    text_terms,
    type_suffix,
)
from fieldcatalog.operators.catalog import COUNTRIES

# Leading/trailing whitespace in the Unicode sense (spaces, tabs, line breaks,
# no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Lower snake_case physical names: a letter, then letters/digits, then one
# or more '_' tokens.
SNAKE_CASE = r"^[a-z][a-z0-9]*(_[a-z0-9]+)+\z"

# Field codes: 'DF' and ten digits.
FIELD_CODE = r"^DF[0-9]{10}\z"


def strip_space(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def present(c: str | Column) -> Column:
    """Non-null and non-empty once edge whitespace is removed."""
    return F.coalesce(strip_space(c) != "", F.lit(False))


def count_rows() -> Column:
    return F.count(F.lit(1))


def dedup_entries(entries: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row (all columns, null equal to
    null). Conflicting versions of a field code all stay."""
    return entries.dropDuplicates()


def conflicting_entries(entries: DataFrame) -> DataFrame:
    """Field codes defined more than once with different content.

    First collapse exact repeats (grouping by all columns treats nulls as
    equal), then count versions per code; both steps aggregate map-side.
    """
    versions = entries.groupBy(*entries.columns).agg(count_rows().alias("_n"))
    return (
        versions.groupBy("field_code_id")
        .agg(F.sum("_n").alias("n_rows"), count_rows().alias("n_versions"))
        .where(F.col("n_versions") >= 2)
        .select("field_code_id", F.col("n_rows").cast("long"), F.col("n_versions").cast("long"))
    )


def duplicate_naming_names(entries: DataFrame) -> DataFrame:
    """Physical names (trimmed, lowercased) carried by two or more codes."""
    name = F.lower(strip_space("global_naming_field"))
    pairs = (
        entries.select(name.alias("name"), "field_code_id")
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .dropDuplicates(["name", "field_code_id"])
    )
    return (
        pairs.groupBy("name")
        .agg(count_rows().alias("n_codes"), F.array_sort(F.collect_list("field_code_id")).alias("codes"))
        .where(F.col("n_codes") >= 2)
    )


def mark_of_use_summary(entries: DataFrame) -> DataFrame:
    """Rows per (unit, mark value) for global projects and every country."""
    units = ["global_projects"] + COUNTRIES
    marks = entries.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(u).alias("unit"), F.col(f"{u}_mark_of_use").alias("mark"))
                    for u in units
                ]
            )
        )
    )
    return marks.groupBy("unit", "mark").agg(count_rows().alias("n_rows"))


def country_usage(entries: DataFrame) -> DataFrame:
    """One row per dictionary row and country with its mark and formats."""
    return entries.select(
        "field_code_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("country"),
                        F.col(f"{c}_mark_of_use").alias("mark_of_use"),
                        F.col(f"{c}_format_hdfs_avro").alias("format_avro"),
                        F.col(f"{c}_format_hdfs_parquet").alias("format_parquet"),
                    )
                    for c in COUNTRIES
                ]
            )
        ),
    )


def country_format_conflicts(entries: DataFrame) -> DataFrame:
    """Codes whose Parquet format differs between countries that use them."""
    used = (
        country_usage(entries)
        .where(
            (F.col("mark_of_use") == "YES")
            & F.col("format_parquet").isNotNull()
            & (F.col("format_parquet") != "")
        )
        .select("field_code_id", "format_parquet")
        .dropDuplicates()
    )
    return (
        used.groupBy("field_code_id")
        .agg(F.array_sort(F.collect_list("format_parquet")).alias("formats"))
        .select("field_code_id", F.size("formats").alias("n_formats"), "formats")
        .where(F.col("n_formats") >= 2)
    )


def security_summary(entries: DataFrame) -> DataFrame:
    """Rows and distinct codes per security class, label and status."""
    keys = ["security_class", "security_label", "security_status"]
    return entries.groupBy(*keys).agg(
        count_rows().alias("n_rows"), F.countDistinct("field_code_id").alias("n_fields")
    )


def parse_entry_dates(entries: DataFrame) -> DataFrame:
    """Registration and last-modification dates parsed from mixed text."""
    reg = parse_mixed_date("date_of_registration")
    mod = parse_mixed_date("date_of_last_modification")
    return entries.select(
        "field_code_id",
        reg.alias("registered_on"),
        mod.alias("modified_on"),
        (mod < reg).alias("modified_before_registered"),
    )


def entries_modified_per_month(entries: DataFrame) -> DataFrame:
    """Rows and distinct codes per month of last modification."""
    month = F.trunc(parse_mixed_date("date_of_last_modification"), "month")
    return (
        entries.select(month.alias("month"), "field_code_id")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(count_rows().alias("n_rows"), F.countDistinct("field_code_id").alias("n_fields"))
    )


def missing_translations(entries: DataFrame) -> DataFrame:
    """Per functional group, rows lacking an English name or description
    where the Spanish one is present."""
    missing_name = present("logical_name_of_the_field_spa") & ~present(
        "logical_name_of_the_field_eng"
    )
    missing_desc = present("field_description_spa") & ~present("field_description_eng")
    return (
        entries.groupBy(F.col("functional_grouping_of_physical_fields_level_1").alias("group"))
        .agg(
            count_rows().alias("n_rows"),
            F.count(F.when(missing_name, 1)).alias("n_missing_name"),
            F.count(F.when(missing_desc, 1)).alias("n_missing_description"),
        )
    )


def naming_convention_violations(entries: DataFrame) -> DataFrame:
    """Rows whose physical name is null or not lower snake_case."""
    ok = F.col("global_naming_field").rlike(SNAKE_CASE)
    return entries.where(F.coalesce(~ok, F.lit(True))).select(
        "field_code_id", "global_naming_field"
    )


def tag_counts(entries: DataFrame) -> DataFrame:
    """Rows and distinct codes per tag (split on ';', ',' or '|', trimmed,
    lowercased, counted once per row)."""
    tags = F.array_distinct(
        F.filter(
            F.transform(
                F.split("tags_physical_fields", "[;,|]"), lambda t: F.lower(strip_space(t))
            ),
            lambda t: t != "",
        )
    )
    return (
        entries.select("field_code_id", F.explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(count_rows().alias("n_rows"), F.countDistinct("field_code_id").alias("n_fields"))
    )


def hierarchy_rollup(entries: DataFrame) -> DataFrame:
    """Rows under every prefix of every hierarchy path."""
    segments = F.filter(
        F.transform(F.split("hierarchy", "/"), lambda s: strip_space(s)), lambda s: s != ""
    )
    levels = F.when(
        F.size("segs") > 0,
        F.transform(
            F.sequence(F.lit(1), F.size("segs")),
            lambda d: F.struct(
                d.alias("depth"), F.array_join(F.slice("segs", 1, d), "/").alias("path")
            ),
        ),
    )
    return (
        entries.select(segments.alias("segs"))
        .select(F.inline(levels))
        .groupBy("depth", "path")
        .agg(count_rows().alias("n_rows"))
    )


def owner_key(c: str | Column) -> Column:
    """Owner of a row: one enclosing quote pair removed, trimmed, lowercased."""
    return F.lower(strip_space(strip_quote_pair(c)))


def owner_emails(entries: DataFrame) -> DataFrame:
    """Distinct owners with email validity, rows and distinct codes."""
    return (
        entries.select(owner_key("user").alias("owner"), "field_code_id")
        .where(F.col("owner").isNotNull() & (F.col("owner") != ""))
        .groupBy("owner")
        .agg(count_rows().alias("n_rows"), F.countDistinct("field_code_id").alias("n_fields"))
        .select("owner", is_email("owner").alias("is_email"), "n_rows", "n_fields")
    )


def entry_validation(entries: DataFrame) -> DataFrame:
    """Rules broken by each row, in order: code, suffix, user, mark."""
    suffix = type_suffix("global_naming_field")
    mark = F.col("mexico_mark_of_use")
    checks = [
        (~F.coalesce(F.col("field_code_id").rlike(FIELD_CODE), F.lit(False)), "code"),
        (suffix.isNull() | (suffix == ""), "suffix"),
        (~F.coalesce(is_email(strip_quote_pair("user")), F.lit(False)), "user"),
        (mark.isNotNull() & ~mark.isin("", "YES", "NO"), "mark"),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )
    return entries.select("field_code_id", failed.alias("failed")).withColumn(
        "is_valid", F.size("failed") == 0
    )


def description_term_frequency(entries: DataFrame) -> DataFrame:
    """Per term of the Spanish descriptions: rows containing it and total
    occurrences. One explode carries both counts, so the terms of each
    description are computed once."""
    terms = F.col("terms")
    tagged = F.concat(
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(0).alias("r"), F.lit(1).alias("o"))),
        F.transform(
            F.array_distinct(terms),
            lambda t: F.struct(t.alias("term"), F.lit(1).alias("r"), F.lit(0).alias("o")),
        ),
    )
    return (
        entries.select(text_terms("field_description_spa").alias("terms"))
        .select(F.inline(tagged))
        .groupBy("term")
        .agg(F.sum("r").cast("long").alias("n_rows"), F.sum("o").cast("long").alias("n_occurrences"))
    )


#: Schema types of the storage formats that have no parameters.
FORMAT_TYPES = {
    "STRING": "string",
    "DATE": "date",
    "INT32": "integer",
    "INT64": "long",
    "TIMESTAMP_MILLIS": "timestamp",
    "BINARY": "binary",
}
DECIMAL = r"^DECIMAL\(([0-9]{1,2}),([0-9]{1,2})\)\z"


def format_type(c: Column) -> Column:
    """Schema type of a storage format; null if it is none that is known."""
    precision, scale = (F.regexp_extract(c, DECIMAL, k).try_cast("int") for k in (1, 2))
    decimal = F.when(
        precision.between(1, 38) & (scale <= precision), F.format_string("decimal(%d,%d)", precision, scale)
    )
    plain = F.coalesce(*[F.when(c == name, F.lit(kind)) for name, kind in FORMAT_TYPES.items()])
    return F.coalesce(plain, decimal)


def country_columns(entries: DataFrame) -> DataFrame:
    """Columns that each country uses: country, column_name, data_type and the
    formats noted for it. Only names that follow the naming convention and
    marks of exactly 'YES' count. Without one single known format, the type is null."""
    name, fmt = F.col("global_naming_field"), F.col("format_parquet")
    uses = entries.where(name.rlike(SNAKE_CASE)).select(
        name.alias("column_name"),
        F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("country"),
                F.col(f"{c}_mark_of_use").alias("mark"),
                F.col(f"{c}_format_hdfs_parquet").alias("format_parquet"),
            )
            for c in COUNTRIES
        ])),
    )
    formats = F.sort_array(F.collect_set(F.when(fmt != "", fmt)))
    return (
        uses.where("mark = 'YES'")
        .groupBy("country", "column_name")
        .agg(formats.alias("formats"))
        .select("country", "column_name", F.when(F.size("formats") == 1, format_type(F.get("formats", F.lit(0)))).alias("data_type"), "formats")
    )
