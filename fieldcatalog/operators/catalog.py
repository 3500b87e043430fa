"""The six-column search catalog derived from the wide dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcatalog.functions.text import type_suffix

# Catalog columns, in stored order.
CATALOG_COLUMNS = [
    "field_code_id",
    "mexico_mark_of_use",
    "type_naming",
    "global_naming_field",
    "logical_name_of_the_field_spa",
    "field_description_spa",
]

MARK = "mexico_mark_of_use"

# The ten country units that carry a mark of use and two storage formats.
COUNTRIES = [
    "mexico",
    "spain",
    "argentina",
    "peru",
    "usa",
    "colombia",
    "holding",
    "paraguay",
    "uruguay",
    "venezuela",
]


def project_catalog(entries: DataFrame) -> DataFrame:
    """Narrow the wide dictionary to the catalog columns, adding the type
    suffix of the physical name. Values are copied unchanged."""
    return entries.select(
        "field_code_id",
        MARK,
        type_suffix("global_naming_field").alias("type_naming"),
        "global_naming_field",
        "logical_name_of_the_field_spa",
        "field_description_spa",
    )


def empty_mark_as_null(catalog: DataFrame) -> DataFrame:
    """Read an empty mark of use as null, as partitioned storage returns it."""
    mark = F.col(MARK)
    return catalog.withColumn(MARK, F.when(mark != "", mark))


def catalog_rows(entries: DataFrame) -> DataFrame:
    """Catalog rows as searched: projected, with empty marks read as null.
    Repeated rows stay."""
    return empty_mark_as_null(project_catalog(entries)).select(*CATALOG_COLUMNS)
