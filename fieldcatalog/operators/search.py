"""Keyword search: groups of alternative terms matched column by column.

A row is a hit when **some single column** matches **every group**, and a
column matches a group when its lowercased value contains a match of the
group's regex (the comma-separated terms, lowercased and joined with '|').
Terms are unescaped, unanchored Java regular expressions, so 'alta' also
finds 'falta'. Matching a null value gives null, which a filter drops, but
another column of the same row can still make it a hit.

All predicates are built from ``rlike`` on literal patterns, which Spark
compiles once per task and evaluates inside generated code.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcatalog.functions.text import fold_ascii, fold_ascii_text
from fieldcatalog.operators.catalog import CATALOG_COLUMNS
from fieldcatalog.operators.numbering import number_rows


def split_group(group: str) -> list[str]:
    """Terms of a group: split on every comma, untrimmed, trailing empty terms
    dropped (so 'baja,' equals 'baja' and ',' has no terms)."""
    terms = group.split(",")
    while terms and terms[-1] == "":
        terms.pop()
    return terms


def group_regex(group: str, fold: bool = False) -> str:
    """The lowercased alternation searched for one group.

    With ``fold`` every term is first folded to ASCII; a term that folds to
    nothing would match every value, so it is rejected.
    """
    terms = split_group(group)
    if fold:
        folded = [fold_ascii_text(t) for t in terms]
        if any(t == "" for t in folded):
            raise ValueError(f"a term of group {group!r} folds to an empty string")
        terms = folded
    return "|".join(t.lower() for t in terms)


def _value(c: str | Column, fold: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(fold_ascii(col) if fold else col)


def match_any_term(c: str | Column, group: str, fold: bool = False) -> Column:
    """Column matches at least one term of ``group``, ignoring case."""
    return _value(c, fold).rlike(group_regex(group, fold))


def match_all_groups(c: str | Column, groups: Sequence[str], fold: bool = False) -> Column:
    """Column matches every group, in any order."""
    if not groups:
        raise ValueError("a search needs at least one keyword group")
    value = _value(c, fold)
    return reduce(operator.and_, [value.rlike(group_regex(g, fold)) for g in groups])


def match_any_column(
    columns: Sequence[str], groups: Sequence[str], fold: bool = False
) -> Column:
    """Some single column of ``columns`` matches every group. Groups matched
    in different columns do not make a hit."""
    if not columns:
        raise ValueError("a search needs at least one column")
    return reduce(operator.or_, [match_all_groups(c, groups, fold) for c in columns])


def keyword_search(
    df: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str] | None = None,
    fold: bool = False,
) -> DataFrame:
    """Rows of ``df`` where one of ``columns`` (default: all, cast to
    string) matches every group. Unordered and unlimited."""
    columns = list(columns) if columns is not None else df.columns
    if not columns:
        raise ValueError("a search needs at least one column")
    text_cols = [F.col(c).cast("string") for c in columns]
    return df.where(reduce(operator.or_, [match_all_groups(c, groups, fold) for c in text_cols]))


@dataclass(frozen=True)
class KeywordSearch:
    """Immutable, chainable search builder.

    ``KeywordSearch(df).words("fecha").words("alta,baja").run()`` keeps the
    rows where one column matches 'fecha' and 'alta' or 'baja'. Each call
    returns a new builder; group order never changes the result.
    """

    df: DataFrame
    groups: tuple[str, ...] = field(default_factory=tuple)
    fold: bool = False

    def words(self, group: str) -> "KeywordSearch":
        return KeywordSearch(self.df, self.groups + (group,), self.fold)

    def folded(self, fold: bool = True) -> "KeywordSearch":
        return KeywordSearch(self.df, self.groups, fold)

    def predicate(self) -> Column:
        return match_any_column(self.df.columns, list(self.groups), self.fold)

    def run(self) -> DataFrame:
        return keyword_search(self.df, list(self.groups), fold=self.fold)


def catalog_order(prefix: str = "") -> list[Column]:
    """Catalog order: mark of use descending (nulls last), then suffix,
    logical-name length, physical name, code and description ascending
    (nulls first). Strings compare by code point (UTF-8 bytes)."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        c("mexico_mark_of_use").desc_nulls_last(),
        c("type_naming").asc_nulls_first(),
        F.length(c("logical_name_of_the_field_spa")).asc_nulls_first(),
        c("global_naming_field").asc_nulls_first(),
        c("field_code_id").asc_nulls_first(),
        c("field_description_spa").asc_nulls_first(),
    ]


def order_results(
    df: DataFrame,
    name: str = "position",
    order: Sequence[Column] | None = None,
    columns: Sequence[str] = CATALOG_COLUMNS,
) -> DataFrame:
    """``columns`` of every row with its 1-based position in ``order``
    (default: catalog order), numbered by a distributed sort (no single-task
    window)."""
    return number_rows(df, list(order or catalog_order()), name).select(
        *columns, F.col(name).cast("long").alias(name)
    )


def top_k(
    df: DataFrame,
    k: int = 100,
    name: str = "rank",
    order: Sequence[Column] | None = None,
    columns: Sequence[str] = CATALOG_COLUMNS,
) -> DataFrame:
    """``columns`` of the first ``k`` rows in ``order`` (default: catalog
    order), values uncut, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged into one
    bounded list (TakeOrderedAndProject), so at most ``k`` rows per task move.
    The rank window then runs over those ``k`` rows only.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    order = list(order or catalog_order())
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
        .select(*columns, name)
    )


def search_top_k(
    catalog: DataFrame, groups: Iterable[str], k: int = 100, fold: bool = False
) -> DataFrame:
    """Keyword search over the six catalog columns, then the first ``k`` hits
    in catalog order with their rank."""
    hits = keyword_search(catalog.select(*CATALOG_COLUMNS), list(groups), fold=fold)
    return top_k(hits, k)
