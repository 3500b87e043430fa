"""Repair of delimited dictionary exports whose records break across lines.

Input is a table of lines ``(file, line_no, value)``. Per file the lowest
``line_no`` is the header; the body lines, in ``line_no`` order, form
*stretches*, each closed by an *end line* (its last non-empty '~' field, less
its first and last character, is an email) or by the end of the file. A
stretch's text is its lines glued with nothing between; split on '~' it
yields fields, and a field count that is a multiple of the width (56) gives
that many records; any other stretch is rejected whole.

Order-dependent steps run as bounded prefix scans (see ``operators.scan``):

* ``stretch``: number of end lines before a line in its file;
* ``delims_before``: number of '~' before a line in its file, so the index
  of a line's first field inside its stretch is ``delims_before`` minus the
  stretch's first value;
* ``chars_before``: characters before a line, used to cut text prefixes.

Stretch statistics are partial aggregates; records are assembled by grouping
the pieces of each line that fall into record ``seq`` of its stretch, so no
group is larger than one record, however long a stretch is. The distinct
lines and the scanned body lines are each written once to the checkpoint
folder: every later branch re-reads them instead of recomputing the
deduplication and the scan, and the lineage is cut.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcatalog.functions.text import EMAIL_PATTERN
from fieldcatalog.operators.scan import exclusive_scan
from fieldcatalog.session import materialize

WIDTH = 56
DELIMITER = "~"


def _delimiter_count(c: Column, delimiter: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(delimiter), F.lit("")))


def _split(c: Column | str, delimiter: str) -> Column:
    return F.split(c, re.escape(delimiter), -1)


def end_marker(value: Column, email_pattern: str = EMAIL_PATTERN, delimiter: str = DELIMITER) -> Column:
    """True when the last non-empty field, less its first and last character,
    is an email. Empty lines and lines of only delimiters are false."""
    last = F.substring_index(F.rtrim(value, F.lit(delimiter)), delimiter, -1)
    inner = last.substr(F.lit(2), F.length(last) - 2)
    return F.coalesce(inner.rlike(email_pattern), F.lit(False))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no). Lines delivered twice are exact copies,
    so a plain ``distinct`` (hash aggregation on the row, combined map-side)
    removes them."""
    return lines.select("file", "line_no", "value").distinct()


def file_headers(lines: DataFrame) -> DataFrame:
    """file, header_line_no and header (the value at the lowest line_no) of
    every file; a partial aggregation, no join. Repeated lines change nothing."""
    return lines.groupBy("file").agg(
        F.min("line_no").alias("header_line_no"),
        F.min_by("value", "line_no").alias("header"),
    )


def mark_ends(body: DataFrame, email_pattern: str = EMAIL_PATTERN, delimiter: str = DELIMITER) -> DataFrame:
    return body.withColumn("is_end", end_marker(F.col("value"), email_pattern, delimiter))


def annotate_lines(
    lines: DataFrame, email_pattern: str = EMAIL_PATTERN, delimiter: str = DELIMITER
) -> tuple[DataFrame, DataFrame]:
    """(headers, body) where body lines carry ``is_end``, ``delims`` and the
    per-file prefix values ``stretch``, ``delims_before`` and
    ``chars_before``.

    One scan over all distinct lines of a file also counts the lines before
    each line, so the header is the line with none before it and no join
    with a per-file table is needed. The header's own '~', characters and
    end flag add the same constant to every body line of its file, which
    cancels out inside stretches (only differences are used); for
    whole-file counting the header's share is carried to every line as
    ``header_fields``, the minimum over earlier lines of (line_no, fields)
    being the header's.
    """
    d = distinct_lines(lines)
    marked = (
        mark_ends(d, email_pattern, delimiter)
        .withColumn("delims", _delimiter_count(F.col("value"), delimiter))
        .withColumn("_one", F.lit(1).cast("long"))
        .withColumn("_end", F.col("is_end").cast("long"))
        .withColumn("_len", F.length("value").cast("long"))
        .withColumn("_t", F.col("delims").cast("long"))
        .withColumn("_own", F.struct("line_no", (F.col("_t") + F.col("_end")).alias("fields_before")))
    )
    scanned = exclusive_scan(
        marked,
        ["file"],
        "line_no",
        {
            "_before": ("_one", "sum"),
            "stretch": ("_end", "sum"),
            "delims_before": ("_t", "sum"),
            "chars_before": ("_len", "sum"),
            "_first": ("_own", "min"),
        },
    )
    stored = materialize(
        scanned.withColumn("header_fields", F.col("_first.fields_before")).drop(
            "_one", "_end", "_len", "_t", "_own", "_first"
        ),
        "export-lines-scanned",
    )
    headers = stored.where(F.col("_before") == 0).select(
        "file", F.col("line_no").alias("header_line_no"), F.col("value").alias("header")
    )
    body = stored.where(F.col("_before") > 0).drop("_before")
    return headers, body


def stretch_stats(annotated: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per stretch: first and last line, line count, field count,
    the stretch's first prefix values and the accept/reject decision."""
    stats = annotated.groupBy("file", "stretch").agg(
        F.min("line_no").alias("line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        (F.sum("delims") + 1).cast("int").alias("n_fields"),
        F.min("delims_before").alias("delims0"),
        F.min("chars_before").alias("chars0"),
    )
    accepted = (F.col("n_fields") % width) == 0
    return stats.withColumn("rejected", ~accepted).withColumn(
        "n_records", F.when(accepted, (F.col("n_fields") / width).cast("int")).otherwise(F.lit(0))
    )


@dataclass
class Repaired:
    """Everything one repair pass produces."""

    headers: DataFrame  # file, header_line_no, header
    lines: DataFrame  # annotated body lines joined with their stretch stats
    stretches: DataFrame  # stretch_stats
    records: DataFrame  # file, line_no, seq, fields
    rejects: DataFrame  # file, line_no, n_lines, n_fields
    delimiter: str = DELIMITER


def repair(
    lines: DataFrame, width: int = WIDTH, email_pattern: str = EMAIL_PATTERN, delimiter: str = DELIMITER
) -> Repaired:
    """Record-scope repair of export lines into ``width``-field records.
    ``delimiter`` is the single character between fields."""
    headers, annotated = annotate_lines(lines, email_pattern, delimiter)
    stats = stretch_stats(annotated, width)
    joined = annotated.join(
        stats.select(
            "file", "stretch", F.col("line_no").alias("first_line_no"), "last_line_no", "n_fields",
            "n_lines", "rejected", "delims0", "chars0",
        ),
        ["file", "stretch"],
    )
    records = _assemble(joined.where(~F.col("rejected")), width, delimiter)
    rejects = stats.where("rejected").select("file", "line_no", "n_lines", "n_fields")
    return Repaired(headers, joined, stats, records, rejects, delimiter)


def _assemble(lines: DataFrame, width: int, delimiter: str) -> DataFrame:
    """Cut accepted stretches into records.

    A line's fragments (its '~'-separated pieces) have field indexes
    ``base .. base + delims`` inside the stretch. For every record ``seq``
    the line overlaps, the overlapping fragments are re-joined with '~';
    the pieces of one record, glued in line order with nothing between,
    are exactly that record's text.
    """
    base = F.col("delims_before") - F.col("delims0")
    frags = _split("value", delimiter)
    pieces = lines.select(
        "file",
        "stretch",
        F.col("first_line_no"),
        "line_no",
        base.alias("base"),
        "delims",
        frags.alias("frags"),
    ).withColumn(
        "seq",
        F.explode(
            F.sequence(
                F.floor(F.col("base") / width), F.floor((F.col("base") + F.col("delims")) / width)
            )
        ),
    )
    lo = F.greatest(F.col("seq") * width, F.col("base")) - F.col("base")
    hi = F.least(F.col("seq") * width + (width - 1), F.col("base") + F.col("delims")) - F.col("base")
    pieces = pieces.withColumn(
        "piece", F.array_join(F.slice("frags", (lo + 1).cast("int"), (hi - lo + 1).cast("int")), delimiter)
    )
    grouped = pieces.groupBy("file", "stretch", "seq").agg(
        F.min("first_line_no").alias("line_no"),
        F.array_sort(F.collect_list(F.struct("line_no", "piece"))).alias("parts"),
    )
    text = F.array_join(F.transform("parts", lambda p: p["piece"]), "")
    return grouped.select(
        "file",
        "line_no",
        F.col("seq").cast("int").alias("seq"),
        _split(text, delimiter).alias("fields"),
    )


def reassemble(lines: DataFrame, email_pattern: str = EMAIL_PATTERN, delimiter: str = DELIMITER) -> DataFrame:
    """One row per stretch with its glued text: file, line_no (first line),
    last_line_no, n_lines, record."""
    _, annotated = annotate_lines(lines, email_pattern, delimiter)
    return (
        annotated.groupBy("file", "stretch")
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count(F.lit(1)).cast("int").alias("n_lines"),
            F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("parts"),
        )
        .select(
            "file",
            "line_no",
            "last_line_no",
            "n_lines",
            F.array_join(F.transform("parts", lambda p: p["value"]), "").alias("record"),
        )
    )


def split_record_fields(stretches: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """One row per field of every glued stretch text (1-based
    ``field_index``)."""
    return stretches.select(
        "file",
        "line_no",
        F.posexplode(_split("record", delimiter)).alias("pos", "value"),
    ).select("file", "line_no", (F.col("pos") + 1).cast("int").alias("field_index"), "value")


def stretch_fields(repaired: Repaired) -> DataFrame:
    """One row per '~' field of every stretch (1-based ``field_index``),
    without gluing whole stretches: each line's fragments get their field
    index inside the stretch. Only a line's first and last fragment can be
    part of a field that is broken across lines; those are grouped together,
    and all others stay where they are."""
    fragments = repaired.lines.select(
        "file",
        "stretch",
        "first_line_no",
        "last_line_no",
        "line_no",
        "delims",
        (F.col("delims_before") - F.col("delims0")).alias("base"),
        F.posexplode(_split("value", repaired.delimiter)).alias("j", "fragment"),
    ).withColumn("field_index", (F.col("base") + F.col("j") + 1).cast("int"))
    continues = (F.col("j") == 0) & (F.col("line_no") > F.col("first_line_no"))
    goes_on = (F.col("j") == F.col("delims")) & (F.col("line_no") < F.col("last_line_no"))
    whole = fragments.where(~(continues | goes_on)).select(
        "file", F.col("first_line_no").alias("line_no"), "field_index", F.col("fragment").alias("value")
    )
    broken = (
        fragments.where(continues | goes_on)
        .groupBy("file", "stretch", "field_index")
        .agg(
            F.min("first_line_no").alias("line_no"),
            F.array_sort(F.collect_list(F.struct("line_no", "fragment"))).alias("parts"),
        )
        .select(
            "file",
            "line_no",
            "field_index",
            F.array_join(F.transform("parts", lambda p: p["fragment"]), "").alias("value"),
        )
    )
    return whole.union(broken)


def reject_report(repaired: Repaired, prefix_chars: int = 200) -> DataFrame:
    """Rejected stretches with the first ``prefix_chars`` characters of
    their text. Only lines starting inside the prefix are gathered, so a
    huge rejected stretch contributes a bounded number of lines."""
    lines = repaired.lines.where(F.col("rejected")).withColumn(
        "_offset", F.col("chars_before") - F.col("chars0")
    )
    head = lines.where((F.col("_offset") < prefix_chars) & (F.length("value") > 0))
    prefixes = head.groupBy("file", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("parts")
    ).select(
        "file",
        "stretch",
        F.substring(
            F.array_join(F.transform("parts", lambda p: p["value"]), ""), 1, prefix_chars
        ).alias("record_prefix"),
    )
    return (
        repaired.stretches.where("rejected")
        .join(prefixes, ["file", "stretch"], "left")
        .select(
            "file", "line_no", "n_lines", "n_fields",
            F.coalesce("record_prefix", F.lit("")).alias("record_prefix"),
        )
    )


def normalize_header_names(headers: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """file, position (1-based), column_name of every file's header: trailing
    delimiters removed, split, lowercased, whitespace and hyphens to '_'."""
    names = _split(F.rtrim(F.col("header"), F.lit(delimiter)), delimiter)
    return headers.select("file", F.posexplode(names).alias("pos", "name")).select(
        "file",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.regexp_replace(F.lower("name"), r"[\s\-]", "_").alias("column_name"),
    )


def repair_file_scope(
    lines: DataFrame, width: int = WIDTH, email_pattern: str = EMAIL_PATTERN, delimiter: str = DELIMITER
) -> tuple[DataFrame, DataFrame]:
    """Whole-file field count: every end line gets one extra '~', all body
    lines of a file are glued and split, trailing empty fields of the file
    are dropped, and the fields are cut into groups of ``width``; a short
    last group is rejected. Returns (records, rejects).

    No per-file table is joined to the lines: a line's first field index is
    its file's '~' and end count before it less the header's (both from the
    line scan), and whether a group ends before the file's last non-empty
    field comes from a second scan in reverse line order.
    """
    _, body = annotate_lines(lines, email_pattern, delimiter)
    eff = F.when(F.col("is_end"), F.concat("value", F.lit(delimiter))).otherwise(F.col("value"))
    trimmed = F.rtrim(F.col("eff"), F.lit(delimiter))
    lines_fs = (
        body.withColumn("eff", eff)
        .withColumn("_t", (F.col("delims") + F.col("is_end").cast("int")).cast("long"))
        .withColumn("base", F.col("delims_before") + F.col("stretch") - F.col("header_fields"))
        .withColumn("_last", F.when(trimmed != "", F.col("base") + _delimiter_count(trimmed, delimiter)))
        .withColumn("_neg", -F.col("line_no"))
    )
    scanned = exclusive_scan(lines_fs, ["file"], "_neg", {"_later": ("_last", "max")})
    frags = _split("eff", delimiter)
    pieces = scanned.select(
        "file", "line_no", "base", "_t", frags.alias("frags"),
        F.greatest("_last", "_later").alias("_file_last"),
    ).withColumn(
        "seq", F.explode(F.sequence(F.floor(F.col("base") / width), F.floor((F.col("base") + F.col("_t")) / width)))
    )
    lo = F.greatest(F.col("seq") * width, F.col("base")) - F.col("base")
    hi = F.least(F.col("seq") * width + (width - 1), F.col("base") + F.col("_t")) - F.col("base")
    pieces = pieces.withColumn(
        "piece", F.array_join(F.slice("frags", (lo + 1).cast("int"), (hi - lo + 1).cast("int")), delimiter)
    )
    grouped = pieces.groupBy("file", "seq").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "piece"))).alias("parts"),
        F.max("_file_last").alias("_file_last"),
    )
    start = F.col("seq") * width
    text = F.array_join(F.transform("parts", lambda p: p["piece"]), "")
    groups = grouped.where(F.col("_file_last") >= start).select(
        "file",
        F.col("seq").cast("long").alias("seq"),
        _split(text, delimiter).alias("fields"),
        (F.col("_file_last") - start + 1).alias("_n"),
    )
    full = F.col("_n") >= width
    records = groups.where(full).select("file", "seq", "fields")
    rejects = groups.where(~full).select("file", F.col("_n").cast("int").alias("n_fields"))
    return records, rejects
