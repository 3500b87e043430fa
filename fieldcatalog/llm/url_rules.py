"""Block and allow rules for URLs, looked up by hashed expressions.

A rule names a host and a path. It fits the URLs of that host and of its
subdomains whose path starts with the rule's path. Every URL is expanded into
expressions, a host suffix followed by a leading folder of its path. Rules and
expressions meet on the first characters of their SHA-256 digests; the whole
digest and the rule's full path confirm a hit, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.sources.tables import read_table

PREFIX = 8
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _leading(text: Column, separator: str, most: Column) -> Column:
    """Leading parts of ``text`` that end with the separator, ``most`` at
    most, and the empty one."""
    parts = F.split(text, separator)
    return F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, most)),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), separator), F.lit(separator))),
    )


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """(url, host, path, rule, verdict) for every distinct URL.

    ``rules`` has (host, path, verdict). A rule's text is host and path; the
    longest that fits wins, of equally long ones that with the longer host.
    URLs that no rule fits have a null rule and the ``default`` verdict.
    Rules with a null part or no host are ignored; of equal rules ``block``
    counts.
    """
    rules = (
        rules.where((F.col("host") != "") & F.col("path").isNotNull())
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("digest", F.sha2(F.concat("host", _folder(F.col("path"))), 256))
        .select(
            F.substring("digest", 1, PREFIX).alias("prefix"), F.col("digest").alias("rule_digest"),
            F.concat("host", "path").alias("rule"), F.col("path").alias("rule_path"),
            F.length("host").alias("host_length"), F.col("verdict").alias("rule_verdict"),
            F.size(F.split("path", "/")).alias("depth"),
        )
    )
    deepest = rules.agg(F.max("depth")).first()[0] or 1
    parts = urls.select(F.col(url).alias("url")).distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    expressions = (
        parts.withColumn("suffix", F.explode(suffixes))
        .withColumn("folder", F.explode(_leading(F.col("path"), "/", F.lit(deepest - 1))))
        .withColumn("digest", F.sha2(F.concat("suffix", "folder"), 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX))
    )
    hits = (
        expressions.join(rules.drop("depth"), "prefix")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
        .groupBy(F.col("url").alias("hit_url"))
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "rule_verdict")).alias("best"))
    )
    return parts.join(hits, F.col("url") == F.col("hit_url"), "left").select(
        "url", "host", "path", "best.rule", F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page."""
    judged = judge_urls(pages, rules).withColumnRenamed("url", "judged_url")
    return pages.select("page_id", "url").join(judged, F.col("url").eqNullSafe(F.col("judged_url")), "left").select(
        "page_id", "host", "path", "rule", "verdict"
    )


def judge_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_pages(read_table(spark, data_dir, "pages"), rules)
