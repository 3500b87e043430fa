"""Results that must not depend on the number of partitions, rounds or rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldcatalog.operators.components import component_labels
from fieldcatalog.operators.learn import topic_clusters
from fieldcatalog.operators.numbering import number_rows
from fieldcatalog.sources.tables import read_table


def test_numbering_with_a_column_that_is_no_sort_key(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        rows = spark.range(20000).select((F.col("id") * 7919 % 20011).alias("key"), F.uuid().alias("other"))
        found = number_rows(rows, [F.col("key")]).select("position", "key", F.row_number().over(Window.orderBy("key")).alias("want"))
        assert found.where("position != want").count() == 0 and found.count() == 20000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))
    found = {r.id: r.label for r in component_labels(links).collect()}
    assert found == {**{k: 0 for k in range(301)}, 900: 900, 901: 900}


def test_every_description_with_words_gets_a_topic(spark, sf_small):
    entries = read_table(spark, sf_small, "naming_entries")
    rows = topic_clusters(entries, k=4).collect()
    described = entries.where(F.lower("field_description_spa").rlike("[a-z0-9]")).count()
    assert len(rows) == described and all(0 < len(r.topic_terms) <= 8 for r in rows)
