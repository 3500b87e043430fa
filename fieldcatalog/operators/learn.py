"""Models over dictionary text, built with Spark ML pipelines.

Feature extraction (tokenising, hashing, TF-IDF) and training run as
distributed Spark ML stages; only the fitted model parameters live on the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    Normalizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcatalog.functions.text import fold_ascii, fold_ascii_text, type_suffix
from fieldcatalog.operators.dictionary import SNAKE_CASE
from fieldcatalog.session import materialize

WORDS = "[a-z0-9]+"
TOPIC_TERMS = 8
#: A label that fewer training rows have can't be learned.
RAREST_LABEL = 5


def name_tokens(name_col: str):
    """Words of the folded, lowercased logical name, with the first word
    repeated under a marker: Spanish logical names start with the kind of
    value ('FECHA DE ...', 'IMPORTE DE ...'), which is what the suffix
    encodes. Description words were tried and only added noise."""
    name_words = F.regexp_extract_all(F.lower(fold_ascii(name_col)), F.lit(WORDS), 0)
    first = F.when(F.size(name_words) > 0, F.array(F.concat(F.lit("first:"), name_words[0]))).otherwise(
        F.array().cast("array<string>")
    )
    return F.concat(F.coalesce(name_words, F.array().cast("array<string>")), first)


def labelled_rows(entries: DataFrame, holdout: Column) -> DataFrame:
    """Rows with ``tokens`` and whether they are ``held`` out; ``label`` is the
    type suffix where the physical name follows the naming convention, null
    otherwise."""
    conforming = F.coalesce(F.col("global_naming_field").rlike(SNAKE_CASE), F.lit(False))
    return entries.select(
        "field_code_id",
        name_tokens("logical_name_of_the_field_spa").alias("tokens"),
        F.when(conforming, type_suffix("global_naming_field")).alias("label"),
        holdout.alias("held"),
    )


def suffix_pipeline(num_features: int = 1 << 14) -> Pipeline:
    """Hashed word counts into a multinomial logistic regression, which
    learns that the marked first word decides the suffix and the rest of
    the name rarely matters."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            LogisticRegression(
                featuresCol="features", labelCol="label_index", maxIter=30, regParam=1e-3,
                family="multinomial",
            ),
        ]
    )


def train_suffix_classifier(entries: DataFrame, holdout: Column) -> tuple[PipelineModel, float, DataFrame]:
    """Fit on labelled rows outside ``holdout`` (a boolean column), measure
    accuracy on the held-out labelled rows, and predict the unlabelled rows.
    Labels that fewer than ``RAREST_LABEL`` training rows have don't count.
    Returns (model, accuracy, predictions(field_code_id, predicted_type))."""
    rows = labelled_rows(entries, holdout)
    labelled = rows.where(F.col("label").isNotNull())
    train = labelled.where("not held")
    model = suffix_pipeline().fit(train)
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    learned = train.groupBy("label").count().where(F.col("count") >= RAREST_LABEL)
    held = to_label.transform(model.transform(labelled.where("held").join(learned, "label", "left_semi")))
    accuracy = held.agg(F.avg((F.col("predicted_type") == F.col("label")).cast("double"))).first()[0]
    unlabelled = rows.where(F.col("label").isNull())
    predicted = to_label.transform(model.transform(unlabelled.withColumn("label", F.lit(labels[0]))))
    return model, float(accuracy or 0.0), predicted.select("field_code_id", "predicted_type")


def topic_clusters(entries: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Cluster descriptions into ``k`` topics with k-means on normalised
    TF-IDF vectors (cosine geometry). Returns one row per dictionary row
    with a description: field_code_id, topic, and the topic's top terms."""
    docs = entries.select(
        "field_code_id",
        F.regexp_extract_all(F.lower(fold_ascii("field_description_spa")), F.lit(WORDS), 0).alias("all_words"),
    ).where(F.size("all_words") > 0)
    stop = [fold_ascii_text(w) for w in StopWordsRemover.loadDefaultStopWords("spanish")]
    pipeline = Pipeline(
        stages=[
            StopWordsRemover(inputCol="all_words", outputCol="words", stopWords=stop),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(docs)
    placed = materialize(model.transform(docs).select("field_code_id", "topic", "words"), "topics")
    held = placed.select("topic", F.explode(F.array_distinct("words")).alias("term")).groupBy("topic", "term").agg(F.count("term").alias("n"))
    rarity = held.groupBy("term").agg((F.log(F.lit(placed.count() + 1.0)) - F.log(F.sum("n") + 1.0)).alias("rarity"))
    best = Window.partitionBy("topic").orderBy(F.desc(F.col("n") * F.col("rarity")), "term")
    ranked = held.join(rarity, "term").withColumn("place", F.row_number().over(best)).where(F.col("place") <= TOPIC_TERMS)
    terms = ranked.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias("topic_terms"))
    # One row for each topic, so the size is bounded by k; a topic of texts made of stop words has no terms.
    joined = placed.join(F.broadcast(terms), "topic", "left")
    return joined.select("topic", "field_code_id", F.coalesce("topic_terms", F.array().cast("array<string>")).alias("topic_terms"))
