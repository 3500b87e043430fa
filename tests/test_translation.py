from fieldcatalog.functions.text import text_terms
from fieldcatalog.operators import translation
from fieldcatalog.operators.translation import ENGLISH, SPANISH, learn_translations, suggest_names, translation_accuracy
from fieldcatalog.plans.dictionary_jobs import suggest_english_names_job
from fieldcatalog.session import materialize
from fieldcatalog.sources.tables import read_table
from pyspark.sql import functions as F

COLUMNS = f"field_code_id string, {SPANISH} string, {ENGLISH} string"


def test_learned_names(spark):
    # Names made up for the test.
    rows = [
        ("1", "FECHA DE PAGO", "Payment Date"),
        ("2", "FECHA DE CUENTA", "Account Date"),
        ("3", "TIPO DE CUENTA", "Account Type"),
        ("4", "TIPO DE PAGO", "Payment Type"),
        ("5", "MARCA DE TIEMPO DE PAGO", "Payment Timestamp"),
        ("6", "MARCA DE TIEMPO DE CUENTA", "Account Timestamp"),
    ] * 3
    open_rows = [
        ("7", " marca de tiempo de cuenta pago\n", None),
        ("7", " marca de tiempo de cuenta pago\n", None),
        ("8", "TIPO DE XYZ", " "),
        ("9", "xyz", ""),
        (None, "FECHA", None),
        ("10", None, None),
        ("11", " ", "Alone"),
    ]
    entries = spark.createDataFrame(rows + open_rows, COLUMNS)
    got = sorted((r[0] or "", r[1], r[2]) for r in suggest_names(learn_translations(entries), entries).collect())
    assert got == sorted([
        ("7", open_rows[0][1], "Account Payment Timestamp"),
        ("7", open_rows[0][1], "Account Payment Timestamp"),
        ("8", "TIPO DE XYZ", "Type"),
        ("9", "xyz", ""),
        ("", "FECHA", "Date"),
    ])
    assert suggest_names(learn_translations(entries.limit(0)), entries.limit(0)).count() == 0


def test_beliefs_are_not_broadcast(spark, monkeypatch):
    # Names made up for the test.
    entries = spark.createDataFrame([("1", "FECHA DE PAGO", "Payment Date"), ("2", "FECHA", None)], COLUMNS)
    stored = []
    monkeypatch.setattr(translation, "materialize", lambda df, purpose: stored.append(df) or materialize(df, purpose))
    model = learn_translations(entries, rounds=2)
    tables = [*stored, model, suggest_names(model, entries), translation_accuracy(model, entries, entries)]
    assert len(tables) > 5
    assert not any("Broadcast" in df._jdf.queryExecution().executedPlan().toString() for df in tables)


def test_held_out_names(spark, sf_medium):
    entries = read_table(spark, sf_medium, "naming_entries")
    held = F.col("field_code_id").endswith("0")
    n, accuracy = translation_accuracy(learn_translations(entries.where(~held)), entries.where(~held), entries.where(held)).first()
    assert n > 50 and accuracy >= 0.9


def test_suggestions_use_known_words(spark, sf_small):
    entries = read_table(spark, sf_small, "naming_entries")
    words = lambda df, c: {w for r in df.select(text_terms(c)).collect() for w in r[0] or []}
    suggested = suggest_english_names_job(spark, sf_small)
    assert words(suggested, "suggested_name") <= words(entries, ENGLISH)
    assert suggested.where("suggested_name is null").count() == 0
