import pytest

from fieldcatalog.operators.search import KeywordSearch, group_regex, keyword_search, split_group
from fieldcatalog.plans import search_jobs as J
from tests.oracle import assert_matches_sql

CASES = [
    (J.keyword_search_job, J.KEYWORD_SEARCH_SQL),
    (J.search_catalog_job, J.SEARCH_CATALOG_SQL),
    (J.top_k_job, J.TOP_K_SQL),
    (J.order_results_job, J.ORDER_RESULTS_SQL),
    (J.partition_row_counts_job, J.PARTITION_ROW_COUNTS_SQL),
    (J.suffix_distribution_job, J.SUFFIX_DISTRIBUTION_SQL),
    (J.derive_suffix_job, J.DERIVE_SUFFIX_SQL),
    (J.match_any_term_job, J.MATCH_ANY_TERM_SQL),
    (J.match_all_groups_job, J.MATCH_ALL_GROUPS_SQL),
    (J.match_any_column_job, J.MATCH_ANY_COLUMN_SQL),
    (J.search_full_dictionary_job, J.SEARCH_FULL_DICTIONARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_medium, job, sql):
    assert_matches_sql(job(spark, sf_medium), sf_medium, sql)


def test_group_splitting_keeps_untrimmed_terms():
    assert split_group("a, b") == ["a", " b"]
    assert split_group("baja,") == ["baja"]
    assert split_group(",") == []
    assert split_group("a,,b") == ["a", "", "b"]
    assert group_regex("Alta,BAJA") == "alta|baja"
    assert group_regex(",") == ""


def _hand_catalog(spark):
    # Made-up catalog rows for the test, each probing one matching rule.
    rows = [
        ("C01", "YES", "date", "contract_register_date", "FECHA DE ALTA DEL CONTRATO", "Día del registro"),
        ("C02", "YES", "date", "register_date", "FECHA DE ALTA", None),
        ("C03", "YES", "date", "opening_date", "FECHA DE ALTA", "Apertura"),
        ("C04", "YES", "id", "register_user_id", "USUARIO", "Quien fija la fecha de alta"),
        ("C05", "NO", "amount", "missing_amount", "IMPORTE", "Lo que falta a la fecha"),
        ("C06", None, "date", "entry_date", "ALTA FECHA", "Entrada"),
        ("C07", "YES", "date", "cancel_date", "FECHA DE BAJA", "Posterior al alta"),
        ("C08", "YES", "desc", "transaction_desc", "DESCRIPCIÓN", "Año de la operación"),
    ]
    cols = ["field_code_id", "mexico_mark_of_use", "type_naming", "global_naming_field",
            "logical_name_of_the_field_spa", "field_description_spa"]
    return spark.createDataFrame(rows, cols)


@pytest.mark.parametrize(
    "groups,expected,fold",
    [
        (["fecha", "alta"], ["C03", "C02", "C01", "C04", "C05", "C06"], False),
        (["fecha", "alta,baja"], ["C07", "C03", "C02", "C01", "C04", "C05", "C06"], False),
        (["^register"], ["C02", "C04"], False),
        (["^no$"], ["C05"], False),
        (["^c\\D1$"], ["C01"], False),
        (["zzz, alta"], ["C07", "C03", "C02", "C01", "C04"], False),
        (["baja,"], ["C07"], False),
        (["zzz,,yyy"], ["C07", "C03", "C02", "C01", "C08", "C04", "C05", "C06"], False),
        (["DESCRIPCIÓN"], ["C08"], False),
        (["descripcion"], [], False),
        (["descripcion"], ["C08"], True),
    ],
)
def test_hand_written_cases_in_catalog_order(spark, groups, expected, fold):
    from fieldcatalog.operators.search import search_top_k

    got = search_top_k(_hand_catalog(spark), groups, 100, fold=fold).orderBy("rank")
    assert [r.field_code_id for r in got.collect()] == expected


def test_no_groups_is_an_error(spark):
    with pytest.raises(ValueError):
        keyword_search(_hand_catalog(spark), [])


def test_builder_is_immutable_and_order_free(spark):
    base = KeywordSearch(_hand_catalog(spark))
    a = base.words("fecha").words("alta").run()
    b = base.words("alta").words("fecha").run()
    assert base.groups == ()
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_adding_a_group_never_adds_hits(spark):
    cat = _hand_catalog(spark)
    one = {r[0] for r in keyword_search(cat, ["fecha"]).collect()}
    two = {r[0] for r in keyword_search(cat, ["fecha", "alta"]).collect()}
    more_alts = {r[0] for r in keyword_search(cat, ["fecha", "alta,baja"]).collect()}
    assert two <= one
    assert two <= more_alts
