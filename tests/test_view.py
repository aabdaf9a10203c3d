"""Tests for the denormalized establishment view, its search queries and ad hoc SQL on the registry."""

from cartorio import Registry
from cartorio.model.tables import COMPANIES, ESTABLISHMENTS, RUN_FILES, RUNS
from cartorio.plans.runs import run_status
from cartorio.plans.view import VIEW_COLUMNS, VIEW_NAME, establishment_view
from cartorio.queries import analytics
from cartorio.queries.equivalents import equivalent_sql
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    physical_plan,
    to_sorted_tuples,
    run_sql,
)


def test_view_is_registered_for_sql(spark, tables):
    row_count = analytics.establishment_view(spark, tables).count()
    assert spark.table(VIEW_NAME).columns == VIEW_COLUMNS
    assert (
        spark.sql(f"SELECT count(DISTINCT cnpj_completo) FROM {VIEW_NAME}").first()[0]
        == row_count
    )


def test_unpadded_join_key_matches_company_only_when_padding_is_enabled(spark):
    establishments_df = make_df(
        spark, ESTABLISHMENTS, [dict(cnpj_completo="00000123000105", cnpj_basico="123")]
    )
    companies_df = make_df(
        spark, COMPANIES, [dict(cnpj_basico="00000123", razao_social="ACME")]
    )
    for pad_keys, expected in ((False, ("123", None)), (True, ("00000123", "ACME"))):
        columns = ["cnpj_basico", "razao_social"]
        view_df = establishment_view(
            establishments_df, companies_df, columns=columns, pad_company_keys=pad_keys
        )
        assert to_sorted_tuples(view_df) == [expected]


def test_search_applies_filters_and_limit(spark, tables):
    result_df = analytics.active_tech_establishments(
        spark, tables, status="08", state="SP", activity_prefix="5", limit=7
    )
    query = f"""
        SELECT {", ".join(result_df.columns)} FROM ({equivalent_sql("establishment_view")})
        WHERE situacao_cadastral = '08' AND uf = 'SP' AND cnae_fiscal LIKE '5%' ORDER BY cnpj_completo
    """
    _, matching_rows = run_sql(tables, query)
    assert len(matching_rows) > 7
    assert_same_rows(result_df.collect(), matching_rows[:7])


def test_search_treats_wildcards_and_sql_injection_as_literals(spark, tables):
    assert analytics.active_tech_establishments(
        spark, tables, activity_prefix="%"
    ).isEmpty()
    assert analytics.lookup_establishment(spark, tables, "' OR '1' = '1").isEmpty()


def test_adhoc_sql_queries_data_lookup_and_log_tables_with_positional_parameters(
    spark, tables
):
    query_template = """
        SELECT descricao, count(*), (SELECT count(*) FROM controle_arquivos WHERE status = {})
        FROM socios JOIN {} ON codigo = qualificacao_socio WHERE identificador_socio = {} GROUP BY descricao
    """
    result_df = analytics.adhoc_sql(
        spark, tables, query_template.format("?", "qualificacoes", "?"), ["FALHA", "1"]
    )
    lookup_subquery = "(SELECT * FROM codigos WHERE grupo = 'Qualificacoes')"
    assert_same_rows(
        result_df.collect(),
        run_sql(tables, query_template.format("'FALHA'", lookup_subquery, "'1'"))[1],
    )


def test_sql_with_view_columns_prunes_unused_joins(spark, tables, tmp_path):
    registry = Registry(spark, str(tmp_path), seed=tables)
    query = f"SELECT situacao_cadastral_descricao, count(*) FROM {VIEW_NAME} GROUP BY 1"
    pruned_df = registry.sql(query, view_columns=["situacao_cadastral_descricao"])
    assert "Join" not in physical_plan(pruned_df)
    assert to_sorted_tuples(pruned_df) == to_sorted_tuples(registry.sql(query))
    assert to_sorted_tuples(pruned_df) == to_sorted_tuples(
        registry.sql(query, view_columns=VIEW_COLUMNS)
    )


def test_run_status_lists_files_of_selected_run_by_start_time(spark):
    runs_df = make_df(
        spark,
        RUNS,
        [dict(id_execucao=run_id, data_inicio_execucao=NOON) for run_id in (1, 2)],
    )
    start_times = {1: None, 2: NOON, 3: NOON.replace(hour=9)}
    files_df = make_df(
        spark,
        RUN_FILES,
        [
            dict(id_arquivo=file_id, id_execucao=1, data_inicio=ts)
            for file_id, ts in start_times.items()
        ],
    )
    assert [row.id_arquivo for row in run_status(runs_df, files_df, 1).collect()] == [
        3,
        2,
        1,
    ]
    assert to_sorted_tuples(
        run_status(runs_df, files_df), "id_execucao", "id_arquivo"
    ) == [(2, None)]
    assert run_status(runs_df, files_df, 3).isEmpty()
