"""Test the optimizations for large, skewed data: balanced joins, plan pruning and minimal shuffles."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio import Registry
from cartorio.jobs.load import add_load_metadata
from cartorio.model.layouts import COMPANY_LAYOUT
from cartorio.model.tables import (
    CODES,
    COMPANIES,
    ESTABLISHMENTS,
    RAW_RECORDS,
    STORED_POSITION,
    TAX_OPTIONS,
)
from cartorio.operators.joins import join_many_to_many, join_dimensions
from cartorio.operators.merging import merge_latest_per_key, upsert
from cartorio.operators.numbering import add_group_row_number
from cartorio.operators.rows import conform_to_schema
from cartorio.operators.staging import stage_records
from cartorio.plans.view import establishment_view
from cartorio.queries.analytics import active_tech_establishments, lookup_establishment
from cartorio.sinks.scratch import Scratch
from cartorio.sources.tables import read_tables
from tests.support import NOON, physical_plan, to_sorted_tuples


@pytest.fixture
def fixed_partitions(setting, no_broadcasts):
    setting("spark.sql.adaptive.enabled", "false")


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_facts_df(spark, num_rows: int) -> DataFrame:
    """Build a skewed fact table where a third of the rows have key 2 and another third have a null key."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_dimension_join_matches_unsalted_join(spark, no_broadcasts, how):
    facts = make_skewed_facts_df(spark, 3000)
    dimension = spark.range(2000).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS value"
    )
    joined = join_dimensions(facts, ["key"], dimension, spread_by="id", how=how)
    assert "_salt" in physical_plan(joined)
    assert to_sorted_tuples(joined) == to_sorted_tuples(
        facts.join(dimension, "key", how)
    )


def test_dimension_join_distributes_hot_and_null_keys(spark, fixed_partitions):
    facts = make_skewed_facts_df(spark, 90_000)
    dimension = spark.range(90_000).selectExpr("id AS key")
    assert get_max_partition_share(facts.join(dimension, "key", "left")) > 0.33
    assert (
        get_max_partition_share(
            join_dimensions(facts, ["key"], dimension, spread_by="id")
        )
        < 0.25
    )


def test_dimension_join_broadcasts_only_within_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "10000")
    plans = [
        physical_plan(
            join_dimensions(
                make_skewed_facts_df(spark, 9000),
                ["key"],
                spark.range(size).toDF("key"),
                spread_by="id",
            )
        )
        for size in (1000, 2000)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_row_numbering_distributes_large_group_across_partitions(
    spark, fixed_partitions
):
    numbered = add_group_row_number(
        spark.range(0, 900_000, 3).withColumn("group", F.expr("id < 0")),
        ["group"],
        "id",
        "number",
    )
    correctly_numbered = numbered.filter("number = id / 3 + 1")
    assert (
        correctly_numbered.count() == 300_000
        and get_max_partition_share(correctly_numbered) < 0.33
    )


def test_upsert_shuffles_each_side_once_after_partial_deduplication(
    spark, tables, fixed_partitions
):
    raw_df, target_df = read_tables(spark, tables, RAW_RECORDS, COMPANIES)
    plan = physical_plan(
        upsert(
            target_df,
            add_load_metadata(stage_records(raw_df, COMPANY_LAYOUT), NOON),
            COMPANY_LAYOUT.key,
        )
    )
    assert plan.count("Exchange") == 2
    assert "row_number(), 1, Partial" in plan


def test_view_shuffles_establishments_once_and_prunes_unused_joins(
    spark, tables, fixed_partitions
):
    sources = read_tables(spark, tables, ESTABLISHMENTS, COMPANIES, TAX_OPTIONS, CODES)
    full_plan = physical_plan(establishment_view(*sources))
    assert (
        full_plan.count("Exchange hashpartitioning"),
        full_plan.count("BroadcastHashJoin"),
    ) == (3, 6)
    assert "Join" not in physical_plan(
        establishment_view(
            *sources, columns=["cnpj_basico", "situacao_cadastral_descricao"]
        )
    )
    assert (
        physical_plan(
            establishment_view(*sources, columns=["natureza_juridica_descricao"])
        ).count("Join")
        == 2
    )


def test_searches_push_filters_down_to_a_single_scan(
    spark, tables, setting, fixed_partitions, monkeypatch
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    captured_plans = []
    df_class = type(spark.range(0))
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: captured_plans.append(physical_plan(df)) or original_to_arrow(df),
    )
    results = [
        lookup_establishment(spark, tables, "00000000000191"),
        active_tech_establishments(
            spark, tables, state="RJ", activity_prefix="47", limit=3
        ),
    ]
    lookup_plan, activity_plan = captured_plans
    assert "EqualTo(cnpj_completo,00000000000191)" in lookup_plan
    assert all(
        part in activity_plan
        for part in ("EqualTo(uf,RJ)", "StringStartsWith(cnae_fiscal,47)", "limit=3")
    )
    for plan in map(physical_plan, results):
        assert (
            "estabelecimentos" not in plan and "Exchange hashpartitioning" not in plan
        )


def test_sql_reads_only_referenced_tables_and_columns(
    spark, tables, tmp_path, fixed_partitions, monkeypatch
):
    registry = Registry(spark, str(tmp_path), seed=tables)
    join_counts = {"uf, count(*)": 0, "porte_empresa_descricao": 1, "*": 8}
    for columns, expected in join_counts.items():
        plan = physical_plan(
            registry.sql(f"SELECT {columns} FROM vw_empresas_completo GROUP BY ALL")
        )
        assert plan.count("Join") == expected
    monkeypatch.delattr(Registry, "wide_view")
    assert to_sorted_tuples(registry.sql("SELECT 1")) == [(1,)]


def test_merging_small_batch_does_not_shuffle_target_table(
    spark, tables, fixed_partitions
):
    raw_df, target_df = read_tables(spark, tables, RAW_RECORDS, COMPANIES)
    target_df = conform_to_schema(target_df, COMPANIES.stored_columns)
    batch = Scratch(spark).keep(
        add_load_metadata(stage_records(raw_df, COMPANY_LAYOUT), NOON)
    )
    merged = upsert(target_df, batch, COMPANIES.key, is_written=True)
    plan = physical_plan(merged)
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert to_sorted_tuples(merged) == to_sorted_tuples(
        upsert(target_df, batch, COMPANIES.key)
    )
    assert "LeftAnti, BuildRight" in physical_plan(
        merge_latest_per_key(target_df, batch, COMPANIES.key, STORED_POSITION)
    )


def test_many_to_many_join_distributes_hot_key_across_partitions(
    spark, fixed_partitions
):
    unique_keys_df = spark.range(90_000).selectExpr("id AS key", "id AS other")
    joined = join_many_to_many(
        unique_keys_df,
        ["key"],
        make_skewed_facts_df(spark, 90_000),
        spread_by=("other", "id"),
    )
    assert joined.count() == 60_000 and get_max_partition_share(joined) < 0.25
