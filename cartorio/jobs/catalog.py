"""Publish the registry to the Spark catalog so that other sessions and SQL tools can query it."""

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from cartorio.model.layouts import CODE_GROUPS
from cartorio.model.tables import (
    CODES,
    COMPANIES,
    DATA_TABLES,
    ESTABLISHMENTS,
    LOG_TABLES,
    TAX_OPTIONS,
    to_ddl,
)
from cartorio.model.vocabulary import (
    CODE_GROUP_BY_COLUMN,
    COMPANY_SIZES,
    REGISTRATION_STATUSES,
    UNIT_TYPES,
    UNKNOWN_UNIT_TYPE,
)
from cartorio.plans.view import VIEW_COLUMNS, VIEW_NAME
from cartorio.registry import Registry
from cartorio.session import run_in_parallel
from cartorio.sinks.versioned import VersionedTable

# Join and filter columns to analyse in addition to the keys. The optimiser needs no statistics on names or addresses.
_STATISTICS_COLUMNS = (
    "cnpj_basico",
    "snapshot_date",
    "uf",
    "situacao_cadastral",
    "status",
    *CODE_GROUP_BY_COLUMN,
)


def publish_to_catalog(registry: Registry, database: str) -> None:
    """Point a database's tables at the registry's current files, compute optimiser statistics, and create the views.

    Missing tables are created as external tables over the registry's files.
    Rerun after a load to publish the new state.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"a database name may hold only letters, digits and underscores, unlike {database!r}"
        )
    spark = registry.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = {
        f"{database}.{table.name}": registry.table(table)
        for table in (*DATA_TABLES, *LOG_TABLES)
    }
    run_in_parallel(
        spark,
        *[
            partial(_publish_table, spark, name, stored)
            for name, stored in tables.items()
        ],
    )
    for group in CODE_GROUPS:
        codes_sql = f"SELECT * EXCEPT (grupo) FROM {database}.{CODES.name} WHERE grupo = {_sql_string_literal(group)}"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{group.lower()} AS {codes_sql}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{VIEW_NAME} AS {_wide_view_sql(database)}"
    )


def _publish_table(spark: SparkSession, name: str, stored: VersionedTable) -> None:
    partition_by = stored.table.partition_by
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({to_ddl(stored.table.columns)}) USING parquet
        {f"PARTITIONED BY ({partition_by})" if partition_by else ""} LOCATION {_sql_string_literal(stored.empty_folder())}
    """)
    for partition_value, location in stored.consolidate().items():
        partition_spec = (
            f"PARTITION ({partition_by} = {_sql_string_literal(partition_value)})"
            if partition_by
            else ""
        )
        if partition_spec:
            spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_spec} LOCATION {_sql_string_literal(location)}"
            )
        spark.sql(
            f"ALTER TABLE {name} {partition_spec} SET LOCATION {_sql_string_literal(location)}"
        )
    stats_columns = [
        column
        for column in stored.table.columns
        if column in (*stored.table.key, *_STATISTICS_COLUMNS)
    ]
    spark.sql(
        f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(stats_columns)}"
    )


def _wide_view_sql(database: str) -> str:
    """Build the wide view's SQL query, since the catalog can only store views as SQL text."""
    number_parts = [
        f"substr(cnpj_completo, {span})"
        for span in ("1, 2", "3, 3", "6, 3", "9, 4", "13, 2")
    ]
    column_exprs = {
        "cnpj_formatado": f"format_string('%s.%s.%s/%s-%s', {', '.join(number_parts)})",
        "porte_empresa_descricao": _label_case_sql("porte_empresa", COMPANY_SIZES),
        "situacao_cadastral_descricao": _label_case_sql(
            "situacao_cadastral", REGISTRATION_STATUSES
        ),
        "tipo_unidade": _label_case_sql(
            "identificador_matriz_filial", UNIT_TYPES, UNKNOWN_UNIT_TYPE
        ),
        "snapshot_date": "unit.snapshot_date",
        "data_carga": "unit.data_carga",
    }
    joins = [
        f"LEFT JOIN {database}.{table.name} USING (cnpj_basico)"
        for table in (COMPANIES, TAX_OPTIONS)
    ]
    for column, group in CODE_GROUP_BY_COLUMN.items():
        if column in VIEW_COLUMNS:
            joins.append(
                f"LEFT JOIN {database}.{group.lower()} ON {group.lower()}.codigo = {column}"
            )
            column_exprs[f"{column}_descricao"] = f"{group.lower()}.descricao"
    select_list = ", ".join(
        f"{column_exprs.get(name, name)} AS {name}" for name in VIEW_COLUMNS
    )
    return f"SELECT {select_list} FROM {database}.{ESTABLISHMENTS.name} AS unit {' '.join(joins)}"


def _label_case_sql(
    column: str, labels: Mapping[str, str], default: str | None = None
) -> str:
    cases = " ".join(
        f"WHEN {_sql_string_literal(code)} THEN {_sql_string_literal(label)}"
        for code, label in labels.items()
    )
    return f"CASE {column} {cases} ELSE {_sql_string_literal(default) if default else column} END"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
