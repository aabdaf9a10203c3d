"""The denormalised wide view: establishments joined to their company, tax options and code descriptions."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.functions.codes import (
    pad_company_key,
    format_registration_number,
    size_label,
    status_label,
    unit_type_label,
)
from cartorio.model.layouts import COMPANY_LAYOUT, TAX_OPTION_LAYOUT
from cartorio.model.vocabulary import CODE_GROUP_BY_COLUMN
from cartorio.operators.joins import join_dimensions

VIEW_NAME = "vw_empresas_completo"

# The view's columns in order: CNPJ, company, unit and status, activity, address, contact, tax options, load metadata.
VIEW_COLUMNS = """
    cnpj_completo cnpj_formatado cnpj_basico cnpj_ordem cnpj_dv
    razao_social natureza_juridica natureza_juridica_descricao
    qualificacao_responsavel qualificacao_responsavel_descricao
    capital_social porte_empresa porte_empresa_descricao ente_federativo_responsavel
    identificador_matriz_filial tipo_unidade nome_fantasia
    situacao_cadastral situacao_cadastral_descricao data_situacao_cadastral
    motivo_situacao_cadastral motivo_situacao_cadastral_descricao
    data_inicio_atividade cnae_fiscal cnae_fiscal_descricao cnae_fiscal_secundaria
    tipo_logradouro logradouro numero complemento bairro cep uf municipio municipio_descricao
    nome_cidade_exterior pais pais_descricao
    ddd_1 telefone_1 ddd_2 telefone_2 ddd_fax fax correio_eletronico
    situacao_especial data_situacao_especial
    opcao_pelo_simples data_opcao_simples data_exclusao_simples opcao_mei data_opcao_mei data_exclusao_mei
    snapshot_date data_carga
""".split()

# Code lookup tables hold a few thousand rows regardless of registry size. Broadcast them up to this size on disk.
CODE_BROADCAST_BYTES = 8 << 20

# SQL tokens that can reference a view or its columns without naming them.
_INDIRECT_REFERENCE_TOKENS = {"show", "identifier", "execute"}
_ALL_COLUMNS_TOKENS = {
    "*",
    "|>",
    "table",
    "natural",
    "pivot",
    "unpivot",
    *_INDIRECT_REFERENCE_TOKENS,
}

# View columns derived from a single source column.
_COMPUTED_COLUMNS = {
    "cnpj_formatado": ("cnpj_completo", format_registration_number),
    "porte_empresa_descricao": ("porte_empresa", size_label),
    "tipo_unidade": ("identificador_matriz_filial", unit_type_label),
    "situacao_cadastral_descricao": ("situacao_cadastral", status_label),
}


def get_referenced_view_columns(statement: str) -> Sequence[str]:
    """Infer from a SQL statement's tokens which view columns it may use. Fall back to all columns if ambiguous."""
    tokens = re.findall(
        r"\w+|\*|\|>", re.sub(r"count\s*\(\s*\*\s*\)", "", statement.lower())
    )
    if VIEW_NAME not in tokens and _INDIRECT_REFERENCE_TOKENS.isdisjoint(tokens):
        return []
    if (
        tokens[0] != "select"
        or tokens.count("from") > tokens.count("select")
        or not _ALL_COLUMNS_TOKENS.isdisjoint(tokens)
    ):
        return VIEW_COLUMNS
    return [name for name in VIEW_COLUMNS if name in tokens] or VIEW_COLUMNS[:1]


def with_code_descriptions(
    df: DataFrame, codes: DataFrame, *columns: str, spread_by: str
) -> DataFrame:
    """Add ``<column>_descricao`` for each coded column; null if the code is missing from the lookup table."""
    for column in columns:
        lookup = codes.filter(F.col("grupo") == CODE_GROUP_BY_COLUMN[column])
        lookup = lookup.selectExpr(
            f"codigo AS {column}", f"descricao AS {column}_descricao"
        )
        df = join_dimensions(
            df,
            [column],
            lookup,
            spread_by=spread_by,
            broadcast_bytes=CODE_BROADCAST_BYTES,
        )
    return df


def establishment_view(
    establishments: DataFrame,
    companies: DataFrame | None = None,
    tax_options: DataFrame | None = None,
    codes: DataFrame | None = None,
    columns: Sequence[str] = VIEW_COLUMNS,
    *,
    pad_company_keys: bool = False,
    few_companies: bool = False,
) -> DataFrame:
    """Build the wide view with one row per establishment and the requested ``columns``.

    Spark can't eliminate an unused left join because it doesn't know that the join key is unique. Only the tables
    that supply the requested columns are therefore joined, and the others may be omitted.

    Company keys are joined as stored, so keys missing their leading zeros only match if ``pad_company_keys`` is set.
    Set ``few_companies`` to broadcast the companies when they have already been filtered to a bounded number of rows.
    """
    if pad_company_keys:
        establishments = establishments.withColumn(
            "cnpj_basico", pad_company_key(F.col("cnpj_basico"))
        )
    computed_columns = {
        name: _COMPUTED_COLUMNS[name] for name in columns if name in _COMPUTED_COLUMNS
    }
    code_columns = [
        name for name in CODE_GROUP_BY_COLUMN if f"{name}_descricao" in columns
    ]
    required_columns = {
        *columns,
        *code_columns,
        *(source for source, _ in computed_columns.values()),
    } - {"cnpj_basico"}

    dimensions = []
    for table, layout in (
        (companies, COMPANY_LAYOUT),
        (tax_options, TAX_OPTION_LAYOUT),
    ):
        if selected_columns := [
            name for name in layout.names if name in required_columns
        ]:
            dimensions.append(table.selectExpr("cnpj_basico", *selected_columns))
    broadcast_threshold = math.inf if few_companies else -1
    df = join_dimensions(
        establishments,
        ["cnpj_basico"],
        *dimensions,
        spread_by="cnpj_completo",
        broadcast_bytes=broadcast_threshold,
    )
    df = with_code_descriptions(df, codes, *code_columns, spread_by="cnpj_completo")
    df = df.withColumns(
        {
            name: compute(F.col(source))
            for name, (source, compute) in computed_columns.items()
        }
    )
    return df.selectExpr(*columns)
