"""Establishment lookups on the wide view. Filters are applied before joins to avoid shuffling the large tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.model.vocabulary import ACTIVE, CORPORATE_PARTNER
from cartorio.operators.joins import join_dimensions
from cartorio.plans.view import establishment_view


def find_establishments(
    establishments: DataFrame,
    companies: DataFrame,
    codes: DataFrame,
    *,
    state: str,
    activity_prefix: str,
    status: str = ACTIVE,
    limit: int = 100,
) -> DataFrame:
    """Filter establishments by status, state and main activity prefix, and return the first ``limit`` by CNPJ."""
    columns = [
        "cnpj_completo",
        "cnpj_formatado",
        "razao_social",
        "municipio_descricao",
        "cnae_fiscal_descricao",
    ]
    condition = (F.col("situacao_cadastral") == status) & (F.col("uf") == state)
    matched = establishments.filter(
        condition & F.col("cnae_fiscal").startswith(activity_prefix)
    )
    return _build_broadcast_view(
        matched.orderBy("cnpj_completo").limit(limit), companies, codes, columns
    )


def find_establishment(
    establishments: DataFrame, companies: DataFrame, codes: DataFrame, cnpj: str
) -> DataFrame:
    """Return the establishment with the given full CNPJ, if any. Both key filters are pushed down to Parquet."""
    columns = [
        "cnpj_formatado",
        "razao_social",
        "situacao_cadastral_descricao",
        "municipio_descricao",
    ]
    return _build_broadcast_view(
        establishments.filter(F.col("cnpj_completo") == cnpj), companies, codes, columns
    )


def _build_broadcast_view(
    establishments: DataFrame,
    companies: DataFrame,
    codes: DataFrame,
    columns: list[str],
) -> DataFrame:
    """Collect a bounded set of establishments to the driver in one scan and build their view without a shuffle."""
    arrow_table = establishments.select(
        "cnpj_completo", "cnpj_basico", "situacao_cadastral", "municipio", "cnae_fiscal"
    ).toArrow()
    matched_companies = companies.filter(
        F.col("cnpj_basico").isin(arrow_table["cnpj_basico"].unique().to_pylist())
    )
    local_df = establishments.sparkSession.createDataFrame(arrow_table)
    return establishment_view(
        local_df, matched_companies, codes=codes, columns=columns, few_companies=True
    )


def corporate_partner_details(
    partners: DataFrame, establishments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Enrich each corporate partner row with the owning company's identity and registration status."""
    detail_columns = [
        "cnpj_formatado",
        "razao_social",
        "situacao_cadastral_descricao",
        "uf",
    ]
    corporate_partners = partners.filter(
        F.col("identificador_socio") == CORPORATE_PARTNER
    )
    owner_keys = corporate_partners.selectExpr(
        "cnpj_cpf_socio AS cnpj_completo"
    ).distinct()
    owner_establishments = establishments.join(owner_keys, "cnpj_completo", "left_semi")
    owners = establishment_view(
        owner_establishments, companies, columns=["cnpj_completo", *detail_columns]
    )
    owners = owners.withColumnRenamed("cnpj_completo", "cnpj_cpf_socio")
    return join_dimensions(
        corporate_partners, ["cnpj_cpf_socio"], owners, spread_by="id_socio"
    ).selectExpr(
        "id_socio",
        "cnpj_basico",
        "snapshot_date",
        "cnpj_cpf_socio",
        "cnpj_formatado IS NOT NULL AS found",
        *detail_columns,
    )
