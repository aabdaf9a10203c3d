"""Company and establishment metrics. Rows are aggregated before shuffling, ranking or joining code descriptions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartorio.functions.codes import status_label
from cartorio.model.vocabulary import ACTIVE, CLOSED, HEAD_OFFICE
from cartorio.operators.rows import union_all
from cartorio.plans.view import with_code_descriptions, establishment_view

_DAYS_PER_YEAR = 365.25


def count_table_rows(tables: Mapping[str, DataFrame], *group_by: str) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``, optionally grouped by the given columns."""
    return union_all(
        df.groupBy(*group_by)
        .count()
        .select(
            F.lit(name).alias("table_name"),
            *group_by,
            F.col("count").alias("row_count")
        )
        for name, df in tables.items()
    )


def count_by_status(establishments: DataFrame) -> DataFrame:
    """Count establishments per registration status label, with ``place`` as the rank by descending count."""
    label = status_label(F.col("situacao_cadastral")).alias(
        "situacao_cadastral_descricao"
    )
    counts = establishments.groupBy(label).agg(F.count("*").alias("establishments"))
    # An unpartitioned window is safe here: there is at most one row per two-character status code.
    rank_window = Window.orderBy(
        F.desc("establishments"), F.asc_nulls_last("situacao_cadastral_descricao")
    )
    return counts.withColumn("place", F.row_number().over(rank_window))


def company_profile(
    companies: DataFrame,
    establishments: DataFrame,
    partners: DataFrame,
    tax_options: DataFrame,
) -> DataFrame:
    """Return one row per company with its establishment and state counts, latest partner count and tax option."""
    establishment_stats = establishments.groupBy("cnpj_basico").agg(
        F.count("*").alias("establishments"),
        F.count_if(F.col("situacao_cadastral") == ACTIVE).alias(
            "active_establishments"
        ),
        F.size(F.collect_set("uf")).cast("long").alias("states"),
        F.min("data_inicio_atividade").alias("first_opened"),
    )
    partner_counts = partners.groupBy("cnpj_basico", "snapshot_date").count()
    latest_partner_counts = partner_counts.groupBy("cnpj_basico").agg(
        F.max_by("count", "snapshot_date").alias("partners")
    )
    return (
        companies.select("cnpj_basico", "razao_social", "capital_social")
        .join(establishment_stats, "cnpj_basico", "left")
        .join(latest_partner_counts, "cnpj_basico", "left")
        .join(
            tax_options.select("cnpj_basico", "opcao_pelo_simples"),
            "cnpj_basico",
            "left",
        )
        .fillna(0, ["establishments", "active_establishments", "states", "partners"])
    )


def top_activities_by_municipality(
    establishments: DataFrame, codes: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each municipality's ``top_n`` primary activities by active establishments, with their share of its total."""
    active = establishments.filter(F.col("situacao_cadastral") == ACTIVE).dropna(
        subset=["municipio", "cnae_fiscal"]
    )
    counts = active.groupBy("municipio", "cnae_fiscal").agg(
        F.count("*").alias("establishments")
    )
    municipality_window = Window.partitionBy("municipio")
    ranked = counts.withColumns(
        {
            "share": F.col("establishments")
            / F.sum("establishments").over(municipality_window),
            "place": F.row_number().over(
                municipality_window.orderBy(F.desc("establishments"), "cnae_fiscal")
            ),
        }
    )
    top_activities = ranked.filter(F.col("place") <= top_n)
    return with_code_descriptions(
        top_activities, codes, "municipio", "cnae_fiscal", spread_by="municipio"
    ).select(
        "municipio",
        "place",
        "municipio_descricao",
        "cnae_fiscal",
        "cnae_fiscal_descricao",
        "establishments",
        "share",
    )


def tax_option_uptake(
    establishments: DataFrame, companies: DataFrame, tax_options: DataFrame
) -> DataFrame:
    """Count active head offices in the simplified tax regimes (Simples and MEI), per state and company size."""
    head_offices = establishments.filter(
        (F.col("situacao_cadastral") == ACTIVE)
        & (F.col("identificador_matriz_filial") == HEAD_OFFICE)
    )
    columns = ["uf", "porte_empresa_descricao", "opcao_pelo_simples", "opcao_mei"]
    return (
        establishment_view(head_offices, companies, tax_options, columns=columns)
        .groupBy("uf", "porte_empresa_descricao")
        .agg(
            F.count("*").alias("head_offices"),
            F.count_if(F.col("opcao_pelo_simples") == "S").alias("in_simples"),
            F.count_if(F.col("opcao_mei") == "S").alias("in_mei"),
        )
        .withColumn("simples_share", F.col("in_simples") / F.col("head_offices"))
    )


def capital_by_legal_form(companies: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate company counts and declared capital per legal form and company size."""
    aggregations = {
        "companies": F.count("*"),
        "with_capital": F.count("capital_social"),
        "total_capital": F.sum("capital_social"),
        "max_capital": F.max("capital_social"),
    }
    totals = companies.groupBy("natureza_juridica", "porte_empresa").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    enriched = with_code_descriptions(
        totals, codes, "natureza_juridica", spread_by="porte_empresa"
    )
    return enriched.select(
        "natureza_juridica",
        "porte_empresa",
        "natureza_juridica_descricao",
        *aggregations
    )


def openings_and_closures(establishments: DataFrame) -> DataFrame:
    """Count establishment openings and closures per state and month, with a running net total."""
    closing_date = F.when(
        F.col("situacao_cadastral") == CLOSED, F.col("data_situacao_cadastral")
    )
    events = establishments.select(
        "uf",
        F.posexplode(F.array("data_inicio_atividade", closing_date)).alias(
            "is_closure", "day"
        ),
    )
    monthly_counts = (
        events.filter("day IS NOT NULL")
        .groupBy("uf", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.sum(1 - F.col("is_closure")).alias("opened"),
            F.sum("is_closure").alias("closed"),
        )
    )
    running_window = Window.partitionBy("uf").orderBy("month_start")
    return monthly_counts.withColumn(
        "running_balance", F.sum(F.col("opened") - F.col("closed")).over(running_window)
    )


def survival_by_state(establishments: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of establishment survival per state at the end of each year of age.

    Establishments that are not closed are right-censored at their own snapshot date. Rows with missing or
    out-of-order dates have no usable duration and are excluded.
    """
    is_closed = F.col("situacao_cadastral").eqNullSafe(CLOSED)
    end_date = F.when(is_closed, F.col("data_situacao_cadastral")).otherwise(
        F.col("snapshot_date")
    )
    age = F.floor(F.date_diff(end_date, "data_inicio_atividade") / _DAYS_PER_YEAR).cast(
        "int"
    )
    life_table = (
        establishments.filter(
            end_date.between(F.col("data_inicio_atividade"), F.col("snapshot_date"))
        )
        .groupBy("uf", age.alias("age"))
        .agg(F.count("*").alias("ending"), F.count_if(is_closed).alias("closed"))
    )
    state_window = Window.partitionBy("uf")
    life_table = life_table.withColumn(
        "at_risk", F.sum("ending").over(state_window.orderBy(F.desc("age")))
    )
    survival_rate = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        state_window.orderBy("age")
    )
    return life_table.select(
        "uf", "age", "at_risk", "closed", survival_rate.alias("surviving_share")
    )


def activity_reach(establishments: DataFrame, codes: DataFrame) -> DataFrame:
    """Count the active establishments that list each activity as primary, and those that list it only as secondary."""
    secondary = F.split(
        F.trim(F.coalesce("cnae_fiscal_secundaria", F.lit(""))), " *, *"
    )
    activities = F.array_prepend(
        F.array_except(secondary, F.array(F.lit(""), "cnae_fiscal")),
        F.col("cnae_fiscal"),
    )
    counts = (
        establishments.filter(F.col("situacao_cadastral") == ACTIVE)
        .select(F.posexplode(activities).alias("rank", "cnae_fiscal"))
        .filter("cnae_fiscal IS NOT NULL")
        .groupBy("cnae_fiscal")
        .agg(
            F.count_if(F.col("rank") == 0).alias("as_main"),
            F.count_if(F.col("rank") > 0).alias("as_secondary_only"),
        )
    )
    return with_code_descriptions(
        counts, codes, "cnae_fiscal", spread_by="cnae_fiscal"
    ).selectExpr(
        "cnae_fiscal AS codigo",
        "cnae_fiscal_descricao AS descricao",
        "as_main",
        "as_secondary_only",
    )
