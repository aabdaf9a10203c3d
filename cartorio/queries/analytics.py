"""Queries for the wide view and for company, establishment and partner analytics."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartorio.jobs.publish import export_by_state
from cartorio.model.tables import (
    CODES,
    COMPANIES,
    ESTABLISHMENTS,
    MAIN_TABLES,
    PARTNERS,
    TAX_OPTIONS,
)
from cartorio.model.vocabulary import ACTIVE
from cartorio.plans import (
    analytics,
    estimates,
    identities,
    models,
    partners,
    search,
    view,
)
from cartorio.queries.trial import create_sandbox_registry
from cartorio.session import new_scratch_path
from cartorio.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

ESTABLISHMENTS_BY_STATE_AND_SIZE = """
    SELECT uf, porte_empresa_descricao, count(*) AS establishments, count(DISTINCT cnpj_basico) AS companies,
           count_if(snapshot_date >= (SELECT max(snapshot_date) FROM controle_sincronizacao WHERE status = 'SUCESSO'))
               AS up_to_date
    FROM vw_empresas_completo
    WHERE situacao_cadastral = :status
    GROUP BY uf, porte_empresa_descricao
"""


def _wide_view(spark: SparkSession, folder: str) -> DataFrame:
    return view.establishment_view(
        *read_tables(spark, folder, ESTABLISHMENTS, COMPANIES, TAX_OPTIONS, CODES)
    )


def establishment_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the wide view as a temporary view and return it."""
    _wide_view(spark, folder).createOrReplaceTempView(view.VIEW_NAME)
    return spark.table(view.VIEW_NAME)


def adhoc_sql(
    spark: SparkSession,
    folder: str,
    statement: str | None = None,
    parameters: Mapping | Sequence | None = None,
) -> DataFrame:
    """Run parameterised SQL against the tables, logs and wide view. Defaults to a count by state and company size."""
    if statement is None:
        statement = ESTABLISHMENTS_BY_STATE_AND_SIZE
        parameters = parameters or {"status": ACTIVE}
    return create_sandbox_registry(spark, folder).sql(statement, parameters)


def export_view_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Export the wide view as CSV partitioned by state and return the export's control totals."""
    return export_by_state(_wide_view(spark, folder), new_scratch_path(spark, "export"))


def active_tech_establishments(
    spark: SparkSession,
    folder: str,
    status: str = ACTIVE,
    state: str = "SP",
    activity_prefix: str = "62",
    limit: int = 100,
) -> DataFrame:
    """Search establishments. Defaults to the first 100 active IT establishments in the state of SP."""
    tables = read_tables(spark, folder, ESTABLISHMENTS, COMPANIES, CODES)
    return search.find_establishments(
        *tables,
        status=status,
        state=state,
        activity_prefix=activity_prefix,
        limit=limit
    )


def lookup_establishment(
    spark: SparkSession, folder: str, cnpj: str = "88986217000100"
) -> DataFrame:
    """Look up an establishment by its full registration number (CNPJ)."""
    return search.find_establishment(
        *read_tables(spark, folder, ESTABLISHMENTS, COMPANIES, CODES), cnpj
    )


def count_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishments by registration status label."""
    return analytics.count_by_status(read_table(spark, folder, ESTABLISHMENTS))


def company_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one profile row per company."""
    return analytics.company_profile(*read_tables(spark, folder, *MAIN_TABLES))


def activity_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three activities in each municipality."""
    return analytics.top_activities_by_municipality(
        *read_tables(spark, folder, ESTABLISHMENTS, CODES)
    )


def tax_option_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """Report adoption of the simplified tax schemes by state and company size."""
    return analytics.tax_option_uptake(
        *read_tables(spark, folder, ESTABLISHMENTS, COMPANIES, TAX_OPTIONS)
    )


def capital_by_legal_form(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate company counts and declared capital by legal form and size class."""
    return analytics.capital_by_legal_form(
        *read_tables(spark, folder, COMPANIES, CODES)
    )


def openings_and_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly openings, closures and the cumulative net change per state."""
    return analytics.openings_and_closures(read_table(spark, folder, ESTABLISHMENTS))


def survival_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Report establishment survival by state."""
    return analytics.survival_by_state(read_table(spark, folder, ESTABLISHMENTS))


def secondary_activity_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments per activity, including both main and secondary activities."""
    return analytics.activity_reach(*read_tables(spark, folder, ESTABLISHMENTS, CODES))


def approx_companies_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active company counts at municipality, state and national level."""
    return estimates.companies_by_region(read_table(spark, folder, ESTABLISHMENTS))


def approx_capital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of declared capital per legal form."""
    return estimates.capital_quantiles(read_table(spark, folder, COMPANIES))


def closure_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each establishment's closure risk. The held-out AUC is logged and stored as ``score`` column metadata."""
    risk = models.score_closure_risk(
        *read_tables(spark, folder, ESTABLISHMENTS, COMPANIES)
    )
    log.info("closure risk: held-out area under the ROC curve is %s", risk.held_out_auc)
    return risk.scores.withMetadata("score", {"held_out_auc": risk.held_out_auc})


def enrich_corporate_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each corporate partner row with the owning company's details."""
    return search.corporate_partner_details(
        *read_tables(spark, folder, PARTNERS, ESTABLISHMENTS, COMPANIES)
    )


def current_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's most recently loaded partners."""
    return partners.current_partners(
        *read_tables(spark, folder, PARTNERS, COMPANIES, CODES)
    )


def partner_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the partners who joined or left each company."""
    return partners.partner_changes(read_table(spark, folder, PARTNERS))


def corporate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies connected through ownership or shared partners."""
    return partners.corporate_groups(*read_tables(spark, folder, COMPANIES, PARTNERS))


def ultimate_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the root companies of each ownership chain."""
    return partners.ultimate_parents(read_table(spark, folder, PARTNERS))


def match_partner_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve partner rows to individuals across companies, snapshots and name variants."""
    return identities.match_identities(read_table(spark, folder, PARTNERS))
