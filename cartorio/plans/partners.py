"""Partner history and corporate ownership structures.

Partner rows can be heavily skewed by company. To avoid shuffling all of a company's rows to one task, per-company
values are aggregated first and then joined back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartorio.model.vocabulary import CORPORATE_PARTNER, PERSON_PARTNER
from cartorio.operators.graph import (
    connected_components,
    build_star_edges,
    find_reachable_sinks,
)
from cartorio.operators.joins import join_dimensions
from cartorio.plans.view import with_code_descriptions
from cartorio.sinks.scratch import Scratch

_PARTNER_KEY = ["identificador_socio", "nome_socio_razao_social", "cnpj_cpf_socio"]


def _latest_snapshot_dates(partners: DataFrame) -> DataFrame:
    return partners.groupBy("cnpj_basico").agg(
        F.max("snapshot_date").alias("latest_date")
    )


def _is_in_latest_snapshot() -> Column:
    """Match the latest snapshot. Spark would add an equality to the join key, forcing a second join to reshuffle."""
    return F.col("snapshot_date") >= F.col("latest_date")


def _owner_company_key() -> Column:
    """Return the owning company's key for a corporate partner with a full CNPJ, otherwise null."""
    is_company = (F.col("identificador_socio") == CORPORATE_PARTNER) & (
        F.length("cnpj_cpf_socio") == 14
    )
    return F.when(is_company, F.substring("cnpj_cpf_socio", 1, 8))


def current_partners(
    partners: DataFrame, companies: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the partner rows from each company's latest snapshot, with the company name and code descriptions."""
    names = companies.select("cnpj_basico", "razao_social")
    joined = join_dimensions(
        partners,
        ["cnpj_basico"],
        _latest_snapshot_dates(partners),
        names,
        spread_by="id_socio",
    )
    current = joined.filter(_is_in_latest_snapshot())
    return with_code_descriptions(
        current, codes, "qualificacao_socio", "pais", spread_by="id_socio"
    ).select(
        "id_socio",
        "cnpj_basico",
        "razao_social",
        "snapshot_date",
        *_PARTNER_KEY,
        "data_entrada_sociedade",
        "qualificacao_socio_descricao",
        "pais_descricao",
    )


def partner_changes(partners: DataFrame) -> DataFrame:
    """Find the partners who joined or left each company between consecutive snapshots in which it has partners."""
    # The collected timeline stays small: about one snapshot date per month, regardless of the company's row count.
    snapshots = partners.select("cnpj_basico", "snapshot_date").distinct()
    timelines = snapshots.groupBy("cnpj_basico").agg(
        F.sort_array(F.collect_list("snapshot_date")).alias("timeline")
    )
    rows = join_dimensions(partners, ["cnpj_basico"], timelines, spread_by="id_socio")

    # Compare each row with both the previous and the next snapshot.
    position = F.array_position("timeline", F.col("snapshot_date")).cast("int")
    adjacent_dates = F.array(
        F.get("timeline", position - 2), F.get("timeline", position)
    )
    exploded = rows.withColumn("other_date", F.explode(adjacent_dates)).filter(
        "other_date IS NOT NULL"
    )
    is_later_snapshot = F.col("snapshot_date") > F.col("other_date")
    comparisons = exploded.groupBy(
        "cnpj_basico",
        F.greatest("snapshot_date", "other_date").alias("snapshot_date"),
        *_PARTNER_KEY,
        F.least("snapshot_date", "other_date").alias("previous_date"),
    )
    change_type = F.when(F.bool_and(is_later_snapshot), "joined").when(
        ~F.bool_or(is_later_snapshot), "left"
    )
    return comparisons.agg(change_type.alias("change_type")).filter(
        "change_type IS NOT NULL"
    )


def corporate_groups(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Assign each company to a group of companies connected by ownership or shared partners in any snapshot."""
    company_keys = companies.select("cnpj_basico")
    matched = join_dimensions(
        partners, ["cnpj_basico"], company_keys, spread_by="id_socio", how="left_semi"
    )
    links = Scratch(partners.sparkSession).keep(
        matched.select("cnpj_basico", *_PARTNER_KEY).distinct()
    )

    ownership = links.select(
        _owner_company_key().alias("a"), F.col("cnpj_basico").alias("b")
    ).filter("a IS NOT NULL")
    owner_edges = join_dimensions(
        ownership, ["a"], company_keys.toDF("a"), spread_by="b", how="left_semi"
    )
    people = links.filter(
        (F.col("identificador_socio") == PERSON_PARTNER)
        & (F.col("nome_socio_razao_social") != "")
    )
    person_edges = build_star_edges(
        people, "cnpj_basico", ["cnpj_cpf_socio", "nome_socio_razao_social"]
    )

    groups = connected_components(
        owner_edges.unionByName(person_edges)
    ).withColumnRenamed("node", "cnpj_basico")
    return company_keys.join(groups, "cnpj_basico", "left").selectExpr(
        "cnpj_basico",
        "coalesce(component, cnpj_basico) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def ultimate_parents(partners: DataFrame) -> DataFrame:
    """Return each owned company's current ultimate parents and the shortest path length to each."""
    owned = partners.filter(
        F.col("identificador_socio") == CORPORATE_PARTNER
    ).withColumn("owner", _owner_company_key())
    joined = join_dimensions(
        owned, ["cnpj_basico"], _latest_snapshot_dates(partners), spread_by="id_socio"
    )
    edges = joined.filter(_is_in_latest_snapshot()).selectExpr(
        "cnpj_basico AS node", "owner AS target"
    )
    return find_reachable_sinks(edges).selectExpr(
        "node AS cnpj_basico", "top AS parent_cnpj_basico", "depth"
    )
