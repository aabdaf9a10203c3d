"""Approximate statistics from HLL and KLL sketches, which use little memory per group regardless of row count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.model.layouts import AMOUNT
from cartorio.model.vocabulary import ACTIVE
from cartorio.operators.rows import union_all

# 2^12 buckets: distinct counts are nearly exact up to a few hundred, with a standard error of 1.6% above that.
_DISTINCT_SKETCH_BITS = 12

# Keeps the quantile rank error within about 0.1% of the group size.
_QUANTILE_SKETCH_SIZE = 4096

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _distinct_sketch(column: str) -> str:
    """Build SQL for an HLL sketch of non-null values, hashed first to support all types and empty strings."""
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_DISTINCT_SKETCH_BITS})"


def column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count, max length and approximate distinct count in one pass per table."""

    def build_stats_sql(name: str, sql_type: str) -> str:
        max_length = (
            f"max(length({name}))" if sql_type == "string" else "CAST(NULL AS int)"
        )
        return f"""struct(
            '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
            {max_length} AS max_length, hll_sketch_estimate({_distinct_sketch(name)}) AS distinct_estimate)"""

    return union_all(
        df.selectExpr(
            f"array({', '.join(build_stats_sql(*column) for column in df.dtypes)}) AS columns"
        ).select(F.lit(name).alias("table_name"), F.inline("columns"))
        for name, df in tables.items()
    )


def companies_by_region(establishments: DataFrame) -> DataFrame:
    """Count active establishments and estimate their distinct companies per municipality, per state and nationwide.

    Sketches are built once per municipality, then merged for the higher rollup levels.
    """
    municipalities = (
        establishments.filter(F.col("situacao_cadastral") == ACTIVE)
        .groupBy("uf", "municipio")
        .agg(
            F.count("*").alias("rows"),
            F.expr(_distinct_sketch("cnpj_basico")).alias("sketch"),
        )
    )
    level = (
        F.when(F.grouping("uf") == 1, "all")
        .when(F.grouping("municipio") == 1, "state")
        .otherwise("town")
    )
    regions = municipalities.rollup("uf", "municipio").agg(
        level.alias("level"),
        F.sum("rows").alias("establishments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("companies_estimate"),
    )
    return regions.select(
        "level", "uf", "municipio", "establishments", "companies_estimate"
    )


def capital_quantiles(companies: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of declared capital per legal form. Each is an observed value.

    Amounts are sketched as integer cents: ``percentile_approx`` uses floating point and loses precision on large ones.
    """
    cents = (F.col("capital_social") * 100).cast("bigint")
    sketches = (
        companies.filter("capital_social IS NOT NULL")
        .groupBy("natureza_juridica")
        .agg(
            F.count("*").alias("companies"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(19,0)"
            )
            / 100
        ).cast(AMOUNT)
        for name, rank in _QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")
