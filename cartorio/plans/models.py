"""Models trained on the registry and its logs."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartorio.functions.dates import seconds_between
from cartorio.model.vocabulary import ACTIVE, CLOSED, SUCCEEDED
from cartorio.operators.joins import join_dimensions
from cartorio.operators.rows import union_all
from cartorio.session import run_in_parallel
from cartorio.sinks.scratch import Scratch

_NUM_FOLDS = 3

# Categorical features, used alongside age. All have low cardinality, so many rows share each combination.
_COMPANY_CATEGORIES = {
    "company_size": "porte_empresa",
    "legal_form": "natureza_juridica",
}
_CATEGORIES = _COMPANY_CATEGORIES | {
    "activity_division": "left(cnae_fiscal, 2)",
    "state": "upper(uf)",
    "unit_type": "identificador_matriz_filial",
    "has_email": "string(correio_eletronico IS NOT NULL)",
}
_NUM_HASH_FEATURES = 512

# Upper bound on the total training weight of a company's establishments. Without it, a large chain would dominate the
# coefficients for its company size and legal form.
_MAX_COMPANY_WEIGHT = 20
# Weight of an extra copy of each example with its company features blanked, so "unknown" is learned as the average.
_UNKNOWN_COMPANY_WEIGHT = 0.1

# The L2 penalty is a normal prior with this standard deviation on each category's log-odds, so more data weakens it.
_CATEGORY_PRIOR_SPREAD = 0.2
# Age features are scaled up so that they are effectively unregularized.
_AGE_SCALE = 20

# Scores are ranked within this many buckets to avoid a global sort in a single task.
_NUM_SCORE_BUCKETS = 10_000


def fit_load_time_model(run_files: DataFrame) -> DataFrame:
    """Fit a linear regression of load time on record count per file group, and forecast it for the largest file."""
    loads = run_files.filter(F.col("status") == SUCCEEDED)
    samples = loads.filter(
        "total_registros IS NOT NULL AND data_fim > data_inicio"
    ).select(
        "grupo_arquivo",
        (F.col("total_registros") / 1_000_000).alias("millions"),
        seconds_between(F.col("data_inicio"), F.col("data_fim"))
        .cast("double")
        .alias("seconds"),
    )
    slope = F.when(
        F.min("millions") < F.max("millions"), F.regr_slope("seconds", "millions")
    ).otherwise(0.0)
    intercept = F.avg("seconds") - slope * F.avg("millions")
    return samples.groupBy("grupo_arquivo").agg(
        F.count("*").alias("files"),
        intercept.alias("base_seconds"),
        slope.alias("seconds_per_million"),
        (intercept + slope * F.max("millions")).alias("forecast_seconds"),
    )


@dataclass(frozen=True)
class RiskScores:
    """Held-out ``scores`` and their ROC AUC, which is None unless both classes are present."""

    scores: DataFrame
    held_out_auc: float | None


def score_closure_risk(establishments: DataFrame, companies: DataFrame) -> RiskScores:
    """Return the ``label`` (1 if closed) and closure probability (``score``) of each active or closed establishment.

    Companies are hashed into folds, and each fold is scored by a logistic regression trained on the others, which
    prevents leakage within a company. Training uses counts aggregated by feature combination instead of raw rows.
    """
    spark = establishments.sparkSession
    labelled = establishments.filter(F.col("situacao_cadastral").isin(ACTIVE, CLOSED))
    units = labelled.groupBy("cnpj_basico").agg(F.count("*").alias("units"))
    company_features = units.join(
        companies.select("cnpj_basico", *_COMPANY_CATEGORIES.values()),
        "cnpj_basico",
        "left",
    )
    examples = join_dimensions(
        labelled, ["cnpj_basico"], company_features, spread_by="cnpj_completo"
    ).selectExpr(
        "cnpj_completo",
        f"int(situacao_cadastral = '{CLOSED}') AS label",
        f"int(pmod(xxhash64(cnpj_basico), {_NUM_FOLDS})) AS fold",
        f"{_MAX_COMPANY_WEIGHT} / ({_MAX_COMPANY_WEIGHT} + units - 1) AS weight",
        "year(data_inicio_atividade) * 12 + month(data_inicio_atividade) AS month_opened",
        *[f"coalesce({expr}, '') AS {name}" for name, expr in _CATEGORIES.items()],
    )
    with Scratch(spark) as scratch:
        examples = scratch.keep(examples, "fold")
        counts = examples.groupBy("fold", "month_opened", *_CATEGORIES).agg(
            F.count("*").alias("establishments"),
            F.sum("weight").alias("rows"),
            F.sum(F.col("label") * F.col("weight")).alias("closed"),
        )
        counts = scratch.keep(counts)
        folds = run_in_parallel(
            spark,
            *[
                partial(_score_fold, examples, counts, fold)
                for fold in range(_NUM_FOLDS)
            ],
        )
        scores = Scratch(spark).keep(union_all(folds))
    return RiskScores(scores, area_under_roc(scores))


def _score_fold(examples: DataFrame, counts: DataFrame, fold: int) -> DataFrame:
    held_out = examples.filter(F.col("fold") == fold)
    training = counts.filter(F.col("fold") != fold)
    # Age is relative to the most recent openings; using a high quantile excludes placeholder dates in the future.
    totals = training.selectExpr(
        "sum(rows)", "sum(closed)", "percentile(month_opened, 0.995, ceil(rows))"
    )
    rows, closed, as_of_month = totals.first()
    if not closed or math.isclose(closed, rows):
        return held_out.select(
            "cnpj_completo",
            "label",
            F.lit(min(closed / rows, 1.0) if rows else 0.5).alias("score"),
        )
    regression = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="varying_features",
        labelCol="share_closed",
        weightCol="rows",
        predictionCol="score",
        regParam=1 / (_CATEGORY_PRIOR_SPREAD**2 * closed * (1 - closed / rows)),
        tol=1e-4,
    )
    training = training.withColumn("share_closed", F.expr("least(closed / rows, 1)"))
    unknown_company = dict.fromkeys(_COMPANY_CATEGORIES, F.lit("")) | {
        "rows": F.col("rows") * _UNKNOWN_COMPANY_WEIGHT
    }
    features = _with_features(
        training.unionByName(training.withColumns(unknown_company)), as_of_month
    ).cache()
    try:
        # Constant features, such as unused hash buckets, would make the solver fall back to an inexact method.
        selector = VarianceThresholdSelector(outputCol="varying_features")
        model = Pipeline(stages=[selector, regression]).fit(features)
    finally:
        features.unpersist()
    # Chain establishments are not down-weighted in the mean score, so calibrate the odds to match the closure rate.
    predictions = model.transform(_with_features(counts, as_of_month))
    mean_score = predictions.selectExpr(
        "sum(score * establishments) / sum(establishments)"
    ).first()[0]
    positive_mass = F.col("score") * closed * (1 - mean_score)
    negative_mass = (1 - F.col("score")) * (rows - closed) * mean_score
    scored = model.transform(_with_features(held_out, as_of_month))
    return scored.select(
        "cnpj_completo",
        "label",
        (positive_mass / (positive_mass + negative_mass)).alias("score"),
    )


def _with_features(df: DataFrame, as_of_month: float | None) -> DataFrame:
    age_years = F.greatest(F.lit(as_of_month) - F.col("month_opened"), F.lit(0.0)) / 12
    age_features = {
        "log_age": F.log1p(age_years),
        "age_up_to_25_years": F.least(age_years / 25, F.lit(1.0)),
    }
    df = df.withColumns(
        {name: feature * _AGE_SCALE for name, feature in age_features.items()}
    )
    hasher = FeatureHasher(
        inputCols=list(_CATEGORIES),
        outputCol="categories",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*age_features, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df)).drop("categories")


def area_under_roc(scores: DataFrame) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    score_counts = scores.groupBy("score").agg(
        F.sum("label").cast("double").alias("positives"),
        F.sum(1 - F.col("label")).alias("negatives"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts = score_counts.withColumn(
        "range", F.floor(F.col("score") * _NUM_SCORE_BUCKETS)
    )
    lower_negatives_in_bucket = (
        F.sum(negatives).over(Window.partitionBy("range").orderBy("score"))
        - negatives / 2
    )
    buckets = score_counts.withColumn(
        "wins", positives * lower_negatives_in_bucket
    ).groupBy("range")
    buckets = buckets.agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    )
    negatives_in_lower_buckets = (
        F.sum(negatives).over(Window.orderBy("range")) - negatives
    )
    pair_counts = buckets.withColumn(
        "wins", F.col("wins") + positives * negatives_in_lower_buckets
    )
    return pair_counts.selectExpr(
        "try_divide(sum(wins), sum(positives) * sum(negatives))"
    ).first()[0]
