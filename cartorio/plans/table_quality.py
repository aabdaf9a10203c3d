"""Data quality checks for the stored tables and logs, covering the constraints that Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.functions.codes import pad_company_key, literal_map
from cartorio.functions.text import matches
from cartorio.model.constraints import CONSTRAINTS
from cartorio.model.tables import COMPANIES, ESTABLISHMENTS, TAX_OPTIONS, Table
from cartorio.model.vocabulary import (
    ACTIVE,
    CLOSED,
    CODE_GROUP_BY_COLUMN,
    COMPANY_SIZES,
    FILE_STATUSES,
    HEAD_OFFICE,
    REGISTRATION_STATUSES,
    RUN_STATUSES,
    RUNNING,
    SUCCEEDED,
    UNIT_TYPES,
    UNKNOWN_UNIT_TYPE,
)
from cartorio.operators.joins import join_dimensions
from cartorio.operators.rows import conform_to_schema, union_all
from cartorio.plans.view import establishment_view

_CNPJ_LENGTH = 14


def view_quality_gate(
    establishments: DataFrame, companies: DataFrame, tax_options: DataFrame
) -> DataFrame:
    """Validate the wide view in one pass, returning an ``observed`` row count and a ``passed`` flag per check."""
    status = F.col("situacao_cadastral")
    presence_checks = {"has_rows": F.lit(True), "has_sp": F.col("uf") == "SP"}
    violation_checks = {
        "key_length": F.length("cnpj_completo") != _CNPJ_LENGTH,
        "key_mask": ~matches(
            F.col("cnpj_formatado"), r"\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}"
        ),
        "known_status": ~status.isin(*REGISTRATION_STATUSES),
        "unit_type": ~F.col("tipo_unidade").isin(
            *UNIT_TYPES.values(), UNKNOWN_UNIT_TYPE
        ),
        "status_decoded": status.isNotNull() & F.isnull("situacao_cadastral_descricao"),
        "company_name": F.coalesce("razao_social", F.lit("")) == "",
        "snapshot_filled": F.isnull("snapshot_date"),
    }
    checks = (
        presence_checks
        | violation_checks
        | {"without_tax_option": F.isnull("opcao_pelo_simples")}
    )
    columns = """
        cnpj_completo cnpj_formatado uf situacao_cadastral situacao_cadastral_descricao tipo_unidade razao_social
        opcao_pelo_simples snapshot_date
    """.split()
    view = establishment_view(establishments, companies, tax_options, columns=columns)
    counts = view.agg(
        *[F.count_if(condition).alias(name) for name, condition in checks.items()]
    )
    name = F.col("check_name")
    observed = F.col("observed")
    passed = F.when(name.isin(*presence_checks), observed > 0).when(
        name.isin(*violation_checks), observed == 0
    )
    return counts.unpivot([], list(checks), "check_name", "observed").withColumn(
        "passed", passed.otherwise(True)
    )


def count_constraint_violations(
    tables: Mapping[Table, DataFrame], name_prefix: str = ""
) -> DataFrame:
    """Count the rows that violate each declared constraint of the given data and log tables.

    ``constraint_name`` is 'required', 'width' or 'allowed' for a column, and 'unique' for a key, where every row with
    a duplicate key is counted. As in a database, nulls only violate 'required'.
    """
    reports = []
    for table, df in tables.items():
        constraints = CONSTRAINTS[table]
        violation_checks = {
            f"required:{name}": F.isnull(name) for name in constraints.required
        }
        for name, width in constraints.widths.items():
            max_length = (
                literal_map(width, "int")[F.col("grupo")]
                if isinstance(width, Mapping)
                else width
            )
            violation_checks[f"width:{name}"] = F.length(name) > max_length
        violation_checks |= {
            f"allowed:{name}": ~F.col(name).isin(*values)
            for name, values in constraints.allowed.items()
        }
        counts = df.agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in violation_checks.items()
            ]
        )
        report = counts.unpivot([], list(violation_checks), "check", "violations")
        for key in constraints.unique:
            duplicates = (
                df.dropna(subset=list(key)).groupBy(*key).count().filter("count > 1")
            )
            report = report.union(
                duplicates.selectExpr(
                    f"'unique:{','.join(key)}'", "coalesce(sum(count), 0)"
                )
            )
        reports.append(report.withColumn("table_name", F.lit(name_prefix + table.name)))
    return union_all(reports).selectExpr(
        "table_name",
        "split_part(check, ':', 1) AS constraint_name",
        "split_part(check, ':', 2) AS column_name",
        "violations",
    )


def find_unknown_codes(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Find codes missing from the view's static label mappings, with the row count and minimum key for each."""

    def unpivot_unknown_codes(
        df: DataFrame, key: str, labels_by_column: Mapping[str, Mapping]
    ) -> DataFrame:
        unknown_codes = [
            F.when(~F.col(name).isin(*labels), F.col(name)).alias(name)
            for name, labels in labels_by_column.items()
        ]
        return df.select(F.col(key).alias("key"), *unknown_codes).unpivot(
            "key", list(labels_by_column), "column_name", "code"
        )

    establishment_labels = {
        "situacao_cadastral": REGISTRATION_STATUSES,
        "identificador_matriz_filial": UNIT_TYPES,
    }
    return (
        unpivot_unknown_codes(establishments, "cnpj_completo", establishment_labels)
        .unionByName(
            unpivot_unknown_codes(
                companies, "cnpj_basico", {"porte_empresa": COMPANY_SIZES}
            )
        )
        .filter("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(F.count("*").alias("row_count"), F.min("key").alias("example_key"))
    )


def find_orphan_codes(tables: Mapping[Table, DataFrame], codes: DataFrame) -> DataFrame:
    """Find codes missing from their lookup table. Each table is scanned once, and only distinct codes are joined."""
    code_counts = union_all(
        df.unpivot(
            [],
            [name for name in table.columns if name in CODE_GROUP_BY_COLUMN],
            "column_name",
            "codigo",
        )
        .filter("codigo IS NOT NULL")
        .groupBy(F.lit(table.name).alias("table_name"), "column_name", "codigo")
        .agg(F.count("*").alias("row_count"))
        for table, df in tables.items()
    )
    with_code_group = code_counts.withColumn(
        "grupo", literal_map(CODE_GROUP_BY_COLUMN)[F.col("column_name")]
    )
    return with_code_group.join(codes, ["grupo", "codigo"], "left_anti").select(
        *code_counts.columns
    )


def find_orphan_company_keys(
    companies: DataFrame,
    establishments: DataFrame,
    partners: DataFrame,
    tax_options: DataFrame,
) -> DataFrame:
    """Find foreign keys missing from the company table, and flag those that would match after zero-padding."""
    child_tables = {
        "establishments": establishments,
        "partner_rows": partners,
        "tax_rows": tax_options,
    }
    references = union_all(
        df.select("cnpj_basico", F.lit(name).alias("used_by"))
        for name, df in child_tables.items()
    )
    counts = references.groupBy("cnpj_basico").agg(
        *[F.count_if(F.col("used_by") == name).alias(name) for name in child_tables]
    )
    orphans = counts.join(companies, "cnpj_basico", "left_anti").withColumn(
        "padded", pad_company_key(F.col("cnpj_basico"))
    )
    leading_zero_companies = companies.filter("cnpj_basico LIKE '0%'")
    padded_keys = leading_zero_companies.selectExpr(
        "cnpj_basico AS padded", "true AS fixable_by_padding"
    )
    return (
        orphans.join(padded_keys, "padded", "left")
        .drop("padded")
        .fillna({"fixable_by_padding": False})
    )


def audit_head_offices(establishments: DataFrame) -> DataFrame:
    """Find companies with inconsistent establishments, which make head office counts differ from company counts.

    ``finding`` is 'no_head_office', 'several_head_offices' or 'closed_with_active_branch'. Companies are
    identified by their zero-padded key.
    """
    is_head_office = F.col("identificador_matriz_filial").eqNullSafe(HEAD_OFFICE)
    status = F.col("situacao_cadastral")
    head_office_count = F.count_if(is_head_office)
    active_branch_count = F.count_if(~is_head_office & (status == ACTIVE))
    finding = (
        F.when(head_office_count == 0, "no_head_office")
        .when(head_office_count > 1, "several_head_offices")
        .when(
            F.bool_or(is_head_office & (status == CLOSED)) & (active_branch_count > 0),
            "closed_with_active_branch",
        )
    )
    companies = establishments.groupBy(
        pad_company_key(F.col("cnpj_basico")).alias("cnpj_basico")
    ).agg(
        finding.alias("finding"),
        F.count("*").alias("establishments"),
        head_office_count.alias("head_offices"),
        active_branch_count.alias("active_branches"),
    )
    return companies.filter("finding IS NOT NULL")


def find_stale_rows(
    companies: DataFrame,
    establishments: DataFrame,
    tax_options: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Find stored rows absent from the latest successful snapshot. Upserts do not delete these rows."""
    cutoff = (
        runs.filter(F.col("status") == SUCCEEDED)
        .select(F.max("snapshot_date"))
        .scalar()
    )
    stored_keys = union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.col(*table.key).alias("key_value"),
            "snapshot_date",
        )
        for table, df in (
            (COMPANIES, companies),
            (ESTABLISHMENTS, establishments),
            (TAX_OPTIONS, tax_options),
        )
    )
    return stored_keys.filter(F.col("snapshot_date") < cutoff).withColumn(
        "days_behind", F.date_diff(cutoff, "snapshot_date")
    )


def audit_run_logs(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Find log rows with an unknown status, concurrent runs of the same snapshot, and orphaned file rows."""
    status = F.col("status")
    running = runs.filter(status == RUNNING)
    concurrent_run_counts = running.groupBy("snapshot_date").count().filter("count > 1")
    run_ids = runs.select("id_execucao")
    violations = {
        "run_status": runs.filter(~status.isin(*RUN_STATUSES)),
        "concurrent_run": join_dimensions(
            running,
            ["snapshot_date"],
            concurrent_run_counts,
            spread_by="id_execucao",
            how="left_semi",
        ),
        "file_status": run_files.filter(~status.isin(*FILE_STATUSES)),
        "orphan_file": join_dimensions(
            run_files, ["id_execucao"], run_ids, spread_by="id_arquivo", how="left_anti"
        ),
    }
    schema = dict(
        rule="string", id_execucao="bigint", id_arquivo="bigint", status="string"
    )
    return union_all(
        conform_to_schema(df.withColumn("rule", F.lit(rule)), schema)
        for rule, df in violations.items()
    )
