"""Dry-run reports of how loading the pending records would change the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartorio.model.layouts import PARTNER_LAYOUT, Layout, get_groups
from cartorio.model.tables import FILE_KEY, SOURCE_POSITION
from cartorio.operators.merging import PARTNER_LIST_KEY, get_latest_per_key
from cartorio.operators.parsing import filter_by_groups
from cartorio.operators.rows import union_all
from cartorio.operators.staging import validate_records, stage_records


def count_upsert_changes(
    records: DataFrame, tables: Mapping[Layout, DataFrame]
) -> DataFrame:
    """Count staged rows, inserted keys and updated keys per file, as if the files were loaded sequentially."""
    key = ["grupo", "key_value"]
    incoming = (
        validate_records(records, get_groups(tables))
        .filter("reason IS NULL")
        .groupBy(*key, *FILE_KEY)
        .count()
    )
    existing = union_all(
        df.select(F.lit(*layout.groups), *layout.key).toDF(*key)
        for layout, df in tables.items()
    )
    # Each key has at most one row per file here. Its existing row has a null snapshot date, so it sorts first.
    is_first = F.row_number().over(Window.partitionBy(*key).orderBy(*FILE_KEY)) == 1
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .withColumn("is_first", is_first)
        .filter("file_name IS NOT NULL")
        .groupBy(*FILE_KEY, "grupo")
        .agg(
            F.sum("count").alias("staged"),
            F.count_if("is_first").alias("inserted"),
            F.count_if(~F.col("is_first")).alias("updated"),
        )
    )


def count_partner_replacements(records: DataFrame, partners: DataFrame) -> DataFrame:
    """Count companies with incoming partners, and partner rows deleted, kept and inserted, per snapshot."""
    staged = validate_records(records, PARTNER_LAYOUT.groups).filter("reason IS NULL")
    incoming = staged.selectExpr(
        "snapshot_date", "key_value AS cnpj_basico", "1 AS incoming", "0 AS stored"
    )
    rows = incoming.unionByName(
        partners.selectExpr(*PARTNER_LIST_KEY, "0 AS incoming", "1 AS stored")
    )
    counts = rows.groupBy(*PARTNER_LIST_KEY).agg(
        F.sum("incoming").alias("incoming"), F.sum("stored").alias("stored")
    )
    has_incoming = F.col("incoming") > 0
    totals = counts.groupBy("snapshot_date").agg(
        F.count_if(has_incoming).alias("companies"),
        F.sum(F.when(has_incoming, F.col("stored")).otherwise(0)).alias("deleted"),
        F.sum(F.when(has_incoming, 0).otherwise(F.col("stored"))).alias("kept"),
        F.sum("incoming").alias("inserted"),
    )
    return totals.withColumn("rows_after", F.col("kept") + F.col("inserted"))


def stage_latest_snapshot(records: DataFrame, layout: Layout) -> DataFrame:
    """Return the staged rows of the latest snapshot that has any. The search stops at the first valid record."""
    staged = stage_records(records, layout)
    snapshots = (
        filter_by_groups(records, layout.groups)
        .select("snapshot_date")
        .distinct()
        .collect()
    )
    for (snapshot_date,) in sorted(snapshots, reverse=True):
        snapshot_rows = staged.filter(F.col("snapshot_date") == snapshot_date)
        if not snapshot_rows.isEmpty():
            return snapshot_rows
    return staged


def build_change_feed(
    records: DataFrame, target: DataFrame, layout: Layout, include: Sequence[str] = ()
) -> DataFrame:
    """Build a change feed of the keys that are 'new', 'changed' or 'absent' in the latest snapshot.

    ``changed_columns`` lists the columns that differ. Each column in ``include`` is also returned as ``old_<name>``
    and ``new_<name>``.
    """
    row_struct = f"struct({', '.join(layout.names)})"
    incoming = get_latest_per_key(
        stage_latest_snapshot(records, layout), layout.key, SOURCE_POSITION
    )
    old = target.selectExpr(*layout.key, f"{row_struct} AS old")
    new = incoming.selectExpr(*layout.key, f"{row_struct} AS new")
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in layout.names
    )
    return (
        old.join(new, list(layout.key), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *layout.key,
            "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'absent' ELSE 'changed' END AS change_type",
            f"if(old IS NULL OR new IS NULL, array(), array_compact(array({diff_exprs}))) AS changed_columns",
            *[
                f"{side}.{name} AS {side}_{name}"
                for name in include
                for side in ("old", "new")
            ],
        )
    )
