"""Ingestion step 3: merge incoming rows with stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartorio.model.tables import FILE_KEY, STORED_POSITION
from cartorio.operators.joins import join_dimensions
from cartorio.operators.rows import union_all
from cartorio.operators.sizing import fits_broadcast

# Values of the ``action`` column, which records what the last write did to a row.
INSERTED = "inserted"
UPDATED = "updated"
PROTECTED = "protected"
UNTOUCHED = "untouched"
STREAMED = "streamed"
RESTORED = "restored"

# Batches up to this size on disk are broadcast to avoid shuffling the target table.
_SMALL_BATCH_BYTES = 16 << 20

# Partners are delivered and replaced as a complete list per company and snapshot.
PARTNER_LIST_KEY = ("snapshot_date", "cnpj_basico")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    Spark applies the limit of one row per key both before and after the shuffle, so a key with millions of
    duplicates shuffles only one row per task.
    """
    latest_first = Window.partitionBy(*key).orderBy(
        *[F.desc(name) for name in order_by]
    )
    return (
        df.withColumn("_rank", F.row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def merge_latest_per_key(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply :func:`get_latest_per_key` to the union of stored and incoming rows.

    Stored keys must be unique. If the incoming batch is small, only rows with its keys are ranked.
    """
    if not fits_broadcast(incoming, _SMALL_BATCH_BYTES):
        return get_latest_per_key(stored.unionByName(incoming), key, order_by)
    matched, unmatched = _split_by_keys(stored, incoming, key)
    return unmatched.unionByName(
        get_latest_per_key(matched.unionByName(incoming), key, order_by)
    )


def _split_by_keys(
    stored: DataFrame, small_batch: DataFrame, key: Sequence[str]
) -> list[DataFrame]:
    """Split stored rows into those with and without a matching key in ``small_batch``, whose keys are broadcast."""
    return [
        stored.join(F.broadcast(small_batch.select(*key)), list(key), how)
        for how in ("left_semi", "left_anti")
    ]


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    *,
    newest_wins: bool = False,
    is_written: bool = False,
) -> DataFrame:
    """Upsert the latest incoming row per key into the stored rows, recording the outcome in an ``action`` column.

    Updates replace the whole row, so nulls overwrite values. With ``newest_wins``, a stored row from a later snapshot
    is kept. Each side is shuffled once, since deduplication leaves the incoming rows partitioned and sorted for the
    join. If the incoming batch is small and already on disk (``is_written``), stored rows are not shuffled at all.
    """
    value_columns = [name for name in stored.columns if name not in (*key, "action")]
    struct_expr = f"struct({', '.join(value_columns)})"
    old = stored.selectExpr(*key, f"{struct_expr} AS old")
    new = get_latest_per_key(incoming, key, STORED_POSITION).selectExpr(
        *key, f"{struct_expr} AS new"
    )
    if is_written and fits_broadcast(incoming, _SMALL_BATCH_BYTES):
        # Stored keys are unique, so the matched rows cannot outnumber the incoming rows.
        matched, unmatched = _split_by_keys(old, incoming, key)
        joined = new.join(F.broadcast(matched), list(key), "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    else:
        joined = old.join(new, list(key), "full")
    action = (
        F.when(F.isnull("new"), UNTOUCHED)
        .when(F.isnull("old"), INSERTED)
        .when(
            F.lit(newest_wins)
            & (F.col("old.snapshot_date") > F.col("new.snapshot_date")),
            PROTECTED,
        )
        .otherwise(UPDATED)
    )
    merged_values = F.when(
        F.col("action").isin(INSERTED, UPDATED), F.col("new")
    ).otherwise(F.col("old"))
    merged = joined.withColumn("action", action).withColumn("survivor", merged_values)
    return merged.select(*key, "survivor.*", "action")


def partners_not_replaced(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored partner rows whose (snapshot, company) key is absent from the incoming rows."""
    incoming_keys = incoming.select(*PARTNER_LIST_KEY).distinct()
    return join_dimensions(
        stored, PARTNER_LIST_KEY, incoming_keys, spread_by="id_socio", how="left_anti"
    )


def partners_not_superseded(
    stored: DataFrame, incoming: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Like :func:`partners_not_replaced`, for an incoming batch that excludes already ``loaded`` files.

    Rows known to come from those files are kept. Otherwise, a company whose partners span two files would lose the
    partners from the file that was loaded first.
    """
    loaded_files = loaded.selectExpr(
        "snapshot_date", "nome_arquivo AS source_file", "true AS is_loaded"
    )
    flagged = join_dimensions(
        stored, ["snapshot_date", "source_file"], loaded_files, spread_by="id_socio"
    )
    unmatched = partners_not_replaced(flagged.filter("is_loaded IS NULL"), incoming)
    return unmatched.unionByName(flagged.filter("is_loaded")).drop("is_loaded")


def find_partially_loaded_partner_lists(
    staged: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Return the full staged partner lists that have any row outside the ``loaded`` files, adding an ``action``."""
    loaded_files = loaded.selectExpr(
        "snapshot_date", "nome_arquivo AS file_name", f"'{RESTORED}' AS action"
    )
    flagged = join_dimensions(
        staged, FILE_KEY, loaded_files, spread_by="line_no"
    ).fillna({"action": INSERTED})
    incomplete_keys = (
        flagged.filter(F.col("action") == INSERTED).select(*PARTNER_LIST_KEY).distinct()
    )
    return join_dimensions(
        flagged, PARTNER_LIST_KEY, incomplete_keys, spread_by="line_no", how="left_semi"
    )


def merge_streamed_partners(stored: DataFrame, streamed: DataFrame) -> DataFrame:
    """Merge streamed partner rows, replacing matching stored rows unless those were also streamed."""
    was_streamed = F.col("action").eqNullSafe(STREAMED)
    unmatched = partners_not_replaced(stored.filter(~was_streamed), streamed)
    return union_all([unmatched, stored.filter(was_streamed), streamed])
