"""Pre-load data quality checks for delivered records and archives."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartorio.functions.codes import literal_map
from cartorio.functions.dates import (
    compact_date,
    compact_or_iso_date,
    format_compact_date,
)
from cartorio.functions.names import file_group, member_group
from cartorio.functions.numbers import total
from cartorio.functions.text import has_control_characters, is_null_word, strip
from cartorio.model.layouts import (
    DATE,
    GROUPS,
    LAYOUTS,
    get_fields,
    get_groups,
    layout_of,
)
from cartorio.model.tables import FILE_KEY
from cartorio.operators.joins import join_dimensions
from cartorio.operators.parsing import (
    BAD_QUOTING,
    BLANK,
    SHORT,
    TOO_LONG,
    check_records,
    is_invalid,
    is_parsed,
    is_valid,
    parse_records,
)
from cartorio.operators.staging import is_rejected, validate_records, with_staged_values
from cartorio.sinks.scratch import Scratch
from cartorio.sources.archives import inspect_archives


def route_members(archives: DataFrame) -> DataFrame:
    """List the members of valid archives, infer each one's group from its name, and check it against the archive's."""
    members = inspect_archives(archives, "archive_id").select(
        "*", F.posexplode("members").alias("index", "member")
    )
    routed = members.select(
        "archive_id",
        (F.col("index") + 1).alias("member_no"),
        "member",
        member_group("member").alias("detected_group"),
        file_group("file_name").alias("archive_group"),
    )
    return routed.withColumn("agrees", F.equal_null("detected_group", "archive_group"))


def profile_file_quality(records: DataFrame) -> DataFrame:
    """Count total, blank, malformed, short, missing-key and valid records for each file of a known group."""
    outcome = F.col("outcome")
    return (
        check_records(records, GROUPS)
        .groupBy(*FILE_KEY, "grupo")
        .agg(
            F.count("*").alias("records"),
            F.count_if(outcome == BLANK).alias("rows_blank"),
            F.count_if(outcome.isin(BAD_QUOTING, TOO_LONG)).alias("rows_malformed"),
            F.count_if(outcome == SHORT).alias("rows_short"),
            F.count_if(is_invalid()).alias("rows_invalid"),
            F.count_if(is_valid()).alias("rows_written"),
        )
    )


def profile_field_cleaning(records: DataFrame) -> DataFrame:
    """Report max length and how many values cleaning would trim, nullify, sanitize or truncate per group and column."""
    parsed = parse_records(records, trim=False).filter(is_parsed())
    values = parsed.select(
        "grupo", "tidy", F.posexplode_outer("fields").alias("position", "delivered")
    )
    maybe_dirty = ~F.col("tidy")
    value = F.col("value")
    values = values.withColumn(
        "value",
        F.when(maybe_dirty, strip(F.col("delivered"))).otherwise(F.col("delivered")),
    )
    # Pre-aggregate by length so that only a few thousand rows are compared with the declared width.
    length_counts = values.groupBy(
        "grupo", "position", F.coalesce(F.length(value), F.lit(0)).alias("length")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(maybe_dirty & (value != F.col("delivered"))).alias("padded"),
        F.count_if(maybe_dirty & is_null_word(value)).alias("null_words"),
        F.count_if(maybe_dirty & has_control_characters(value)).alias("control_chars"),
    )
    schemas = {
        group: [
            {"name": field.name, "width": field.width} for field in get_fields(group)
        ]
        for group in GROUPS
    }
    field = literal_map(schemas, "array<struct<name: string, width: int>>")[
        F.col("grupo")
    ][F.col("position")]
    length, count = F.col("length"), F.col("records")
    return length_counts.groupBy("grupo", field["name"].alias("column_name")).agg(
        F.sum(count).alias("records"),
        F.sum("padded").alias("padded"),
        F.sum(F.when(length == 0, count).otherwise(0)).alias("empty"),
        F.sum("null_words").alias("null_words"),
        F.sum("control_chars").alias("control_chars"),
        F.sum(F.when(length > field["width"], count).otherwise(0)).alias("over_width"),
        F.max(length).alias("max_length"),
    )


def audit_date_rules(records: DataFrame) -> DataFrame:
    """Show each distinct raw date as written to processed files, as loaded, and as parsed if ISO were accepted too."""
    date_groups = get_groups(layout for layout in LAYOUTS if layout.names_of(DATE))
    positions = {
        group: [
            index
            for index, field in enumerate(layout_of(group).fields)
            if field.type == DATE
        ]
        for group in date_groups
    }
    parsed = parse_records(records, date_groups).filter(is_parsed())
    dates = parsed.select(
        "fields",
        F.explode(literal_map(positions, "array<int>")[F.col("grupo")]).alias(
            "position"
        ),
    )
    values = dates.groupBy(F.expr("coalesce(fields[position], '') AS raw_value")).agg(
        F.count("*").alias("occurrences")
    )
    rules = {
        "formatted": format_compact_date,
        "loaded_date": compact_date,
        "strict_date": compact_or_iso_date,
    }
    return values.withColumns(
        {name: rule(F.col("raw_value")) for name, rule in rules.items()}
    )


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return each snapshot's duplicate keys, their record, file and variant counts, and the record that is kept.

    Duplicates are detected on the key columns alone. Only the matching records are then fully staged and compared.
    """
    key = ["snapshot_date", "grupo", "key_value"]
    groups = get_groups(layout for layout in LAYOUTS if layout.key)
    scratch = Scratch(records.sparkSession)
    valid_records = validate_records(records, groups).filter("reason IS NULL")
    valid_records = scratch.keep(
        valid_records.select(*key, "record_id", "file_name", "line_no", "record_text")
    )
    duplicate_keys = scratch.keep(
        valid_records.groupBy(*key).count().filter("count > 1").select(*key)
    )
    duplicate_records = join_dimensions(
        valid_records, key, duplicate_keys, spread_by="record_id", how="left_semi"
    )
    return (
        with_staged_values(duplicate_records, groups)
        .groupBy(*key)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct("staged_values").alias("variants"),
            F.max_by("record_id", F.struct("file_name", "line_no", "record_id")).alias(
                "kept_record_id"
            ),
        )
    )


def detect_delivery_drift(records: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Compare each group's delivery with the previous one to catch truncated or corrupt snapshots before loading.

    The registry changes little from month to month, so ``is_suspicious`` is set if the valid record count drops, or
    the rejection rate rises, by more than ``tolerance``. Once delivered, a group is expected in every later snapshot
    and is treated as empty if it is missing.
    """
    deliveries = (
        validate_records(records, GROUPS)
        .groupBy("grupo", *FILE_KEY)
        .agg(
            F.count_if(F.isnull("reason")).alias("loadable"),
            F.count_if(is_rejected()).alias("refused"),
        )
        .groupBy("grupo", "snapshot_date")
        .agg(
            F.count("*").alias("files"),
            F.sum("loadable").alias("loadable"),
            F.sum("refused").alias("refused"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per snapshot and group.
    forward_window = Window.orderBy("snapshot_date").rangeBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    expected = deliveries.withColumn(
        "due", F.collect_set("snapshot_date").over(forward_window)
    )
    expected = expected.withColumn("due", F.explode("due"))
    is_delivered = F.col("due") == F.col("snapshot_date")
    counts = [
        total(F.when(is_delivered, F.col(name))).alias(name)
        for name in ("files", "loadable", "refused")
    ]
    deliveries = (
        expected.groupBy("grupo", F.col("due").alias("snapshot_date"))
        .agg(*counts)
        .withColumn(
            "refused_share",
            F.try_divide("refused", F.col("refused") + F.col("loadable")),
        )
    )

    def previous(column: str) -> Column:
        return F.lag(column).over(Window.partitionBy("grupo").orderBy("snapshot_date"))

    growth = F.try_divide(
        F.col("loadable") - previous("loadable"), previous("loadable")
    )
    is_degraded = (growth < -tolerance) | (
        F.col("refused_share") - previous("refused_share") > tolerance
    )
    is_degraded |= F.col("files") == 0
    return deliveries.withColumns(
        {
            "previous_date": previous("snapshot_date"),
            "growth": growth,
            "is_suspicious": is_degraded.eqNullSafe(True),
        }
    )
