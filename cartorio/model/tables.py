"""Schemas of all tables that the library reads or writes."""

from dataclasses import dataclass, field

from cartorio.model.layouts import (
    CODE_LAYOUT,
    COMPANY_LAYOUT,
    ESTABLISHMENT_LAYOUT,
    PARTNER_LAYOUT,
    TAX_OPTION_LAYOUT,
    Layout,
)

# A source file is identified by snapshot date and file name; a record is identified by its file and line number.
FILE_KEY = ("snapshot_date", "file_name")
SOURCE_POSITION = (*FILE_KEY, "line_no")

# The source position as recorded on a stored row. File and line are null for rows imported from elsewhere.
STORED_POSITION = ("snapshot_date", "source_file", "source_line")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns and their SQL types.

    ``bookkeeping`` holds metadata columns that are stored for later merges but hidden from readers. ``serial`` names
    a surrogate key column whose null values are replaced with new unique ids on write.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    bookkeeping: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    serial: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | self.bookkeeping


def to_ddl(columns: dict[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def _build_table_columns(layout: Layout, **leading_columns: str) -> dict[str, str]:
    source_columns = {
        source_field.name: source_field.type for source_field in layout.fields
    }
    return (
        leading_columns
        | source_columns
        | dict(snapshot_date="date", data_carga="timestamp_ntz")
    )


# Row lineage: the source file and line, and the action applied by the last write.
_LINEAGE_COLUMNS = dict(source_file="string", source_line="bigint", action="string")

# Registry data tables.

COMPANIES = Table(
    COMPANY_LAYOUT.table,
    _build_table_columns(COMPANY_LAYOUT),
    COMPANY_LAYOUT.key,
    _LINEAGE_COLUMNS,
)

ESTABLISHMENTS = Table(
    ESTABLISHMENT_LAYOUT.table,
    _build_table_columns(ESTABLISHMENT_LAYOUT, cnpj_completo="string"),
    key=ESTABLISHMENT_LAYOUT.key,
    bookkeeping=_LINEAGE_COLUMNS,
)

PARTNERS = Table(
    PARTNER_LAYOUT.table,
    _build_table_columns(PARTNER_LAYOUT, id_socio="bigint"),
    key=("id_socio",),
    bookkeeping=_LINEAGE_COLUMNS,
    partition_by="snapshot_date",
    serial="id_socio",
)

TAX_OPTIONS = Table(
    TAX_OPTION_LAYOUT.table,
    _build_table_columns(TAX_OPTION_LAYOUT),
    TAX_OPTION_LAYOUT.key,
    _LINEAGE_COLUMNS,
)

CODES = Table(
    CODE_LAYOUT.table,
    _build_table_columns(CODE_LAYOUT, grupo="string"),
    key=CODE_LAYOUT.key,
    bookkeeping=_LINEAGE_COLUMNS,
    partition_by="grupo",
)

MAIN_TABLES = (COMPANIES, ESTABLISHMENTS, PARTNERS, TAX_OPTIONS)
DATA_TABLES = (*MAIN_TABLES, CODES)


def get_target_table(layout: Layout) -> Table:
    """Return the target table for a layout."""
    return next(table for table in DATA_TABLES if table.name == layout.table)


# Log tables.

RUNS = Table(
    "controle_sincronizacao",
    dict(
        id_execucao="bigint",
        snapshot_date="date",
        status="string",
        data_inicio_execucao="timestamp_ntz",
        data_fim_execucao="timestamp_ntz",
        total_arquivos="int",
        arquivos_processados="int",
        arquivos_falha="int",
        total_registros="bigint",
        duracao_segundos="int",
        erro_mensagem="string",
    ),
    key=("id_execucao",),
)

RUN_FILES = Table(
    "controle_arquivos",
    dict(
        id_arquivo="bigint",
        id_execucao="bigint",
        grupo_arquivo="string",
        nome_arquivo="string",
        status="string",
        data_inicio="timestamp_ntz",
        data_fim="timestamp_ntz",
        total_registros="bigint",
        registros_invalidos="bigint",
        erro_mensagem="string",
    ),
    key=("id_arquivo",),
    bookkeeping=dict(reused="boolean"),
    serial="id_arquivo",
)

_EVENT_POSITION_TYPE = "struct<event_time: timestamp_ntz, event_id: bigint>"

DOWNLOADS = Table(
    "controle_downloads",
    dict(
        id="bigint",
        snapshot_date="date",
        nome_arquivo="string",
        grupo_arquivo="string",
        status="string",
        tamanho_bytes="bigint",
        caminho_local="string",
        data_inicio="timestamp_ntz",
        data_fim="timestamp_ntz",
        erro_mensagem="string",
    ),
    key=("snapshot_date", "nome_arquivo"),
    bookkeeping=dict(
        first_event=_EVENT_POSITION_TYPE,
        last_event=_EVENT_POSITION_TYPE,
        size_event=_EVENT_POSITION_TYPE,
        path_event=_EVENT_POSITION_TYPE,
    ),
    serial="id",
)

LOG_TABLES = (RUNS, RUN_FILES, DOWNLOADS)

# Auxiliary tables, which jobs create in the registry on first use.

QUARANTINE = Table(
    "quarantine",
    dict(
        snapshot_date="date",
        file_name="string",
        line_no="bigint",
        reason="string",
        record_text="string",
    ),
    key=SOURCE_POSITION,
    partition_by="snapshot_date",
)

COLUMN_STATISTICS = Table(
    "column_statistics",
    dict(
        table_name="string",
        column_name="string",
        row_count="bigint",
        null_count="bigint",
        max_length="int",
        distinct_estimate="bigint",
    ),
    key=("table_name", "column_name"),
)

FILE_RECEIPTS = Table(
    "file_receipts",
    dict(
        snapshot_date="date",
        file_name="string",
        reason="string",
        actual_bytes="bigint",
        received_at="timestamp_ntz",
    ),
)

INGEST_PROGRESS = Table(
    "ingest_progress",
    dict(
        hour_start="timestamp_ntz",
        snapshot_date="date",
        grupo="string",
        file_name="string",
        records="bigint",
        parsed="bigint",
        blank_keys="bigint",
    ),
    key=("hour_start", "snapshot_date", "grupo", "file_name"),
)

DOWNLOAD_FAILURES = Table(
    "download_failures",
    dict(snapshot_date="date", nome_arquivo="string", event_id="bigint"),
    key=("event_id",),
)

AUXILIARY_TABLES = (
    QUARANTINE,
    COLUMN_STATISTICS,
    FILE_RECEIPTS,
    INGEST_PROGRESS,
    DOWNLOAD_FAILURES,
)

# Input tables produced by crawlers, downloaders and previous runs.

RAW_RECORDS = Table(
    "raw_records",
    dict(
        record_id="bigint",
        snapshot_date="date",
        file_name="string",
        line_no="bigint",
        arrived_at="timestamp_ntz",
        record_text="string",
    ),
)

ZIP_ARCHIVES = Table(
    "zip_archives",
    dict(
        archive_id="bigint",
        snapshot_date="date",
        file_name="string",
        download_status="string",
        listed_bytes="bigint",
        arrived_at="timestamp_ntz",
        content="binary",
    ),
)

PROCESSED_FILES = Table(
    "processed_files",
    dict(
        artifact_id="bigint",
        snapshot_date="date",
        stem="string",
        file_format="string",
        content="binary",
    ),
)

EXISTING_PROCESSED_FILES = Table("leftover_files", PROCESSED_FILES.columns)

LISTING_PAGES = Table(
    "listing_pages",
    dict(
        page_id="bigint",
        crawl_id="bigint",
        source="string",
        folder="string",
        requested="string",
        url="string",
        fetched_at="timestamp_ntz",
        body="string",
    ),
)

DOWNLOAD_EVENTS = Table(
    "download_events",
    dict(
        event_id="bigint",
        snapshot_date="date",
        nome_arquivo="string",
        grupo_arquivo="string",
        status="string",
        tamanho_bytes="bigint",
        caminho_local="string",
        duration_seconds="double",
        erro_mensagem="string",
        event_time="timestamp_ntz",
    ),
)
