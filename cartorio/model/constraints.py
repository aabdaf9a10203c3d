"""Integrity constraints for the registry tables. Parquet does not enforce them, so a report validates them."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from cartorio.model.layouts import CODE_WIDTHS, LAYOUTS, Layout
from cartorio.model.tables import DOWNLOADS, RUN_FILES, RUNS, Table, get_target_table
from cartorio.model.vocabulary import DOWNLOAD_STATUSES


@dataclass(frozen=True)
class Constraints:
    """A table's required columns, maximum widths (fixed or per ``grupo``), unique keys and allowed values."""

    required: Sequence[str]
    widths: dict[str, int | dict[str, int]]
    unique: Sequence[Sequence[str]]
    allowed: dict[str, Sequence[str]] = field(default_factory=dict)


def _build_layout_constraints(layout: Layout) -> Constraints:
    table = get_target_table(layout)
    required = [
        *table.key,
        *(column.name for column in layout.fields if column.required),
    ]
    required += ["snapshot_date", "data_carga"]
    widths = {column.name: column.width for column in layout.fields if column.width}
    widths |= {"cnpj_completo": 14, "codigo": CODE_WIDTHS}
    return Constraints(
        required,
        {name: widths[name] for name in table.columns if name in widths},
        [table.key],
    )


_FILE_WIDTHS = {"grupo_arquivo": 50, "nome_arquivo": 255, "status": 20}

CONSTRAINTS: dict[Table, Constraints] = {
    get_target_table(layout): _build_layout_constraints(layout) for layout in LAYOUTS
} | {
    RUNS: Constraints(
        ["id_execucao", "snapshot_date", "status", "data_inicio_execucao"],
        {"status": 20},
        [RUNS.key],
    ),
    RUN_FILES: Constraints(
        ["id_arquivo", "id_execucao", *_FILE_WIDTHS], _FILE_WIDTHS, [RUN_FILES.key]
    ),
    DOWNLOADS: Constraints(
        required=["id", "snapshot_date", *_FILE_WIDTHS, "data_inicio"],
        widths=_FILE_WIDTHS,
        unique=[["id"], DOWNLOADS.key],
        allowed={"status": DOWNLOAD_STATUSES},
    ),
}
