"""The five source file layouts.

Source files have no header, so these declarations are the single source of truth for their fields. Parsing, cleaning,
table schemas and constraint checks are all derived from them.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

TEXT = "string"
DATE = "date"
AMOUNT = "decimal(18,2)"

# Policies for text that exceeds its field width: truncate it, or reject the record based on the cleaned or raw length.
TRUNCATE = "cut"
REJECT_CLEANED = "refuse_cleaned"
REJECT_RAW = "refuse_delivered"


@dataclass(frozen=True)
class Field:
    """A positional field in a source record."""

    name: str
    width: int | None = None
    type: str = TEXT
    required: bool = False
    zero_padded: bool = False
    overflow: str = TRUNCATE
    fallback: str | None = None

    @property
    def is_decisive(self) -> bool:
        """Whether an invalid value in this field can cause the record to be rejected."""
        return (self.required and self.fallback is None) or self.overflow != TRUNCATE


@dataclass(frozen=True)
class Layout:
    """The fields shared by one or more file groups, and their target table.

    ``key`` is the primary key; it is empty for partners, whose rows are replaced per company.
    ``null_words_before_cut`` detects null tokens before truncation can alter them (``NULL`` to ``NU``).
    """

    table: str
    groups: tuple[str, ...]
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    null_words_before_cut: bool = True

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def names_of(self, field_type: str) -> list[str]:
        return [field.name for field in self.fields if field.type == field_type]


# The six code groups and their code widths.
CODE_WIDTHS = {
    "Cnaes": 10,
    "Motivos": 2,
    "Municipios": 4,
    "Naturezas": 4,
    "Paises": 3,
    "Qualificacoes": 2,
}
CODE_GROUPS = tuple(CODE_WIDTHS)

# Groups that are published as multiple numbered files, such as Empresas3.zip.
NUMBERED_GROUPS = ("Empresas", "Estabelecimentos", "Socios")

# Company number, establishment number and check digits, which make up the 14-character registration number (CNPJ).
REGISTRATION_NUMBER_PARTS = (
    Field("cnpj_basico", 8, required=True, overflow=REJECT_RAW),
    Field("cnpj_ordem", 4, required=True, overflow=REJECT_RAW),
    Field("cnpj_dv", 2, required=True, overflow=REJECT_RAW),
)

COMPANY_LAYOUT = Layout(
    table="empresas",
    groups=("Empresas",),
    key=("cnpj_basico",),
    null_words_before_cut=False,
    fields=(
        Field("cnpj_basico", 8, required=True, zero_padded=True),
        Field("razao_social", 150, required=True),
        Field("natureza_juridica", 4, required=True),
        Field("qualificacao_responsavel", 2, required=True),
        Field("capital_social", type=AMOUNT),
        Field("porte_empresa", 2),
        Field("ente_federativo_responsavel", 50),
    ),
)

ESTABLISHMENT_LAYOUT = Layout(
    table="estabelecimentos",
    groups=("Estabelecimentos",),
    key=("cnpj_completo",),
    fields=(
        *REGISTRATION_NUMBER_PARTS,
        Field("identificador_matriz_filial", 1),
        Field("nome_fantasia", 55),
        Field("situacao_cadastral", 2),
        Field("data_situacao_cadastral", type=DATE),
        Field("motivo_situacao_cadastral", 2),
        Field("nome_cidade_exterior", 55),
        Field("pais", 3),
        Field("data_inicio_atividade", type=DATE),
        Field("cnae_fiscal", 10),
        Field("cnae_fiscal_secundaria", 1000),
        Field("tipo_logradouro", 20),
        Field("logradouro", 60),
        Field("numero", 6),
        Field("complemento", 156),
        Field("bairro", 50),
        Field("cep", 8),
        Field("uf", 2),
        Field("municipio", 4),
        Field("ddd_1", 4),
        Field("telefone_1", 9),
        Field("ddd_2", 4),
        Field("telefone_2", 9),
        Field("ddd_fax", 4),
        Field("fax", 9),
        Field("correio_eletronico", 115),
        Field("situacao_especial", 23),
        Field("data_situacao_especial", type=DATE),
    ),
)

PARTNER_LAYOUT = Layout(
    table="socios",
    groups=("Socios",),
    key=(),
    fields=(
        Field("cnpj_basico", 8, required=True, zero_padded=True),
        Field("identificador_socio", 1, required=True),
        Field("nome_socio_razao_social", 150, required=True, fallback=""),
        Field("cnpj_cpf_socio", 14),
        Field("qualificacao_socio", 2, required=True),
        Field("data_entrada_sociedade", type=DATE),
        Field("pais", 3),
        Field("representante_legal", 11),
        Field("nome_representante", 60),
        Field("qualificacao_representante_legal", 2),
        Field("faixa_etaria", 1),
    ),
)

TAX_OPTION_LAYOUT = Layout(
    table="simples",
    groups=("Simples",),
    key=("cnpj_basico",),
    fields=(
        Field(
            "cnpj_basico", 8, required=True, zero_padded=True, overflow=REJECT_CLEANED
        ),
        Field("opcao_pelo_simples", 1, overflow=REJECT_CLEANED),
        Field("data_opcao_simples", type=DATE),
        Field("data_exclusao_simples", type=DATE),
        Field("opcao_mei", 1, overflow=REJECT_CLEANED),
        Field("data_opcao_mei", type=DATE),
        Field("data_exclusao_mei", type=DATE),
    ),
)

CODE_LAYOUT = Layout(
    table="codigos",
    groups=CODE_GROUPS,
    key=("grupo", "codigo"),
    fields=(
        Field(
            "codigo", max(CODE_WIDTHS.values()), required=True, overflow=REJECT_CLEANED
        ),
        Field("descricao", 255, required=True, overflow=REJECT_CLEANED, fallback=""),
    ),
)

LAYOUTS = (
    COMPANY_LAYOUT,
    ESTABLISHMENT_LAYOUT,
    PARTNER_LAYOUT,
    TAX_OPTION_LAYOUT,
    CODE_LAYOUT,
)
_LAYOUT_BY_GROUP = {group: layout for layout in LAYOUTS for group in layout.groups}
GROUPS = tuple(_LAYOUT_BY_GROUP)


def layout_of(group: str) -> Layout:
    """Return the layout for a file group."""
    if group not in _LAYOUT_BY_GROUP:
        raise ValueError(
            f"unknown file group {group!r}; expected one of {', '.join(GROUPS)}"
        )
    return _LAYOUT_BY_GROUP[group]


def get_layouts(groups: Iterable[str]) -> list[Layout]:
    """Return the distinct layouts for the given file groups."""
    return list(dict.fromkeys(map(layout_of, groups)))


def get_fields(group: str) -> tuple[Field, ...]:
    """Return the fields of a file group, applying the group-specific code width for code groups."""
    first_field, *other_fields = layout_of(group).fields
    return (
        replace(first_field, width=CODE_WIDTHS.get(group, first_field.width)),
        *other_fields,
    )


def get_groups(layouts: Iterable[Layout]) -> list[str]:
    """Return all file groups that use the given layouts."""
    return [group for layout in layouts for group in layout.groups]


def resolve_groups(names: Iterable[str]) -> tuple[str, ...]:
    """Resolve user-supplied names to file groups, ignoring case."""
    requested = {name.lower() for name in names}
    unknown = requested - {group.lower() for group in GROUPS}
    if unknown or not requested:
        raise ValueError(
            f"expected some of the file groups {', '.join(GROUPS)}, not {sorted(unknown)}"
        )
    return tuple(group for group in GROUPS if group.lower() in requested)
