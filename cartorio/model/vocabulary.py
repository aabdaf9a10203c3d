"""Codes, labels and status constants for the registry and its run logs."""

# Null placeholders that export tools write to text fields. Matching is case-sensitive.
NULL_TOKENS = tuple(
    "nan NaN NAN None NONE none NULL null Null <NA> na NA N/A n/a".split()
)

# Labels for the three coded columns that have no published lookup table.
COMPANY_SIZES = {
    "00": "Não Informado",
    "01": "Micro Empresa",
    "03": "Empresa de Pequeno Porte",
    "05": "Demais",
}
REGISTRATION_STATUSES = {
    "01": "Nula",
    "02": "Ativa",
    "03": "Suspensa",
    "04": "Inapta",
    "08": "Baixada",
}
UNIT_TYPES = {"1": "Matriz", "2": "Filial"}
UNKNOWN_UNIT_TYPE = "Desconhecido"

# Values of situacao_cadastral, identificador_matriz_filial and identificador_socio used in reports.
ACTIVE = "02"
CLOSED = "08"
HEAD_OFFICE = "1"
CORPORATE_PARTNER = "1"
PERSON_PARTNER = "2"
FOREIGN_PARTNER = "3"

# The lookup table for each coded column.
CODE_GROUP_BY_COLUMN = {
    "natureza_juridica": "Naturezas",
    "qualificacao_responsavel": "Qualificacoes",
    "motivo_situacao_cadastral": "Motivos",
    "cnae_fiscal": "Cnaes",
    "municipio": "Municipios",
    "pais": "Paises",
    "qualificacao_socio": "Qualificacoes",
    "qualificacao_representante_legal": "Qualificacoes",
}

# Substrings used to infer the file group from an archive member's name. The first matching entry takes precedence.
MEMBER_NAME_HINTS = {
    "EMPRE": "Empresas",
    "ESTABEL": "Estabelecimentos",
    "SOCIO": "Socios",
    "SIMPLES": "Simples",
    "CNAE": "Cnaes",
    "MOTIV": "Motivos",
    "MUNIC": "Municipios",
    "NATJU": "Naturezas",
    "PAIS": "Paises",
    "QUALS": "Qualificacoes",
}

# Run, file and download statuses, and the message recorded when a run is interrupted by --force.
PENDING = "PENDENTE"
RUNNING = "EM_EXECUCAO"
SUCCEEDED = "SUCESSO"
FAILED = "FALHA"
CANCELLED = "CANCELADO"
DOWNLOADED = "BAIXADO"
RUN_STATUSES = (RUNNING, SUCCEEDED, FAILED, CANCELLED)
FILE_STATUSES = (PENDING, "DOWNLOAD", "EXTRACAO", "PROCESSAMENTO", SUCCEEDED, FAILED)
DOWNLOAD_STATUSES = (PENDING, "BAIXANDO", DOWNLOADED, FAILED)
FORCE_INTERRUPT_MESSAGE = "Interrompida por --force"

# Maximum error message lengths in the log tables.
RUN_MESSAGE_WIDTH = 4000
FILE_MESSAGE_WIDTH = 2000
