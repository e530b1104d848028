"""Schemas and column definitions for the exam source tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from examlake.functions.quoting import identifier

# Default years processed by the jobs.
PREVIOUS_YEAR = 2021
CURRENT_YEAR = 2022
DELIVERED_YEAR = 2023
YEARS = (PREVIOUS_YEAR, CURRENT_YEAR)

# Multiple-choice tests: natural sciences, humanities, languages and mathematics.
TESTS = ("cn", "ch", "lc", "mt")
SUBJECTS = (*TESTS, "redacao")
SCORE_COLUMNS = tuple(f"nu_nota_{subject}" for subject in SUBJECTS)
PRESENCE_COLUMNS = tuple(f"tp_presenca_{test}" for test in TESTS)
COMPETENCY_COLUMNS = tuple(f"nu_nota_comp{number}" for number in range(1, 6))

MAX_SCORE = 1000
SHEET_LENGTH = 45

# Code values for tp_presenca_* and tp_escola.
PRESENT, EXPELLED = "1", "2"
PUBLIC_SCHOOL, PRIVATE_SCHOOL = "2", "3"

# Report column names for the five scores and their means, in SUBJECTS order.
REPORT_SCORE_NAMES = (
    "nota_ciencia_natureza",
    "nota_ciencias_humanas",
    "nota_linguagem_codigos",
    "nota_matematica",
    "nota_redacao",
)
REPORT_MEAN_NAMES = (
    "media_ciencia_natureza",
    "media_ciencia_humanas",
    "media_linguagem_codigos",
    "media_matematica",
    "media_redacao",
)

# Columns included in corrections and expected in every delivered file.
CORE_COLUMNS = (
    "nu_inscricao",
    "nu_ano",
    "tp_faixa_etaria",
    "tp_sexo",
    "tp_st_conclusao",
    "tp_escola",
    "co_municipio_prova",
    "no_municipio_prova",
    "sg_uf_prova",
    *SCORE_COLUMNS,
)

# Union of the columns across all yearly files, in file order.
RECORD_COLUMNS = (
    "nu_inscricao",
    "nu_ano",
    "tp_faixa_etaria",
    "tp_sexo",
    "tp_cor_raca",
    "tp_st_conclusao",
    "tp_escola",
    "co_escola",
    "co_municipio_esc",
    "co_municipio_prova",
    "no_municipio_prova",
    "sg_uf_prova",
    *PRESENCE_COLUMNS,
    *(f"nu_nota_{test}" for test in TESTS),
    "co_prova_mt",
    "tx_respostas_mt",
    "tp_lingua",
    "tp_status_redacao",
    *COMPETENCY_COLUMNS,
    "nu_nota_redacao",
    "q002",
    "q006",
    "q025",
)
_NOT_COLLECTED = {2021: "q025", 2022: "tp_lingua"}
YEARLY_COLUMNS = {
    year: tuple(name for name in RECORD_COLUMNS if name != _NOT_COLLECTED[year])
    for year in YEARS
}


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema with every column typed as a string."""
    return ", ".join(f"{identifier(name)} string" for name in columns)


def yearly_table(year: int) -> str:
    """Return the source table name for the given year."""
    return f"microdata_{year}"


def declared_schema(table: str) -> str:
    """Return a source table's required DDL schema. Unknown years default to the core columns."""
    if table not in TABLE_SCHEMAS and not re.fullmatch("microdata_[0-9]{4}", table):
        raise ValueError(f"{table} is not a source table")
    return TABLE_SCHEMAS.get(table, text_schema(CORE_COLUMNS))


TABLE_SCHEMAS = {
    **{yearly_table(year): text_schema(YEARLY_COLUMNS[year]) for year in YEARS},
    "corrections": (
        "correction_id bigint, change_type string, changed_at timestamp_ntz, "
        f"published_at timestamp_ntz, {text_schema(CORE_COLUMNS)}, reason string"
    ),
    "delivery_lines": "file_name string, line_no bigint, raw_line binary",
    "municipalities": (
        "co_municipio string, no_municipio string, sg_uf string, no_regiao string, "
        "latitude double, longitude double"
    ),
    "booklet_keys": "co_prova string, co_posicao int, co_item bigint, tx_gabarito string",
    "code_labels": "field_name string, code string, code_label string",
}
