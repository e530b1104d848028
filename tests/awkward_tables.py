"""Small source tables with far more edge cases and dirty data than real ones.

All values, including the deliberately corrupted text, are synthetic.
"""

from __future__ import annotations

import random
import unicodedata
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from examlake.schema import (
    COMPETENCY_COLUMNS,
    CORE_COLUMNS,
    PRESENCE_COLUMNS,
    SCORE_COLUMNS,
    SHEET_LENGTH,
    TABLE_SCHEMAS,
)
from examlake.sources.dataset import get_source_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "a;b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "#",
    "\t",
    "😀",
]
_EDGE_CASE_SCORES = [
    *("NaN", "N/D", "512,3", "1e2", "+5", "5.", ".5", "500\n", "\t500", "٥٠٠"),
    *(
        " 480.5 ",
        "-1",
        "-0",
        "-20",
        "-0.1",
        "0",
        "1000",
        "1200",
        "0500",
        "500.0",
        "499.99999999",
    ),
]
_MUNICIPALITIES = [
    ("1000001", "São João", "AA", "North", -3.0, -60.0),
    ("1000002", "Sao Joao", "AA", "North", -3.5, -61.0),
    ("1000003", "Açaí  do Sul", "AA", "North", None, -61.0),
    ("1000004", "Vila Nova", "BB", "North", float("nan"), 10.0),
    ("1000005", "Vila Nove", "BB", "North", 3.0, 119.0),
    ("1000006", "Ü", "CC", "South", 12.0, float("inf")),
    ("1000007", "São Joãos", "AA", "North", -3.0, -60.0),
]
_CITY_SPELLINGS = [
    *(
        "SÃO JOÃO",
        " acai do  sul ",
        "Acai d Sul",
        "xAçaí do Sul",
        "Vila Novo",
        "Vila Novas",
    ),
    *(
        "u",
        "uu",
        "x",
        "A�aí do Sul",
        "Vila " * 900,
        unicodedata.normalize("NFD", "Açaí do Sul"),
    ),
]
_ANSWER_KEY = ("ABCDE" * 9)[:SHEET_LENGTH]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all source tables to `data_dir`. Any missing from `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(get_source_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: str | Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file using the schema of a source table."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (name.strip("`"), _ARROW_TYPES[data_type]) for name, data_type in columns
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    records = {year: _records(rng, year) for year in (2021, 2022)}
    municipality_columns = (
        "co_municipio",
        "no_municipio",
        "sg_uf",
        "no_regiao",
        "latitude",
        "longitude",
    )
    labels = [
        *[("tp_sexo", "F", "M"), ("tp_sexo", "M", "male"), ("tp_sexo", "", "nothing")],
        *[("q002", "A", "same"), ("q002", "B", "same")],
        *[("q006", "A", "it's low"), ("q006", " ", "")],
        *[("tp_cor_raca", "1", "first"), ("unknown_field", "A", "never used")],
    ]
    return {
        "microdata_2021": records[2021],
        "microdata_2022": records[2022] + rng.sample(records[2021], 15),
        "corrections": _generate_corrections(rng, records[2022]),
        "delivery_lines": _generate_delivery_lines(),
        "municipalities": [
            dict(zip(municipality_columns, row)) for row in _MUNICIPALITIES
        ],
        "booklet_keys": _generate_booklet_keys(),
        "code_labels": [
            dict(zip(("field_name", "code", "code_label"), row)) for row in labels
        ],
    }


def _generate_record(rng: random.Random, year: int) -> dict:
    def maybe_corrupt(
        value: object, *edge_cases: str, rate: float = 0.12
    ) -> str | None:
        return (
            rng.choice([*edge_cases, *edge_cases, *_EDGE_CASE_TEXTS])
            if rng.random() < rate
            else str(value)
        )

    code, name, state = rng.choice(_MUNICIPALITIES[:1] * 5 + _MUNICIPALITIES)[:3]
    ability = rng.gauss(0, 1)
    competencies = [rng.choice([0.1, 0.2, 80, 120, 200]) for _ in COMPETENCY_COLUMNS]
    scores = [
        round(500 + 30 * ability + rng.choice([-20, 0, 0.1, 0.2, 20]), 1)
        for _ in range(4)
    ]
    all_scores = [*scores, round(sum(competencies), 1), *competencies]
    prob_correct = 0.4 + 0.2 * ability
    answers = "".join(
        key if rng.random() < prob_correct else rng.choice("ABCDE")
        for key in _ANSWER_KEY
    )
    return {
        "nu_inscricao": maybe_corrupt(
            f"{year}{rng.randrange(1500):08d}", "2.2E+11", "2.2E+11", "￿"
        ),
        "nu_ano": maybe_corrupt(
            year, f" {year} ", "22", "abc", "2020", "0999", f"{year}\n", "+202"
        ),
        "tp_faixa_etaria": maybe_corrupt(
            rng.randint(1, 3), "20", "21", "01", " 1", "3.0", "+2", "17 anos"
        ),
        "tp_sexo": maybe_corrupt(rng.choice("FM"), "f", "M "),
        "tp_cor_raca": maybe_corrupt(rng.randrange(3)),
        "tp_st_conclusao": maybe_corrupt(1, "-3", "0000000002", "999999999"),
        "tp_escola": maybe_corrupt(rng.randint(1, 3), "02", "9", "Privada"),
        "co_escola": maybe_corrupt(rng.randrange(6)),
        "co_municipio_esc": maybe_corrupt(rng.choice(_MUNICIPALITIES)[0], "9999999"),
        "co_municipio_prova": maybe_corrupt(code, "9999999", f" {code}", rate=0.3),
        "no_municipio_prova": maybe_corrupt(name, *_CITY_SPELLINGS, rate=0.6),
        "sg_uf_prova": maybe_corrupt(state, "aa", " BB", "ZZ"),
        **{column: maybe_corrupt(1, "0", "2", " 1") for column in PRESENCE_COLUMNS},
        **{
            column: maybe_corrupt(score, *_EDGE_CASE_SCORES, rate=0.1)
            for column, score in zip((*SCORE_COLUMNS, *COMPETENCY_COLUMNS), all_scores)
        },
        "co_prova_mt": maybe_corrupt(rng.choice("112"), "3", "4"),
        "tx_respostas_mt": maybe_corrupt(
            _generate_copied_answers(rng) if rng.random() < 0.25 else answers,
            *(
                answers.lower(),
                answers[1:],
                answers + "A",
                "." * SHEET_LENGTH,
                _ANSWER_KEY,
            ),
        ),
        "tp_lingua": maybe_corrupt(0),
        "tp_status_redacao": maybe_corrupt(1, "4"),
        **{
            column: maybe_corrupt(rng.choice("ABC"))
            for column in ("q002", "q006", "q025")
        },
    }


def _generate_copied_answers(rng: random.Random) -> str:
    answers = list("BADCB" * 9)
    for _ in range(rng.randrange(7)):
        answers[rng.randrange(SHEET_LENGTH)] = rng.choice("ABCDE..*é😀")
    return "".join(answers)


def _records(rng: random.Random, year: int) -> list[dict]:
    rows = [_generate_record(rng, year) for _ in range(700)]
    return [
        *rows,
        *rng.sample(rows, 20),
        *[rows[0]] * 40,
        {},
        dict.fromkeys(rows[0], ""),
    ]


def _generate_corrections(rng: random.Random, records: list[dict]) -> list[dict]:
    registrations = [row.get("nu_inscricao") for row in records[:60]] + ["new"] * 20
    rows = []
    for correction_id in rng.sample(range(1000), 250):
        changed_at = datetime(2023, 1, 31, 23, 59, 59) + timedelta(
            days=rng.choice([0, 1, 28, 150])
        )
        delay = timedelta(
            seconds=rng.choice([-60, 0, 1, 86_400, 86_400.000001, 40 * 86_400])
        )
        rows.append(
            {
                **_generate_record(rng, 2022),
                "nu_inscricao": rng.choice(registrations),
                "correction_id": correction_id,
                "change_type": rng.choice([*"UUUUUUDDuX", "", None]),
                "changed_at": changed_at,
                "published_at": changed_at + delay,
            }
        )
    return rows + rng.sample(rows, 30)


def _generate_delivery_lines() -> list[dict]:
    header = ";".join(CORE_COLUMNS).upper().encode()
    line = "1;2023;3;F;1;1;1000001;São João;AA;1;2;3;4;5"
    bom = b"\xef\xbb\xbf"
    short_file = [b"NU_ANO;x;nu_inscricao;Nu_Ano", b"2023;;7;1999", b' ;"";"a;b";']
    short_file += [b"2023", b"1;2;3;4;5"]
    edge_case_lines = [
        b"",
        bom,
        short_file[0],
        b'a"b;;;',
        b'"a""b";;;',
        b'"a" ;;;',
        b'";;;',
        b'";";";";";";";"',
    ]
    files = {
        "plain": [
            header,
            line.encode(),
            line.encode(),
            line.encode("latin-1"),
            header.lower(),
        ],
        "marked": [bom + header, header, bom + line.encode("latin-1"), b'"";' * 20_000],
        "short": short_file + edge_case_lines,
        "short again": short_file + edge_case_lines,
        "Short, renumbered": short_file + edge_case_lines,
        "short reordered": short_file + edge_case_lines[::-1],
        "short cut off": short_file,
        "short cut inside a line": [*short_file[:2], short_file[2][:4]],
        "new columns": [
            b"Q099;NU_ANO;year;9x;NU_NOTA_REDACAO;q099",
            b"A; 2023;1;2;600;B",
        ],
        "wrong year": [
            b"NU_ANO;NU_NOTA_REDACAO;NEVER_LOADED",
            b"2022;600;x",
            b"2023;;y",
        ],
        "stray header": [b'NU_ANO;"TP_SEXO;;', b"2023;F", b""],
        "empty header": [b"", b"x", b"", b"x;y"],
        "latin header": [
            "AÇÃO;nu_ano; tp_sexo".encode("latin-1"),
            b"\xed\xa0\x80;\xc0\xaf;\x80",
        ],
        "header only": [header],
    }
    return [
        {
            "file_name": name,
            "line_no": i * 70_001 - 5 if "," in name else i + 1,
            "raw_line": raw_line,
        }
        for name, lines in files.items()
        for i, raw_line in enumerate(lines)
    ]


def _generate_booklet_keys() -> list[dict]:
    answer_keys = {
        "1": dict(enumerate(_ANSWER_KEY, 1)),
        "2": dict(enumerate(_ANSWER_KEY[:40], 1))
        | {0: "A", 2: None, 3: "", 4: ".", 5: "e", 6: "AB", 46: "A"},
        "3": {1: None},
    }
    return [
        {
            "co_prova": booklet,
            "co_posicao": position,
            "co_item": position % 44,
            "tx_gabarito": answer,
        }
        for booklet, answer_key in answer_keys.items()
        for position, answer in answer_key.items()
    ]
