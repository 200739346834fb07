"""Small synthetic input tables with deliberate nulls, ties, duplicates and malformed values.

Values are sampled from short lists so that keys repeat and ties occur in every column.
"""

import random

from dosemart.model import CONTRACT_COLUMNS
from dosemart.sources.tables import RECORD_COLUMNS
from tests.inputs import (
    make_bed_hit,
    body,
    make_csv_lines,
    make_line_rows,
    pages,
    record,
    make_registry_hit,
)

_CITIES = [
    "PINHEIRO",
    "SÃO LUÍS",
    "Sa\u0303o  Lui\u0301s ",
    "SAO\u00a0LUIS",
    "CAXIAS",
    "CODÓ",
    None,
]
_STATES = ["MA", "MA", "MA", "PI", "ma", None]
_SITES = ["0000001", "1", "0000002", "0000003", "0000004", "A7", "", None]
_VALID_DATES = [
    f"2021-{month:02}-{day:02}"
    for month in (3, 5, 7, 8, 9)
    for day in (1, 2, 3, 20, 29)
]
_EDGE_CASE_DATES = [
    "2021-05-03T00:00:00.000Z",
    "2021-12-01",
    "2021-12-02",
    "1921-05-03",
]
_INVALID_DATES = ["2021-02-30", "03/05/2021", "2021-6-3"]

_CHOICES = {
    "document": [f"d{i}" for i in range(700)],
    "patient": [
        *(f"p{i}" for i in range(120)),
        *["p0", "null", None] * 10,
        "NULL",
        " null",
        "",
    ],
    "age": [
        "41",
        "40",
        "7",
        "007",
        "85",
        "120",
        " 47",
        "34.0",
        "-1",
        "1000",
        "47\n",
        "\u0664\u0667",
        "null",
        None,
    ],
    "born": ["1980-02-03", "1980-05-03", "1980-02-29", "1981-02-29", "null", None],
    "gender": ["F", "M", "I", "N/A", None],
    "country": ["BRASIL", "  ", None],
    "home_state": _STATES,
    "home_city": _CITIES,
    "postal_area": ["65200", "65201", None],
    "site": _SITES,
    "organization": ["PREFEITURA", 'CASA "A"; B', "x" * 1500, None],
    "site_name": [
        "POSTO CENTRAL",
        "posto  central",
        "# Total Institution",
        "N/A",
        "\U0001f3e5",
        "\uff21",
        None,
    ],
    "state": _STATES,
    "city": _CITIES,
    "category": ["2", "9", "0", "x", None],
    "category_name": ["Faixa Etária", "Saúde", None],
    "group": ["000201", "201", None],
    "group_name": ["Adultos", "# Total Group", None],
    "supplier": ["LAB NORTE", "Lab Norte", "LAB SUL", "# Total Supplier", None],
    "vaccine": ["85", "86", "085", "9", None],
    "vaccine_name": ["Alfa", "Beta", "# Total Vaccines", None],
    "day": [*_VALID_DATES, *_EDGE_CASE_DATES, *_INVALID_DATES, "", None],
    "dose": [
        "1ª Dose",
        "1ª Dose",
        "2ª Dose",
        "\u00a0 2ª Dose",
        "Dose 21",
        "3ª Dose",
        "Reforço",
        "ÚNICA ",
        None,
    ],
    "lot": ["L1", "l1 ", "L2", "", None],
    "system": ["Portal", "App", None],
    "imported": [*(f"{day}T13:07:55.000Z" for day in _VALID_DATES[::3]), "soon", None],
}

_MALFORMED_BODIES = [
    None,
    "",
    "<html>Bad Gateway</html>",
    "null",
    "[]",
    '{"error": {"type": "rejected"}, "status": 429}',
    '{"hits": {"hits": {}}}',
    '{"hits": 3}',
    body(),
    body(total=4),
    body(timed_out=True),
    body(make_registry_hit(), make_bed_hit())[:-3],
    body(make_registry_hit(), make_bed_hit()) + " trailing",
    body(
        {"_id": "bare"},
        {"_id": "none", "_source": None},
        {"_source": 5},
        {"_id": "empty", "_source": {}},
        7,
        None,
    ),
]


def _random_overrides(draw: random.Random) -> dict:
    return {field: draw.choice(values) for field, values in _CHOICES.items()}


def _random_registry_hit(draw: random.Random) -> dict:
    overrides = {**_random_overrides(draw), "age": draw.choice([47, "47", True, None])}
    hit = make_registry_hit(
        draw.choice(["ativo", "ativo", "cancelado", "CANCELADO", None]), **overrides
    )
    hit["_source"].pop(draw.choice(RECORD_COLUMNS))
    hit["_source"]["novo"] = draw.choice(
        [1, 1.5, "1", "", ",", [1], {"a": "b"}, False, None, 'a\\"']
    )
    return hit if draw.random() < 0.95 else {"_source": hit["_source"]}


def _random_bed_hit(draw: random.Random) -> dict:
    timestamps = [
        f"{day}T{time_of_day}.000Z"
        for day in _VALID_DATES[:12]
        for time_of_day in ("00:00:00", "23:59:59")
    ]
    counts = [0, 5, 5, 10, 10, 12, "7", "007", -1, 2.5, "dez", 1234567890, None]
    return make_bed_hit(
        cnes=draw.choice([*_SITES[:4], "0000009", None]),
        time=draw.choice(
            [
                *timestamps,
                "2021-05-01T25:00:00.000Z",
                "2021-05-01",
                "2021-02-30T10:00:00.000Z",
                None,
            ]
        ),
        beds=draw.choice(counts),
        occupied=draw.choice(counts),
        state=draw.choice([*_STATES, "MA "]),
        municipio=draw.choice(_CITIES),
        validado=draw.choice([True, False, None]),
        alas=draw.choice([[], ["UTI", "Clínica"], None]),
    )


def _pages(draw: random.Random, make_hit) -> list[dict]:
    hits = [make_hit(draw) for _ in range(250)]
    bodies = [
        body(
            *draw.choices(hits, k=draw.randint(1, 30)),
            indent=draw.choice([None, 1]),
            ensure_ascii=i % 2 == 0,
        )
        for i in range(25)
    ]
    return pages(
        *draw.sample(bodies + _MALFORMED_BODIES, len(bodies + _MALFORMED_BODIES))
    )


def _make_extract_lines(draw: random.Random, records: list[dict]) -> list[dict]:
    def sample_csv_lines(columns):
        return make_csv_lines(
            draw.choices(records, k=25)
            + [record(**_random_overrides(draw)) for _ in range(10)],
            columns,
        )

    standard = sample_csv_lines(RECORD_COLUMNS)
    reordered = sample_csv_lines(["extra", *reversed(CONTRACT_COLUMNS), "vacina_nome"])
    return [
        *make_line_rows(
            "plain.csv",
            [
                *standard,
                "",
                "   ",
                "d9;p9",
                ";",
                f"{standard[1]};;surplus",
                standard[0],
            ],
        ),
        *make_line_rows("reordered.csv", ["\ufeff" + reordered[0], *reordered[1:]]),
        *make_line_rows(
            "upper.csv", sample_csv_lines([column.upper() for column in RECORD_COLUMNS])
        ),
        *make_line_rows("narrow.csv", sample_csv_lines(CONTRACT_COLUMNS[2:])),
        *make_line_rows("headless.csv", standard[1:4], first_no=2),
        *make_line_rows("blank_header.csv", ["", standard[1]]),
        *make_line_rows("header_only.csv", standard[:1]),
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    draw = random.Random(seed)
    records = [record(**_random_overrides(draw)) for _ in range(600)]
    records += draw.choices(records, k=60)
    records += [{**row, "vacina_lote": "L3"} for row in draw.choices(records, k=30)]
    records += [
        {**row, "document_id": f"e{i}"}
        for i, row in enumerate(draw.choices(records, k=30))
    ]
    cities = [
        ("MA", "Pinheiro", 50),
        ("MA", "São Luís", 0),
        ("MA", "Sao Luis", 9),
        ("PI", "Caxias", None),
    ]
    age_bands = [("MA", 0, 10), ("MA", 40, 0), ("MA", 80, None), ("PI", 40, 500)]
    return {
        "vaccination_records": records,
        "extract_lines": _make_extract_lines(draw, records),
        "vaccination_pages": _pages(draw, _random_registry_hit),
        "bed_pages": _pages(draw, _random_bed_hit),
        "city_population": [
            {
                "municipio_codigo": code,
                "uf": state,
                "municipio": city,
                "populacao": population,
            }
            for code, (state, city, population) in enumerate(
                [*cities, ("AC", "Deserta", 7)]
            )
        ],
        "age_population": [
            {"uf": state, "idade_inicial": age, "populacao": population}
            for state, age, population in age_bands
        ],
    }


def make_skewed_tables(hot_rows: int = 40_000) -> dict[str, list[dict]]:
    """Return the edge-case tables skewed to one patient, site, date and document, plus a file of duplicate lines."""
    tables = make_edge_case_tables()
    tables["vaccination_records"] += [
        record(group=str(i % 30_000)) for i in range(hot_rows)
    ]
    tables["extract_lines"] += make_line_rows(
        "copies.csv", make_csv_lines([record(group="1")] * hot_rows)
    )
    return tables
