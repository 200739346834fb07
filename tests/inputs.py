"""Builders for small test inputs. All people, places and documents are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dosemart.model import CONTRACT
from dosemart.sources.tables import (
    LINE_SCHEMA,
    PAGE_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    SCHEMAS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Maps a short alias to each extract column and its default test value.
_FIELDS = {
    "document": ("document_id", "d1"),
    "patient": ("paciente_id", "p1"),
    "age": ("paciente_idade", "41"),
    "born": ("paciente_datanascimento", "1980-02-03"),
    "gender": ("paciente_enumsexobiologico", "F"),
    "country": ("paciente_endereco_nmpais", "BRASIL"),
    "home_state": ("paciente_endereco_uf", "MA"),
    "home_city": ("paciente_endereco_nmmunicipio", "PINHEIRO"),
    "postal_area": ("paciente_endereco_cep", "65200"),
    "site": ("estabelecimento_valor", "0000001"),
    "organization": ("estabelecimento_razaosocial", "PREFEITURA"),
    "site_name": ("estalecimento_nofantasia", "POSTO CENTRAL"),
    "state": ("estabelecimento_uf", "MA"),
    "city": ("estabelecimento_municipio_nome", "PINHEIRO"),
    "category": ("vacina_categoria_codigo", "2"),
    "category_name": ("vacina_categoria_nome", "Faixa Etária"),
    "group": ("vacina_grupoatendimento_codigo", "000201"),
    "group_name": ("vacina_grupoatendimento_nome", "Adultos"),
    "supplier": ("vacina_fabricante_nome", "LAB NORTE"),
    "vaccine": ("vacina_codigo", "85"),
    "vaccine_name": ("vacina_nome", "Alfa"),
    "day": ("vacina_dataaplicacao", "2021-05-03"),
    "dose": ("vacina_descricao_dose", "1ª Dose"),
    "lot": ("vacina_lote", "L1"),
    "system": ("sistema_origem", "Portal"),
    "imported": ("data_importacao", "2021-05-04T13:07:55.000Z"),
}


def record(**changes) -> dict:
    """Build an extract row from the default values, overriding the given fields."""
    assert changes.keys() <= _FIELDS.keys()
    return {
        column: changes.get(alias, default)
        for alias, (column, default) in _FIELDS.items()
    }


def make_registry_hit(status="ativo", **changes) -> dict:
    source = record(**changes)
    return {"_id": source["document_id"], "_source": {**source, "status": status}}


def make_bed_hit(
    cnes="0000001",
    time="2021-05-01T10:00:00.000Z",
    beds=10,
    occupied=5,
    state="MA",
    **extra,
) -> dict:
    fields = {"estadoSigla": state, "cnes": cnes, "dataNotificacaoOcupacao": time}
    return {
        "_id": f"{cnes}@{time}",
        "_source": {**fields, "ofertaHospUti": beds, "ocupHospUti": occupied, **extra},
    }


def body(*hits, total=None, timed_out=False, **json_options) -> str:
    envelope = {
        "total": {"value": len(hits) if total is None else total, "relation": "eq"},
        "hits": list(hits),
    }
    return json.dumps(
        {"took": 3, "timed_out": timed_out, "hits": envelope}, **json_options
    )


def pages(*bodies, first_id=1) -> list[dict]:
    """Build raw page rows from the given response bodies, with fetch times five hours apart."""
    start_us = 1_638_316_800_000_000
    interval_us = 18_000_000_000
    return [
        {
            "page_id": page_id,
            "fetched_at": start_us + page_id * interval_us,
            "http_status": 200,
            "response_body": text,
        }
        for page_id, text in enumerate(bodies, first_id)
    ]


def make_csv_lines(records, columns=RECORD_COLUMNS) -> list[str]:
    """Serialize records as the lines of a CSV extract, header first."""

    def quote_field(value):
        return "" if value is None else '"' + value.replace('"', '\\"') + '"'

    return [
        ";".join(columns),
        *(
            ";".join(quote_field(row.get(column)) for column in columns)
            for row in records
        ),
    ]


def make_line_rows(file_name, lines, first_no=1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": i, "line_text": text}
        for i, text in enumerate(lines, first_no)
    ]


def make_arrow_table(rows, schema: str) -> pa.Table:
    fields = (field.split() for field in schema.split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_records_df(spark, *records):
    return spark.createDataFrame(
        make_arrow_table(records, RECORD_SCHEMA), RECORD_SCHEMA
    )


def make_pages_df(spark, *bodies):
    return spark.createDataFrame(
        make_arrow_table(pages(*bodies), PAGE_SCHEMA), PAGE_SCHEMA
    )


def make_lines_df(spark, **files):
    """Build a DataFrame of raw lines from `file_name=lines` keyword arguments."""
    rows = [row for name, lines in files.items() for row in make_line_rows(name, lines)]
    return spark.createDataFrame(make_arrow_table(rows, LINE_SCHEMA), LINE_SCHEMA)


def write_inbox_file(inbox: Path, rows, schema: str) -> str:
    """Atomically add a Parquet file to the inbox directory."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), inbox / "_arriving")
    (inbox / "_arriving").rename(
        inbox / f"arrival-{len(list(inbox.iterdir()))}.parquet"
    )
    return str(inbox)


def write_tables(data_dir: Path, **tables) -> str:
    """Write the input tables to a directory. Omitted tables are empty, except for the column contract."""
    tables.setdefault(
        "column_contract",
        [{"field_name": name, "meaning": text} for name, text in CONTRACT.items()],
    )
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
