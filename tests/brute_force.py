"""Pure-Python record helpers for computing expected results independently of the jobs."""

import re
from datetime import date
from functools import cache

import pyarrow.parquet as pq


@cache
def records_in(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/vaccination_records.parquet").to_pylist()


def has_patient(row: dict) -> bool:
    return row["paciente_id"] not in (None, "null")


@cache
def day_in(text: str | None) -> date | None:
    match = re.match(r"(\d{4})-(\d\d)-(\d\d)", text or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def parse_dose_number(row: dict) -> str | None:
    return next(
        (char for char in row["vacina_descricao_dose"] or "" if char in "0123456789"),
        None,
    )
