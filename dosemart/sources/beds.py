"""Parsers for the hospital-bed search service, where each hit is a single report from one hospital."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dosemart.functions.parsing import instant_of, integer_of
from dosemart.operators.versions import latest_per_key
from dosemart.sources.search import read_hits, build_source_schema, quote_decimals

# Field names as returned by the service.
_TEXT_FIELDS = (
    "estadoSigla",
    "municipio",
    "cnes",
    "nomeCnes",
    "dataNotificacaoOcupacao",
)
_COUNT_FIELDS = (
    "ofertaHospCli",
    "ocupHospCli",
    "ofertaHospUti",
    "ocupHospUti",
    "altas",
    "obitos",
)
_OPTIONAL_FIELDS = {
    "validado": "boolean",
    "observacao": "string",
    "alas": "array<string>",
}


def parse_bed_reports(pages: DataFrame) -> DataFrame:
    """Return one row per hit, with lowercase column names. Non-integer counts become null."""
    hits = read_hits(
        quote_decimals(pages),
        build_source_schema(_TEXT_FIELDS + _COUNT_FIELDS, **_OPTIONAL_FIELDS),
    )
    return hits.select(
        *(expr(f"source.{field} AS {field.lower()}") for field in _TEXT_FIELDS),
        *(
            integer_of(f"source.{field}").alias(field.lower())
            for field in _COUNT_FIELDS
        ),
        *(expr(f"source.{field} AS {field.lower()}") for field in _OPTIONAL_FIELDS),
    )


def parse_icu_reports(pages: DataFrame) -> DataFrame:
    """Return valid ICU reports with columns cnes, state, notified_at, beds and occupied."""
    fields = [
        "cnes",
        "estadoSigla",
        "dataNotificacaoOcupacao",
        "ofertaHospUti",
        "ocupHospUti",
    ]
    return (
        read_hits(quote_decimals(pages), build_source_schema(fields))
        .select(
            "source.cnes",
            expr("source.estadoSigla AS state"),
            instant_of("source.dataNotificacaoOcupacao").alias("notified_at"),
            integer_of("source.ofertaHospUti").alias("beds"),
            integer_of("source.ocupHospUti").alias("occupied"),
        )
        .filter(
            "cnes IS NOT NULL AND notified_at IS NOT NULL AND beds >= 0 AND occupied >= 0"
        )
    )


def get_latest_reports(reports: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each hospital's latest report, overall or per period, breaking ties by most occupied beds."""
    return latest_per_key(
        reports, ["cnes", *per], ["notified_at", "occupied", "beds", "state"]
    )
