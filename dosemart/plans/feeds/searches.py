"""Saved searches that run against the landed responses instead of the live service."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, row_number

from dosemart.catalog import job
from dosemart.functions.parsing import instant_of, integer_of
from dosemart.sources.search import search
from dosemart.sources.tables import read_table

# Default search terms and page size for the two saved searches.
SAVED_STATE = "MA"
SAVED_CITY = "PINHEIRO"
PAGE_SIZE = 10_000


def get_latest_bed_reports(pages: DataFrame, state: str, size: int) -> DataFrame:
    """Return a state's latest `size` distinct reports, ranked in `place`. Only these rows are sorted in one partition."""
    fields = [
        "dataNotificacaoOcupacao",
        "cnes",
        "municipio",
        "ofertaHospUti",
        "ocupHospUti",
    ]
    reports = search(pages, {"estadoSigla": state}, fields).select(
        "hit_id",
        instant_of("dataNotificacaoOcupacao").alias("notified_at"),
        "cnes",
        "municipio",
        integer_of("ofertaHospUti").alias("ofertahosputi"),
        integer_of("ocupHospUti").alias("ocuphosputi"),
    )
    tiebreakers = (
        asc_nulls_last(column) for column in reports.columns if column != "notified_at"
    )
    order_by = [desc_nulls_last("notified_at"), *tiebreakers]
    latest_reports = reports.distinct().orderBy(*order_by).limit(size)
    return latest_reports.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def get_document_ids_in_city(pages: DataFrame, state: str, city: str) -> DataFrame:
    """Return the document IDs of doses administered in a city. Only the source fields in the filter are parsed."""
    terms = {"estabelecimento_uf": state, "estabelecimento_municipio_nome": city}
    return search(pages, terms).filter("hit_id IS NOT NULL").distinct()


@job
def bed_state_search(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = SAVED_STATE,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Run the saved bed search, returning one page of a state's reports, newest first."""
    return get_latest_bed_reports(read_table(spark, data_dir, "bed_pages"), state, size)


@job
def vaccination_city_search_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = SAVED_STATE,
    city: str = SAVED_CITY,
) -> DataFrame:
    """Run the saved vaccination search, returning only the document IDs for a state and city."""
    return get_document_ids_in_city(
        read_table(spark, data_dir, "vaccination_pages"), state, city
    )
