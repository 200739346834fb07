"""Normalize inconsistently formatted source values to the registry's canonical format.

The star tables compare strings exactly, so each format variant of a date or code produces a separate row.
Ambiguous values are left unchanged for the type checks to report.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

from dosemart.catalog import job
from dosemart.functions.parsing import day_of, dose_kind, years_between
from dosemart.functions.rows import matching_condition_names, pack_struct
from dosemart.operators.star import require_columns, stage
from dosemart.sources.tables import read_validated_extract
from dosemart.storage.warehouse import Warehouse

REPAIRED_STAGING = "repaired_staging"

# The registry's canonical dose labels and the widths of its zero-padded codes.
_DOSE_LABELS = {
    "first": "1ª Dose",
    "second": "2ª Dose",
    "booster": "Reforço",
    "single": "Única",
}
_CODE_DIGITS = {"estabelecimento_valor": 7, "vacina_grupoatendimento_codigo": 6}

_MAX_PLAUSIBLE_AGE = 115


def _parse_date_lenient(column: str) -> Column:
    """Parse a date in ISO format (time and zero padding optional) or day/month/year format."""
    text = col(column)
    year_first = regexp_replace(
        text, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$2-$1"
    )
    fallback_date = when(
        year_first.rlike(r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
        year_first.try_cast("date"),
    )
    return coalesce(day_of(column), fallback_date)


def _normalize_code(column: str, width: int) -> Column:
    """Restore a code's leading zeros and remove any hyphen before its check digit."""
    code = col(column)
    needs_normalization = (length(code) < width) | code.contains("-")
    is_numeric = code.rlike(rf"^([0-9]{{1,{width - 1}}}-?)?[0-9]\z")
    return when(
        needs_normalization & is_numeric, lpad(replace(code, lit("-")), width, "0")
    )


def _normalize_dose_label(column: str) -> Column:
    """Map a nonstandard dose label to the registry's canonical label."""
    label_map = create_map(*map(lit, chain(*_DOSE_LABELS.items())))
    return when(~col(column).isin(*_DOSE_LABELS.values()), label_map[dose_kind(column)])


def _parse_or_derive_age() -> Column:
    """Parse the reported age in whole years, falling back to a plausible age derived from the birth and dose dates."""
    reported_age = regexp_extract(
        "paciente_idade", r"^ *([0-9]{1,3})(\.0+| anos?)? *\z", 1
    )
    derived_age = years_between("born", "dosed")
    return coalesce(
        reported_age.try_cast("int"),
        when(derived_age.between(0, _MAX_PLAUSIBLE_AGE), derived_age),
    )


def repair_values(records: DataFrame) -> DataFrame:
    """Normalize dates, ages, codes, states and dose labels, listing the changed columns in `repaired_columns`.

    Value normalization is idempotent.
    """
    repairs = {
        "paciente_idade": _parse_or_derive_age(),
        "paciente_datanascimento": col("born"),
        "vacina_dataaplicacao": concat(
            col("dosed").cast("string"), lit("T00:00:00.000Z")
        ),
        "vacina_descricao_dose": _normalize_dose_label("vacina_descricao_dose"),
        **{
            column: _normalize_code(column, width)
            for column, width in _CODE_DIGITS.items()
        },
        **{
            column: upper(trim(column))
            for column in ("paciente_endereco_uf", "estabelecimento_uf")
        },
    }
    temp_columns = {
        "delivered": pack_struct(repairs),
        "born": _parse_date_lenient("paciente_datanascimento"),
        "dosed": _parse_date_lenient("vacina_dataaplicacao"),
    }
    change_conditions = {
        column: f"{column} IS DISTINCT FROM delivered.{column}" for column in repairs
    }
    return (
        require_columns(records)
        .withColumns(temp_columns)
        .withColumns(
            {
                column: coalesce(value.cast("string"), column)
                for column, value in repairs.items()
            }
        )
        .withColumn("repaired_columns", matching_condition_names(change_conditions))
        .drop(*temp_columns)
    )


@job
def repaired_staging_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the extract with normalized dates, ages, codes and labels, listing the changed columns for each row."""
    repaired = stage(
        repair_values(read_validated_extract(spark, data_dir)),
        keep=["document_id", "repaired_columns"],
    )
    return Warehouse(spark, output_dir).replace(REPAIRED_STAGING, repaired)
