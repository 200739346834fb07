"""The data model: the required source columns and the star schema built from them."""

from collections.abc import Iterable
from dataclasses import dataclass

STAGING = "staging_immunization"

# Partition column used when the fact table is partitioned by month.
MONTH = "jab_month"

# Data contract: the registry columns required in every delivery, with their descriptions.
CONTRACT = {
    "paciente_id": "Pseudonym of the patient",
    "paciente_idade": "Age in years on the day of the dose",
    "paciente_datanascimento": "Day of birth",
    "paciente_enumsexobiologico": "Sex: F, M or I",
    "paciente_endereco_nmpais": "Home country",
    "paciente_endereco_uf": "Home state",
    "paciente_endereco_nmmunicipio": "Home city",
    "estabelecimento_valor": "Code of the institution",
    "estabelecimento_razaosocial": "Body that runs the institution",
    "estalecimento_nofantasia": "Name of the institution",
    "estabelecimento_uf": "State of the institution",
    "estabelecimento_municipio_nome": "City of the institution",
    "vacina_categoria_codigo": "Code of the priority category",
    "vacina_categoria_nome": "Name of the priority category",
    "vacina_grupoatendimento_codigo": "Code of the population group",
    "vacina_grupoatendimento_nome": "Name of the population group",
    "vacina_fabricante_nome": "Supplier of the vaccine",
    "vacina_codigo": "Code of the vaccine",
    "vacina_nome": "Name of the vaccine",
    "vacina_dataaplicacao": "Day on which the dose was given",
    "vacina_descricao_dose": "Label of the dose: first, second, booster or single",
}
CONTRACT_COLUMNS = tuple(CONTRACT)

# Defaults that replace nulls during staging. A null in any other column fails a quality gate.
DEFAULTS = {
    "paciente_enumsexobiologico": "N/A",
    "paciente_endereco_nmpais": "N/A",
    "paciente_endereco_uf": "N/A",
    "paciente_endereco_nmmunicipio": "N/A",
    "estalecimento_nofantasia": "N/A",
    "vacina_categoria_codigo": "0",
    "vacina_categoria_nome": "N/A",
    "vacina_grupoatendimento_nome": "N/A",
}

# Sentinel value that some source systems write instead of a patient id.
PLACEHOLDER_ID = "null"

# Status that the search service uses to mark a withdrawn document.
WITHDRAWN_STATUS = "cancelado"


@dataclass(frozen=True)
class Field:
    """A star table column and its source column in the contract."""

    name: str
    source: str
    declared_type: str = "string"


@dataclass(frozen=True)
class StarTable:
    """A fact or dimension table, built by selecting its fields from staging and deduplicating.

    Values are published as strings; only the typed load casts them to the declared types.
    """

    name: str
    description: str
    fields: tuple[Field, ...]
    sort_key: str
    needs_patient: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def sources(self) -> tuple[str, ...]:
        return tuple(field.source for field in self.fields)

    @property
    def typed_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.declared_type != "string")

    @property
    def foreign_key(self) -> str:
        """The fact table column that references this dimension."""
        return f"{self.name}_id"


VACCINES = StarTable(
    "vaccines",
    "The products used in the campaign, and who supplies them",
    (
        Field("id", "vacina_codigo", "int"),
        Field("name", "vacina_nome"),
        Field("supplier", "vacina_fabricante_nome"),
    ),
    sort_key="supplier",
)

HEALTH_INSTITUTION = StarTable(
    "health_institution",
    "The sites at which doses are given",
    (
        Field("id", "estabelecimento_valor", "int"),
        Field("name", "estalecimento_nofantasia"),
        Field("organization", "estabelecimento_razaosocial"),
        Field("state", "estabelecimento_uf"),
        Field("city", "estabelecimento_municipio_nome"),
    ),
    sort_key="name",
)

CATEGORY = StarTable(
    "category",
    "The priority categories under which people are called",
    (
        Field("id", "vacina_categoria_codigo", "int"),
        Field("name", "vacina_categoria_nome"),
    ),
    sort_key="name",
)

POPULATION_GROUP = StarTable(
    "population_group",
    "The occupations, age groups and communities that the campaign serves",
    (
        Field("id", "vacina_grupoatendimento_codigo"),
        Field("name", "vacina_grupoatendimento_nome"),
    ),
    sort_key="name",
)

PATIENT = StarTable(
    "patient",
    "The people vaccinated, as they were described at each dose",
    (
        Field("id", "paciente_id"),
        Field("age", "paciente_idade", "int"),
        Field("birthdate", "paciente_datanascimento", "date"),
        Field("gender", "paciente_enumsexobiologico"),
        Field("country", "paciente_endereco_nmpais"),
        Field("state", "paciente_endereco_uf"),
        Field("city", "paciente_endereco_nmmunicipio"),
    ),
    sort_key="id",
    needs_patient=True,
)

IMMUNIZATION = StarTable(
    "immunization",
    "The facts: one row per dose given",
    (
        Field("patient_id", "paciente_id"),
        Field("health_institution_id", "estabelecimento_valor", "int"),
        Field("category_id", "vacina_categoria_codigo", "int"),
        Field("population_group_id", "vacina_grupoatendimento_codigo"),
        Field("vaccines_id", "vacina_codigo", "int"),
        Field("vaccines_dose", "vacina_descricao_dose"),
        Field("jab_date", "vacina_dataaplicacao", "date"),
    ),
    sort_key="jab_date",
    needs_patient=True,
)

DIMENSIONS = (VACCINES, HEALTH_INSTITUTION, CATEGORY, POPULATION_GROUP, PATIENT)

# In publishing order: the fact table comes last, so that readers can always resolve its foreign keys.
STAR_TABLES = (*DIMENSIONS, IMMUNIZATION)
STAR_NAMES = tuple(table.name for table in STAR_TABLES)


def extended_contract(extra_columns: Iterable[str]) -> tuple[str, ...]:
    """Return the contract columns followed by any extra required columns, without duplicates."""
    return tuple(dict.fromkeys([*CONTRACT_COLUMNS, *extra_columns]))


def data_dictionary() -> dict[str, dict]:
    """Return a JSON-serializable description of every star table and column."""
    foreign_keys = {
        dimension.foreign_key: f"{dimension.name}.id" for dimension in DIMENSIONS
    }
    return {
        table.name: {
            "description": table.description,
            "sorted_by": table.sort_key,
            "columns": {
                field.name: {
                    "meaning": CONTRACT[field.source],
                    "source": field.source,
                    "declared_type": field.declared_type,
                    "default": DEFAULTS.get(field.source),
                    "points_at": foreign_keys.get(field.name),
                }
                for field in table.fields
            },
        }
        for table in STAR_TABLES
    }


def create_table_statement(table: StarTable) -> str:
    """Return the Spark SQL DDL for a typed star table, with the contract descriptions as column comments."""
    columns = ",\n".join(
        f"  {field.name} {field.declared_type.upper()} NOT NULL COMMENT '{CONTRACT[field.source]}'"
        for field in table.fields
    )
    return f"CREATE TABLE {table.name} (\n{columns}\n) USING parquet COMMENT '{table.description}'"
