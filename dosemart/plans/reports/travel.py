"""Reports on patients vaccinated outside their home city. Locations are (state, city) pairs, matched exactly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, isnull, least

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.functions.rows import any_null
from dosemart.operators.graph import resolve_roots
from dosemart.operators.joins import find_hot_keys, salted_join
from dosemart.operators.versions import most_frequent_per_key
from dosemart.sources.tables import read_records
from dosemart.storage.scratch import store

_LOCATION_COLUMNS = {
    "home": ("paciente_endereco_uf", "paciente_endereco_nmmunicipio"),
    "site": ("estabelecimento_uf", "estabelecimento_municipio_nome"),
}


def _compute_flows_and_totals(
    records: DataFrame, endpoint: str
) -> tuple[DataFrame, DataFrame]:
    """Count distinct `patients` per cross-city (home, site) pair, and in total per `endpoint` ('home' or 'site').

    Both counts share one scan. Most patients are vaccinated in their home city and are shuffled only for the total.
    """
    location_exprs = (
        f"struct({state} AS state, {city} AS city) AS {name}"
        for name, (state, city) in _LOCATION_COLUMNS.items()
    )
    (other_endpoint,) = _LOCATION_COLUMNS.keys() - {endpoint}
    counts = store(
        records.filter(
            is_valid_id()
            & ~any_null(_LOCATION_COLUMNS["home"] + _LOCATION_COLUMNS["site"])
        )
        .selectExpr(*location_exprs, "paciente_id")
        .selectExpr(
            endpoint,
            "paciente_id",
            f"explode(if(home = site, array(NULL), array(NULL, {other_endpoint}))) AS other",
        )
        .groupBy(endpoint, col("other").alias(other_endpoint))
        .agg(expr("count(DISTINCT paciente_id) AS patients"))
    )
    return counts.filter(isnotnull(other_endpoint)), counts.filter(
        isnull(other_endpoint)
    ).drop(other_endpoint)


def compute_city_flows(records: DataFrame) -> DataFrame:
    """Return each cross-city flow's patient count, reverse flow count and share of the home city's patients."""
    flows, home_totals = _compute_flows_and_totals(records, "home")
    city_pair_window = Window.partitionBy(
        least("home", "site"), greatest("home", "site")
    )
    paired_flows = flows.withColumn(
        "both_ways", F.sum("patients").over(city_pair_window)
    )
    return salted_join(
        paired_flows,
        home_totals.toDF("home", "residents"),
        ["home"],
        find_hot_keys(flows, ["home"]),
    ).selectExpr(
        "home.state AS home_state",
        "home.city AS home_city",
        "site.state AS site_state",
        "site.city AS site_city",
        "patients",
        "both_ways - patients AS reverse_patients",
        "patients / residents AS home_share",
    )


def find_catchment_hubs(records: DataFrame) -> DataFrame:
    """Link each location to its top destination among larger sites, and follow the links to a root hub.

    A site's size is the number of patients vaccinated there. Size increases along every edge, so the graph is acyclic.
    """
    flows, site_sizes = _compute_flows_and_totals(records, "site")
    joined_df = salted_join(
        flows,
        site_sizes.toDF("site", "site_size"),
        ["site"],
        find_hot_keys(flows, ["site"]),
    )
    joined_df = salted_join(
        joined_df,
        site_sizes.toDF("home", "home_size"),
        ["home"],
        find_hot_keys(flows, ["home"]),
        "left",
    )
    edges = most_frequent_per_key(
        joined_df.filter("site_size > coalesce(home_size, 0)"),
        ["home"],
        ["site"],
        "patients",
    )
    parent_pointers = (
        flows.selectExpr("home AS node", "NULL AS next")
        .unionByName(site_sizes.selectExpr("site AS node", "NULL AS next"))
        .unionByName(edges.toDF("node", "next"))
        .groupBy("node")
        .agg(F.max("next").alias("next"))
    )
    return resolve_roots(parent_pointers).selectExpr(
        "node.state",
        "node.city",
        "next.state AS next_state",
        "next.city AS next_city",
        "root.state AS hub_state",
        "root.city AS hub_city",
        "hops",
    )


@job
def cross_city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report origin-destination flows of patients vaccinated outside their home city."""
    return compute_city_flows(read_records(spark, data_dir))


@job
def city_catchment_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build catchment areas by mapping each city to the hub its patient flows ultimately lead to."""
    return find_catchment_hubs(read_records(spark, data_dir))
