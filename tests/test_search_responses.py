"""Test parsing of raw search responses. The malformed bodies are synthetic test data."""

from pyspark.sql.functions import lit

from dosemart.plans.feeds.audits import audit_pages, field_inventory
from dosemart.plans.feeds.flatten import (
    flatten_hits,
    search_response_auto_flatten,
    vaccination_hits_flatten,
)
from dosemart.plans.feeds.searches import (
    get_document_ids_in_city,
    get_latest_bed_reports,
)
from dosemart.sources.beds import parse_bed_reports
from dosemart.sources.search import read_hits, read_response_files, build_source_schema
from dosemart.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.inputs import make_bed_hit, body, make_pages_df, make_registry_hit


def make_feed_df(spark, *bodies):
    return make_pages_df(spark, *bodies).withColumn("feed", lit("bed"))


def test_audit_classifies_each_page_outcome(spark):
    valid_body = body(make_bed_hit(), make_bed_hit())
    expected_outcomes = {
        None: "no_body",
        "": "not_json",
        valid_body[:-1]: "not_json",
        valid_body + valid_body: "not_json",
        f"{valid_body},{valid_body}": "not_json",
        valid_body.replace('"', "'"): "not_json",
        valid_body + '],"x":[1': "not_json",
        valid_body + '],"closed":true} junk': "not_json",
        valid_body + ",{}]} junk": "not_json",
        '{"error": "busy"}': "no_hits",
        f"[{valid_body}]": "no_hits",
        body(make_bed_hit(), total=2): "partial",
        body(timed_out=True): "partial",
        body(): "empty",
        body(make_bed_hit(), total="2"): "complete",
        valid_body: "complete",
    }
    audit_df = audit_pages(make_feed_df(spark, *expected_outcomes))
    assert collect_sorted_rows(audit_df, "page_id", "outcome") == list(
        enumerate(expected_outcomes.values(), 1)
    )


def test_malformed_hit_keeps_its_position_and_does_not_affect_other_hits(spark):
    pages_df = make_pages_df(
        spark,
        body(
            make_bed_hit("1"),
            7,
            {"_source": "text"},
            make_bed_hit("4", alas="UTI", validado="sim"),
        ),
    )
    assert collect_sorted_rows(
        read_hits(pages_df, build_source_schema(["cnes"])), "hit_no", "source.cnes"
    ) == [
        (1, "1"),
        (2, None),
        (3, None),
        (4, "4"),
    ]
    assert collect_sorted_rows(
        parse_bed_reports(pages_df), "cnes", "ofertahosputi"
    ) == [(None, None), (None, None), ("1", 10), ("4", 10)]


def test_reads_json_and_jsonl_response_files(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        body(make_bed_hit("1"), make_bed_hit("2"), indent=2)
    )
    (tmp_path / "many.jsonl").write_text(
        f"{body(make_bed_hit('3'))}\n{body(make_bed_hit('4'))}\n"
    )
    json_df = read_response_files(spark, str(tmp_path / "one.json"))
    jsonl_df = read_response_files(
        spark, str(tmp_path / "many.jsonl"), one_per_line=True
    )
    assert collect_sorted_rows(parse_bed_reports(json_df.union(jsonl_df)), "cnes") == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]


def test_bed_search_returns_one_page_of_latest_reports(spark):
    hits = [
        make_bed_hit(str(day), time=f"2021-05-0{day}T10:00:00.000Z")
        for day in (1, 3, 2, 3)
    ]
    pages_df = make_pages_df(
        spark,
        body(
            *hits,
            make_bed_hit("no time", time=None),
            make_bed_hit("9", time="2022", state="ma"),
        ),
    )
    assert collect_sorted_rows(
        get_latest_bed_reports(pages_df, "MA", size=2), "place", "cnes"
    ) == [(1, "3"), (2, "2")]


def test_state_and_city_must_match_in_same_hit(spark):
    hits = [
        make_registry_hit(document="d1"),
        make_registry_hit(document="d2", state="PI"),
        make_registry_hit(document="d3", city="X"),
    ]
    assert collect_sorted_rows(
        get_document_ids_in_city(
            make_pages_df(spark, body(*hits, *hits)), "MA", "PINHEIRO"
        )
    ) == [("d1",)]


def test_field_inventory_distinguishes_numeric_strings_from_numbers(spark):
    source = {
        "a": 12,
        "b": "12",
        "c": 1.0,
        "d": "true",
        "e": True,
        "f": "[",
        "g": ["x"],
        "h": {},
        "i": None,
    }
    expected_types = [
        "integer",
        "string",
        "float",
        "string",
        "boolean",
        "string",
        "array",
        "object",
        "null",
    ]
    source |= {"j:": "", 'k:"1': ':"1', "l": 10**40, "m": -1e30}
    expected_types += ["string", "string", "integer", "float"]
    inventory_df = field_inventory(make_feed_df(spark, body({"_source": source})))
    assert collect_sorted_rows(inventory_df, "field_name", "json_type") == list(
        zip(source, expected_types, strict=True)
    )


def test_schema_inference_widens_types_to_fit_all_values(spark):
    first = {
        "beds": 1,
        "rate": 1,
        "mixed": 2,
        "Name": "A",
        "name": "a",
        "wards": ["x"],
        "geo": {"lat": 1.5},
    }
    second = {"beds": 2, "rate": 0.5, "mixed": "two", "hit_id": True, "a.b": None}
    flat_df = flatten_hits(
        make_pages_df(
            spark,
            body({"_id": "h1", "_source": first}),
            "<html>",
            body({"_source": second}),
        )
    )
    assert dict(flat_df.dtypes[2:]) == {
        "name": "string",
        "a_b": "string",
        "beds": "bigint",
        "geo": "struct<lat:double>",
        "hit_id_2": "boolean",
        "mixed": "string",
        "name_2": "string",
        "rate": "double",
        "wards": "array<string>",
    }
    assert collect_sorted_rows(
        flat_df,
        "beds",
        "hit_id",
        "name",
        "name_2",
        "mixed",
        "rate",
        "geo.lat",
        "wards",
        "hit_id_2",
    ) == [
        (1, "h1", "A", "a", "2", 1.0, 1.5, ["x"], None),
        (2, None, None, None, "two", 0.5, None, None, True),
    ]


def test_inferred_and_explicit_schemas_produce_same_rows(spark, odd_rows):
    inferred_df = search_response_auto_flatten(spark, odd_rows)
    explicit_df = vaccination_hits_flatten(spark, odd_rows)
    assert collect_sorted_rows(
        inferred_df.filter("feed = 'vaccination'"), *explicit_df.columns
    ) == collect_sorted_rows(explicit_df)
    columns = ["cnes", "estadosigla", "validado", "alas"]
    reports_df = parse_bed_reports(read_table(spark, odd_rows, "bed_pages"))
    assert collect_sorted_rows(
        inferred_df.filter("feed = 'bed'"), *columns
    ) == collect_sorted_rows(reports_df, *columns)


def make_raw_source_page(spark, *sources: str):
    """Build a single-page DataFrame with one hit per raw JSON `_source` string."""
    return make_feed_df(
        spark,
        '{"hits": {"hits": ['
        + ",".join(f'{{"_source": {source}}}' for source in sources)
        + "]}}",
    )


def test_body_with_trailing_garbage_or_invalid_number_yields_no_rows(spark):
    valid_body = body(make_bed_hit(occupied=1.5))
    malformed_bodies = [valid_body + '],"x":[1', valid_body + '],"closed":true} junk']
    malformed_bodies += [valid_body.replace("1.5", number) for number in ("01.5", "1.")]
    assert parse_bed_reports(make_pages_df(spark, *malformed_bodies)).count() == 0


def test_number_in_string_field_keeps_original_formatting(spark):
    source = r'{"cnes": 12345678.0, "municipio" : 1.50 , "nomeCnes": -0, "observacao": "\": 1.50, \\", "altas": 1e1}'
    reports_df = parse_bed_reports(make_raw_source_page(spark, source))
    assert collect_sorted_rows(
        reports_df, "cnes", "municipio", "nomecnes", "observacao", "altas"
    ) == [("12345678.0", "1.50", "-0", '": 1.50, \\', None)]


def test_field_inventory_infers_type_from_raw_token_not_decoded_text(spark):
    source = r'{"a": "\u00347", "b": "\u0074rue", "c": "\u005bx] UBS", "d": 1e999, "e": -0, "f": "null"}'
    actual = dict(
        collect_sorted_rows(
            field_inventory(make_raw_source_page(spark, source)),
            "field_name",
            "json_type",
        )
    )
    assert actual == {
        "a": "string",
        "b": "string",
        "c": "string",
        "d": "float",
        "e": "integer",
        "f": "string",
    }


def test_flatten_preserves_precision_and_fields_through_parquet_round_trip(
    spark, tmp_path
):
    first = '{"big": 12345678901234567890123, "deep": {"x": [0.10000000000000000001]}, "id": 9007199254740993}'
    second = '{"none": {}, "only_here": 1, "twice": {"k": 1, "k": 2}, "cases": {"k": 1, "K": 2}}'
    flatten_hits(make_raw_source_page(spark, first, second)).write.parquet(
        str(tmp_path / "flat")
    )
    flat_df = spark.read.parquet(str(tmp_path / "flat"))
    assert collect_sorted_rows(
        flat_df, "hit_no", "big", "deep.x", "id", "none", "only_here", "twice", "cases"
    ) == [
        (
            1,
            "12345678901234567890123",
            ["0.10000000000000000001"],
            9007199254740993,
            None,
            None,
            None,
            None,
        ),
        (2, None, None, None, "{}", 1, '{"k":1,"k":2}', '{"k":1,"K":2}'),
    ]


def test_flatten_handles_wide_schemas(spark):
    source = {f"field_{i:04}": i for i in range(2001)}
    assert flatten_hits(make_pages_df(spark, body({"_source": source}))).first()[
        2:
    ] == tuple(range(2001))
