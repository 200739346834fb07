"""End-to-end pipeline tests on a corpus that exercises every stage. The toxic content is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from dosemart.llm.byte_bpe import ByteBpe
from dosemart.llm.inputs import BYTE_BPE_FILE, read_table, tokenizer_path
from dosemart.operators.frames import literal_frame
from tests.llm.corpus import documents, make_edge_case_documents, make_random_text

FOOTER = make_random_text(300, 12)
EXAM = make_random_text(301, 15)
TOXIC = [(seed, f"{make_random_text(seed, 20)} ñø7") for seed in range(20)]
CLEAN = [(seed, make_random_text(seed, 20)) for seed in range(20, 100)]
PLANTED_DOCUMENTS = [
    (100, f"{make_random_text(100, 20)} ñø7\n{FOOTER}"),
    (101, f"{make_random_text(101, 20)}\n{FOOTER}"),
    (102, f"{FOOTER}\n{make_random_text(102, 20)}"),
    (103, FOOTER),
    (104, make_random_text(104, 100)),
    (105, f"{make_random_text(104, 100)} edited"),
    (106, f"{make_random_text(106, 50)} {EXAM}"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pipeline")
    docs = documents(
        spark, [*TOXIC, *CLEAN, *PLANTED_DOCUMENTS, *make_edge_case_documents()]
    )
    tables = {
        "documents": docs.selectExpr(
            "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
        ),
        "labels": literal_frame(
            spark,
            [(seed, int(seed < 20)) for seed in range(100)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": literal_frame(spark, [(1, EXAM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, corpus):
    tokens_df = corpus_pipeline.run(spark, corpus)
    rows = (
        ByteBpe.from_rank_file(tokenizer_path(BYTE_BPE_FILE))
        .decode(tokens_df)
        .collect()
    )
    retained_edge_cases = [
        make_edge_case_documents()[i] for i in (0, 3, 4, 5, 6, 7, 9, 10, 11, 14)
    ]
    expected = [
        *CLEAN,
        PLANTED_DOCUMENTS[1],
        (102, make_random_text(102, 20)),
        PLANTED_DOCUMENTS[4],
        *retained_edge_cases,
    ]
    decoded = Counter((row.doc_id, row.decoded.decode()) for row in rows)
    assert decoded == Counter((doc_id, text or "") for doc_id, text in expected)
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in rows
    )


def test_line_deduplication_updates_n_chars(spark, corpus):
    deduplicated_df = corpus_pipeline.delete_repeated_lines(
        spark, read_table(spark, corpus, "documents"), corpus
    )
    assert deduplicated_df.filter("doc_id = 102").first().n_chars == len(
        make_random_text(102, 20)
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_contaminated]
)
def test_filter_stages_evaluate_udf_at_most_once_per_action(
    spark, corpus, monkeypatch, capsys, stage
):
    docs = read_table(spark, corpus, "documents")
    udf_node_counts = []

    def spy_on(action):
        def wrapper(df):
            df.explain()
            udf_node_counts.append(capsys.readouterr().out.count("ArrowEvalPython"))
            return action(df)

        return wrapper

    monkeypatch.setattr(type(docs), "toArrow", spy_on(type(docs).toArrow))
    monkeypatch.setattr(type(docs), "write", property(spy_on(type(docs).write.fget)))
    stage(spark, docs, corpus).toArrow()
    assert max(udf_node_counts) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_preserve_schema_and_handle_empty_input(spark, corpus, name, stage):
    docs = read_table(spark, corpus, "documents").filter("doc_id = 555")
    result_df = stage(spark, docs, corpus)
    assert result_df.collect() == []
    assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
