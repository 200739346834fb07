"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dosemart.operators.frames import literal_frame

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "anchor bucket count decoded deleted_lines end fingerprint line node position rank repeats right_doc_id salt "
    "score shard start text_hash token_ids"
).split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words that are unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows covering nulls, empty, blank and very long texts, special characters, and duplicate rows and IDs."""
    duplicate_text = f"{make_random_text(901, 30)}\n{make_random_text(902, 30)}"
    return [
        (-5, None),
        (901, ""),
        (902, " \n\t \n"),
        (903, "?! 123"),
        (
            904,
            "Ünïcödé 漢字 🙂 J\u030c a b \x00 it's <|endoftext|> <|EndOfText|> ^ x.\r\n",
        ),
        (
            905,
            "\n".join(make_random_text(1000 + line_no, 100) for line_no in range(1500)),
        ),
        (906, "z" * 50_000),
        (907, duplicate_text),
        (907, duplicate_text),
        (908, make_random_text(903, 40)),
        (908, make_random_text(904, 40)),
        (None, make_random_text(905, 40)),
        (None, make_random_text(903, 40)),
        (None, None),
        (2**62, "last"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with an extra column for each name in `CLASHING_NAMES`."""
    docs = literal_frame(spark, rows, "doc_id bigint, text string")
    return docs.withColumns({name: lit("extra") for name in CLASHING_NAMES})
