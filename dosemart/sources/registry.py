"""Parsers for the vaccination registry's search service, which provides incremental updates to the full extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosemart.model import CONTRACT_COLUMNS, WITHDRAWN_STATUS
from dosemart.sources.search import read_hits, build_source_schema


def parse_feed_records(
    pages: DataFrame, columns: Sequence[str] = CONTRACT_COLUMNS
) -> DataFrame:
    """Flatten every hit with a non-null source into an extract record, regardless of status."""
    return (
        read_hits(pages, build_source_schema(columns))
        .filter("source IS NOT NULL")
        .select("source.*")
    )


def parse_feed_versions(
    pages: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse hits into document versions: the `keep` columns, document_id, data_importacao, withdrawn and `columns`."""
    return (
        read_hits(
            pages, build_source_schema(["status", "data_importacao", *columns]), keep
        )
        .filter("source IS NOT NULL")
        .selectExpr(
            *keep,
            "hit_id AS document_id",
            f"source.status <=> '{WITHDRAWN_STATUS}' AS withdrawn",
            "source.* EXCEPT (status)",
        )
    )
