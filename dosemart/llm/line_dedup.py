"""Line-level deduplication that keeps the first occurrence of each repeated run, using only DataFrame operations.

Lines are mapped to ids, and consecutive repeated lines form id sequences. In the suffix array of these
sequences, all occurrences of a run are adjacent and form one longest common prefix (LCP) interval.
The search shuffles only hashes and positions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    count,
    flatten,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dosemart.functions.rows import fresh_name
from dosemart.llm.documents import (
    KEY,
    corpus_order,
    join_groups,
    merge_spans,
    text_hash,
    join_annotations,
)
from dosemart.llm.suffix_array import lcp_intervals, build_suffix_array
from dosemart.storage.scratch import store, stored

_WHITE_SPACE = " \t\n\v\f\r"


def split_lines(text: Column | str) -> Column:
    """Split text into lines, attaching blank lines to the preceding line. Leading blank lines form a single line."""
    return split(text, r"\n(?=[^\S\n]*+\S)")


def _remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by `spans`, which must be sorted and non-overlapping."""

    def build_mask(span: Column, index: Column) -> Column:
        gap = span["start"] - coalesce(get(spans, index - 1)["end"], lit(0))
        return concat(
            array_repeat(lit(False), gap),
            array_repeat(lit(True), span["end"] - span["start"]),
        )

    mask = flatten(transform(spans, build_mask))
    masked_lines = zip_with(
        split_lines(text),
        mask,
        lambda line, deleted: when(deleted, None).otherwise(line),
    )
    return array_join(masked_lines, "\n")


@dataclass(frozen=True)
class LineDeduplicator:
    """Deduplicates runs of at least `min_lines` lines and single lines of at least `min_chars` characters.

    By default, every repeated line qualifies regardless of length. `min_chars` applies only if `min_lines` > 1.

    Lines come from `split_lines`, are zero-indexed, and are compared after trimming whitespace. The first
    occurrence is the one with the lowest `doc_id` (nulls last), then the lowest line number. Rows with
    the same id and text are treated as a single document rather than as duplicates.
    """

    min_lines: int = 1
    min_chars: int = 50

    def repeated_runs(self, docs: DataFrame) -> DataFrame:
        """Return each occurrence of a repeated run: `KEY`, `run`, `start` and `end` lines, `copies` and `is_first`.

        A multi-line run extends as far as all of its occurrences match. Runs may overlap.
        """
        lines = self._repeated_lines(docs)
        intervals = lcp_intervals(
            build_suffix_array(lines.select("position", "end", "symbol")),
            self.min_lines,
        )
        starts = lines.join(intervals, "position")
        if self.min_lines > 1:
            starts = starts.unionByName(
                lines.filter("is_long").selectExpr(
                    "*", "-1 - symbol AS interval", "1L AS lcp"
                )
            )
        starts = store(starts.select(*KEY, "line", "interval", "lcp"))
        runs = starts.groupBy("interval").agg(
            count("*").alias("copies"),
            F.min("lcp").alias("length"),
            F.min(corpus_order("line")).alias("first"),
        )
        return join_groups(starts, runs.filter("copies > 1"), ["interval"]).select(
            *KEY,
            col("interval").alias("run"),
            col("line").alias("start"),
            (col("line") + col("length")).cast("int").alias("end"),
            "copies",
            (col("first") == corpus_order("line")).alias("is_first"),
        )

    def delete_repeats(
        self, docs: DataFrame, spans_column: str = "deleted_lines"
    ) -> DataFrame:
        """Remove duplicate runs from `text` and record their (start, end) spans in `spans_column`.

        Keeps all rows and overwrites `spans_column` if it exists. Null texts and texts without duplicates
        are unchanged. Texts consisting entirely of duplicates become empty.
        """
        duplicates = self.repeated_runs(docs).filter("NOT is_first")
        text, spans = col("text"), col(spans_column)
        return join_annotations(
            docs, merge_spans(duplicates, spans_column)
        ).withColumns(
            {
                "text": when(spans.isNull(), text).otherwise(
                    _remove_line_spans(text, spans)
                ),
                spans_column: coalesce(spans, array()),
            }
        )

    def keep_new_lines(self, docs: DataFrame) -> DataFrame:
        """Apply `delete_repeats`, then drop the spans column and any rows that deduplication made blank."""
        spans = fresh_name("spans")
        return (
            self.delete_repeats(docs, spans)
            .filter((size(spans) == 0) | col("text").rlike(r"\S"))
            .drop(spans)
        )

    def _repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Materialize lines that occur more than once as sequences. A repeated run cannot span any other line."""

        def fingerprint_line(line: Column) -> Column:
            return struct(
                when(line != "", xxhash64(line)).alias("line_hash"),
                F.hash(line).alias("line_check"),
                (length(line) >= self.min_chars).alias("is_long"),
            )

        trimmed = transform(
            split_lines("text"), lambda line: btrim(line, lit(_WHITE_SPACE))
        )
        hashed = docs.select(
            "doc_id", text_hash(), transform(trimmed, fingerprint_line).alias("lines")
        )
        with stored(hashed) as hashed:
            lines = hashed.select(
                *KEY, posexplode("lines").alias("line", "about")
            ).select(*KEY, "line", "about.*")
            lines, hash_cols = lines.filter(col("line_hash").isNotNull()), [
                "line_hash",
                "line_check",
            ]
            repeated = (
                lines.groupBy(*hash_cols)
                .count()
                .filter("count > 1")
                .sortWithinPartitions(*hash_cols)
            )
            with stored(
                repeated.select(
                    *hash_cols, monotonically_increasing_id().alias("symbol")
                )
            ) as symbols:
                return store(
                    _as_sequences(
                        join_groups(lines, symbols, hash_cols)
                        .drop(*hash_cols)
                        .distinct()
                    )
                )


def _as_sequences(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into sequences (gaps and islands), adding `position` and `end` columns."""
    island_id = col("line") - row_number().over(
        Window.partitionBy(*KEY).orderBy("line")
    )
    return (
        lines.withColumn("stretch", island_id)
        .withColumn(
            "last_line", F.max("line").over(Window.partitionBy(*KEY, "stretch"))
        )
        .sortWithinPartitions(*KEY, "line")
        .withColumn("position", monotonically_increasing_id())
        .selectExpr(
            *KEY,
            "line",
            "is_long",
            "symbol",
            "position",
            "position + last_line - line + 1 AS end",
        )
    )
