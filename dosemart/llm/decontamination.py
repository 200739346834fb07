"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items both keep the minimum n-gram hash of each window, so a shared window
always produces a shared fingerprint. Each fingerprint is stored with its surrounding words (a seed).
After the join, matches are extended in both directions over that context, which gives exact results
without rereading the text. A bounded-size bitmap filter lets the scan discard nearly all fingerprints
that do not occur in the benchmark.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    inline_outer,
    lit,
    pmod,
    reverse,
    shiftrightunsigned,
    sort_array,
    zip_with,
)

from dosemart.llm.arrays import as_lists, as_struct, lengths_to_offsets
from dosemart.llm.documents import (
    KEY,
    join_groups,
    map_texts,
    merge_spans,
    text_hash,
    join_annotations,
)
from dosemart.llm.words import NOT_ALPHANUMERIC, Anchors, Words
from dosemart.operators.joins import LookupTable, null_safe_join
from dosemart.storage.scratch import store

_SEED_SCHEMA = "struct<fingerprint: bigint, window: bigint, position: bigint, before: array<string>, onward: array<string>>"

_FILTER_CELLS_PER_SEED = 64
_MAX_FILTER_CELLS = 1 << 21


def _words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _common_prefix_length(first: Column, second: Column) -> Column:
    matches = zip_with(first, second, lambda x, y: coalesce(x == y, lit(False)))
    return array_position(array_append(matches, False), False) - 1


def _find_overlap_spans(scanned: DataFrame, item_seeds: LookupTable) -> DataFrame:
    """Return (`KEY`, item_id, start, end) rows for spans shared by documents and benchmark items."""
    # With plain `inline`, Spark would infer a filter and scan the texts a second time to evaluate it.
    seeds = scanned.select(*KEY, inline_outer("seeds"))
    extended = item_seeds.join_to(
        seeds.filter("fingerprint IS NOT NULL"), ["fingerprint", "window"]
    ).withColumns(
        {
            "start": col("position")
            - _common_prefix_length(reverse("before"), reverse("item_before")),
            "end": col("position")
            + _common_prefix_length(col("onward"), col("item_onward")),
        }
    )
    return extended.filter("end - start >= window").select(
        *KEY, "item_id", "start", "end"
    )


@dataclass(frozen=True)
class Decontaminator:
    """Find and remove documents that contain a window of words from a benchmark item.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter.
    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null texts
    have no words. `gram_words` only affects performance: longer n-grams produce more fingerprints
    and fewer false positive candidates.
    """

    window_words: int = 10
    gram_words: int = 7

    def overlap(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `KEY`, `n_words`, `spans` and `item_ids` for each row of `docs`.

        `spans` holds the maximal word ranges covered by matching windows, as zero-based, end-exclusive
        (start, end) pairs. `item_ids` holds the matching items' ids as sorted, distinct strings; a null
        id becomes the empty string. Reads only `doc_id`, `item_id` and both `text` columns.
        """
        item_seeds = self._index(benchmark)
        scanned = store(self._scan(docs, item_seeds))
        matches = store(_find_overlap_spans(scanned, item_seeds))
        matched_items = matches.groupBy(*KEY).agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        annotations = null_safe_join(
            merge_spans(matches.drop("item_id").distinct(), "spans"), matched_items, KEY
        )
        return join_groups(scanned.drop("seeds"), annotations, KEY, "left").withColumns(
            {name: coalesce(name, array()) for name in ("spans", "item_ids")}
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that contain any benchmark window and return the rest unchanged."""
        item_seeds = self._index(benchmark)
        matches = _find_overlap_spans(self._scan(docs, item_seeds), item_seeds)
        return join_annotations(docs, matches.select(*KEY).distinct(), "left_anti")

    def _index(self, benchmark: DataFrame) -> LookupTable:
        """Build a lookup table of each benchmark item's distinct seeds."""
        item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
        item_seeds = benchmark.select(
            item_id,
            inline(map_texts(self._item_seeds, f"array<{_SEED_SCHEMA}>", "text")),
        )
        renamed = item_seeds.drop("position").withColumnsRenamed(
            {"before": "item_before", "onward": "item_onward"}
        )
        return LookupTable(renamed.distinct())

    def _scan(self, docs: DataFrame, item_seeds: LookupTable) -> DataFrame:
        """Return each row's `KEY`, `n_words` and the `seeds` that may match a benchmark item."""
        scan = map_texts(
            self._scanner(item_seeds.rows),
            f"n_words bigint, seeds array<{_SEED_SCHEMA}>",
            "text",
        ).alias("scan")
        return docs.select("doc_id", text_hash(), scan).select(*KEY, "scan.*")

    def _seeds(
        self,
        words: Words,
        window_sizes: list[int],
        predicate: Callable[[int, Anchors], np.ndarray],
    ) -> pa.Array:
        """Extract each text's seeds that satisfy `predicate`, for every window size."""
        chunks = []
        for window_size in window_sizes or [self.window_words]:
            anchors = words.winnow(window_size, min(self.gram_words, window_size))
            mask = predicate(window_size, anchors)
            chunks.append(
                [
                    np.full(mask.sum(), window_size),
                    *(values[mask].view(np.int64) for values in anchors),
                ]
            )
        table = np.hstack(chunks)
        window_size, fingerprint, position, start, end = table[:, np.argsort(table[2])]
        text_indices = words.text_of(position)
        seeds = as_struct(
            fingerprint=fingerprint,
            window=window_size,
            position=position - words.offsets[text_indices],
            before=words.lists(start, position),
            onward=words.lists(position, end),
        )
        return as_lists(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(words.counts))),
            seeds,
        )

    def _item_seeds(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        lengths = np.minimum(words.counts, self.window_words)
        window_sizes = np.unique(lengths[lengths > 0]).tolist()
        return self._seeds(
            words,
            window_sizes,
            lambda size, anchors: lengths[words.text_of(anchors.position)] == size,
        )

    def _scanner(self, item_seeds: DataFrame) -> Callable[[pa.Array], pa.Array]:
        """Build the document scan kernel. Its filter is capped at 16 MB; saturation only adds candidate seeds."""
        num_seeds, window_sizes = item_seeds.agg(
            count("*"), collect_set("window")
        ).first()
        bitmap = np.zeros(
            min(_FILTER_CELLS_PER_SEED * num_seeds + 1, _MAX_FILTER_CELLS), np.uint64
        )
        cell = pmod(shiftrightunsigned("fingerprint", 6), lit(len(bitmap))).alias(
            "cell"
        )
        cell_masks = (
            item_seeds.groupBy(cell)
            .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
            .toArrow()
        )
        bitmap[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )

        def might_contain(window_size: int, anchors: Anchors) -> np.ndarray:
            cell_indices, bit_offsets = np.divmod(anchors.hash, np.uint64(64))
            return (
                bitmap[cell_indices % np.uint64(len(bitmap))] >> bit_offsets
                & np.uint64(1)
            ).astype(bool)

        def scan(texts: pa.Array) -> pa.Array:
            words = _words(texts)
            return as_struct(
                n_words=words.counts,
                seeds=self._seeds(words, window_sizes, might_contain),
            )

        return scan
