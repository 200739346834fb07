"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit defines a binary split of the languages and is predicted by
a naive Bayes classifier over hashed character n-grams. A text is labeled with the language of the nearest
codeword, using the loss-weighted decoding of Escalera, Pujol and Radeva, "On the Decoding Process in Ternary
Error-Correcting Output Codes" (2010): each bit is weighted by its per-language training accuracy.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, log, when

from dosemart.llm.arrays import as_lists, as_struct, lengths_to_offsets, seeds
from dosemart.llm.documents import map_texts, slice_batch, sanitize_text, expand_struct
from dosemart.operators.frames import literal_frame
from dosemart.storage.scratch import stored

UNDETERMINED = "und"

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 0.1 / _BUCKETS

_MAX_LANGUAGES = 1000
_MAX_BITS = 31
_CODE_TRIALS = 64
_LANGUAGES_IN_MEMORY = 16

# A margin is the scaled mean log-likelihood ratio per n-gram. Neutral pseudo-counts shrink it for short texts.
_MARGIN_SCALE = 4.0
_NEUTRAL_GRAMS = 20


def codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of -1/+1 values per language.

    Uses an exhaustive code (one bit per binary split) if it fits in `_MAX_BITS`. Otherwise, samples random
    codes of `_MAX_BITS` balanced splits and picks the one with the largest minimum Hamming distance.
    """
    num_splits = 2 ** max(num_languages - 1, 0) - 1
    if num_splits <= _MAX_BITS:
        return (
            2 * (np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1)
            - 1
        )
    permutations = (
        seeds(_CODE_TRIALS * num_languages * _MAX_BITS)
        .reshape(_CODE_TRIALS, num_languages, _MAX_BITS)
        .argsort(axis=1)
    )
    off_diagonal = ~np.eye(num_languages, dtype=bool)
    return min(
        2 * (permutations % 2) - 1,
        key=lambda codebook: (codebook @ codebook.T)[off_diagonal].max(),
    )


def _gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and n-gram hash buckets, after lowercasing and collapsing ASCII non-letters to spaces."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    codepoints = np.frombuffer(
        "".join(terminated.to_pylist()).encode("utf-32-le"), "<u4"
    )
    is_letter = (codepoints > 127) | (
        (codepoints >= ord("a")) & (codepoints <= ord("z"))
    )
    indices = np.flatnonzero(is_letter | np.append(False, is_letter[:-1]))
    offsets = np.searchsorted(
        indices, lengths_to_offsets(pc.utf8_length(terminated).to_numpy())
    )
    # Left-pad each text with spaces so that n-grams never cross text boundaries.
    padded = np.insert(
        np.where(is_letter, codepoints, 32)[indices],
        np.repeat(offsets[:-1], _MAX_NGRAM_LENGTH - 1),
        32,
    )
    ends = np.arange(len(indices)) + np.repeat(
        np.arange(1, len(texts) + 1) * (_MAX_NGRAM_LENGTH - 1), np.diff(offsets)
    )
    hashes = np.ones(len(ends), np.uint32)
    buckets = np.empty((_MAX_NGRAM_LENGTH, len(ends)), np.int32)
    for lag in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[ends - lag]) * _MULTIPLIER
        buckets[lag] = hashes >> np.uint32(32 - _BUCKET_BITS)
    return offsets, buckets


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language, so that only counts are shuffled."""
    counts = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            language, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts)
            columns = [
                pa.repeat(language, len(buckets)),
                buckets,
                bucket_counts[buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "grams"])

    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            if language not in counts and len(counts) == _LANGUAGES_IN_MEMORY:
                yield from flush()
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_batch(pc.binary_length(texts)):
                buckets = _gram_buckets(texts[row_slice])[1].ravel()
                counts[language] = counts.get(language, 0) + np.bincount(
                    buckets, minlength=_BUCKETS
                )
    yield from flush()


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC classifier. `weights` has shape (bits, buckets); `codewords` and `reliability` are (languages, bits)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "LanguageIdentifier":
        """Train on all rows with a non-null `lang` and at least one letter in `text`, without deduplicating.

        Only aggregates are collected to the driver: at most 32 MB, regardless of corpus size. More than
        1,000 distinct languages is treated as invalid input and raises ValueError.
        """
        examples = examples.select("lang", sanitize_text("text").alias("text"))
        examples = examples.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        partial_counts = examples.mapInArrow(
            _count_grams, "lang string, bucket bigint, grams bigint"
        )
        with stored(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("grams").alias("grams"))
        ) as counts:
            totals = dict(
                sorted(counts.groupBy("lang").sum("grams").take(_MAX_LANGUAGES + 1))
            )
            if len(totals) > _MAX_LANGUAGES:
                raise ValueError(
                    f"lang has over {_MAX_LANGUAGES} different values; is it a column of languages?"
                )
            codebook = codewords(len(totals))
            model = cls(
                tuple(totals),
                codebook,
                _bit_weights(counts, totals, codebook),
                np.ones(codebook.shape),
            )
        return replace(model, reliability=model._measure_reliability(examples))

    def predict(self, docs: DataFrame, min_score: float = 0.9) -> DataFrame:
        """Add or overwrite the `lang_pred`, `score`, `runner_up` and `ambiguous` columns.

        Predictions use the full `text` and no other input. The score (0 to 1) is the nearest codeword's
        softmax probability over negative distances; scores below `min_score` are flagged as ambiguous.
        Ties are broken by language sort order. Null texts and texts without letters get `und` with
        score 0, as do all texts if the model has no languages.
        """
        schema = "lang_pred string, score double, runner_up string"
        predictions = expand_struct(
            docs, map_texts(self._predict_texts, schema, "text")
        )
        return predictions.withColumn("ambiguous", col("score") < min_score)

    def _margins(self, texts: pa.Array) -> np.ndarray:
        """Compute the classifier margin for each text and bit. Positive values favor +1."""
        offsets, buckets = _gram_buckets(texts)
        lengths = np.diff(offsets)
        nonempty_rows = np.flatnonzero(lengths)
        sums = np.zeros((len(texts), len(self.weights)))
        for bucket_ids in buckets:
            bucket_ids = bucket_ids.astype(np.intp)
            for bit, weights in enumerate(self.weights):
                sums[nonempty_rows, bit] += np.add.reduceat(
                    weights[bucket_ids], offsets[nonempty_rows]
                )
        return (
            _MARGIN_SCALE
            * sums
            / (_MAX_NGRAM_LENGTH * lengths + _NEUTRAL_GRAMS)[:, None]
        )

    def _measure_reliability(self, examples: DataFrame) -> np.ndarray:
        """Compute each bit's accuracy per language, normalized to a mean of 1 within each language."""
        num_bits = len(self.weights)
        if not num_bits:
            return self.reliability

        def predict_bits(texts: pa.Array) -> pa.Array:
            return as_lists(
                num_bits * np.arange(len(texts) + 1), self._margins(texts).ravel() > 0
            )

        predictions = examples.select(
            "lang", map_texts(predict_bits, "array<boolean>", "text").alias("bits")
        )
        rate_exprs = [
            (count_if(col("bits")[bit]) + 1) / (count("*") + 2)
            for bit in range(num_bits)
        ]
        positive_rates = np.array(
            [
                row[1:]
                for row in sorted(
                    predictions.groupBy("lang").agg(*rate_exprs).collect()
                )
            ]
        )
        accuracy = np.where(self.codewords > 0, positive_rates, 1 - positive_rates)
        return accuracy / accuracy.mean(axis=1, keepdims=True)

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each row of margins against each language's codeword."""
        weighted_losses = (
            np.einsum(
                "tb,lb->tl",
                np.logaddexp(0, -sign * margins),
                self.reliability * (self.codewords == sign),
            )
            for sign in (-1, 1)
        )
        return sum(weighted_losses)

    def _predict_texts(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.languages, None, None], pa.string())
        distances = np.pad(
            self.distances(self._margins(texts)),
            ((0, 0), (0, 2)),
            constant_values=np.finfo(float).max,
        )
        ranking = distances.argsort(axis=1, kind="stable")
        scores = 1 / np.exp(distances.min(axis=1, keepdims=True) - distances).sum(
            axis=1
        )
        can_classify = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        return as_struct(
            lang_pred=pc.if_else(
                can_classify, labels.take(ranking[:, 0]), UNDETERMINED
            ),
            score=scores * can_classify,
            runner_up=pc.if_else(can_classify, labels.take(ranking[:, 1]), None),
        )


def _bit_weights(
    counts: DataFrame, totals: dict[str, int], codebook: np.ndarray
) -> np.ndarray:
    """Compute the log frequency ratio of the +1 and -1 classes per bit and bucket, weighting languages equally."""
    weights = np.zeros((codebook.shape[1], _BUCKETS), np.float32)
    if not len(weights):
        return weights
    rows = zip(totals, totals.values(), codebook.tolist(), strict=True)
    languages = literal_frame(
        counts.sparkSession, rows, "lang string, total bigint, codeword array<int>"
    )

    def class_frequency(bit: int, sign: int) -> Column:
        frequency = when(
            col("codeword")[bit] == sign, col("grams") / col("total")
        ).otherwise(0)
        return F.sum(frequency) / int((codebook[:, bit] == sign).sum()) + _SMOOTHING

    log_ratios = [
        log(class_frequency(bit, 1) / class_frequency(bit, -1)).cast("float")
        for bit in range(len(weights))
    ]
    table = (
        counts.join(broadcast(languages), "lang")
        .groupBy("bucket")
        .agg(*log_ratios)
        .toArrow()
    )
    buckets, *weights_by_bit = (column.to_numpy() for column in table.columns)
    weights[:, buckets] = weights_by_bit
    return weights
