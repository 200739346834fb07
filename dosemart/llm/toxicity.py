"""k-nearest-neighbour toxicity scoring that returns the nearest labelled examples as evidence.

A few abusive words barely affect cosine similarity over the full vocabulary. So, as is standard for kNN
(Yang and Pedersen, "A Comparative Study on Feature Selection in Text Categorization", 1997), feature
selection restricts the comparison to terms associated with the label. The search is exact in that space.
Cosine similarity cannot distinguish one isolated word from sustained abuse, so votes are also weighted by
the salience of those terms in the text. The salience coefficient is learned from the labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from dosemart.llm.arrays import as_lists, as_struct, from_lists, lengths_to_offsets
from dosemart.llm.block_max import BlockMaxIndex, SparseRows
from dosemart.llm.documents import (
    map_texts,
    slice_batch,
    text_hash,
    sanitize_text,
    expand_struct,
)
from dosemart.llm.jaccard_join import Banding
from dosemart.llm.terms import TfIdf, count_terms
from dosemart.llm.words import word_shingles
from dosemart.storage.scratch import stored

# A term is informative if it is at least twice as frequent in toxic examples as in clean ones (G-test, p = 0.0001).
_MIN_LIFT = 2.0
_MIN_G = 15.1

# Two examples are near-duplicates if their shingle sets reach this Jaccard similarity.
_COPY_SIMILARITY = 0.8
_SHINGLE_WORDS = 5
_BANDING = Banding.for_recall(_COPY_SIMILARITY, 0.9999)

_RIDGE = 0.01
_CALIBRATION_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ToxicityScorer:
    """An index of labelled examples, with a logistic calibration that converts their votes to a probability."""

    tfidf: TfIdf
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_is_toxic: np.ndarray
    neighbours: int
    calibration: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        neighbours: int = 15,
        max_examples: int = 50_000,
        max_postings: int = 2_000_000,
    ) -> "ToxicityScorer":
        """Fit on the documents whose `doc_id` has a non-null `toxic` in `labels`. Conflicting labels resolve to 1.

        Uses a deterministic sample of at most `max_examples` documents, reduced if the index would
        exceed `max_postings`, since every task gets a copy. Document frequencies cover all of `docs`.
        A sampled text is dropped only if it is a near-duplicate of another with the same label, meaning
        that their sets of 5-word shingles have a Jaccard similarity of at least 0.8.
        """
        with (
            stored(_sample_examples(docs, labels, max_examples)) as sample,
            stored(_deduplicate_sample(sample)) as examples,
        ):
            with stored(_select_informative_terms(examples)) as terms:
                num_postings = terms.agg(coalesce(F.sum("examples"), lit(0))).first()[0]
                if num_postings > max_postings:
                    reduced_max_examples = (
                        min(examples.count(), max_examples)
                        * max_postings
                        // num_postings
                    )
                    return cls.fit(
                        docs, labels, neighbours, reduced_max_examples, max_postings
                    )
                vocabulary = (
                    terms.toArrow()["term"].combine_chunks().cast(pa.string()).sort()
                )
            tfidf = TfIdf(vocabulary, _inverse_document_frequencies(docs, vocabulary))
            scorer = cls(tfidf, *_index_examples(examples, tfidf), neighbours)
            votes = map_texts(
                scorer._votes_of_others,
                "toxic double, clean double, salient double",
                "text",
                "doc_id",
            )
            vote_counts = (
                examples.groupBy(votes.alias("votes"), "is_toxic")
                .count()
                .select("votes.*", "is_toxic", "count")
            )
            return replace(scorer, calibration=_calibrate(vote_counts.toArrow()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score`, `terms` and `evidence` columns, without a shuffle.

        The results depend only on the full `text`. `score` is the probability of label 1, `terms` lists
        the terms that were compared, and `evidence` lists the nearest examples, with ties broken
        deterministically. A text with no vocabulary terms, including a null or empty one, has no evidence
        and its score reflects the labels of such examples. If nothing was learned, every score is 1/3.
        """
        return expand_struct(docs, self._assessment())

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.filter(self._assessment()["score"] < threshold)

    def _assessment(self) -> Column:
        evidence_type = "array<struct<doc_id: bigint, toxic: boolean, cosine: double>>"
        return map_texts(
            self._assess_texts,
            f"score double, terms array<string>, evidence {evidence_type}",
            "text",
        )

    def _votes(
        self, indices: np.ndarray, cosines: np.ndarray, salience: np.ndarray
    ) -> np.ndarray:
        """Return the toxic, clean and salience-weighted toxic votes, each as ln(1 + weight).

        Each neighbour is weighted by its squared cosine similarity.
        """
        is_toxic = np.append(self.example_is_toxic, False)[indices]
        toxic, clean = (
            (cosines**2 * mask).sum(axis=1) for mask in (is_toxic, ~is_toxic)
        )
        return np.log1p([toxic, clean, toxic * salience])

    def _votes_of_others(self, texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        """Compute leave-one-out votes, excluding each example from its own neighbours."""
        vectors, salience = self.tfidf.vectors_with_salience(texts)
        indices, cosines = self.index.nearest(vectors, self.neighbours + 1)
        is_other = (
            np.append(self.example_ids, 0)[indices] != doc_ids.to_numpy()[:, None]
        )
        is_neighbour = is_other & (is_other.cumsum(axis=1) <= self.neighbours)
        toxic, clean, salient = self._votes(indices, cosines * is_neighbour, salience)
        return as_struct(toxic=toxic, clean=clean, salient=salient)

    def _assess_texts(self, texts: pa.Array) -> pa.Array:
        vectors, salience = self.tfidf.vectors_with_salience(texts)
        indices, cosines = self.index.nearest(vectors, self.neighbours)
        log_odds = self.calibration[0] + (
            self.calibration[1:, None] * self._votes(indices, cosines, salience)
        ).sum(axis=0)
        found = indices >= 0
        evidence = as_struct(
            doc_id=self.example_ids[indices[found]],
            toxic=self.example_is_toxic[indices[found]],
            cosine=cosines[found],
        )
        return as_struct(
            score=(1 + np.tanh(log_odds / 2)) / 2,
            terms=as_lists(vectors.offsets, self.tfidf.vocabulary.take(vectors.terms)),
            evidence=as_lists(lengths_to_offsets(found.sum(axis=1)), evidence),
        )


def _minhash_buckets(texts: pa.Array) -> pa.Array:
    buckets = _BANDING.buckets(*word_shingles(texts, _SHINGLE_WORDS))
    return as_lists(
        _BANDING.bands * np.arange(len(texts) + 1), buckets.ravel().view(np.int64)
    )


def _are_near_duplicates(texts: pa.Array, others: pa.Array) -> pa.Array:
    def build_shingle_sets(text_array: pa.Array) -> list[np.ndarray]:
        offsets, shingles = word_shingles(text_array, _SHINGLE_WORDS)
        return [
            np.unique(text_shingles)
            for text_shingles in np.split(shingles, offsets[1:-1])
        ]

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return (
            intersection_size / (len(left) + len(right) - intersection_size)
            >= _COPY_SIMILARITY
        )

    return pa.array(
        map(is_similar, build_shingle_sets(texts), build_shingle_sets(others)),
        pa.bool_(),
        size=len(texts),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct (doc_id, text, is_toxic) rows and add their MinHash LSH `buckets`."""
    sample = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("is_toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    distinct_df = labelled_df.withColumn(
        "doc_id", col("doc_id").cast("bigint")
    ).distinct()
    return distinct_df.withColumn(
        "buckets", map_texts(_minhash_buckets, "array<bigint>", "text")
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates of the first text in each (label, bucket) group from the materialized sample.

    A cluster of near-duplicates would otherwise fill a whole neighbourhood and make all of its terms look
    informative. Different texts with a common passage can also share a bucket, so candidate pairs are
    verified against their full shingle sets.
    """
    keyed_df = sample.withColumn("key", struct(text_hash(), "doc_id"))
    postings = keyed_df.select("key", "is_toxic", explode("buckets").alias("bucket"))
    bucket_keys = ["is_toxic", "bucket"]
    shared_buckets = (
        postings.groupBy(*bucket_keys)
        .agg(F.min("key").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    candidate_pairs = (
        postings.join(shared_buckets, bucket_keys)
        .filter("key <> leader")
        .select("key", "leader")
        .distinct()
    )
    texts = keyed_df.select("key", sanitize_text("text").alias("text"))
    text_pairs = candidate_pairs.join(texts.toDF("leader", "other"), "leader").join(
        texts, "key"
    )
    duplicate_keys = text_pairs.filter(
        map_texts(_are_near_duplicates, "boolean", "text", "other")
    ).select("key")
    return keyed_df.join(duplicate_keys, "key", "left_anti").select(
        "doc_id", "text", "is_toxic"
    )


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_batch(pc.binary_length(batch["text"])):
            counts, terms = count_terms(batch["text"][row_slice])
            is_toxic = np.repeat(
                batch["is_toxic"][row_slice].to_numpy(zero_copy_only=False),
                counts.lengths,
            )
            label_counts = [
                np.bincount(counts.terms[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([terms, *label_counts], ["term", "toxic", "clean"])


def _select_informative_terms(examples: DataFrame) -> DataFrame:
    """Return the terms that meet the lift and G-test thresholds, with the number of `examples` containing each."""
    totals = examples.agg(count_if("is_toxic"), count_if(~col("is_toxic"))).first()
    total_toxic, total_clean = map(lit, totals)
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / sum(counts))).otherwise(0)
            for count in counts
        )

    split_loglik = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    return (
        examples.select(sanitize_text("text").alias("text"), "is_toxic")
        .mapInArrow(_count_by_label, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(toxic * total_clean >= _MIN_LIFT * clean * total_toxic)
        .filter(2 * (split_loglik - log_likelihood(total_toxic, total_clean)) >= _MIN_G)
        .select("term", (toxic + clean).alias("examples"))
    )


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF. Each task emits one count per term, plus its document total at the last index."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for row_slice in slice_batch(pc.binary_length(batch["text"])):
                np.add.at(
                    doc_counts,
                    count_terms(batch["text"][row_slice], vocabulary)[0].terms,
                    1,
                )
        yield pa.record_batch(
            [np.arange(len(doc_counts)), doc_counts], ["term", "documents"]
        )

    counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_documents, "term bigint, documents bigint"
    )
    totals = counts.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    doc_counts = np.zeros(len(vocabulary) + 1)
    doc_counts[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    return 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))


def _index_examples(
    examples: DataFrame, tfidf: TfIdf
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Return the index, ids and labels of examples with a vocabulary term, sorted by highest-weighted term."""

    def vectorize(texts: pa.Array) -> pa.Array:
        offsets, terms, weights = tfidf.vectors(texts)
        return as_struct(
            terms=as_lists(offsets, terms), weights=as_lists(offsets, weights)
        )

    table = (
        expand_struct(
            examples,
            map_texts(vectorize, "terms array<int>, weights array<double>", "text"),
        )
        .withColumn("main", array_max(arrays_zip("weights", "terms")))
        .select("doc_id", "is_toxic", "terms", "weights", "main", text_hash())
        .toArrow()
        .flatten()
    )
    # Filter in Arrow: Spark would evaluate the UDF again and permanently keep a second Python worker per core.
    table = table.filter(table["main.terms"].is_valid())
    table = table.take(
        np.lexsort(
            [
                table[name]
                for name in ("is_toxic", "text_hash", "main.weights", "main.terms")
            ]
        )
    )
    offsets, terms = from_lists(table["terms"].combine_chunks())
    vectors = SparseRows(
        offsets,
        terms.to_numpy(),
        table["weights"].combine_chunks().flatten().to_numpy(),
    )
    return (
        BlockMaxIndex(vectors, len(tfidf.vocabulary)),
        table["doc_id"].to_numpy(),
        table["is_toxic"].to_numpy(),
    )


def _calibrate(vote_counts: pa.Table) -> np.ndarray:
    """Fit Platt scaling: a logistic regression of smoothed labels on the three votes.

    One synthetic clean example with no votes stops an empty sample from classifying everything as toxic.
    Salience is used only if its coefficient is positive and significant, since a slope fitted to noise
    generalizes poorly to texts of other lengths.
    """
    vote_counts = vote_counts.sort_by(
        [(name, "ascending") for name in vote_counts.column_names]
    )
    *votes, is_toxic, counts = map(
        np.append, (column.to_numpy() for column in vote_counts), (0, 0, 0, False, 1)
    )
    features = np.column_stack((np.ones(len(counts)), *votes))
    targets = np.where(
        is_toxic,
        1 - 1 / (counts[is_toxic].sum() + 2),
        1 / (counts[~is_toxic].sum() + 2),
    )
    base_coefs, base_loglik = _fit_logistic_regression(
        features[:, :-1], targets, counts
    )
    full_coefs, full_loglik = _fit_logistic_regression(features, targets, counts)
    return (
        full_coefs
        if full_coefs[-1] > 0 and 2 * (full_loglik - base_loglik) >= _MIN_G
        else np.append(base_coefs, 0)
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the fitted coefficients and their log-likelihood. The first feature must be the intercept.

    Each step maximises a quadratic lower bound, which unlike Newton's method cannot overshoot.
    """
    ridge = np.diag([0] + [_RIDGE] * (features.shape[1] - 1))
    gradient_at_zero = features.T @ (counts * (targets - 0.5))
    coefs = np.zeros(features.shape[1])
    max_delta = np.inf
    while max_delta > _CALIBRATION_TOLERANCE:
        logits = np.maximum(np.abs(features @ coefs), 1e-9)
        curvature = (
            features.T * (counts * np.tanh(logits / 2) / (2 * logits)) @ features
        )
        new_coefs = np.linalg.solve(curvature + ridge, gradient_at_zero)
        coefs, max_delta = new_coefs, np.abs(new_coefs - coefs).max()
    logits = features @ coefs
    return coefs, counts @ (targets * logits - np.logaddexp(0, logits))
