"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Documents are compared by the exact cosine similarity of their TF-IDF vectors. Only a few percent of
the words make a text toxic, so over the full vocabulary the nearest example would merely share its
topic. The vectors are therefore restricted to terms associated with the toxic label. A text that
contains any of them also gets a wildcard term counting all words, so its vector reflects their density.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quoteloom.llm.batches import iter_batch_slices, lengths_to_offsets, rebatch_by_size
from quoteloom.llm.block_max import BlockMaxIndex
from quoteloom.llm.columns import text, with_struct_fields
from quoteloom.llm.sampling import bounded_sample
from quoteloom.llm.terms import WILDCARD_TERM, count_terms, term_counts
from quoteloom.operators.latest import latest
from quoteloom.operators.lineage import drop_working_tables, working_table

# A term is selected if it is at least this many times likelier in a toxic example and its
# likelihood ratio is significant at about p = 0.0001.
_MIN_LIFT = 4
_MIN_LIKELIHOOD_RATIO = 15

# Keeps the vote weight of an identical example finite.
_MIN_DISTANCE = 0.25

_SparseVector = tuple[np.ndarray, np.ndarray]
_EMPTY_VECTOR = np.empty(0, np.int32), np.empty(0)


def compute_tf_idf_vectors(
    bags: pa.StructArray, idf: np.ndarray
) -> list[_SparseVector]:
    """Return L2-normalized (terms, weights) vectors, weighted by ``(1 + ln(count)) * idf``."""
    term_lists = bags.field("terms")
    terms = term_lists.flatten().to_numpy()
    sizes = term_lists.value_lengths().to_numpy()
    weights = (1 + np.log(bags.field("counts").flatten().to_numpy())) * idf[terms]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    return [
        (terms[start:stop], weights[start:stop])
        for start, stop in pairwise(lengths_to_offsets(sizes))
    ]


def _compute_informative_vectors(
    bags: pa.StructArray, idf: np.ndarray
) -> list[_SparseVector]:
    """Compute TF-IDF vectors, replacing those with only the wildcard term by the empty vector."""
    return [
        vector if len(vector[0]) > 1 else _EMPTY_VECTOR
        for vector in compute_tf_idf_vectors(bags, idf)
    ]


@dataclass(frozen=True)
class KnnModel:
    """Indexed training examples and the logistic ``curve`` that calibrates votes to probabilities."""

    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def search(
        self, vectors: list[_SparseVector], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each vector's ``k`` nearest examples and cosine similarities, caching repeat queries."""
        cache = {}
        for terms, weights in vectors:
            if (key := terms.tobytes() + weights.tobytes()) not in cache:
                cache[key] = self.index.nearest(terms, weights, k)
            yield cache[key]

    def vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the distance-weighted share of toxic votes. Orthogonal examples have zero weight,
        and adding one to the denominator keeps a few distant examples from deciding the result.
        """
        weights = similarities / (1 - similarities + _MIN_DISTANCE)
        return weights @ self.labels[indices] / (weights.sum() + 1)

    def judge(self, bags: pa.StructArray) -> pa.StructArray:
        results = list(
            self.search(_compute_informative_vectors(bags, self.idf), self.neighbours)
        )
        votes = np.array([self.vote(*nearest) for nearest in results])
        indices, similarities = map(np.concatenate, zip(*results))
        evidence = pa.StructArray.from_arrays(
            [self.doc_ids[indices], self.labels[indices], similarities],
            ["doc_id", "toxic", "cosine"],
        )
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets([len(hits) for hits, _ in results]), evidence
        )
        scores = 1 / (1 + np.exp(-np.polyval(self.curve, votes)))
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method with a small ridge penalty."""
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = np.where(labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    inputs = np.vander(votes, 2)
    coefficients = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-inputs @ coefficients))
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + ridge * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, (targets - fitted) @ inputs - ridge * coefficients
        )
    return tuple(coefficients)


def _minhash(content: Column) -> Column:
    """Return the minimum hash over five-word shingles, which near-duplicates usually share."""

    def min_shingle_hash(words: list[bytes]) -> int:
        shingles = zip(*(words[offset:] for offset in range(min(5, len(words)))))
        return min(map(xxh3_64_intdigest, map(b" ".join, shingles)), default=0) >> 1

    @F.arrow_udf("bigint")
    def compute_minhashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_size(batches):
            yield pa.array(
                [min_shingle_hash(doc.split()) for doc in texts.to_pylist()], pa.int64()
            )

    return compute_minhashes(content.cast("binary"))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return a working table of labelled texts, dropping near-duplicates that would bias term selection."""
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, limit, "doc_id"))
    texts = docs.select("doc_id", F.make_valid_utf8(text()).alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = latest(texts, ["doc_id"], ["text"]).withColumn(
        "family", _minhash(F.col("text"))
    )
    return working_table(
        latest(texts, ["family", "toxic"], ["text", "doc_id"]), "examples"
    )


def _select_toxic_terms(examples: DataFrame) -> list[str]:
    """Select the terms associated with toxicity by Dunning's likelihood ratio, strongest first."""

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(pc.binary_length(batch["text"])):
                terms, rows, term_ids, _ = count_terms(batch["text"][batch_slice])
                term_label_ids = (
                    2 * term_ids + batch["toxic"][batch_slice].to_numpy()[rows]
                )
                counts = np.bincount(term_label_ids, minlength=2 * len(terms))
                yield pa.record_batch(
                    {"term": terms, "toxic": counts[1::2], "clean": counts[::2]}
                )

    total_toxic, total = examples.agg(F.sum("toxic"), F.count("*")).first()
    if not total_toxic or total_toxic == total:
        return []
    total_clean = total - total_toxic
    toxic = F.col("toxic")
    clean = F.col("clean")

    def divergence(toxic: Column, clean: Column) -> Column:
        share = (toxic + clean) / total
        cells = (toxic, share * total_toxic), (clean, share * total_clean)
        return sum(
            F.when(n > 0, 2 * n * F.ln(n / expected)).otherwise(0)
            for n, expected in cells
        )

    g_statistic = divergence(toxic, clean) + divergence(
        total_toxic - toxic, total_clean - clean
    )
    counts = examples.mapInArrow(
        count_by_label, "term string, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    is_predictive = (toxic / total_toxic >= _MIN_LIFT * clean / total_clean) & (
        g_statistic >= _MIN_LIKELIHOOD_RATIO
    )
    return [
        row.term
        for row in counts.filter(is_predictive)
        .orderBy(g_statistic.desc(), "term")
        .collect()
    ]


def _compute_idf(bags: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    frequencies = np.zeros(vocabulary_size)
    for term, count in (
        bags.select(F.explode("bag.terms")).groupBy("col").count().collect()
    ):
        frequencies[term] = count
    return np.log((1 + bags.count()) / (1 + frequencies)) + 1


def _fit_knn_model(examples: pa.Table, idf: np.ndarray, neighbours: int) -> KnnModel:
    """Index the examples and calibrate the model on their leave-one-out votes."""
    vectors = _compute_informative_vectors(examples["bag"].combine_chunks(), idf)
    terms, weights = map(np.concatenate, zip(*vectors, _EMPTY_VECTOR))
    example_indices = np.repeat(
        np.arange(len(vectors)), [len(term_ids) for term_ids, _ in vectors]
    )
    index = BlockMaxIndex(example_indices, terms, weights, len(idf))
    doc_ids = examples["doc_id"].cast(pa.int64()).to_numpy()
    labels = examples["toxic"].to_numpy()
    model = KnnModel(idf, index, doc_ids, labels, neighbours)

    votes = np.zeros(len(vectors))
    for example_index, (nearest, similarities) in enumerate(
        model.search(vectors, neighbours + 1)
    ):
        non_self = np.flatnonzero(nearest != example_index)[:neighbours]
        votes[example_index] = model.vote(nearest[non_self], similarities[non_self])
    return replace(model, curve=_fit_platt_scaling(votes, labels))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, neighbours: int = 5, max_examples: int = 20_000
) -> DataFrame:
    """Return each ``doc_id`` with the probability ``score`` that its text as a whole is toxic, and
    the ``evidence``: the nearest examples, each with its ``doc_id``, label and ``cosine`` similarity.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other label values, and labels for unknown or
    null ids, are ignored. An id with conflicting labels is treated as toxic, and if it has several
    texts only one is used. At most ``max_examples`` are sampled, and all their predictive terms are
    used. The broadcast index has one posting of at most 32 bytes per example and predictive term in
    it, so it scales with the sample rather than the corpus. Document frequencies cover all ``docs``.

    Identical texts get identical scores, and ties between examples are broken by a hash of their
    texts. A text with no predictive terms, such as a null or empty one, has no evidence and gets
    the same score as examples with none. If there are no examples, every score is 0.5.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    vocabulary = [*_select_toxic_terms(examples), WILDCARD_TERM]
    bag = term_counts(text(), vocabulary).alias("bag")
    bags = working_table(docs.select("doc_id", bag), "term-counts")
    idf = _compute_idf(bags, len(vocabulary))
    example_bags = working_table(
        examples.select("doc_id", "toxic", "family", bag), "example-terms"
    )
    # Sort similar examples together to tighten the index's per-block bounds.
    sorted_examples = example_bags.orderBy("bag.terms", "family", "toxic").toArrow()
    drop_working_tables(examples, example_bags)
    serialized_model = cloudpickle.dumps(
        _fit_knn_model(sorted_examples, idf, neighbours)
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(serialized_model)

    @F.arrow_udf(
        "score double, evidence array<struct<doc_id: bigint, toxic: int, cosine: double>>"
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(cloudpickle.loads(broadcast_model.value).judge, batches)

    return with_struct_fields(bags, score_batches("bag")).drop("bag")
