"""Classify texts by domain using naive Bayes on byte bigrams, with calibrated posteriors.

Naive Bayes is overconfident on long texts, so its log likelihoods are normalized for length and
scaled by an inverse temperature tuned on held-out labelled documents. When texts carry no signal
about their domain, the posteriors fall back to the priors.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.batches import as_lists, as_matrix, as_ragged
from glyphmill.llm.corpus import (
    Batches,
    in_fold,
    sample_labelled_documents,
    map_batches,
)
from glyphmill.sources.scratch import materialize

MAX_LABELLED = 10_000
MAX_DOMAINS = 256
FEATURE_BITS = 12

# Search grid for calibration. The first value is used if all tie or there is no held-out data.
INVERSE_TEMPERATURES = [1.0, 0.0, *(2.0**power for power in range(-6, 5))]


class DomainClassifier(NamedTuple):
    """Naive Bayes model: sorted ``domains``, their log priors and per-feature log likelihoods."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    sharpness: float = INVERSE_TEMPERATURES[0]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log likelihood per domain, divided by sqrt(bigram count)."""
        rows = [
            n @ self.log_likelihoods / max(1, n.sum()) ** 0.5
            for n in _count_byte_bigrams(texts)
        ]
        return np.reshape(rows, (len(texts), len(self.domains)))

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return each text's domain probabilities. An empty text gets the priors."""
        return np.exp(self.log_posteriors(self.evidence(texts)))

    def log_posteriors(self, evidence: np.ndarray) -> np.ndarray:
        """Return the log probability of each domain given ``evidence``."""
        logits = self.log_priors + self.sharpness * evidence
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DomainClassifier:
    """Train on at most ``max_labelled`` of the documents in ``labels`` (``doc_id``, ``label``).

    Null labels are ignored. With no labelled documents, the model has a single domain named "".
    """
    string_labels = labels.select("doc_id", F.col("label").cast("string"))
    sample = materialize(
        sample_labelled_documents(docs, string_labels, max_labelled).dropDuplicates(
            ["doc_id"]
        )
    )
    domain_counts = dict(sorted(sample.groupBy("label").count().collect())) or {"": 1}
    if len(domain_counts) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
    domains = list(domain_counts)
    sample = sample.withColumn(
        "label", F.array_position(F.lit(domains), F.col("label")) - 1
    )

    def count_features(batches: Batches) -> Batches:
        counts = np.zeros((1 << FEATURE_BITS, len(domains)))
        for batch in batches:
            for domain, bigram_counts in zip(
                batch["label"].to_numpy(), _count_byte_bigrams(batch["text"])
            ):
                counts[:, domain] += bigram_counts
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    is_held_out = in_fold(5, 0)
    partial_counts = map_batches(
        sample.filter(~is_held_out), count_features, "cell long, n double"
    )
    cells, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    counts = np.ones((1 << FEATURE_BITS, len(domains)))
    counts.ravel()[cells.to_numpy()] += totals.to_numpy()
    priors = np.array(list(domain_counts.values())) / sum(domain_counts.values())
    classifier = DomainClassifier(
        domains, np.log(priors), np.log(counts / counts.sum(axis=0))
    )
    return _calibrate(classifier, sample.filter(is_held_out))


def _calibrate(classifier: DomainClassifier, held_out: DataFrame) -> DomainClassifier:
    @F.arrow_udf("array<double>")
    def compute_evidence(texts: pa.Array) -> pa.Array:
        return as_lists(classifier.evidence(texts))

    labels, evidence_lists = (
        held_out.select("label", compute_evidence("text")).toArrow().columns
    )
    evidence = as_matrix(evidence_lists, len(classifier.domains))
    label_indices = np.arange(len(labels)), labels.to_numpy()
    candidates = [
        classifier._replace(sharpness=inv_temperature)
        for inv_temperature in INVERSE_TEMPERATURES
    ]
    return max(
        candidates,
        key=lambda model: model.log_posteriors(evidence)[label_indices].sum().round(6),
    )


def _count_byte_bigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a vector of hashed byte bigram counts for each text."""
    offsets, data = as_ragged(texts)
    # 40503 is 2^16 divided by the golden ratio, for multiplicative hashing.
    features = (
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ) * 40503 >> 16 - FEATURE_BITS
    for start, end in pairwise(offsets.tolist()):
        bigrams = features[start : max(start, end - 1)]
        yield np.bincount(bigrams, minlength=1 << FEATURE_BITS).astype(np.float64)
