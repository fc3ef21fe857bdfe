"""Score document quality line by line with a conditional random field (CRF).

A line's features cover its character composition and repetition, plus the same features of the
previous and next lines. Labels are document-level, so each line inherits its document's label
during training. A document's quality score is the expected fraction of its text in good lines.

The CRF is trained on a bounded sample of the labelled documents. Scoring runs as part of the scan.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.functions.batches import as_ragged
from glyphmill.llm import chain_crf
from glyphmill.llm.arrays import (
    lengths_to_offsets,
    row_numbers,
    row_sums,
    run_starts,
    mix64,
    split_words,
    split_text_batches,
)
from glyphmill.llm.corpus import (
    Batches,
    sample_labelled_documents,
    map_batches,
    select_texts,
)
from glyphmill.sources.scratch import materialize

MAX_LABELLED = 10_000
MAX_LABELLED_LINES = 200_000

# The fraction of a line's bytes in each class is a feature. Unlisted bytes form one extra class.
BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"|",
]
SENTENCE_ENDS = b'.!?"'

# Base features are the byte class ratios plus seven others. The full feature vector adds the base
# features of both adjacent lines and a bias term.
N_BASE_FEATURES = len(BYTE_CLASSES) + 1 + 7
N_FEATURES = 3 * N_BASE_FEATURES + 1


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_lines: int = MAX_LABELLED_LINES,
) -> np.ndarray:
    """Train the CRF on ``labels`` (``doc_id``, ``label``: 1 is good) and return its parameters.

    Training uses a uniform sample of whole documents, capped at ``max_labelled`` documents and
    ``max_lines`` total lines. Null labels, labels with no matching document and blank texts are
    ignored. If no training data remains, the model scores every line 0.5.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 1 << 20):
            offsets, _, features = line_features(batch["text"])
            doc_features = pa.ListArray.from_arrays(
                offsets * N_FEATURES, features.ravel()
            )
            yield batch.drop_columns("text").append_column("features", doc_features)

    binary_labels = labels.select("doc_id", (F.col("label") == 1).alias("label"))
    sample = sample_labelled_documents(docs, binary_labels, max_labelled)
    schema = "doc_id long, label boolean, features array<float>"
    features_df = materialize(map_batches(sample, extract_features, schema))

    n_lines = F.sum(F.size("features") / N_FEATURES).alias("n")
    line_counts = (
        features_df.groupBy("doc_id").agg(n_lines).filter(F.col("n") <= max_lines)
    )
    running_total = F.sum("n").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    train_ids = line_counts.withColumn("so_far", running_total).filter(
        F.col("so_far") <= max_lines
    )
    table = (
        features_df.join(F.broadcast(train_ids), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    offsets, values = as_ragged(table["features"].combine_chunks())
    offsets, features = offsets // N_FEATURES, values.reshape(-1, N_FEATURES).astype(
        np.float64
    )
    return chain_crf.fit(
        features, offsets, np.repeat(table["label"].to_numpy(), np.diff(offsets))
    )


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Return each document's ``line_scores`` for its non-blank lines and an overall ``score``.

    ``score`` is the length-weighted mean of the line scores, from 0 to 1. Null and blank texts have
    no lines and score 0. Duplicate rows produce duplicate results, and rows with a null id are
    dropped. Other columns are ignored, and empty input produces no rows.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 1 << 20):
            offsets, lengths, features = line_features(batch["text"])
            line_scores = chain_crf.marginals(model, features, offsets)
            doc_lengths = np.maximum(row_sums(lengths, offsets), 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": row_sums(line_scores * lengths, offsets) / doc_lengths,
                    "line_scores": pa.ListArray.from_arrays(offsets, line_scores),
                }
            )

    schema = "doc_id long, score double, line_scores array<double>"
    return map_batches(select_texts(docs), score_batches, schema)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-document offsets, byte lengths and feature matrix of the non-blank lines."""
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.values)
    non_blank = pc.binary_length(trimmed).to_numpy() > 0
    offsets = lengths_to_offsets(
        row_sums(non_blank, raw_lines.offsets.to_numpy(), np.int64)
    )
    lines = trimmed.filter(non_blank)
    doc_idx = row_numbers(offsets)

    base = _base_features(lines, doc_idx)
    # At document boundaries, a line's own features replace those of the missing neighbour.
    line_idx = np.arange(len(lines))
    prev_idx = np.maximum(line_idx - 1, offsets[doc_idx])
    next_idx = np.minimum(line_idx + 1, offsets[doc_idx + 1] - 1)
    features = np.hstack(
        [base, base[prev_idx], base[next_idx], np.ones((len(lines), 1), np.float32)]
    )
    return offsets, pc.binary_length(lines).to_numpy(), features


def _base_features(lines: pa.Array, doc_idx: np.ndarray) -> np.ndarray:
    byte_offsets, data = as_ragged(lines)
    lengths = np.diff(byte_offsets)
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1)
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    bin_idx = np.repeat(
        np.arange(len(lines)) * n_classes, lengths
    ) + byte_to_class.take(data)
    class_counts = np.bincount(bin_idx, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )

    word_offsets, words = split_words(lines)
    n_words = np.diff(word_offsets)
    word_keys = _per_document_string_keys(words, np.repeat(doc_idx, n_words))
    # Bigrams do not cross lines, so the first word of a line never counts as a repeat.
    is_line_start = run_starts(row_numbers(word_offsets))
    repeats_prev_word = ~run_starts(word_keys) & ~is_line_start
    bigram_keys = np.where(is_line_start, 0, mix64(np.roll(word_keys, 1)) + word_keys)
    columns = [
        np.sqrt(class_counts / lengths[:, None]),
        np.minimum(np.log(lengths) / 8, 1),
        np.minimum(lengths / n_words / 16, 1),
        np.isin(data[byte_offsets[1:] - 1], list(SENTENCE_ENDS)),
        pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1)).to_numpy(
            zero_copy_only=False
        ),
        _is_repeated(_per_document_string_keys(lines, doc_idx)),
        row_sums(repeats_prev_word, word_offsets) / n_words,
        row_sums(_is_repeated(bigram_keys) & ~is_line_start, word_offsets) / n_words,
    ]
    return np.column_stack(columns).astype(np.float32)


def _per_document_string_keys(strings: pa.Array, doc_idx: np.ndarray) -> np.ndarray:
    """Encode each (document, string) pair as an integer key."""
    return (doc_idx << 32 | strings.dictionary_encode().indices.to_numpy()).view(
        np.uint64
    ) + 1


def _is_repeated(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
