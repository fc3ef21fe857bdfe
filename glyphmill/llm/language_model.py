"""Score whole documents with a GRU language model trained on the corpus.

Each text is tokenized into ASCII-lowercased words plus one end token. The most frequent words get
dedicated network symbols. Every other word is hashed to a *slot* by its first two bytes and its
last; the network predicts the slot, and the word's exact count gives its probability within it.
Each slot reserves one count for unseen words, so the model is a distribution over all words.

Counting and training use every training document. Training runs one epoch, split into rounds: all
tasks start from the same weights, each trains on its partition of the round's documents, and the
results are averaged, weighted by token count. No text is shuffled. Only frequent words are
broadcast; the rest are looked up with a join.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.batches import as_ragged
from glyphmill.llm.arrays import lengths_to_offsets, row_sums, mix64, split_words
from glyphmill.llm.corpus import Batches, map_batches, select_texts
from glyphmill.llm.gru import END_TOKEN, GruTrainer, ModelShape, log_likelihoods
from glyphmill.operators.exchange import tree_sum_vectors
from glyphmill.sources.scratch import materialize

# Limits on the number and length of the words broadcast with their counts.
FREQUENT_WORDS = 1 << 18
FREQUENT_WORD_BYTES = 48

# Fraction of the network's symbols reserved for hash slots.
SLOT_SHARE = 1 / 3

ROUNDS = 4
LEARNING_RATE = 0.02

# Each task buffers about this many tokens before running the network on them.
STREAM_TOKENS = 1 << 21


class Vocabulary(NamedTuple):
    """Frequent ``words`` by descending count. The first ``n_own`` map to symbols 1 and up."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_slots: int


class LanguageModel(NamedTuple):
    """A trained model, with add-one smoothed symbol counts (``masses``) and all word ``counts``."""

    counts: DataFrame
    vocabulary: Vocabulary
    n_documents: int
    n_tokens: int
    n_distinct: int
    masses: np.ndarray
    shape: ModelShape
    parameters: np.ndarray


class _EncodedBatch(NamedTuple):
    """A batch's words, their vocabulary ``ranks`` (-1 if out of vocabulary) and their symbols."""

    offsets: np.ndarray
    words: pa.Array
    ranks: np.ndarray
    symbols: np.ndarray

    def stream(self) -> np.ndarray:
        return np.insert(self.symbols, self.offsets[1:], END_TOKEN)


def train_language_model(
    docs: DataFrame,
    shape: ModelShape = ModelShape(),
    rounds: int = ROUNDS,
    frequent_words: int = FREQUENT_WORDS,
) -> LanguageModel:
    """Count words and train a language model on all tokens in ``docs``.

    Null and empty texts contribute only an end token, and duplicate rows count each time. Ties in
    word count are broken by byte order. With no documents, all symbols stay equally likely. The
    weights are deterministic for the same input splits and vary slightly for different ones.
    """
    texts = select_texts(docs).select("text")
    n_slots = math.ceil(shape.n_symbols * SLOT_SHARE)
    partial_counts = map_batches(
        texts, partial(_count_words, n_slots), "word string, slot int, n long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "slot").agg(F.sum("n").alias("n"))
    )
    vocabulary = _build_vocabulary(
        counts, frequent_words, shape.n_symbols - n_slots - 1, n_slots
    )

    n_documents = texts.count()
    slot_totals = counts.groupBy("slot").agg(F.sum("n"), F.count("*")).collect()
    symbol_counts = np.ones(shape.n_symbols)
    symbol_counts[END_TOKEN] += n_documents
    for slot, n_tokens, n_words in slot_totals:
        symbol_counts[slot - n_slots] += n_tokens + n_words
    top_counts = vocabulary.counts[: vocabulary.n_own] + 1
    symbol_counts[1 : 1 + len(top_counts)] = top_counts
    symbol_counts[-n_slots:] -= np.bincount(
        _assign_slots(vocabulary.words[: len(top_counts)], n_slots), top_counts, n_slots
    )

    parameters = shape.initial(symbol_counts)
    top_words = vocabulary.words.take(np.arange(len(top_counts)))
    train_vocabulary = vocabulary._replace(words=top_words, counts=top_counts - 1)
    for round_no in range(rounds):
        shard = select_texts(docs).filter(
            F.pmod(F.xxhash64("doc_id"), rounds) == round_no
        )
        learning_rate = LEARNING_RATE * (rounds - round_no) / rounds
        parameters = _train_round(
            shard.select("text"), train_vocabulary, shape, parameters, learning_rate
        )
    return LanguageModel(
        counts,
        vocabulary,
        n_documents,
        n_documents + sum(n_tokens for _, n_tokens, _ in slot_totals),
        min(1, n_documents) + sum(n_words for _, _, n_words in slot_totals),
        symbol_counts,
        shape,
        parameters,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

    ``n_known`` counts tokens seen in training. Both scores are log10 probabilities of the whole
    text: ``score`` under the model, and ``base_score`` under an add-one smoothed unigram baseline.
    A null or empty text is scored as its end token. Duplicate rows produce duplicate results, and
    rows with a null id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        tuple(model.vocabulary)
    )
    network = model._replace(counts=None, vocabulary=None)

    def score_partition(batches: Batches) -> Batches:
        return _score_batches(
            network._replace(vocabulary=Vocabulary(*broadcast_vocabulary.value)),
            batches,
        )

    counts_schema = (
        "doc_id long, n_tokens long, n_known long, base double, rare array<string>"
    )
    scored = map_batches(
        select_texts(docs), score_partition, f"{counts_schema}, score double"
    )
    scored = materialize(scored.withColumn("row_id", F.monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row_id", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row_id")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    )
    return scored.join(rare_word_stats, "row_id", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        "base + coalesce(gain, 0) AS base_score",
        "score + coalesce(gain, 0) AS score",
    )


def _assign_slots(words: pa.Array, n_slots: int) -> np.ndarray:
    """Hash each word to a slot by its first two bytes and its last byte.

    These bytes are a good indicator of the word's language and punctuation.
    """
    offsets, data = as_ragged(words)
    first, last = offsets[:-1], offsets[1:] - 1
    key_bytes = data[np.stack([first, np.minimum(first + 1, last), last])].astype(
        np.uint64
    )
    return (
        mix64(key_bytes[0] << 16 | key_bytes[1] << 8 | key_bytes[2]) % n_slots
    ).astype(np.int32)


def _count_words(n_slots: int, batches: Batches) -> Batches:
    for batch in batches:
        words, counts = (
            split_words(pc.ascii_lower(batch["text"]))[1].value_counts().flatten()
        )
        yield pa.record_batch(
            {"word": words, "slot": _assign_slots(words, n_slots), "n": counts}
        )


def _build_vocabulary(
    counts: DataFrame, max_words: int, n_word_symbols: int, n_slots: int
) -> Vocabulary:
    """Select the most frequent words using a histogram cutoff, so no task has to sort all words."""
    short_words = counts.filter(F.octet_length("word") <= FREQUENT_WORD_BYTES)
    binned = short_words.withColumn("grade", F.floor(16 * F.log2("n")))
    histogram = sorted(binned.groupBy("grade").count().collect(), reverse=True)
    n_top_bins = np.searchsorted(
        np.cumsum([n for _, n in histogram]), max_words, "right"
    )
    cutoff = histogram[n_top_bins].grade if n_top_bins < len(histogram) else -1
    table = binned.filter(F.col("grade") > cutoff).select("word", "n").toArrow()
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    return Vocabulary(
        table["word"].combine_chunks(), table["n"].to_numpy(), n_word_symbols, n_slots
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> _EncodedBatch:
    offsets, words = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    ranks = pc.index_in(encoded.dictionary, vocabulary.words).fill_null(-1).to_numpy()
    slots = 1 + vocabulary.n_own + _assign_slots(encoded.dictionary, vocabulary.n_slots)
    symbols = np.where((ranks >= 0) & (ranks < vocabulary.n_own), 1 + ranks, slots)
    symbols = symbols.astype(
        np.min_scalar_type(vocabulary.n_own + vocabulary.n_slots + 1)
    )
    indices = encoded.indices.to_numpy()
    return _EncodedBatch(offsets, words, ranks.take(indices), symbols.take(indices))


def _concat_streams(
    chunks: Iterable[tuple[np.ndarray, object]],
) -> Iterator[tuple[np.ndarray, list]]:
    """Concatenate (symbols, metadata) chunks into streams long enough for efficient batching."""
    streams, metadata = [], []
    for stream, chunk_metadata in chunks:
        streams.append(stream)
        metadata.append(chunk_metadata)
        if sum(map(len, streams)) >= STREAM_TOKENS:
            yield np.concatenate(streams), metadata
            streams, metadata = [], []
    if streams:
        yield np.concatenate(streams), metadata


def _train_round(
    texts: DataFrame,
    vocabulary: Vocabulary,
    shape: ModelShape,
    parameters: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train on each partition and return the token-weighted average of the parameters.

    Each task emits its token count and its parameters times that count; a tree reduction sums them.
    """

    def train_partition(batches: Batches) -> Batches:
        trainer = GruTrainer(shape, parameters, learning_rate)
        n_tokens = 0
        chunks = (
            (_encode(vocabulary, batch["text"]).stream(), None) for batch in batches
        )
        for stream, _ in _concat_streams(chunks):
            trainer.read(stream)
            n_tokens += len(stream)
        if n_tokens:
            weighted = n_tokens * np.append(1.0, trainer.parameters)
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch(
                {"model": [0], "lane": [partition_id], "sums": [weighted.tobytes()]}
            )

    partial_sums = map_batches(
        texts, train_partition, "model long, lane long, sums binary"
    )
    total = tree_sum_vectors(
        partial_sums, ["model"], "sums", texts.rdd.getNumPartitions()
    ).collect()
    if not total:
        return parameters
    sums = np.frombuffer(total[0].sums)
    return (sums[1:] / sums[0]).astype(np.float32)


def _score_batches(model: LanguageModel, batches: Batches) -> Batches:
    weights = model.shape.unpack(model.parameters)
    for stream, batch_stats in _concat_streams(
        _score_counts(model, batch) for batch in batches
    ):
        stats = pa.concat_batches(batch_stats)
        offsets = lengths_to_offsets(stats["n_tokens"].to_numpy())
        scores = log_likelihoods(weights, stream, offsets) / math.log(10)
        yield stats.drop_columns("score").append_column(
            "score", pc.add(stats["score"], scores)
        )


def _score_counts(
    model: LanguageModel, batch: pa.RecordBatch
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return a batch's symbols and count-based score terms, treating ``rare`` words as unseen."""
    encoded = _encode(model.vocabulary, batch["text"])
    offsets = encoded.offsets
    is_rare = encoded.ranks < 0
    log_counts = np.log10(np.append(model.vocabulary.counts, 0) + 1).take(encoded.ranks)
    conditional_log_probs = log_counts - np.log10(model.masses).take(encoded.symbols)
    n_tokens = np.diff(offsets) + 1
    n_rare = row_sums(is_rare, offsets, np.int64)
    log_normalizer = math.log10(model.n_tokens + model.n_distinct + 1)
    stats = {
        "doc_id": batch["doc_id"],
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_rare - (model.n_documents == 0),
        "base": row_sums(log_counts, offsets)
        + math.log10(model.n_documents + 1)
        - n_tokens * log_normalizer,
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), encoded.words.filter(is_rare)
        ),
        "score": row_sums(conditional_log_probs, offsets),
    }
    return encoded.stream(), pa.record_batch(stats)
