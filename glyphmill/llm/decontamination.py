"""Find benchmark text in documents by a prefix-filtered set join. Only built-in functions are used.

Benchmark items are cut into windows, and a window is the set of its shingles with their offsets.
A document contains the window only if it has every one of them, so with the shingles ordered by
their rarity in the corpus, the prefix that must match is the single rarest. Documents are joined
to those prefixes alone. A match fixes where the window would start; it is dropped if the window
does not fit there, and otherwise verified word by word. Phrases that many documents share
therefore make no candidates unless a window consists of nothing else.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.llm.corpus import (
    BROADCAST_BYTES,
    select_texts,
    text_or_empty,
    exclude_documents,
)
from glyphmill.llm.text import covered_length, lower_ascii, words
from glyphmill.sources.scratch import materialize

# A word is a run of ASCII letters, digits and any characters beyond ASCII.
WORD = r"[\p{Alnum}\P{ASCII}]+"

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
MIN_HIT_PERCENT = 5

# What a window takes in a broadcast table besides its text, the hashes of its shingles included.
WINDOW_OVERHEAD_BYTES = 160

# The shingles of a benchmark that is too large to broadcast are hashed into so many 64-bit cells.
BITMAP_CELLS = 1 << 20


def find_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Every place where a document has a window of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, its ``n_words``, ``item_id``, and the word positions ``start`` and ``end``
    (exclusive). An item shorter than a window is one window, and one without words has none.
    Windows of up to ``broadcast_bytes`` are matched within the scan; more are joined by shuffle,
    after a bitmap has sifted the corpus's shingles.
    """
    windows = materialize(_item_windows(benchmark, window_words))
    size, widths = windows.agg(
        F.sum(F.octet_length("window") + WINDOW_OVERHEAD_BYTES),
        F.collect_set(F.least("length", F.lit(SHINGLE_WORDS))),
    ).first()
    fits = (size or 0) <= broadcast_bytes
    share = F.broadcast if fits else lambda rows: rows

    corpus = select_texts(docs).select(
        "doc_id", _tokenize(F.col("text")).alias("words")
    )
    shingles = _document_shingles(corpus, widths or [SHINGLE_WORDS])
    prefixes = share(materialize(_select_rarest_shingles(windows, shingles, fits)))

    start = F.col("position") - F.col("offset")
    in_bounds = (F.col("length") <= F.col("n_words")) & start.between(
        0, F.col("n_words") - F.col("length")
    )
    if fits:
        candidates = shingles.join(prefixes, "shingle").filter(in_bounds)
    else:
        addresses = _prefilter_shingles(shingles.drop("words"), prefixes).join(
            prefixes, "shingle"
        )
        candidates = addresses.filter(in_bounds).join(corpus, "doc_id")

    found = F.array_join(
        F.slice("words", F.greatest(start, F.lit(0)) + 1, "length"), " "
    )
    return (
        candidates.filter(found == F.col("window"))
        .select("doc_id", "n_words", "window", start.alias("start"))
        .join(share(windows), "window")
        .selectExpr("doc_id", "n_words", "item_id", "start", "start + length AS end")
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` of them in windows, ``item_ids`` and ``contaminated``.

    A document is contaminated if it has a hit and at least ``min_hit_percent`` of its words are
    hit. Null and empty texts have no words and are clean. A repeated document row repeats its
    result, and rows without an id are left out. A repeated item is listed once; one without an id
    makes hits but is not listed. Other columns are ignored, and an empty table gives no rows.
    """
    occurrences = find_occurrences(docs, benchmark, window_words, broadcast_bytes)
    hits = _aggregate_occurrences(occurrences, min_hit_percent)
    lengths = select_texts(docs).select(
        "doc_id", F.size(words(F.col("text"), WORD)).alias("n_words")
    )
    return lengths.join(hits, ["doc_id", "n_words"], "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``measure_contamination`` finds clean, with all their columns."""
    hits = _aggregate_occurrences(find_occurrences(docs, benchmark), MIN_HIT_PERCENT)
    return exclude_documents(docs, hits.filter("contaminated"))


def _tokenize(text: Column) -> Column:
    return words(lower_ascii(text), WORD)


def _shingle_hash(start: Column, width: Column) -> Column:
    """The hash of ``width`` elements of ``words``. A collision only adds a candidate."""
    return F.xxhash64(
        width,
        *(F.when(width > i, F.get("words", start + i)) for i in range(SHINGLE_WORDS))
    )


def _explode_start_positions(width: Column) -> Column:
    """One row for each place where ``width`` consecutive elements of ``words`` start."""
    return F.explode(F.sequence(F.lit(0), F.size("words") - width))


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct ``item_id``, ``window`` (its words, joined by spaces) and ``length``."""
    length = F.least(F.size("words"), F.lit(window_words))
    window = F.array_join(F.slice("words", F.col("start") + 1, length), " ")
    return (
        benchmark.select("item_id", _tokenize(text_or_empty()).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", _explode_start_positions(length))
        .select("item_id", window.alias("window"), length.alias("length"))
        .distinct()
    )


def _document_shingles(corpus: DataFrame, widths: Sequence[int]) -> DataFrame:
    """The outer explode keeps the optimiser from splitting each text again to test for words."""
    places = corpus.select(
        "*",
        F.size("words").alias("n_words"),
        F.posexplode_outer("words").alias("position", "word"),
    )
    hashes = F.array(
        *(_shingle_hash(F.col("position"), F.lit(width)) for width in widths)
    )
    return places.drop("word").withColumn("shingle", F.explode(hashes))


def _prefilter_shingles(shingles: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop most shingles that are not ``wanted`` within the scan, by a bitmap of fixed size."""
    cell = F.pmod(F.shiftright("shingle", 6), BITMAP_CELLS)
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = wanted.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    is_set = (cell == F.col("cell")) & (bit.bitwiseAND(F.col("bits")) != 0)
    return shingles.join(F.broadcast(bitmap), is_set, "left_semi")


def _select_rarest_shingles(
    windows: DataFrame, shingles: DataFrame, fits: bool
) -> DataFrame:
    """Each window's rarest ``shingle`` and its ``offset``, unless the corpus lacks that shingle."""
    width = F.least("length", F.lit(SHINGLE_WORDS))
    members = (
        windows.select("window", "length")
        .distinct()
        .withColumn("words", F.split("window", " "))
        .withColumn("offset", _explode_start_positions(width))
        .select(
            "window",
            "length",
            "offset",
            _shingle_hash(F.col("offset"), width).alias("shingle"),
        )
    )
    if fits:
        wanted = F.broadcast(members.select("shingle").distinct())
        matches = shingles.join(wanted, "shingle", "left_semi")
        frequencies = F.broadcast(matches.groupBy("shingle").count())
    else:
        frequencies = _prefilter_shingles(shingles, members).groupBy("shingle").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")
    return (
        members.join(frequencies, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(rarity).alias("rarest"))
        .filter("rarest.count > 0")
        .select("window", "length", "rarest.shingle", "rarest.offset")
    )


def _aggregate_occurrences(occurrences: DataFrame, min_hit_percent: int) -> DataFrame:
    """One row per document with hits; its spans are bounded by its own length."""
    hits = occurrences.groupBy("doc_id", "n_words").agg(
        covered_length(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    enough = 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words").cast("long")
    return hits.withColumn("contaminated", enough)
