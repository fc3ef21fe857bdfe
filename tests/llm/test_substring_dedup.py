import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glyphmill.llm.corpus import read_corpus
from glyphmill.llm.deep_shallow import sort_suffixes
from glyphmill.llm.queries import repeated_substrings
from glyphmill.llm.substring_dedup import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_near_duplicate,
    generate_text,
)


def reference_substring_dedup(texts, width):
    """Yield each text's duplicate spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(b[i : i + width]) for b in encoded for i in range(len(b) - width + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[hash(data[i : i + width])] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference(spark, texts, width, **options):
    result = collect_by_id(
        remove_repeats(make_documents(spark, texts), width, **options)
    )
    actual = [(result[i].spans, result[i].kept) for i in range(len(texts))]
    assert actual == list(reference_substring_dedup(texts, width))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 9, b"a" * 25]), min_size=1),
    st.integers(1, 60),
)
def test_sorts_suffixes_and_marks_group_boundaries(chunks, depth):
    data = b"".join(chunks) + b"z" * depth
    starts = np.arange(len(data) - depth + 1)
    suffixes, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts == 0, depth
    )
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(starts) and prefixes == sorted(prefixes)
    assert list(is_group_start[1:]) == [a != b for a, b in zip(prefixes, prefixes[1:])]


def test_handles_edge_cases_and_window_boundaries(spark):
    passage = generate_text(1, 100)
    texts = EDGE_CASE_TEXTS + [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        f"[{passage[300:499]}]",
        "x" * 200,
        "y" * 201,
        "é" * 150 + "è",
        "ab " * 30_000,
        generate_text(2, 30_000) + passage[:250] + generate_text(2, 500),
    ]
    assert_matches_reference(spark, texts, 200)


def test_matches_do_not_cross_document_boundaries(spark):
    passage = generate_text(1, 100)[:300]
    docs = make_documents(spark, [passage[:150], passage[150:], passage]).repartition(1)
    result = remove_repeats(docs.sortWithinPartitions("doc_id")).collect()
    assert [row.spans for row in result] == [[], [], []]


@pytest.mark.parametrize("width", [1, 12, 40])
def test_matches_reference_on_random_texts_over_binary_alphabet(
    spark, like_a_cluster, width
):
    rng = random.Random(width)
    chunks = ["a", "b", "abab", "a" * 9]
    texts = ["".join(rng.choices(chunks, k=rng.randint(0, 60))) for _ in range(60)]
    assert_matches_reference(spark, texts, width)


def test_splits_skewed_buckets_without_losing_matches(spark, like_a_cluster):
    shared_line = generate_text(1, 22)
    base = generate_text(2, 120)
    texts = [
        f"{generate_text(10 + i % 37, 20)} {shared_line} {generate_text(60 + i % 41, 20)}"
        for i in range(50)
    ]
    texts += [make_near_duplicate(base, 2, seed) for seed in range(30)]
    assert_matches_reference(spark, texts, 200, bucket_segments=3)


def test_repeated_substrings_matches_reference_on_sample_data(spark, delivered):
    docs = read_corpus(spark, delivered).collect()
    result = collect_by_id(repeated_substrings(spark, delivered))
    for doc, (spans, remaining) in zip(
        docs, reference_substring_dedup([doc.text for doc in docs], 200)
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(remaining).hexdigest()
        assert result[doc.doc_id][1:] == (
            size,
            size - len(remaining),
            len(spans),
            digest,
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    duplicate_text = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    docs = make_documents(
        spark,
        [duplicate_text, duplicate_text, "other", unique_text, unique_text],
        ids=[1, 1, 1, 2, None],
    )
    result = sorted(remove_repeats(docs).select("doc_id", "kept").collect())
    assert result == [(1, b"")] * 3 + [(2, unique_text.encode())]
    assert remove_repeats(make_documents(spark, [])).count() == 0
