import hashlib
import re
from collections import defaultdict

import pytest

from glyphmill.llm.corpus import BROADCAST_BYTES, read_corpus
from glyphmill.llm.decontamination import drop_contaminated, measure_contamination
from glyphmill.llm.queries import benchmark_overlap
from glyphmill.sources.tables import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    lower_ascii,
    get_query_plan,
    generate_text,
)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_contamination(texts, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        words = split(text)
        hit_indices = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_indices.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield len(words), len(hit_indices), sorted(matched_ids), bool(
            hit_indices
        ) and 20 * len(hit_indices) >= len(words)


def make_benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return local_table(spark, rows, "item_id long, text string, words string")


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, -1])
def test_edge_cases_match_reference_with_broadcast_and_shuffle(
    spark, like_a_cluster, broadcast_bytes
):
    long_item = generate_text(1, 30, "south")
    single_ngram_item = generate_text(2, 13, "south")
    items = [
        (1, long_item),
        (1, long_item),
        (10, long_item),
        (2, single_ngram_item),
        (3, "One"),
        (4, "two, words"),
        (5, None),
    ]
    items += [(6, "?!"), (None, "no id here"), (7, "École"), (8, "la " * 14)]
    texts = EDGE_CASE_TEXTS + [
        long_item.upper().replace("Ó", "ó"),
        " ".join(split(long_item)[3:15]),
        f"{generate_text(3, 247)} {single_ngram_item}",
        f"{single_ngram_item} {generate_text(3, 248)}",
        "words two WORDS two",
        "there is no id here",
        "école",
        "la " * 40,
        f"{generate_text(4, 60_000)} {long_item}",
    ]
    docs = make_documents(spark, texts)
    benchmark = make_benchmark(spark, items)
    result = collect_by_id(
        measure_contamination(docs, benchmark, broadcast_bytes=broadcast_bytes)
    )
    assert [result[i][1:] for i in range(len(texts))] == list(
        reference_contamination(texts, items)
    )
    assert [result[len(EDGE_CASE_TEXTS) + i].contaminated for i in range(4)] == [
        True,
        False,
        True,
        False,
    ]


def test_benchmark_overlap_matches_reference_on_sample_data(spark, delivered, capsys):
    docs = read_corpus(spark, delivered).collect()
    items = read_corpus(spark, delivered, "benchmark").collect()
    report = benchmark_overlap(spark, delivered)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_query_plan(report, capsys)
    )
    result = collect_by_id(report)
    expected = reference_contamination([doc.text for doc in docs], items)
    for doc, (n_words, n_hit, matched_ids, contaminated) in zip(docs, expected):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        assert result[doc.doc_id][1:] == (
            n_words,
            n_hit,
            len(matched_ids),
            digest,
            contaminated,
        )
    assert any(row.contaminated for row in result.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    benchmark = make_benchmark(spark, [(1, "the answer")])
    docs = make_documents(
        spark, ["The answer!"] * 2 + ["fine", "fine", None], ids=[1, 1, 2, None, 3]
    )
    result = measure_contamination(docs, benchmark).select("doc_id", "n_hit")
    assert sorted(result.collect()) == [(1, 2), (1, 2), (2, 0), (3, 0)]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_by_id(clean_docs).keys() == {
        2,
        3,
    }
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 4
    assert measure_contamination(make_documents(spark, []), benchmark).count() == 0
