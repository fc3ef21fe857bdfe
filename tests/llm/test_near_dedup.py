import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from glyphmill.llm import minhash
from glyphmill.llm.components import connected_components, link_within_groups
from glyphmill.llm.corpus import read_corpus
from glyphmill.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from glyphmill.llm.queries import near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_near_duplicate,
    lower_ascii,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = split_words(lower_ascii(text))
    return {
        " ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {""}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts, width):
    shingle_sets = {i: shingles(text, width) for i, text in texts.items()}
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
        if 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return {
        i: (len(shingle_sets[i]), root)
        for i, root in reference_connected_components(shingle_sets, edges).items()
    }


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    base = generate_text(0, 2000)
    texts = (
        [base]
        + [make_near_duplicate(base, n_edits, n_edits) for n_edits in range(40)]
        + [generate_text(1, 2000)]
    )
    shingle_sets = minhash.SimilarityConfig().shingle_sets(pa.array(texts))
    sketches = minhash.odd_sketches(minhash.minhash_samples(shingle_sets))
    estimates = minhash.estimate_similarity(sketches[0], sketches[1:])
    first, *others = (shingles(text, 5) for text in texts)
    errors = np.abs(
        estimates - [len(first & other) / len(first | other) for other in others]
    )
    assert errors[0] == 0 and errors[:10].max() < 0.03 and errors[:-1].max() < 0.06
    assert estimates[-1] < 0.3


def test_near_duplicates_matches_reference_on_sample_data(spark, delivered):
    texts = {row.doc_id: row.text for row in read_corpus(spark, delivered).collect()}
    result = collect_by_id(near_duplicates(spark, delivered))
    assert {i: row[1:3] for i, row in result.items()} == reference_duplicate_groups(
        texts, 2
    )
    assert all(row.kept == (i == row.component_id) for i, row in result.items())


def test_handles_split_groups_edge_cases_and_threshold_boundary(spark, like_a_cluster):
    base = generate_text(0, 160)
    long_text = generate_text(1, 50_000)
    unique_words = [f"w{i}" for i in range(104)]
    texts = EDGE_CASE_TEXTS * 2 + [
        "ONE",
        "école école İx \U0001f600\x00",
        long_text,
        make_near_duplicate(long_text, 500, 0),
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:]),
    ]
    texts += [make_near_duplicate(base, 1 + seed % 5, seed) for seed in range(70)] + [
        generate_text(2, 60)
    ] * 30
    chain = [generate_text(3, 200)]
    for seed in range(25):
        chain.append(make_near_duplicate(chain[-1], 3, seed))
    texts += chain
    random.Random(0).shuffle(texts)
    result = collect_by_id(
        group_near_duplicates(make_documents(spark, texts), block_documents=12)
    )
    assert {i: row[1:] for i, row in result.items()} == reference_duplicate_groups(
        dict(enumerate(texts)), 5
    )


def test_finds_pairs_at_threshold_despite_shared_boilerplate(spark):
    boilerplate = [f"common{i}" for i in range(50)]
    originals = [boilerplate + [f"w{doc}x{i}" for i in range(54)] for doc in range(400)]
    texts = [" ".join(words[:n]) for words in originals for n in (104, 84)]
    result = collect_by_id(group_near_duplicates(make_documents(spark, texts)))
    assert all(row.component_id == i - i % 2 for i, row in result.items())


def test_comparison_count_is_linear_for_large_duplicate_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_matcher(batch):
        def match_all(row, candidates):
            comparison_count.add(len(candidates))
            return np.ones(len(candidates), bool)

        return match_all

    members = spark.range(5000).selectExpr("0L AS group", "id AS doc_id", "1 AS weight")
    edges = link_within_groups(members, members.select("doc_id"), make_matcher, 200)
    assert {row.component_id for row in connected_components(edges).collect()} == {0}
    assert comparison_count.value < 2 * 5000


def test_connected_components_on_path_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-20, 20), 40)
    edges = list(zip(path, path[1:])) + [
        tuple(rng.choices(range(50, 200), k=2)) for _ in range(90)
    ]
    actual = dict(connected_components(spark.createDataFrame(edges)).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(0, 100)
    docs = make_documents(spark, [text] * 4 + [None, None], ids=[7, 7, 9, None, 1, 2])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_by_id(
        deduplicated
    ).keys() == {1, 2, 7}
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_rejects_threshold_too_low_for_band_size():
    with pytest.raises(ValueError, match="fewer samples"):
        minhash.SimilarityConfig(min_percent=40)
    assert minhash.SimilarityConfig(min_percent=40, band_samples=2).n_bands == 80
