import re
from collections import Counter

from pyspark.sql import functions as F

from glyphmill.llm import quality_rules as rules
from glyphmill.llm.corpus import read_corpus
from glyphmill.llm.queries import quality_cascade
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_query_plan,
    generate_text,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def assert_counts_match_reference(spark, data_dir):
    docs_by_id = collect_by_id(read_corpus(spark, data_dir))
    result = collect_by_id(quality_cascade(spark, data_dir))
    assert {i: row[1:7] for i, row in result.items()} == {
        i: reference_quality_counts(row.text) for i, row in docs_by_id.items()
    }
    passing = collect_by_id(rules.filter_by_rules(read_corpus(spark, data_dir)))
    assert {i for i, row in result.items() if row.kept} == passing.keys()


def test_counts_match_reference_on_sample_data(spark, delivered):
    assert_counts_match_reference(spark, delivered)


def test_counts_match_reference_on_edge_cases(spark, tmp_path):
    half_repeated = " ".join([generate_text(1, 15)] * 2 + [generate_text(2, 30)])
    texts = EDGE_CASE_TEXTS + [
        "a a a",
        "a a a a",
        "a b 1 a b 1 1",
        "x\r\nx\r\n \n \nx",
        half_repeated,
    ]
    texts += [
        generate_text(3, 49),
        generate_text(3, 50),
        generate_text(4, 100_000),
        "a\x01 b c a b c a\x01 b c",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_counts_match_reference(spark, str(tmp_path))


def test_each_rule_rejects_violating_document(spark):
    clean_text = generate_text(0, 120)
    texts = {
        None: clean_text,
        "too_short": generate_text(0, 20),
        "repetitive": " ".join([generate_text(0, 20)] * 4),
        "symbols": clean_text.replace(" ", "## "),
        "repeated_lines": clean_text + "\nmore" * 12,
        "shouting": clean_text.upper(),
        "numbers": " ".join(str(1000 + 7 * i) for i in range(80)),
        "word_lengths": " ".join(word * 12 for word in clean_text.lower().split()),
    }
    result = collect_by_id(
        rules.evaluate_rules(make_documents(spark, list(texts.values())))
    )
    assert [result[i].rejected_by for i in range(len(texts))] == list(texts)


def test_orders_rules_by_marginal_rejections_per_second():
    outcomes = {
        frozenset("ab"): 40,
        frozenset("c"): 10,
        frozenset("d"): 30,
        frozenset(): 20,
    }
    steps = rules.order_rules({"a": 1.0, "b": 1.1, "c": 1.0, "d": 10.0}, outcomes)
    assert [(step.rule, step.rejected) for step in steps] == [
        ("a", 0.4),
        ("c", 0.1),
        ("d", 0.3),
        ("b", 0.0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    predicates = {
        "short": lambda text: F.length(text) < 3,
        "fragile": lambda text: F.assert_true(F.length(text) >= 3).isNotNull(),
    }
    steps = [rules.CascadeStep("short", 1, 1), rules.CascadeStep("fragile", 1, 0)]
    cascade = rules.first_rejection(F.col("text"), predicates, steps).alias("by")
    result = collect_by_id(
        make_documents(spark, ["a", "long"]).select("doc_id", cascade)
    )
    assert [result[0].by, result[1].by] == ["short", None]


def test_filter_leaves_passing_rows_unchanged(spark):
    clean_text = generate_text(0, 80)
    docs = make_documents(
        spark, [clean_text, clean_text, clean_text, None], ids=[1, 1, None, 2]
    )
    filtered = rules.filter_by_rules(docs)
    assert filtered.columns == docs.columns
    assert filtered.collect() == docs.filter("doc_id = 1").collect()
    assert rules.filter_by_rules(make_documents(spark, [])).count() == 0


def test_quality_cascade_plan_has_no_shuffle_or_python_udf(spark, delivered, capsys):
    plan = get_query_plan(quality_cascade(spark, delivered), capsys)
    assert not re.search("Exchange|Python|Arrow", plan)
