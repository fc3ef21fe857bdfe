from collections import Counter

import numpy as np
import pytest

from glyphmill.llm import mixing
from glyphmill.llm.corpus import read_corpus
from glyphmill.llm.domain_classifier import train_domain_classifier
from glyphmill.llm.mixing import fit_mixture, mixture_rates, resample
from glyphmill.llm.queries import domain_mixture
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)

LANGUAGES = ["north"] * 400 + ["south"] * 130 + ["east"] * 70


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label string")


@pytest.fixture(scope="module")
def docs(spark):
    monolingual = [
        generate_text(seed, 20 + seed % 30, language)
        for seed, language in enumerate(LANGUAGES)
    ]
    bilingual = [
        f"{generate_text(seed, 3, 'south')} {generate_text(seed, 3, 'east')}"
        for seed in range(30)
    ]
    return make_documents(spark, monolingual + bilingual + EDGE_CASE_TEXTS)


@pytest.fixture(scope="module")
def classifier(spark, docs):
    rows = [*list(enumerate(LANGUAGES))[::2], (1, None), (9999, "west")]
    return train_domain_classifier(docs, make_labels(spark, rows))


def test_expected_token_counts_match_targets(docs, classifier):
    weights = {"east": 3, "north": 3, "south": 4}
    mixture = fit_mixture(docs, classifier, weights, total_tokens=15_000)
    rows = sorted(mixture_rates(mixture).collect())
    assert [row.domain for row in rows[: len(LANGUAGES)]] == LANGUAGES
    assert any(0.1 < max(row.posterior) < 0.9 for row in rows if row.n_tokens == 6)
    tokens = np.array([np.multiply(row.posterior, row.n_tokens) for row in rows])
    assert [row.rate for row in rows] @ tokens == pytest.approx(
        [4500, 4500, 6000], rel=1e-3
    )
    assert [row.copies for row in rows] @ tokens == pytest.approx(
        [4500, 4500, 6000], rel=0.2
    )

    resampled = resample(docs, mixture)
    assert resampled.columns == [*docs.drop("copy_no").columns, "copy_no"]
    expected = [(row.doc_id, copy_no) for row in rows for copy_no in range(row.copies)]
    assert sorted(resampled.select("doc_id", "copy_no").collect()) == expected


def test_meets_overlapping_source_and_domain_targets(docs, classifier):
    source_expr = "CASE WHEN doc_id % 7 = 0 THEN 'books' WHEN doc_id < 450 THEN 'web' END AS origin"
    docs = docs.selectExpr("*", source_expr)
    domain_weights = {"east": 1, "north": 2, "south": 1}
    source_weights = {"web": 4, "books": 3, None: 3}
    mixture = fit_mixture(
        docs, classifier, domain_weights, "origin", source_weights, total_tokens=20_000
    )
    rows = mixture_rates(mixture).collect()
    tokens_by_source = Counter()
    for row in rows:
        tokens_by_source[row.source] += row.rate * row.n_tokens
    tokens_by_domain = sum(
        np.multiply(row.posterior, row.rate * row.n_tokens) for row in rows
    )
    assert tokens_by_source == pytest.approx(
        {"web": 8000, "books": 6000, None: 6000}, rel=1e-3
    )
    assert tokens_by_domain == pytest.approx([5000, 10_000, 5000], rel=1e-3)
    assert resample(docs, mixture).count() == sum(row.copies for row in rows)


def test_meets_targets_when_sources_and_domains_are_highly_correlated(docs, classifier):
    # Only ten "north" documents are non-web, so the targets can only be met by upsampling them.
    docs = docs.filter("doc_id < 600").selectExpr(
        "*", "IF(doc_id < 390, 'web', NULL) AS origin"
    )
    domain_weights = {"east": 20, "north": 55, "south": 25}
    source_weights = {"web": 50, None: 50}
    mixture = fit_mixture(
        docs, classifier, domain_weights, "origin", source_weights, total_tokens=19_000
    )
    assert mixture.expected == pytest.approx(mixture.target, rel=1e-3)
    rows = mixture_rates(mixture).filter("source = 'web'").collect()
    assert sum(row.rate * row.n_tokens for row in rows) == pytest.approx(9500, rel=1e-3)


def test_retains_all_documents_with_many_equal_sized_sources(spark):
    docs = make_documents(spark, [generate_text(0, 20)] * 2000).selectExpr(
        "*", "doc_id AS origin"
    )
    single_domain_classifier = train_domain_classifier(docs, make_labels(spark, []))
    mixture = fit_mixture(docs, single_domain_classifier, source_column="origin")
    rates = [row.rate for row in mixture_rates(mixture).collect()]
    assert (min(rates), max(rates)) == pytest.approx((1, 1))
    assert sorted(row.doc_id for row in resample(docs, mixture).collect()) == list(
        range(2000)
    )


def test_table_backed_rates_match_in_memory_rates(docs, classifier, monkeypatch):
    docs = docs.selectExpr("*", "nullif(int(sqrt(doc_id % 37)), 2) AS origin")
    in_memory = fit_mixture(docs, classifier, source_column="origin")
    monkeypatch.setattr(mixing, "SOURCES_IN_MEMORY", 2)
    table_backed = fit_mixture(docs, classifier, source_column="origin")
    rates = {
        i: row.rate for i, row in collect_by_id(mixture_rates(table_backed)).items()
    }
    assert rates == pytest.approx(
        {r.doc_id: r.rate for r in mixture_rates(in_memory).collect()}
    )
    source_totals = {
        ("source", row.source): row.expected
        for row in table_backed.source_table.collect()
    }
    assert table_backed.expected | source_totals == pytest.approx(
        in_memory.target, rel=1e-3
    )

    with_unseen_source = docs.replace(3, 99, "origin")
    samples = [
        resample(with_unseen_source, mixture).collect()
        for mixture in (in_memory, table_backed)
    ]
    assert Counter(samples[0]) == Counter(samples[1])


def test_clamps_rates_for_infeasible_targets(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"east": 1}, max_rate=2)
    rates = collect_by_id(mixture_rates(mixture))
    assert all(0 <= row.rate <= 2 for row in rates.values())
    assert rates[0].rate < 0.01 and rates[len(LANGUAGES) - 1].rate == 2
    assert mixture.expected["domain", "east"] < mixture.target["domain", "east"] / 2
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(docs, classifier, {"west": 1})


def test_upsamples_rare_language_to_target(spark, classifier):
    docs = make_documents(
        spark,
        [generate_text(seed, 200, "north" if seed else "south") for seed in range(100)],
    )
    rates = collect_by_id(mixture_rates(fit_mixture(docs, classifier)))
    assert rates[0].rate == pytest.approx(100 / (1 + 99**0.5), rel=1e-2)


def test_meets_targets_despite_slow_convergence(spark, classifier):
    # Only one "north" document is non-web, so the targets can only be met by upsampling it.
    docs = make_documents(
        spark, [generate_text(0, 200)] * 800 + [generate_text(0, 200, "south")] * 800
    )
    docs = docs.selectExpr("*", "IF(doc_id < 799, 'web', NULL) AS origin")
    mixture = fit_mixture(
        docs, classifier, {"north": 3, "south": 2}, "origin", {"web": 1, None: 1}
    )
    assert mixture.expected == pytest.approx(mixture.target, rel=1e-3, abs=1)
    assert len(mixture.descent.steps) > 60


def test_warns_on_missed_targets(docs, classifier):
    with pytest.warns(
        UserWarning, match=r"domain 'east': target 20000\.0, expected \d+"
    ):
        fit_mixture(docs, classifier, {"east": 1}, total_tokens=20_000, max_rate=2)


def test_posteriors_stay_near_priors_when_labels_are_independent_of_text(spark, docs):
    labels = make_labels(spark, ((i, "ab"[i % 4 == 0]) for i in range(len(LANGUAGES))))
    mixture = fit_mixture(docs, train_domain_classifier(docs, labels), {"a": 3, "b": 1})
    assert all(0.6 < row.posterior[0] < 0.9 for row in mixture.members.collect())


def test_domain_mixture_flattens_language_distribution_on_sample_data(spark, delivered):
    result = collect_by_id(domain_mixture(spark, delivered))
    input_tokens = Counter()
    resampled_tokens = Counter()
    for doc in read_corpus(spark, delivered).collect():
        input_tokens[doc.lang] += result[doc.doc_id].n_tokens
        resampled_tokens[doc.lang] += (
            result[doc.doc_id].n_tokens * result[doc.doc_id].rate
        )
    scale = input_tokens.total() / sum(tokens**0.5 for tokens in input_tokens.values())
    assert resampled_tokens == pytest.approx(
        {lang: scale * n**0.5 for lang, n in input_tokens.items()}, rel=0.1
    )


def test_resample_without_labels_preserves_rows_with_non_null_ids(spark):
    texts = [None, "twice", "twice", "no id", generate_text(0, 100_000)]
    docs = make_documents(spark, texts, [1, 2, 2, None, 3])
    classifier = train_domain_classifier(docs, make_labels(spark, []))
    resampled = resample(docs, fit_mixture(docs, classifier))
    assert sorted(row.doc_id for row in resampled.collect()) == [1, 2, 2, 3]
    empty_docs = make_documents(spark, [])
    assert resample(empty_docs, fit_mixture(empty_docs, classifier)).count() == 0
