import pytest

import corpus_pipeline
from glyphmill.llm.corpus import SCHEMAS
from glyphmill.sources.tables import local_table, write_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_near_duplicate,
    generate_text,
)

QUESTION = generate_text(99, 40, "east")


def write_folder(spark, data_dir, **tables):
    for name in ("documents", "benchmark", "labels"):
        df = local_table(spark, tables.get(name, []), SCHEMAS[name])
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_folder(
        spark,
        tmp_path,
        benchmark=[{"item_id": 1, "text": QUESTION}],
        labels=[{"doc_id": i} for i in range(100)],
    )
    clean_texts = [
        generate_text(seed, 200, "south" if seed < 10 else "north")
        for seed in range(100)
    ]
    # The password is a fake test credential.
    injected_texts = [
        f"{generate_text(100, 90)} password=hunter22",
        make_near_duplicate(clean_texts[0], 1, 0),
        clean_texts[1],
    ]
    injected_texts += [
        f"{generate_text(101, 90)} {QUESTION}",
        clean_texts[2].upper(),
        generate_text(102, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(100 + len(injected_texts)), 3, None]
    docs = make_documents(
        spark,
        [*clean_texts, *injected_texts, clean_texts[3], generate_text(103, 90)],
        ids,
    ).selectExpr(
        "*",
        "CASE WHEN doc_id < 10 THEN 'south' WHEN doc_id < 90 THEN 'north' END AS lang",
        "string(NULL) AS source",
    )

    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_table(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        stage_outputs[name] = sorted(docs.select("doc_id", "text").collect())
    ids = {name: [doc_id for doc_id, _ in rows] for name, rows in stage_outputs.items()}
    assert ids["quality_rules"] == sorted([*range(104), 105, 3])
    assert ids["near_dedup"] == [*range(101), 103, 105]
    assert ids["decontamination"] == ids["secret_scan"] == [*range(101), 105]
    assert stage_outputs["secret_scan"][100].text.endswith("password=[SECRET]")
    assert [text for _, text in stage_outputs["secret_scan"][:100]] == clean_texts
    # Flattening upsamples "south" from 2,000 to 8,485 of the 50,091 words, a rate of 4.24.
    assert sum(doc_id < 10 for doc_id in ids["mixing"]) == pytest.approx(42.4, abs=2)


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_folder(spark, tmp_path))
    assert result.count() == 0
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy_no"]
