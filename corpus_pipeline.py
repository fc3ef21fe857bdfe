"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and resample.

Each stage consumes the output of the previous one, and all but the last preserve the schema.
Extra columns pass through unchanged regardless of their names or null values. Rows with a null
``doc_id`` are dropped, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from glyphmill.llm.corpus import read_corpus
from glyphmill.llm.decontamination import drop_contaminated
from glyphmill.llm.mixing import fit_mixture, resample
from glyphmill.llm.near_dedup import drop_near_duplicates
from glyphmill.llm.quality_rules import filter_by_rules
from glyphmill.llm.queries import learn_domains
from glyphmill.llm.secret_scan import redact_secrets
from glyphmill.session import build_session
from glyphmill.sources.scratch import output_folder, short_lived_scratch
from glyphmill.sources.tables import write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_rules(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping any documents."""
    return redact_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to rebalance tokens across sources and languages.

    Adds ``copy_no``. Null sources are treated as a single source. If there are no labelled
    documents, all texts are treated as a single language.
    """
    classifier = learn_domains(docs, read_corpus(spark, sf_dir, "labels"))
    return resample(docs, fit_mixture(docs, classifier, source_column="source"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, writing each result under ``output``."""
    output_dir = output_folder(spark, output, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, benchmark and labels"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
