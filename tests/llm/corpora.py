"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from glyphmill.sources.tables import local_table

SYLLABLES = {
    "north": ["ka", "ri", "sto", "ven", "hal", "ur", "bek", "sjo"],
    "south": ["ma", "lo", "ni", "que", "za", "ció", "pe", "do"],
    "east": ["xi", "wu", "yan", "zho", "fei", "gu", "tch", "öy"],
}

# Column names the operators also use, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "words count bucket kept score spans label rate copies component_id group position start"
    " window shingle sketch n_tokens copy_no findings held_out secrets"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École İx \U0001f600\x00",
    "a\n\na\n",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Generate deterministic text from synthetic words, with up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_near_duplicate(text: str, n_edits: int, seed: int) -> str:
    """Return a copy of `text` with `n_edits` words replaced at random."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a three-partition DataFrame with dummy extra columns. IDs start at 0 by default."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        {"doc_id": i, "text": text, CONFLICTING_COLUMNS[0]: "extra"}
        for i, text in zip(ids, texts)
    ]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return local_table(
        spark, rows, f"doc_id long, text string, {extra_schema}"
    ).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
