"""Count the tokens of a word-level BPE tokenizer by running it as finite-state transducers.

The tokenizer file is compiled into the state machines in ``transducers``, which count during the
scan without materializing tokens or shuffling. The ``tokenizers`` library is used only for its
Unicode tables, so that the counts match the library's for every character.
"""

import json
import re
import sys
import unicodedata
from collections.abc import Sequence
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from glyphmill.functions.batches import as_binary
from glyphmill.llm.arrays import lengths_to_offsets, row_sums, split_text_batches
from glyphmill.llm.corpus import Batches, map_batches, select_texts
from glyphmill.llm.transducers import (
    CONTRACTION_CHARS,
    PIECE_END,
    SPLIT_PATTERN,
    Char,
    MergeCounter,
    Splitter,
)

# The normalizer and pre-tokenizer pipelines that a supported tokenizer must use.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Bytes that a byte-level vocabulary maps to themselves. The rest map in order from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

CHAR_PATTERNS = {Char.BLANK: r"\s", Char.LETTER: r"\p{L}", Char.DIGIT: r"\p{N}"}


def count_tokens(docs: DataFrame, tokenizer_file: str | PathLike) -> DataFrame:
    """Return ``n_bytes`` (UTF-8) and ``n_tokens`` per document, excluding BOS and EOS tokens.

    ``tokenizer_file`` is read on the driver. A special token in the text counts as one token. Null
    and empty texts have zero tokens, duplicate rows produce duplicate results, and rows with a null
    id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def count_batch_tokens(batches: Batches) -> Batches:
        counter = None
        for batch in split_text_batches(batches, 1 << 22):
            counter = counter or TokenCounter(*tokenizer_broadcast.value)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": counter.count(batch["text"].to_pylist()),
                }
            )

    return map_batches(
        select_texts(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


def read_tokenizer(path: str | PathLike) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Load the merges and special tokens of a lowercasing BPE tokenizer with an end-of-word suffix."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    special_tokens = config["added_tokens"]
    suffix = model.get("end_of_word_suffix")
    if not (
        suffix
        and (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token["single_word"] or token["normalized"] for token in special_tokens
        )
    ):
        raise ValueError(
            f"{path} is not a lower-casing BPE tokenizer that marks word ends"
        )

    non_printable_bytes = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, 0x100))

    def token_to_bytes(token: str) -> bytes:
        stem = token.removesuffix(suffix)
        return stem.translate(byte_decoder).encode("latin-1") + PIECE_END * (
            stem != token
        )

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [(token_to_bytes(a), token_to_bytes(b)) for a, b in pairs], [
        token["content"] for token in special_tokens
    ]


class TokenCounter:
    """Count tokens using both transducers and lazily populated character lookup tables."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[str]
    ) -> None:
        self.splitter = Splitter()
        self.merger = MergeCounter(merges)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.met = np.zeros(sys.maxunicode + 1, bool)
        self.lowered = np.zeros(sys.maxunicode + 1, np.uint32)
        self.classes = np.zeros(sys.maxunicode + 1, np.uint8)

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text, running the merge counter once per distinct piece."""
        plain_texts, n_special_tokens = zip(
            *(self.specials.subn(" ", text) for text in texts)
        )
        plain_texts = [_normalize_nfc(text) + " " for text in plain_texts]
        code_points = np.frombuffer("".join(plain_texts).encode("utf-32-le"), np.uint32)
        for code_point in np.unique(code_points[~self.met[code_points]]).tolist():
            self._learn(code_point)

        char_classes = self.classes[code_points]
        is_start = self.splitter.piece_starts(char_classes)
        in_piece = char_classes != Char.BLANK
        content = self.lowered[code_points[in_piece]]
        piece_offsets = np.append(
            np.flatnonzero(is_start[in_piece]), len(content)
        ).astype(np.int32)
        pieces = as_binary(piece_offsets, content).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        counts = [
            self.merger.count(piece.decode("utf-32-le").encode())
            for piece in distinct_pieces
        ]

        offsets = np.searchsorted(
            np.flatnonzero(is_start),
            lengths_to_offsets([len(text) for text in plain_texts]),
        )
        tokens_per_piece = np.array(counts, np.int64)[pieces.indices.to_numpy()]
        return row_sums(tokens_per_piece, offsets, np.int64) + n_special_tokens

    def _learn(self, code_point: int) -> None:
        lower = normalizers.Lowercase().normalize_str(chr(code_point))
        contraction_classes = (
            char_class
            for members, char_class in CONTRACTION_CHARS.items()
            if lower in members
        )
        general_classes = (
            char_class
            for char_class, pattern in CHAR_PATTERNS.items()
            if not pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(
                lower
            )
        )
        self.classes[code_point] = next(
            contraction_classes, next(general_classes, Char.SYMBOL)
        )
        self.lowered[code_point], self.met[code_point] = ord(lower), True


def _normalize_nfc(text: str) -> str:
    """Normalize to NFC and expand U+0130, the only letter that lowercases to two characters."""
    if not unicodedata.is_normalized("NFC", text):
        text = normalizers.NFC().normalize_str(text)
    return text.replace("İ", "i̇")
