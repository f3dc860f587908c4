"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.batches import apply_scalar_udf
from ledgerloom.llm.columns import unique_column_name, to_valid_utf8

# Token IDs are stored as little-endian uint32, so a training loop can memory-map them without parsing.
ID_TYPE = np.dtype("<u4")

# The pre-tokenization regex that byte-level BPE tokenizers apply before merging.
BYTE_LEVEL_SPLIT_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Encoder:
    """Encodes text to token IDs using a ``tokenizers`` file, without adding special tokens.

    A plain byte-level BPE vocabulary is also loaded into tiktoken, which produces the same IDs several times faster.
    """

    definition: str
    added_tokens: tuple[str, ...]
    faster: tiktoken.Encoding | None

    @classmethod
    def load(cls, path: str) -> "Encoder":
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        config = json.loads(definition)
        added_tokens = tuple(token["content"] for token in config["added_tokens"])
        return cls(
            definition, added_tokens, _to_tiktoken_encoding(config, added_tokens)
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def encode(self, text: str) -> np.ndarray:
        if self.faster is None or any(token in text for token in self.added_tokens):
            return self._encode_slowly(text)
        try:
            return self.faster.encode_to_numpy(text)
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            return self._encode_slowly(text)

    def _encode_slowly(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    text: str = "text",
) -> DataFrame:
    """Return one row per piece, replacing the text with ``piece`` (zero-based), ``ids``, ``start`` and ``length``.

    Each text is tokenized in full and ``end_id`` is appended, so a null or empty text gives one single-token piece.
    Only documents longer than ``max_length`` tokens are split. The first piece holds the remainder and the others
    are full, so the end of the document keeps a full context. ``start`` is the piece's token offset in the document.

    Duplicate rows each produce their own pieces, existing columns with the output names are replaced, and empty
    input gives empty output.
    """
    if max_length < 1:
        raise ValueError(f"a sequence must hold at least one token, not {max_length}")
    encoder = Encoder.load(tokenizer_path)

    def tokenize_and_split(document: str) -> list[tuple[int, bytes, int, int]]:
        ids = np.append(encoder.encode(document), end_id).astype(ID_TYPE)
        ends = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        bounds = zip([0, *ends], ends)
        return [
            (index, ids[start:end].tobytes(), start, end - start)
            for index, (start, end) in enumerate(bounds)
        ]

    pieces_col = unique_column_name(docs_df, "pieces")
    pieces = apply_scalar_udf(
        tokenize_and_split,
        "array<struct<piece int, ids binary, start long, length long>>",
        to_valid_utf8(text),
    )
    tokenized_df = docs_df.withColumn(pieces_col, pieces).drop(
        text, "piece", "ids", "start", "length"
    )
    # With a plain inline, Spark would tokenize each text twice, first just to check that the array is non-empty.
    return tokenized_df.select("*", F.inline_outer(pieces_col)).drop(pieces_col)


def _to_tiktoken_encoding(
    config: dict, added_tokens: tuple[str, ...]
) -> tiktoken.Encoding | None:
    """Return the equivalent tiktoken encoding, or None unless this is plain byte-level BPE with IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or any(model[option] for option in unsupported_options)
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
    ):
        return None
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    if [vocab.get(left + right) for left, right in model["merges"]] != list(
        range(256, len(vocab))
    ):
        return None
    # Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points from 256 up.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = {
        256 + index: byte
        for index, byte in enumerate(sorted(set(range(256)) - set(printable_bytes)))
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
