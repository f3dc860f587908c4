"""Vectorized SentencePiece BPE tokenizer. The sentencepiece library is used only to load and validate the model."""

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    apply_batch_udf,
    binary_array_from_offsets,
)
from ledgerloom.llm.columns import to_valid_utf8
from ledgerloom.llm.merge_rounds import MERGED, MergeTable, merge_words

# The symbol that SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Detects unsupported models: it encodes differently if a model normalizes, trims, is not BPE or lacks byte fallback.
_PROBE_TEXT = (
    "  The ﬁrst Ｔokenizers'\tinternationalisation,  12345 \U00012000 thereabouts <s>\n"
)

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback that prepends a space to each text and applies no other normalization."""

    merges: MergeTable
    symbol_of_character: np.ndarray
    id_of_byte: np.ndarray
    unknown_id: int
    surfaces: pa.Array
    is_control: np.ndarray
    starts_with_space: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model file, raising ``ValueError`` if the model type is unsupported."""
        processor = SentencePieceProcessor(model_file=path)
        token_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(token_ids)
        ]
        id_of_byte = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        is_control = np.array(processor.is_control(token_ids))
        special_tokens = {
            token_id: bytes([byte]) for byte, token_id in enumerate(id_of_byte.tolist())
        }
        special_tokens |= {
            i: processor.decode([i]).encode()
            for i in token_ids
            if is_control[i] or i == processor.unk_id()
        }
        vocab = {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if token_id not in special_tokens
        }
        merges = MergeTable.of(vocab, processor.get_score(token_ids))
        symbol_of_character = np.full(sys.maxunicode + 1, merges.nothing, np.int32)
        characters = [piece for piece in vocab if len(piece) == 1]
        symbol_of_character[list(map(ord, characters))] = [
            vocab[character] for character in characters
        ]
        surfaces = pa.array(
            [special_tokens.get(i, piece.encode()) for i, piece in enumerate(pieces)],
            pa.large_binary(),
        )
        starts_with_space = np.array([piece.startswith(" ") for piece in pieces])
        model = cls(
            merges,
            symbol_of_character,
            id_of_byte,
            processor.unk_id(),
            surfaces,
            is_control,
            starts_with_space,
        )
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocab)
        if has_multiword_pieces or model.encode(
            pa.array([_PROBE_TEXT])
        ).to_pylist() != [processor.encode(_PROBE_TEXT)]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves text as it is"
            )
        return model

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs. Pieces never span words, so each distinct word is encoded only once."""
        prefixed = pc.replace_substring_regex(
            pc.replace_substring(texts, SPACE_MARK, " "), r"(?s)\A(.)", r" \1"
        )
        data, text_offsets = flatten_to_bytes(prefixed)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array_from_offsets(data, word_offsets).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets.searchsorted(text_offsets)),
            ids_by_word.values,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, byte_offsets = flatten_to_bytes(self.surfaces.take(ids))
        control_positions = np.flatnonzero(self.is_control[ids])
        controls_by_text = np.split(
            control_positions, control_positions.searchsorted(offsets[1:])
        )
        texts = []
        for first, end, text_controls in zip(offsets, offsets[1:], controls_by_text):
            while first < end and self.is_control[ids[first]]:
                first += 1
            # Split at control tokens so that the bytes on either side don't combine into one character.
            bounds = byte_offsets[[first, *text_controls[text_controls > first], end]]
            bounds[0] += first < end and self.starts_with_space[ids[first]]
            texts.append(
                "".join(
                    _decode_utf8(data[start:stop].tobytes())
                    for start, stop in zip(bounds, bounds[1:])
                )
            )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        lengths = np.diff(character_starts.searchsorted(offsets))
        pieces = merge_words(
            self.symbol_of_character[code_points], lengths, self.merges
        )
        # Store each token ID at its first byte. Out-of-vocabulary characters fall back to one ID per byte.
        ids = np.full(len(data), MERGED, np.int32)
        ids[character_starts] = pieces
        is_unknown = np.repeat(
            pieces == self.merges.nothing, np.diff(character_starts, append=len(data))
        )
        ids[is_unknown] = self.id_of_byte[data[is_unknown]]
        token_starts = np.flatnonzero(ids != MERGED)
        return pa.ListArray.from_arrays(
            token_starts.searchsorted(offsets), ids[token_starts]
        )


def encode_texts(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add the token ``ids`` of the full text, matching sentencepiece's encoding without BOS or EOS tokens.

    Null or empty text yields an empty list. Ties between merges are broken leftmost first. Duplicate rows get
    identical IDs. An existing ``ids`` column is overwritten, and empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "ids", apply_batch_udf(model.encode, "array<int>", to_valid_utf8(text))
    )


def decode_ids(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add the ``decoded`` text of the token IDs, matching sentencepiece's decoding.

    A null or empty list yields an empty string. Null or out-of-vocabulary IDs decode as the unknown token.
    An existing ``decoded`` column is overwritten, and empty input returns an empty DataFrame.
    """
    return df.withColumn(
        "decoded", apply_batch_udf(model.decode, "string", F.col(ids_col))
    )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
