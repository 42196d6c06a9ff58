"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

Text is first normalised by longest-prefix matching against the model's compiled character map,
tracking the source offset of each byte. The sentencepiece library then segments the normalised
words into pieces, and the piece boundaries are mapped back through the alignment.
"""

import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from landledger.llm.piece_normalizer import Normalizer, disable_normalization
from landledger.llm.support.arrays import (
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
)
from landledger.llm.support.corpus import map_text_chunks, with_struct_fields

MARKED_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
WHOLE_TEXT_PATTERN = re.compile(".+", re.DOTALL)
MAX_CACHED_CHARS = 4_000_000
PIECE_DTYPE = np.dtype([("id", np.int32), ("n_bytes", np.int32)])
ENCODED_COLUMN_TYPES = {
    "piece_ids": "array<int>",
    "piece_starts": "array<int>",
    "piece_ends": "array<int>",
}


class PieceModel:
    """A SentencePiece model broadcast to the executors. Each task loads it once."""

    def __init__(self, serialized: Broadcast, normalizer: Normalizer) -> None:
        self._serialized = serialized
        self._normalizer = normalizer

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Read a ``.model`` file from any Spark-readable path."""
        model = bytes(spark.read.format("binaryFile").load(path).first().content)
        return cls(spark.sparkContext.broadcast(model), Normalizer.from_model(model))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into ``piece_ids``, ``piece_starts`` and ``piece_ends``."""
        raw_texts = texts.cast(pa.binary()).to_pylist()
        normalized, alignments = zip(*map(self._normalizer.normalize, raw_texts))
        segmented = self._segmenter.segment([text.decode() for text in normalized])
        boundaries = [
            alignment[lengths_to_offsets(pieces["n_bytes"])]
            for alignment, pieces in zip(alignments, segmented)
        ]
        list_offsets = lengths_to_offsets([len(pieces) for pieces in segmented])
        return to_struct_array(
            piece_ids=to_list_array(
                np.concatenate([pieces["id"] for pieces in segmented]), list_offsets
            ),
            piece_starts=to_list_array(
                np.concatenate([offsets[:-1] for offsets in boundaries]), list_offsets
            ),
            piece_ends=to_list_array(
                np.concatenate([offsets[1:] for offsets in boundaries]), list_offsets
            ),
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids into text."""
        id_lists = (
            ids.values.drop_null().to_numpy() if ids.is_valid else []
            for ids in piece_ids
        )
        texts = [
            self._decoder.decode(ids.tolist()) if len(ids) else "" for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _segmenter(self) -> "Segmenter":
        return Segmenter(disable_normalization(self._serialized.value))

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized.value)


class Segmenter:
    """Segments normalised texts into pieces.

    If no piece in the model spans a word boundary, a word's segmentation is independent of context.
    Pieces are then cached per word, which is several times faster than segmenting whole texts.
    """

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        sizes = [
            1 if processor.is_byte(i) else len(piece.encode())
            for i, piece in enumerate(pieces)
        ]
        self._piece_bytes = np.array(sizes)
        spans_words = "▁" not in pieces or any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )
        self._unit = WHOLE_TEXT_PATTERN if spans_words else MARKED_WORD_PATTERN
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def segment(self, texts: list[str]) -> list[np.ndarray]:
        """Return a ``PIECE_DTYPE`` array for each text."""
        if self._known_chars > MAX_CACHED_CHARS:
            self._known, self._known_chars = {}, 0
        word_lists = [self._unit.findall(text) for text in texts]
        self._learn(list(set(chain.from_iterable(word_lists)).difference(self._known)))
        return [
            np.frombuffer(b"".join(map(self._known.get, words)), PIECE_DTYPE)
            for words in word_lists
        ]

    def _learn(self, words: list[str]) -> None:
        id_lists = self._library.encode(words, num_threads=1) if words else []
        offsets = lengths_to_offsets([len(ids) for ids in id_lists])
        pieces = np.empty(offsets[-1], PIECE_DTYPE)
        pieces["id"] = np.fromiter(chain.from_iterable(id_lists), np.int32, len(pieces))
        pieces["n_bytes"] = self._piece_bytes[pieces["id"]]
        # The unknown piece has no fixed length; it spans the out-of-vocabulary text it replaces.
        unk_indices = np.flatnonzero(pieces["id"] == self._library.unk_id())
        for i in np.unique(np.searchsorted(offsets, unk_indices, side="right") - 1):
            surfaces = self._library.encode_as_pieces(words[i])
            pieces["n_bytes"][offsets[i] : offsets[i + 1]] = [
                len(s.encode()) for s in surfaces
            ]

        data = pieces.tobytes()
        byte_offsets = (offsets * PIECE_DTYPE.itemsize).tolist()
        self._known.update(
            (word, data[start:end])
            for word, start, end in zip(words, byte_offsets, byte_offsets[1:])
        )
        self._known_chars += sum(map(len, words))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add each text's ``piece_ids``, matching the sentencepiece output without BOS and EOS ids.

    Piece ``i`` spans the text's UTF-8 bytes ``piece_starts[i]`` to ``piece_ends[i]`` (exclusive).
    When one character produces several pieces, the last gets its span and the others are empty.
    Rows are encoded independently. A null or empty text has no pieces, and invalid UTF-8 in
    ``text`` is replaced before encoding.
    """
    return _with_outputs(docs, model.encode, ENCODED_COLUMN_TYPES)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``decoded`` text of ``piece_ids``, skipping null ids. Null or empty lists give ''."""

    def decode(piece_ids: pa.Array) -> pa.Array:
        return model.decode(piece_ids)

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")("piece_ids"))


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in one worker instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = dict(zip(ENCODED_COLUMN_TYPES, model.encode(texts).flatten()))
        return to_struct_array(**encoded, decoded=model.decode(encoded["piece_ids"]))

    return _with_outputs(
        docs, round_trip, {**ENCODED_COLUMN_TYPES, "decoded": "string"}
    )


def _with_outputs(
    docs: DataFrame, transform: Callable[[pa.Array], pa.Array], types: dict[str, str]
) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    sanitized_docs = docs.withColumn("text", F.make_valid_utf8("text"))
    return with_struct_fields(
        sanitized_docs, map_text_chunks(transform, schema), list(types)
    )
