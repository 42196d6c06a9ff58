"""Apply a SentencePiece model's normalisation, tracking the source offset of every output byte."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE = ord(" ")
SPACE_MARK = "▁".encode()

# Maps the start offset of each rule match to its end offset and replacement.
Rules = dict[int, tuple[int, bytes]]

# Protobuf field numbers, piece type and wire types used by the SentencePiece model format.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_TYPE, USER_DEFINED = 1, 3, 4
WHITESPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
VARINT = 0
FIXED64 = 1
LENGTH_DELIMITED = 2
FIXED32 = 5


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie followed by the replacement strings."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_rule = (units & 0x100) > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[trie_end:]

    def longest_rules(self, data: np.ndarray) -> Rules:
        """Return the longest match at each position, using a vectorised trie traversal."""
        if len(self._labels) == 0:
            return {}
        matches = {}
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._offsets[0])
        depth = 0
        while len(starts):
            next_bytes = data[starts + depth]
            nodes = nodes ^ next_bytes
            has_child = (self._labels[nodes] == next_bytes) & (next_bytes > 0)
            starts = starts[has_child]
            nodes = nodes[has_child]
            is_match = self._ends_rule[nodes]
            nodes = nodes ^ self._offsets[nodes]
            depth = depth + 1
            for start, offset in zip(
                starts[is_match].tolist(), self._values[nodes[is_match]].tolist()
            ):
                replacement = self._replacements[
                    offset : self._replacements.index(0, offset)
                ]
                matches[start] = start + depth, replacement
            has_next_byte = starts + depth < len(data)
            starts = starts[has_next_byte]
            nodes = nodes[has_next_byte]
        return matches


@dataclass(frozen=True)
class Normalizer:
    """A model's character map, the user-defined symbols exempt from it, and whitespace settings."""

    character_map: CharacterMap
    user_symbols: tuple[bytes, ...]
    adds_space: bool
    squeezes_spaces: bool

    @classmethod
    def from_model(cls, model: bytes) -> "Normalizer":
        fields = list(_iter_protobuf_fields(model))

        def get_values(field_number: int) -> list[bytes]:
            return [value for field, value in fields if field == field_number]

        trainer, spec = (
            dict(_iter_protobuf_fields(b"".join(get_values(n))))
            for n in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        if trainer.get(WHITESPACE_AS_SUFFIX) or not spec.get(ESCAPE_WHITESPACES, True):
            raise ValueError(
                "Only models that mark a space at the start of a piece are supported"
            )
        pieces = (dict(_iter_protobuf_fields(piece)) for piece in get_values(PIECES))
        symbols = [
            piece[PIECE_TEXT]
            for piece in pieces
            if piece.get(PIECE_TYPE) == USER_DEFINED
        ]
        return cls(
            CharacterMap(spec.get(CHARACTER_MAP, b"")),
            user_symbols=tuple(sorted(symbols, key=len, reverse=True)),
            adds_space=bool(spec.get(ADD_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(spec.get(REMOVE_EXTRA_WHITESPACES, True)),
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text and its alignment to the original.

        The alignment maps each output byte, plus the end position, to the offset in ``text`` of the
        character or rule match that produced it.
        """
        rules = self._matching_rules(text)
        data, alignment = _apply_rewrite_rules(text, rules)
        if self.squeezes_spaces:
            keep_mask = ~_is_extra_space(data, alignment[:-1])
            data = data[keep_mask]
            alignment = alignment[np.append(keep_mask, True)]
        if self.adds_space and text:
            start = _skip_leading_spaces(text, rules) if self.squeezes_spaces else 0
            data = np.append(np.uint8(SPACE), data)
            alignment = np.append(np.int32(start), alignment)
        widths = np.append(np.where(data == SPACE, len(SPACE_MARK), 1), 1)
        escaped = data.tobytes().replace(b" ", SPACE_MARK)
        end = len(escaped)
        while self.squeezes_spaces and escaped.endswith(SPACE_MARK, 0, end):
            end -= len(SPACE_MARK)
        return escaped[:end], np.repeat(alignment, widths)[: end + 1]

    def _matching_rules(self, text: bytes) -> Rules:
        rules = self.character_map.longest_rules(np.frombuffer(text, np.uint8))
        if self.user_symbols:
            pattern = b"(?=(%s))" % b"|".join(map(re.escape, self.user_symbols))
            rules |= {
                match.start(): (match.end(1), match[1])
                for match in re.finditer(pattern, text)
            }
        return rules


def disable_normalization(model: bytes) -> bytes:
    """Return the model with normalisation disabled. Later protobuf fields override earlier ones."""
    empty_map = [CHARACTER_MAP << 3 | LENGTH_DELIMITED, 0]
    spec = [
        *empty_map,
        ADD_DUMMY_PREFIX << 3,
        False,
        REMOVE_EXTRA_WHITESPACES << 3,
        False,
    ]
    return model + bytes([NORMALIZER_SPEC << 3 | LENGTH_DELIMITED, len(spec), *spec])


def _apply_rewrite_rules(text: bytes, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """Apply the longest matching rules from left to right, copying unmatched characters as is."""
    is_char_start = np.append((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, True)
    char_offsets = np.maximum.accumulate(
        np.arange(len(text) + 1, dtype=np.int32) * is_char_start
    )
    text_parts, alignment_parts, pos = [], [], 0
    for start, (stop, replacement) in sorted(rules.items()):
        if start >= pos:
            text_parts += [text[pos:start], replacement]
            alignment_parts += [
                char_offsets[pos:start],
                np.full(len(replacement), start, np.int32),
            ]
            pos = stop
    rewritten = np.frombuffer(b"".join([*text_parts, text[pos:]]), np.uint8)
    return rewritten, np.concatenate([*alignment_parts, char_offsets[pos:]])


def _is_extra_space(data: np.ndarray, alignment: np.ndarray) -> np.ndarray:
    """Flag leading spaces and spaces that continue a run started by an earlier source character."""
    is_space = data == SPACE
    continues_run = is_space & np.append(True, is_space[:-1])
    return alignment > np.maximum.accumulate(np.where(continues_run, -1, alignment))


def _skip_leading_spaces(text: bytes, rules: Rules) -> int:
    pos = 0
    while True:
        stop, replacement = rules.get(pos, (pos + 1, text[pos : pos + 1]))
        if replacement != b" ":
            return pos
        pos = stop


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (VARINT, LENGTH_DELIMITED):
            value, pos = _read_varint(message, pos)
        else:
            value = {FIXED64: 8, FIXED32: 4}[wire_type]
        if wire_type != VARINT:
            value, pos = message[pos : pos + value], pos + value
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
