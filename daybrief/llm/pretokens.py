"""Token ids of whole texts, put together from cached pre-tokens.

A byte-level BPE tokenizer never merges across a space that stands before a visible character,
so a text can be cut there and each piece be encoded by itself. Words repeat far more often than
texts, so nearly all pieces come from a table instead of the encoder.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

_INNER_GAP = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")
# Byte-level vocabularies write these bytes as themselves and the others, in order, as characters from 256 on.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters that every library sorts alike into letters, numbers and signs; "<" may open a special token.
_COMMON = re.compile(r"[\n!-;=-~¡-ɏ]+")
_ROOM = 6_000_000
_TOGETHER = 200


def pieces(text: str) -> list[str]:
    """The text cut at every space before a visible character; that space is left out."""
    return _CUT.split(text) if _INNER_GAP.search(text) else text.split(" ")


def _quick_encoder(spec: dict, vocabulary: dict[str, int]) -> tiktoken.Encoding | None:
    """An encoder that gives the same ids for texts of common characters in half the time.

    It joins the pair with the lowest id first, so the ids must follow the order of the merges;
    None if they don't.
    """
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"].get("merges", [])]
    if any(vocabulary.get("".join(pair)) != 256 + i for i, pair in enumerate(pairs)):
        return None
    hidden = [byte for byte in range(256) if byte not in _SHOWN]
    byte_of = {chr(byte): byte for byte in _SHOWN} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("quick", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def _load(path: str) -> tuple[Tokenizer, bool, frozenset[int], tiktoken.Encoding | None]:
    """The tokenizer, whether its texts may be cut into pieces, the ids that begin with a space, and the quick encoder."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec.get("pre_tokenizer") or {}
    apart = (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"])
    )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    openers = frozenset(i for token, i in vocabulary.items() if token[0] == chr(256 + 0x20))
    return tokenizer, apart, openers, _quick_encoder(spec, vocabulary) if apart else None


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceTable:
    """Maps a piece that follows a space to a value made from its token ids.

    Starts from the entries in `frequent` and keeps what it has to encode until the pieces hold
    `room` characters; then it starts afresh, so a worker's memory stays bounded on any number of texts.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object], room: int = _ROOM):
        self._tokenizer, self.apart, self._openers, self._quick = _load(path)
        self._value, self._room, self._held = value, room, 0
        self._known, self._frequent = {}, {}

    def start_from(self, frequent: dict) -> None:
        """Keep these entries for good."""
        self._frequent = frequent
        self._known.update(frequent)

    def encoded(self, text: str) -> object:
        return self._value(self._ids(text))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, missing: Iterable[str]) -> None:
        """Encode pieces many at a time: a piece without inner spaces begins at each token that begins with a space."""
        common, plain = [], []
        for piece in missing:
            self._held += len(piece)
            if self._quick and _COMMON.fullmatch(piece):
                common.append(piece)
            elif " " in piece:
                self._known[piece] = self.encoded(" " + piece)
            else:
                plain.append(piece)
        for encode, group in ((self._quick and self._quick.encode_ordinary, common), (self._ids, plain)):
            for at in range(0, len(group), _TOGETHER):
                together = group[at : at + _TOGETHER]
                ids = encode(" " + " ".join(together))
                starts = [i for i, token in enumerate(ids) if token in self._openers]
                parts = map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)]))
                self._known.update(zip(together, map(self._value, parts), strict=True))

    def values_by_piece(self, wanted: list[str]) -> dict:
        """The entries of these pieces."""
        self._learn(set(wanted).difference(self._known))
        return {piece: self._known[piece] for piece in wanted}

    def values_of(self, text: str) -> Iterable:
        """The values of all pieces of a text, in order."""
        if not self.apart:
            return [self.encoded(text)]
        first, *rest = pieces(text)
        missing = set(rest).difference(self._known)
        if missing and self._held > self._room:
            self._known, self._held = dict(self._frequent), 0
            missing = set(rest).difference(self._known)
        if missing:
            self._learn(missing)
        values = map(self._known.__getitem__, rest)
        return [self.encoded(first), *values] if first else values


@lru_cache(maxsize=4)
def piece_table(path: str, value: Callable[[list[int]], object]) -> PieceTable:
    """The table of this process, which keeps what earlier tasks have encoded."""
    return PieceTable(path, value)
