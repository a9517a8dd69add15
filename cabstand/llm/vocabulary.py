"""Byte-level BPE vocabularies, and the split of a text into the pieces that are merged separately."""

import base64
import json
import math
import os
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabstand.llm.workers import code_points, to_bytes_and_offsets, lengths_to_offsets

# The split that `piece_ends` carries out, and the endings that it sets apart after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

MAX_FILE_BYTES = 64 << 20

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_SURROGATES = slice(0xD800, 0xE000)
# The code points with Unicode's White_Space property.
_WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


@dataclass(frozen=True)
class Vocabulary:
    """Token ids and the order of merges.

    Without `pair_ranks`, any two neighbours merge at the rank of the token that they spell, and a piece that is itself
    a token stays whole; that is how rank files are read. `added` strings are single tokens wherever they occur.
    """

    ids: dict[bytes, int]
    pair_ranks: dict[tuple[bytes, bytes], int] | None = None
    added: tuple[str, ...] = ()

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Apply the merges to a few bytes: lowest rank first, and leftmost among equals."""
        parts = [piece[place : place + 1] for place in range(len(piece))]
        ranks = list(map(self._rank, parts, parts[1:]))
        while ranks and (best := min(ranks)) < math.inf:
            place = ranks.index(best)
            parts[place] += parts.pop(place + 1)
            del ranks[place]
            if place:
                ranks[place - 1] = self._rank(parts[place - 1], parts[place])
            if place < len(ranks):
                ranks[place] = self._rank(parts[place], parts[place + 1])
        return tuple(map(self.ids.__getitem__, parts))

    def _rank(self, left: bytes, right: bytes) -> float:
        if self.pair_ranks is None:
            return self.ids.get(left + right, math.inf)
        return self.pair_ranks.get((left, right), math.inf)


@dataclass(frozen=True)
class VocabularyFile:
    """The content of a `.tiktoken` rank file or a `tokenizers` `.json` file. It travels with the tasks."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "VocabularyFile":
        """Read a file of at most `MAX_FILE_BYTES`. A relative name is looked up in `folder`, or in $TOKENIZER_DIR."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        file = cls(path.read_bytes(), path.suffix == ".json")
        if file.is_json:
            _validate_byte_level_bpe(json.loads(file.content))
        return file

    def parse(self) -> Vocabulary:
        """The vocabulary that the file describes."""
        if not self.is_json:
            lines = (line.split() for line in self.content.splitlines() if line.strip())
            return Vocabulary(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            )
        description = json.loads(self.content)
        model = description["model"]
        added = tuple(token["content"] for token in description["added_tokens"])
        to_bytes = _byte_alphabet()
        spelled = {
            token: token.translate(to_bytes).encode("latin-1")
            for token in model["vocab"]
            if token not in added
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ranks = {
            (spelled[left], spelled[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        return Vocabulary(
            {content: model["vocab"][token] for token, content in spelled.items()},
            ranks,
            added,
        )


def piece_end_mask(texts: pa.Array) -> np.ndarray:
    """For the bytes of the texts end to end: whether a match of `SPLIT_PATTERN` ends with each.

    Whether a match starts at a character depends only on a few of its neighbours, so all are decided at once.
    """
    content, _ = to_bytes_and_offsets(texts)
    chars = code_points(content.tobytes().decode())
    kinds = _character_kinds()[chars]
    opens_text = np.zeros(len(chars) + 1, bool)
    opens_text[lengths_to_offsets(pc.utf8_length(texts).to_numpy())] = True

    starts = opens_text.copy()
    leaves_white = (kinds[:-1] == _WHITE) & (kinds[1:] != _WHITE) & ~opens_text[1:-1]
    starts[1:-1] |= (kinds[:-1] != kinds[1:]) & (chars[:-1] != ord(" "))
    starts[:-2] |= leaves_white

    apostrophes = np.flatnonzero((chars == ord("'")) & starts[:-1])
    for ending in _CONTRACTIONS:
        found = apostrophes
        for distance, letter in enumerate(ending, 1):
            found = found[~opens_text[found + distance]]
            found = found[chars[found + distance] == ord(letter)]
        starts[found + 1] = False
        starts[found + 1 + len(ending)] = True

    byte_starts = np.append(content & 0xC0 != 0x80, True)
    byte_starts[byte_starts] = starts
    return byte_starts[1:]


@cache
def _character_kinds() -> np.ndarray:
    """The kind of every code point, by Arrow's Unicode tables."""
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for codes in np.array_split(
        np.delete(np.arange(len(kinds), dtype=np.int32), _SURROGATES), 64
    ):
        chars = pa.array(list(codes.astype("<u4").tobytes().decode("utf-32-le")))
        for kind, belongs in (
            (_LETTER, pc.utf8_is_alpha),
            (_NUMBER, pc.utf8_is_numeric),
        ):
            kinds[codes[belongs(chars).to_numpy(zero_copy_only=False)]] = kind
    kinds[_WHITE_SPACE] = _WHITE
    return kinds


def _byte_alphabet() -> dict[int, int]:
    """JSON files spell visible Latin-1 bytes as themselves, and the others as U+0100 onwards in order."""
    hidden = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(hidden, 256))


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    splitter = description["pre_tokenizer"] or {}
    extras = (
        description["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in description["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    if model.get("type") != "BPE" or splitter.get("type") != "ByteLevel" or any(extras):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or affixes"
        )
