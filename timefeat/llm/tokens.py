"""Token ids of whole texts by a byte-level BPE tokenizer file.

Words repeat far more often than texts, so a worker keeps the ids of the pieces that it has
seen and asks the tokenizers library for new pieces only. The ids are those that the
library gives for the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

BYTE_BPE = "byte_bpe_50k.json"

# Pieces are cut by explicit character classes where these surely agree with the library's:
# texts with a character beyond Latin letters and common punctuation go to the library whole.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼-¾"
_SPACE = "\t-\r \u0085 "
PIECE = re.compile(
    f" ?[{_LETTER}]+| ?[{_NUMBER}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_OTHER = re.compile("[^\t-\r -~ -ɏ‐-‧‰-⁞₠-₿]")

# Pieces kept in a worker, about 100 MB: those in use stand in both halves of the room but take memory once.
MAX_PIECES = 800_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = byte_letters()


def tokenizer_path(name: str = BYTE_BPE, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Pieces(dict):
    """Ids of pieces, asked of the library's model when a piece is new.

    Pieces that were not used for a while go: when half the room is filled, the pieces become
    the earlier ones, and those still in use are taken over from there.
    """

    def __init__(self, library, max_pieces: int):
        self.tokenize = library.model.tokenize
        self.coded = [i.to_bytes(4, "little") for i in range(library.get_vocab_size())]
        self.room = max(1, max_pieces // 2)
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None:
            symbols = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(BYTE_LETTERS)
            ids = b"".join([self.coded[t.id] for t in self.tokenize(symbols)])
        if len(self) >= self.room:
            self.earlier = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str, max_pieces: int = MAX_PIECES):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.known = Pieces(self.library, max_pieces)

    def whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        ids = self.known.__getitem__
        return [
            self.whole(t) if _OTHER.search(t) or any(s in t for s in self.special) else b"".join(map(ids, PIECE.findall(t)))
            for t in texts
        ]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python process: Spark reuses workers, so later tasks find the pieces of earlier ones."""
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text, so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
