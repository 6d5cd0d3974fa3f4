"""BPE encoding and decoding of whole texts by speculation and verification.

For each new word the longest tokens that match from left to right are proposed. A
proposal is the true encoding exactly when no two adjacent tokens could have been joined
differently while their parts were merged; this is tested for the pairs of all new words
at once. Only words that fail the test are merged step by step, all of them side by side.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from timefeat.llm.text import map_texts
from timefeat.llm.tokens import BYTE_LETTERS, read_tokenizer, tokenizer_path
from timefeat.sources import tables

WORD_BPE = "word_bpe_49k.json"

# Words kept in a worker, about 150 MB.
MAX_WORDS = 400_000

_NEVER = np.iinfo(np.int64).max
_END = 256  # added to the last byte of a word, which has symbols of its own
_FIRST = 4


class WordEncoder:
    """Encodes words by the vocabulary and merges of a tokenizer file with word ends."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}

        def symbols(token: str) -> str:
            ends = token.endswith(self.suffix) and token != self.suffix
            codes = [letters[c] for c in (token[: -len(self.suffix)] if ends else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + _END * ends)

        self.names = {i: t for t, i in model["vocab"].items()}
        self.ids = {symbols(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.symbols = np.array([self.ids.get(chr(c), 0) for c in range(2 * _END)])
        self.longest: dict[str, int] = {}  # length of the longest token with these first symbols
        for token in self.ids:
            self.longest[token[:_FIRST]] = max(len(token), self.longest.get(token[:_FIRST], 0))
        size = max(self.names) + 1
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        keys, self.made = np.empty((2, len(model["merges"])), np.int64)
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            left, right, made = (model["vocab"][x] for x in (a, b, a + b))
            keys[rank], self.made[rank] = left * size + right, made
            self.rank[made], self.left[made], self.right[made] = rank, left, right
        order = np.argsort(keys)
        self.size, self.pair_keys, self.pair_ranks = size, np.append(keys[order], _NEVER), np.append(order, _NEVER)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge that joins each pair of tokens."""
        key = left * self.size + right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER)

    def propose(self, word: str) -> list[int]:
        """Longest matches from left to right; every single symbol is in the vocabulary."""
        found, i, n, ids = [], 0, len(word), self.ids
        while i < n:
            j = min(n, i + self.longest.get(word[i : i + _FIRST], _FIRST - 1))
            while (token := ids.get(word[i:j])) is None:
                j -= 1
            found.append(token)
            i = j
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the boundary between tokens *a* and *b* alone, for each pair.

        The merges that made the two tokens are undone, latest first. At each state the parts
        that touch the boundary would have been joined if their own merge came before
        the next merge of either part; of equal merges the left one comes first.
        """
        a, b = a.copy(), b.copy()
        ok, open_ = np.ones(len(a), bool), np.arange(len(a))
        next_a, next_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(open_):
            x, y = a[open_], b[open_]
            rank = self.rank_of(x, y)
            joined = (rank < next_a[open_]) & (rank <= next_b[open_]) & (rank != _NEVER)
            ok[open_[joined]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            undo_a = rank_x > rank_y
            next_a[open_[undo_a]], a[open_[undo_a]] = rank_x[undo_a], self.right[x[undo_a]]
            next_b[open_[~undo_a]], b[open_[~undo_a]] = rank_y[~undo_a], self.left[y[~undo_a]]
            open_ = open_[~joined & (np.maximum(rank_x, rank_y) >= 0)]
        return ok

    def merge(self, words: list[str]) -> list[list[int]]:
        """Exact encoding: in each word join all pairs of its lowest rank, from left to right, until none is left."""
        of = np.repeat(np.arange(len(words)), [len(w) for w in words])
        parts = self.symbols[np.frombuffer("".join(words).encode("utf-16-le"), "<u2")]
        rank = np.append(np.where(of[1:] == of[:-1], self.rank_of(parts[:-1], parts[1:]), _NEVER), _NEVER)[: len(of)]
        out: list[list[int]] = [[]] * len(words)
        while len(of):
            starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            sizes = np.diff(np.append(starts, len(of)))
            best = np.minimum.reduceat(rank, starts)
            for i in np.flatnonzero(best == _NEVER).tolist():
                out[of[starts[i]]] = parts[starts[i] : starts[i] + sizes[i]].tolist()
            lowest = np.repeat(best, sizes)
            at = np.flatnonzero((rank == lowest) & (rank != _NEVER))
            first = np.append(True, np.diff(at) > 1)[: len(at)]  # of pairs that overlap every second one is joined
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))) % 2 == 0]
            parts[at] = self.made[rank[at]]
            left = lowest != _NEVER
            left[at + 1] = False
            at = (np.cumsum(left) - 1)[at]
            of, parts, rank = of[left], parts[left], rank[left]
            changed = np.concatenate([at, at[at > 0] - 1])
            changed, last = changed[changed + 1 < len(of)], changed[changed + 1 == len(of)]
            same = of[changed] == of[changed + 1]
            rank[changed] = np.where(same, self.rank_of(parts[changed], parts[changed + 1]), _NEVER)
            rank[last] = _NEVER
        return out

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of each of the normalised *words*."""
        coded = [w.encode("utf-8", "surrogatepass").decode("latin-1") for w in words]
        coded = [w[:-1] + chr(ord(w[-1]) + _END) for w in coded]
        out = [self.propose(w) for w in coded]
        lengths = np.fromiter(map(len, out), np.int64, len(out))
        flat = np.fromiter((t for tokens in out for t in tokens), np.int64, int(lengths.sum()))
        of_word = np.repeat(np.arange(len(out)), lengths)
        inside = of_word[1:] == of_word[:-1]
        wrong = ~self.compatible(flat[:-1][inside], flat[1:][inside])
        failing = np.unique(of_word[1:][inside][wrong]).tolist()
        for k, ids in zip(failing, self.merge([coded[k] for k in failing])):
            out[k] = ids
        return out


# Word patterns on normalised text. The first one names its letters, digits and spaces and serves texts
# of Latin letters and common punctuation, where it is faster.
_LATIN = "a-zªµºß-öø-ɏ"
_DIGIT = "0-9²³¹¼-¾"
_SPACE = "\t-\r \u0085\u00a0"
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_LATIN_WORDS = re.compile(f"{_CONTRACTIONS}|[{_LATIN}]+|[{_DIGIT}]|[^{_SPACE}{_LATIN}{_DIGIT}]+")
_ALL_WORDS = regex.compile(rf"{_CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^\p{{White_Space}}\p{{L}}\p{{N}}]+")
_OTHER = re.compile(f"[^{_SPACE}!-~¡-ÞÀ-ɏ‐-‧‰-⁞₠-₿]")


def normalise(text: str) -> str:
    """Composed characters in lower case, letter by letter (a closing sigma is no special case)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class TextEncoder:
    """Token count, ids and decoded text of whole texts; remembers the words that it has seen."""

    def __init__(self, tokenizer_json: str, max_words: int = MAX_WORDS):
        self.words = WordEncoder(tokenizer_json)
        self.max_words = max_words
        self.special = re.compile("(" + "|".join(map(re.escape, self.words.special)) + ")")
        self.known: dict[str, tuple[int, str, str]] = {}
        self.once: set[str] = set()

    def learn(self, words: set[str]) -> None:
        """Encode new words; when there is no room, words seen only once go."""
        if len(self.known) + len(words) > self.max_words:
            kept = (x for x in self.known.items() if x[0] not in self.once)
            self.known, self.once = dict(islice(kept, self.max_words // 2)), set()
        self.once |= words
        new, names = list(words), self.words.names
        for word, ids in zip(new, self.words.encode(new)):
            self.known[word] = (len(ids), " ".join(map(str, ids)), " ".join([names[i] for i in ids]))

    def _cut(self, text: str) -> list[str]:
        text = normalise(text)
        return (_ALL_WORDS if _OTHER.search(text) else _LATIN_WORDS).findall(text)

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """(number of tokens, decimal ids joined by spaces, decoded text) of each text."""
        parts = [self.special.split(t) for t in texts]  # every second part is a special token
        cut = [[self._cut(p) if k % 2 == 0 else p for k, p in enumerate(of)] for of in parts]
        seen = set().union(*(words for of in cut for words in of[::2]))
        self.once -= seen
        if new := seen.difference(self.known):
            self.learn(new)
            if not seen <= self.known.keys():  # room has just been made
                self.learn(seen.difference(self.known))
        out = []
        for of in cut:
            found = []
            for k, p in enumerate(of):
                found += [(1, str(self.words.special[p]), p)] if k % 2 else map(self.known.__getitem__, p)
            counts, ids, decoded = zip(*found) if found else ((), (), ())
            out.append((sum(counts), " ".join(ids), " ".join(decoded)))
        return out


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python process: Spark reuses workers, so later tasks find the words of earlier ones."""
    return TextEncoder(tokenizer_json)


def encode_and_decode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_tokens, ids_sha256, decoded_sha256), one for each input row.

    The hashes are those of the decimal ids joined by one space and of the decoded text, in
    which tokens are separated by spaces. A null or empty text, or one of white space alone,
    has no tokens. Strings of special tokens in a text become these tokens. Null ids and
    repeated rows are kept as they are; other columns are not read.
    """

    def start():
        encoder = worker_encoder(tokenizer_json)
        sha = lambda x: hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest()

        def compute(texts):
            found = encoder.encode(texts)
            return [f[0] for f in found], [sha(f[1]) for f in found], [sha(f[2]) for f in found]

        return compute

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, {"doc_id": id_col}, text_col, columns, start)


def encode_and_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the word-level BPE vocabulary and decode them again."""
    return encode_and_decode(tables.read(spark, folder, "documents"), read_tokenizer(tokenizer_path(WORD_BPE)))
