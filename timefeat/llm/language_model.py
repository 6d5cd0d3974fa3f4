"""Scoring of texts by a bigram model with deleted interpolation.

The probability of a token mixes its share after the token before it, its share in the
corpus and a uniform one. The weights depend on how often the token before it occurs; they
are learned by expectation-maximisation on documents whose counts are held back.

Counts of word pairs grow with the corpus, so they are never broadcast. Documents are read
in blocks; a block asks for the counts of its distinct tokens and pairs, each bucket of keys
adds up what the blocks have seen and answers them, and blocks are scored with their answers.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.llm.text import NO_ID, stored
from timefeat.sources import tables

BLOCK_TOKENS = 500_000
# Keys that a bucket gathers from all blocks, on average.
BUCKET_KEYS = 2_000_000
# One in so many training documents is held back while weights are learned.
TUNING_SHARE = 10
_END = b"\n"  # no word holds white space
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FIT, _TUNE, _HELD_OUT = 0, 1, 2
_BLOCKS = "block long, tuning boolean, n_tokens long, n_train long, ids binary, roles binary, lengths binary, types binary, tokens binary"


def _squeezed(values: np.ndarray) -> bytes:
    """Integers as compressed planes of bytes: their high bytes are mostly zero."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unsqueezed(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Block:
    """Documents that are gathered in a task, with tokens numbered in order of appearance."""

    def __init__(self):
        self.index: dict[bytes, int] = {_END: 0}
        self.new = count(1)
        self.ids, self.roles, self.tokens = [], [], []
        self.size = 0

    def add(self, doc_id: int, role: int, text: str) -> None:
        index, new = self.index, self.new
        words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
        for w in set(words).difference(index):
            index[w] = next(new)
        tokens = np.fromiter(map(index.__getitem__, words), np.uint32, len(words))
        self.ids.append(doc_id)
        self.roles.append(role)
        self.tokens.append(np.append(tokens, np.uint32(0)))
        self.size += len(words) + 1

    def row(self, block: int, tuning: bool) -> dict:
        lengths, roles = np.array([len(t) for t in self.tokens], np.int64), np.array(self.roles, np.int8)
        types = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.index), np.uint64, len(self.index))
        return {
            "block": block, "tuning": tuning, "n_tokens": self.size, "n_train": int(lengths[roles != _HELD_OUT].sum()),
            "ids": np.array(self.ids, np.int64).tobytes(), "roles": roles.tobytes(), "lengths": lengths.tobytes(),
            "types": types.tobytes(), "tokens": _squeezed(np.concatenate(self.tokens)),
        }


def _gather(block_tokens: int):
    """Documents (doc_id, role, text) to blocks; tuning documents have blocks of their own."""

    def run(batches):
        first, number = TaskContext.get().partitionId() << 33, count()
        open_ = {False: _Block(), True: _Block()}
        out = lambda tuning: pa.RecordBatch.from_pylist([open_[tuning].row(first + next(number), tuning)], schema=schema)
        for batch in batches:
            for doc_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                tuning = role == _TUNE
                open_[tuning].add(doc_id, role, text)
                if open_[tuning].size >= block_tokens:
                    yield out(tuning)
                    open_[tuning] = _Block()
        for tuning in open_:
            if open_[tuning].ids:
                yield out(tuning)

    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in _BLOCKS.split(", "))])
    return run


class _Counted:
    """A block's distinct keys, and where its tokens find theirs. Odd keys are tokens, even ones pairs."""

    def __init__(self, row):
        get = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, self.roles, self.lengths = get("ids", np.int64), get("roles", np.int8), get("lengths", np.int64)
        types, tokens = get("types", np.uint64), _unsqueezed(row["tokens"], np.uint32)
        before = np.concatenate([[0], tokens[:-1]]).astype(np.uint32)  # a text begins after an end
        mixed = (types[before] ^ (types[before] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + types[tokens]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        keys = np.concatenate([types | np.uint64(1), mixed & ~np.uint64(1)])
        self.keys, at = np.unique(keys, return_inverse=True)
        self.token, self.before, self.pair = at[tokens], at[before], at[len(types) :]

    def counts(self) -> np.ndarray:
        """How often training documents of the block hold each key."""
        train = np.repeat(self.roles != _HELD_OUT, self.lengths)
        return np.bincount(np.concatenate([self.token[train], self.pair[train]]), minlength=len(self.keys))


def _packed(counts: np.ndarray) -> bytes:
    """Counts in the smallest integers that hold them, compressed; most are 0 or 1."""
    return zstandard.compress(counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes(), 1)


def _unpacked(counts: bytes, n: int) -> np.ndarray:
    data = zstandard.decompress(counts)
    return np.frombuffer(data, f"<u{len(data) // n}").astype(np.int64)


def _ask(buckets: int):
    def run(frames):
        for frame in frames:
            for _, row in frame.iterrows():
                block = _Counted(row)
                counts = block.counts()
                bucket = ((block.keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                ends = np.searchsorted(bucket, np.arange(buckets + 1))
                parts = [(b, slice(ends[b], ends[b + 1])) for b in np.flatnonzero(np.diff(ends)).tolist()]
                yield pd.DataFrame({
                    "bucket": [b for b, _ in parts],
                    "block": row["block"],
                    "tuning": row["tuning"],
                    "n_keys": [part.stop - part.start for _, part in parts],
                    "steps": [_squeezed(np.diff(block.keys[part], prepend=np.uint64(0))) for _, part in parts],
                    "counts": [_packed(counts[part]) for _, part in parts],
                })

    return run


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of a bucket's keys and send each block those that it has asked for."""
    keys = [np.cumsum(_unsqueezed(k, np.uint64), dtype=np.uint64) for k in rows["steps"]]
    ends = np.cumsum([0, *rows["n_keys"]])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpacked(c, n) for c, n in zip(rows["counts"], rows["n_keys"])])
    held_back = np.repeat(rows["tuning"].to_numpy(bool), np.diff(ends))
    total = np.bincount(at, counts, len(distinct)).astype(np.int64)
    fitted = np.bincount(at, np.where(held_back, 0, counts), len(distinct)).astype(np.int64)
    n_types = int(((distinct & np.uint64(1)).astype(bool) & (total > 0)).sum())
    part = lambda values, i: _packed(values[at[ends[i] : ends[i + 1]]])
    return pd.DataFrame({
        "block": rows["block"],
        "bucket": rows["bucket"],
        "n_keys": np.diff(ends),
        "total": [part(total, i) for i in range(len(rows))],
        "fitted": [part(fitted, i) if t else b"" for i, t in enumerate(rows["tuning"])],
        "n_types": [n_types, *[0] * (len(rows) - 1)],
    })


def _answered(answers: pd.DataFrame, column: str) -> np.ndarray:
    """The counts of all keys of a block, in the order of the keys."""
    answers = answers.sort_values("bucket")
    return np.concatenate([_unpacked(c, n) for c, n in zip(answers[column], answers["n_keys"])])


def _shares(block: _Counted, counts: np.ndarray, n: int, n_types: int):
    """For each token: the context's bucket, and its share after the context, in the corpus and at random."""
    context = counts[block.before].astype(np.float64)
    after = counts[block.pair] / np.maximum(context, 1)
    return np.ceil(np.log2(context + 1)).astype(np.int64), after, counts[block.token] / max(n, 1), 1 / (n_types + 1)


def _histogram(n: int, n_types: int):
    """Shares of held-back tokens, rounded to an eighth of an octave and counted."""

    def run(key, blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = _Counted(blocks.iloc[0])
        counts = _answered(answers, "fitted")
        bucket, after, alone, random = _shares(block, counts, n, n_types)
        octaves = lambda p: np.where(p > 0, np.round(8 * np.log2(np.maximum(p, 1e-30))), -1000).astype(np.int64)
        found = pd.DataFrame({"bucket": bucket, "after": octaves(after), "alone": octaves(alone)})
        return found.value_counts().rename("n").reset_index()

    return run


def learn_weights(held_back: pd.DataFrame, random: float, buckets: int = 65, steps: int = 50) -> np.ndarray:
    """Weights (after, alone, random) for each bucket of context frequencies, by expectation-maximisation.

    All buckets start from the weights of the whole, and each counts those as some tokens
    more, so that a bucket that was hardly seen, or not at all, has them too.
    """
    share = lambda c: np.where(held_back[c] <= -1000, 0.0, 2.0 ** (held_back[c].to_numpy() / 8))
    p = np.stack([share("after"), share("alone"), np.full(len(held_back), random)], axis=1)
    n, bucket = held_back["n"].to_numpy(np.float64), held_back["bucket"].to_numpy(np.int64)
    common = np.full(3, 1 / 3)
    for _ in range(steps if len(n) else 0):
        part = p * common
        common = (part / part.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) + 0.1
        common /= common.sum()
    weights = np.tile(common, (buckets, 1))
    for _ in range(steps if len(n) else 0):
        part = p * weights[bucket]
        part *= (n / part.sum(axis=1))[:, None]
        added = np.stack([np.bincount(bucket, part[:, k], buckets) for k in range(3)], axis=1) + 10 * common
        weights = added / added.sum(axis=1, keepdims=True)
    weights[0, 0] = 0  # after a token that training never saw no other token has a share
    weights[0] /= weights[0].sum()
    return weights


def _score(weights: np.ndarray, n: int, n_types: int):
    def run(key, blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = _Counted(blocks.iloc[0])
        counts = _answered(answers, "total")
        bucket, after, alone, random = _shares(block, counts, n, n_types)
        w = weights[bucket]
        firsts = np.cumsum(block.lengths) - block.lengths
        own = counts[block.token]
        per_text = lambda values: np.add.reduceat(values, firsts)
        return pd.DataFrame({
            "id": block.ids,
            "held_out": block.roles == _HELD_OUT,
            "n_tokens": block.lengths,
            "n_known": per_text((own > 0).astype(np.int64)),
            "base_score": per_text(np.log10((own + 0.5) / (n + 0.5 * (n_types + 1)))),
            "score": per_text(np.log10(w[:, 0] * after + w[:, 1] * alone + w[:, 2] * random)),
        })

    return run


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """log10 probability of each whole text under a model of the documents that are not *held_out* (a column).

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row for
    each input row. Tokens are words with A-Z lower-cased, and one end for each text; a null text is
    empty and has the end alone. *n_known* counts tokens that training documents hold, and
    *base_score* is that of single tokens with half a count added to each. A null *held_out*
    counts as false. Null ids and repeated rows are kept as they are. Without training documents
    all tokens are equally likely. Other columns are not read.
    """
    tuning = F.pmod(F.xxhash64(F.lit("tuning"), F.col(id_col), F.octet_length(text_col)), F.lit(TUNING_SHARE)) == 0
    role = F.when(held_out, _HELD_OUT).when(tuning, _TUNE).otherwise(_FIT)
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), role.alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    blocks = stored(texts.mapInArrow(_gather(block_tokens), _BLOCKS), "token-blocks")
    size = blocks.agg(F.sum("n_tokens").alias("all"), F.sum("n_train").alias("train"), F.sum(F.expr("if(tuning, n_train, 0)")).alias("tuning")).first()
    n = size.train or 0
    buckets = 1 + (size.all or 0) // BUCKET_KEYS
    asked = blocks.mapInPandas(_ask(buckets), "bucket long, block long, tuning boolean, n_keys long, steps binary, counts binary")
    answers = stored(
        asked.groupBy("bucket").applyInPandas(_answer, "block long, bucket long, n_keys long, total binary, fitted binary, n_types long"), "counts"
    )
    n_types = answers.agg(F.sum("n_types")).first()[0] or 0
    held_back = (
        blocks.filter("tuning").groupBy("block")
        .cogroup(answers.filter("fitted != X''").groupBy("block"))
        .applyInPandas(_histogram(n - (size.tuning or 0), n_types), "bucket long, after long, alone long, n long")
        .groupBy("bucket", "after", "alone").agg(F.sum("n").alias("n"))
    )
    weights = learn_weights(held_back.toPandas(), 1 / (n_types + 1))
    scored = (
        blocks.groupBy("block")
        .cogroup(answers.select("block", "bucket", "n_keys", "total").groupBy("block"))
        .applyInPandas(_score(weights, n, n_types), "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    )
    return scored.select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "held_out", "n_tokens", "n_known",
        F.lit(n).cast("long").alias("train_tokens"), "base_score", "score",
    )


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of those outside a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(tables.read(spark, folder, "documents"), held_out)
