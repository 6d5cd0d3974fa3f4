"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three letters. Document frequencies
come from all training documents. The regression is fitted by follow-the-regularised-leader
with an elastic-net penalty on a bounded sample, and its scores are calibrated by a
temperature on sampled documents that the fit has not seen.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.llm.text import map_texts
from timefeat.sources import tables

UNDETERMINED = "und"
FEATURES = 1 << 15
# At most about so many documents of each language are sampled for the fit.
SAMPLE_PER_LANGUAGE = 500
_CHUNK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Weights (features x languages), their biases, inverse document frequencies and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _letters() -> np.ndarray:
    """For each code point its own number if it is a letter, else that of a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(sys.maxunicode + 1)], np.uint32)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter as n-grams count them; false for a null text."""
    return F.udf(lambda t: any(map(str.isalpha, t or "")), "boolean", useArrow=True)(text)


def ngram_counts(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Counts of the hashed n-grams of one to three characters of a whole text; None without a letter.

    Everything but letters counts as a space. Long texts are counted in chunks that overlap by two characters.
    """
    counts, found = np.zeros(FEATURES, np.int64), False
    for i in range(0, len(text), _CHUNK):
        codes = letters[np.frombuffer(text[max(0, i - 2) : i + _CHUNK].lower().encode("utf-32-le", "surrogatepass"), "<u4")]
        blank = codes == 32
        if blank.all():
            continue
        found = True
        codes = codes[~(blank & np.roll(blank, 1))] if len(codes) > 1 else codes
        grams = codes * np.uint32(2654435761)
        for n in range(3):
            if n:
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(2246822519) + codes[n:] * np.uint32(3266489917)
            if len(grams):
                counts += np.bincount((grams ^ (grams >> np.uint32(13))) * np.uint32(668265263) >> np.uint32(17), minlength=FEATURES)
    return counts if found else None


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their TF-IDF values, scaled to length one."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / np.sqrt((values**2).sum())


def _document_frequencies(labelled: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents with a letter, and of those with each feature, over all rows of *labelled*."""

    def count(batches):
        letters, seen = _letters(), np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts = ngram_counts(text or "", letters)
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["feature", "n"])

    rows = labelled.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = np.zeros(FEATURES + 1, np.int64)
    for r in rows.collect():  # one row for each feature
        found[r.feature] = r.n
    return int(found[-1]), found[:-1]


def _fit(vectors, targets, classes: int, epochs: int = 5, alpha=0.5, beta=1.0, l1=0.02, l2=0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by follow-the-regularised-leader, one vector at a time; weak features stay at zero."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(z, n):
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(vectors)):
            at, values = vectors[k]
            at, values = np.append(at, FEATURES), np.append(values, 1.0)
            w = weights(z[at], n[at])
            error = _softmax(values @ w)
            error[targets[k]] -= 1
            g = np.outer(values, error)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(z, n)
    return w[:-1], w[-1]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel | None:
    """Fit a model on the rows of *docs* with a language; None when none of these has a letter.

    Document frequencies cover all rows. The regression sees about *sample_per_language* rows of
    each language, chosen by a hash of id and text.
    """
    labelled = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    labelled = labelled.filter("language is not null and text is not null")
    total, frequencies = _document_frequencies(labelled)
    if not total:
        return None
    idf = np.log((total + 1) / (frequencies + 1)) + 1
    sizes = {r.language: r.n for r in labelled.groupBy("language").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    draw = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])

    def start():
        letters = _letters()

        def compute(texts):
            found = [ngram_counts(t, letters) for t in texts]
            at = [np.flatnonzero(c) if c is not None else [] for c in found]
            return at, [c[i] if c is not None else [] for c, i in zip(found, at)]

        return compute

    sampled = labelled.filter(draw < share[F.col("language")])
    rows = map_texts(sampled, {"doc_id": "doc_id", "language": "language"}, "text", "at array<int>, n array<int>", start)
    vectors, targets = [], []
    for r in sorted(rows.collect(), key=lambda r: (str(r.doc_id), r.language, len(r.at))):
        if r.at:
            counts = np.zeros(FEATURES, np.int64)
            counts[r.at] = r.n
            vectors.append(_vector(counts, idf))
            targets.append(languages.index(r.language))
    if not vectors:
        return None
    unseen = np.arange(len(vectors)) % 5 == 4
    split = lambda part: ([v for v, p in zip(vectors, part) if p], [t for t, p in zip(targets, part) if p])
    weights, bias = _fit(*split(~unseen), len(languages))
    temperature = 1.0
    if unseen.any():
        held, right = split(unseen)
        scores = np.array([values @ weights[at] + bias for at, values in held])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.1, 10, 81), key=loss))
    return LanguageModel(languages, idf, weights.astype(np.float32), bias, temperature)


def predict(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, lang_pred, score) for whole texts, one for each input row.

    *score* is the calibrated probability of the predicted language. A null text or one without
    a letter is ``und`` with score 0, and so is every text when there is no model. Null ids and
    repeated rows are kept as they are; other columns are not read.
    """

    def start():
        letters = _letters()

        def one(text):
            counts = ngram_counts(text, letters) if model else None
            if counts is None:
                return UNDETERMINED, 0.0
            at, values = _vector(counts, model.idf)
            p = _softmax((values @ model.weights[at] + model.bias) / model.temperature)
            return model.languages[int(p.argmax())], float(p.max())

        return lambda texts: list(zip(*map(one, texts))) or [(), ()]

    return map_texts(docs, {"doc_id": id_col}, text_col, "lang_pred string, score double", start)


def predict_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents from those outside a held-out quarter."""
    docs = tables.read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = predict(docs, train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
