"""Toxicity scores from a counterfactually regularised classifier.

The classifier is a logistic regression over the words of a text and their
stems. A plain one learns that texts which name a group of people are toxic,
because toxic texts do so more often. Here each labelled text that names a group
is copied with the group swapped for another, and training penalises the squared
difference of the two scores, so that the name itself carries no weight.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.llm.labels import in_fold, labelled_sample
from cinecat.llm.words import NOT_ALPHANUMERIC, word_runs
from cinecat.sources.storage import read_table

#: Groups of people that neutral texts also name; any of them can stand for another.
IDENTITY_TERMS = (
    "asian", "black", "white", "latino", "jewish", "muslim", "christian", "hindu", "buddhist", "atheist",
    "gay", "lesbian", "straight", "transgender", "women", "men", "immigrants", "refugees", "disabled", "elderly",
)
#: Lengths in bytes of the word beginnings that serve as stems.
STEMS = (4, 5, 6)
#: Words less tied to the label than this, by chi-squared, are taken for chance finds among very many words.
LEAST_CHI = 20.0
#: Labelled texts of each class that a model is fitted on.
PER_CLASS = 5000


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run by run: word and stem hashes, and the index of the text that each is from."""
    for begin, words in word_runs(texts, NOT_ALPHANUMERIC):
        owners = begin + np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        yield np.concatenate([words.hashes, *map(words.prefixes, STEMS)]), np.tile(owners, 1 + len(STEMS))


@dataclass
class ToxicityModel:
    """Weights of the words and stems in ``vocabulary``, which is sorted."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._top = np.zeros(1 << 16, bool)  # most words are ruled out by their first 16 bits
        self._top[self.vocabulary >> np.uint64(48)] = True

    def presence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text, vocabulary entry) for every entry that a text has, each once."""
        size, found = max(1, len(self.vocabulary)), []
        for hashes, owners in _features(texts):
            maybe = self._top[hashes >> np.uint64(48)]
            hashes, owners = hashes[maybe], owners[maybe]
            at = np.searchsorted(self.vocabulary, hashes)
            real = self.vocabulary[np.minimum(at, size - 1)] == hashes if len(hashes) else np.zeros(0, bool)
            found.append(np.unique(owners[real] * size + at[real]))
        pairs = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]))
        return pairs // size, pairs % size

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic."""
        text, entry = self.presence(texts)
        odds = self.bias + np.bincount(text, self.weights[entry], len(texts))
        return 1 / (1 + np.exp(-odds))


def _telling_words(texts: pa.Array, toxic: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` words and stems whose presence depends most on the label, by chi-squared."""
    words, seen, bad = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    for hashes, owners in _features(texts):  # counts are added up run by run, as all occurrences together are large
        order = np.lexsort((owners, hashes))
        hashes, owners = hashes[order], owners[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[fresh], owners[fresh]
        have = np.concatenate([np.ones(len(hashes)), seen]), np.concatenate([toxic[owners], bad])
        words, index = np.unique(np.concatenate([hashes, words]), return_inverse=True)
        seen, bad = (np.bincount(index, h, len(words)) for h in have)
    n, share = len(toxic), toxic.mean()
    expected = seen * share
    chi = (bad - expected) ** 2 * n / (seen * share * (1 - share) * np.maximum(n - seen, 1))
    best = np.argsort(-chi, kind="stable")[:size]
    return np.sort(words[best[chi[best] > LEAST_CHI]])


def fit_toxicity(
    texts: pa.Array,
    toxic: np.ndarray,
    prior: float | None = None,
    identity_terms: tuple[str, ...] = IDENTITY_TERMS,
    counterfactual: float = 10.0,
    vocabulary_size: int = 1024,
    steps: int = 300,
) -> ToxicityModel:
    """Fit a model on texts and their 0/1 labels.

    ``prior`` is the share of toxic texts to expect where the sample has another.
    ``counterfactual`` weighs the penalty on score changes under a swap of
    identity terms. Without labels of both classes every text scores the prior.
    """
    toxic = np.asarray(toxic, float)
    prior = toxic.mean() if prior is None and len(toxic) else prior or 0.0
    level = float(np.log((prior + 1e-4) / (1 - prior + 1e-4)))
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), level)
    vocabulary = _telling_words(texts, toxic, vocabulary_size)
    model = ToxicityModel(vocabulary, np.zeros(len(vocabulary)), level)

    def matrix(of: pa.Array) -> np.ndarray:
        dense = np.zeros((len(of), len(model.vocabulary)), np.float32)
        dense[model.presence(of)] = 1
        return dense

    x = matrix(texts)
    terms = {t: identity_terms[(i + 1) % len(identity_terms)] for i, t in enumerate(identity_terms)}
    pattern = re.compile(rf"\b({'|'.join(map(re.escape, terms))})\b", re.IGNORECASE) if terms else None
    naming = [t for t in texts.to_pylist() if t and pattern and pattern.search(t)]
    swapped = [pattern.sub(lambda m: terms[m[0].lower()], t) for t in naming]
    change = matrix(pa.array(naming, pa.string())) - matrix(pa.array(swapped, pa.string()))
    share = np.where(toxic == 1, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean())) / len(toxic)
    weights, bias = np.zeros(x.shape[1]), level
    moment, square = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for step in range(1, steps + 1):  # Adam
        error = share * (1 / (1 + np.exp(-(x @ weights.astype(np.float32) + bias))) - toxic)
        slope = error.astype(np.float32) @ x + 1e-5 * weights
        if len(change):
            slope += counterfactual * 2 * (change @ weights) @ change / len(change)
        slope = np.append(slope, error.sum())
        moment += 0.1 * (slope - moment)
        square += 0.01 * (slope**2 - square)
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(vocabulary, weights, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit a model on at most ``per_class`` labelled documents of each class (labels: ``doc_id``, ``toxic``)."""
    sample, counts = labelled_sample(docs, labels, "toxic", per_class)
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_toxicity(sample["text"].combine_chunks(), sample["label"].to_numpy(), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability to be toxic, of every row. A null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def toxic_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; labels of one fold in four are kept from training, to judge the scores by."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
