"""Identify languages word by word with a linear-chain conditional random field.

Every word has features: its affixes, its inner n-grams and, for frequent words, itself as a
lexicon entry. Learned transitions tie neighbouring words together. Forward-backward over
runs of words gives each word's probability of each language, also in texts that switch
between languages, and a text's language is the one with most of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import text_parts
from tillroll.session import bound_batches

RUN = 64
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none if a text is null or has no letter."""
    words = WORD.findall(text.lower()) if text else []
    return words if any(c.isalpha() for w in words for c in w) else []


def word_features(word: str) -> list[str]:
    """Affixes of one to three letters, inner n-grams of three, and the word itself."""
    return ["^" + word[:1], "^" + word[:2], "^" + word[:3], word[-1:] + "$", word[-2:] + "$", word[-3:] + "$", "=" + word,
            *[word[i:i + 3] for i in range(len(word) - 2)]]


def _marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected transitions, of padded runs.

    ``scores`` is runs x words x labels. Each step is scaled, so long runs don't underflow.
    """
    runs, steps, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        step = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        step = (behind[:, t + 1] * local[:, t + 1]) @ move.T
        behind[:, t] = np.where((t < lengths - 1)[:, None], step / step.sum(axis=1, keepdims=True), 1.0)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(1, steps):
        pair = ahead[:, t - 1, :, None] * move * (behind[:, t] * local[:, t])[:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        expected += pair[t < lengths].sum(axis=0)
    return both, expected


def _label_shares(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Summed label probabilities of each run; scoring needs no expected transitions."""
    runs, steps, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2).copy()
    move = np.exp(transitions)
    ahead = np.empty_like(local)
    ahead[0] = local[0]
    for t in range(1, steps):
        step = (ahead[t - 1] @ move) * local[t]
        ahead[t] = step / step.sum(axis=1, keepdims=True)
    total, behind = np.zeros((runs, labels)), np.ones((runs, labels))
    for t in range(steps - 1, -1, -1):
        both = ahead[t] * behind
        total += (both / both.sum(axis=1, keepdims=True)) * (t < lengths)[:, None]
        step = (behind * local[t]) @ move.T
        behind = np.where((t < lengths)[:, None], step / step.sum(axis=1, keepdims=True), 1.0)
    return total


@dataclass
class LanguageModel:
    """Languages, feature numbers, feature weights and transitions of a trained field."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each language for each word; features never seen in training count nothing."""
        last = len(self.weights) - 1
        number = self.features.get
        found = [[number(f, last) for f in word_features(w)] for w in words]
        starts = np.cumsum([0] + [len(f) for f in found])[:-1]
        return np.add.reduceat(self.weights[[i for f in found for i in f]], starts) if words else np.empty((0, len(self.languages)))


def train(runs: list[tuple[str, list[str]]], steps: int = 40, rate: float = 0.2, decay: float = 1e-6,
          lexicon_min: int = 5, seed: int = 7) -> LanguageModel:
    """Fit the field on (language, words) runs by gradient ascent on its likelihood.

    Half of the runs are joined from pieces of two runs, so that the transitions also learn
    from switches between languages. A feature counts from ``lexicon_min`` occurrences on.
    """
    languages = sorted({language for language, _ in runs})
    label = {language: i for i, language in enumerate(languages)}
    rng = np.random.default_rng(seed)
    words: dict[str, int] = {}
    sequences = []
    for i in rng.permutation(len(runs)):
        language, own = runs[i]
        ids, marks = [words.setdefault(w, len(words)) for w in own[:RUN]], [label[language]] * len(own[:RUN])
        if len(ids) > 4 and rng.random() < 0.5:
            other_language, other = runs[rng.integers(len(runs))]
            cut = int(rng.integers(2, len(ids) - 1))
            tail = other[:len(ids) - cut]
            ids = ids[:cut] + [words.setdefault(w, len(words)) for w in tail]
            marks = marks[:cut] + [label[other_language]] * len(tail)
        sequences.append((ids, marks))
    named = [word_features(w) for w in words]
    uses = np.bincount([i for ids, _ in sequences for i in ids], minlength=len(words))
    seen: Counter[str] = Counter()
    for features, n in zip(named, uses.tolist()):
        for f in features:
            seen[f] += n
    features = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= lexicon_min))}
    kinds, count = len(languages), len(features) + 1
    flat = np.array([features.get(f, count - 1) for fs in named for f in fs], np.int64)
    starts = np.cumsum([0] + [len(fs) for fs in named])[:-1]
    owner = np.repeat(np.arange(len(named)), [len(fs) for fs in named])
    lengths = np.array([len(ids) for ids, _ in sequences])
    tokens, truth = np.zeros((2, len(sequences), RUN), np.int64)
    for row, (ids, marks) in enumerate(sequences):
        tokens[row, :len(ids)], truth[row, :len(ids)] = ids, marks
    real = np.arange(RUN) < lengths[:, None]
    target = np.zeros((kinds, kinds))
    np.add.at(target, (truth[:, :-1][real[:, 1:]], truth[:, 1:][real[:, 1:]]), 1)
    total = max(1, int(real.sum()))
    weights, transitions = np.zeros((count, kinds)), np.zeros((kinds, kinds))
    momentum = [np.zeros_like(weights), np.zeros_like(transitions)]
    scale = [np.zeros_like(weights), np.zeros_like(transitions)]
    for step in range(1, steps + 1):
        scores = np.add.reduceat(weights[flat], starts)[tokens]
        expected, moves = _marginals(scores, lengths, transitions)
        gap = -expected
        np.put_along_axis(gap, truth[:, :, None], np.take_along_axis(gap, truth[:, :, None], 2) + 1, 2)
        gap[~real] = 0
        by_word = np.stack([np.bincount(tokens.ravel(), gap[:, :, k].ravel(), len(words)) for k in range(kinds)], 1)
        by_feature = np.stack([np.bincount(flat, by_word[owner, k], count) for k in range(kinds)], 1)
        by_feature[-1] = 0
        for i, (value, slope) in enumerate(((weights, by_feature / total - decay * weights), (transitions, (target - moves) / total))):
            momentum[i] = 0.9 * momentum[i] + 0.1 * slope
            scale[i] = 0.99 * scale[i] + 0.01 * slope**2
            value += rate * (momentum[i] / (1 - 0.9**step)) / (np.sqrt(scale[i] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, features, weights.astype(np.float32), transitions)


def training_runs(samples: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 400,
                  runs_per_text: int = 2, seed: int = 7) -> list[tuple[str, list[str]]]:
    """Draw about ``texts_per_language`` labelled texts of every language, and from each up to
    ``runs_per_text`` runs of words spread over the whole text. Rows without text or language
    are left out. This bounds what the driver gets, whatever the size of the table.
    """
    rows = samples.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return []

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, lang in zip(batch["text"], batch["lang"]):
                words = words_of(text)
                pieces = -(-len(words) // RUN)
                for piece in range(0, pieces, max(1, -(-pieces // runs_per_text))):
                    out.append((lang, words[piece * RUN:(piece + 1) * RUN]))
            yield pd.DataFrame(out, columns=["lang", "words"])

    drawn = rows.sampleBy("lang", {k: min(1.0, texts_per_language / n) for k, n in counts.items()}, seed)
    return [(r["lang"], r["words"]) for r in drawn.mapInPandas(cut, "lang string, words array<string>").collect()]


class _Scorer:
    """Scores texts and keeps the scores of up to ``max_words`` words it has met."""

    def __init__(self, model: LanguageModel, max_words: int = 250_000):
        self.model, self.max_words = model, max_words
        self.numbers: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)), np.float32)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Share of each language in the words of each text; zeros for a text without letters."""
        words, sizes = [], []
        for text in texts:
            found = words_of(text)
            words += found
            sizes.append(len(found))
        if len(self.numbers) > self.max_words:
            self.numbers, self.scores = {}, self.scores[:0]
        new = list(set(words).difference(self.numbers))
        if new:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        sizes = np.array(sizes, np.int64)
        runs = -(-sizes // RUN)
        owner = np.repeat(np.arange(len(texts)), runs)
        first = np.cumsum(runs) - runs
        place = (np.arange(len(owner)) - first[owner]) * RUN
        lengths = np.minimum(RUN, sizes[owner] - place)
        begin = (np.cumsum(sizes) - sizes)[owner] + place
        shares = np.zeros((len(texts), len(self.model.languages)))
        if len(owner):
            at = begin[:, None] + np.minimum(np.arange(RUN), lengths[:, None] - 1)
            np.add.at(shares, owner, _label_shares(self.scores[numbers[at]], lengths, self.model.transitions))
        return shares / np.maximum(1, sizes)[:, None]


def identify(text: Column, model: LanguageModel | None) -> Column:
    """Struct column (language, score): the language of most words, and its share of them.

    A null text, one without a letter, and every text if there is no model give ``und`` and 0.
    On a tie the language first in the alphabet wins.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    spark = SparkSession.active()
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(shared.value)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for texts in batches:
            shares = np.concatenate([np.empty((0, len(names) - 1)), *[scorer.shares(p) for p in text_parts(texts, 1 << 18)]])
            best = shares.argmax(axis=1)
            score = shares[np.arange(len(best)), best]
            language = pa.array(names[np.where(score > 0, best, len(names) - 1)], pa.string())
            yield pa.StructArray.from_arrays([language, pa.array(score.clip(0, 1))], ["language", "score"])

    return predict(text)


def fit(samples: DataFrame, text_col: str = "text", lang_col: str = "lang", **bounds: int) -> LanguageModel | None:
    """Train on labelled rows; None if there are none. ``bounds`` go to ``training_runs``."""
    runs = [r for r in training_runs(samples, text_col, lang_col, **bounds) if r[1]]
    return train(runs) if runs else None
