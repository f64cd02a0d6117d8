"""Score text quality with a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of a text. Its covariance is shrunk
towards a multiple of the identity and kept as a Cholesky factor. A score is the posterior
probability that follows from the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATISTICS = (
    "log_words", "log_mean_word", "upper_share", "digit_share", "mark_share", "sign_share", "wide_share",
    "distinct_words", "repeated_neighbours", "log_mean_line", "distinct_lines", "bare_words",
)


def _table(test) -> np.ndarray:
    return np.array([test(chr(c)) if c < 128 else False for c in range(256)])


_UPPER, _DIGIT, _LETTER = _table(str.isupper), _table(str.isdigit), _table(str.isalpha)
_MARK = _table(lambda c: c in ".,;:!?'\"()-")
_SIGN = _table(lambda c: c.isprintable() and not c.isalnum() and not c.isspace() and c not in ".,;:!?'\"()-")


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of one text; a null or blank text has none of anything."""
    data = np.bincount(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    words, lines = (text or "").split(), [x for x in (text or "").splitlines() if x.strip()]
    n, size = len(words), max(1, int(data.sum()))
    letters = max(1, int(data[_LETTER].sum()))
    marks, signs = int(data[_MARK].sum()), int(data[_SIGN].sum())
    return [
        np.log1p(n), np.log1p(size / max(1, n)), data[_UPPER].sum() / letters, np.sqrt(data[_DIGIT].sum() / size),
        np.sqrt(marks / max(1, n)), np.sqrt(signs / max(1, n)), data[128:].sum() / size,
        np.log1p(len(set(words))) / np.log1p(max(1, n)), sum(map(eq, words, words[1:])) / max(1, n),
        np.log1p(size / max(1, len(lines))), len(set(lines)) / max(1, len(lines)),
        sum(map(str.isalnum, words)) / max(1, n),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def document_statistics(text: pd.Series) -> pd.Series:
    """Transformed statistics of each text, in the order of ``STATISTICS``."""
    return pd.Series([text_statistics(t) for t in text], dtype=object)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussian classes: means, inverse Cholesky factors and log weights."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_moments(cls, counts, sums, products, shrinkage: float) -> QuadraticDiscriminant:
        """Fit from the count, sum and sum of outer products of each class."""
        means = sums / counts[:, None]
        factors, offsets = [], []
        for n, mean, product in zip(counts, means, products):
            covariance = product / n - np.outer(mean, mean)
            spread = max(float(np.trace(covariance)) / len(mean), 1e-6)
            lower = np.linalg.cholesky((1 - shrinkage) * covariance + (shrinkage * spread + 1e-9) * np.eye(len(mean)))
            factors.append(np.linalg.inv(lower))
            offsets.append(np.log(n / counts.sum()) - np.log(np.diag(lower)).sum())
        return cls(means, np.array(factors), np.array(offsets))

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for each row of ``x``."""
        density = [offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_quality(samples: DataFrame, statistics_col: str = "statistics", label_col: str = "label",
                shrinkage: float = 0.02) -> QuadraticDiscriminant:
    """Fit on rows of (statistics, label 0 or 1); other labels and nulls are left out.

    Executors sum the moments of their rows, and the driver gets one total per class and
    moment, whatever the number of rows. A class without rows takes the other's moments with
    a weight of one row; with no rows at all every text scores one half.
    """
    size = len(STATISTICS)

    def moments(batches):
        totals = np.zeros((2, size + 1, size + 1))
        for rows in batches:
            for label in (0, 1):
                part = rows[statistics_col][rows[label_col] == label]
                if len(part):
                    x = np.column_stack([np.ones(len(part)), np.stack(part.to_numpy())])
                    totals[label] += x.T @ x
        yield pd.DataFrame({"label": np.repeat([0, 1], totals[0].size), "cell": np.tile(np.arange(totals[0].size), 2),
                            "value": totals.ravel()})

    rows = (samples.select(statistics_col, label_col).where(F.col(label_col).isin(0, 1) & F.col(statistics_col).isNotNull())
            .mapInPandas(moments, "label int, cell int, value double")
            .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect())
    totals = np.zeros((2, (size + 1) ** 2))
    for row in rows:
        totals[row["label"], row["cell"]] = row["value"]
    totals = totals.reshape(2, size + 1, size + 1)
    for label in (0, 1):
        if totals[label, 0, 0] == 0:
            other = totals[1 - label]
            totals[label] = other / other[0, 0] if other[0, 0] else np.eye(size + 1)
    return QuadraticDiscriminant.from_moments(totals[:, 0, 0], totals[:, 0, 1:], totals[:, 1:, 1:], shrinkage)


def quality_score(statistics: Column, model: QuadraticDiscriminant) -> Column:
    """Score between 0 and 1 of a text's statistics: how likely it is of class 1."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return score(statistics)
