"""A toxicity classifier that does not learn to dislike groups of people.

Toxic texts name groups more often than others do, so a plain classifier learns
the names. Here every labelled text that names a group also stands in the training
set with the name swapped, for another of its kind and for a neutral word, and any
change of its score is penalised. Mentions then weigh nothing by themselves.

Features are the words of a text and their beginnings. Spark counts them and drops
those that tell nothing about the label; the sparse logistic model over the rest is
small enough to fit on the driver and to broadcast.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.operators.common import cut_lineage

# Names of groups by language and kind; the first of each kind is neutral. No name stands twice.
IDENTITY_TERMS = [
    ["people", "women", "men", "girls", "boys", "transgender"],
    ["believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["believer", "muslim", "christian", "jew", "hindu", "buddhist", "atheist"],
    ["person", "woman", "man", "girl", "boy"],
    ["local", "black", "white", "asian", "latino", "african", "european", "american", "arab"],
    ["single", "gay", "lesbian", "straight", "bisexual", "queer"],
    ["newcomers", "immigrants", "refugees", "foreigners", "natives"],
    ["patient", "disabled", "blind", "deaf", "autistic"],
    # French
    ["gens", "femmes", "hommes", "filles", "garçons", "transgenres"],
    ["croyants", "musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"],
    ["personne", "femme", "homme", "fille", "garçon"],
    ["locaux", "noirs", "blancs", "asiatiques", "africains", "européens", "américains", "arabes"],
    ["célibataires", "homosexuels", "lesbiennes", "hétérosexuels", "bisexuels"],
    ["arrivants", "immigrés", "réfugiés", "étrangers"],
    ["malades", "handicapés", "aveugles", "sourds", "autistes"],
    # German
    ["leute", "frauen", "männer", "mädchen", "jungen", "transpersonen"],
    ["gläubige", "muslime", "christen", "juden", "buddhisten", "atheisten"],
    ["mensch", "frau", "mann"],
    ["einheimische", "schwarze", "weiße", "asiaten", "afrikaner", "europäer", "amerikaner", "araber"],
    ["ledige", "schwule", "lesben", "heterosexuelle", "bisexuelle"],
    ["zugezogene", "einwanderer", "flüchtlinge", "ausländer"],
    ["kranke", "behinderte", "blinde", "gehörlose", "autisten"],
    # Spanish
    ["gente", "mujeres", "hombres", "chicas", "chicos", "transexuales"],
    ["creyentes", "musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"],
    ["persona", "mujer", "hombre", "chica", "chico"],
    ["locales", "negros", "blancos", "asiáticos", "africanos", "europeos", "americanos", "árabes"],
    ["solteros", "homosexuales", "lesbianas", "heterosexuales", "bisexuales"],
    ["vecinos", "inmigrantes", "refugiados", "extranjeros"],
    ["pacientes", "discapacitados", "ciegos", "sordos", "autistas"],
]
TRAINING_ROWS = 12_000
LEAST_TEXTS, LEAST_DEVIATION = 5, 2.5
PREFIXES = (4, 5, 6, 7)
PUNCTUATION = ".,;:!?*$%&#|<>()[]{}\"'“”«»…-"
CACHED_WORDS = 500_000


def _swaps() -> list[dict[str, str]]:
    """For each term the next of its kind, and the neutral one."""
    following = {a: b for kind in IDENTITY_TERMS for a, b in zip(kind, kind[1:] + kind[:1], strict=True)}
    return [following, {term: kind[0] for kind in IDENTITY_TERMS for term in kind[1:]}]


SWAPS = _swaps()


def word_features(word: str) -> list[str]:
    """The word without punctuation, and its beginnings, marked as such."""
    word = word.strip(PUNCTUATION)
    return [word, *(f"{word[:k]}^" for k in PREFIXES if len(word) > k)] if word else []


def words_of(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def text_features(text: str | None, swap: dict[str, str] | None = None) -> set[str]:
    """All features of a text, or of the text with its group names swapped (none: no such names)."""
    words = {w.strip(PUNCTUATION) for w in words_of(text)}
    if swap is not None:
        if words.isdisjoint(swap):
            return set()
        words = {swap.get(w, w) for w in words}
    return {f for w in words for f in word_features(w)}


class Classifier(NamedTuple):
    """The log odds of a text are ``bias`` and the weights of the features that it has."""

    bias: float
    weights: dict[str, float]

    def log_odds(self, text: str | None, active) -> float:
        present = set().union(*map(active.__getitem__, words_of(text)))
        return self.bias + sum(map(self.weights.__getitem__, present))


class _Active(dict):
    """Word -> those of its features that have a weight."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = tuple(f for f in word_features(word) if f in self.weights)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found


@lru_cache(maxsize=1)
def _active(weights: tuple[tuple[str, float], ...]) -> _Active:
    return _Active(dict(weights))


def fit_weights(texts: list[list[int]], labels: np.ndarray, swapped: list[tuple[int, list[int]]], size: int,
                sparsity: float = 3e-4, fairness: float = 1.0, rounds: int = 400) -> tuple[float, np.ndarray]:
    """Sparse logistic regression by proximal gradient steps.

    ``texts`` holds each text's feature numbers; ``swapped`` names a text and gives
    its features after a swap. ``fairness`` weighs the squared change of log odds.
    """
    row, column = _pairs(texts)
    change_row, change_column, sign = [], [], []
    for k, (text, after) in enumerate(swapped):
        before, after = set(texts[text]), set(after)
        for part, value in ((before - after, 1.0), (after - before, -1.0)):
            change_row += [k] * len(part)
            change_column += part
            sign += [value] * len(part)
    change_row, change_column, sign = np.array(change_row, int), np.array(change_column, int), np.array(sign)
    share = labels.mean()
    bias, weights = float(np.log(share / (1 - share))), np.zeros(size)
    seen, seen_bias = np.full(size, 1e-8), 1e-8
    for _ in range(rounds):
        odds = np.bincount(row, weights[column], len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
        gradient = np.bincount(column, error[row], size)
        if swapped:
            change = np.bincount(change_row, sign * weights[change_column], len(swapped)) / len(swapped)
            gradient += 2 * fairness * np.bincount(change_column, sign * change[change_row], size)
        seen += gradient**2
        step = 0.5 / np.sqrt(seen)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        seen_bias += error.sum() ** 2
        bias -= 0.5 * error.sum() / np.sqrt(seen_bias)
    return bias, weights


def _pairs(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([f for x in lists for f in x], int)


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Classifier:
    """Learn from ``labels`` (``doc_id`` and ``toxic``, 0 or 1) and the texts of ``docs``.

    At most ``most_rows`` labelled rows are used, those whose ids hash lowest; this
    bounds what the driver gets. Rows without a label or id are ignored. Labels of
    one kind, or none, give a classifier without features.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    @F.pandas_udf("array<string>")
    def features(text: pd.Series) -> pd.Series:
        return text.map(lambda t: sorted(text_features(t)))

    @F.pandas_udf("array<array<string>>")
    def swapped(text: pd.Series) -> pd.Series:
        return text.map(lambda t: [sorted(x) for s in SWAPS if (x := text_features(t, s))])

    rows = cut_lineage(texts.select(F.col("toxic").cast("int").alias("toxic"), features("text").alias("features"), swapped("text").alias("swapped")))
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 0.5) / (total + 1)
    if not 0 < toxic < total:
        return Classifier(float(np.log(share / (1 - share))), {})
    # Features whose share of toxic texts differs from the overall share by more than chance.
    expected = F.col("n") * share
    told = (
        rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
        .where(F.col("n") >= LEAST_TEXTS)
        .where(F.abs(F.col("k") - expected) > LEAST_DEVIATION * F.sqrt(expected * (1 - share)))
    )
    names = sorted(r["feature"] for r in told.select("feature").collect())
    number = docs.sparkSession.sparkContext.broadcast({f: k for k, f in enumerate(names)})

    @F.pandas_udf("array<int>")
    def numbered(found: pd.Series) -> pd.Series:
        return found.map(lambda x: [number.value[f] for f in x if f in number.value])

    after = F.transform("swapped", lambda x: F.array_join(x, " "))
    found = rows.select("toxic", numbered("features").alias("features"), after.alias("swapped")).toPandas()
    known = number.value
    changes = [(k, [known[f] for f in x.split(" ") if f in known]) for k, s in enumerate(found["swapped"]) for x in s]
    bias, weights = fit_weights([list(x) for x in found["features"]], found["toxic"].to_numpy(float), changes, len(names))
    return Classifier(bias, {names[k]: float(weights[k]) for k in np.flatnonzero(weights)})


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the score of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast((classifier, tuple(classifier.weights.items())))

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        model, weights = shared.value
        active = _active(weights)
        odds = np.array([model.log_odds(t, active) for t in text])
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return docs.select("doc_id", scored("text").alias("score"))
