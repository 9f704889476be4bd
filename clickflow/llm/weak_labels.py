"""A text quality classifier learned without labels.

Several heuristics vote on each document for good or bad text, or abstain.
Expectation-maximisation estimates how accurate each of them is from how they
agree over all documents, counted by vote pattern.  The resulting posterior
probabilities are the training labels of a linear scorer over hashed
character-shape sequences, which also judges texts on which the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.rolling import Hashes, mixed

# Documents that train the linear scorer, those with the smallest hashed ids; the votes of all documents are counted.
TRAINING_TEXTS = 4_000
DIMENSIONS = 1 << 13
SHAPE_RUN = 4

# Each heuristic: a measure, the limit up to which it votes good, and the limit from which it votes bad.
HEURISTICS = {
    "symbols": ("symbols_per_word", 0.1, 0.4),
    "letters": ("share_of_other_characters", 0.08, 0.12),
    "wording": ("share_of_words_with_odd_characters", 0.1, 0.4),
    "capitals": ("capital_share", 0.15, 0.5),
    "shouting": ("exclamations_per_word", 0.05, 0.3),
    "repeats": ("share_of_words_repeated_at_once", 0.15, 0.35),
    "stutter": ("share_of_words_like_the_one_before", 0.08, 0.2),
    "variety": ("share_of_words_seen_before", 0.75, 0.85),
}
# Shares of fewer words than this say little, so every heuristic abstains.
FEWEST_WORDS = 10
GOOD, BAD, ABSTAINS = 1, 0, 2
SPACE, LOWER, UPPER, DIGIT, MARK, SYMBOL = range(6)


def _shapes() -> np.ndarray:
    table = np.full(1 << 16, SYMBOL, np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        table[code] = (SPACE if c.isspace() or code == 0 else UPPER if c.isupper() else LOWER if c.isalpha() else
                       DIGIT if c.isdigit() else MARK if c in ".,;:!?'\"()-–—«»„“”’¿¡" else SYMBOL)
    return table


SHAPES = _shapes()


# A random-looking number for each 16-bit character.
SCRAMBLED_CHARS = mixed(np.arange(1, (1 << 16) + 1, dtype=np.uint64))


# Characters read at once; a longer text is read alone.
SLICE = 1 << 18


def slices(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """All texts in order, in runs of about ``SLICE`` characters, each with the position of its first text."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


class Profile:
    """Characters and words of a slice of texts as arrays."""

    def __init__(self, texts: list[str]):
        self.codes = np.minimum(np.frombuffer("".join(f"\0{t}" for t in texts).encode("utf-32-le", "replace"), np.uint32), 0xFFFF)
        lengths = np.array([len(t) + 1 for t in texts])
        self.first = np.cumsum(lengths) - lengths
        self.shape = SHAPES[self.codes]
        space = self.shape == SPACE  # a text begins with one
        borders = np.flatnonzero(np.diff(space, append=True))
        if len(borders) % 2:
            borders = np.append(borders, len(space) - 1)
        self.starts, self.ends = borders[::2] + 1, borders[1::2] + 1
        self.word_owner = np.searchsorted(self.first, self.starts, side="right") - 1
        self.n_words = np.bincount(self.word_owner, minlength=len(texts))
        self.words = Hashes(SCRAMBLED_CHARS[self.codes]).between(self.starts, self.ends)

    def repeats(self, back: int) -> np.ndarray:
        """Marks words that equal the one ``back`` places before them in their text."""
        same = np.zeros(len(self.words), bool)
        same[back:] = (self.words[back:] == self.words[:-back]) & (self.word_owner[back:] == self.word_owner[:-back])
        return same

    def measures(self) -> np.ndarray:
        """The measures of HEURISTICS for each text, in their order; NaN for texts of few words."""
        def chars(where: np.ndarray) -> np.ndarray:
            return np.add.reduceat(where, self.first, dtype=np.int64)

        def words(where: np.ndarray) -> np.ndarray:
            return np.bincount(self.word_owner[where], minlength=len(self.first))

        upper = self.shape == UPPER
        other = self.shape >= DIGIT
        others = np.append(0, np.cumsum(other, dtype=np.int32))
        others = others[self.ends] - others[self.starts]
        _, new = np.unique(self.words ^ mixed(self.word_owner.astype(np.uint64)), return_index=True)
        letters, n, stutter = chars(upper | (self.shape == LOWER)), np.maximum(self.n_words, 1), self.repeats(1)
        measures = np.stack([
            chars(self.shape == SYMBOL) / n, chars(other) / np.maximum(chars(self.shape != SPACE), 1),
            words((others > 1) | (others == self.ends - self.starts)) / n, chars(upper) / np.maximum(letters, 1),
            chars(self.codes == ord("!")) / n, words(stutter | self.repeats(2)) / n, words(stutter) / n, 1 - words(new) / n], 1)
        measures[self.n_words < FEWEST_WORDS] = np.nan
        return measures

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashed sequences of character shapes as sparse rows of unit length: text, dimension and value.

        A run of letters, digits or spaces counts once; each mark and symbol
        stands for itself.  The last dimension counts repeated words.
        """
        keep = self.shape >= MARK
        keep[1:] |= self.shape[1:] != self.shape[:-1]
        keep[self.first] = True
        at = np.flatnonzero(keep)
        kinds = np.where(self.shape[at] >= MARK, self.codes[at], self.shape[at])
        runs = Hashes(SCRAMBLED_CHARS[kinds]).windows(SHAPE_RUN) % np.uint64(DIMENSIONS - 1)
        owner = np.searchsorted(self.first, at[:len(runs)], side="right") - 1
        again = self.word_owner[self.repeats(1) | self.repeats(2)]
        cells = np.append(owner * DIMENSIONS + runs.astype(np.int64), again * DIMENSIONS + DIMENSIONS - 1)
        cells, n = np.unique(cells, return_counts=True)
        owner, values = cells // DIMENSIONS, np.sqrt(n)
        return owner, cells % DIMENSIONS, values / np.sqrt(np.bincount(owner, n))[owner]


def votes(measures: np.ndarray) -> np.ndarray:
    """GOOD, BAD or ABSTAINS of each heuristic on each text."""
    good, bad = np.array([x[1:] for x in HEURISTICS.values()]).T
    return np.where(measures <= good, GOOD, np.where(measures >= bad, BAD, ABSTAINS))


def vote_pattern(text: Column) -> Column:
    """The votes on each text as a string of digits, one per heuristic; null for texts without letters or digits."""
    @F.arrow_udf("string")
    def vote(rows: pa.Array) -> pa.Array:
        texts, out = [t or "" for t in rows.to_pylist()], []
        for _, part in slices(texts):
            out += ["".join(map(str, v)) for v in votes(Profile(part).measures()).tolist()]
        return pa.array([v if any(c.isalnum() for c in t) else None for v, t in zip(out, texts)], pa.string())

    return vote(text)


def label_patterns(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that texts of each vote pattern are good, and each heuristic's accuracy where it votes.

    Expectation-maximisation over the counts of all patterns.  It starts from
    the majority, which also settles which of the two classes is the good one.
    """
    cast = patterns != ABSTAINS
    good = ((patterns == GOOD).sum(1) + 1) / (cast.sum(1) + 2)
    accuracy = np.full(patterns.shape[1], 0.8)
    for _ in range(rounds):
        weight = counts[:, None] * cast
        # Probability of a good vote on good and on bad texts, with one vote each way added.
        rates = [((weight * p[:, None] * (patterns == GOOD)).sum(0) + s) / ((weight * p[:, None]).sum(0) + 1)
                 for p, s in ((good, 0.8), (1 - good, 0.2))]
        prior = (counts @ good + 1) / (counts.sum() + 2)
        logs = [np.log(q) + np.where(patterns == GOOD, np.log(r), np.where(cast, np.log(1 - r), 0)).sum(1)
                for q, r in zip((prior, 1 - prior), rates)]
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        accuracy = prior * rates[0] + (1 - prior) * (1 - rates[1])
    return good, accuracy


@dataclass
class LinearScorer:
    """Logistic scorer over hashed shape sequences."""

    weights: np.ndarray
    bias: float
    prior: float
    accuracy: dict[str, float]

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of good text; the fewer words a text has, the nearer to that of any text."""
        profile = Profile(texts)
        owner, dims, values = profile.features()
        own = np.bincount(owner, self.weights[dims] * values, len(texts)) + self.bias
        known = np.minimum(1, profile.n_words / (2 * FEWEST_WORDS))
        return 1 / (1 + np.exp(-known * own - (1 - known) * np.log(self.prior / (1 - self.prior))))


def fit_scorer(texts: list[str], good: np.ndarray, accuracy: dict[str, float], steps: int = 120) -> LinearScorer:
    parts = [(start, *Profile(part).features()) for start, part in slices(texts)]
    owner, dims, values = map(np.concatenate, zip(*((start + o, d, v) for start, o, d, v in parts)))
    weights, bias = np.zeros(DIMENSIONS), 0.0
    # Both classes weigh the same, however rare bad texts are.
    balance = np.where(good > 0.5, 0.5 / max(1, (good > 0.5).sum()), 0.5 / max(1, (good <= 0.5).sum()))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.bincount(owner, weights[dims] * values, len(texts)) - bias))
        error = balance * (p - good)
        weights -= 10 * (np.bincount(dims, error[owner] * values, DIMENSIONS) + 1e-5 * weights)
        bias -= 10 * error.sum()
    return LinearScorer(weights, bias, float(np.clip(good.mean(), 0.5, 0.99)), accuracy)


def train(docs: DataFrame) -> LinearScorer | None:
    """Learns from the votes on all documents; None if no document has any text."""
    voted = docs.select(vote_pattern(docs["text"]).alias("votes")).where("votes is not null")
    table = voted.groupBy("votes").count().orderBy("votes").collect()  # at most 3 patterns to the power of the heuristics
    if not table:
        return None
    patterns = np.array([[int(v) for v in r["votes"]] for r in table])
    good, accuracy = label_patterns(patterns, np.array([r["count"] for r in table], float))
    label = dict(zip([r["votes"] for r in table], good))
    # The documents with the smallest hashes.  About twice as many pass the limit, so that tasks don't each send that many texts.
    place = F.xxhash64("doc_id")
    limit = min((1 << 63) - 1, (1 << 64) * 2 * TRAINING_TEXTS // sum(r["count"] for r in table) - (1 << 63))
    sample = docs.where(F.col("text").isNotNull() & (place <= limit)).orderBy(place, "doc_id").limit(TRAINING_TEXTS).select("text").toArrow()
    texts, marks = [], []
    for _, part in slices(sample["text"].to_pylist()):
        pattern = ["".join(map(str, v)) for v in votes(Profile(part).measures()).tolist()]
        known = [(t, label[v]) for t, v in zip(part, pattern) if v in label]
        texts += [t for t, _ in known]
        marks += [p for _, p in known]
    return fit_scorer(texts, np.array(marks), dict(zip(HEURISTICS, accuracy.tolist())))


def text_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, score, kept`` of each row of ``docs`` (``doc_id, text``; other columns are ignored).

    ``score`` is the probability of good text, and documents of at least one
    half are kept.  Texts that are null or have no letters and digits score 0.
    """
    model = train(docs)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        texts = [t or "" for t in rows.to_pylist()]
        scores = [s for _, part in slices(texts) for s in (model.score(part) if model else np.zeros(len(part)))]
        return pa.array([float(s) if any(c.isalnum() for c in t) else 0.0 for s, t in zip(scores, texts)], pa.float64())

    return docs.select("doc_id", score(docs["text"]).alias("score")).withColumn("kept", F.col("score") >= 0.5)
