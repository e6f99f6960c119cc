"""Toxicity scores that see through disguised words.

Abusive words are often written with look-alike signs (``1d10t``), with gaps (``s c u m``) or
with repeated letters (``looooser``), with letters of other scripts, or with a star for a letter.  Each such span is read as the output of a noisy channel:
a lattice of the letters every sign may stand for, dropped gaps and dropped repetitions.  The
Viterbi algorithm finds the likeliest letters under a letter-trigram model of the corpus.  Letters
that had gaps between them are then cut into the likeliest words, since any gap may have ended
one, and the restored text is scored.  A starred word becomes the commonest word that fits it.

The score weighs how strongly the words, and the beginnings of words, lean towards documents
marked toxic.  These leanings and the final logistic unit are fitted on a bounded sample of
labelled documents (``DOCUMENTS_PER_CLASS``); the letter model counts all documents.

Edge cases: null and empty texts have no evidence and score low; repeated rows get equal
scores; null keys and other columns pass through; an empty table gives no rows.  Without
labels of both classes, every score is the share of label 1.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm.common import Memo, labelled_sample, log_odds_shift, predictions, read_table, texts, with_score

DOCUMENTS_PER_CLASS = 2_500
THRESHOLD = 0.5

#: Letters that a sign may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
#: Small letters of Cyrillic and Greek, or of their capitals, that pass for Latin ones.
FOREIGN = str.maketrans("авекмнорстухіјѕԁһ" + "αβεικνορτυχ", "abekmhopctyxijsdh" + "abeikvoptux")
_WIDE = {0xFF01 + k: 0x21 + k for k in range(94)}  # full-width forms of the ASCII signs
_FOREIGN_LETTER, _WIDE_SIGN = (re.compile(f"[{''.join(map(chr, signs))}]") for signs in (FOREIGN, _WIDE))
_LATIN = re.compile("[a-z]")
_GAPS = " .-_*~'/,"
_SIGNS = re.escape("".join(LOOKS_LIKE))
#: Single letters, or signs that look like them, with gaps between them.
_SPACED = re.compile(rf"(?<![^\W_])(?:[^\W_]|[{_SIGNS}])(?:[{re.escape(_GAPS)}]{{1,4}}(?:[^\W_]|[{_SIGNS}])(?![^\W_])){{2,}}")
#: A word with one or two of its inner letters starred out.
_STARRED = re.compile(r"(?<!\w)([^\W\d_]+)(\*{1,2})([^\W\d_]+)(?!\w)")
#: Within a stretch without spaces: signs before, between or behind letters, and repeated letters.
_DISGUISED = re.compile(
    rf"(?<![\w{_SIGNS}])(?=[{_SIGNS}]*[^\W\d_])(?:[^\W\d_]*[{_SIGNS}]{{1,3}}){{1,10}}[^\W\d_]*(?![\w@])"
    r"|(?<!\w)[^\W\d_]*([^\W\d_])\1[^\W\d_]*"
)
_THRICE = re.compile(r"(.)\1\1")
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
_CODES = {letter: code for code, letter in enumerate(_LETTERS, 1)}  # 0: anything else, also the end of a word
_SIZE = 64
_STARTS = (4, 5, 6, 7)
_LONGEST = 32


def _latin(text: str) -> str:
    """The text in lower case, with Latin letters for full-width ones and for those of other scripts beside Latin ones."""
    text = text.lower()
    if not text.isascii():
        if _WIDE_SIGN.search(text):
            text = text.translate(_WIDE).lower()
        if _FOREIGN_LETTER.search(text):
            text = re.sub(r"\w+", lambda match: match[0].translate(FOREIGN) if _LATIN.search(match[0]) else match[0], text)
    return text


def _joined(path: tuple | None) -> str:
    """The text of a chain of (earlier path, text)."""
    parts = []
    while path:
        path, part = path
        parts.append(part)
    return "".join(reversed(parts))


def letter_trigrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of letter triples over all documents, as a (64, 64, 64) array."""
    table = np.zeros(0x10000, np.int64)
    for letter, code in _CODES.items():
        table[ord(letter)] = table[ord(letter.upper()) if len(letter.upper()) == 1 else ord(letter)] = code

    def triples(parts: list[np.ndarray]) -> np.ndarray:
        codes = np.concatenate([np.zeros(2, np.int64), *(x for part in parts for x in (part, np.zeros(2, np.int64)))])
        return np.bincount((codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:], minlength=_SIZE**3)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(_SIZE**3, np.int64), [], 0
        for batch in batches:
            for content in texts(batch, text):
                codes = table[np.frombuffer(content.encode("utf-16-le", "replace"), "<u2")]
                waiting.append(codes)
                size += len(codes)
                if size > 1 << 20:
                    total += triples(waiting)
                    waiting, size = [], 0
        total += triples(waiting)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["triple", "n"])

    rows = docs.select(text).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(_SIZE**3)
    counts[rows["triple"].to_numpy(np.int64)] = rows["n"].to_numpy()
    return counts.reshape(_SIZE, _SIZE, _SIZE)


class Deobfuscator:
    """Restores disguised spans of a text; ``counts`` are letter triples."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(2, keepdims=True)
        single = (counts.sum((0, 1)) + 1) / (counts.sum() + _SIZE)
        two = (counts.sum(0) + 20 * single) / (counts.sum((0, 2))[:, None] + 20)
        self.__setstate__((-np.log((counts + 5 * two) / (pairs + 5)).astype("f4"), {}))

    def __getstate__(self):
        return self.cost, self.common

    def __setstate__(self, state):
        self.cost, self.common = state
        self.known, self.spaced = Memo(self._decode, 100_000), Memo(self._close_up, 100_000)

    def learn_words(self, contents: list[str]) -> None:
        """Learn the common words, and what each costs, from some texts."""
        found: Counter = Counter()
        for text in contents:
            found.update(set(_WORD.findall(text.lower())))
        total = sum(found.values())
        self.__setstate__((self.cost, {word: math.log(total / n) for word, n in found.items() if n >= 3}))

    def _decode(self, span: str) -> str:
        """The likeliest letters behind ``span``; keys of the lattice are the last two letters.

        A path is a chain of (earlier path, letter), so long spans take time in proportion.
        """
        letters = "".join(x for x in span if x not in _GAPS)
        again = 1.5  # the cost of dropping a repeated letter; a double letter is mostly meant
        if not _THRICE.search(letters):
            again = math.inf if letters.isalpha() and letters != span else 3.0
        body = max((k for k, x in enumerate(span) if x.isalpha()), default=len(span))
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for place, sign in enumerate(span):
            options = [(x, 0.7) for x in LOOKS_LIKE.get(sign, "")] or ([(sign, 0.0)] if sign.isalpha() else [])
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, made) in paths.items():
                steps = [((b, _CODES.get(x, 0)), cost + extra + float(self.cost[a, b, _CODES.get(x, 0)]), (made, x)) for x, extra in options]
                if not options or sign in _GAPS:
                    steps.append(((a, b), cost + 0.1, made))
                elif made and any(x == made[1] for x, _ in options):  # one more of the same letter
                    steps.append(((a, b), cost + again, made))
                if place > body and options:  # behind the last letter, a sign may be just a number or a mark
                    steps.append(((a, b), cost + (4.0 if sign.isdigit() else 0.5), made))
                for key, total, word in steps:
                    if key not in after or total < after[key][0]:
                        after[key] = total, word
            paths = after
        return _joined(min((cost + float(self.cost[a, b, 0]), k, made) for k, ((a, b), (cost, made)) in enumerate(paths.items()))[2])

    def _close_up(self, span: str) -> str:
        """The words behind single letters with gaps between them; rows of numbers stay."""
        return self._cut(self._decode(span.translate(FOREIGN) if _LATIN.search(span) else span)) if sum(map(str.isalpha, span)) > 1 else span

    def _unstarred(self, match: re.Match) -> str:
        """The commonest word with letters for the stars; without one, the text as it is."""
        fillings = product(ascii_lowercase, repeat=len(match[2]))
        found = [word for letters in fillings if (word := match[1] + "".join(letters) + match[3]) in self.common]
        return min(found, key=self.common.get, default=match[0])

    def _cut(self, letters: str) -> str:
        """``letters`` cut into the likeliest words; uncommon ones cost what their letters cost, and more."""
        if not self.common:
            return letters
        codes = [_CODES.get(x, 0) for x in letters]
        best: list[tuple[float, tuple | None]] = [(0.0, None), *[(math.inf, None)] * len(letters)]
        for start in range(len(letters)):
            spelt, a, b = 5.0, 0, 0
            for end in range(start + 1, min(start + _LONGEST, len(letters)) + 1):
                spelt += float(self.cost[a, b, codes[end - 1]])
                a, b = b, codes[end - 1]
                word = letters[start:end]
                cost = best[start][0] + min(self.common.get(word, math.inf), spelt + float(self.cost[a, b, 0]))
                if cost < best[end][0]:
                    best[end] = cost, (best[start][1], word + " ")
        return _joined(best[-1][1]).strip()

    def stretches(self, text: str) -> list[str]:
        """The text in lower case without gaps inside words, cut at white space."""
        return _SPACED.sub(lambda match: self.spaced[match[0]], _latin(text)).split()

    def words(self, stretch: str) -> list[str]:
        """The restored words of a stretch without white space."""
        if "*" in stretch:
            stretch = _STARRED.sub(self._unstarred, stretch)
        return _WORD.findall(_DISGUISED.sub(lambda match: match[0] if match[0] in self.common else self.known[match[0]], stretch))

    def __call__(self, text: str) -> str:
        """The restored words of a text."""
        return " ".join(word for stretch in self.stretches(text) for word in self.words(stretch))


def _signs(word: str) -> list[str]:
    """A whole word and its beginnings."""
    return [word + " ", *(word[:k] for k in _STARTS if len(word) >= k)]


@dataclass
class ToxicityModel:
    restore: Deobfuscator
    leaning: dict[str, float] = field(default_factory=dict)
    centre: np.ndarray = field(default_factory=lambda: np.zeros(6))
    scale: np.ndarray = field(default_factory=lambda: np.ones(6))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(7))

    def __post_init__(self):
        self.known = Memo(self._stretch, 400_000)

    def strength(self, word: str) -> float:
        return max(self.leaning.get(x, 0.0) for x in _signs(word))

    def _stretch(self, stretch: str) -> tuple[int, tuple[float, ...]]:
        words = self.restore.words(stretch)
        return len(words), tuple(filter(None, map(self.strength, words)))

    def __getstate__(self):
        return self.restore, self.leaning, self.centre, self.scale, self.weights

    def __setstate__(self, state):
        self.restore, self.leaning, self.centre, self.scale, self.weights = state
        self.__post_init__()

    def evidence(self, stretches: list[str]) -> np.ndarray:
        """The strongest word, the sum of all and of three, how dense and how many they are, and the length."""
        read = [self.known[stretch] for stretch in stretches]
        hits = sorted([hit for _, found in read if found for hit in found], reverse=True)
        count, total = sum([n for n, _ in read]) + 1, sum(hits)
        return np.array([hits[0] if hits else 0, math.log1p(total), sum(hits[:3]), math.log(total / count + 1e-4),
                         math.log1p(len(hits)), math.log(count)])

    def chance(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-((evidence - self.centre) / self.scale @ self.weights[1:] + self.weights[0])))

    def __call__(self, text: str) -> float:
        return float(self.chance(self.evidence(self.restore.stretches(text))))


def _leanings(tallies: list[list], sizes: list[int]) -> dict[str, float]:
    """Signs that lean towards class 1 by their share of words and by their share of documents.

    ``tallies`` holds for each class the counts by word and by document.
    """
    (words0, docs0), (words1, docs1) = tallies
    all0, all1 = sum(words0.values()) + 1, sum(words1.values()) + 1
    out = {}
    for sign, found in docs1.items():
        if found >= 3:
            by_word = math.log((words1[sign] + 0.5) / all1) - math.log((words0[sign] + 0.5) / all0)
            by_document = math.log((found + 0.5) / sizes[1]) - math.log((docs0[sign] + 0.5) / sizes[0])
            if (lean := min(by_word, by_document)) > 1.5:
                out[sign] = lean
    return out


def fit(contents: list[str], y: np.ndarray, share: float, restore: Deobfuscator, folds: int = 4) -> ToxicityModel:
    """Fit the leanings on all texts, and the logistic unit on evidence from leanings that did not see the text."""
    model = ToxicityModel(restore)
    if len(set(y.tolist())) < 2:
        model.weights[0] = log_odds_shift(np.array([0.5]), share)
        return model
    restore.learn_words(contents)
    stretches = [[*map(sys.intern, restore.stretches(text))] for text in contents]  # equal strings share memory
    fold = np.arange(len(y)) % folds
    words = Memo(restore.words, 100_000)
    parts = [[[Counter(), Counter()] for _ in (0, 1)] for _ in range(folds)]
    for k, found in enumerate(stretches):
        by_word, by_document = parts[fold[k]][int(y[k])]
        tally: Counter = Counter()
        for stretch, times in Counter(found).items():
            for word in words[stretch]:
                for sign in _signs(word):
                    tally[sign] += times
        by_word.update(tally)
        by_document.update(tally.keys())

    def leanings(without: int) -> dict[str, float]:
        use = [k for k in range(folds) if k != without]
        tallies = [[Counter(), Counter()] for _ in (0, 1)]
        for k in use:
            for label in (0, 1):
                for kind in (0, 1):
                    tallies[label][kind].update(parts[k][label][kind])
        return _leanings(tallies, [int((np.isin(fold, use) & (y == label)).sum()) + 1 for label in (0, 1)])

    x = np.zeros((len(y), 6))
    for k in range(folds):
        part = ToxicityModel(restore, leanings(k))
        for i in np.flatnonzero(fold == k).tolist():
            x[i] = part.evidence(stretches[i])
        part.known.clear()
    model.leaning = leanings(-1)
    model.__post_init__()
    model.centre, model.scale = x.mean(0), x.std(0) + 1e-6
    inputs, weights = np.c_[np.ones(len(y)), (x - model.centre) / model.scale], np.zeros(7)
    for _ in range(30):  # Newton steps with a small ridge
        chance = 1 / (1 + np.exp(-inputs @ weights))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(7)
        weights -= np.linalg.solve(curve, inputs.T @ (chance - y) + weights)
    weights[0] += log_odds_shift(y, share)
    model.weights = weights
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count letters over all documents and learn from the labelled ones outside the held-out fifth."""
    restore = Deobfuscator(letter_trigrams(docs))
    return fit(*labelled_sample(docs, labels, "toxic", DOCUMENTS_PER_CLASS), restore)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    scored = with_score(docs, model, column="toxicity score")
    return scored.where(scored["toxicity score"] < threshold).drop("toxicity score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, folder, "documents")
    return predictions(docs, fit_toxicity(docs, read_table(spark, folder, "labels")), THRESHOLD)
