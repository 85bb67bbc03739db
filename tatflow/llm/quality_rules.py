"""Learned quality rules: an ordered list of readable threshold conditions on text statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatflow.llm.text import per_text

WINDOW = 8
# A word echoes if it also stands among as many words before it.
ECHO = 20
SYMBOLS = "#*$%&|<>"
ASCII_BLANKS = " \t\n\r\v\f"
TO_SPACE = dict.fromkeys(map(ord, ASCII_BLANKS), " ")

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "plain_chars",
    "n_shouted",
    "n_numbers",
    "n_exclaimed",
    "n_commonest",
    "n_stutters",
    "n_echoes",
]

# What rules compare: each feature is one statistic per another one.  None of them drifts with the length of a text,
# as the share of distinct words would.
FEATURES = {
    "symbols": ("n_symbols", "word_chars"),
    "shouted": ("n_shouted", "n_words"),
    "numbers": ("n_numbers", "n_words"),
    "exclamations": ("n_exclaimed", "n_words"),
    "word_length": ("plain_chars", "n_words"),
    "commonest_word": ("n_commonest", "n_words"),
    "stutters": ("n_stutters", "n_words"),
    "echoes": ("n_echoes", "n_words"),
    "repeated_windows": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}

# Labelled documents that rules are learned from, at most.  They are the same in every run.
LABELLED_DOCUMENTS = 20_000
# A rule stays if at least this share of the documents it covers is poor, on rows it was not grown on.
PRECISION = 0.8


def repeated_words(numbers: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words which the text has more than once.

    ``numbers`` tells the words apart.  Runs are numbered by adding a word at a time, so
    equal numbers mean equal runs.
    """
    starts = len(numbers) - window + 1
    if starts < 2:
        return 0
    runs, kinds = numbers[:starts], int(numbers.max()) + 1
    for i in range(1, window):
        runs = np.unique(runs * kinds + numbers[i : i + starts], return_inverse=True)[1]
        if runs.max() == starts - 1:
            return 0
    again = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(numbers) + 1, np.int64)
    edges[:starts] += again
    edges[window:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: str) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text; words lie between ASCII white space."""
    words = [w for w in text.translate(TO_SPACE).split(" ") if w]
    lines = [line for line in text.split("\n") if line.strip(ASCII_BLANKS)]
    kinds: dict[str, int] = {}
    numbers = np.fromiter((kinds.setdefault(w, len(kinds)) for w in words), np.int64, len(words))
    places = np.argsort(numbers, kind="stable")
    # How many words after the one before of its kind each word stands.
    gaps = np.diff(places)[np.diff(numbers[places]) == 0]
    chars, symbols, exclaimed = sum(map(len, words)), sum(map(text.count, SYMBOLS)), text.count("!")
    return (
        len(words),
        chars,
        symbols,
        len(lines) - len(set(lines)),
        repeated_words(numbers),
        len(lines),
        chars - symbols - exclaimed,
        sum(map(str.isupper, words)),
        sum(map(str.isdecimal, words)),
        exclaimed,
        int(np.bincount(numbers).max(initial=0)),
        int(np.count_nonzero(gaps == 1)),
        int(np.count_nonzero(gaps <= ECHO)),
    )


def measure(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add ``name``: a struct with the ``STATISTICS`` of each whole text (null counts as empty).

    All rows and columns stay, except that an existing column ``name`` is replaced.
    """
    schema = ", ".join(f"{s} long" for s in STATISTICS)
    return docs.withColumn(name, per_text(lambda: text_statistics, schema)(F.col(text)))


def feature(name: str, statistics: str = "statistics") -> Column:
    part, whole = FEATURES[name]
    return F.col(f"{statistics}.{part}") / F.greatest(F.col(f"{statistics}.{whole}"), F.lit(1))


@dataclass(frozen=True)
class Condition:
    """``feature`` is above ``threshold``, or, if ``above`` is false, at most as large."""

    feature: str
    above: bool
    threshold: float

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        return ((rows[self.feature] > self.threshold) == self.above).to_numpy()

    def column(self, statistics: str) -> Column:
        value = feature(self.feature, statistics)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return reduce(and_, (c.covers(rows) for c in rule), np.ones(len(rows), bool))


def best_condition(rows: pd.DataFrame, poor: np.ndarray) -> Condition | None:
    """The condition that tells poor rows best from the others, by information gained on poor rows."""
    before = np.log2(poor.mean())
    best, most = None, 1e-9
    for name in rows.columns:
        order = np.argsort(rows[name].to_numpy(), kind="stable")
        values = rows[name].to_numpy()[order]
        (cuts,) = np.nonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        below = np.cumsum(poor[order])[cuts]
        for above, found, size in (
            (False, below, cuts + 1),
            (True, poor.sum() - below, len(values) - cuts - 1),
        ):
            gains = np.where(found > 0, found * (np.log2(np.maximum(found, 1) / size) - before), 0)
            k = int(np.argmax(gains))
            if gains[k] > most:
                most = gains[k]
                best = Condition(name, above, float(values[cuts[k]] + values[cuts[k] + 1]) / 2)
    return best


def grow(rows: pd.DataFrame, poor: np.ndarray) -> Rule:
    """Add conditions until the rule covers poor rows only, or none helps any more."""
    rule: Rule = ()
    while poor.any() and not poor.all() and (more := best_condition(rows, poor)):
        rule += (more,)
        inside = more.covers(rows)
        rows, poor = rows[inside], poor[inside]
    return rule


def prune(rule: Rule, rows: pd.DataFrame, poor: np.ndarray) -> tuple[Rule, float]:
    """The beginning of ``rule`` that does best on other rows, and the share of poor rows it covers there.

    The share counts one row more of either kind, so a rule that covers few rows proves little.
    """

    def share(size: int) -> float:
        inside = poor[covers(rule[:size], rows)]
        return (inside.sum() + 1) / (len(inside) + 2)

    size = max(range(1, len(rule) + 1), key=share)
    return rule[:size], share(size)


def learn_rules(rows: pd.DataFrame, poor: np.ndarray, precision: float = PRECISION) -> list[Rule]:
    """Rules for poor rows by sequential covering, in the order in which they were found.

    Each rule is grown on two thirds of the rows that no earlier rule covers and pruned on the rest.
    Every third is set aside in turn, and learning ends when none of the three rules is precise
    enough there.  Without rows of both kinds there are no rules.
    """
    rules: list[Rule] = []
    rows = rows.reset_index(drop=True)
    while poor.any() and not poor.all():
        found = []
        for third in range(3):
            aside = np.arange(len(rows)) % 3 == third
            if rule := grow(rows[~aside], poor[~aside]):
                found.append(prune(rule, rows[aside], poor[aside]))
        rule, share = max(found, key=lambda f: f[1], default=((), 0))
        if share < precision:
            break
        # A later condition on the same side of a feature is the stricter one.
        rule = tuple({(c.feature, c.above): c for c in rule}.values())
        rules.append(rule)
        left = ~covers(rule, rows)
        rows, poor = rows[left].reset_index(drop=True), poor[left]
    return rules


def learn(
    measured: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    quality: str = "quality",
    statistics: str = "statistics",
    most: int = LABELLED_DOCUMENTS,
) -> list[Rule]:
    """Learn rules from documents that ``labels`` calls good (1) or poor (0).

    ``measured`` comes from ``measure``.  The ``most`` labels whose ids have the smallest hashes are
    used; null labels and ids are left out.
    """
    known = labels.select(F.col(doc_id).alias("__id"), F.col(quality).alias("__quality")).dropna()
    order = F.xxhash64("__id")
    chosen = known.withColumn("__order", order).orderBy("__order", "__id", "__quality").limit(most)
    rows = (
        measured.join(F.broadcast(chosen), F.col(doc_id) == F.col("__id"))
        .select(*[feature(f, statistics).alias(f) for f in FEATURES], "__order", "__id", "__quality")
        .toPandas()
        .sort_values(["__order", "__id", "__quality", *FEATURES])
    )
    return learn_rules(rows[list(FEATURES)], (rows["__quality"] == 0).to_numpy())


def first_rule(rules: list[Rule], statistics: str = "statistics") -> Column:
    """The 1-based number of the first rule that covers a document, or 0 if none does."""
    found = F.lit(0)
    for number in range(len(rules), 0, -1):
        covered = reduce(and_, [c.column(statistics) for c in rules[number - 1]])
        found = F.when(covered, number).otherwise(found)
    return found


def drop_poor(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Only the documents that no rule covers, with their own columns."""
    return measure(docs, text, "__statistics").where(first_rule(rules, "__statistics") == 0).drop("__statistics")
