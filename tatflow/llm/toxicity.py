"""Toxicity of documents from a weighted grammar of clauses."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tatflow.llm.text import per_text, stored

TRAINING_DOCS = 10_000
STEMS = (4, 5, 6)
COVER = 3

# Words that change what an insult in the same clause means, in the languages of
# the corpus.
TARGETS = "you your yourself u he she they them him her his people du dich dir ihr euch sie tu toi vous te tú usted ustedes él ella"
THREATS = "kill hurt destroy beat punch shoot stab burn töten schlagen tuer frapper matar golpear"
NEGATIONS = "not cannot no never nicht kein keine nie pas jamais nunca jamás"
REPORTS = "said says say called calls told wrote quoted claimed sagte nannte dit appelle dijo llamó"

# What a clause can come to, and how much likelier it is in a toxic text than in
# another as long as the labelled texts say nothing about it.
ODDS = {"attack": 20.0, "insult": 10.0, "threat": 3.0, "denied": 1.0, "reported": 1.0}

# The least share of other texts in which a clause of any kind is expected.
FLOOR = 0.001

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
VOWELS = "aeiou"
CLAUSE_END = re.compile(r"[.!?;:\n]+")

# Each transducer rewrites the tags of a clause: I insult, H threat, T target,
# N negation, R report and "-" any other word; then D denied, Q reported and
# A directed at somebody.
TRANSDUCERS = [
    (re.compile(r"(?<=N)([-T]{0,2})[IH]"), r"\1D"),
    (re.compile(r"(?<=R)([-TD]{0,4})[IH]"), r"\1Q"),
    (re.compile(r"(?<=T)([-DQ]{0,3})I|I(?=-{0,3}T)"), r"\1A"),
]
KINDS = {"A": "attack", "I": "insult", "D": "denied", "Q": "reported"}
THREAT = re.compile(r"H[^H]{0,3}T|T[^H]{0,3}H")


def verb_forms(verb: str) -> set[str]:
    """A verb and what it becomes with regular English endings."""
    stem = verb.removesuffix("e")
    if verb[-1] not in VOWELS + "nrwy" and verb[-2] in VOWELS and verb[-3] not in VOWELS:
        stem += verb[-1]
    return {verb, verb + "s", verb + "es", stem + "ed", stem + "ing", verb + "ed", verb + "ing"}


@dataclass
class Grammar:
    """Insults and the weight of each kind of clause.

    An insult ending in ``*`` stands for all longer words that begin like it.
    """

    insults: list[str]
    weights: dict[str, float] = field(default_factory=lambda: {k: math.log(o) for k, o in ODDS.items()})
    prior: float = -2.0

    def __post_init__(self):
        self.tags = {w: tag for tag, words in zip("RNTH", (REPORTS, NEGATIONS, TARGETS, THREATS)) for w in words.split()}
        self.tags |= {form: "H" for w in THREATS.split() for form in verb_forms(w) if form not in self.tags}
        self.tags |= {w: "I" for w in self.insults if w[-1] != "*"}
        self.stems = tuple(w[:-1] for w in self.insults if w[-1] == "*")
        whole = [re.escape(w) for w, tag in self.tags.items() if tag in "IH"]
        begun = [re.escape(s) + r"[^\W\d_]" for s in self.stems]
        self.trigger = re.compile(rf"\b(?:(?:{'|'.join(whole)})\b{''.join('|' + s for s in begun)})")

    def tag(self, word: str) -> str:
        if word in self.tags:
            return self.tags[word]
        if word.endswith("n't"):
            return "N"
        if self.stems and word.startswith(self.stems) and word not in self.stems:
            return "I"
        # "you're" is aimed at somebody like "you", and "l'idiot" is an insult like "idiot".
        return next((self.tag(part) for part in word.split("'") if part != word and self.tag(part) != "-"), "-")

    def kinds(self, text: str) -> set[str]:
        """The kinds of clauses in a text."""
        low = text.lower().replace("\u2019", "'")
        found: set[str] = set()
        if not self.trigger.search(low):
            return found
        for clause in CLAUSE_END.split(low):
            if self.trigger.search(clause):
                tags = "".join(map(self.tag, WORD.findall(clause)))
                for pattern, output in TRANSDUCERS:
                    tags = pattern.sub(output, tags)
                # Denied and reported threats have other tags by now.
                if THREAT.search(tags):
                    found.add("threat")
                found.update(KINDS[t] for t in set(tags) & KINDS.keys())
        return found

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        odds = self.prior + sum(self.weights[k] for k in sorted(self.kinds(text)))
        return 1 / (1 + math.exp(-odds))


def text_features(text: str) -> tuple[list[str], int]:
    """Words and stems of a text, and the smallest hash of its three-word shingles."""
    words = WORD.findall(text.lower().replace("\u2019", "'"))
    distinct = set(words)
    stems = {w[:n] + "*" for w in distinct for n in STEMS if len(w) > n}
    runs = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    return sorted(distinct | stems), min(xxh64_intdigest(" ".join(r)) for r in runs) >> 1


def find_insults(toxic: list[set[str]], others: int) -> list[str]:
    """Choose the words that mark toxic texts, given the telling features of each.

    The feature that most texts still lack is taken until texts have ``COVER`` each.
    Features in so few texts that some would be there by chance are not taken.
    """
    holders: dict[str, list[int]] = {}
    for i, features in enumerate(toxic):
        for f in features:
            holders.setdefault(f, []).append(i)
    chance = len(toxic) / max(1, len(toxic) + others)
    least = max(3, math.ceil(math.log(3 / max(4, len(holders))) / math.log(min(0.9, chance)))) if toxic else 3
    missing = [COVER] * len(toxic)
    # Between equals the longest wins, as it claims least about other words.
    heap = [(-len(h), -len(f.rstrip("*")), f) for f, h in holders.items() if len(h) >= least]
    heapq.heapify(heap)
    chosen: list[str] = []
    while heap:
        old, size, f = heapq.heappop(heap)
        gain = sum(missing[i] > 0 for i in holders[f])
        if -gain > old:
            if gain >= least:
                heapq.heappush(heap, (-gain, size, f))
            continue
        if any(f.startswith(c.rstrip("*")) and c[-1] == "*" for c in chosen):
            continue
        chosen.append(f)
        for i in holders[f]:
            missing[i] -= 1
    return chosen


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", most: int = TRAINING_DOCS) -> Grammar:
    """Learn insults and clause weights from labelled documents.

    ``labels`` has the id and ``toxic`` (1 or 0; rows with null in either are
    ignored).  At most ``most`` of them are used, those whose ids hash lowest.  Near copies
    of a text, which mostly share its smallest shingle hash, count once.  Without toxic
    texts to learn from, only the built-in words and weights are used.
    """
    chosen = (
        labels.where(F.col(doc_id).isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy(F.col(doc_id).alias("__id"))
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(most)
    )
    features = per_text(lambda: text_features_or_none, "features array<string>, mark long")
    sample = stored(
        docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "__id")
        .withColumn("f", features(F.col("text")))
        .select("toxic", "text", "f.features", "f.mark")
        .dropDuplicates(["mark", "toxic"]),
        "toxicity_sample",
    )
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, others = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Grammar([])
    # Telling features: rare in other texts.  There are at most as many as the sample has words.
    telling = (
        sample.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("pos"), F.count(F.lit(1)).alias("all"))
        .where((F.col("pos") >= 3) & (F.col("all") - F.col("pos") <= F.col("pos") * 0.05))
    )
    marked = (
        sample.where("toxic = 1")
        .select("mark", F.explode("features").alias("feature"))
        .join(telling.select("feature"), "feature")
        .groupBy("mark")
        .agg(F.collect_list("feature").alias("features"))
    )
    grammar = Grammar(find_insults([set(r["features"]) for r in marked.collect()], others))

    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(int(t), k) for t, x in zip(batch["toxic"], batch["text"]) for k in grammar.kinds(x or "")],
                columns=["toxic", "kind"],
            )

    seen = {(r["toxic"], r["kind"]): r["count"] for r in sample.select("toxic", "text").mapInPandas(kinds, "toxic int, kind string").groupBy("toxic", "kind").count().collect()}
    for kind, odds in ODDS.items():
        bad, fine = seen.get((1, kind), 0) / toxic, seen.get((0, kind), 0) / max(1, others)
        grammar.weights[kind] = math.log((bad + FLOOR * odds) / (fine + FLOOR))
    grammar.prior = math.log((toxic + 1) / (others + 1))
    if not seen.keys() & {(0, "threat"), (1, "threat")}:
        # Where labels show no threats, one alone does not make a text toxic, however common toxic texts are.
        grammar.weights["threat"] = min(grammar.weights["threat"], max(0.0, -grammar.prior / 2))
    return grammar


def text_features_or_none(text: str) -> tuple[list[str], int]:
    return text_features(text) if WORD.search(text) else ([], 0)


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``: the probability that each whole text is toxic (null counts as empty).

    Clauses are scored, not words: an insult weighs more when it is aimed at somebody,
    and less when it is denied or reported.  All rows and columns stay, except that an
    existing column ``score`` is replaced.
    """
    insults, weights, prior = grammar.insults, grammar.weights, grammar.prior

    def parse():
        own = Grammar(insults, weights, prior)
        return lambda t: (own.score(t),)

    return docs.withColumn(score, per_text(parse, "p double")(F.col(text))["p"])
