"""Quality statistics against brute force, and learned rules on texts they have not seen."""

from __future__ import annotations

import random
import re
from collections import Counter

from tatflow.llm import quality_rules


def slow_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, run in enumerate(runs) if Counter(runs)[run] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    echoes = sum(w in words[max(0, i - quality_rules.ECHO) : i] for i, w in enumerate(words))
    chars = sum(map(len, words))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words), chars, symbols, len(lines) - len(set(lines)), len(repeated), len(lines), chars - symbols - text.count("!"),
        sum(w.isupper() for w in words), sum(w.isdecimal() for w in words), text.count("!"),
        max(Counter(words).values(), default=0), sum(a == b for a, b in zip(words, words[1:])), echoes,
    )


def test_statistics_equal_brute_force():
    rng = random.Random(1)
    texts = ["", " \n\t", "one", "a\xa0b é! \x1c", "x\nx\n\n x\nx", "w " * 40]
    texts += [" ".join(rng.choices(["ab", "CD", "7", "#x", "e\n", "!"], k=rng.randint(1, 60))) for _ in range(40)]
    passage = " ".join(f"w{i}" for i in range(9))
    texts.append(f"{passage} and {passage} or {passage}")
    for text in texts:
        assert quality_rules.text_statistics(text) == slow_statistics(text), text


def made_up_texts(count: int) -> list[tuple[int, str, int]]:
    """Ids, texts and their quality: poor ones are full of signs or say every word twice."""
    rng = random.Random(2)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("aeioumnrst", k=5)) for _ in range(rng.randint(30, 90))]
        poor = i % 5 == 0
        if poor:
            words = [w + "###" for w in words] if i % 10 else [w for w in words for _ in range(2)]
        rows.append((i, " ".join(words), int(not poor)))
    return rows


def test_rules_judge_held_out_texts(spark):
    made = made_up_texts(600)
    docs = spark.createDataFrame([(i, t) for i, t, _ in made], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in made], "doc_id long, quality int")
    rules = quality_rules.learn(quality_rules.measure(docs), labels.where("doc_id < 400"))
    kept = {r.doc_id for r in quality_rules.drop_poor(docs, rules).collect()}
    assert all((i in kept) == bool(q) for i, _, q in made[400:])
    assert quality_rules.learn(quality_rules.measure(docs), labels.where("doc_id < 400")) == rules
    # A long text of the same kind is as good as a short one.
    whole = " ".join(t for _, t, q in made if q)
    assert quality_rules.drop_poor(spark.createDataFrame([(1, whole)], "doc_id long, text string"), rules).count() == 1


def test_odd_rows_and_labels(spark, docs):
    rules = [(quality_rules.Condition("stutters", True, 0.5), quality_rules.Condition("word_length", False, 9.0))]
    clashing = docs.selectExpr("*", "1 AS statistics", "2 AS n_words")
    kept = quality_rules.drop_poor(clashing, rules)
    assert kept.columns == [c for c in clashing.columns] and kept.count() == docs.count()
    measured = quality_rules.measure(docs)
    assert {r.statistics.n_words for r in measured.where("text is null or text = ''").collect()} == {0}
    one_sided = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (3, None)], "doc_id long, quality int")
    assert quality_rules.learn(measured, one_sided) == [] == quality_rules.learn(measured.limit(0), one_sided)
    assert quality_rules.drop_poor(docs, []).count() == docs.count()
    assert quality_rules.drop_poor(docs.limit(0), rules).count() == 0


def test_first_matching_rule_is_named(spark):
    docs = quality_rules.measure(spark.createDataFrame([("a a a a",), ("A! B!",), ("plain words",)], "text string"))
    loud, stuttering = quality_rules.Condition("exclamations", True, 0.5), quality_rules.Condition("stutters", True, 0.5)
    found = docs.select(quality_rules.first_rule([(loud,), (stuttering,)]).alias("rule")).collect()
    assert [r.rule for r in found] == [2, 1, 0]
    assert str(loud) == "exclamations > 0.5"
