"""Corpus operators against brute force, exact round trips and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tatflow.llm import bpe, class_lm, exact_dedup, line_dedup, mixing, secret_ledger, simhash, sketches, token_counts, toxicity
from tatflow.llm.components import connected_components
from tatflow.session import new_run_dir

TEXTS = [
    "Hello   it's <|endoftext|> Ünïcode 123 ΑΣ İx <|ENDOFTEXT|>", "", "é́é \x00\x7f ½²", "日本語テキスト。テスト",
    " \n\n  x  \n", "I'LL can't'VE a\x1cb \x85", "ab" * 400, "x" * 500 + " " * 300 + "12ab" * 90,
]


def test_word_encoding_equals_the_library():
    definition = bpe.read_definition("word_bpe_49k.json")
    encoder, library = bpe.word_encoder(definition), Tokenizer.from_str(definition)
    for text in TEXTS:
        ids = encoder.encode(text)
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_spliced_chunks_count_like_whole_texts():
    definition = bpe.read_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    for chunk, overlap in [(40, 16), (100, 8), (300, 64)]:
        counter = token_counts.PieceCounter(definition, chunk, overlap)
        for text in [*TEXTS, " ".join(TEXTS) * 3]:
            assert counter.count(text) == len(library.encode(text, add_special_tokens=False))


def test_token_columns_take_nulls_and_empty_tables(spark, docs):
    definition = bpe.read_definition("word_bpe_49k.json")
    coded = bpe.decode(bpe.encode(docs, definition), definition)
    assert {len(r.ids) for r in coded.where("text is null or text = ''").collect()} == {0}
    assert bpe.encode(docs.limit(0), definition).count() == 0


def test_identical_texts(docs):
    got = exact_dedup.identical_texts(docs).collect()
    assert len(got) == docs.count()
    same = [r for r in got if r.keep_id == 23]
    assert [r.group_size for r in same] == [3, 3, 3] and sum(r.kept for r in same) == 1
    # A null text equals an empty one.
    assert {r.doc_id: r.kept for r in got if r.keep_id == 21} == {20: False, 21: True}
    assert exact_dedup.identical_texts(docs.limit(0)).count() == 0


def test_repeated_lines_stay_in_the_largest_id(docs):
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None and r.doc_id < 12:
            assert r.n_dropped == (r.doc_id != 11) and r.n_lines == 2
            assert r.text.startswith("this line") == (r.doc_id == 11)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_secrets_are_found_once_and_the_ledger_grows(spark):
    # Made-up credentials.
    texts = ["é Token = 'abcdef1234567' ", "token: secret: abcdefghijklmnop", "AKIA" + "Z9" * 8, "0123456789abcdef0", "none", None, "none"]
    versions = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = new_run_dir(spark, "ledger_test")
    secret_ledger.find_secrets(versions.where("doc_id < 3"), ledger)
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_ledger.find_secrets(versions, ledger).collect()}
    assert found == {0: [("assign", 2, 24)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 17)], 4: [], 5: [], 6: []}
    scanned = spark.read.parquet(ledger)
    assert scanned.count() == scanned.select("blob").distinct().count() == 6


def test_close_fingerprints_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 50)
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for s in seeds[:2] * 100 + seeds}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    root = {v: v for v in signed}
    for _ in signed:
        new = {v: min(root[w] for w in signed if ((v ^ w) & (2**64 - 1)).bit_count() <= 4) for v in signed}
        if new == root:
            break
        root = new
    assert {v: got.get(v, v) for v in signed} == root


def test_one_of_each_near_duplicate_group_stays(docs):
    kept = simhash.keep_one_per_group(docs.where("doc_id >= 20"))
    assert sorted(r.doc_id for r in kept.collect()) == [20, 22] and kept.columns == docs.columns


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "red apples fall"), (None, "nine ships sail"), (None, "nine ships sail"), (5, "cold rain today"), (5, "old maps burn")]
    rows += [(7, "old maps burn"), (None, "old maps burn")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "nine ships sail"), (0, "red apples fall"), (5, "cold rain today"), (5, "old maps burn")
    ]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice("aaab") if i % 50 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.sample_copies(docs).collect()
    taken = Counter()
    for r in got:
        assert 0 <= r.copies <= 2
        taken[r.source, r.target] += r.copies * r.size
    assert all(abs(n - target) <= 4 for (_, target), n in taken.items())
    assert math.isclose(sum(t for _, t in taken), 1.5 * sum(r.size for r in got))
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in got)
    assert mixing.sample_copies(docs.limit(0)).count() == 0


def test_small_documents_make_up_for_a_large_one(spark):
    rng = random.Random(6)
    sizes = [(f"{s}", size) for s in "abcdef" for size in [600, *(rng.randint(1, 20) for _ in range(200))]]
    rows = [(i, "w " * size, s) for i, (s, size) in enumerate(sizes)]
    got = mixing.sample_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for r in got:
        taken[r.source, r.target] += r.copies * r.size
    assert len(taken) == 6 and all(abs(n - target) <= 4 for (_, target), n in taken.items())


def test_sketches_estimate_containment():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(8000)]
    whole, part = sketches.sketch(" ".join(words)), sketches.sketch(" ".join(words[:2000]))
    assert abs(sketches.containment(part, whole) - 1) < 0.02
    assert abs(sketches.resemblance(part, whole) - 0.25) < 0.06
    assert sketches.sketch("") == b"" and sketches.resemblance(b"", b"") == 1
    merged = sketches.merge(part, sketches.sketch(" ".join(words[4000:6000])))
    assert sketches.containment(merged, whole) > 0.98 and sketches.merge(b"", part) == part


def test_short_texts_have_fingerprints_of_their_own():
    texts = ["red apples fall", "nine ships sail", "a", "b", *(f"word{i} and {i} more words" for i in range(300))]
    assert len({sketches.sketch(t) for t in texts}) == len(texts)
    assert sketches.resemblance(sketches.sketch(texts[0]), sketches.sketch(texts[1])) == 0
    # 14 of 26 different shingles are in both; short texts keep all, so the share is exact.
    one, other = (" ".join(f"w{i}" for i in span) for span in (range(24), range(6, 30)))
    assert sketches.resemblance(sketches.sketch(one), sketches.sketch(other)) == 14 / 26
    long = " ".join(f"w{i}" for i in range(3000))
    assert sketches.containment(sketches.sketch(long), sketches.sketch(one)) < 0.03


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    rng = random.Random(11)
    languages = [[f"{x}{i}" for i in range(30)] for x in "pq"]
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=40))) for i in range(200)] + [(200, None), (201, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in class_lm.score_texts(docs, docs.doc_id % 5 != 1, classes=4).collect()}
    held = [r for r in got.values() if not r.training and r.doc_id < 200]
    assert len(got) == 202 and all(r.score > r.base_score for r in held)
    assert got[201].n_known == 1 and got[200].n_tokens == 1
    # One-word texts, with "unseen" standing for every unknown word, and longer ones share all probability.
    known = sorted({w for i, t in rows[:200] if i % 5 != 1 for w in t.split()})
    pairs = spark.createDataFrame([(1000 + 5 * i + 1, w) for i, w in enumerate([*known, "unseen2", ""])], "doc_id long, text string")
    short = class_lm.score_texts(docs.union(pairs), (docs.doc_id % 5 != 1), classes=4).where("doc_id >= 1000").collect()
    assert sum(10**r.score for r in short) <= 1


def test_rare_words_are_classed_by_their_rare_neighbours(spark, monkeypatch):
    # Words of two kinds take turns.  The few frequent ones are often too far away to tell whose turn it is.
    monkeypatch.setattr(class_lm, "FREQUENT_SHARE", 14)
    rng = random.Random(17)
    rows = [(i, " ".join("ab"[k % 2] if rng.random() < 0.2 else f"{'pq'[k % 2]}{rng.randrange(200)}" for k in range(12))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = class_lm.score_texts(docs, docs.doc_id % 5 != 1, classes=4).where("not training").collect()
    # Knowing whose turn it is halves the choice of words.
    assert sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got) > 0.25


def test_contexts_of_a_common_word_are_summed_before_they_travel(spark):
    docs = spark.createDataFrame([(1, "hot cold " * 5000)], "doc_id long, text string").selectExpr("*", "true AS training")
    blocks = class_lm.cut_into_blocks(docs, 1)
    for known, kinds in (({class_lm.END: 0}, 4), ({class_lm.END: 0, b"hot": 1}, 3)):
        (share,) = class_lm.word_shares(blocks, 4, known).collect()
        assert len(share.contexts) == 2 * kinds and sum(np.frombuffer(share.seen, "<i4")) == 10000 * (3 - len(known))


def test_toxic_texts_are_told_from_held_out_ones(spark):
    # Made-up texts: "grumbo" and words on "zlik" stand for insults.
    rng = random.Random(13)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("aeioumnrst", k=5)) for _ in range(30)]
        toxic = i % 6 == 0
        if toxic:
            words[3], words[17] = "grumbo", "zlik" + rng.choice("abcdef") * 2
        rows.append((i, " ".join(words) + "."))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (600, None)], "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    grammar = toxicity.learn(docs, table.where("doc_id < 400"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, grammar).collect()}
    assert all((got[i] >= 0.5) == bool(t) for i, t in labels[400:]) and got[600] < 0.5
    assert toxicity.learn(docs, table.limit(0)).insults == []
    # None of the labelled texts has a threat.
    assert all(g.score("They beat the other team.") < 0.5 for g in (grammar, toxicity.Grammar([])))


def test_denied_and_reported_threats_are_no_threats():
    # Made-up sentences.
    grammar = toxicity.Grammar([])
    assert grammar.kinds("They did not shoot anyone.") == {"denied"}
    assert grammar.kinds("The witness said they shoot at night.") == {"reported"}
    assert grammar.kinds("I will hurt you.") == {"threat"}
    assert grammar.kinds("They didn't shoot him.") == grammar.kinds("I won\u2019t hurt you.") == {"denied"}
    assert grammar.kinds("You stabbed her.") == {"threat"}
    # "grumbo" stands for an insult.
    assert toxicity.Grammar(["grumbo"]).kinds("You\u2019re a grumbo.") == {"attack"}
