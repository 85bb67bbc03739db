"""Token alignment against the tokenizer libraries and a count of all links."""

from __future__ import annotations

from collections import Counter

from tokenizers import Tokenizer

from tatflow.llm import bpe, token_alignment

TEXTS = [
    "The cat sat.", "The  cat <|endoftext|> it's", "naïve façade 東京\n\n 12 \U0001f600", "▁changed by the second", "", None, " ", "x" * 3000,
    "ab1 \x85　 \x1c .. ?!", "The cat sat.",
]


def files() -> tuple[str, bytes]:
    return bpe.read_definition("byte_bpe_50k.json"), token_alignment.read_model("piece_bpe_32k.model")


def test_byte_pairs_equal_the_library():
    definition, _ = files()
    library, own = Tokenizer.from_str(definition), token_alignment.BytePairs(definition)
    library.encode_special_tokens = True
    for text in filter(None, TEXTS):
        ids, ends = own.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and ends[-1] == len(text.encode())


def test_groups_and_link_counts_equal_brute_force(spark):
    definition, model = files()
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS links", "2 AS block")
    aligned = token_alignment.align(docs.repartition(3), definition, model)
    groups = {r.doc_id: r.groups for r in aligned.collect()}
    links = {}
    for i, listed in groups.items():
        sides = [[side.split(",") for side in group.split("|")] for group in listed.split(";") if group]
        links[i] = [(x, y) for left, right in sides for x in left for y in right]
    texts = Counter(link for own in links.values() for link in set(own))
    highest: dict[str, int] = {}
    for (x, _), n in texts.items():
        highest[x] = max(n, highest.get(x, 0))
    rated = token_alignment.with_link_counts(aligned).collect()
    assert len(rated) == len(TEXTS)
    for r in rated:
        own = links[r.doc_id]
        assert r.n_links == len(own) and r.count_sum == sum(texts[link] for link in own)
        assert r.n_best == sum(texts[link] == highest[link[0]] for link in own)
        assert r.n_groups == len(groups[r.doc_id].split(";")) * bool(own)
    # Texts without tokens: changed by a tokenizer, null or empty.
    assert {r.doc_id for r in rated if r.n_a == r.n_b == 0} == {3, 4, 5}
    assert groups[0].split(";")[0].count("|") == 1 and groups[0] == groups[9]


def test_an_empty_table_and_null_ids(spark):
    definition, model = files()
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (2**60 + 1, "b")], "doc_id long, text string")
    got = token_alignment.with_link_counts(token_alignment.align(docs, definition, model)).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in got) == [(0, 2), (0, 2), (2**60 + 1, 1)]
    assert token_alignment.with_link_counts(token_alignment.align(docs.limit(0), definition, model)).count() == 0
