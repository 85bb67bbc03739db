"""Match the tokens of two tokenizers by the bytes they stand for.

Where a token of each ends at the same byte, a group of tokens ends.  All tokens that share a group are
linked, and the corpus tells how usual each link is.
"""

from __future__ import annotations

import functools
import json
import os
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tatflow.llm.bpe import byte_letters
from tatflow.llm.text import PART, SPACE, send_few_texts, stored

# How a byte-level tokenizer cuts a text before it merges bytes.
PIECES = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

ALIGNED = {
    "block": pa.int64(),
    "n_a": pa.int64(),
    "n_b": pa.int64(),
    "n_groups": pa.int64(),
    "n_links": pa.int64(),
    "groups": pa.string(),
    "links": pa.binary(),
    "times": pa.binary(),
}

# A link is stored as one number: the first token's id times this, plus the second one's.
LINK = 1 << 32
# Groups remembered, which never changes a result.
CACHED_GROUPS = 100_000
# Groups with fewer links list them one by one.
FEW_LINKS = 64


class BytePairs:
    """A byte-level BPE tokenizer that takes special tokens written in a text for plain text."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ordered = [*byte, *map("".join, merges)]
        tokens = [bytes(map(byte.__getitem__, token)) for token in ordered]
        self.ids = np.array([model["vocab"][token] for token in ordered])
        self.sizes = np.fromiter(map(len, tokens), np.int64)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.encoding = tiktoken.Encoding("pairs", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of a text, and the byte at which each token ends."""
        listed = self.encoding.encode_ordinary(text)
        ranks = np.fromiter(listed, np.int64, len(listed))
        return self.ids[ranks], self.sizes[ranks].cumsum()


class Pieces:
    """A SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.bytes = [self.spelled(i) for i in range(self.processor.get_piece_size())]
        self.sizes = np.fromiter(map(len, self.bytes), np.int64)

    def spelled(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        """The token ids of a text, the byte at which each token ends, and the bytes of all."""
        listed = self.processor.encode(text, num_threads=1)
        ids = np.fromiter(listed, np.int64, len(listed))
        return ids, self.sizes[ids].cumsum(), b"".join(map(self.bytes.__getitem__, listed))


def group_name(left: Sequence[int], right: Sequence[int]) -> str:
    return ",".join(map(str, left)) + "|" + ",".join(map(str, right))


class LinkNames(dict):
    """The text of a group with one token on either side, by its link."""

    def __missing__(self, link: int) -> str:
        if len(self) >= CACHED_GROUPS:
            self.clear()
        self[link] = name = f"{link // LINK}|{link % LINK}"
        return name


class ShortGroups(dict):
    """The text and the links of a group with few tokens, by its ids with -1 between both sides."""

    def __missing__(self, ids: tuple[int, ...]) -> tuple[str, list[int]]:
        if len(self) >= CACHED_GROUPS:
            self.clear()
        cut = ids.index(-1)
        left, right = ids[:cut], ids[cut + 1 :]
        self[ids] = found = group_name(left, right), [x * LINK + y for x in left for y in right]
        return found


class Aligner:
    def __init__(self, definition: str, model: bytes):
        self.pairs, self.pieces = BytePairs(definition), Pieces(model)
        self.names, self.short = LinkNames(), ShortGroups()

    def align(self, text: str) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of both kinds, groups, links, the groups as text, and the different links with their numbers."""
        nothing = np.empty(0, np.int64)
        if not text:
            return 0, 0, 0, 0, "", nothing, nothing
        b, b_places, spelled = self.pieces.encode(text)
        if spelled != b" " + text.encode():
            return 0, 0, 0, 0, "", nothing, nothing
        a, a_places = self.pairs.encode(" " + text)
        a_ends = dict(zip(a_places.tolist(), range(1, len(a) + 1)))
        b_ends = dict(zip(b_places.tolist(), range(1, len(b) + 1)))
        common = sorted(a_ends.keys() & b_ends.keys())
        a_cuts, b_cuts = (
            np.fromiter(chain((0,), map(ends.__getitem__, common)), np.int64, len(common) + 1) for ends in (a_ends, b_ends)
        )
        # Most groups have one token on either side; the others are written over these.
        single = a[a_cuts[:-1]] * LINK + b[b_cuts[:-1]]
        groups = list(map(self.names.__getitem__, single.tolist()))
        (longer,) = np.nonzero((np.diff(a_cuts) > 1) | (np.diff(b_cuts) > 1))
        a_ids, b_ids = a.tolist(), b.tolist()
        more: list[int] = []
        many: Counter[int] = Counter()
        for k, i, i_to, j, j_to in zip(*(x.tolist() for x in (longer, a_cuts[longer], a_cuts[longer + 1], b_cuts[longer], b_cuts[longer + 1]))):
            left, right = a_ids[i:i_to], b_ids[j:j_to]
            if len(left) * len(right) < FEW_LINKS:
                groups[k], own = self.short[*left, -1, *right]
                more += own
            else:
                groups[k] = group_name(left, right)
                # Tokens repeat in long groups, so only different ones are paired.
                others = Counter(right).items()
                for x, n in Counter(left).items():
                    for y, m in others:
                        many[x * LINK + y] += n * m
        links = np.concatenate([np.delete(single, longer), np.array([*more, *many], np.int64)])
        if not many:
            different, counts = np.unique(links, return_counts=True)
            return len(a), len(b), len(groups), len(links), ";".join(groups), different, counts
        times = np.ones(len(links), np.int64)
        times[len(links) - len(many) :] = list(many.values())
        different, place = np.unique(links, return_inverse=True)
        counts = np.bincount(place, times).astype(np.int64)
        return len(a), len(b), len(groups), int(counts.sum()), ";".join(groups), different, counts


@functools.lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def read_model(name: str, folder: str | None = None) -> bytes:
    """A SentencePiece model file from ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def align(docs: DataFrame, definition: str, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of each whole text by two tokenizers, matched by the bytes they stand for.

    ``definition`` is the JSON of a byte-level BPE tokenizer (a) and ``model`` a SentencePiece model with
    byte fallback (b).  Both read the text after one space.  Returns ``doc_id``, the numbers of
    tokens ``n_a`` and ``n_b``, of groups and of links between token occurrences, and ``groups``
    (``a1,a2|b1;a3|b2,b3`` by token ids).  ``links`` and ``times`` hold the different links and how
    often each occurs, as 64-bit integers one after the other; ``block`` numbers the rows that were read together.

    Null and empty texts, and texts that either tokenizer changes, have no tokens and groups.  Repeated
    rows all come back; other columns are ignored.  What is broadcast has the size of the two files.
    """
    send_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        first = TaskContext.get().partitionId() << 32
        for block, batch in zip(count(first), batches):
            for at in range(0, len(batch), PART):
                part = batch.slice(at, PART)
                aligned = (own.align(t or "") for t in part[1].to_pylist())
                rows = [(block, *row, links.tobytes(), times.tobytes()) for *row, links, times in aligned]
                made = [pa.array(column, kind) for column, kind in zip(zip(*rows), ALIGNED.values())]
                yield pa.RecordBatch.from_arrays([part[0], *made], names=[doc_id, *ALIGNED])

    rows = docs.select(doc_id, text)
    types = "block long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, times binary"
    return rows.mapInArrow(run, f"`{doc_id}` {rows.schema[0].dataType.simpleString()}, {types}")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace the links of each text by ``count_sum`` and ``n_best``, as all texts together rate them.

    The count of a link is the number of texts that have it.  ``count_sum`` adds up the counts of all
    link occurrences of a text; ``n_best`` is how many of them have the highest count of all links
    of their first token, ties included.

    Counts are summed per block of texts before they travel, and each block gets back only those of its own
    links, so neither a usual link nor the number of different links is a burden to one task.
    """
    aligned = stored(aligned, "token_alignment")
    counted = aligned.select("block", "links").mapInArrow(count_links, "block long, link long, texts long")
    own = stored(counted.groupBy("block", "link").agg(F.sum("texts").alias("texts")), "token_alignment")
    totals = stored(own.groupBy("link").agg(F.sum("texts").alias("count")), "token_alignment")
    token = F.shiftright("link", 32)
    highest = totals.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))
    rated = totals.join(highest, token == F.col("token")).select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = own.select("block", "link").join(stored(rated, "token_alignment"), "link")
    kept = [f for f in aligned.schema.fields if f.name not in ("block", "links", "times")]

    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        links = counts["link"].to_numpy()
        order = links.argsort()
        at = order[np.searchsorted(links, numbers(texts["links"]), sorter=order)] if len(links) else order
        times = numbers(texts["times"])
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts["links"]).to_numpy() // 8)])
        out = texts.select([f.name for f in kept])
        for name, value in (("n_best", "best"), ("count_sum", "count")):
            sums = np.concatenate([[0], np.cumsum(times * counts[value].to_numpy()[at])])
            out = out.append_column(name, pa.array(np.diff(sums[ends]).astype(np.int64)))
        return out

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "n_best long, count_sum long"])
    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the texts that are read together have each link, by block."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.unique(blocks):
            links, texts = np.unique(numbers(batch["links"].filter(pa.array(blocks == block))), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(links), block)), pa.array(links), pa.array(texts)], names=["block", "link", "texts"]
            )


def numbers(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The 64-bit integers of all rows one after the other."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)
