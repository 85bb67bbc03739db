"""Token counts of whole documents, however long, by splicing overlapping chunks."""

from __future__ import annotations

import functools
import json
import os

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tatflow.llm.text import SPACE, per_text

# Where a byte-level tokenizer cuts a text before it merges bytes.
PIECE_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

CHUNK = 32_768
OVERLAP = 256
CACHED_PIECES = 500_000


class PieceCounter(dict):
    """Maps a piece of text to its number of tokens, as the tokenizer library gives it."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.longest_mark = max(map(len, special), default=0)
        self.pieces = regex.compile(PIECE_PATTERN)
        self.chunk, self.overlap = chunk, overlap

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        return n

    def split(self, text: str) -> list[str]:
        """The pieces of a text in order; a special token written in it is one piece."""
        if not self.marks or not self.marks.search(text):
            return self.pieces.findall(text)
        parts = self.marks.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pieces.findall(part))]

    def scan(self, text: str, start: int, end: int) -> dict[int, int]:
        """For each piece boundary of ``text[start:end]``: the tokens before it."""
        at, total, seen = start, 0, {start: 0}
        for piece in self.split(text[start:end]):
            at += len(piece)
            total += self[piece]
            seen[at] = total
        return seen

    def count(self, text: str) -> int:
        """Tokens of a whole text.

        A long text is encoded in chunks that overlap.  Where two neighbours
        have a boundary in common, the later one is right from there on: how a
        text is cut after a boundary depends only on what follows.  The end of
        a chunk may be cut short, so boundaries that near it are not trusted.
        Where the overlap has no common boundary, as inside a very long word,
        the earlier chunk is encoded again with an overlap twice as wide.
        """
        size = len(text)
        if size <= self.chunk + self.overlap:
            return sum(map(self.__getitem__, self.split(text)))
        total, start, spliced = 0, 0, 0
        overlap = self.overlap
        end = self.chunk + overlap
        here = self.scan(text, 0, end)
        while end < size:
            following = max(end - overlap, start + 1)
            next_end = min(following + self.chunk + self.overlap, size)
            later = self.scan(text, following, next_end)
            trusted = end - max(self.longest_mark, 2)
            common = next((b for b in later if b <= trusted and b in here and b >= spliced), None)
            if common is None:
                overlap *= 2
                end = min(end + overlap, size)
                here = self.scan(text, start, end)
                continue
            total += here[common] - here[spliced]
            start, spliced, here, end, overlap = following, common, later, next_end, self.overlap
        return total + here[end] - here[spliced]


@functools.lru_cache(maxsize=2)
def piece_counter(definition: str) -> PieceCounter:
    return PieceCounter(definition)


def count_tokens(docs: DataFrame, definition: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add ``name``: the number of tokens of each whole text.

    ``definition`` is the JSON of a byte-level BPE tokenizer; it is read on the
    driver and broadcast.  No begin, end or padding tokens are counted, and a
    special token written in a text is one token.  Null and empty texts have
    none.  All rows and columns stay, except that an existing column ``name`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def parse():
        counter = piece_counter(shared.value)
        return lambda t: (counter.count(t),)

    return docs.withColumn(name, per_text(parse, "n long")(F.col(text))["n"])
