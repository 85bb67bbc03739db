"""Byte-pair encoding of texts into token ids, and decoding of ids into text."""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatflow.llm.text import SPACE, per_text

# A word is a contraction ending, a run of letters, one digit, or a run of
# other visible characters.
WORD_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"

# Words longer than this keep their candidate merges in a heap, because
# scanning all of them for each merge would take quadratic time.
SHORT_WORD = 256

CACHED_WORDS = 200_000
NO_MERGE = 1 << 30


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a normalized word to its token ids as little-endian 32-bit integers.

    Ids are kept for words seen lately; the memory is emptied once it holds
    ``CACHED_WORDS`` words, which never changes a result.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = dict(enumerate(byte_letters()))
        self.words = regex.compile(WORD_PATTERN)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in {**self.ids, **self.special}.items()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        spelled = word.encode().decode("latin-1").translate(self.letters)
        merge = self.merge_short if len(spelled) <= SHORT_WORD else self.merge_long
        known = [self.ids[p] for p in merge(spelled) if p in self.ids]
        self[word] = ids = np.array(known, "<u4").tobytes()
        return ids

    def merge_short(self, word: str) -> list[str]:
        """Merge the adjacent parts of lowest rank, leftmost first, until none is listed.

        ``bounds`` holds where parts begin and end, and ``ranks`` the rank of
        joining each part with the next; a merge deletes one boundary and
        renews the ranks on both sides of it.
        """
        full = word + self.suffix
        bounds = [*range(len(word)), len(full)]
        rank = self.ranks.get

        def joined(i: int) -> int:
            a, b, c = bounds[i : i + 3]
            return rank((full[a:b], full[b:c]), NO_MERGE)

        ranks = [joined(i) for i in range(len(bounds) - 2)]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = joined(i)
            if i:
                ranks[i - 1] = joined(i - 1)
        return [full[a:b] for a, b in zip(bounds, bounds[1:])]

    def merge_long(self, word: str) -> list[str]:
        """The same merges for a long word, taken from a heap of candidates."""
        parts: list[str | None] = [*word[:-1], word[-1] + self.suffix]
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, str, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (r := self.ranks.get((parts[i], parts[j]))) is not None:
                heapq.heappush(heap, (r, i, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j] = left + right, None
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text; special tokens written in it keep their own ids."""
        out = []
        for part in self.marks.split(text) if self.special else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            elif part:
                # Letters are lowered one by one: a final sigma stays an ordinary one.
                low = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(map(self.__getitem__, self.words.findall(low)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones included, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_definition(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition file from ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(
    docs: DataFrame, definition: str, text: str = "text", ids: str = "ids", decoded: str | None = None
) -> DataFrame:
    """Add ``ids``: the token ids of each whole text, as little-endian 32-bit integers.

    ``definition`` is the JSON of a lower-casing BPE tokenizer with word ends.
    It is read on the driver and broadcast, its size being that of the file.
    Null and empty texts have no ids.  All rows and columns stay, except that an
    existing column ``ids`` is replaced; repeated rows get equal ids.  With ``decoded``, a column of
    that name gets the text that the ids decode to, in the same pass over the texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def parse():
        encoder = word_encoder(shared.value)
        if decoded is None:
            return lambda t: (encoder.encode(t), None)
        return lambda t: (coded := encoder.encode(t), encoder.decode(coded))

    coded = docs.withColumn("__coded", per_text(parse, "ids binary, decoded string")(F.col(text)))
    added = {ids: F.col("__coded.ids")} | ({decoded: F.col("__coded.decoded")} if decoded else {})
    return coded.withColumns(added).drop("__coded")


def decode(docs: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: what the token ids in column ``ids`` stand for (null counts as no ids)."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def parse():
        encoder = word_encoder(shared.value)
        return lambda b: (encoder.decode(b or b""),)

    return docs.withColumn(text, per_text(parse, "decoded string")(F.col(ids))["decoded"])
