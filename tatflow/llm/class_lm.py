"""A class-based bigram language model, trained on and applied to whole corpora.

Every word belongs to one class.  The probability of a word is that of its class after
the class before, times that of the word within its class.  Classes of the most frequent
words come from exchange clustering and every other word joins the class that suits its
frequent neighbours best.  From there all words, frequent or not, move to the class that suits the
classes of all their neighbours best, sweep after sweep until few move.

Texts are cut into blocks that fit a task.  A block lists its distinct words once, dealt into
buckets by hash, and keeps texts as numbers of words in that list.  Counts and classes of words
are worked out per bucket from all blocks, and sent back to each block for its own words
only.  The first answer also numbers the words of each bucket, so later sweeps send numbers, not words.  So no task and not the driver ever holds the vocabulary of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tatflow.llm.text import folded_words, send_few_texts, stored

CLASSES = 32
# A word is frequent if it makes up at least one in so many tokens, so there are
# at most as many frequent words.
FREQUENT_SHARE = 5000
SWEEPS = 10
# Sweeps over all words end when those that move make up less than this share of the training tokens.
FEW_MOVES = 0.01
# Only keeps a corpus whose words never settle from going on for ever.
MOST_SWEEPS = 50
WAITING = 3
# Spreads numbers of words over all 64 bits.
MIXER = 0x9E3779B97F4A7C15
BLOCK_TOKENS = 1_000_000
BUCKET_BYTES = 8_000_000
WORDS_AT_ONCE = 1 << 16
SMOOTHING = 0.5

# Ends every text; no word between white space is empty.
END = b""
UNKNOWN = 255

BLOCKS = "block long, ids array<long>, training binary, sizes binary, tokens binary, words array<binary>, trained long, frequent array<struct<word:binary,n:long>>"
SHARES = "bucket int, block long, words binary, classes binary, counts binary, kinds binary, contexts binary, seen binary"
ANSWERS = "block long, bucket int, counts binary, classes binary, numbers binary, sums array<long>"
SCORED = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, emission double, classes binary"


class Numbering(dict):
    """Numbers things in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = n = len(self)
        return n


def _bytes(values, kind: str) -> bytes:
    return np.asarray(values).astype(kind).tobytes()


def make_block(number: int, ids: list, training: list, sizes: list, tokens: list, index: Numbering, buckets: int) -> tuple:
    """One row of ``BLOCKS``: words are renumbered so that those of a bucket stand together."""
    words = list(index)
    bucket = np.fromiter((xxh64_intdigest(w) % buckets for w in words), np.int64, len(words))
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    tokens = place[np.concatenate(tokens)]
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    dealt = [words[i] for i in order]
    # A bucket without words is null, as an empty list would read as the word END.
    shares = [b" ".join(dealt[a:b]) if b > a else None for a, b in zip(ends, ends[1:])]
    counts = np.bincount(tokens[np.repeat(np.array(training, bool), sizes)], minlength=len(words))
    trained = int(counts.sum())
    frequent = [(dealt[i], int(counts[i])) for i in np.flatnonzero(counts * 4 * FREQUENT_SHARE >= max(trained, 1))]
    return number, ids, _bytes(training, "u1"), _bytes(sizes, "<i4"), _bytes(tokens, "<i4"), shares, trained, frequent


def cut_into_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows of ``BLOCKS`` from ``doc_id, text, training``."""
    columns = [c.split()[0] for c in BLOCKS.split(", ")]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids, training, sizes, tokens, index, held = [], [], [], [], Numbering(), 0
        for batch in batches:
            for doc_id, text, train in zip(batch["doc_id"], batch["text"], batch["training"]):
                words = folded_words(text or "")
                words.append(END)
                tokens.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                training.append(bool(train))
                sizes.append(len(words))
                held += len(words)
                if held >= BLOCK_TOKENS:
                    yield pd.DataFrame([make_block(number, ids, training, sizes, tokens, index, buckets)], columns=columns)
                    number += 1
                    ids, training, sizes, tokens, index, held = [], [], [], [], Numbering(), 0
        if ids:
            yield pd.DataFrame([make_block(number, ids, training, sizes, tokens, index, buckets)], columns=columns)

    return docs.select("doc_id", "text", "training").mapInPandas(blocks, BLOCKS)


def split_words(shares: list[bytes | None]) -> list[bytes]:
    return [w for share in shares if share is not None for w in share.split(b" ")]


def training_tokens(row) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a block, and which of them are in training texts."""
    sizes = np.frombuffer(row.sizes, "<i4")
    return np.frombuffer(row.tokens, "<i4"), np.repeat(np.frombuffer(row.training, "u1").astype(bool), sizes)


def frequent_bigrams(blocks: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """How often each frequent word follows each other one in training texts; a text follows END."""
    number = {w: i for i, w in enumerate(frequent)}
    size = len(frequent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words = np.fromiter((number.get(w, -1) for w in split_words(row.words)), np.int64)
                tokens, training = training_tokens(row)
                now = words[tokens]
                before = np.concatenate([[number.get(END, -1)], now[:-1]])
                use = training & (now >= 0) & (before >= 0)
                pairs, n = np.unique(before[use] * size + now[use], return_counts=True)
                yield pd.DataFrame({"pair": pairs, "n": n})

    matrix = np.zeros(size * size)
    counted = blocks.select("training", "sizes", "tokens", "words").mapInPandas(count, "pair long, n long")
    summed = counted.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    matrix[summed["pair"].to_numpy(np.int64)] = summed["n"].to_numpy(np.float64)
    return matrix.reshape(size, size)


def _nlogn(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of words that make their bigrams likeliest, found by exchange.

    Words start dealt out by frequency.  One word after the other moves to the class where
    the likelihood of a class bigram model is largest, until a sweep moves none.
    """
    size = len(bigrams)
    order = np.argsort(-(bigrams.sum(0) + bigrams.sum(1)), kind="stable")
    own = np.empty(size, np.int64)
    own[order] = np.arange(size) % classes
    member = np.eye(classes)[own]
    pairs = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = False
        for w in order:
            self_pair = bigrams[w, w]
            after = np.bincount(own, bigrams[w], classes)
            before = np.bincount(own, bigrams[:, w], classes)
            after[own[w]] -= self_pair
            before[own[w]] -= self_pair
            old = own[w]
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= self_pair
            base = _nlogn(pairs)
            rows, columns = _nlogn(pairs + after) - base, _nlogn(pairs + before[:, None]) - base
            corner = np.diag(pairs)
            # Tokens of each class, with those next to this word, wherever it goes.
            first, second = pairs.sum(1) + before, pairs.sum(0) + after
            gain = (
                rows.sum(1) - np.diag(rows) + columns.sum(0) - np.diag(columns)
                + _nlogn(corner + after + before + self_pair) - _nlogn(corner)
                - _nlogn(first + after.sum() + self_pair) + _nlogn(first)
                - _nlogn(second + before.sum() + self_pair) + _nlogn(second)
            )
            new = old if gain[old] >= gain.max() - 1e-9 else int(gain.argmax())
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += self_pair
            moved |= new != old
            own[w] = new
        if not moved:
            break
    return own


def nearest_known(classes: np.ndarray, first: int) -> np.ndarray:
    """For each position the last known class before it, or ``first`` if there is none."""
    if not len(classes):
        return classes
    at = np.where(classes != UNKNOWN, np.arange(len(classes)), -1)
    last = np.concatenate([[-1], np.maximum.accumulate(at)[:-1]])
    return np.where(last < 0, first, classes[last])


def with_answers(blocks: DataFrame, answers: DataFrame, *fields: str) -> DataFrame:
    """Add ``answers`` to each block: these fields for its words, by bucket."""
    own = (
        answers.where("block is not null")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", *fields))).alias("answers"))
    )
    return blocks.join(own, "block")


def word_shares(blocks: DataFrame, classes: int, known: dict[bytes, int] | None = None) -> DataFrame:
    """Rows of ``SHARES``: what each block tells about its words of each bucket.

    Words have the classes in ``known``, or those in the column ``answers`` if it is None.  In that case
    ``words`` holds their numbers.
    ``counts`` is how often each word is in training texts.  Its contexts are the classes of the
    nearest words with a class before it and, numbered from ``classes`` on, after it: ``kinds``
    is how many different ones a word has, ``contexts`` lists them word by word and ``seen`` how
    often each occurs.  Words in ``known`` keep their class and come without contexts.
    """
    columns = [c.split()[0] for c in SHARES.split(", ")]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if known is None:
                    own = np.concatenate([np.frombuffer(a["classes"], np.uint8) for a in row.answers])
                    dealt = [(a["bucket"], a["numbers"], len(a["classes"])) for a in row.answers]
                else:
                    own = np.fromiter((known.get(w, UNKNOWN) for w in split_words(row.words)), np.uint8)
                    dealt = [(b, share, share.count(b" ") + 1) for b, share in enumerate(row.words) if share is not None]
                tokens, training = training_tokens(row)
                used = tokens[training].astype(np.int64)
                counts = np.bincount(used, minlength=len(own))
                around = own[used]
                # Every text ends with END, which so also comes before the first one.
                end = around[-1] if len(around) and around[-1] != UNKNOWN else 0
                before = nearest_known(around, end)
                after = nearest_known(around[::-1], end)[::-1]
                if known is not None:
                    others = around == UNKNOWN
                    used, before, after = used[others], before[others], after[others]
                places = np.concatenate([used * 2 * classes + before, used * 2 * classes + classes + after])
                places, seen = np.unique(places, return_counts=True)
                kinds = np.bincount(places // (2 * classes), minlength=len(own))
                contexts = places % (2 * classes)
                at, out = 0, []
                ends = np.concatenate([[0], np.cumsum(kinds)])
                for bucket, share, size in dealt:
                    to = at + size
                    a, b = ends[at], ends[to]
                    arrays = own[at:to], counts[at:to], kinds[at:to], contexts[a:b], seen[a:b]
                    out.append((bucket, row.block, share, *map(_bytes, arrays, ("u1", "<i4", "<u2", "<u2", "<i4"))))
                    at = to
                yield pd.DataFrame(out, columns=columns)

    return blocks.select("block", "training", "sizes", "tokens", "answers" if known is None else "words").mapInPandas(deal, SHARES)


def judge_words(shares: DataFrame, model: np.ndarray, sweep: int = 0) -> DataFrame:
    """Rows of ``ANSWERS``: total count and class of every word, for each block that has it.

    ``model`` is how often words of each class (columns) have each context (rows).  A word moves
    to the class that makes its contexts likeliest; without contexts it keeps its own.  From the
    first ``sweep`` on, one in ``WAITING`` words, each time others, waits for the next sweep, as
    neighbours that always move at once can swap places for ever.  One more row per bucket,
    without a block, holds the tokens and then the words of each class, the tokens of words that
    moved or wait to, and the part of the next model that comes from this bucket.
    """
    classes = model.shape[1]
    smooth = model.reshape(2, classes, classes) + SMOOTHING
    # How much likelier a class is next to another one than its size alone makes it.
    ties = np.log(smooth * smooth.sum((1, 2), keepdims=True) / smooth.sum(2, keepdims=True) / smooth.sum(1, keepdims=True))
    ties = ties.reshape(2 * classes, classes)

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        # In this order words get the same numbers in every run.
        rows = rows.sort_values("block")
        if sweep:
            local = [np.frombuffer(w, "<i4").astype(np.int64) for w in rows["words"]]
            size = 1 + max(int(w.max()) for w in local)
        else:
            index = Numbering()
            local = [np.fromiter(map(index.__getitem__, w.split(b" ")), np.int64) for w in rows["words"]]
            size = len(index)
        total, old = np.zeros(size, np.int64), np.full(size, UNKNOWN, np.uint8)
        for words, n, own in zip(local, rows["counts"], rows["classes"]):
            total[words] += np.frombuffer(n, "<i4")
            old[words] = np.frombuffer(own, np.uint8)
        holders = np.concatenate([np.repeat(w, np.frombuffer(k, "<u2")) for w, k in zip(local, rows["kinds"])])
        order = np.argsort(holders, kind="stable")
        holders = holders[order]
        contexts = np.frombuffer(b"".join(rows["contexts"]), "<u2")[order]
        seen = np.frombuffer(b"".join(rows["seen"]), "<i4")[order]
        unsettled = 0
        best, counted = old.copy(), np.zeros((classes, 2 * classes))
        for start in range(0, size, WORDS_AT_ONCE):
            n = min(WORDS_AT_ONCE, size - start)
            a, b = np.searchsorted(holders, [start, start + n])
            places = (holders[a:b] - start) * 2 * classes + contexts[a:b]
            table = np.bincount(places, seen[a:b], n * 2 * classes).reshape(n, -1)
            judged = np.flatnonzero(table.any(1))
            new, own = (table[judged] @ ties).argmax(1), old[start + judged]
            moving = np.flatnonzero(new != own)
            unsettled += int(total[start + judged[moving]].sum())
            if sweep:
                mixed = (start + judged[moving] + 1).astype(np.uint64) * np.uint64(MIXER * (2 * sweep + 1) % (1 << 64))
                waiting = moving[(mixed >> np.uint64(33)) % np.uint64(WAITING) == 0]
                new[waiting] = own[waiting]
            best[start + judged] = new
            for c in np.unique(new):
                counted[c] += table[judged[new == c]].sum(0)
        best[total == 0] = UNKNOWN
        used = total > 0
        tokens = np.bincount(best[used], total[used], minlength=classes)
        words = np.bincount(best[used], minlength=classes)
        sums = np.concatenate([tokens, words, [unsettled], counted.T.ravel()])
        bucket = int(rows["bucket"].iloc[0])
        out = [(b, bucket, _bytes(total[w], "<i8"), best[w].tobytes(), _bytes(w, "<i4"), None) for b, w in zip(rows["block"], local)]
        out.append((None, bucket, None, None, None, sums.astype(np.int64).tolist()))
        answers = pd.DataFrame(out, columns=[c.split()[0] for c in ANSWERS.split(", ")])
        return answers.astype({"block": "Int64"})

    return shares.groupBy("bucket").applyInPandas(judge, ANSWERS)


def summed(answers: DataFrame, classes: int) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Tokens and words of each class, tokens of words that moved or wait to, and the next model."""
    sums = np.zeros(2 * classes + 1 + 2 * classes * classes)
    for row in answers.where("block is null").select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect():
        sums[row["at"]] = row["n"]
    tokens, words, moved, model = np.split(sums, [classes, 2 * classes, 2 * classes + 1])
    return tokens, words, int(moved[0]), model.reshape(2 * classes, classes)


def emit_words(blocks: DataFrame, answers: DataFrame, tokens: np.ndarray, words: np.ndarray) -> DataFrame:
    """Rows of ``SCORED``: what each text's words give by themselves, and its sequence of classes."""
    total, distinct = int(tokens.sum()), int(words.sum())
    within = tokens + SMOOTHING * (words + 1)
    columns = [c.split()[0] for c in SCORED.split(", ")]

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                count = np.concatenate([np.frombuffer(a["counts"], "<i8") for a in row.answers])
                own = np.concatenate([np.frombuffer(a["classes"], np.uint8) for a in row.answers])
                base = np.log10((count + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
                known = own != UNKNOWN
                emission = np.zeros(len(own))
                emission[known] = np.log10((count[known] + SMOOTHING) / within[own[known]])
                text, sizes = np.frombuffer(row.tokens, "<i4"), np.frombuffer(row.sizes, "<i4")
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                sequence = own[text]
                frame = pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.ids], "Int64"),
                        "training": np.frombuffer(row.training, "u1").astype(bool),
                        "n_tokens": sizes.astype(np.int64),
                        "n_known": np.add.reduceat(known[text].astype(np.int64), starts),
                        "base_score": np.add.reduceat(base[text], starts),
                        "emission": np.add.reduceat(emission[text], starts),
                        "classes": [sequence[a : a + n].tobytes() for a, n in zip(starts, sizes)],
                    }
                )
                yield frame[columns]

    joined = with_answers(blocks.select("block", "ids", "training", "sizes", "tokens"), answers, "counts", "classes")
    return joined.drop("block").mapInPandas(emit, SCORED)


def class_bigrams(sequences: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one in the class sequences of training texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            if len(batch):
                now = np.frombuffer(b"".join(batch["classes"]), np.uint8).astype(np.int64)
                # The last token is END, which also comes before the first text.
                total += np.bincount(np.roll(now, 1) * classes + now, minlength=len(total))
        yield pd.DataFrame({"pair": np.flatnonzero(total), "n": total[total > 0]})

    pairs = sequences.where("training").select("classes").mapInPandas(count, "pair long, n long")
    matrix = np.zeros(classes * classes)
    for row in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        matrix[row["pair"]] = row["n"]
    return matrix.reshape(classes, classes)


def delete_stored(table: DataFrame) -> None:
    """Delete the files of a table that this run stored and that nothing reads any more."""
    spark = table.sparkSession
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", classes: int = CLASSES) -> DataFrame:
    """Score every whole text with a class bigram model learned from the rows where ``training`` holds.

    Words lie between ASCII white space, with A-Z in lower case; each text ends with one more
    token.  Returns one row per row of ``docs``: ``doc_id, training, n_tokens, n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (log10 probability by word counts
    alone), ``score`` (by the model) and ``perplexity`` per token.  Both give words they do not
    know the share of one word seen half a time; the model adds up over the classes such a word could
    be in.  Null counts as an empty text, a null ``training`` as false.  Without training texts
    both scores are 0.  Other columns are ignored.
    """
    send_few_texts(docs.sparkSession)
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = stored(cut_into_blocks(rows, 1 + size // BUCKET_BYTES), "class_lm")

    trained = blocks.agg(F.sum("trained")).first()[0] or 0
    frequent = [
        bytes(r["word"])
        for r in blocks.select(F.explode("frequent").alias("f"))
        .groupBy("f.word")
        .agg(F.sum("f.n").alias("n"))
        .where((F.col("n") > 0) & (F.col("n") * FREQUENT_SHARE >= trained))
        .orderBy("word")
        .collect()
    ]
    bigrams = frequent_bigrams(blocks, frequent)
    own = exchange_clusters(bigrams, classes)
    known = dict(zip(frequent, own.tolist()))
    member = np.eye(classes)[own]
    follows = member.T @ bigrams @ member
    model = np.concatenate([follows, follows.T])
    answers = stored(judge_words(word_shares(blocks, classes, known), model), "class_lm")
    tokens, words, _, others = summed(answers, classes)
    model += others
    slim = blocks.select("block", "training", "sizes", "tokens")
    for sweep in range(1, MOST_SWEEPS + 1):
        shares = word_shares(with_answers(slim, answers, "classes", "numbers"), classes)
        before, answers = answers, stored(judge_words(shares, model, sweep), "class_lm")
        tokens, words, unsettled, model = summed(answers, classes)
        delete_stored(before)
        # Spark deletes the shuffle files of a sweep only once its driver collects the garbage.
        del shares, before
        docs.sparkSession.sparkContext._jvm.System.gc()
        if unsettled <= FEW_MOVES * trained:
            break
    sequences = stored(emit_words(blocks, answers, tokens, words), "class_lm")

    follows = class_bigrams(sequences, classes) + SMOOTHING
    follows /= follows.sum(1, keepdims=True)
    new_word = follows @ (SMOOTHING / (tokens + SMOOTHING * (words + 1)))
    # The last column is for words that the model does not know.
    steps = np.log10(np.column_stack([follows, new_word]))

    def finish(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sequence in batches:
            out = []
            for one in sequence:
                now = np.frombuffer(one, np.uint8)
                # A text follows END, which is its own last token too.
                before = nearest_known(now, now[-1] if now[-1] != UNKNOWN else 0)
                out.append(steps[before, np.minimum(now, classes)].sum())
            yield pd.Series(out, dtype="float64")

    score = F.col("emission") + F.pandas_udf(finish, "double")(F.col("classes"))
    return sequences.withColumn("score", score).select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(int(tokens.sum())).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
