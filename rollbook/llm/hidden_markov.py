"""Scoring texts with a hidden Markov language model.

The model moves between a few latent states and emits a word class in each; the word is then drawn
from its class by its share of the corpus.  Frequent words are classes of their own, all others
are classed by their ending.  Baum-Welch counts are added up over all partitions, and the
scaled forward recursion gives the exact likelihood of a whole text.

Texts are split into words once and stored as numbers, in blocks that each list their distinct words.
Counting, learning and scoring all read these blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import in_fold, limit_batches, lower_words, stored
from rollbook.llm.language import WordNumbers, groups_by_size
from rollbook.sources.tables import read_table

STATES = 6
FREQUENT_WORDS = 511
ENDINGS = 512
# The first rounds each learn from another share of the documents, so all of them count once before
# the last rounds learn from all together.
SHARES = 30
FULL_ROUNDS = 2
# How much the newest share weighs against those before it.
NEWEST = 0.8
# Sequences are handled in groups of about this many tokens, or bytes of encoded classes.
GROUP_TOKENS = 1 << 20
GROUP_BYTES = 1 << 21
# Texts are numbered in blocks of about this many characters.
BLOCK_CHARS = 16 << 20
END = b"\n"


def word_id(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def ending(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word[-3:]) % ENDINGS


def split_texts(docs: DataFrame) -> DataFrame:
    """Blocks of texts as numbered words, stored.

    ``docs`` has a ``key``, a ``text``, and whether the text is to be ``scored`` and ``learned``.  A block has
    its texts' keys and ``lengths`` in tokens, the ``numbers`` of all tokens in order, and the id and ending
    of each distinct word.  Every text ends with ``END``.  ``shares`` deals the learned texts of each task
    evenly into ``SHARES`` parts; it is -1 for all others.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, made, learned = TaskContext.get().partitionId() << 32, 0, 0
        held: list[tuple] = []
        seen, size = WordNumbers({END: 0}), 0

        def block() -> pd.DataFrame:
            keys, scored, shares, lengths, numbers = map(np.concatenate, zip(*held, strict=True))
            ids, endings = np.array(list(map(word_id, seen)), np.int64), np.array(list(map(ending, seen)), np.int32)
            arrays = {"scored": scored, "shares": shares, "lengths": lengths, "numbers": numbers, "words": ids, "endings": endings}
            return pd.DataFrame({"block": [first + made], "keys": [keys], **{name: [a.tobytes()] for name, a in arrays.items()}})

        for batch in batches:
            for rows in np.array_split(np.arange(len(batch)), max(1, int(batch["text"].str.len().sum()) // BLOCK_CHARS)):
                part = batch.iloc[rows]
                if part.empty:
                    continue
                numbers, lengths = [], []
                for text in part["text"]:
                    words = lower_words(text)
                    numbers += map(seen.__getitem__, words)
                    numbers.append(0)
                    lengths.append(len(words) + 1)
                    size += len(text or "")
                learns = part["learned"].to_numpy(bool)
                shares = np.where(learns, (learned + np.cumsum(learns) - 1) % SHARES, -1).astype(np.int32)
                learned += int(learns.sum())
                held.append((part["key"].to_numpy(), part["scored"].to_numpy(bool), shares, np.array(lengths, np.int32), np.array(numbers, np.int32)))
                if size >= BLOCK_CHARS:
                    yield block()
                    held, made = [], made + 1
                    seen, size = WordNumbers({END: 0}), 0
        if held:
            yield block()

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"block long, keys array<{kind}>, scored binary, shares binary, lengths binary, numbers binary, words binary, endings binary"
    return stored(docs.select("key", "text", "scored", "learned").mapInPandas(split, schema), "markov-texts")


@dataclass
class HiddenMarkovModel:
    """Start, transition (from, to) and emission (class, state) probabilities; ``own`` classes by word id."""

    own: dict[int, int]
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def classes_of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Class of each word, given by id and ending."""
        ids = np.array(sorted(self.own), np.int64)
        numbers = np.array([self.own[i] for i in ids.tolist()], np.int64)
        place = np.searchsorted(ids, words).clip(max=len(ids) - 1)
        return np.where(ids[place] == words, numbers[place], len(self.own) + endings)


def new_model(own: dict[int, int]) -> HiddenMarkovModel:
    rng = np.random.default_rng(0)
    move = rng.random((STATES, STATES)) + 1
    emit = rng.random((len(own) + ENDINGS, STATES)) + 0.5
    return HiddenMarkovModel(own, np.full(STATES, 1 / STATES), move / move.sum(1, keepdims=True), emit / emit.sum(0))


class Sequences:
    """Class sequences of several texts laid out by time step, longest text first."""

    def __init__(self, observed: np.ndarray, lengths: np.ndarray) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        lengths_sorted = lengths[self.order]
        steps = int(lengths_sorted[0])
        self.active = np.searchsorted(-lengths_sorted, -np.arange(steps), side="left")
        self.offsets = np.concatenate([[0], np.cumsum(self.active)])
        starts = (np.cumsum(lengths) - lengths)[self.order]
        rank = np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.active)
        self.observed = observed[starts[rank] + np.repeat(np.arange(steps), self.active)]
        self.rank = rank

    def forward(self, model: HiddenMarkovModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled state probabilities after each token, the scales, and the emissions."""
        emitted = model.emit[self.observed]
        states = np.empty_like(emitted)
        scales = np.empty(len(emitted))
        before = None
        for begin, end in zip(self.offsets[:-1], self.offsets[1:], strict=True):
            now = (model.start if before is None else before[: end - begin] @ model.move) * emitted[begin:end]
            scale = now.sum(1)
            before = now / scale[:, None]
            states[begin:end], scales[begin:end] = before, scale
        return states, scales, emitted

    def log_likelihood(self, model: HiddenMarkovModel) -> np.ndarray:
        """Natural log probability of each sequence, in the order they were given."""
        _, scales, _ = self.forward(model)
        result = np.empty(len(self.order))
        result[self.order] = np.bincount(self.rank, np.log(scales), len(self.order))
        return result

    def counts(self, model: HiddenMarkovModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions (Baum-Welch)."""
        states, scales, emitted = self.forward(model)
        moves = np.zeros_like(model.move)
        after = np.ones_like(states)
        for t in range(len(self.active) - 2, -1, -1):
            begin, middle, end = self.offsets[t], self.offsets[t + 1], self.offsets[t + 2]
            ahead = emitted[middle:end] * after[middle:end] / scales[middle:end, None]
            here = slice(begin, begin + end - middle)
            moves += states[here].T @ ahead
            after[here] = ahead @ model.move.T
        seen = states * after
        emits = np.stack([np.bincount(self.observed, seen[:, k], len(model.emit)) for k in range(STATES)], 1)
        return seen[: self.active[0]].sum(0), moves * model.move, emits


def block_words(blocks: DataFrame) -> DataFrame:
    """Each distinct ``word`` (an id) of each block with its ``place`` there, its ``ending`` and how often learned texts have it."""

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, endings = np.frombuffer(row.words, np.int64), np.frombuffer(row.endings, np.int32)
                learned = np.repeat(np.frombuffer(row.shares, np.int32) >= 0, np.frombuffer(row.lengths, np.int32))
                n = np.bincount(np.frombuffer(row.numbers, np.int32)[learned], minlength=len(ids))
                yield pd.DataFrame({"block": row.block, "place": np.arange(len(ids), dtype=np.int32), "word": ids, "ending": endings, "n": n})

    return blocks.select("block", "shares", "lengths", "numbers", "words", "endings").mapInPandas(words, "block long, place int, word long, ending int, n long")


def learned_sequences(blocks: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """``classes`` of the tokens of each learned text as 16-bit numbers, with its ``share``; stored, as every round reads them."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                classes = model.classes_of(np.frombuffer(row.words, np.int64), np.frombuffer(row.endings, np.int32)).astype(np.uint16)
                encoded = classes[np.frombuffer(row.numbers, np.int32)].tobytes()
                shares, ends = np.frombuffer(row.shares, np.int32), 2 * np.cumsum(np.frombuffer(row.lengths, np.int32), dtype=np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                learned = shares >= 0
                texts = [encoded[begin:end] for begin, end in zip(begins[learned].tolist(), ends[learned].tolist(), strict=True)]
                yield pd.DataFrame({"share": shares[learned], "classes": texts})

    sequences = blocks.select("shares", "lengths", "numbers", "words", "endings").mapInPandas(encode, "share int, classes binary")
    # In this order a reader of one share can skip most of each file.
    return stored(sequences.sortWithinPartitions("share"), "markov-classes")


def class_sequences(docs: DataFrame, model: HiddenMarkovModel, text: str = "text") -> DataFrame:
    """The sequences of all texts of ``docs``, from which a model can be learned."""
    return learned_sequences(split_texts(_marked(docs, F.lit(0), text, scored=F.lit(False), learned=F.lit(True))), model)


def _marked(docs: DataFrame, key: Column, text: str, *, scored: Column, learned: Column) -> DataFrame:
    return docs.select(key.alias("key"), F.col(text).alias("text"), scored.alias("scored"), learned.alias("learned"))


def expected_counts(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Expected starts, moves and emissions of all sequences, counted in each partition and added up."""

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.emit)]
        for batch in batches:
            for group in groups_by_size(list(batch["classes"]), GROUP_BYTES):
                observed = np.frombuffer(b"".join(group), np.uint16).astype(np.int64)
                lengths = np.array(list(map(len, group)), np.int64) // 2
                for total, part in zip(sums, Sequences(observed, lengths).counts(model), strict=True):
                    total += part
        flat = np.concatenate([x.ravel() for x in sums])
        yield pd.DataFrame({"place": np.arange(len(flat)), "n": flat})

    rows = sequences.select("classes").mapInPandas(expect, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    flat = np.zeros(STATES + STATES**2 + model.emit.size)
    flat[rows["place"]] = rows["n"]
    return flat


def likeliest_model(counts: np.ndarray, own: dict[int, int]) -> HiddenMarkovModel:
    """The model that explains expected counts best, lightly smoothed."""
    start, move, emit = np.split(counts, [STATES, STATES + STATES**2])
    start, move, emit = start + 0.1, move.reshape(STATES, STATES) + 0.1, emit.reshape(-1, STATES) + 0.01
    return HiddenMarkovModel(own, start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def learn_round(sequences: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """One Baum-Welch round over all sequences."""
    return likeliest_model(expected_counts(sequences, model), model.own)


def learn(sequences: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """A model learned from all sequences: share by share first, then from all at once.

    After each share the model is made anew from its counts and, fading, those of earlier shares, so one
    pass over the documents improves it as often as there are shares.
    """
    counts = None
    for share in range(SHARES):
        found = expected_counts(sequences.where(F.col("share") == share), model)
        if found.any():
            counts = found if counts is None else NEWEST * found + (1 - NEWEST) * counts
            model = likeliest_model(counts, model.own)
    for _ in range(FULL_ROUNDS):
        model = learn_round(sequences, model)
    return model


def score_texts(docs: DataFrame, training: DataFrame | Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from ``training``.

    ``training`` is a table of texts, or a condition that tells which rows of ``docs`` to learn from; these
    are then split into words only once.

    Returns ``key``, ``n_tokens`` (words and the end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score`` (the hidden Markov model).
    Null and empty texts consist of their end alone; repeated rows are scored alike; without
    training rows every token is unknown.  Other columns of ``docs`` are not returned.
    """
    limit_batches(docs.sparkSession)
    yes, no = F.lit(True), F.lit(False)
    if isinstance(training, Column):
        texts = _marked(docs, F.col(key), text, scored=yes, learned=F.coalesce(training, no))
    else:
        no_key = F.lit(None).cast(docs.schema[key].dataType)
        texts = _marked(docs, F.col(key), text, scored=yes, learned=no).unionAll(_marked(training, no_key, text, scored=no, learned=yes))
    blocks = split_texts(texts)
    words = block_words(blocks)
    counted = words.where("n > 0").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
    counts = stored(counted, "word-counts")
    n_train, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = word_id(END)
    frequent = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    own = {end: 0} | {row["word"]: i for i, row in enumerate(frequent, 1)}
    rest = counts.where(~F.col("word").isin(list(own))).groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect()
    class_size = np.ones(len(own) + ENDINGS)
    for row in rest:
        class_size[len(own) + row["ending"]] += row["n"]

    model = new_model(own)
    if n_train:
        model = learn(learned_sequences(blocks, model), model)

    known = words.select("block", "place", "word").join(counts.select("word", "n"), "word").select("block", "place", "n")

    def score(blocks: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        results = [pd.DataFrame({"key": [], "n_tokens": [], "n_known": [], "base_score": [], "score": []})]
        for row in blocks.itertuples():
            ids, lengths = np.frombuffer(row.words, np.int64), np.frombuffer(row.lengths, np.int32).astype(np.int64)
            times = np.zeros(len(ids))
            times[known["place"]] = known["n"]
            classes = model.classes_of(ids, np.frombuffer(row.endings, np.int32))
            in_class = np.where(classes < len(own), 0.0, np.log10((times + 1) / class_size[classes]))
            values = (times > 0).astype(int), np.log10(times + 1), in_class
            scored, numbers = np.frombuffer(row.scored, bool), np.frombuffer(row.numbers, np.int32)
            numbers, lengths, keys = numbers[np.repeat(scored, lengths)], lengths[scored], np.asarray(row.keys)[scored]
            ends = np.cumsum(lengths)
            # Texts that begin in the same stretch of tokens form a group.
            firsts = np.flatnonzero(np.diff((ends - lengths) // GROUP_TOKENS, prepend=-1))
            for first, last in pairwise([*firsts, len(lengths)]):
                n, tokens = lengths[first:last], numbers[ends[first] - lengths[first] : ends[last - 1]]
                totals = [np.add.reduceat(v[tokens], np.cumsum(n) - n) for v in values]
                states = Sequences(classes[tokens], n).log_likelihood(model) / np.log(10)
                base = totals[1] - n * np.log10(n_train + distinct + 1)
                results.append(pd.DataFrame({"key": keys[first:last], "n_tokens": n, "n_known": totals[0], "base_score": base, "score": states + totals[2]}))
        return pd.concat(results[1:] or results, ignore_index=True)

    schema = f"key {docs.schema[key].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    dealt = blocks.select("block", "keys", "scored", "lengths", "numbers", "words", "endings").repartition(max(1, blocks.count()), "block")
    scored = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(score, schema)
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from all but the held-out seventh."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, ~in_fold("doc_id", 7, 2))
    return scored.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
