"""Language identification by unigram models of word pieces.

Each language gives every piece of a fixed public vocabulary a probability.  A word may be
cut into pieces in many ways; a forward pass adds up the probability of all of them, so no
single segmentation has to be chosen.  The models are trained with the same sums by
expectation-maximisation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollbook.llm.common import in_fold, limit_batches, stored
from rollbook.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
MAX_PIECE = 8
# Longer words are scored in parts of this length, which keeps their probability in range.
MAX_WORD = 32
TRAIN_DOCS = 1000
EM_ROUNDS = 3
SMOOTHING = 0.1
UNKNOWN = 1e-7
# Texts are scored in groups of about this many characters; word scores are kept between groups.
GROUP_CHARS = 1 << 20
KEPT_WORDS = 1 << 18


def vocabulary_pieces(path: str, max_piece: int = MAX_PIECE) -> list[str]:
    """The distinct lower-case text pieces of a SentencePiece model, up to ``max_piece`` characters."""
    model = SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    return sorted({t.lower() for t in texts if 0 < len(t.lower()) <= max_piece})


def text_words(text: str | None) -> list[str]:
    """Lower-case words with a word-start mark, in parts of at most ``MAX_WORD`` characters."""
    words = [WORD_START + w for w in (text or "").lower().replace("\0", " ").split()]
    if max(map(len, words), default=0) <= MAX_WORD:
        return words
    return [w[i : i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]


@dataclass
class Lattice:
    """Every vocabulary piece inside a list of words, by the length of the piece.

    ``found[k]`` holds, for pieces of k + 1 characters, their word, start and piece number
    in the order of their starts.
    """

    lengths: np.ndarray
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def by_start(self) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """Words and piece numbers for each piece length and start."""
        places = np.arange(int(self.lengths.max()) + 1)
        cuts = [np.searchsorted(starts, places) for _, starts, _ in self.found]
        return [
            [(rows[a:b], numbers[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]
            for cut, (rows, _, numbers) in zip(cuts, self.found, strict=True)
        ]


class Pieces:
    """Finds vocabulary pieces in many words at once."""

    def __init__(self, pieces: list[str]) -> None:
        self.unknown = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        self.index = pd.Index(self._hash(self._codes(pieces))[-1] if pieces else np.zeros(0, np.uint64))

    @staticmethod
    def _codes(words: Sequence[str]) -> np.ndarray:
        width = max(map(len, words))
        return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)

    @staticmethod
    def _step(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes
        return np.where(codes > 0, mixed, hashes)

    def _hash(self, codes: np.ndarray) -> list[np.ndarray]:
        """Hashes of the first 1, 2, ... characters of each row; padding leaves a hash as it is."""
        hashes = [np.zeros(len(codes), np.uint64)]
        for column in codes.T:
            hashes.append(self._step(hashes[-1], column))
        return hashes

    def lattice(self, words: Sequence[str]) -> Lattice:
        codes = self._codes(words)
        n, width = codes.shape
        lengths = (codes > 0).sum(1)
        found = []
        hashes = np.zeros((n, width), np.uint64)
        for size in range(1, min(self.longest, width) + 1):
            last = codes[:, size - 1 :]
            hashes = self._step(hashes[:, : last.shape[1]], last)
            starts, rows = np.nonzero(last.T)
            numbers = self.index.get_indexer(hashes[rows, starts])
            if size == 1:
                numbers = np.where(numbers < 0, self.unknown, numbers)
            known = numbers >= 0
            found.append((rows[known], starts[known], numbers[known]))
        return Lattice(lengths, found)


def forward(lattice: Lattice, chances: np.ndarray) -> np.ndarray:
    """Probability of every word start up to each position, over all segmentations.

    ``chances`` has a row per piece and a column per language; the result is
    (position, word, language), and its entry at a word's length is the word's probability.
    """
    width = int(lattice.lengths.max())
    reach = np.zeros((width + 1, len(lattice.lengths), chances.shape[1]))
    reach[0] = 1.0
    placed = lattice.by_start()
    for end in range(1, width + 1):
        for size, starts in enumerate(placed[:end], 1):
            rows, numbers = starts[end - size]
            reach[end, rows] += reach[end - size, rows] * chances[numbers]
    return reach


def expected_counts(words: list[str], times: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece over all segmentations of the words of one language."""
    lattice = pieces.lattice(words)
    before = forward(lattice, chances[:, None])[:, :, 0]
    after = np.zeros_like(before)
    everyone = np.arange(len(words))
    after[lattice.lengths, everyone] = 1.0
    total = before[lattice.lengths, everyone]
    counts = np.zeros(len(chances))
    width = len(before) - 1
    placed = lattice.by_start()
    for start in range(width - 1, -1, -1):
        for size, starts in enumerate(placed[: width - start], 1):
            row, number = starts[start]
            ways = chances[number] * after[start + size, row]
            after[start, row] += ways
            counts += np.bincount(number, ways * before[start, row] / total[row] * times[row], len(chances))
    return counts


@dataclass
class LanguageModels:
    """Piece probabilities per language (a row per piece, the last for unknown characters)."""

    languages: list[str]
    priors: np.ndarray
    pieces: list[str]
    chances: np.ndarray


def train_language_models(labelled: DataFrame, vocabulary: str, train_docs: int = TRAIN_DOCS, rounds: int = EM_ROUNDS) -> LanguageModels:
    """Models from rows with ``key``, ``text`` and a non-null ``lang``.

    About ``train_docs`` documents per language, chosen by a hash of their key, are used.
    """
    limit_batches(labelled.sparkSession)
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().orderBy("lang").collect()}
    names = vocabulary_pieces(vocabulary)
    models = LanguageModels(list(counts), np.log(np.array([*counts.values()]) / max(1, sum(counts.values()))), names, np.full((len(names) + 1, len(counts)), 1.0 / (len(names) + 1)))
    if not counts:
        return models
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, train_docs / n))])
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < F.element_at(shares, F.col("lang"))).select("lang", "text")

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = pd.Series([w for t in texts for w in text_words(t)], dtype=object).value_counts()
                yield pd.DataFrame({"lang": lang, "word": words.index, "n": words.to_numpy()})

    words = sample.mapInPandas(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(words, "language-words")
    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], models: LanguageModels = models) -> Iterator[pd.DataFrame]:
            pieces = Pieces(models.pieces)
            total = np.zeros_like(models.chances)
            for batch in batches:
                for lang, group in batch.groupby("lang"):
                    column = models.languages.index(lang)
                    total[:, column] += expected_counts(list(group["word"]), group["n"].to_numpy(float), pieces, models.chances[:, column])
            piece, column = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "language": column, "n": total[piece, column]})

        sums = words.mapInPandas(expect, "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        uses = np.full_like(models.chances, SMOOTHING)
        uses[sums["piece"], sums["language"]] += sums["n"]
        uses[-1] = 0.0
        chances = uses / uses.sum(0)
        chances[-1] = UNKNOWN
        models = LanguageModels(models.languages, models.priors, models.pieces, chances)
    return models


class WordNumbers[Word: (str, bytes)](dict[Word, int]):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: Word) -> int:
        self[word] = number = len(self)
        return number


class LanguageScorer:
    """Log probability of whole texts under every language."""

    def __init__(self, models: LanguageModels) -> None:
        self.models = models
        self.pieces = Pieces(models.pieces)
        self.forget()

    def forget(self) -> None:
        self.numbers = WordNumbers()
        self.scores = np.zeros((0, len(self.models.languages)))

    def _score_new_words(self) -> None:
        """Extend ``scores``, which has a row for each numbered word, to the words met since the last call."""
        known = len(self.scores)
        # Words of similar length share a lattice, which is as wide as its longest word.
        new = sorted(islice(self.numbers.items(), known, None), key=lambda item: len(item[0]))
        scores = np.concatenate([self.scores, np.empty((len(new), self.scores.shape[1]))])
        for i in range(0, len(new), 5_000):
            words, numbers = zip(*new[i : i + 5_000], strict=True)
            lattice = self.pieces.lattice(words)
            chance = forward(lattice, self.models.chances)[lattice.lengths, np.arange(len(words))]
            scores[list(numbers)] = np.log(np.maximum(chance, 1e-300))
        self.scores = scores

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Most probable language of each text and its posterior probability."""
        if len(self.numbers) > KEPT_WORDS:
            self.forget()
        numbered = [np.array(list(map(self.numbers.__getitem__, text_words(t))), np.int64) for t in texts]
        self._score_new_words()
        results = []
        for text, numbers in zip(texts, numbered, strict=True):
            if not self.models.languages or not any(map(str.isalpha, text or "")):
                results.append(("und", 0.0))
                continue
            total = self.models.priors + self.scores[numbers].sum(0)
            odds = np.exp(total - total.max())
            results.append((self.models.languages[int(odds.argmax())], float(1 / odds.sum())))
        return results


def groups_by_size[Text: (str | None, bytes)](texts: list[Text], most: int = GROUP_CHARS) -> Iterator[list[Text]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def identify_language(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior probability) to each document.

    Texts without a letter, null and empty ones included, are ``und`` with score 0, and so is
    every text when no language was learned.  Columns of ``docs`` with these names are replaced.
    """

    limit_batches(docs.sparkSession)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(models)
        for texts in batches:
            rows = [row for group in groups_by_size(list(texts)) for row in scorer.predict(group)]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # Spark may repeat a deterministic function for each filter on its result.
    identify = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    predicted = docs.withColumn("__lang", identify(F.col(text)))
    return predicted.withColumns({"lang_pred": F.col("__lang.lang_pred"), "score": F.col("__lang.score")}).drop("__lang")


def models_from_documents(docs: DataFrame, vocabulary: str | None = None) -> LanguageModels:
    """Language models learned from ``documents`` rows outside the held-out quarter."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    labelled = docs.where(~in_fold("doc_id", 4, 2) & F.col("lang").isNotNull())
    return train_language_models(labelled.select(F.col("doc_id").alias("key"), "text", "lang"), path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of the training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    predicted = identify_language(docs.select("doc_id", "text"), models_from_documents(docs))
    return predicted.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
