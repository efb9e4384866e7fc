"""Language identification by unigram piece models summed over all segmentations.

Every language gives each piece of one fixed, public subword vocabulary a probability. A word's
probability in a language is the sum over all ways to cut it into pieces, which the forward
algorithm finds in one pass over the word; a text's is the product over its words. Learning counts
how often each piece is expected in a language's words (one step of expectation maximisation from
equal probabilities), over all training texts.

Words are scored once per task and looked up after that. Batches of new words go through the
algorithm together, as arrays.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.llm.tables import held_out, keep_in_worker, read_table, without_columns

UNDETERMINED = "und"

#: Words that a Python worker remembers or counts at once, about 200 bytes each.
REMEMBERED_WORDS = 500_000
#: Words whose segmentations are summed at once, about 2 KB each.
WORDS_AT_ONCE = 20_000
#: Texts that are split into words at once, fewer if they have more characters than the second number.
TEXTS_AT_ONCE, CHARACTERS_AT_ONCE = 400, 2_000_000
#: Letters after which a word's probabilities are scaled, so that those of long words don't vanish.
SCALED_AFTER = 8
#: Added to each piece's expected count.
SMOOTHING = 0.05

_LETTERS = regex.compile(r"\p{M}*+\p{L}[\p{L}\p{M}]*+")
_WORD_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 22


#: ASCII letters and parts of other characters stay, all else becomes a space.
_SPACED = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def stretches(text: str) -> list[bytes]:
    """The text in lower case, cut at all ASCII characters that are no letters."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_SPACED).split()


def letter_runs(stretch: bytes) -> list[str]:
    """The words to score in a stretch: its letters, without other non-ASCII characters."""
    text = stretch.decode("utf-8", "surrogatepass")
    return [text] if text.isalpha() else _LETTERS.findall(text)


def vocabulary(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def _lattice(path: str) -> Lattice:
    return Lattice(vocabulary(path))


class Lattice:
    """All ways to cut words into pieces, as arcs between positions."""

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)
        self.longest = max(map(len, pieces))
        hashes, prefixes = [], set()
        for piece in pieces:
            h = 0
            for c in piece:
                h = (h * int(_BASE) + ord(c)) & 0xFFFFFFFFFFFFFFFF
                prefixes.add(h)
            hashes.append(h)
        self.numbers = np.argsort(np.array(hashes, np.uint64))
        self.hashes = np.array(hashes, np.uint64)[self.numbers]
        self.is_prefix, self.is_piece = np.zeros((2, 1 << _SLOTS), bool)
        self.is_prefix[np.array([*prefixes], np.uint64) >> np.uint64(64 - _SLOTS)] = True
        self.is_piece[self.hashes >> np.uint64(64 - _SLOTS)] = True

    def arcs(self, words: list[str]):
        """Arcs as rows (from, to, piece, place in word of from, of to), and each word's first and
        last position. A character that is no piece has an arc of its own, ``unknown``."""
        words = [_WORD_START + w for w in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(chars)) - first[word]
        room = sizes[word] - place
        at, h, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
        for length in range(1, self.longest + 1):
            fits = room[at] >= length
            at, h = at[fits], h[fits]
            h = h * _BASE + chars[at + length - 1]
            slot = h >> np.uint64(64 - _SLOTS)
            maybe = np.flatnonzero(self.is_piece[slot])
            where = np.minimum(np.searchsorted(self.hashes, h[maybe]), len(self.hashes) - 1)
            right = self.hashes[where] == h[maybe]
            start, piece = at[maybe[right]], self.numbers[where[right]]
            if length == 1:
                alone = np.ones(len(chars), bool)
                alone[start] = False
                alone = np.flatnonzero(alone)
                start = np.concatenate([start, alone])
                piece = np.concatenate([piece, np.full(len(alone), self.unknown)])
            found.append(np.stack([start + word[start], start + word[start] + length, piece,
                                   place[start], place[start] + length]))
            going = self.is_prefix[slot]
            at, h = at[going], h[going]
        ids = np.arange(len(words))
        return np.concatenate(found, axis=1), first + ids, first + sizes + ids

    @staticmethod
    def _by(places: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(places, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(places[order])) + 1)

    def _reached(self, start, end, piece, place, origin, sizes, step, probability: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all ways from each word's origin to each position;
        columns are languages.

        Arcs that leave the same place in their words reach different positions, so each place
        is one array operation, which reaches no further than a piece is long.
        """
        reach, scale = np.zeros((2, sizes.sum() + len(sizes), probability.shape[1]))
        reach[origin] = 1
        going, window = np.arange(len(sizes)), max(self.longest, SCALED_AFTER + 1)
        for group in self._by(place):
            at = place[group[0]]
            if at and at % SCALED_AFTER == 0:
                going = going[sizes[going] > at]
                ahead = origin[going, None] + step * np.minimum(np.arange(at, at + window), sizes[going, None])
                most = reach[ahead].max(axis=1, keepdims=True)
                reach[ahead] /= most
                scale[ahead] = scale[ahead[:, :1]] + np.log(most)
            reach[end[group]] += reach[start[group]] * probability[piece[group]]
        return np.log(reach) + scale

    def forward(self, arcs, first, last, probability: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all ways to cut each word up to each position."""
        return self._reached(*arcs[:4], first, last - first, 1, probability)

    def expected(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur so many times, if all pieces were
        equally probable."""
        arcs, first, last = self.arcs(words)
        sizes, (start, end, piece) = last - first, arcs[:3]
        p = np.full((self.unknown + 1, 1), 1 / self.unknown)
        before = self.forward(arcs, first, last, p)[:, 0]
        word = np.repeat(np.arange(len(words)), sizes + 1)
        after = self._reached(end, start, piece, sizes[word[end]] - arcs[4], last, sizes, -1, p)[:, 0]
        ways = np.exp(before[start] + np.log(p[0, 0]) + after[end] - before[last][word[start]])
        return np.bincount(piece, ways * times[word[start]], self.unknown + 1)


@dataclass(eq=False)
class LanguageModel:
    vocabulary: str
    languages: list[str]
    #: Pieces by languages, with a last row for unknown characters.
    probability: np.ndarray


def learn_languages(docs: DataFrame, vocabulary_path: str, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Piece probabilities of every language in the documents.

    Documents without a text or language teach nothing. The driver receives one number per piece
    and language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, seen = keep_in_worker(_lattice, vocabulary_path), {}

        def expected():
            for language, counts in seen.items():
                words = Counter()
                for stretch, n in counts.items():
                    for run in letter_runs(stretch):
                        words[run] += n
                if words:
                    every, times = [*words], np.fromiter(words.values(), float, len(words))
                    n = sum(lattice.expected(every[i:i + WORDS_AT_ONCE], times[i:i + WORDS_AT_ONCE])
                            for i in range(0, len(every), WORDS_AT_ONCE))
                    piece = np.flatnonzero(n)
                    yield pd.DataFrame({"lang": language, "piece": piece, "n": n[piece]})
            seen.clear()

        for batch in batches:
            for language, t in zip(batch["lang"], batch["text"]):
                seen.setdefault(language, Counter()).update(stretches(t))
                if sum(map(len, seen.values())) > REMEMBERED_WORDS:
                    yield from expected()
        yield from expected()

    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInPandas(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(vocabulary(vocabulary_path)) + 1, len(languages)), SMOOTHING)
    table[counts["piece"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(vocabulary_path, languages, table / table.sum(axis=0, keepdims=True))


class _WordScores:
    """Log probabilities of stretches of text by language, and their number of words.

    A word is scored once, whatever its case and the signs around it.
    """

    def __init__(self, model: LanguageModel):
        self.lattice, self.model = Lattice(vocabulary(model.vocabulary)), model
        self.forget()

    def forget(self):
        self.rows, self.table = {}, np.zeros((0, len(self.model.languages) + 1), np.float32)

    def learn(self, unknown: list[bytes]):
        runs = {s: letter_runs(s) for s in unknown}
        new = [*{w for own in runs.values() for w in own if w.encode() not in self.rows}]
        for i in range(0, len(new), WORDS_AT_ONCE):
            words = new[i:i + WORDS_AT_ONCE]
            arcs, first, last = self.lattice.arcs(words)
            scores = self.lattice.forward(arcs, first, last, self.model.probability)[last]
            self._add([w.encode() for w in words], np.column_stack([scores, np.ones(len(words))]))
        mixed = [s for s in unknown if s not in self.rows]
        self._add(mixed, [self.table[[self.rows[w.encode()] for w in runs[s]]].sum(axis=0) for s in mixed])

    def _add(self, stretches: list[bytes], scores):
        if len(stretches):
            self.rows.update(zip(stretches, range(len(self.table), len(self.table) + len(stretches))))
            self.table = np.concatenate([self.table, np.asarray(scores, np.float32)])

    def of(self, texts: list[str]) -> np.ndarray:
        split = [stretches(t) for t in texts]
        new = set().union(*split)
        if len(self.rows) + len(new) > REMEMBERED_WORDS:
            self.forget()
        self.learn([s for s in new if s not in self.rows])
        get = self.rows.__getitem__
        return np.stack([self.table[np.fromiter(map(get, s), np.int64, len(s))].sum(axis=0, dtype=float) for s in split])


def _groups(texts: pd.Series) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        if group and (len(group) == TEXTS_AT_ONCE or size + len(text or "") > CHARACTERS_AT_ONCE):
            yield group
            group, size = [], 0
        group.append(text or "")
        size += len(text or "")
    if group:
        yield group


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``.

    The score is the probability of the chosen language if all learned ones are equally likely
    beforehand. A text that is null or has no letter, and any text if no language was learned, is
    ``und`` with score 0. Input columns of the two names are replaced; repeated rows are each
    judged.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, languages = keep_in_worker(_WordScores, sent.value), np.array([*sent.value.languages, UNDETERMINED], object)
        for texts in batches:
            parts = [words.of(group) for group in _groups(texts)]
            table = np.concatenate(parts) if parts else np.zeros((0, len(languages)))
            logs, letters = table[:, :-1], table[:, -1] > 0
            if len(languages) == 1:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            best = logs.argmax(axis=1)
            sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": languages[np.where(letters, best, -1)],
                                "score": np.where(letters, sure, 0.0)})

    own = without_columns(docs, "lang_pred", "score")
    # The row travels as one column, so that a name made here can't clash with its own.
    judged = own.select(F.struct("*").alias("row"), judge(F.col(text)).alias("judged"))
    return judged.select(*[F.col(f"row.`{c}`").alias(c) for c in own.columns], "judged.*")


def piece_vocabulary() -> str:
    """The vocabulary file used unless another is given, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents with a known one."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", 3, 1))
    model = learn_languages(docs.where(~F.col("held_out")), piece_vocabulary())
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
