"""Language identification by word, with the spans of mixed-language texts.

Each word's script leaves only languages seen in that script. Character n-grams
score the word in those, and a Viterbi pass labels the words of a text so that
changing the language costs a penalty. The language of most words is the text's.

A text that is null or has no letter is ``und`` with score 0 and no span. Fitting
counts n-grams over a bounded sample of labelled texts per language.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_pieces, pieces

UNKNOWN = "und"
BUCKETS = 1 << 16
GRAMS = (1, 2, 3)
SWITCH = 8.0  # log-odds that a change of language costs
WORDS = re.compile(r"[^\W\d_]+").findall
REMEMBERED = 300_000

# First code points of blocks, and the script that holds from there on.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
)
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_OF = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of words, where each word's begin, and each word's script."""
    codes = np.frombuffer("".join(f" {word} " for word in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(word) + 2 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = np.repeat(ends, np.diff(ends, prepend=0))
    grams = []
    for n in GRAMS:
        mixed = np.full(len(codes), n, np.uint64)
        for k in range(n):
            mixed = (mixed ^ np.roll(codes, -k)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        grams.append(np.where(np.arange(len(codes)) + n <= last, mixed % np.uint64(BUCKETS), np.uint64(BUCKETS)))
    script = _SCRIPT_OF[np.searchsorted(_SCRIPT_STARTS, codes[starts + 1], "right") - 1]
    # What would run into the next word is in a bucket of its own, which has no weight.
    return np.stack(grams, 1).astype(np.int64), starts, script


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets per language, and the scripts each language is written in."""

    languages: tuple[str, ...]
    grams: np.ndarray  # buckets x languages; the last bucket is zero
    scripts: np.ndarray  # scripts x languages, true where seen

    def word_scores(self, words: list[str]) -> np.ndarray:
        grams, starts, script = word_grams(words)
        scores = np.add.reduceat(self.grams[grams].sum(1), starts, axis=0)
        allowed = self.scripts[script]
        return np.where(allowed | ~allowed.any(1, keepdims=True), scores, scores.min(1, keepdims=True) - 50).astype(np.float32)


def fit_languages(docs: DataFrame, rows_each: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` (null languages teach nothing).

    About ``rows_each`` texts of each language are read, chosen by the hash of their doc_id.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().collect()
    languages = tuple(sorted(row["lang"] for row in sizes))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((BUCKETS + 1, 1)), np.ones((len(_SCRIPT_NAMES), 1), bool))
    shares = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, rows_each / row["count"]))])
    share = F.try_element_at(shares, F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {language: i for i, language in enumerate(languages)}
        grams: dict[str, np.ndarray] = {}

        def counted() -> pa.RecordBatch:
            slots = {language: np.flatnonzero(row) for language, row in grams.items()}
            return pa.RecordBatch.from_pydict({
                "language": pa.array(np.repeat([number[each] for each in slots], list(map(len, slots.values()))), pa.int32()),
                "slot": pa.array(np.concatenate(list(slots.values())), pa.int32()),
                "n": pa.array(np.concatenate([grams[each][at] for each, at in slots.items()]), pa.int64()),
            })

        for batch in batches:
            for piece in pieces(batch):
                if len(grams) > 64:  # languages counted at once
                    yield counted()
                    grams = {}
                texts = piece.column("text").to_pylist()
                for lang, text in zip(piece.column("lang").to_pylist(), texts):
                    if words := WORDS(text.lower()):
                        found, _, script = word_grams(words)
                        row = grams.setdefault(lang, np.zeros(BUCKETS + len(_SCRIPT_NAMES), np.int64))
                        row[:BUCKETS] += np.bincount(found.ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                        row[BUCKETS:] += np.bincount(script, minlength=len(_SCRIPT_NAMES))
        if grams:
            yield counted()

    # One row per language and bucket at most, whatever the size of the corpus.
    sums = sample.mapInArrow(count, "language int, slot int, n bigint").groupBy("language", "slot").agg(F.sum("n").alias("n"))
    counts = np.zeros((BUCKETS + len(_SCRIPT_NAMES), len(languages)))
    table = sums.toPandas()
    counts[table["slot"], table["language"]] = table["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    seen = scripts > 0.001 * np.maximum(scripts.sum(0), 1)
    weights = np.log(grams / grams.sum(0))
    return LanguageModel(languages, np.concatenate([weights, np.zeros((1, len(languages)))]), seen)


def label_words(scores: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best sequence of columns for each text's rows of ``scores``; every change costs ``switch``.

    Texts follow each other in ``scores``. All of them advance one word at a time together.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    lengths = sizes[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts longer than t words
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    stays = np.ones(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for t in range(longest):
        n = active[t]
        rows = starts[:n] + t
        now = best[:n]
        if t:
            top = now.argmax(1)
            changed = now[np.arange(n), top][:, None] - switch
            stays[rows] = now >= changed
            source[rows] = top
            now = np.maximum(now, changed)
        best[:n] = now + scores[rows]
    labels = np.zeros(len(scores), np.int16)
    state = best.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        rows = starts[:n] + t
        labels[rows] = state[:n]
        state[:n] = np.where(stays[rows, state[:n]], state[:n], source[rows])
    return labels


class _Remembered(dict):
    """Numbers words as they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def detect_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred``, ``score`` (share of words in that language) and ``spans`` of every row.

    ``spans`` is an array of (lang, start, n_words), in words from 0.
    """
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("n_words", pa.int32())])

    def make():
        numbers, known = _Remembered(), np.zeros((0, len(model.languages)), np.float32)
        lettered = np.zeros(0, bool)  # a word of number signs only, such as a fraction, has no letter
        names = np.array(model.languages, object)

        def piece(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal numbers, known, lettered
            if len(numbers) > REMEMBERED:
                numbers, known, lettered = _Remembered(), known[:0], lettered[:0]
            found = []
            for text in batch.column(text_column).to_pylist():
                words = WORDS((text or "").lower())
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            if len(numbers) > len(known):
                fresh = [word for word, _ in zip(reversed(numbers), range(len(numbers) - len(known)))][::-1]
                known = np.concatenate([known, model.word_scores(fresh)])
                lettered = np.concatenate([lettered, [word.isalpha() or any(map(str.isalpha, word)) for word in fresh]])
            words = np.concatenate(found)
            of = np.repeat(np.arange(len(found)), [len(each) for each in found])[lettered[words]]
            sizes = np.bincount(of, minlength=len(found))
            labels = label_words(known[words[lettered[words]]], sizes)
            ends = np.cumsum(sizes)
            counts = np.bincount(of * len(names) + labels, minlength=len(sizes) * len(names)).reshape(len(sizes), -1)
            new = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (of[1:] != of[:-1])])[:len(labels)])
            spans = pa.StructArray.from_arrays([
                pa.array(names[labels[new]], pa.string()), pa.array(new - (ends - sizes)[of[new]], pa.int32()),
                pa.array(np.diff(np.append(new, len(labels))), pa.int32()),
            ], fields=list(span))
            offsets = np.searchsorted(new, np.concatenate([[0], ends]))
            return pa.RecordBatch.from_pydict({
                id_column: batch.column(id_column),
                "lang_pred": pa.array(np.where(sizes > 0, names[counts.argmax(1)], UNKNOWN), pa.string()),
                "score": pa.array(counts.max(1) / np.maximum(sizes, 1), pa.float64()),
                "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            })

        return piece

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, lang_pred string, score double, spans array<struct<lang:string,start:int,n_words:int>>"
    return map_pieces(docs.select(id_column, text_column), make, schema)
