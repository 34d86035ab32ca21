"""Benchmark decontamination: passages of training texts that repeat test items.

Test items form a BM25 index in blocks, and every passage of every text is a query
against it. As in block-max WAND, a passage meets a block only if an upper bound of
its score there can reach the threshold: the rare words it shares with the block at
their highest weight in the block, plus all that common words could add. Blocks that
fall short are skipped; in the others each item is scored. What passes is verified:
enough of the question's and of the answer's word runs must occur in the passage.

Scores are shares of the item's own score, from 0 to 1, so one threshold serves short
and long items. Items of similar length share an index, whose passages are as long as
they need; words weigh by their use in all items. Null or blank texts and items match nothing. Items without an answer
are verified by the question alone. Repeated rows are each reported.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_pieces
from strata.llm.native import lower_ascii
from strata.workspace import materialize

K1, B = 1.2, 0.75
RUN = 3  # words in a run compared by the verification
BLOCK = 8  # items in a block of the index
INDEX_CHARACTERS = 32 << 20  # largest part of the items held by a task

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what parts words in lower case, as ``words_of`` does
_ASCII = bytes(32 if not (c >= 128 or chr(c).isalnum()) else ord(chr(c).lower()) if c < 128 else c for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, parted by anything but ASCII letters, digits and other characters."""
    return (text or "").encode().translate(_ASCII).split()


def _runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + RUN]) for i in range(max(len(words) - RUN, 0) + 1)} if words else set()


@dataclass(frozen=True)
class Match:
    """A test item found in a text, at the passage that begins with word ``start``."""

    item: int
    start: int
    score: float
    question: float
    answer: float


@dataclass(frozen=True)
class WordUse:
    """The number of all test items, their mean length in words, and how many of them hold each word."""

    items: int
    mean: float
    seen: dict[bytes, int]


class ItemIndex:
    """BM25 weights of test items of at most ``stride`` words, with block maxima of rare words.

    An item is its id and the words of its question and of its answer.
    """

    def __init__(self, items: list[tuple[int, list[bytes], list[bytes]]], stride: int, use: WordUse, threshold: float, overlap: float):
        self.items, self.stride, self.threshold, self.overlap = items, stride, threshold, overlap
        self.runs = [(_runs(question), _runs(answer)) for _, question, answer in self.items]
        counts = [Counter(question + answer) for _, question, answer in self.items]
        sizes = [sum(count.values()) for count in counts]
        self.weights: list[dict[bytes, float]] = []
        highest: dict[bytes, dict[int, float]] = defaultdict(dict)
        blocks = -(-len(counts) // BLOCK)
        self.common = np.zeros(blocks)
        for number, (count, size) in enumerate(zip(counts, sizes)):
            weights = {
                word: math.log(1 + (use.items - use.seen[word] + 0.5) / (use.seen[word] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * size / use.mean)) for word, n in count.items()
            }
            whole = sum(weights.values())
            weights = {word: weight / whole for word, weight in weights.items()}
            self.weights.append(weights)
            # The lightest words that can't reach half the threshold together need no posting.
            light = 0.0
            for word, weight in sorted(weights.items(), key=lambda x: (x[1], -len(x[0]), x[0])):
                if light + weight < threshold / 2:
                    light += weight
                else:
                    at = highest[word]
                    at[number // BLOCK] = max(weight, at.get(number // BLOCK, 0.0))
            self.common[number // BLOCK] = max(self.common[number // BLOCK], light)
        self.terms = {word: i for i, word in enumerate(highest, 1)}
        postings = [sorted(at.items()) for at in highest.values()]
        self.first = np.concatenate([[0, 0], np.cumsum([len(each) for each in postings], dtype=np.int64)])
        self.blocks = np.array([block for each in postings for block, _ in each], np.int64)
        self.maxima = np.array([weight for each in postings for _, weight in each])

    def candidates(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Passages and blocks whose bound reaches the threshold. A passage is two strides of words long."""
        terms = np.fromiter(map(self.terms.get, words, repeat(0)), np.int64, len(words))
        at = np.flatnonzero(terms)
        if not len(at):
            return []
        # Each word lies in the passage that begins in its stride and in the one before; each term counts once.
        stride = at // self.stride
        pairs = np.unique(np.concatenate([stride, stride[stride > 0] - 1]) * len(self.first)
                          + np.concatenate([terms[at], terms[at][stride > 0]]))
        passage, term = np.divmod(pairs, len(self.first))
        sizes = self.first[term + 1] - self.first[term]
        posting = np.repeat(self.first[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        places, of = np.unique(np.repeat(passage, sizes) * len(self.common) + self.blocks[posting], return_inverse=True)
        passage, block = np.divmod(places, len(self.common))
        bound = np.bincount(of, self.maxima[posting]) + self.common[block]
        return [(int(p), int(b)) for p, b in zip(passage[bound >= self.threshold], block[bound >= self.threshold])]

    def search(self, words: list[bytes]) -> list[Match]:
        """The best passage of each item that a text of these words repeats."""
        best: dict[int, Match] = {}
        held, present, runs = -1, set(), None
        for passage, block in self.candidates(words):
            start = passage * self.stride
            if passage != held:
                held, runs = passage, None
                present = set(words[start:start + 2 * self.stride])
            for number in range(block * BLOCK, min((block + 1) * BLOCK, len(self.items))):
                score = sum(weight for word, weight in self.weights[number].items() if word in present)
                if score < self.threshold:
                    continue
                runs = runs if runs is not None else _all_runs(words[start:start + 2 * self.stride])
                question, answer = (len(part & runs) / len(part) if part else 1.0 for part in self.runs[number])
                if min(question, answer) >= self.overlap and (number not in best or score > best[number].score):
                    best[number] = Match(self.items[number][0], start, score, question, answer)
        return list(best.values())


def _all_runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Runs of a passage, with the shorter ones that very short items consist of."""
    return {tuple(words[i:i + n]) for n in range(1, RUN + 1) for i in range(len(words) - n + 1)}


def index_items(items: list[tuple[int, str | None, str | None]], use: WordUse, threshold: float, overlap: float) -> list[ItemIndex]:
    """An index for each range of item lengths, up to 32 words and from each power of two to the next."""
    by_length = defaultdict(list)
    for name, *texts in items:
        question, answer = map(words_of, texts)
        if size := len(question) + len(answer):
            by_length[max(32, 1 << (size - 1).bit_length())].append((name, question, answer))
    return [ItemIndex(alike, stride, use, threshold, overlap) for stride, alike in sorted(by_length.items())]


def find_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.5,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for each text and test item that it repeats: ids, passage start in words, score and overlaps.

    ``items`` has item_id, question and answer (null where there is none). All texts are
    searched for one bounded part of the items after another.
    """
    whole = F.concat_ws(" ", "question", "answer")
    words = F.filter(F.split(lower_ascii(whole), SEPARATORS), lambda word: word != "")
    sizes = items.select(F.length(whole).alias("characters"), F.size(words).alias("words"))
    size, count, mean = sizes.agg(F.sum("characters"), F.count_if(F.col("words") > 0), F.avg(F.nullif("words", F.lit(0)))).first()
    parts = -(-(size or 0) // INDEX_CHARACTERS) or 1
    part_of = F.pmod(F.xxhash64("item_id", "question"), F.lit(parts))
    used = items.select(part_of.alias("part"), F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("seen"), F.collect_set("part").alias("parts")
    )
    used = materialize(used)
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, item_id bigint, start bigint, score double, question_overlap double, answer_overlap double"
    found = None
    for part in range(parts):
        chosen = items.where(part_of == part)
        rows = chosen.select(F.col("item_id").cast("bigint"), "question", "answer").orderBy("item_id", "question").collect()
        # The words of this part of the items, with their use in all parts.
        seen = {word.encode(): n for word, n in used.where(F.array_contains("parts", part)).select("word", "seen").collect()}
        indexes = index_items([tuple(row) for row in rows], WordUse(count, mean or 0.0, seen), threshold, overlap)

        def make(indexes: list[ItemIndex] = indexes):
            def piece(batch: pa.RecordBatch) -> pa.RecordBatch:
                texts = enumerate(batch.column(text_column).to_pylist())
                rows = [(i, match) for i, text in texts for words in [words_of(text)] for index in indexes for match in index.search(words)]
                column = lambda name, kind: pa.array([getattr(match, name) for _, match in rows], kind)
                return pa.RecordBatch.from_arrays([
                    batch.column(id_column).take(pa.array([i for i, _ in rows], pa.int64())), column("item", pa.int64()),
                    column("start", pa.int64()), *[column(name, pa.float64()) for name in ("score", "question", "answer")],
                ], [id_column, "item_id", "start", "score", "question_overlap", "answer_overlap"])

            return piece

        matches = map_pieces(docs.select(id_column, text_column), make, schema)
        found = matches if found is None else found.unionAll(matches)
    return found
