"""Toxic sentences learned from labels of whole documents.

A document is toxic if any of its sentences is: with sentence chances p the
document's is 1 - (1 - p1)(1 - p2)... (a noisy or). Its gradient reaches the
sentences, so words that mark toxic sentences are learned although only
documents have labels, and scoring tells which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import Block, blocks

# Letters of any alphabet make words; all other ASCII characters lie between them.
NO_LETTER = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])
SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[list(b".!?\n")] = True
STEM_BYTES = (4, 5, 6)


def sentences_of(block: Block, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sentence of the word at each start, and each text's first sentence (plus the total).

    Sentences end after a full stop, exclamation or question mark or line end,
    and with their text; one without words is empty.
    """
    closed = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum(SENTENCE_END[block.data], out=closed[1:])
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    # One more sentence per text, for what follows its last end mark.
    return closed[starts] + text, closed[block.offsets] + np.arange(block.rows + 1)


def word_clues(block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every lower-case word and of its beginnings, and the word each belongs to.

    Beginnings stand for words that share a stem but not their ending.
    """
    lowered, words = block.lowered(), np.arange(len(starts))
    longer = [words, *(np.flatnonzero(ends - starts > size) for size in STEM_BYTES)]
    stops = [ends, *(starts[held] + size for held, size in zip(longer[1:], STEM_BYTES, strict=True))]
    owner = np.concatenate(longer)
    return lowered.hashes_of(starts[owner], np.concatenate(stops)), owner


@dataclass
class ToxicityModel:
    """Weights of known words (sorted by hash) and the bias of a sentence."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_logits(self, hashes: np.ndarray, sentences: np.ndarray, count: int) -> np.ndarray:
        if not len(self.words):
            return np.full(count, self.bias)
        # Few words have a weight: a small table of hash ends rules out most others at once.
        table = np.zeros(1 << 16, dtype=bool)
        table[self.words & np.uint64(0xFFFF)] = True
        likely = np.flatnonzero(table[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.words, hashes[likely]), len(self.words) - 1)
        known = self.words[at] == hashes[likely]
        return self.bias + np.bincount(sentences[likely][known], self.weights[at[known]], minlength=count)


def noisy_or(logits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Chance that any sentence from each bound to the next is toxic."""
    clear = np.concatenate([[0.0], np.cumsum(np.logaddexp(0, logits))])
    return -np.expm1(clear[bounds[:-1]] - clear[bounds[1:]])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = 12_000, most_words: int = 2_000,
                 rounds: int = 200, rate: float = 0.1, penalty: float = 2e-4, seed: int = 5) -> ToxicityModel:
    """Fit on at most ``most_documents`` labelled documents, a fixed random choice.

    ``labels`` has doc_id and label (0 or 1; others are left out). Only the
    ``most_words`` words that lean most towards toxic documents get a weight.
    Without labelled documents of both kinds every score is the share of toxic
    labels.
    """
    chosen = (labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label")
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most_documents))

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most most_documents rows
              .select(F.col("label").cast("long").alias("label"), "text"))
    kinds = sample.agg(F.count("*"), F.sum("label")).first()
    share = (kinds[1] or 0) / kinds[0] if kinds[0] else 0.5
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    words = leaning_words(sample, share, most_words)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                starts, ends, _ = block.words(NO_LETTER)
                sentences, firsts = sentences_of(block, starts)
                hashes, owner = word_clues(block, starts, ends)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = words[at] == hashes if len(words) else np.zeros(len(hashes), dtype=bool)
                # Each clue once per sentence, in the order of the sentences.
                pairs = np.unique(sentences[owner[known]] * len(words) + at[known])
                place, clue = pairs // max(len(words), 1), pairs % max(len(words), 1)
                cuts = np.searchsorted(place, firsts)
                yield pa.RecordBatch.from_arrays(
                    [batch["label"][block.first:block.first + block.rows], pa.array(np.diff(firsts)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(clue.astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(
                         (place - np.repeat(firsts[:-1], np.diff(cuts))).astype(np.int32)))],
                    ["label", "sentences", "clues", "places"])

    rows = sample.mapInArrow(describe, "label long, sentences long, clues array<int>, places array<int>").toArrow()
    label = rows["label"].to_numpy().astype(float)
    bounds = np.concatenate([[0], np.cumsum(rows["sentences"].to_numpy())])
    clues, places = (rows[name].combine_chunks() for name in ("clues", "places"))
    hashes = clues.flatten().to_numpy()
    places = places.flatten().to_numpy() + np.repeat(bounds[:-1], np.asarray(clues.value_lengths()))

    # Adam on the mean log loss of the documents.
    values = np.concatenate([np.zeros(len(words)), [bias - np.log(max(np.diff(bounds).mean(), 1))]])
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        logits = values[-1] + np.bincount(places, values[hashes], minlength=bounds[-1])
        chance = np.clip(noisy_or(logits, bounds), 1e-9, 1 - 1e-9)
        # d loss / d logit of a sentence: p * (1 - y / P).
        pull = np.repeat(1 - label / chance, np.diff(bounds)) / (1 + np.exp(-logits)) / len(label)
        slope = np.concatenate([np.bincount(hashes, pull[places], minlength=len(words)), [pull.sum()]])
        slope[:-1] += penalty * np.sign(values[:-1])
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        values -= rate * speed / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        np.maximum(values[:-1], 0, out=values[:-1])
    used = values[:-1] > 0.1
    return ToxicityModel(words[used], values[:-1][used], float(values[-1]))


def leaning_words(sample: DataFrame, share: float, most: int) -> np.ndarray:
    """Hashes of the clues that lean most towards toxic documents, in order.

    They are at least three times as common there as in clean documents, and
    more than three standard deviations above chance.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.asarray(batch["label"])
            for block in blocks(batch["text"]):
                starts, ends, _ = block.words(NO_LETTER)
                hashes, owner = word_clues(block, starts, ends)
                text = np.searchsorted(block.offsets, starts[owner], side="right") - 1
                clues, index = np.unique(hashes, return_inverse=True)
                pairs = np.unique(index * block.rows + text)
                toxic = labels[block.first + pairs % block.rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(clues.view(np.int64)), pa.array(np.bincount(pairs // block.rows, minlength=len(clues))),
                     pa.array(np.bincount(pairs // block.rows, toxic, minlength=len(clues)).astype(np.int64))],
                    ["clue", "seen", "bad"])

    expected = F.col("seen") * share
    lean = (F.col("bad") - expected) / F.sqrt(expected * (1 - share) + 1)
    rows = (sample.mapInArrow(count, "clue long, seen long, bad long").groupBy("clue")
            .agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
            .filter((F.col("bad") >= 3) & (F.col("bad") * (1 - share) >= 3 * share * (F.col("seen") - F.col("bad"))) & (lean > 3))
            .orderBy(lean.desc(), "clue").limit(most).select("clue").toPandas())
    return np.sort(rows["clue"].to_numpy(dtype=np.int64).view(np.uint64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, offends: float = 0.5) -> DataFrame:
    """doc_id, score and offending sentences of every whole text.

    ``offending`` lists sentences with a chance of at least ``offends``: number
    in the text, first and last byte (exclusive) of their words, and chance. A
    missing text counts as empty, an empty text as one sentence without words.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                starts, ends, _ = block.words(NO_LETTER)
                sentences, firsts = sentences_of(block, starts)
                hashes, owner = word_clues(block, starts, ends)
                logits = model.sentence_logits(hashes, sentences[owner], firsts[-1])
                bad = np.flatnonzero(logits >= np.log(offends / (1 - offends)))
                text = np.searchsorted(firsts, bad, side="right") - 1
                first, last = np.searchsorted(sentences, bad), np.searchsorted(sentences, bad, side="right") - 1
                held = first <= last
                bad, text, first, last = bad[held], text[held], first[held], last[held]
                found = pa.StructArray.from_arrays(
                    [pa.array(bad - firsts[text]), pa.array(starts[first] - block.offsets[text]),
                     pa.array(ends[last] - block.offsets[text]), pa.array(1 / (1 + np.exp(-logits[bad])))],
                    ["sentence", "start", "end", "chance"])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(block.rows + 1)), pa.int32()), found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][block.first:block.first + block.rows],
                     pa.array(np.clip(noisy_or(logits, firsts), 0, 1)), lists], ["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, "
               "offending array<struct<sentence:long,start:long,end:long,chance:double>>")
