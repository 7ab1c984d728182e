"""Cutting out long passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of 400 bytes that starts at another place
too, in the same document or another. The search has two steps.

First, every 400-byte string is known by its landmark, the 200-byte string in it
with the least hash. Neighbouring strings share theirs and form a run, so a text
has about one run in a hundred bytes. Runs of one landmark meet. A landmark that
occurs once settles its run: nothing there is repeated. If all runs of a landmark
agree in every byte, all their strings are repeated. Both cases together cover
unshared text and the inside of copies.

Second, in the runs that are left, around the ends of copies, every string is
hashed, and equal hashes meet. Hashes travel as packed arrays of values that are
unique in a few megabytes of text, so a passage in a third of all documents costs
each range no more than one value per such group. Equality always rests on two
independent hashes of together 126 bits.

What is cut depends on the text alone, so a row is known by its doc_id and its
text's hash. Rows equal in both are cut alike; a doc_id may be shared or missing.
Long texts are hashed in slices, so beyond the text itself memory does not grow
with a text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.text_arrays import BASE, INVERSE_BASE, blocks, mix, powers

PASSAGE_BYTES = 400
RANGE_BYTES = 8_000_000
SLICE_BYTES = 2_000_000
PRIMES = (2_147_483_647, 2_147_483_629)
PRIME_BASE = 1_000_003

ALONE, ALIKE, MIXED = 0, 1, 2

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def same_row(left: str, right: str) -> Column:
    """Whether the rows of two aliased tables have the same doc_id, or none, and the same text_hash."""
    return (F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id"))
            & (F.col(f"{left}.text_hash") == F.col(f"{right}.text_hash")))


@cache
def prime_powers(base: int, prime: int, at_least: int) -> np.ndarray:
    """base**0, base**1, ... modulo a prime below 2**31."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < at_least:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out


class Strings:
    """Hashes of any strings of one slice of text, from running sums over its bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.values = data.astype(np.uint64) + np.uint64(1)
        self.running = self.sums(self.values * powers(BASE, len(data)))

    @staticmethod
    def sums(terms: np.ndarray) -> np.ndarray:
        out = np.zeros(len(terms) + 1, dtype=np.uint64)
        np.cumsum(terms, out=out[1:])
        return out

    def every(self, length: int) -> np.ndarray:
        """A 64-bit hash of the string of ``length`` bytes from each place."""
        sums = self.running[length:] - self.running[:-length]
        return mix(sums * powers(INVERSE_BASE, len(self.running))[:len(sums)])

    def checks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A second hash, modulo two primes, of the bytes from each start to its end."""
        out = np.zeros(len(starts), dtype=np.uint64)
        for prime in PRIMES:
            size = 1 << len(self.values).bit_length()
            running = self.sums(self.values * prime_powers(PRIME_BASE, prime, size)[:len(self.values)] % np.uint64(prime))
            back = prime_powers(pow(PRIME_BASE, -1, prime), prime, size)
            out = out << np.uint64(31) | (running[ends] - running[starts]) % np.uint64(prime) * back[starts] % np.uint64(prime)
        return out ^ mix((ends - starts).astype(np.uint64))


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` neighbours."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = choose(out[:len(out) - step], out[step:])
        done += step
    return out


def group_ends(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbours that are equal in all keys."""
    change = np.flatnonzero(np.logical_or.reduce([one[1:] != one[:-1] for one in keys]))
    return np.concatenate([[0], change + 1]), np.concatenate([change, [len(keys[0]) - 1]])


def settle(entries: Entries, by_check: bool) -> tuple[Entries, np.ndarray]:
    """One entry with the joint state for each distinct key, and its index for every given entry.

    A key with a single entry keeps its state. With several it is ALIKE if their
    checks are equal and none is MIXED, otherwise MIXED. With ``by_check``, entries
    with different checks count as different keys.
    """
    keys, checks, states = entries
    if not len(keys):
        return entries, np.zeros(0, np.int64)
    order = np.lexsort((checks, keys))
    first, last = group_ends(keys[order], checks[order]) if by_check else group_ends(keys[order])
    low, high = checks[order[first]], checks[order[last]]
    joint = np.maximum(np.maximum.reduceat(states[order], first), np.where(last > first, ALIKE, ALONE))
    index = np.empty(len(keys), dtype=np.int64)
    index[order] = np.repeat(np.arange(len(first)), last - first + 1)
    return (keys[order[first]], low, np.where(low == high, joint, MIXED).astype(np.uint8)), index


def slices(data: np.ndarray, offsets: np.ndarray, passage: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First byte, bytes, and for each start whether its passage lies in one text, a slice at a time."""
    for begin in range(0, len(data) - passage + 1, SLICE_BYTES):
        part = data[begin:begin + SLICE_BYTES + passage - 1]
        whole = np.ones(len(part) - passage + 1, dtype=bool)
        for end in offsets[np.searchsorted(offsets, begin, side="right"):] - begin:
            if end - passage >= len(whole):
                break
            whole[max(end - passage + 1, 0):end] = False
        yield begin, part, whole


def landmark_runs(data: np.ndarray, offsets: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray, Entries]:
    """Runs of passages with one landmark: first start, end, and landmark, check and state of each."""
    half = passage // 2
    width = passage - half + 1
    found = [[np.zeros(0, kind)] for kind in (np.int64, np.int64, np.uint64, np.uint64, np.uint8)]
    for begin, part, whole in slices(data, offsets, passage):
        strings = Strings(part)
        hashes = strings.every(half)
        least = np.where(whole, sliding(hashes, width, np.minimum), np.uint64(0))
        first, last = group_ends(least)
        used = whole[first]
        first, last = first[used], last[used]
        # A run that holds its landmark twice may repeat itself.
        edge = np.zeros(width - 1, dtype=np.uint64)
        places = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
        twice = np.isin(least[first], hashes[places[1:]][hashes[places[1:]] == hashes[places[:-1]]])
        for values, new in zip(found, (first + begin, last + 1 + begin, mix(least[first]), strings.checks(first, last + passage),
                                       np.where(twice, MIXED, ALONE).astype(np.uint8)), strict=True):
            values.append(new)
    starts, ends, *entries = map(np.concatenate, found)
    return starts, ends, tuple(entries)


def passages_in(data: np.ndarray, offsets: np.ndarray, runs: np.ndarray, passage: int) -> tuple[np.ndarray, Entries]:
    """Every passage that starts in the given runs: its start, hash, check and state."""
    wanted = np.zeros(len(data), dtype=bool)
    for start, end in runs.reshape(-1, 2):
        wanted[start:end] = True
    found = [[np.zeros(0, kind)] for kind in (np.int64, np.uint64, np.uint64)]
    for begin, part, whole in slices(data, offsets, passage):
        starts = np.flatnonzero(wanted[begin:begin + len(whole)])
        if len(starts):
            strings = Strings(part)
            for values, new in zip(found, (starts + begin, strings.every(passage)[starts],
                                           strings.checks(starts, starts + passage)), strict=True):
                values.append(new)
    starts, keys, checks = map(np.concatenate, found)
    return starts, (keys, checks, np.zeros(len(keys), np.uint8))


PACKED = "number long, doc_ids array<long>, text_hashes array<long>, offsets array<long>, data binary"


def packed_row(number: int, doc_ids: pa.Array, text_hashes: pa.Array, offsets: np.ndarray, data: np.ndarray) -> list[pa.Array]:
    """Texts as one row, their bytes compressed because they move between machines."""
    return [pa.array([number]), pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())),
            pa.array([text_hashes.to_pylist()], pa.list_(pa.int64())), pa.array([offsets], pa.list_(pa.int64())),
            pa.array([pa.compress(np.ascontiguousarray(data), codec="zstd", asbytes=True)], pa.binary())]


def unpacked(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts in a packed row."""
    offsets = batch["offsets"][row].values.to_numpy()
    data = pa.decompress(batch["data"][row].as_buffer(), decompressed_size=int(offsets[-1]), codec="zstd")
    return np.frombuffer(data, np.uint8), offsets


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts into numbered rows of a few megabytes."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for block in blocks(batch["text"]):
            part = batch.slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays(packed_row(number, part["doc_id"], part["text_hash"], block.offsets, block.data),
                                             ["number", "doc_ids", "text_hashes", "offsets", "data"])
            number += 1


def range_starts(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The filled ones of ``ranges`` equal parts of the hash space, and where each begins in sorted keys."""
    return np.unique((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)


def meet(rows: DataFrame, find: Callable[[pa.RecordBatch, int], Entries], ranges: int, by_check: bool) -> DataFrame:
    """number and answers: the state of every distinct key of each row among the keys of all rows."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                entries, _ = settle(find(batch, row), by_check)
                filled, starts = range_starts(entries[0], ranges)
                ends = np.append(starts, len(entries[0]))[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled.astype(np.int64)), pa.array(np.full(len(filled), batch["number"][row].as_py(), np.int64)),
                     *[pa.array([values[start:end].tobytes() for start, end in zip(starts, ends, strict=True)], pa.binary())
                       for values in entries]],
                    ["range", "number", "keys", "checks", "states"])

    def answer(table: pa.Table) -> pa.Table:
        entries = tuple(np.concatenate([np.frombuffer(one.as_buffer(), kind) for one in table[name]])
                        for name, kind in (("keys", np.uint64), ("checks", np.uint64), ("states", np.uint8)))
        (_, _, joint), index = settle(entries, by_check)
        sizes = [len(one.as_buffer()) for one in table["states"]]
        ends = np.cumsum(sizes)
        return pa.table({"number": table["number"], "range": table["range"], "states": pa.array(
            [joint[index[end - size:end]].tobytes() for size, end in zip(sizes, ends, strict=True)], pa.binary())})

    return (rows.mapInArrow(send, "range long, number long, keys binary, checks binary, states binary")
            .groupBy("range").applyInArrow(answer, "number long, range long, states binary")
            .groupBy("number").agg(F.sort_array(F.collect_list(F.struct("range", "states"))).alias("answers")))


def answered(batch: pa.RecordBatch, row: int, entries: Entries, by_check: bool) -> np.ndarray:
    """The state of every entry of a row, from the answers to its distinct keys."""
    states = b"".join(one["states"] for one in batch["answers"][row].as_py() or [])
    return np.frombuffer(states, np.uint8)[settle(entries, by_check)[1]]


def repeated_passages(docs: DataFrame, passage: int = PASSAGE_BYTES) -> DataFrame:
    """The rows that hold repeated passages, as doc_id, text_hash (xxhash64), n_removed, n_spans and kept.

    Texts count as UTF-8 bytes; ``kept`` are the bytes outside every string of
    ``passage`` bytes that also starts elsewhere, and n_spans counts the runs
    taken out. All passages are judged on the texts as given. Missing and short
    texts have none. Every row is a text of its own, also if its doc_id is missing
    or another row has it too.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = total // RANGE_BYTES + 1
    texts = (docs.filter(F.octet_length("text") >= passage)
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"))
    packed = stored(texts.mapInArrow(pack, PACKED), "packed-texts")

    def landmarks_of(batch: pa.RecordBatch, row: int) -> Entries:
        return landmark_runs(*unpacked(batch, row), passage)[2]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, offsets = unpacked(batch, row)
                starts, ends, entries = landmark_runs(data, offsets, passage)
                states = answered(batch, row, entries, False)
                # Only texts with something left to do go on.
                text = np.searchsorted(offsets, starts, side="right") - 1
                held = np.zeros(len(offsets) - 1, dtype=bool)
                held[text[states > ALONE]] = True
                if not held.any():
                    continue
                sizes = np.diff(offsets)
                moved = np.concatenate([[0], np.cumsum(sizes * held)])
                runs = np.stack([starts, ends], axis=1) - (offsets[text] - moved[text])[:, None]
                rows = pa.array(np.flatnonzero(held))
                yield pa.RecordBatch.from_arrays(
                    [*packed_row(batch["number"][row].as_py(), batch["doc_ids"][row].values.take(rows),
                                 batch["text_hashes"][row].values.take(rows), np.concatenate([[0], np.cumsum(sizes[held])]),
                                 data[np.repeat(held, sizes)]),
                     *[pa.array([runs[states == state].ravel()], pa.list_(pa.int64())) for state in (ALIKE, MIXED)]],
                    ["number", "doc_ids", "text_hashes", "offsets", "data", "repeated", "open"])

    judged = stored(packed.join(meet(packed, landmarks_of, ranges, False), "number").select(*packed.columns, "answers")
                    .mapInArrow(judge, f"{PACKED}, repeated array<long>, open array<long>"), "judged-texts")

    def open_passages(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, Entries]:
        return passages_in(*unpacked(batch, row), batch["open"][row].values.to_numpy(), passage)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, offsets = unpacked(batch, row)
                starts, entries = open_passages(batch, row)
                starts = starts[answered(batch, row, entries, True) == ALIKE]
                first, last = batch["repeated"][row].values.to_numpy().reshape(-1, 2).T
                gone = np.zeros(len(data), dtype=bool)
                for start, end in zip(first, last, strict=True):
                    gone[start:end + passage - 1] = True
                if len(starts):
                    breaks = np.flatnonzero(np.diff(starts) > 1)
                    for start, end in zip(starts[np.concatenate([[0], breaks + 1])],
                                          starts[np.concatenate([breaks, [len(starts) - 1]])], strict=True):
                        gone[start:end + passage] = True
                rows = []
                for doc_id, text_hash, start, end in zip(batch["doc_ids"][row].as_py(), batch["text_hashes"][row].as_py(),
                                                         offsets[:-1], offsets[1:], strict=True):
                    own = gone[start:end]
                    rows.append((doc_id, text_hash, int(np.count_nonzero(own)),
                                 int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])), data[start:end][~own].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(
                        zip(*rows, strict=True), (*[pa.int64()] * 4, pa.binary()), strict=True)],
                    ["doc_id", "text_hash", "n_removed", "n_spans", "kept"])

    answers = meet(judged, lambda batch, row: open_passages(batch, row)[1], ranges, True)
    return (judged.join(answers, "number", "left").select(*judged.columns, "answers")
            .mapInArrow(cut, "doc_id long, text_hash long, n_removed long, n_spans long, kept binary").filter("n_removed > 0"))
