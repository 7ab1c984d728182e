"""Groups of near-duplicate documents by the Jaccard similarity of word shingles.

Each document keeps the smallest hashes of its shingles (a bottom-k sketch from
one hash function). Inverted lists of the retained values bring documents that
share some together. The union of two sketches estimates their similarity and
rules out most pairs; the others are compared on their full shingle sets.

Large groups are not expanded into pairs. Equal shingle sets are one class from
the start. Each list first compares its members with a few of its own, the most
typical one among them, which joins most of a large group. After that, only
members outside the list's main group are compared with the rest of the list, in
blocks of full shingle sets; only links that join two groups leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.tables import stored
from vitrine.llm.text_arrays import Block, blocks, mix, shingle_hashes, sums_between

SHINGLE_WORDS = 5
PERCENT_ALIKE = 75
SKETCH_SIZE = 32
# Shared values that two sketches have at a similarity of 0.75, but for one pair in millions.
SHARED_AT_LEAST = 11
PIVOTS = 3
BLOCK_ROWS = 250
BLOCK_SHINGLES = 400_000
BITS_PER_SHINGLE = 8


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and their bounds per text."""
    hashes, bounds = shingle_hashes(*block.lowered().word_hashes(), SHINGLE_WORDS)
    text = np.repeat(np.arange(block.rows), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(block.rows + 1))


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two checksums of the whole shingle set, and the sketch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                hashes, bounds = shingle_sets(block)
                sizes = np.diff(bounds)
                sums = [sums_between(mix(hashes + np.uint64(salt)).view(np.int64) >> 12, bounds) for salt in (1, 2)]
                held = np.minimum(sizes, SKETCH_SIZE)
                ends = np.concatenate([[0], np.cumsum(held)])
                at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], held)
                # Halving keeps the order when the hashes become signed.
                values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array((hashes[at] >> np.uint64(1)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][block.first:block.first + block.rows], pa.array(sizes), *map(pa.array, sums), values],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, sketch array<long>")


def rare_values(classes: DataFrame) -> DataFrame:
    """The inverted lists: value and class, for the values of each sketch that fewest others have.

    Column typical is greatest for the class whose whole sketch is the most common.

    Two sketches with enough values in common still share one when each leaves
    out that many less one, so common passages need no lists.
    """
    values = classes.select("class", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("seen")).filter("seen > 1")
    needed = F.least(F.lit(SHARED_AT_LEAST), F.ceil(F.col("n_shingles") * PERCENT_ALIKE / 100)).cast("int")
    # Values that no other sketch has come first and take their places.
    places = F.col("held") - needed + 1 - (F.col("held") - F.size("found"))
    found = (values.join(shared, "value").groupBy("class")
             .agg(F.array_sort(F.collect_list(F.struct("seen", "value"))).alias("found")))
    return (found.join(classes.select("class", "n_shingles", F.size("sketch").alias("held")), "class")
            .filter(places > 0)
            .select("class", "n_shingles", F.explode(F.slice("found", F.lit(1), places)).alias("one"), (F.aggregate(
                "found", F.lit(0.0), lambda total, one: total + F.log2(one["seen"])) / F.col("held")).alias("typical"))
            .select("one.value", "class", "n_shingles", "typical"))


def may_be_alike(left: Column, right: Column) -> Column:
    """Whether the sketches of two sets leave room for enough similarity.

    Of the smallest values of both sketches together, the share that both have
    estimates the similarity; five standard deviations below are allowed.
    """
    least = F.slice(F.array_sort(F.array_union(left, right)), 1, SKETCH_SIZE)
    size, share = F.size(least), PERCENT_ALIKE / 100
    both = F.size(F.array_intersect(F.array_intersect(left, right), least))
    return both >= size * share - 5 * F.sqrt(size * (share * (1 - share)))


def full_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """class, shingles (its sorted distinct shingle hashes, eight bytes each) and their bitmap."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                hashes, bounds = shingle_sets(block)
                sets = [hashes[start:end] for start, end in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["class"][block.first:block.first + block.rows], pa.array([one.tobytes() for one in sets], pa.binary()),
                     pa.array([bitmap(one) for one in sets], pa.binary())], ["class", "shingles", "bits"])

    texts = docs.select(F.col("doc_id").cast("long").alias("class"), "text").join(classes, "class", "left_semi")
    return texts.mapInArrow(collect, "class long, shingles binary, bits binary").dropDuplicates(["class"])


def alike(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough."""
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= PERCENT_ALIKE * (len(left) + len(right) - shared)


def by_width(sets: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bitmaps of the sets, one bit per shingle by its hash, stacked by their width: (rows, bitmaps)."""
    widths = np.array([max(64, 1 << int(BITS_PER_SHINGLE * len(one) - 1).bit_length()) for one in sets])
    stacks = []
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        bits = np.zeros((len(rows), width), dtype=bool)
        for row, at in enumerate(rows):
            bits[row, sets[at] & np.uint64(width - 1)] = True
        stacks.append((rows, np.packbits(bits, axis=1).view(np.uint64)))
    return stacks


def may_overlap(left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Which pairs of two stacks of bitmaps leave room for enough similarity; no alike pair is ruled out.

    A bit that only one of two sets has stands for a shingle that the other lacks.
    """
    width = min(left.shape[1], right.shape[1])
    # The wider bitmaps are folded: their bits follow the low end of the hash.
    left, right = (np.bitwise_or.reduce(bits.reshape(len(bits), -1, width), axis=1) for bits in (left, right))
    both = np.stack([np.bitwise_count(row & right).sum(axis=1, dtype=np.int64) for row in left])
    ones = [np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in (left, right)]
    shared = np.minimum((left_sizes - ones[0])[:, None], (right_sizes - ones[1])[None, :]) + both
    return shared * (100 + PERCENT_ALIKE) >= (left_sizes[:, None] + right_sizes[None, :]) * PERCENT_ALIKE


def bitmap(hashes: np.ndarray) -> bytes:
    """One bit per shingle by the low end of its hash, at least ``BITS_PER_SHINGLE`` bits for each."""
    bits = np.zeros(max(64, 1 << int(BITS_PER_SHINGLE * len(hashes) - 1).bit_length()), dtype=bool)
    bits[hashes & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def with_partners(members: DataFrame) -> DataFrame:
    """value and class of the members that may be alike to one of another group in their list.

    Most members only share a passage. Their bitmaps tell so, and their full sets, ten times
    as large, need not travel. ``members`` has value, class, group, n_shingles and bits.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows = batch["rows"][row].values
                ids, groups, sizes = (rows.field(name).to_numpy() for name in ("class", "group", "n_shingles"))
                bits = [np.frombuffer(one.as_buffer(), np.uint64) for one in rows.field("bits")]
                widths = np.array([len(one) for one in bits])
                stacks = [(at, np.stack([bits[i] for i in at])) for width in np.unique(widths) for at in [np.flatnonzero(widths == width)]]
                found = np.zeros(len(ids), dtype=bool)
                for one, left in stacks:
                    for two, right in stacks:
                        near = may_overlap(left, sizes[one], right, sizes[two]) & (groups[one][:, None] != groups[two][None, :])
                        found[one] |= near.any(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(found.sum(), batch["value"][row].as_py(), dtype=np.int64)), pa.array(ids[found])], ["value", "class"])

    return (members.groupBy("value").agg(F.collect_list(F.struct("class", "group", "n_shingles", "bits")).alias("rows"))
            .mapInArrow(find, "value long, class long"))


def joining_links(sides: list[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]) -> list[tuple[int, int]]:
    """Links between two blocks that join their groups, each confirmed on the full sets.

    A side has ids, groups and sets. Once two groups are joined, no other pair of them is
    looked at, so there are fewer links than members, however many pairs are alike.
    """
    (ids, groups, sets), (other_ids, other_groups, other_sets) = sides
    names, joined = np.unique(np.concatenate([groups, other_groups]), return_inverse=True)
    groups, other_groups = joined[:len(ids)], joined[len(ids):]
    root = np.arange(len(names))
    sizes, other_sizes = (np.array([len(one) for one in some]) for some in (sets, other_sets))
    links = []
    for rows, bits in by_width(sets):
        for other_rows, other_bits in by_width(other_sets):
            one, two = np.nonzero(may_overlap(bits, sizes[rows], other_bits, other_sizes[other_rows]))
            one, two = rows[one], other_rows[two]
            while len(one):
                apart = root[groups[one]] != root[other_groups[two]]
                one, two = one[apart], two[apart]
                for tried, (i, j) in enumerate(zip(one, two, strict=True), 1):
                    if alike(sets[i], other_sets[j]):
                        links.append((int(ids[i]), int(other_ids[j])))
                        root[root == root[other_groups[j]]] = root[groups[i]]
                        break
                else:
                    break
                one, two = one[tried:], two[tried:]
    return links


def links_in_blocks(members: DataFrame) -> DataFrame:
    """Links (a, b) that join the groups of each list, but for those within its main group.

    ``members`` has value, blocks (how many the list is cut into), class, group, main and shingles.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for name in ("block", "other") if batch["other"][row].is_valid else ("block", "block"):
                    rows = batch[name][row].values
                    sides.append((rows.field("class").to_numpy(), rows.field("group").to_numpy(),
                                  [np.frombuffer(one.as_buffer(), np.uint64) for one in rows.field("shingles")]))
                links = joining_links(sides)
                yield pa.RecordBatch.from_arrays([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], ["a", "b"])

    part = F.pmod(F.xxhash64("class"), "blocks").alias("part")
    rows = F.collect_list(F.struct("class", "group", "shingles"))
    every = members.groupBy("value", part).agg(rows.alias("block"))
    # A list of one block meets itself.
    outside = members.filter("blocks > 1 and group <> main").groupBy("value", part).agg(rows.alias("other")).drop("part")
    return every.join(outside, "value", "left").select("block", "other").mapInArrow(compare, "a long, b long").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                sets = [[hashes[start:end] for block in blocks(part[name]) for hashes, bounds in [shingle_sets(block)]
                         for start, end in zip(bounds[:-1], bounds[1:], strict=True)] for name in ("text", "other_text")]
                same = [alike(left, right) for left, right in zip(*sets, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("a"), "text")
    others = texts.select(F.col("a").alias("b"), F.col("text").alias("other_text"))
    return pairs.join(texts, "a").join(others, "b").mapInArrow(compare, "a long, b long")


def class_links(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between classes that give the same components as all links would."""
    lists = stored(rare_values(classes), "lists")
    sketch_of = classes.select(F.col("class").alias("of"), F.transform(
        "sketch", lambda value: F.shiftright(value, 32).cast("int")).alias("small"))
    pivots = lists.groupBy("value").agg(*[
        F.min_by("class", F.xxhash64("value", "class", F.lit(turn))).alias(f"pivot_{turn}") for turn in range(1, PIVOTS)],
        F.max_by("class", F.struct("typical", "class")).alias("pivot_0"))
    near = (lists.join(pivots, "value")
            .select("class", F.explode(F.array_distinct(F.array(*[f"pivot_{turn}" for turn in range(PIVOTS)]))).alias("pivot"))
            .filter("class <> pivot").distinct())
    both = F.size(F.array_intersect("small", "other"))
    # The likeliest link of each class is enough here: other links of its group are found below if still needed.
    best = (near.join(sketch_of, F.col("class") == F.col("of")).drop("of")
            .join(sketch_of.withColumnRenamed("small", "other"), F.col("pivot") == F.col("of"))
            .filter(may_be_alike(F.col("small"), F.col("other")))
            .groupBy("class").agg(F.max_by("pivot", F.struct(both, "pivot")).alias("pivot")))
    links = stored(confirmed(best.select(F.col("class").alias("a"), F.col("pivot").alias("b")), docs), "links")

    groups = connected_components(links)
    grouped = (lists.join(groups, F.col("class") == F.col("node"), "left")
               .select("value", "class", "n_shingles", F.coalesce("component", "class").alias("group")))
    marks = [F.bit_xor(F.xxhash64("class", F.lit(salt))).alias(f"mark_{salt}") for salt in (1, 2)]
    sizes = grouped.groupBy("value", "group").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"), *marks)
    # Blocks are limited in rows and in bytes.
    parts = F.ceil(F.greatest(F.sum("size") / BLOCK_ROWS, F.sum("shingles") / BLOCK_SHINGLES))
    # Texts that are alike share many values. Lists with the same members are compared once.
    main = (sizes.groupBy("value").agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.count("*").alias("groups"),
                                       parts.alias("blocks"), *[F.bit_xor(f"mark_{salt}").alias(f"mark_{salt}") for salt in (1, 2)])
            .filter("groups > 1").groupBy("mark_1", "mark_2")
            .agg(F.min(F.struct("value", "main", "blocks")).alias("one")).select("one.*"))
    members = stored(grouped.join(main, "value"), "members")
    sets = stored(full_sets(docs, members.select("class").distinct()), "sets")
    # Lists of one block are thinned out first; longer ones mostly hold one large group.
    near = with_partners(members.filter("blocks = 1").join(sets.select("class", "bits"), "class"))
    members = members.join(near, ["value", "class"], "left_semi").union(members.filter("blocks > 1").select("value", "class", *[
        name for name in members.columns if name not in ("value", "class")]))
    return links.union(links_in_blocks(members.join(sets.select("class", "shingles"), "class")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Words are compared with A-Z in lower case; a document's set holds its runs
    of five words, or all its words if it has fewer. Documents are linked when
    their sets are at least 75 % alike; component_id is the smallest doc_id
    reachable over links, and that document is kept. Documents without words or
    text have no shingles and are linked with nothing, rows without a doc_id
    likewise. Rows that share a doc_id should not differ in text.
    """
    found = stored(sketches(docs), "sketches")
    key = ["n_shingles", "sum_a", "sum_b"]
    classes = stored(found.filter("n_shingles > 0 and doc_id is not null").groupBy(*key)
                     .agg(F.min(F.struct("doc_id", "sketch")).alias("one"))
                     .select(*key, F.col("one.doc_id").alias("class"), F.col("one.sketch").alias("sketch")), "classes")
    groups = connected_components(class_links(classes, docs))
    named = (classes.join(groups, F.col("class") == F.col("node"), "left")
             .select(*key, F.coalesce("component", "class").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (found.drop("sketch").join(named, key, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
