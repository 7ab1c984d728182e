"""Every text operator against plain Python, on small invented rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import id_files, jobs, line_dedup, mixing, packing, quality_classifier, repetition, spot_signatures, toxicity
from vitrine.llm import repeated_passages as passages
from vitrine.llm.components import connected_components
from vitrine.llm.near_duplicates import near_duplicate_groups
from vitrine.llm.repeated_passages import repeated_passages
from vitrine.llm.tokens import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, size int"
BLANKS = " \t\n\v\f\r"


def prose(seed: int, words: int) -> str:
    """Invented words with common ones between them, in lines of twelve."""
    chosen = random.Random(seed)
    made = [chosen.choice(["the", "of", "and"]) if chosen.random() < 0.3 else
            "".join(chosen.choice("bcdfglmnprst") + chosen.choice("aeiou") for _ in range(3)) for _ in range(words)]
    return "\n".join(" ".join(made[at:at + 12]) for at in range(0, words, 12))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 150)
    changed = base.split(" ")
    changed[40] = "changed"
    return {0: None, 1: "", 2: " \n\t ", 3: "word", 4: base, 5: base, 6: " ".join(changed), 7: prose(2, 90),
            8: "a" * 3000, 9: prose(3, 4000), 10: "é ñ 漢字   x\r\ny", 11: prose(4, 60) + "\n" + base,
            12: "one two three four five six seven eight nine\n" * 30,
            13: "a special <|endoftext|> token, another<|endoftext|>\n end"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(key, text, None, f"s{key % 3}" if key % 4 else None, 1)
                                  for key, text in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return {key: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
            for key, text in texts.items()}


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_id_files_give_every_id_back(spark, docs, ids, tmp_path):
    found = {row.doc_id: row for row in id_files.round_trip(docs, vocabulary_path(), str(tmp_path / "ids")).collect()}
    start = 0
    for key, expected in ids.items():
        assert bytes(found[key].ids) == expected.tobytes() and found[key].start == start
        start += len(expected)


def test_packed_ranks_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], dtype=np.uint32)
    assert (id_files.unpack_ranks(*id_files.pack_ranks(ranks), len(ranks)) == ranks).all()


def test_pieces_are_powers_of_two_and_cover_each_document_once(docs, ids):
    rows = packing.pack_documents(docs, vocabulary_path(), 64).collect()
    assert sorted(row.sequence_id for row in rows) == list(range(len(rows)))
    for key, expected in ids.items():
        own = sorted((row for row in rows if row.doc_id == key), key=lambda row: row.start)
        assert b"".join(bytes(row.ids) for row in own) == expected.tobytes()
        assert all(row.length & (row.length - 1) == 0 and row.length <= 64 for row in own)
        assert all(row.ids_crc32 == zlib.crc32(bytes(row.ids)) for row in own)


def test_mix_takes_each_target_to_the_word(docs, texts):
    rows = mixing.mix_sources(docs, carry=("doc_id", "source")).collect()
    assert {row.doc.doc_id: row["size"] for row in rows} == {key: len(words_of(text)) for key, text in texts.items()}
    taken, targets = Counter(), {}
    for row in rows:
        taken[row.doc.source] += row.taken
        targets[row.doc.source] = row.target
        assert row.taken <= 3 * row["size"] and row.target <= 3 * row.source_size
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert all(abs(taken[source] - target) <= 0.5 for source, target in targets.items())


def test_mixed_documents_hold_the_words_taken(docs):
    taken = sum(row.taken for row in mixing.mix_sources(docs).collect())
    mixed = mixing.mixed_documents(docs, docs.columns)
    assert mixed.columns == docs.columns
    assert sum(len(words_of(row.text)) for row in mixed.collect()) == taken


def test_repetition_figures(docs, texts):
    for row in repetition.judge_repetition(docs).collect():
        words = words_of(texts[row.doc_id])
        runs = Counter(tuple(words[at:at + 3]) for at in range(len(words) - 2))
        repeated = {at + step for at in range(len(words) - 2) if runs[tuple(words[at:at + 3])] > 1 for step in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        if row.doc_id == 12:
            assert not row.kept and row.longest_repeat == len(words) - 9 and row.covered_words == len(words)
        if row.doc_id in (4, 9):
            assert row.kept and not row.spans


def test_repeated_lines_go_and_the_earliest_stays(docs, texts):
    rows = {row.doc.doc_id: row for row in line_dedup.without_repeated_lines(docs).collect()}
    assert rows[0].doc.text is None and rows[4].n_removed == 0
    # The exact copy and the copy with one changed word lose every line.
    for key in (5, 6):
        assert rows[key].doc.text == "" and rows[key].n_removed == rows[key].n_lines
    assert rows[12].doc.text == "one two three four five six seven eight nine\n"


def test_short_lines_go_when_repeated_exactly(spark):
    # Invented lines: short ones, one in a script without spaces, and short ones that differ in a word.
    rows = [(1, "Read more\n今日は良い天気です\n\nfive blue birds sat here"),
            (2, "new\nRead  more\n今日は良い天気です\n\nfive red birds sat here\nnew")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc.doc_id: row.doc.text for row in found} == {1: rows[0][1], 2: "new\n\nfive red birds sat here"}


def test_rows_without_a_doc_id_take_no_lines_from_others(spark):
    rows = spark.createDataFrame([(None, "an invented line"), (1, "an invented line"), (2, "an invented line")], "doc_id long, text string")
    found = line_dedup.without_repeated_lines(rows).collect()
    assert sorted((row.doc.doc_id or 0, row.doc.text) for row in found) == [(0, "an invented line"), (1, "an invented line"), (2, "")]


def test_lines_within_one_edit_against_all_pairs(spark):
    # Invented lines of 8 to 13 words from few words, in families that differ by an edit or more.
    pick = random.Random(8)
    lines = []
    for _ in range(25):
        line = [pick.choice("abcd") for _ in range(pick.randrange(8, 13))]
        for _ in range(8):
            lines.append(" ".join(line))
            at, change = pick.randrange(len(line)), pick.choice("rai")
            line = line[:at] + ([] if change == "r" and len(line) > 8 else [pick.choice("abcd")]) + line[at + (change != "i"):]

    def near(left: list[str], right: list[str]) -> bool:
        short, long = sorted((left, right), key=len)
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long, strict=True)) <= 1
        return len(long) == len(short) + 1 and any(long[:at] + long[at + 1:] == short for at in range(len(long)))

    rows = spark.createDataFrame([(at // 5, "\n".join(lines[at:at + 5])) for at in range(0, len(lines), 5)], "doc_id long, text string")
    gone = {row.doc_id * 5 + place for row in line_dedup.repeated_lines(rows).collect() for place in row.repeated}
    near_earlier = {at for at, line in enumerate(lines) if any(near(line.split(), other.split()) for other in lines[:at])}
    missed = near_earlier - gone
    assert gone <= near_earlier and not missed, [lines[at] for at in missed]


def test_lines_of_the_same_words_in_another_order(spark):
    # Invented lines of few words in many orders, against all pairs.
    chosen = random.Random(8)
    lines = ["the cat and the dog and the bird sat here", "the dog and the cat and the bird sat here",
             "the dog and the cat and the bird sat down",
             *[" ".join(chosen.choice("ab") for _ in range(chosen.randrange(8, 12))) for _ in range(60)]]

    def near(left: list[str], right: list[str]) -> bool:
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right, strict=True)) <= 1
        short, long = sorted((left, right), key=len)
        return any(long[:at] + long[at + 1:] == short for at in range(len(long)))

    rows = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    expected = {at for at, line in enumerate(lines) if any(near(line.split(), other.split()) for other in lines[:at])}
    assert set(line_dedup.repeated_lines(rows).first().repeated) == expected and 2 in expected and 1 not in expected


def test_one_edit_of_a_word(spark):
    pairs = [("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "a b", True), ("b c", "a b c", True),
             ("a b c", "b a c", False), ("a b c d", "a b", False), ("a b c", "x b y", False)]
    rows = spark.createDataFrame(pairs, "a string, b string, near boolean")
    near = line_dedup.within_one_edit(F.split("a", " "), F.split("b", " "))
    assert all(row.near == row.found for row in rows.withColumn("found", near).collect())


def test_near_duplicates_follow_chains_of_links(docs):
    rows = {row.doc_id: row for row in near_duplicate_groups(docs).collect()}
    assert [rows[key].component_id for key in (0, 1, 2, 4, 5, 6, 7)] == [0, 1, 2, 4, 4, 4, 7]
    assert rows[0].n_shingles == rows[2].n_shingles == 0 and rows[3].n_shingles == 1 and rows[0].kept
    assert rows[4].kept and not rows[5].kept and not rows[6].kept


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(at, at + 1) for at in range(1, 60)] + [(100, 101)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


def test_repeated_passages_are_cut_by_byte(docs, texts):
    size, data = 400, {key: (text or "").encode() for key, text in texts.items()}
    seen = Counter(text[at:at + size] for text in data.values() for at in range(len(text) - size + 1))
    found = {row.doc_id: row for row in repeated_passages(docs, size).collect()}
    for key, text in data.items():
        gone = {at + step for at in range(len(text) - size + 1) if seen[text[at:at + size]] > 1 for step in range(size)}
        assert (found[key].n_removed if key in found else 0) == len(gone)
        if gone:
            assert bytes(found[key].kept) == bytes(byte for at, byte in enumerate(text) if at not in gone)


def test_passages_of_rows_that_share_or_lack_a_doc_id(spark):
    shared, twice, alone = prose(20, 100), prose(21, 400), prose(22, 100)
    # Invented rows: one doc_id for a long and a short text, equal rows, and a repeat in rows without a doc_id only.
    rows = [(1, prose(23, 1500) + shared), (1, shared), (2, twice), (2, twice), (None, alone), (None, alone), (None, prose(24, 90))]
    found = jobs.passage_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    removed = [len(shared), len(shared), len(twice), len(twice), len(alone), len(alone), 0]
    assert (Counter((row.doc_id, row.n_bytes, row.n_removed) for row in found)
            == Counter((key, len(text), gone) for (key, text), gone in zip(rows, removed, strict=True)))


def test_passages_at_slice_ends_and_among_edited_copies(monkeypatch):
    """Which passages occur twice, against counting them, where texts are hashed in short slices."""
    monkeypatch.setattr(passages, "SLICE_BYTES", 700)
    chosen, base = random.Random(8), prose(30, 300)
    copies = []
    for _ in range(12):
        at = chosen.randrange(len(base))
        copies.append(prose(chosen.randrange(99), 30) + base[:at] + "edited" * chosen.randrange(3) + base[at:])
    # Made-up odd texts: one letter, short periods, and a text of exactly one passage.
    parts = [text.encode() for text in (*copies, "a" * 1500, "ab" * 900, "ab" * 450, "xyz" * 200, base[50:450])]
    data = np.frombuffer(b"".join(parts), np.uint8)
    offsets = np.cumsum([0, *map(len, parts)])
    seen = Counter(text[at:at + 400] for text in parts for at in range(len(text) - 399))
    starts, ends, entries = passages.landmark_runs(data, offsets, 400)
    (_, _, states), index = passages.settle(entries, False)
    opened = np.stack([starts, ends], axis=1)[states[index] == passages.MIXED].ravel()
    places, strings = passages.passages_in(data, offsets, opened, 400)
    (_, _, alike), which = passages.settle(strings, True)
    found = set(places[alike[which] == passages.ALIKE].tolist())
    for start, end, state in zip(starts, ends, states[index], strict=True):
        found |= set(range(start, end)) if state == passages.ALIKE else set()
    assert found == {start + at for start, text in zip(offsets, parts) for at in range(len(text) - 399)
                     if seen[text[at:at + 400]] > 1}


def test_fingerprints_of_edited_texts(docs, texts):
    rows = (spot_signatures.compare_with_next(docs)
            .withColumn("near", spot_signatures.likeness(F.col("signatures"), F.col("edited_signatures"))).collect())
    keys = sorted(texts)
    for row in rows:
        text, after = texts[row.doc_id] or "", texts[keys[(keys.index(row.doc_id) + 1) % len(keys)]] or ""
        quarter = len(text) // 4
        expected = text[:len(text) - quarter] + after[:quarter]
        assert hashlib.sha256(row.edited.encode()).digest() == hashlib.sha256(expected.encode()).digest()
    found = {row.doc_id: row for row in rows}
    assert found[4].signatures == found[5].signatures and found[9].near > 0.5


def test_search_finds_every_alike_fingerprint(spark, docs):
    # Made-up edited copies: the first ones differ in a few words, the last ones in most.
    base = prose(40, 200).split(" ")
    copies = spark.createDataFrame(
        [(100 + key, " ".join(base[:200 - 8 * key] + prose(50 + key, 8 * key).split(" "))) for key in range(20)], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(copies)
    sets = {row.doc_id: set(row.found) for row in
            table.select("doc_id", spot_signatures.signatures(F.col("text")).alias("found")).collect() if row.found}
    for least in (0.3, 0.5, 0.8):
        found = {(row.query_id, row.doc_id): row.likeness
                 for row in spot_signatures.search(table.filter("doc_id % 2 = 0"), table, least).collect()}
        expected = {(one, other): len(sets[one] & sets[other]) / len(sets[one] | sets[other])
                    for one in sets if one % 2 == 0 for other in sets}
        assert found == {pair: value for pair, value in expected.items() if value >= least}


def test_classifiers_learn_from_labels_alone(spark):
    # Invented documents: odd ones repeat one word (poor), every third holds an invented insult in one sentence.
    rows = [(key, ("spam! " * 60 if key % 2 else prose(key, 80)) + (". you blarg fool. " if key % 3 == 0 else " ")
             + prose(key + 999, 20)) for key in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    learned = docs.filter("doc_id < 200").select("doc_id", (1 - F.col("doc_id") % 2).alias("good"),
                                                 (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    statistics = quality_classifier.text_statistics(docs)
    model = quality_classifier.fit_quality(statistics, learned.withColumnRenamed("good", "label"))
    quality = {row.doc_id: row.score for row in quality_classifier.score_statistics(statistics, model).collect()}
    assert all((quality[key] > 0.5) == (key % 2 == 0) for key in range(200, 300))
    found = {row.doc_id: row for row in toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, learned.withColumnRenamed("toxic", "label"))).collect()}
    assert all((found[key].score > 0.5) == (key % 3 == 0) for key in range(200, 300))
    text = dict(rows)[201].encode()
    assert any(b"blarg" in text[one.start:one.end] for one in found[201].offending)
    assert all(0 <= score <= 1 for score in (quality[1000], quality[1001], found[1000].score, found[1001].score))


def test_empty_tables_give_empty_results(docs):
    none = docs.filter("doc_id < 0")
    assert near_duplicate_groups(none).count() == 0
    assert repeated_passages(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert spot_signatures.compare_with_next(none).count() == 0
    assert packing.pack_documents(none, vocabulary_path()).count() == 0
    assert repetition.judge_repetition(none).count() == 0


def test_edited_copies_of_one_text_keep_every_link(spark):
    """Copies with up to eight words changed, in more than one block, against all pairs of full sets."""
    chosen, base = random.Random(5), prose(9, 80).split()
    copies = {}
    for key in range(320):
        words = list(base)
        for _ in range(key % 9):
            words[chosen.randrange(len(words))] = chosen.choice(["changed", "other", f"own{key}"])
        copies[key + 10] = " ".join(words)
    sets = {key: {tuple(text.split()[at:at + 5]) for at in range(len(text.split()) - 4)} for key, text in copies.items()}
    root = {key: key for key in sets}

    def top(key: int) -> int:
        while root[key] != key:
            key = root[key]
        return key

    for one in sets:
        for two in range(10, one):
            shared = len(sets[one] & sets[two])
            if 100 * shared >= 75 * (len(sets[one]) + len(sets[two]) - shared):
                low, high = sorted((top(one), top(two)))
                root[high] = low
    found = near_duplicate_groups(spark.createDataFrame(list(copies.items()), "doc_id long, text string").repartition(3))
    assert {row.doc_id: row.component_id for row in found.collect()} == {key: top(key) for key in sets}
    assert len({top(key) for key in sets}) > 20
