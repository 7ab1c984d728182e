"""Removing lines that repeat an earlier line, exactly or but for one word.

Equal lines meet by hash, however short they are. For longer lines that differ
in one word (replaced, added or left out), every line gives its variants with one
word taken out; two lines within one edit have a variant in common or one is a
variant of the other.
Only lines that share their first or last half with another line can be that
close, so only those are expanded, and only by words outside the half they share.
Groups of equal variants are reduced to their earliest line, never to pairs, and
that line's edit distance is verified.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import BLANKS, WORD, once
from vitrine.llm.tables import numbered, stored

# Sums of 60-bit hashes stay within a long.
HASH_BITS = (1 << 60) - 1
REPLACED, WHOLE, SHORTENED = 0, 1, 2


def split_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no (from 0), words and hash of every line that has a word."""
    words = F.regexp_extract_all("line", F.lit(WORD), F.lit(0))
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .select("doc_id", "line_no", words.alias("words"))
            .filter(F.size("words") > 0)
            .withColumn("line", F.xxhash64("words")))


def halves(words: Column) -> Column:
    """Hashes of the first and the last half in turn; lines within one edit have one in common.

    Lengths that differ by one word give the same half length for one of the two.
    """
    size = F.size(words)
    lengths = F.array_distinct(F.array(F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")))
    return F.flatten(F.transform(lengths, lambda half: F.array(
        F.xxhash64(F.lit("first"), half, F.slice(words, F.lit(1), half)),
        F.xxhash64(F.lit("last"), half, F.slice(words, size - half + 1, half)))))


def running_sums(values: Column) -> Column:
    """Sum of each value and all before it, in HASH_BITS; each round doubles how many are added up."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))
    return F.aggregate(rounds, values, lambda sums, turn: F.transform(sums, lambda value, place: (
        value + F.coalesce(F.get(sums, place - F.call_function("shiftleft", F.lit(1), turn)), F.lit(0))).bitwiseAND(HASH_BITS)))


def variants(words: Column, starts_alike: Column, ends_alike: Column) -> Column:
    """Keys of a line and of the line without each word that another line may not have, with their kind.

    A line that shares its first half with another can differ from that one only
    behind it, and one that shares its last half only before it.

    A key is the sum of the hashes of all words with their places, so equal keys
    mean equal words in equal order. REPLACED keys also hold the place of the missing
    word; a WHOLE line meets the SHORTENED ones of lines with one word more.
    """
    def term(word: Column, place: Column) -> Column:
        return F.xxhash64(word, place).bitwiseAND(HASH_BITS)

    def key(words: Column) -> Column:
        return F.aggregate(F.transform(words, term), F.lit(0).cast("long"),
                           lambda total, one: (total + one).bitwiseAND(HASH_BITS))

    # Leaving out the next word instead brings back the one before it and takes that one away.
    changes = F.transform(words, lambda word, place: F.when(
        place > 0, term(F.get(words, place - 1), place - 1) - term(word, place - 1)).otherwise(
        key(F.slice(words, F.lit(2), F.size(words)))))
    half = F.floor((F.size(words) - 1) / 2).cast("int")
    skipped = F.when(ends_alike, 0).otherwise(half)
    used = F.size(words) - F.when(starts_alike & ends_alike, 0).otherwise(half)
    return F.concat(
        F.array(F.struct(key(words).alias("key"), F.lit(WHOLE).alias("kind"))),
        once(F.slice(running_sums(changes), skipped + 1, used), lambda shorter: F.concat(
            F.transform(shorter, lambda one: F.struct(one.alias("key"), F.lit(SHORTENED).alias("kind"))),
            F.transform(shorter, lambda one, place: F.struct(
                F.xxhash64(one, place + skipped).alias("key"), F.lit(REPLACED).alias("kind"))))))


def within_one_edit(left: Column, right: Column) -> Column:
    """Whether one word replaced, added or left out turns one line into the other."""
    def rest(words: Column, place: Column) -> Column:
        return F.slice(words, place, F.size(words))

    differs = F.array_position(F.zip_with(left, right, lambda a, b: F.coalesce(a != b, F.lit(True))), True).cast("int")
    return once(differs, lambda place: (place == 0) | (rest(left, place + 1) == rest(right, place + 1))
                | (rest(left, place + 1) == rest(right, place)) | (rest(left, place) == rest(right, place + 1)))


def nearly_repeated(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Lines (by hash) whose earliest place follows that of a line within one edit; only lines with halves count."""
    parts = lines.select("line", F.posexplode("halves").alias("part", "half"))
    shared = (parts.groupBy("half").agg(F.min("line").alias("least"), F.max("line").alias("most"))
              .filter("least <> most").select("half"))
    suspects = (parts.join(shared, "half", "left_semi").groupBy("line")
                .agg(F.max(F.col("part") % 2 == 0).alias("starts_alike"), F.max(F.col("part") % 2 == 1).alias("ends_alike")))
    # Numbers in order of first places: shorter than the places, and quick to compare.
    early = numbered(stored(firsts.join(suspects, "line").select("line", "first.*", "starts_alike", "ends_alike"), "suspects"),
                     "doc_id", "line_no").withColumnRenamed("row_number", "number")
    found = stored(split_lines(docs.join(early.select("doc_id"), "doc_id", "left_semi"))
                   .join(early, ["line", "doc_id", "line_no"]).dropDuplicates(["line"]), "suspect-lines")
    expanded = (found.select("number", F.explode(variants(F.col("words"), F.col("starts_alike"), F.col("ends_alike"))).alias("variant"))
                .select("number", "variant.*"))
    # A line is the only one with its WHOLE key.
    met = stored(expanded.groupBy("key").agg(
        F.min("number").alias("least"), F.max("number").alias("most"),
        F.min(F.when(F.col("kind") == WHOLE, F.col("number"))).alias("whole")).filter("least < most").drop("most"), "shared-variants")
    partner = F.when(F.col("kind") == SHORTENED, F.col("whole")).otherwise(F.col("least"))
    pairs = expanded.join(met, "key").select("number", partner.alias("earlier")).filter("earlier < number").distinct()
    return (pairs.join(found.select("number", "line", "words"), "number")
            .join(found.select(F.col("number").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
            .filter(within_one_edit(F.col("words"), F.col("earlier_words"))).select("line").distinct())


def repeated_lines(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """doc_id and ``repeated``, the numbers of its lines that repeat an earlier line.

    Lines count from 0 in documents in ascending doc_id order. A line goes if an
    earlier one has the same words; whether that one goes too makes no difference.
    Among lines of ``least_words`` words or more, one also goes if an earlier one
    is a single edit away: in shorter lines one word makes too much of the meaning.
    Lines without a word stay.
    Rows without a doc_id or text have no lines here. Rows that share a doc_id
    share their places, so they do not repeat each other.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    compared = F.when(F.size("words") >= least_words, halves(F.col("words")))
    lines = stored(split_lines(docs).select("doc_id", "line_no", "line", compared.alias("halves")), "lines")
    firsts = lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("seen"))
    near = nearly_repeated(docs, lines, firsts).withColumn("near", F.lit(True))
    verdicts = (firsts.join(near, "line", "left").filter((F.col("seen") > 1) | F.col("near"))
                .select("line", "first", "near"))
    return (lines.select("doc_id", "line_no", "line").join(verdicts, "line")
            .filter(F.col("near").isNotNull() | (F.struct("doc_id", "line_no") > F.col("first")))
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("repeated")))


def without_repeated_lines(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """``docs`` with repeated lines taken out of text: ``doc`` (all columns), n_lines and n_removed.

    Missing texts stay missing, and rows without a doc_id stay as they are.
    """
    repeated = repeated_lines(docs, least_words).withColumnRenamed("doc_id", "of_doc")
    gone = F.coalesce("repeated", F.array().cast("array<int>"))
    rows = (docs.select(F.struct("*").alias("doc"), "doc_id").join(repeated, F.col("doc_id") == F.col("of_doc"), "left")
            .select("doc", F.split("doc.text", "\n").alias("lines"), gone.alias("gone")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.size("gone") == 0, F.col("doc.text")).otherwise(
        F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n"))
    return rows.select(F.col("doc").withField("text", text).alias("doc"),
                       F.coalesce(F.when(F.col("doc.text").isNotNull(), F.size("lines")), F.lit(0)).cast("long").alias("n_lines"),
                       F.size("gone").cast("long").alias("n_removed"))
