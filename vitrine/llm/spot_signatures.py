"""Document fingerprints from the words that follow common words.

Common words ("the", "und", "que") are spread evenly over running text but are
rare in menus and lists. Each run of them anchors a signature: the next two
content words. So that lists and other languages have signatures too, a fixed
share of all pairs of neighbouring content words, chosen by their hash, counts as
well, in every text alike. A document's fingerprint is the set of its signatures;
alike documents share most of them. A search puts sets into partitions by size and
compares neighbouring partitions only, through the rarest signatures of each query.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import once
from vitrine.llm.tables import numbered, stored

# The most common function words of English, French, German and Spanish.
ANCHORS = """
the of and to in a is that for it as was with be by on are this from at or an
le la les de des un une et en du que qui dans pour par sur au est pas avec
der die das und zu den von mit ist im für auf ein eine nicht sich
el los las y con para del se al es lo su por
""".split()
MARK = "\x01"
UNANCHORED = 4  # one in so many pairs counts without a common word before it


def signatures(text: Column) -> Column:
    """Sorted distinct hashes of a text's signatures; none for a missing text.

    Whether a pair of words counts depends on the pair and the word before it alone, so
    an edit changes the signatures next to it and no others. A text without any
    signature is its own only one.
    """
    words = F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")
    anchored = F.regexp_replace(words, rf"(?<![^ ])(?:{'|'.join(dict.fromkeys(ANCHORS))}) ", MARK)

    def pair(word: Column, following: Column) -> Column:
        return F.hash(F.ltrim(word, F.lit(MARK)), F.ltrim(following, F.lit(MARK)))

    def chains(content: Column) -> Column:
        after = F.slice(content, 2, F.size(content))
        return F.array_compact(F.zip_with(content, after, lambda word, following: F.when(
            word.startswith(MARK) | (pair(word, following) % UNANCHORED == 0), pair(word, following))))

    found = once(F.split(anchored, " "), lambda content: F.array_sort(F.array_distinct(chains(content))))
    return F.when(text.isNull() | (text == ""), F.array().cast("array<int>")).otherwise(
        once(found, lambda pairs: F.when(F.size(pairs) > 0, pairs).otherwise(F.array(F.hash(text)))))


def as_text(hashes: Column) -> Column:
    """A signature set as text: hexadecimal hashes, comma between them."""
    return F.array_join(F.transform(hashes, lambda one: F.hex(one.cast("long").bitwiseAND(0xFFFFFFFF))), ",")


def size_partition(hashes: Column, least: float) -> Column:
    """Sets in partitions that are not neighbours have a likeness below ``least``."""
    return F.floor(F.log(F.greatest(F.size(hashes), F.lit(1))) / F.log(F.lit(1 / least)))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two signature sets.

    Two empty sets are alike (1); an empty and a filled one are not (0).
    """
    shared = F.size(F.array_intersect(left, right))
    return (F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0)
            .otherwise(shared / (F.size(left) + F.size(right) - shared)))


def search(queries: DataFrame, documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Every document whose likeness to a query is at least ``least``, as query_id, doc_id and likeness.

    Both tables have a unique doc_id and a text; a query that is also among the
    documents finds itself. Texts without signatures (missing or empty ones) find
    nothing. A set that is alike shares ``least`` of the query's signatures, so it holds
    one of any few more than the rest of them: the rarest are looked up.
    """
    def signed(texts: DataFrame) -> DataFrame:
        return (texts.select("doc_id", signatures(F.col("text")).alias("signatures")).filter(F.size("signatures") > 0)
                .withColumn("part", size_partition(F.col("signatures"), least)))

    table, asked = stored(signed(documents), "signatures"), stored(signed(queries), "query-signatures")
    lists = table.select("doc_id", "part", F.explode("signatures").alias("signature"))
    wanted = asked.select(F.col("doc_id").alias("query_id"), "part", F.explode("signatures").alias("signature"))
    frequency = (lists.join(wanted.select("signature").distinct(), "signature", "left_semi")
                 .groupBy("signature").agg(F.count("*").alias("documents")))
    size = F.size("by_rarity")
    rarest = (wanted.join(frequency, "signature")
              .groupBy("query_id", "part").agg(F.sort_array(F.collect_list(F.struct("documents", "signature"))).alias("by_rarity"))
              .join(asked.select(F.col("doc_id").alias("query_id"), F.size("signatures").alias("n_signatures")), "query_id")
              # Signatures that no document has are missing here; they use up part of the allowed difference.
              .withColumn("looked_up", size - F.ceil(F.col("n_signatures") * least - 1e-9).cast("int") + 1)
              .filter("looked_up > 0")
              .select("query_id", F.explode(F.slice("by_rarity", F.lit(1), F.col("looked_up"))["signature"]).alias("signature"),
                      F.array(*[F.col("part") + step for step in (-1, 0, 1)]).alias("parts"))
              .select("query_id", "signature", F.explode("parts").alias("part")))
    pairs = rarest.join(lists, ["signature", "part"]).select("query_id", "doc_id").distinct()
    return (pairs.join(table.select("doc_id", "signatures"), "doc_id")
            .join(asked.select(F.col("doc_id").alias("query_id"), F.col("signatures").alias("asked")), "query_id")
            .select("query_id", "doc_id", likeness(F.col("asked"), F.col("signatures")).alias("likeness"))
            .filter(F.col("likeness") >= least))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of a version whose end comes from the next one.

    The edited text replaces the last quarter (rounded down) of a text's
    characters by as many from the start of the next document in ascending
    doc_id order; the first follows the last. Returns doc_id, n_chars, edited,
    signatures, edited_signatures and next_signatures.

    A missing text counts as empty. Rows that share a doc_id are one place in
    the order, represented by their least text, but give a row each; so do
    rows without a doc_id, which come first.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    places = numbered(texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("longest")), "doc_id")
    count = places.agg(F.count("*").alias("places"))
    following = (places.crossJoin(F.broadcast(count))  # one row
                 .select(F.col("doc_id").alias("for_doc"), F.floor(F.col("longest") / 4).cast("int").alias("quarter"),
                         (F.col("row_number") % F.col("places") + 1).alias("row_number"))
                 .join(places.select(F.col("doc_id").alias("next_doc"), "row_number"), "row_number"))
    # Signatures are worked out after the texts have moved, on both sides, so that they need not move along.
    heads = (texts.join(following, F.col("doc_id").eqNullSafe(F.col("next_doc")))
             .groupBy("for_doc").agg(F.min(F.struct(F.substring("text", F.lit(1), F.col("quarter")).alias("head"),
                                                    signatures(F.col("text")).alias("signatures"))).alias("next")))
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next.head", F.lit(1), quarter))
    return (texts.join(heads, F.col("doc_id").eqNullSafe(F.col("for_doc")))
            .select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), signatures(F.col("text")).alias("signatures"),
                    F.col("next.signatures").alias("next_signatures"))
            .withColumn("edited_signatures", signatures(F.col("edited"))))
