"""Finding benchmark items inside documents.

Every window of an item's length is looked at, save those that share too few
shingles with any item to reach the similarity. The rest get a weighted
SimHash. Fingerprints are cut into more blocks than the search radius, so two
within the radius agree in a block at least; windows and items that share a
shingle meet by equal blocks. Whoever is within the radius is then compared
exactly: weighted Jaccard similarity of shingles with their counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.expressions import broadcast_if_small, using, words

SHINGLE = 5
BLOCK_BITS = 2


def shingles(text: Column) -> Column:
    """Hash of every run of five words, A-Z taken as a-z; none with fewer words."""

    def runs(h: Column) -> Column:
        last = F.size(h) - SHINGLE
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[h[i + k] for k in range(SHINGLE)])))

    return F.coalesce(using(F.transform(words(F.lower(F.coalesce(text, F.lit("")))), lambda w: F.xxhash64(w)), runs), F.array().cast("array<bigint>"))


def simhash(runs: Column) -> Column:
    """64 bits; each is the majority of that bit over all shingles, repeats included."""
    def bit(k: Column) -> Column:
        return F.aggregate(runs, F.lit(0), lambda n, x: n + F.getbit(x, k).cast("int") * 2 - 1) > 0

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, k: out.bitwiseOR(F.when(bit(k), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint in blocks of ``BLOCK_BITS`` bits, each with its number."""
    values = 1 << BLOCK_BITS
    return F.transform(F.sequence(F.lit(0), F.lit(63), F.lit(BLOCK_BITS)), lambda k: k * values + F.call_function("shiftrightunsigned", fingerprint, k).bitwiseAND(F.lit(values - 1)).cast("int"))


def numbered(runs: Column) -> Column:
    """Repeats made distinct by counting them, so that set operations respect weights."""
    return F.transform(runs, lambda x, i: F.xxhash64(x, F.size(F.filter(F.slice(runs, F.lit(1), i), lambda y: y == x))))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text, whatever the ids of its documents."""
    return F.unhex(F.md5(text))


def anchors(items: DataFrame, similarity: float) -> DataFrame:
    """``shingle, item, length``: shingles of which a similar window has at least one.

    Such a window has ``similarity`` of an item's shingles, so it can't miss all of
    any larger rest. The rest is made of those that the fewest items have: words
    that open half of all questions bring nobody together.
    """
    spread = items.select(F.explode(F.array_distinct("runs")).alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n_items"))
    ranked = items.select("item", F.explode("runs").alias("shingle")).join(spread, "shingle").groupBy("item").agg(F.array_sort(F.collect_list(F.struct("n_items", "shingle"))).alias("ranked"))
    length = F.size("ranked")
    enough = (length - F.ceil(length * similarity - 1e-9) + 1).cast("int")
    return ranked.select("item", length.alias("length"), F.explode(F.array_distinct(F.slice("ranked", F.lit(1), enough))).alias("r")).select("r.shingle", "item", "length")


def _windows(around: Column, runs: Column, similarity: float) -> Column:
    """Windows over ``around.place`` that share enough shingles with an item's ``runs``.

    ``around.near`` has the document's shingles from ``around.first`` on. Windows
    end where the document does.
    """
    length = F.size(runs)

    def listed(known: Column) -> Column:
        def window(start: Column) -> Column:
            begin = F.greatest(start, F.lit(0))
            size = F.least(start + length, around["first"] + F.size(around["near"])) - begin
            return F.struct(begin.alias("start"), F.slice(around["near"], begin - around["first"] + 1, size).alias("runs"), F.slice(known, begin - around["first"] + 1, size).alias("known"))

        starts = F.sequence(around["place"] - length + 1, around["place"])
        shared = lambda w: F.size(F.filter(w["known"], lambda x: x)) * (1 + similarity) >= (F.size(w["runs"]) + length) * similarity - 1e-9
        return F.transform(F.filter(F.transform(starts, window), shared), lambda w: F.struct(w["start"].alias("start"), w["runs"].alias("runs")))

    return using(F.transform(around["near"], lambda x: F.array_contains(runs, x)), listed)


def contaminated_texts(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 23) -> DataFrame:
    """``key, item_id, similarity, first_word, n_words`` for every different text of
    ``docs`` and item in it; ``key`` is the text's ``text_key``."""
    if radius >= -(-64 // BLOCK_BITS):
        raise ValueError("radius must be smaller than the number of blocks")
    items = items.where("item_id is not null").select("item_id", shingles(F.col("text")).alias("runs")).where("size(runs) > 0").distinct()
    # The benchmark's fingerprints are read several times; a table of its own keeps them small and known in size.
    items = items.select(F.monotonically_increasing_id().alias("item"), "item_id", "runs", simhash(F.col("runs")).alias("print")).checkpoint()
    texts = docs.where("text is not null").select(text_key(F.col("text")).alias("key"), "text")

    found = texts.select("key", F.posexplode(shingles(F.col("text"))).alias("place", "shingle")).join(broadcast_if_small(anchors(items, similarity).checkpoint()), "shingle")
    found = found.select("key", "item", "length", "place").distinct().groupBy("key").agg(F.collect_list(F.struct("item", "length", "place")).alias("found")).checkpoint()

    def around(runs: Column) -> Column:
        def cut(x: Column) -> Column:
            first = F.greatest(x["place"] - x["length"] + 1, F.lit(0))
            return F.struct(x["item"].alias("item"), x["place"].alias("place"), first.alias("first"), F.slice(runs, first + 1, x["place"] + x["length"] - first).alias("near"))

        return F.transform("found", cut)

    near = texts.join(broadcast_if_small(found), "key").select("key", F.explode(using(shingles(F.col("text")), around)).alias("around"))
    known = broadcast_if_small(items.select("item", "runs"))
    near = near.join(known, near["around.item"] == known["item"])
    cut = near.select("key", "item", F.explode(_windows(F.col("around"), F.col("runs"), similarity)).alias("w")).select("key", "item", "w.start", F.col("w.runs").alias("window")).distinct()
    cut = cut.withColumn("mark", simhash(F.col("window"))).checkpoint()

    by_block = items.select("item", "print", F.explode(blocks(F.col("print"))).alias("block"))
    marks = cut.select("item", "mark").distinct().select("item", "mark", F.explode(blocks(F.col("mark"))).alias("block"))
    close = marks.join(by_block, ["item", "block"]).where(F.bit_count(F.col("mark").bitwiseXOR(F.col("print"))) <= radius).select("item", "mark").distinct()
    pairs = cut.join(close, ["item", "mark"]).join(items.select("item", "item_id", "runs"), "item")
    common = F.size(F.array_intersect(numbered(F.col("window")), numbered(F.col("runs"))))
    scored = pairs.select("key", "item_id", "start", F.size("window").alias("n"), (common / (F.size("window") + F.size("runs") - common)).alias("similarity"))
    best = scored.where(F.col("similarity") >= similarity).groupBy("key", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("early"), "n")).alias("b"))
    return best.select("key", "item_id", "b.similarity", (-F.col("b.early")).alias("first_word"), (F.col("b.n") + SHINGLE - 1).alias("n_words"))


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 23) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: the best window of each
    document for each benchmark item it contains; other documents have no row.

    A window has its item's number of words, or fewer at either end of a document.
    ``radius`` is the largest Hamming distance searched, at most 31; two texts that are
    0.8 similar are further apart than 23 about once in a million times. Items with
    fewer than five words say too little to be recognised and match nothing, nor do
    NULL or empty texts. Repeated items each match, and so do repeated rows. Rows with
    a NULL ``item_id`` are left out. Empty tables give no rows.
    """
    matches = contaminated_texts(docs, items, similarity, radius).checkpoint()
    return docs.select("doc_id", text_key(F.col("text")).alias("key")).join(broadcast_if_small(matches), "key").drop("key")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item, whatever their ids."""
    found = contaminated_texts(docs, items).select("key").distinct().checkpoint()
    return docs.join(broadcast_if_small(found), text_key(docs["text"]) == found["key"], "left_anti")
