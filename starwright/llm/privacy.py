"""Sanitising personal data by what terms disclose.

Addresses, network addresses, card and phone numbers are found by their form;
each distinct value is a protected entity. Other terms can give an entity away:
how much is estimated from the corpus as the pointwise mutual information of
term and entity over the entity's own information content, both counted in
different texts. At 1 the term is sure to come with the entity. The estimate is
smoothed: a term that only occurs beside an address found in one document is
generalised, and the more documents confirm such a link, the nearer it comes to 1.
A term that also stands in many documents without the entity discloses nothing,
however large the corpus is.
Terms above one threshold are generalised, above a second one removed, wherever
they occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.expressions import broadcast_if_small, using
from starwright.session import scratch_path

#: What each kind looks like. A run of characters is tried from its start only
#: (or from the end of the match before), so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without these has no match.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: What terms consist of; quotes, brackets and other marks part them.
_LETTERS = r"\p{L}\p{M}\p{N}"
#: Long texts are worked on in pieces of about this many characters.
PIECE = 4096
#: Hashes of terms are kept in so many lists a document.
_LISTS = 1024
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right, for up to 19 digits."""

    def value(i: Column) -> Column:
        d = F.substring(F.lpad(digits, 19, "0"), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.lit(19)), F.lit(0), lambda n, i: n + value(i)) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: x.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    "card": lambda x: using(_digits(x), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False)),
    "phone": lambda x: F.length(_digits(x)).between(9, 15),
}


def spans(text: Column, pattern: Column, valid: Callable[[Column], Column], kind: int) -> Column:
    """Start, end and content of every valid match, in characters."""
    steps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["found"].alias("value"))
        keep = x["found"].isNotNull() & valid(x["found"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("out"))
    return F.aggregate(steps, start, step, lambda state: state["out"])


def _no_spans() -> Column:
    return F.array().cast("array<struct<start: int, kind: int, end: int, value: string>>")


def identifiers(text: Column) -> Column:
    """Spans of all kinds in ``text``, by start and then kind."""
    found = [
        F.when(text.contains(HINTS[name]) & text.rlike("[0-9@]"), spans(text, F.lit(pattern), VALID[name], kind)).otherwise(_no_spans())
        for kind, (name, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*found))


def pieces(text: Column) -> Column:
    """``text`` cut into pieces, so that the time to search it grows with its length only.

    A cut lies before a character that no identifier and no term contains, or
    before a space after a letter, so that nothing to be found is cut.
    """
    inner = rf"[{_LETTERS}._%+@\x20()-]"
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}+(?:(?!(?<=\p{{L}})\x20){inner})*+"), F.lit(0))


def _apart(text: Column, found: Column) -> Column:
    """``text`` with spaces in place of the identifiers, so that other terms keep their places."""

    def step(state: Column, x: Column) -> Column:
        end = F.greatest(state["at"], x["end"])
        between = F.substring(text, state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        return F.struct(end.alias("at"), F.concat(state["out"], between, F.repeat(F.lit(" "), end - F.greatest(state["at"], x["start"]))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(found, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, rest).otherwise(text)


def _with_terms(docs: DataFrame, *columns: str) -> DataFrame:
    """One row for every different term of a document, as the term's hash."""
    terms = F.array_distinct(F.flatten(F.transform("pieces", lambda p: F.split(_apart(p["text"], p["found"]), f"[^{_LETTERS}]+"))))
    return docs.select(*columns, F.explode(terms).alias("term")).where("term <> ''").withColumn("term", F.xxhash64("term"))


def revealing_terms(docs: DataFrame, disclosure: float, confined: float = 0.8) -> DataFrame:
    """``term, disclosure``: hashes of the terms that give an entity away.

    At least the share ``confined`` of a term's documents has the entity. ``docs`` has
    ``row, print, pieces`` and is stored; ``print`` is equal for copies of a text,
    which count as one document.
    """
    copies = docs.groupBy("print").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).where("n > 1").select("print", "first").checkpoint()
    docs = docs.join(broadcast_if_small(copies), "print", "left").where("first is null or first = row")
    total = docs.count()
    holders = docs.where(F.exists("pieces", lambda p: F.size(p["found"]) > 0))
    values = F.flatten(F.transform("pieces", lambda p: p["found"]["value"]))
    mentions = holders.select("row", F.explode(F.array_distinct(values)).alias("entity")).checkpoint()
    # Entities of the same documents disclose alike, and so do all entities of one document.
    places = F.when(F.count(F.lit(1)) > 1, F.bit_xor(F.xxhash64("row"))).otherwise(0)
    entities = mentions.groupBy("entity").agg(F.struct(F.count(F.lit(1)).alias("with_entity"), places.alias("places")).alias("e")).checkpoint()
    held = mentions.join(broadcast_if_small(entities), "entity").groupBy("row").agg(F.collect_set("e").alias("held")).checkpoint()
    pairs = _with_terms(holders.join(broadcast_if_small(held), "row").withColumn("e", F.explode("held")), "e")
    together = pairs.groupBy("term", "e").agg(F.count(F.lit(1)).alias("n")).groupBy("term", "e.with_entity").agg(F.max(F.least("n", "e.with_entity")).alias("both"))
    spread = _with_terms(docs).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    # One more document, with the entity as often as any other, tempers what few documents tell.
    share = F.col("with_entity") / F.lit(float(total))
    expected = (F.col("both") + share) / (F.col("with_term") + 1)
    disclosed = F.when(share < 1, 1 - F.log2(expected) / F.log2(share))
    told = together.join(spread, "term").where(F.col("both") >= F.col("with_term") * confined)
    return told.groupBy("term").agg(F.max(disclosed).alias("disclosure")).where(F.col("disclosure") >= disclosure)


def sanitise(docs: DataFrame, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """``doc_id, spans, sanitised`` for every document.

    ``spans`` lists what was found as ``start, kind, end, value``: kinds 0 to 3 are
    the identifiers in the order of ``PATTERNS``, 4 a term that is generalised, 5 one
    that is removed. In ``sanitised`` identifiers read ``[email]`` and so on, and
    generalised terms ``[term]``. NULL texts count as empty. Repeated rows are
    treated alike; other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "identifiers")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    searched = F.transform(pieces(F.col("text")), lambda p: F.struct(p.alias("text"), identifiers(p).alias("found")))
    found.select("doc_id", "row", F.xxhash64("text").alias("print"), searched.alias("pieces")).write.option("compression", "zstd").parquet(path)
    found = spark.read.parquet(path)
    terms = revealing_terms(found, generalise).select("term", (F.col("disclosure") >= remove).alias("harder")).checkpoint()
    # A term is a number here and takes a third of what the limit counts for it.
    held = _with_terms(found, "row").join(broadcast_if_small(terms, 48 << 20), "term")
    level = lambda chosen, name: F.collect_list(F.when(chosen, F.col("term"))).alias(name)
    # Many short lists instead of one: a contact list may hold as many terms as lines.
    held = held.repartition("row").groupBy("row", F.pmod("term", F.lit(_LISTS)).alias("list")).agg(level(~F.col("harder"), "softer"), level(F.col("harder"), "harder"))
    held = held.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("list", F.struct("softer", "harder")))).alias("terms")).checkpoint()
    # Nearly as many rows as documents: dealt out by row, and hashed so that texts need no sorting.
    found = found.join(held.hint("shuffle_hash"), "row", "left")

    def with_terms(p: Column) -> Column:
        listed = lambda name: lambda x: using(F.xxhash64(x), lambda h: F.coalesce(F.array_contains(F.col("terms")[F.pmod(h, F.lit(_LISTS))][name], h), F.lit(False)))
        marked = lambda rest: F.concat(*[spans(rest, F.lit(f"[{_LETTERS}]++"), listed(name), kind) for name, kind in (("softer", 4), ("harder", 5))])
        return F.struct(p["text"].alias("text"), F.array_sort(F.concat(p["found"], using(_apart(p["text"], p["found"]), marked))).alias("found"))

    found = found.withColumn("pieces", F.when(F.col("terms").isNotNull(), F.transform("pieces", with_terms)).otherwise(F.col("pieces")))
    return found.select("doc_id", _in_text(F.col("pieces")).alias("spans"), F.array_join(F.transform("pieces", lambda p: _redacted(p["text"], p["found"])), "").alias("sanitised"))


def _in_text(parts: Column) -> Column:
    """The spans of all pieces, by their places in the whole text."""
    ends = F.aggregate(parts, F.array(F.lit(0)), lambda ends, p: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(p["text"]))))
    moved = lambda s, at: F.struct((s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end"), s["value"].alias("value"))
    placed = F.zip_with(parts, F.slice(ends, F.lit(1), F.size(parts)), lambda p, at: F.transform(p["found"], lambda s: moved(s, at)))
    return F.flatten(placed)


def _redacted(text: Column, found: Column) -> Column:
    labels = F.array(*[F.lit(f"[{name}]") for name in PATTERNS], F.lit("[term]"), F.lit(""))

    def step(state: Column, x: Column) -> Column:
        clear = x["start"] >= state["at"]  # a span inside the one before needs no label of its own
        between = F.substring(text, state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.when(clear, F.concat(state["out"], between, labels[x["kind"]])).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(found, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
