"""Collocations: phrases whose words stand together more often than chance has it.

Every word of the corpus starts a suffix, cut after ``longest`` words. Suffixes are
routed by their two leading words, which brings all of a phrase together. A multikey
quicksort then parts suffix pointers by one word at a time into less, equal and
greater: an equal part at depth d is one phrase of d words, and its size is that
phrase's count. A part with too few suffixes is abandoned without being sorted further.

Words travel as numbers. Frequent words have small ones, in order of their frequency,
which compress well; a word too rare for any wanted phrase ends a suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.text import WHITESPACE, letter_sums, mix, slices, span_hashes, word_spans
from starwright.operators.joins import lookup_join
from starwright.session import checkpoint_root, scratch_path

#: Marks that end a piece; the line ends among white space do so, too.
MARKS = b".,;:!?\n\x0b\x0c\r"
_ENDS = np.zeros(256, bool)
_ENDS[list(MARKS)] = True
_BREAKS = WHITESPACE | _ENDS
#: Suffixes that are added up or sorted at once in a task.
ROOM = 1 << 18
#: Pairs of words that both make up this share of all words are routed by whole suffixes.
HOT = 200


def _arranged(part: np.ndarray, side: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New place of each pointer when every part puts its side 0 first, then 1, then 2,
    and the size of each side of each part."""
    place, before, sizes = np.empty(len(part), np.int64), starts.copy(), np.empty((len(starts), 3), np.int64)
    for k in range(3):
        mine = side == k
        rank = np.cumsum(mine)
        done = rank[starts] - mine[starts]
        sizes[:, k] = np.diff(np.append(done, rank[-1]))
        at = np.flatnonzero(mine)
        owner = part[at]
        place[at] = rank[at] - 1 + (before - done)[owner]
        before += sizes[:, k]
    return place, sizes


def sort_suffixes(words: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of many suffixes, all parts in step.

    ``words`` has a row for each word of a suffix (0: no more words) and a column for
    each suffix; ``weights`` says how often each one occurs. A part that weighs less
    than ``least`` is abandoned. Returns for every other phrase a suffix that starts
    with it, its number of words, and its count.
    """
    depth, columns = words.shape
    flat, pointers = words.reshape(-1), np.flatnonzero(words[0])
    # Each part is a run of pointers whose suffixes agree in their first ``level`` words.
    starts = level = np.zeros(min(1, len(pointers)), np.int64)
    phrases = [(pointers[:0],) * 3]
    while len(pointers):
        part = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(pointers))))
        value = flat[(level * columns)[part] + pointers]
        pivot = value[(starts + np.append(starts[1:], len(pointers))) // 2]
        wanted = pivot[part]
        place, sizes = _arranged(part, (value > wanted).astype(np.int8) + (value >= wanted), starts)
        moved = np.empty_like(pointers)
        moved[place] = pointers
        sizes = sizes.reshape(-1)
        some = np.flatnonzero(sizes)
        sizes, level, pivot, equal = sizes[some], level[some // 3], pivot[some // 3], some % 3 == 1
        starts = np.cumsum(sizes) - sizes
        counts = np.add.reduceat(weights[moved], starts)
        ended = equal & (pivot == 0)
        level = level + (equal & ~ended)
        found = equal & ~ended & (counts >= least)
        phrases.append((moved[starts[found]], level[found], counts[found]))
        further = (counts >= least) & ~ended & (level < depth)
        pointers, level, sizes = moved[np.repeat(further, sizes)], level[further], sizes[further]
        starts = np.cumsum(sizes) - sizes
    return tuple(np.concatenate(x) for x in zip(*phrases))


def coded_words(batch: pa.RecordBatch, unclear: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of the texts: a number for every word, which stands for its language
    and its letters; whether the word starts a piece; its document; where it starts and ends,
    as one column; the bytes. ``unclear`` are numbers that different words share; these
    words get another one, from a second hash."""
    names = batch["lang"].fill_null("und").dictionary_encode()
    salts = np.array([xxhash.xxh3_64_intdigest(x) for x in names.dictionary.to_pylist()], np.uint64)
    salt = salts[np.asarray(names.indices)] if len(salts) else np.zeros(0, np.uint64)
    for row, data, offsets in slices(batch["text"]):
        starts, ends, first = word_spans(data, offsets, _BREAKS)
        doc = row + np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        codes = mix(span_hashes(data, starts, ends, (), True)[0] + salt[doc]) | np.uint64(1 << 63)
        for i in np.flatnonzero(np.isin(codes, unclear)) if len(unclear) else ():
            word = data[starts[i] : ends[i]].tobytes().lower()
            codes[i] = np.uint64(xxhash.xxh3_64_intdigest(word, int(salt[doc[i]])) | 1 << 63)
        marks = np.cumsum(_ENDS[data])[starts] if len(starts) else starts
        begins = np.ones(len(starts), bool)
        begins[1:] = (marks[1:] != marks[:-1]) | (doc[1:] != doc[:-1])
        yield codes, begins, doc, np.stack([starts, ends]), data


def vocabulary(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``code, lang, word, n`` of every word of each language, stored, and the unclear numbers."""
    spark, unclear = docs.sparkSession, np.zeros(0, np.uint64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            marks, codes, times = (np.concatenate(x) for x in zip(*held))
            _, at, owner = np.unique(marks, return_index=True, return_inverse=True)
            names = [(languages[i], words[i]) for i in at]
            columns = [pa.array(codes[at].view(np.int64)), *(pa.array(x, pa.binary()).cast(pa.string()) for x in zip(*names)), pa.array(np.bincount(owner, times).astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["code", "lang", "word", "n"])

        held, languages, words = [], [], []
        for batch in batches:
            lang = batch["lang"].fill_null("und").to_pylist()
            for codes, _, doc, spans, data in coded_words(batch, unclear):
                # Words that share a number must not be taken for one here either.
                marks, at, times = np.unique(mix(codes + mix(letter_sums(data, *spans))), return_index=True, return_counts=True)
                held.append((marks, codes[at], times))
                words += [data[a:b].tobytes().lower() for a, b in spans[:, at].T]
                languages += [lang[i].encode() for i in doc[at]]
                if len(words) >= ROOM:
                    yield out()
                    held, languages, words = [], [], []
        if words:
            yield out()

    while True:
        path = scratch_path(spark, "vocabulary")
        docs.mapInArrow(counted, "code long, lang string, word string, n long").groupBy("code", "lang", "word").agg(F.sum("n").alias("n")).write.parquet(path)
        stored = spark.read.parquet(path)
        shared = stored.groupBy("code").count().where("count > 1").select("code").toArrow()["code"]
        if not len(shared):
            return stored, unclear
        unclear = np.union1d(unclear, np.asarray(shared).view(np.uint64))


def ranked_codes(words: DataFrame, least: int, most: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Numbers of at most ``most`` words that occur ``least`` times, the most frequent first,
    their counts, and whether these are all such words."""
    level = F.floor(F.log2("n") * 8)
    sizes = words.where(F.col("n") >= least).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    taken, lowest = 0, None
    for r in sizes:
        if taken + r["count"] > most:
            break
        taken, lowest = taken + r["count"], r["level"]
    chosen = words.where((F.col("n") >= least) & (level >= (lowest if lowest is not None else 1 << 20))).select("code", "n").toArrow()
    codes, counts = np.asarray(chosen["code"]).view(np.uint64), np.asarray(chosen["n"])
    order = np.lexsort((codes, -counts))
    return codes[order], counts[order], lowest == (sizes[-1]["level"] if sizes else None)


def phrase_counts(docs: DataFrame, words: DataFrame, unclear: np.ndarray, longest: int, least: int, most_codes: int = 1 << 20) -> DataFrame:
    """``codes, a``: the words of every phrase of 2 to ``longest`` words that occurs at
    least ``least`` times within pieces, and how often it does."""
    spark = docs.sparkSession
    total = words.agg(F.sum("n")).first()[0] or 0
    ranked, counts, complete = ranked_codes(words, least, most_codes)
    hot = np.uint64(np.count_nonzero(counts * HOT >= total))
    buckets = np.uint64(total // ROOM + 1)
    shared = spark.sparkContext.broadcast(ranked)
    names = [f"w{i}" for i in range(longest)]

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(shared.value)
        known = shared.value[order]

        def numbered(codes: np.ndarray) -> np.ndarray:
            if not len(known):
                return np.zeros_like(codes) if complete else codes
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            return np.where(known[at] == codes, (order[at] + 1).astype(np.uint64), np.uint64(0) if complete else codes)

        def out() -> pa.RecordBatch:
            columns = np.concatenate(held, axis=1)
            whole = columns[0]
            for column in columns[1:]:
                whole = mix(whole + column)
            columns = columns[:, np.argsort(whole)]
            new = np.ones(columns.shape[1], bool)
            new[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
            first = np.flatnonzero(new)
            columns, times = columns[:, first], np.diff(np.append(first, len(new)))
            route = mix(columns[0] + mix(columns[1]))
            both = (columns[0] <= hot) & (columns[1] <= hot)
            for column in columns[2:]:
                route = np.where(both, mix(route + column), route)
            arrays = [(route % buckets).view(np.int64), *columns.view(np.int64), times]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["bucket", *names, "n"])

        held, room = [], 0
        for batch in batches:
            for codes, begins, *_ in coded_words(batch, unclear):
                numbers, piece = numbered(codes), np.cumsum(begins)
                columns = np.zeros((longest, len(codes)), np.uint64)
                columns[0] = numbers
                for i in range(1, min(longest, len(codes))):
                    columns[i, :-i] = np.where((piece[i:] == piece[:-i]) & (columns[i - 1, :-i] != 0), numbers[i:], 0)
                held.append(columns[:, columns[1] != 0])
                room += held[-1].shape[1]
                if room >= ROOM:
                    yield out()
                    held, room = [], 0
        if room:
            yield out()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            together = np.concatenate(held, axis=1)
            suffix, times = together[:longest].view(np.uint64), together[longest]
            found = []
            both = (suffix[0] <= hot) & (suffix[1] <= hot)
            # Suffixes of hot pairs lie in several buckets, so their counts here are parts.
            for mine, enough in ((np.flatnonzero(~both), least), (np.flatnonzero(both), 1)):
                at, size, number = sort_suffixes(np.ascontiguousarray(suffix[:, mine]), times[mine], enough)
                phrase = size > 1
                found.append((mine[at[phrase]], size[phrase], number[phrase]))
            at, size, number = (np.concatenate(x) for x in zip(*found))
            codes = suffix[:, at].T
            inside = np.arange(longest) < size[:, None]
            flat = codes[inside]
            short = flat <= len(shared.value)
            flat[short] = shared.value[flat[short].astype(np.int64) - 1]
            cuts = np.concatenate(([0], np.cumsum(size)))
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat.view(np.int64))), pa.array(number)], ["codes", "a"])

        current, held = None, []
        for batch in batches:
            bucket = np.asarray(batch["bucket"])
            columns = np.stack([np.asarray(batch[c]) for c in (*names, "n")])
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(bucket)) + 1):
                if len(part):
                    if bucket[part[0]] != current and held:
                        yield out()
                        held = []
                    current = bucket[part[0]]
                    held.append(columns[:, part])
        if held:
            yield out()

    schema = ", ".join(f"{c} long" for c in ("bucket", *names, "n"))
    routed = docs.mapInArrow(suffixes, schema).repartition("bucket").sortWithinPartitions("bucket")
    return routed.mapInArrow(count, "codes array<long>, a long").groupBy("codes").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def score(a: str, left: str, right: str) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down; products may pass 64 bits."""
    whole = {name: f"cast({name} as decimal(16, 0))" for name in (a, left, right)}
    return F.expr(f"(1000000 * ({whole[a]} * {whole[a]})) div ({whole[left]} * {whole[right]})")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, best: int = 2000) -> DataFrame:
    """Each language's ``best`` collocations: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split at ``.,;:!?`` and line ends into pieces and those at spaces and tabs
    into words, with A-Z as a-z. A phrase has 2 to ``longest`` words of one piece and
    occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and ``r`` times
    and it scores ``a * a / (l * r)`` in millionths, rounded down; the cut with the lowest
    score counts, the first of equal ones. A phrase inside a longer one that makes up
    ``covered`` per cent of its occurrences is left out. ``n`` counts all words of the
    language. Equal scores are ranked by ``a``, then by phrase.

    NULL languages are ``und``, NULL texts empty. Repeated rows count each. Other
    columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("text", F.col("lang").cast("string"))
    words, unclear = vocabulary(docs)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    phrases = stored(phrase_counts(docs, words, unclear, longest, least), "phrases")
    frequent = words.where(F.col("n") >= least)
    counts = phrases.unionByName(frequent.select(F.array("code").alias("codes"), F.col("n").alias("a")))

    inner = F.expr("flatten(transform(sequence(2, size(codes) - 1), m -> transform(sequence(1, size(codes) - m + 1), i -> slice(codes, i, m))))")
    longer = phrases.where(F.size("codes") > 2).select(F.explode(inner).alias("inner"), "a").groupBy("inner").agg(F.max("a").alias("most"))
    kept = lookup_join(phrases, longer, F.col("codes"), F.col("inner"), right_columns=["most"], size_bound=phrases)
    kept = kept.where(F.coalesce(100 * F.col("most") < covered * F.col("a"), F.lit(True))).drop("most")

    cuts = kept.select("codes", "a", F.explode(F.expr("sequence(1, size(codes) - 1)")).alias("k"))
    rows = counts.count()
    for side, part in (("l", "slice(codes, 1, k)"), ("r", "slice(codes, k + 1, size(codes))")):
        known = counts.select(F.col("codes").alias("part"), F.col("a").alias(side))
        cuts = lookup_join(cuts, known, F.expr(part), F.col("part"), right_columns=[side], most_rows=rows)
    scored = cuts.withColumn("score", score("a", "l", "r")).groupBy("codes", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    named = scored.select("codes", "a", "cut.*", F.posexplode("codes").alias("at", "word_code"))
    named = lookup_join(named, frequent.select("code", "lang", "word"), F.col("word_code"), F.col("code"), right_columns=["lang", "word"], most_rows=rows)
    spelled = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = stored(named.groupBy("codes", "a", "l", "r", "score").agg(F.first("lang").alias("lang"), spelled.alias("phrase")), "collocations")

    # The best of many shares of a language come first, so that no task sorts a whole one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = rows // 200_000 + 1
    first = Window.partitionBy("lang", F.pmod(F.xxhash64("codes"), F.lit(shares))).orderBy(*order)
    ranked = named.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
