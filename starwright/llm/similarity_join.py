"""Near duplicates: a Jaccard join over word n-grams that loses no link.

1. Every document becomes the set of its word n-grams, as sorted hashes.
   Documents fall into overlapping size bands such that two sets whose sizes
   allow the wanted similarity share a band. Within a band the hash space is
   cut into more parts than two similar sets can have differing elements, so
   at least one part of two similar sets is identical. Documents meet in the
   tile of each (band, part, content of the part) that isn't empty. Small sets fill few
   parts, so they also meet in the tiles of their first elements.
2. Similar sets share not one tile but at least their number of filled parts less
   the elements that may differ. Sets that share fewer tiles with any others are out.
   Of as many tiles as have to be shared, the rarest one is always among a set's rarest, so
   every set leaves out its most frequent ones, one less than it has to share: text that
   many documents have in common makes no candidates by itself. What is left gives one
   edge per tile and set, and connected components of these edges are candidate groups.
3. A large candidate group is cut into blocks, and every two of them are compared in a
   task of their own. Bitmap signatures bound the overlap from above by
   counting bits, and all pairs that pass are decided exactly by their common
   elements. Equal sets are one entry from the start, which counts as often as
   there are documents with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.rows import keep_best, numbered
from starwright.llm.sorted_runs import by_key, first_of_key
from starwright.llm.text import mix, run_hashes, running, slices, word_hashes
from starwright.operators.graph import connected_components
from starwright.operators.joins import lookup_join
from starwright.session import checkpoint_root, scratch_path

BAND = 1.5
BITS = 1024
BLOCK = 256
#: Sets of a candidate group that one task compares with as many others.
GROUP = 2048


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text with fewer words has
    its whole sequence as the only element, one without words has none."""
    for _, data, offsets in slices(texts):
        hashes, first = word_hashes(data, offsets, fold_case=True)
        grams = run_hashes(hashes, words)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(grams[a : b - words + 1])
            elif b > a:
                yield mix(run_hashes(hashes[a:b], int(b - a)) + np.uint64(b - a))
            else:
                yield hashes[:0]


def set_key(grams: np.ndarray) -> np.uint64:
    return mix(running(mix(grams))[-1:] + np.uint64(len(grams)))[0]


def tile_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tiles a set belongs to and, for each, its size band together
    with the number of tiles of that band that a similar set shares at least."""
    n, share = len(grams), percent / 100
    keys, bands = [], []
    band = int(math.log(n, BAND) + 1e-9)
    total = running(mix(grams))
    while band >= 0 and BAND ** (band + 1) / share + 1 >= n:
        high = BAND ** (band + 1)
        differing = int((1 - share) / (1 + share) * (high + high / share) + 2)
        parts = int(differing * 1.4 + 6)
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        cuts = np.concatenate(([0], np.searchsorted(grams, edges), [n]))
        filled = cuts[1:] > cuts[:-1]
        content = total[cuts[1:]] - total[cuts[:-1]]
        found = mix(content + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        found = found[filled]
        enough = len(found) - differing
        if enough <= 0:
            # Two small sets may have only empty parts alike, and those are alike in all small sets.
            # But their smallest common element is among the first of either set, before
            # the last ones that a similar set has to share.
            least = -(-n * percent // 100)
            found = np.concatenate((found, mix(grams[: n - least + 1] + mix(np.array([parts + (band << 32)], np.uint64)))))
        keys.append(found)
        bands.append(np.full(len(keys[-1]), (band << 40) + max(enough, 1)))
        band -= 1
    return np.concatenate(keys), np.concatenate(bands)


def bitmap(grams: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITS, bool)
    bits[grams % np.uint64(BITS)] = True
    return np.packbits(bits).view(np.uint64)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left has in common with each on the right."""
    common = np.zeros((len(left), len(right)), np.int64)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def members(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.searchsorted(shared, flat)
        found = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == flat)
        found = found[np.argsort(at[found], kind="stable")]
        return at[found], owner[found]

    if len(shared):
        sides = [(*members(left), len(left)), (*members(right), len(right))]
        for start in range(0, len(shared), 4096):
            has = []
            for at, owner, n in sides:
                a, b = np.searchsorted(at, [start, start + 4096])
                has.append(np.zeros((n, 4096), np.float32))
                has[-1][owner[a:b], at[a:b] - start] = 1
            common += (has[0] @ has[1].T).astype(np.int64)
    return common


class Group:
    """All links among some sets of a candidate group, decided block against block.
    With ``across`` only sets of different sides are compared."""

    def __init__(self, percent: int, across: bool = False):
        self.percent = percent
        self.across = across
        self.sides: list[int] = []
        self.starts: list[int] = []
        self.sets: list[np.ndarray] = []
        self.parent: list[int] = []
        self.nodes: list[int] = []
        self.ids: list[int] = []
        self.rows: list[int] = []
        self.settled = 0
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, node: int, doc_id: int, rows: int, grams: np.ndarray, side: int = 0) -> None:
        """A set that ``rows`` documents have, ``doc_id`` being the smallest."""
        if self.sides and self.sides[-1] != side:
            self.settle()
        self.sides.append(side)
        self.parent.append(len(self.sets))
        self.sets.append(grams)
        self.nodes.append(node)
        self.ids.append(doc_id)
        self.rows.append(rows)
        if len(self.sets) - self.settled == BLOCK:
            self.settle()

    def settle(self) -> None:
        """Compare the sets of the last block with each other and all before."""
        first, last = self.settled, self.sets[self.settled :]
        if last:
            rows = np.array(self.rows[first:], np.int64)
            # Documents with an equal set link, too; the task that compares a side with itself counts them.
            links = np.zeros_like(rows) if self.across else rows - 1
            self.blocks.append((np.stack([bitmap(x) for x in last]), np.array([len(x) for x in last]), rows, links))
            self.starts.append(first)
            self.settled = len(self.sets)
            for i, start in enumerate(self.starts):
                if not self.across or self.sides[start] != self.sides[first]:
                    self.compare(i, len(self.blocks) - 1)

    def compare(self, one: int, other: int) -> None:
        (maps, sizes, rows, links), (maps2, sizes2, rows2, links2) = self.blocks[one], self.blocks[other]
        size = sizes[:, None] + sizes2
        apart = np.bitwise_count(maps[:, None] ^ maps2).sum(axis=2, dtype=np.int64)
        most = np.minimum((size - apart) // 2, np.minimum(sizes[:, None], sizes2))
        linked = 100 * most >= self.percent * (size - most)
        if one == other:
            linked = np.triu(linked, 1)
        left, right = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(left):
            return
        start, start2 = self.starts[one], self.starts[other]
        sets, sets2 = self.sets[start:], self.sets[start2:]
        pairs = np.argwhere(linked)
        if len(pairs) <= len(left) + len(right):
            common = np.zeros_like(size)
            for i, j in pairs:
                common[i, j] = len(np.intersect1d(sets[i], sets2[j], assume_unique=True))
        else:
            common = np.zeros_like(size)
            common[np.ix_(left, right)] = overlaps([sets[i] for i in left], [sets2[j] for j in right])
        linked &= 100 * common >= self.percent * (size - common)
        links += linked @ rows2
        links2 += rows @ linked
        roots = np.array([self.root(start2 + j) for j in range(len(sizes2))])
        for i in np.flatnonzero(linked.any(axis=1)):
            for top in np.unique(roots[linked[i]]):
                a, b = self.root(start + int(i)), self.root(int(top))
                self.parent[max(a, b)] = min(a, b)

    def result(self) -> tuple[list[int], list[int], np.ndarray]:
        """Every set's node, the smallest document linked to it over any others, and its number of links."""
        self.settle()
        least: dict[int, int] = {}
        roots = [self.root(i) for i in range(len(self.ids))]
        for top, doc_id in zip(roots, self.ids):
            least[top] = min(doc_id, least.get(top, doc_id))
        return self.nodes, [least[x] for x in roots], np.concatenate([x[3] for x in self.blocks])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every document.

    Two documents link when their sets of ``words``-word n-grams (A-Z taken as
    a-z) have a Jaccard similarity of at least ``percent`` / 100; a component is
    named by its smallest ``doc_id``. ``n_links`` is the number of other documents
    that a document links with itself. Documents without words link with nothing.
    NULL texts count as empty. Rows with a NULL ``doc_id`` link with nothing and
    have a NULL component. A row delivered twice comes back and
    counts twice. Other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.where("doc_id is not null")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), int(set_key(s).view(np.int64)) if len(s) else None) for s in shingle_sets(batch["text"], words)]
            counts, keys = pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, keys], ["doc_id", "n_shingles", "node"])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*rows)]
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["tile", "node", "band"])

        for batch in batches:
            seen, rows, held = set(), [], 0
            for grams in shingle_sets(batch["text"], words):
                node = set_key(grams)
                if not len(grams) or node in seen:
                    continue
                seen.add(node)
                keys, bands = tile_keys(grams, percent)
                rows.append((keys, np.full(len(keys), node), bands))
                held += len(keys)
                if held > 500_000:
                    yield out()
                    rows, held = [], 0
            if rows:
                yield out()

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, first in first_of_key(batches, "tile"):
            nodes = np.asarray(batch["node"])
            take = nodes != nodes[first]
            take[1:] &= nodes[1:] != nodes[:-1]
            take[first[take]] = True
            yield batch.filter(pa.array(take))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, again, first in first_of_key(batches, "tile"):
            nodes = np.asarray(batch["node"])
            pairs = np.unique(np.stack([nodes[first[again]], nodes[again]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    sizes = stored(docs.mapInArrow(measure, "doc_id long, n_shingles long, node long"), "shingle-sets")
    common = stored(by_key(named.mapInArrow(tiles, "tile long, node long, band long"), "tile", "node").mapInArrow(shared, "tile long, node long, band long"), "shared-tiles")
    frequent = common.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("tile")))
    of_set = frequent.groupBy("node", "band").agg(F.array_sort(F.collect_list(F.struct("sets", "tile"))).alias("tiles"))
    more = F.size("tiles") - F.expr("int(band % 1099511627776)")
    rare = of_set.where(more >= 0).select("node", F.explode(F.slice("tiles", F.lit(1), more + 1)["tile"]).alias("tile"))
    edges = by_key(rare.select("tile", "node"), "tile", "node").mapInArrow(meet, "src long, dst long").distinct()
    groups = connected_components(edges)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, before = None, Group(percent), None

        def out() -> pa.RecordBatch:
            nodes, least, links = group.result()
            columns = [pa.array(x, pa.int64()) for x in (nodes, group.ids, least, links)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([current[3] > 1] * len(nodes))], ["node", "first_id", "component_id", "n_links", "split"])

        for batch in batches:
            tasks = list(zip(*(batch[name].to_pylist() for name in ("component", "low", "high", "blocks"))))
            nodes, ids, rows, blocks = (batch[name].to_pylist() for name in ("node", "doc_id", "rows", "block"))
            for i, grams in enumerate(shingle_sets(batch["text"], words)):
                if tasks[i] != current:
                    if group.ids:
                        yield out()
                    current, group, before = tasks[i], Group(percent, across=tasks[i][1] != tasks[i][2]), None
                # Rows with one doc_id can have different texts, or the same text again.
                if nodes[i] != before and len(grams) and int(set_key(grams).view(np.int64)) == nodes[i]:
                    group.add(nodes[i], ids[i], rows[i], grams, blocks[i])
                    before = nodes[i]
        if group.ids:
            yield out()

    # One document stands for all that have its set.
    firsts = sizes.where("node is not null and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("blocks")).where("blocks > 1")
    dealt = lookup_join(groups, blocks.withColumnRenamed("component", "large"), F.col("component"), F.col("large"), right_columns=["blocks"])
    dealt = dealt.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod("node", "blocks"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    members = firsts.join(dealt, "node").withColumnRenamed("first_id", "doc_id")
    task = ["component", "low", "high", "blocks"]
    members = named.join(members, "doc_id").select(*task, "block", "doc_id", "node", "rows", "text")
    members = members.repartition(*task).sortWithinPartitions(*task, "block", "doc_id", "node")
    linked = stored(members.mapInArrow(link, "node long, first_id long, component_id long, n_links long, split boolean"), "links")
    parts = linked.where("split")
    linked = linked.where("not split").select("node", "component_id", "n_links")
    if not parts.isEmpty():
        whole = connected_components(parts.select(F.col("first_id").alias("src"), F.col("component_id").alias("dst")))
        parts = parts.groupBy("node", "first_id").agg(F.sum("n_links").alias("n_links"))
        whole = whole.withColumnsRenamed({"node": "known_id", "component": "component_id"})
        parts = parts.join(whole, F.col("first_id") == F.col("known_id"), "left")
        linked = linked.unionByName(parts.select("node", F.coalesce("component_id", "first_id").alias("component_id"), "n_links"))
    classes = firsts.join(linked, "node", "left").select(
        "node", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("n_links", F.col("rows") - 1).alias("n_links"))
    named_row = F.col("doc_id").isNotNull()
    return sizes.join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.when(named_row, F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(named_row, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` (NULL last) of every group of near duplicates.

    Rows with equal, shared or NULL ids are rows like any other.
    """
    docs, row = numbered(docs)
    found = near_duplicates(docs.select(F.col(row).alias("doc_id"), "text"), words, percent).where("n_links > 0")
    groups = found.select(F.col("doc_id").alias("member"), F.col("component_id").alias("of"))
    return keep_best(docs, row, groups, [F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id")])
