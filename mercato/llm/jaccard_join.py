"""Exact Jaccard join of documents over word shingles, down to connected groups.

The size of the symmetric difference is a metric on shingle sets, and two
sets that link differ in few shingles for their size.  The pivots are
classes of shingles (by hash); how many shingles of each class a document
holds places it in the space.  By the triangle inequality, linked documents
differ in no more classes than shingles, so with one class more than that
they agree on a whole class.  Each document joins the region of every class
content it has; documents near the edge of a size band join the next band's
regions too.  There are more classes than that, and a document leaves as many
of its most crowded regions as there are classes to spare: linked documents
still meet in the rarest content that they have in common, and documents that
share only a common phrase don't meet.

Regions are resolved recursively.  First each document is compared with a
centre of its largest region only, which joins most of a large group of near
copies.  Then two members of each region serve as centres
and are compared with all others; members that end in one group need no
further comparison.  Regions that still hold several groups are compared
member by member, where the class counts bound the distance from below and
exclude nearly all pairs.  Similar documents meet in many regions, and the
first one that they have in common reports them.  Every remaining pair is
verified on whole sets, which are worked out for the documents of such pairs only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.arrow import small_slices
from mercato.llm.stored import stored
from mercato.llm.word_names import mixed, pair, runs, word_names

WORDS = 5
PERCENT = 80
BAND_RATIO = 1.3
CENTRE_ROUNDS = 4
BLOCK = 1_024
FEW_MEMBERS = 100
CELLS = 1_000_000  # class counts compared at once
FIRST_REGIONS = 32  # regions by which two documents find out whether they met before

_SETS = "doc_id long, n_shingles long, set_id binary, bands array<int>, counts array<binary>"
_MEMBERS = "node long, band int, region long, spare int"


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted names of each text's shingles; a shorter text is one shingle."""
    names, counts = word_names(texts, fold_case=True)
    end = 0
    for count in counts.tolist():
        end += count
        own = names[end - count : end]
        yield np.unique(runs(own, min(words, count))) if count else own


def _bands(largest: int) -> np.ndarray:
    """Smallest size of each band, up to past the largest set."""
    begins = [1]
    while begins[-1] <= largest:
        begins.append(max(begins[-1] + 1, int(begins[-1] * BAND_RATIO)))
    return np.array([*begins, int(begins[-1] * BAND_RATIO) + 1])


def _per_class(values: np.ndarray, of_class: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """How many values each class has, and their sum."""
    counts = np.bincount(of_class, minlength=classes)
    ends = np.cumsum(counts)
    sums = np.r_[np.uint64(0), np.cumsum(values[np.argsort(of_class, kind="stable")])]
    return counts, sums[ends] - sums[ends - counts]


def _own_bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The band of a set's size, then those of larger sets that can link with it, each with its largest size."""
    begins = _bands(100 * size // percent)
    band = int(np.searchsorted(begins, size, "right")) - 1
    while begins[band] <= 100 * size // percent:
        yield band, int(begins[band + 1]) - 1
        band += 1


def _regions(own: np.ndarray, band: int, top: int, percent: int) -> tuple[np.ndarray, int]:
    """Names of the regions of a set in a band, and how many of the most crowded ones it can leave."""
    most = 2 * top * (100 - percent) // (100 + percent)  # shingles in which linked sets can differ
    if not most:
        return own[:0], 0
    classes = most + 1 + most // 8
    counts, sums = _per_class(mixed(own), (own % np.uint64(classes)).astype(np.int64), classes)
    # This set agrees with each linked one on more than ``spare`` classes.  If all
    # sets rank their classes alike and leave out the first so many, one of these
    # remains in both.  Empty classes rank first, by number, then the most crowded regions.
    spare = classes - 1 - (len(own) + min(top, 100 * len(own) // percent)) * (100 - percent) // (100 + percent)
    empty = np.flatnonzero(counts == 0)
    chosen = np.r_[empty[spare:], np.flatnonzero(counts)]
    place = mixed(np.uint64(band << 32) + chosen.astype(np.uint64))
    return pair(sums[chosen] + counts[chosen].astype(np.uint64), place), max(0, spare - len(empty))


def _spread(own: np.ndarray, top: int) -> bytes:
    """How many shingles of each of a band's coarse classes a set has, clipped to a byte."""
    coarse = max(64, top // 6)
    counts = np.bincount((mixed(own) % np.uint64(coarse)).astype(np.int64), minlength=coarse)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _sets(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of each text's set, and its class counts in each of its bands."""
    for part in small_slices(batches):
        rows = []
        for own in shingle_sets(part.column(1).to_pylist(), words):
            bands = dict(_own_bands(len(own), percent)) if len(own) else {}
            digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None
            rows.append((len(own), digest, list(bands), [_spread(own, top) for top in bands.values()]))
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.binary()))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_shingles", "set_id", "bands", "counts"])


def _members(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """One row for each region that a document joins."""
    for part in small_slices(batches):
        nodes, bands, regions, spares = [], [], [], []
        for doc, own in zip(part.column(0).to_pylist(), shingle_sets(part.column(1).to_pylist(), words), strict=True):
            for band, top in _own_bands(len(own), percent) if len(own) else ():
                found, spare = _regions(own, band, top, percent)
                nodes.append(np.full(len(found), doc, np.int64))
                bands.append(np.full(len(found), band, np.int32))
                regions.append(found.view(np.int64))
                spares.append(np.full(len(found), spare, np.int32))
        if nodes:
            columns = [pa.array(np.concatenate(column)) for column in (nodes, bands, regions, spares)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "band", "region", "spare"])


def _close(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of sets that their class counts don't prove to be too different."""
    for batch in batches:
        of_a, of_b = (batch[name].to_pylist() for name in ("of_a", "of_b"))
        lengths = np.array([len(counts) for counts in of_a])
        differ = np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            a, b = (np.frombuffer(b"".join(side[i] for i in at), np.uint8).reshape(len(at), length).astype(np.int16) for side in (of_a, of_b))
            differ[at] = np.abs(a - b).sum(axis=1)
        close = pa.array(differ * (100 + percent) <= batch["both"].to_numpy() * (100 - percent))
        yield batch.select(["a", "b"]).filter(close)


def _shingles(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        sets = [own.view(np.int64) for own in shingle_sets(part.column(1).to_pylist(), words)]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _with_counts(rows: DataFrame, spreads: DataFrame, node: str = "node", size: str = "n_shingles", counts: str = "counts") -> DataFrame:
    """Add the set size of a node and its class counts in the row's band."""
    of_node = spreads.select(F.col("node").alias(node), F.col("n_shingles").alias(size), "bands", F.col("counts").alias("of_bands"))
    own = F.get("of_bands", F.array_position("bands", F.col("band")).cast("int") - 1)
    return rows.join(of_node, node).withColumn(counts, own).drop("bands", "of_bands").where(F.col(counts).isNotNull())


def _close_pairs(pairs: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, band) that stand the comparison of their small class counts."""
    both = _with_counts(_with_counts(pairs, spreads, "a", "n_a", "of_a"), spreads, "b", "n_b", "of_b").select(
        "a", "b", "of_a", "of_b", (F.col("n_a") + F.col("n_b")).alias("both")
    )
    return both.mapInArrow(partial(_close, percent=percent), "a long, b long")


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough; works out only the sets that the pairs name."""
    pairs = stored(pairs.distinct(), "close-pairs")
    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "close-documents")
    shingles = texts.join(named, "doc_id", "left_semi").mapInArrow(partial(_shingles, words=words), "node long, shingles array<long>")
    shingles = stored(shingles, "shingles")
    a = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(a, "a").join(b, "b")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .where(100 * F.col("common") >= percent * (F.col("both") - F.col("common")))
        .select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, by minimum labels and shortcuts."""
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        of_b = labels.select(F.col("a").alias("b"), F.col("label").alias("near"))
        nearest = edges.join(of_b, "b").groupBy("a").agg(F.min("near").alias("near"))
        lower = labels.join(nearest, "a").select("a", F.least("label", "near").alias("to"), "label")
        shortcut = labels.select(F.col("a").alias("to"), F.col("label").alias("beyond"))
        step = stored(
            lower.join(shortcut, "to", "left").select("a", F.least("to", "beyond").alias("label"), F.col("label").alias("old")), "steps"
        )
        labels = step.select("a", "label")
        if step.where("label < old").isEmpty():
            return labels


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels of all nodes after joining the groups that new links connect."""
    ends = [labels.select(F.col("node").alias(x), F.col("label").alias(f"group_{x}")) for x in "ab"]
    between = (
        links.join(ends[0], "a").join(ends[1], "b").where("group_a != group_b")
        .select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    )
    to = components(between).select(F.col("a").alias("label"), F.col("label").alias("lower"))
    return stored(labels.join(to, "label", "left").select("node", F.coalesce("lower", "label").alias("label")), "groups")


def _ordered(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _with_earlier(regions: DataFrame) -> DataFrame:
    """Add the regions of a row's node that come before the row's own, out of the node's first few."""
    first = F.slice(F.sort_array(F.collect_list("region")), 1, FIRST_REGIONS).alias("first")
    earlier = F.filter("first", lambda other: other < F.col("region"))
    return regions.join(regions.groupBy("node").agg(first), "node").withColumn("earlier", earlier).drop("first")


def _near_pairs(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of different groups in a block of each region that the class counts don't exclude.

    A pair that also shares an earlier region is left to that one.
    """
    regions = rows["region"].to_numpy()
    order = np.argsort(regions, kind="stable")
    columns = [rows[c].to_numpy() for c in ("node", "label", "n_shingles", "block", "counts", "earlier")]
    x, y = rows["x"].iloc[0], rows["y"].iloc[0]
    found = set()
    for at in np.split(order, np.flatnonzero(np.diff(regions[order])) + 1):
        node, label, size, block, counts, earlier = (column[at] for column in columns)
        earlier = [frozenset(others.tolist()) for others in earlier]
        counts = np.frombuffer(b"".join(counts), np.uint8).reshape(len(at), -1).astype(np.int16)
        step = CELLS // counts.size + 1
        for begin in range(0, len(at), step):
            own = np.arange(begin, min(begin + step, len(at)))[:, None]
            bound = (size[own] + size) * (100 - percent) // (100 + percent)
            near = np.abs(counts[own[:, 0], None] - counts).sum(axis=2) <= bound
            i, k = np.nonzero(near & (label[own] != label) & (block[own] == x) & (block == y))
            new = [earlier[a].isdisjoint(earlier[b]) for a, b in zip((begin + i).tolist(), k.tolist(), strict=True)]
            a, b = node[begin + i][new], node[k][new]
            found.update(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist(), strict=True))
    return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")


def linked_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id (the smallest id reachable by
    links), one row per input row.  Texts without words, null ones too, link
    with nothing.  Rows that share an id count as linked.  A row without an
    id belongs with those of equal shingles.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(texts.mapInArrow(partial(_sets, words=words, percent=percent), _SETS), "shingle-sets")
    numbered = sets.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "n_shingles", "bands", "counts")).alias("first")
    equal = stored(numbered.groupBy("set_id").agg(first).select("set_id", F.col("first.doc_id").alias("node"), "first.*").drop("doc_id"), "distinct-sets")

    # The long list of regions crosses the network once; regions with a single member end there.
    copies = stored(numbered.select("doc_id").distinct().join(equal.select(F.col("node").alias("doc_id")), "doc_id", "left_anti"), "copies")
    one_each = texts.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    members = one_each.mapInArrow(partial(_members, words=words, percent=percent), _MEMBERS)
    company = F.count("*").over(Window.partitionBy("region"))
    crowded_first = F.row_number().over(Window.partitionBy("node", "band").orderBy(F.desc("size"), "region"))
    shared = members.withColumn("size", company).where("size > 1").withColumn("place", crowded_first).where("place > spare")
    shared = stored(shared.select("node", "band", "region").distinct(), "shared-regions")
    # Regions with the same members are one region.
    alike = [F.count("*").alias("size"), F.min("node").alias("low"), F.max("node").alias("high"), F.bit_xor(F.xxhash64("node")).alias("all")]
    kept = (
        shared.groupBy("region").agg(*alike).where("low < high")
        .groupBy("size", "low", "high", "all").agg(F.min("region").alias("region")).select("region")
    )
    regions = stored(shared.join(kept, "region"), "regions")
    labels = stored(regions.select("node", F.col("node").alias("label")).distinct(), "groups")
    spreads = stored(equal.select("node", "n_shingles", "bands", "counts").join(labels, "node", "left_semi"), "class-counts")

    place = F.struct("label", "node")
    for turn in range(CENTRE_ROUNDS + 1):
        labelled = regions.join(labels, "node")
        centres = labelled.groupBy("region").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("size"))
        mixed_regions = stored(labelled.join(centres.where("low.label < high.label"), "region"), "open-regions")
        rows, company = mixed_regions.agg(F.count("*"), F.avg("size")).first()
        if not rows:
            break
        # Another round with centres costs more than comparing the members of small regions.
        by_member = turn == CENTRE_ROUNDS or (turn > 0 and company <= FEW_MEMBERS)
        if by_member:
            blocks = F.ceil(F.col("size") / BLOCK).cast("int")
            others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
            # Regions of one block are compared many to a task call, about a block of rows together.
            calls = rows // BLOCK + 1
            call = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("region"), F.lit(calls))).otherwise(F.col("region"))
            pairs = (
                _with_counts(_with_earlier(mixed_regions), spreads)
                .withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("node"), "blocks"))
                .select("region", "node", "label", "n_shingles", "counts", "earlier", "block", call.alias("call"), others)
                .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other"))
                .groupBy("call", "x", "y").applyInPandas(partial(_near_pairs, percent=percent), "a long, b long")
            )
        elif turn == 0:
            largest = F.max(F.struct("size", "region", "label", "band", F.col("low").alias("centre"))).alias("of")
            pairs = (
                mixed_regions.groupBy("node").agg(largest).where("of.label != of.centre.label")
                .select(*_ordered(F.col("node"), F.col("of.centre.node")), "of.band")
            )
            pairs = _close_pairs(pairs, spreads, percent)
        else:
            pairs = (
                mixed_regions.select("node", "label", "band", F.explode(F.array("low", "high")).alias("centre"))
                .where("label != centre.label").select(*_ordered(F.col("node"), F.col("centre.node")), "band").distinct()
            )
            pairs = _close_pairs(pairs, spreads, percent)
            regions = mixed_regions.where("node != low.node AND node != high.node").select("region", "node", "band")
        labels = _merged(labels, stored(_linked(pairs, texts, words, percent), "links"))
        if by_member:
            break

    groups = equal.join(labels, "node", "left").select("set_id", F.coalesce("label", "node").alias("component_id"))
    return sets.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents, all columns as they are, that have the smallest id of their group."""
    groups = linked_groups(docs, id_col, text_col, words, percent)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first_id")).distinct()
    return docs.join(first, docs[id_col].eqNullSafe(first["_first_id"]), "left_semi")
