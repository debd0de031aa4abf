"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the shingles gives two signature values, the smallest and
the largest, so half as many hash evaluations fill a signature. Documents that
agree in a band of values share a bucket. Texts with equal shingle sets are
one node from then on. Links are confirmed on full sets in two steps, neither
of which lists the pairs of a bucket:

1. every member of a bucket is compared with the bucket's smallest member,
   which joins large groups of copies;
2. where a bucket still holds several components, members that may be close
   enough by their signatures are compared in blocks across components, and
   only links that join two components are passed on.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.functions.components import connected_components
from ridestack.llm.frames import broadcast_if_small, keep_one_row, key_groups, map_texts, with_row_keys, without_row_keys
from ridestack.llm.texts import SequenceHashes, TextSlice, find_words, lower_ascii, mix, word_hashes

SHINGLE_WORDS = 5
#: Documents are linked from this percentage of shared shingles on, unless another is asked for.
MIN_PERCENT = 85
PERMUTATIONS = 64
#: Highest chance that the bands miss a pair at the threshold.
MAX_MISS = 4.5e-7
#: A pair is not compared on its sets if its signatures agree less than the threshold by so many standard deviations.
DEVIATIONS = 4.75
#: Members of a bucket that one task compares with as many others.
BLOCK = 256
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_plan(min_percent: int) -> tuple[int, int]:
    """Number of bands and values in each: the longest bands that miss few enough pairs at the threshold."""
    for values in range(2 * PERMUTATIONS, 0, -1):
        bands = math.ceil(math.log(MAX_MISS) / math.log1p(-((min_percent / 100) ** values))) if min_percent < 100 else 1
        if bands * values <= 2 * PERMUTATIONS:
            return bands, values
    raise ValueError(f"signatures are too short to find pairs that share {min_percent} %")


def least_agreement(min_percent: int) -> float:
    """Share of equal signature values below which a pair is not compared on its sets."""
    share = min_percent / 100
    return share - DEVIATIONS * math.sqrt(share * (1 - share) / (2 * PERMUTATIONS))


def shingle_sets(part: TextSlice) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a text of fewer words is one shingle, an empty one has none."""
    data = lower_ascii(part.data)
    words = find_words(data, part.offsets)
    sequences = SequenceHashes(word_hashes(data, words))
    places = np.arange(len(words.starts))
    shingles = sequences.of(places, np.minimum(places + SHINGLE_WORDS, len(places)))
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        else:
            sets.append(sequences.of(np.array([a]), np.array([b]))[: b - a])
    return sets


def min_max_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``2 * PERMUTATIONS`` values for each set that is not empty: all minima, then all maxima."""
    sizes = np.array([len(s) for s in sets])
    signatures = np.empty((len(sets), 2 * PERMUTATIONS), dtype=np.uint64)
    if len(sets):
        flat, first = np.concatenate(sets), np.cumsum(sizes) - sizes
        for i, factor in enumerate(_FACTORS):
            permuted = flat * factor
            permuted ^= permuted >> np.uint64(32)
            signatures[:, i] = np.minimum.reduceat(permuted, first)
            signatures[:, PERMUTATIONS + i] = np.maximum.reduceat(permuted, first)
    return signatures


def _signed(docs: DataFrame, min_percent: int) -> DataFrame:
    """Shingle count, digest of the set, band values and one byte of each signature value."""
    n_bands, band_values = band_plan(min_percent)

    def sign(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        sets = shingle_sets(part)
        filled = np.array([len(s) > 0 for s in sets], dtype=bool)
        signatures = min_max_signatures([s for s in sets if len(s)])
        bands = np.zeros((len(sets), n_bands), dtype=np.uint64)
        for band in range(n_bands):
            value = np.full(len(signatures), band, dtype=np.uint64)
            for i in range(band * band_values, (band + 1) * band_values):
                value = mix(value ^ signatures[:, i])
            bands[filled, band] = value
        sketches = iter(signatures.astype(np.uint8))
        return {
            "doc_id": ids,
            "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
            "digest": pa.array([hashlib.sha256(s.tobytes()).digest()[:16] for s in sets], pa.binary()),
            "bands": pa.ListArray.from_arrays(
                np.arange(0, bands.size + 1, n_bands, dtype=np.int32), bands.view(np.int64).ravel()
            ),
            "sketch": pa.array([next(sketches).tobytes() if f else b"" for f in filled], pa.binary()),
        }

    return map_texts(docs, sign, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary")


def _full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and all its ``shingles``, for documents in ``nodes``."""

    def collect(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        sets = shingle_sets(part)
        bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        return {"node": ids, "shingles": pa.ListArray.from_arrays(bounds, np.concatenate(sets).view(np.int64))}

    wanted = docs.join(broadcast_if_small(nodes.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
    return map_texts(wanted, collect, "node long, shingles array<long>").dropDuplicates(["node"])


def _linked(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    """Whether two sorted sets share enough, exactly."""
    if 100 * min(len(a), len(b)) < min_percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= min_percent * (len(both) - shared)


def _star_links(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Confirmed links between members and the smallest member of their bucket."""
    pairs = members.where("node != leader").select("node", "leader").distinct()
    shared = F.size(F.array_intersect("shingles", "others"))
    return (
        pairs.join(sets, "node")
        .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others")), "leader")
        .select("node", "leader", shared.alias("shared"), (F.size("shingles") + F.size("others")).alias("total"))
        .where(f"100 * shared >= {min_percent} * (total - shared)")
        .select(F.col("leader").alias("a"), F.col("node").alias("b"))
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Members of buckets with several components, dealt to ``task``s so that members of different components meet.

    The largest component and the rest are each cut into blocks. Each block of
    the rest meets all blocks, but those of the largest component never meet
    each other, so a few strays beside a large group add few rows.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    largest = F.max(F.struct("size", "component")).alias("largest")
    buckets = (
        sizes.groupBy("bucket")
        .agg(largest, F.sum("size").alias("total"))
        .where("total > largest.size")
        .select(
            "bucket",
            F.col("largest.component").alias("main"),
            F.ceil(F.col("largest.size") / BLOCK).cast("int").alias("main_blocks"),
            F.ceil((F.col("total") - F.col("largest.size")) / BLOCK).cast("int").alias("rest_blocks"),
        )
    )
    is_main, place = F.col("component") == F.col("main"), F.xxhash64("node")
    own = F.when(is_main, F.pmod(place, F.col("main_blocks"))).otherwise(F.col("main_blocks") + F.pmod(place, F.col("rest_blocks")))
    first = F.when(is_main, F.col("main_blocks")).otherwise(0)
    return (
        members.join(buckets, "bucket")
        .withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(first, F.col("main_blocks") + F.col("rest_blocks") - 1)))
        .withColumn("task", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
        .select("task", "band", "node", "component")
    )


def _close_members(dealt: DataFrame, signed: DataFrame, min_agreement: float) -> DataFrame:
    """The members that agree enough with one of another component, told by signatures alone."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "task"):
            component, band = group["component"].to_numpy(), group["band"][0].as_py()
            sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(component), -1)
            bands = np.array(group["bands"].to_pylist())
            close = np.zeros(len(component), dtype=bool)
            for i in range(len(component) - 1):
                rest = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
                rest = rest[(sketches[rest] == sketches[i]).mean(axis=1) >= min_agreement]
                # A pair that meets in several bands counts in the first.
                rest = rest[~(bands[rest, :band] == bands[i, :band]).any(axis=1)]
                close[rest] = True
                close[i] |= len(rest) > 0
            if close.any():
                chosen = group.select(["task", "node", "component"]).filter(pa.array(close))
                yield from chosen.to_batches()

    rows = dealt.join(signed.select("node", "bands", "sketch"), "node")
    rows = rows.select("task", "band", "node", "component", "bands", "sketch")
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(choose, "task long, node long, component long")


def _cross_links(close: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Confirmed links that join components within a task's members."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "task"):
            nodes, component = group["node"].to_pylist(), group["component"].to_numpy().copy()
            lists = group["shingles"].combine_chunks()
            sets = [lists[i].values.to_numpy() for i in range(len(nodes))]
            found = []
            for i in range(len(nodes)):
                for j in range(i + 1, len(nodes)):
                    if component[i] != component[j] and _linked(sets[i], sets[j], min_percent):
                        component[component == component[j]] = component[i]
                        found.append((nodes[i], nodes[j]))
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rows = close.join(sets, "node").select("task", "node", "component", "shingles")
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when they share at least ``min_percent`` percent of
    all their distinct shingles, ``A``-``Z`` in lower case. ``component_id`` is
    the smallest ``doc_id`` reachable, and the document that has it is kept.
    NULL and blank texts are linked with nothing. Rows with one ``doc_id``
    count as linked; a row without one is kept if no equal text has an id.
    """
    signed = _signed(docs, min_percent).checkpoint()
    classes = (
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    nodes = classes.where("node is not null")
    placed = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    placed = placed.select("node", "band", F.xxhash64("band", "value").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader != last")
    members = placed.join(shared.drop("last"), "bucket").checkpoint()
    sets = _full_sets(docs, members.select("node").distinct()).checkpoint()

    links = _star_links(members, sets, min_percent).checkpoint()
    components = connected_components(links)
    labelled = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    close = _close_members(_block_pairs(labelled), nodes, least_agreement(min_percent))
    links = links.unionByName(_cross_links(close, sets, min_percent))
    components = connected_components(links)

    by_class = classes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    joined = signed.select("doc_id", "n_shingles", "digest").join(by_class, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.withColumn("component_id", component).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row of each group, that with the smallest ``doc_id``; all columns unchanged."""
    keyed = with_row_keys(docs)
    found = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), min_percent)
    groups = found.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group"))
    smallest = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "row_key"))["row_key"]
    return without_row_keys(keep_one_row(keyed, groups, smallest), docs)
