"""Link documents whose word n-grams are similar, by a size-aware set join.

Two sets are linked if their Jaccard similarity reaches a threshold. Then they
have at least a certain number of n-grams in common, which follows from their
sizes. Small and large sets are joined in different ways:

* A small set lists all its subsets of that number of elements. Sets with an
  equal subset are linked. The number of subsets explodes with the size, so
  the border between small and large is where it exceeds the cost of a scan.
* For large sets, inverted lists hold the documents of each n-gram. A linked
  pair must meet in a list of one of its rarest n-grams. Documents that meet
  form groups, in which a scan of all lists counts the common n-grams of pairs.

First a count over the whole table sets aside documents too few of whose
n-grams occur anywhere else, and exact copies are joined by a key of the set.
One document then stands for all its copies, and every link counts for as many
documents as there are copies at its other end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergwire.llm.components import components
from ergwire.llm.exchange import among, occurrences
from ergwire.llm.numbering import stored
from ergwire.llm.text_arrays import PrefixHash, TextSlice, lower_ascii, mix, text_slices, words

#: A set is small if no pair of sizes makes it list more subsets than this,
#: about the number of list entries that a scan reads for it.
SCAN_COST = 128
#: Documents of one block in the scan of a large group.
BLOCK = 1_500
_SHARE_OF_SAMPLE = 0.3


def ngram_sets(part: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different n-gram hashes (48 bits) of each text, and the offset of each text.

    A text with fewer words than ``size`` has one n-gram of all its words.
    """
    starts, ends, first = words(part)
    hashes = PrefixHash(lower_ascii(part.data)).ranges(starts, ends)
    counts = np.diff(first)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    total = np.zeros(len(hashes), np.uint64)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    left = np.repeat(counts, counts) - place
    for k in range(size):
        word = padded[k : k + len(hashes)] * np.uint64(2 * k + 0x9E3779B97F4A7C15)
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(left > k, word, np.uint64(k))
    keep = (left >= size) | (place == 0)
    rows = np.repeat(np.arange(len(part), dtype=np.uint64), counts)[keep]
    both = np.unique((rows << np.uint64(48)) | (mix(total[keep]) >> np.uint64(16)))
    offsets = np.searchsorted(both >> np.uint64(48), np.arange(len(part) + 1, dtype=np.uint64))
    return both & np.uint64((1 << 48) - 1), offsets


def _thousandths(similarity: float) -> int:
    return round(similarity * 1000)


def needed_overlap(a, b, similarity: float):
    """The least number of common elements of linked sets with a and b elements."""
    t = _thousandths(similarity)
    return -(-t * (a + b) // (1000 + t))


def _smallest_partner(n, similarity: float):
    return -(-_thousandths(similarity) * n // 1000)


def largest_small_set(similarity: float) -> int:
    """Largest size for which listing subsets costs less than scanning lists."""
    size = 1
    while size < 64:
        largest = floor((size + 1) * 1000 / _thousandths(similarity))
        pairs = range(size + 1, largest + 1)
        if max(comb(b, needed_overlap(size + 1, b, similarity)) for b in pairs) > SCAN_COST:
            break
        size += 1
    return size


@lru_cache(maxsize=1024)
def _choices(n: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(n), k)), dtype=np.int64).reshape(-1, k)


def subset_keys(elements: np.ndarray, similarity: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """Keys of the subsets that a small set shares with every set it is linked to.

    Comes by size of the partner and of the subset, with the side of this set
    (-1 if it is the smaller one of the two, 0 if they are equally large, 1 if
    it is the larger one) and a factor. Two larger sets with an equal key need
    not be linked.

    Partners with more common elements than needed share several subsets. The
    factors make up for that: summed over all keys that a partner shares, they
    give 1, by the principle of inclusion and exclusion.
    """
    n, limit = len(elements), largest_small_set(similarity)
    values = mix(elements)
    for other in range(_smallest_partner(n, similarity), floor(n * 1000 / _thousandths(similarity)) + 1):
        low, high = min(n, other), max(n, other)
        if low <= limit:
            common = needed_overlap(low, high, similarity)
            for chosen in range(common, low + 1):
                sums = values[_choices(n, chosen)].sum(axis=1, dtype=np.uint64)
                factor = (-1) ** (chosen - common) * comb(chosen - 1, common - 1)
                yield int(np.sign(n - other)), factor, mix(sums + np.uint64((chosen << 40) + (low << 20) + high))


def document_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key and shingles (binary) of each document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                hashes, offsets = ngram_sets(part, size)
                scattered = np.append(mix(hashes + np.uint64(1)), np.uint64(0))
                sums = np.concatenate([[np.uint64(0)], np.cumsum(scattered, dtype=np.uint64)])
                counts = np.diff(offsets)
                keys = mix(sums[offsets[1:]] - sums[offsets[:-1]] + counts.astype(np.uint64))
                raw = hashes.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                bounds = (offsets * 6).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(part)), pa.array(counts), pa.array(keys.view(np.int64)),
                        pa.array([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "shingles"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id long, n_shingles long, set_key long, shingles binary"
    )


def _elements(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).reshape(-1)


def _sample(share: float):
    """A function that takes the elements below a bound as keys, about the given share of each set.

    The bound is the same for all sets, so a common element of two sets is in
    both samples or in neither.
    """
    bound = np.uint64(round(share * (1 << 48)))

    def take(batch: pa.RecordBatch) -> list[np.ndarray]:
        sets = [_elements(raw) for raw in batch.column(1).to_pylist()]
        return [mix(elements[: np.searchsorted(elements, bound)]) for elements in sets]

    return take


def _rare_lists(sets: DataFrame, similarity: float) -> DataFrame:
    """key and set_key: the inverted lists of each set's rarest elements.

    A set may lack ``n - smallest partner`` of its elements in a partner, so
    one more than that has to hold a common one. Sets of which more elements
    occur nowhere else are left out.
    """

    def as_bytes(ids: np.ndarray, counts: list[np.ndarray]) -> pa.Table:
        return pa.table([pa.array(ids), pa.array([one.tobytes() for one in counts], pa.binary())], names=["set_key", "counts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            rows = zip(*[batch.column(k).to_pylist() for k in range(3)], strict=True)
            for set_key, raw, times in rows:
                elements, times = mix(_elements(raw)), np.frombuffer(times, np.uint16)
                spare = len(elements) - _smallest_partner(len(elements), similarity)
                if (times < 2).sum() <= spare:
                    rarest = np.lexsort((elements, times))[: spare + 1]
                    keys.append(elements[rarest[times[rarest] > 1]])
                    owners.append(np.full(len(keys[-1]), set_key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], names=["key", "set_key"]
            )

    rows = sets.select("set_key", "shingles")
    counts = occurrences(rows, _sample(1), as_bytes, "set_key long, counts binary")
    return rows.join(counts, "set_key").select("set_key", "shingles", "counts").mapInArrow(choose, "key long, set_key long")


def _candidates(sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Classes of which enough n-grams, in a sample by hash, occur in other documents."""

    def count(ids: np.ndarray, counts: list[np.ndarray]) -> pa.Table:
        alone = [int((one < 2).sum()) for one in counts]
        return pa.table([pa.array(ids), pa.array(alone, pa.int64())], names=["set_key", "alone"])

    rows = sets.select("set_key", "shingles")
    alone = occurrences(rows, _sample(_SHARE_OF_SAMPLE), count, "set_key long, alone long").distinct()
    t = _thousandths(similarity)
    return classes.join(alone, "set_key").where(
        F.col("alone") * 1000 <= F.col("n_shingles") * (1000 - t)
    ).select(*classes.columns)


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets, by a scan of all inverted lists.

    Long lists are counted as columns of a matrix product, short ones pair by pair.
    """
    number = len(sets)
    owner = np.repeat(np.arange(number), [len(one) for one in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    lengths = np.diff(np.append(starts, len(values)))
    common = np.zeros((number, number), np.float32)
    long = lengths > max(number // 12, 2)
    for first in range(0, int(long.sum()), 2_048):
        some = np.flatnonzero(long)[first : first + 2_048]
        inside = np.zeros((number, len(some)), np.float32)
        column = np.repeat(np.arange(len(some)), lengths[some])
        entry = np.arange(len(column)) - np.repeat(np.cumsum(lengths[some]) - lengths[some], lengths[some])
        inside[owner[np.repeat(starts[some], lengths[some]) + entry], column] = 1
        common += inside @ inside.T
    flat = common.reshape(-1)
    for length in np.unique(lengths[~long & (lengths > 1)]):
        some = starts[~long & (lengths == length)]
        step = max(1, 2_000_000 // int(length) ** 2)
        for first in range(0, len(some), step):
            members = owner[some[first : first + step, None] + np.arange(length)]
            pairs, times = np.unique(members[:, :, None] * number + members[:, None, :], return_counts=True)
            flat[pairs] += times
    return common


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the smallest row that it can reach."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            reached = np.zeros(len(linked), bool)
            reached[start] = True
            edge = np.array([start])
            while len(edge):
                new = linked[edge].any(axis=0) & ~reached
                reached |= new
                edge = np.flatnonzero(new)
            root[reached] = start
    return root


def _scan_groups(sets: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Links between large sets of the same group (set_key, doc_id, least, n_links).

    ``groups`` has the root, set_key, doc_id and copies of each set. Groups
    larger than a block are dealt out as pairs of blocks, so no task holds a
    whole group. Each task returns as many links as connect its sets, and for
    each set the number of documents it is linked to. Links within a block are
    counted where the block is paired with itself.
    """
    t = _thousandths(similarity)

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, copies, block = [table[name].to_numpy() for name in ("doc_id", "copies", "_block")]
        elements = [_elements(raw) for raw in table["shingles"].to_pylist()]
        sizes = np.array([len(one) for one in elements])
        common = common_elements(elements).astype(np.int64)
        linked = common * (1000 + t) >= t * (sizes[:, None] + sizes)
        np.fill_diagonal(linked, False)
        root = _forest(linked)
        if table["low"][0] == table["high"][0]:
            number = np.array([copies[row].sum() for row in linked])
        else:
            number = np.array([copies[row & (block != own)].sum() for row, own in zip(linked, block, strict=True)])
        some = (root != np.arange(len(root))) | (number > 0)
        return pa.table(
            [table["set_key"].filter(pa.array(some)), pa.array(ids[some]), pa.array(ids[root[some]]), pa.array(number[some])],
            names=["set_key", "doc_id", "least", "n_links"],
        )

    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
    members = among(sets.select("set_key", "shingles"), groups, "set_key").join(groups.join(sizes, "root"), "set_key")
    block = F.pmod(F.xxhash64("set_key"), F.col("_blocks"))
    dealt = members.withColumn("_block", block).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    pair = [F.least("_block", "_other").alias("low"), F.greatest("_block", "_other").alias("high")]
    return dealt.select("root", *pair, "_block", "set_key", "doc_id", "copies", "shingles").groupBy(
        "root", "low", "high"
    ).applyInArrow(scan, "set_key long, doc_id long, least long, n_links long")


def _subset_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links between sets of which at least one is small (set_key, doc_id, least, n_links).

    ``sets`` has the set_key, doc_id, copies and shingles of each set.
    """

    def enumerate_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, sides, factors = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [], []
            for row, raw in enumerate(batch.column(3).to_pylist()):
                for side, factor, found in subset_keys(_elements(raw), similarity):
                    keys.append(found)
                    rows.append(np.full(len(found), row))
                    sides += [side] * len(found)
                    factors += [factor] * len(found)
            owners = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), *[batch.column(k).take(owners) for k in range(3)],
                 pa.array(sides, pa.int32()), pa.array(factors, pa.int64())],
                names=["key", "set_key", "doc_id", "copies", "side", "factor"],
            )

    lists = sets.select("set_key", "doc_id", "copies", "shingles").mapInArrow(
        enumerate_subsets, "key long, set_key long, doc_id long, copies long, side int, factor long"
    )
    leads = F.col("side") <= 0
    shared = lists.groupBy("key").agg(
        F.min(F.when(leads, F.col("doc_id"))).alias("least"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(leads, F.col("copies")).otherwise(0)).alias("_leading"), F.sum("copies").alias("_all"),
    ).where("_n > 1 AND least IS NOT NULL").drop("_n")
    partners = (
        F.when(F.col("side") < 0, F.col("_all") - F.col("_leading"))
        .when(F.col("side") > 0, F.col("_leading")).otherwise(F.col("_all") - F.col("copies"))
    )
    # A key of which all sets are the smaller ones links nothing.
    return lists.join(shared, "key").where((F.col("side") == 0) | (F.col("_all") > F.col("_leading"))).groupBy(
        "set_key", "doc_id", "least"
    ).agg(F.sum(F.col("factor") * partners).alias("n_links"))


def _meeting(lists: DataFrame) -> DataFrame:
    """Links between each entry of a list and the smallest set_key of the list."""
    least = lists.groupBy("key").agg(F.min("set_key").alias("least"), F.count(F.lit(1)).alias("_n"))
    shared = least.where("_n > 1").select("key", "least")
    return lists.join(shared, "key").where("set_key != least").select("set_key", "least").distinct()


def link_similar(documents: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents that are connected by similar n-gram sets.

    Returns for each row

    * doc_id and n_shingles, the number of different n-grams of ``size`` words,
    * component_id, the smallest doc_id that can be reached over links,
    * same_set_id, the smallest doc_id with exactly the same n-grams,
    * n_links, the number of other documents whose n-gram sets are similar
      enough to that of the row, copies included.

    Documents without words are linked with nothing. Rows without a doc_id are
    linked with nothing and keep a null component_id. Rows that share a doc_id
    are one node; if their n-grams differ, n_links counts them as different
    documents. Letters A-Z count as lower case.
    """
    sets = stored(document_sets(documents, size), "ngram-sets")
    filled = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        filled.select("set_key", "n_shingles", "doc_id").distinct().groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")),
        "set-classes",
    )
    limit = largest_small_set(similarity)
    large = filled.where(F.col("n_shingles") > limit)
    candidates = stored(_candidates(large, classes, similarity), "similar-classes")
    chosen = stored(
        among(large, candidates, "doc_id", "set_key").dropDuplicates(["doc_id", "set_key"]), "similar-sets"
    )
    groups = components(_meeting(_rare_lists(chosen, similarity))).withColumnRenamed("node", "set_key")
    large_links = _scan_groups(chosen, groups.join(candidates.drop("n_shingles"), "set_key"), similarity)
    small = filled.where(F.col("n_shingles") * _thousandths(similarity) <= limit * 1000).drop("n_shingles").join(
        classes, ["doc_id", "set_key"]
    ).dropDuplicates(["doc_id", "set_key"])
    links = stored(large_links.unionAll(_subset_links(small, similarity)), "similar-links")

    first = classes.select("set_key", F.col("doc_id").alias("same_set_id"), "copies")
    copies = filled.select("doc_id", "set_key").join(first, "set_key").where("doc_id != same_set_id")
    found = components(copies.select("doc_id", "same_set_id").unionAll(links.select("doc_id", "least")))
    numbers = first.join(links.groupBy("set_key").agg(F.sum("n_links").alias("_others")), "set_key", "left").select(
        "set_key", "same_set_id", (F.col("copies") - 1 + F.coalesce("_others", F.lit(0))).alias("n_links")
    )
    has_id = F.col("doc_id").isNotNull()
    return (
        sets.select("doc_id", "n_shingles", "set_key").join(numbers, "set_key", "left")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
            F.when(has_id, F.coalesce("same_set_id", "doc_id")).alias("same_set_id"),
            F.when(has_id, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        )
    )
