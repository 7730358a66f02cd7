"""Near-duplicate article bodies: shingles, exact candidate search, components.

1. Each body becomes the set of its 5-token shingles (64-bit hashes).
   Bodies with fewer than 5 tokens have none and are left out.
2. Rows with identical shingle sets are collapsed first (one group by a
   hash of the sorted set), so a story stored many times costs one
   representative downstream, however large that group of copies is.
3. Two similar sets share one of their rarest shingles, so only stories
   that do are compared: first with the first story of a shingle, then
   among those that are not connected yet.
4. Links (similarity >= threshold) are merged into connected components,
   checkpointing each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergwire.functions import text as tx
from ergwire.session import checkpoint_root

SHINGLE_TOKENS = 5
THRESHOLD = 0.8


def shingle_set(toks: Column, k: int = SHINGLE_TOKENS) -> Column:
    """Sorted distinct hashes of the k-token windows of a token array."""
    def windows(t):
        n = F.size(t)
        starts = F.filter(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))), lambda i: i <= n - k + 1)
        return F.array_sort(
            F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(t, i, k), " "))))
        )

    return tx.bind(toks, windows)


def _jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components: (node, label = smallest id reached).

    Each round takes the smallest label of all neighbours and then the label
    of that label, so long chains shrink fast; rounds go on until nothing changes.
    """
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).distinct().checkpoint(eager=True)
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        proposed = edges.join(labels, edges.src == labels.node).select(F.col("dst").alias("node"), "label")
        nearest = labels.unionByName(proposed).groupBy("node").agg(F.min("label").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        updated = nearest.join(jump, "label").select("node", F.least("label", "further").alias("label")).checkpoint(eager=True)
        changed = updated.alias("u").join(labels.alias("l"), "node").where(F.col("u.label") != F.col("l.label"))
        labels = updated
        if changed.isEmpty():
            return labels


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(shingle, rep) for the rarest shingles of each set.

    Two sets of the wanted similarity share at least one of them: a set may
    lack a fifth of its shingles in the other one, and one more is listed.
    """
    each = sets.select("rep", F.size("sh").alias("n"), F.explode("sh").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    ordered = each.join(counts, "shingle").groupBy("rep").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("by_rarity")
    )
    listed = F.col("n") - F.ceil(F.col("n") * F.lit(THRESHOLD) - 1e-9).cast("int") + 1
    return ordered.select("rep", F.explode(F.slice("by_rarity", F.lit(1), listed)).alias("one")).where(
        "one.times > 1"
    ).select("rep", F.col("one.shingle").alias("shingle"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets reach the wanted similarity."""
    return (
        pairs.join(sets.select(F.col("rep").alias("a"), F.col("sh").alias("sa")), "a")
        .join(sets.select(F.col("rep").alias("b"), F.col("sh").alias("sb")), "b")
        .where(_jaccard(F.col("sa"), F.col("sb")) >= F.lit(THRESHOLD))
        .select("a", "b")
    )


def near_duplicate_stories(stored: DataFrame) -> DataFrame:
    """Rows in near-copy groups of two or more: id, group_id (smallest id), group_size.

    The search is exact. Stories that share a rare shingle are first compared
    with the first story of that shingle. What this connects needs no further
    comparison; only pairs that are still in different groups follow.
    """
    checkpoint_root(stored.sparkSession)
    # Shingle sets feed several branches below; materialize them once.
    rows = (
        stored.select("id", shingle_set(tx.tokens(tx.article_body())).alias("sh"))
        .where(F.size("sh") > 0)
        .withColumn("set_key", F.xxhash64("sh"))
        .checkpoint(eager=True)
    )
    reps = rows.groupBy("set_key").agg(F.min("id").alias("rep"))
    sets = reps.join(rows.select(F.col("id").alias("rep"), "sh"), "rep").select("rep", "sh").checkpoint(eager=True)
    nodes = sets.select(F.col("rep").alias("node"))
    lists = _rare_shingles(sets).checkpoint(eager=True)
    first = lists.groupBy("shingle").agg(F.min("rep").alias("a"))
    led = lists.join(first, "shingle").where("a != rep").select("a", F.col("rep").alias("b")).distinct()
    links = _similar(led, sets).checkpoint(eager=True)
    labelled = lists.join(connected_components(links, nodes).withColumnRenamed("node", "rep"), "rep")
    left = labelled.select("shingle", F.col("rep").alias("a"), F.col("label").alias("label_a"))
    right = labelled.select("shingle", F.col("rep").alias("b"), F.col("label").alias("label_b"))
    apart = left.join(right, "shingle").where("a < b AND label_a != label_b").select("a", "b").distinct()
    labels = connected_components(links.unionByName(_similar(apart.join(led, ["a", "b"], "left_anti"), sets)), nodes)
    members = rows.join(reps.select("set_key", "rep"), "set_key").join(
        labels.select(F.col("node").alias("rep"), "label"), "rep"
    )
    grouped = members.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("group_id"))
    return (
        members.join(grouped.where(F.col("group_size") >= 2), "label")
        .select("id", "group_id", "group_size")
    )
