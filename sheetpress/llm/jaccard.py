"""Cluster near duplicates with an exact Jaccard self-join on word shingles.

An R-tree of the whole corpus does not fit on one machine, so Spark assigns documents to blocks such
that every similar pair shares a block, then splits the blocks into tiles of bounded size. Each tile
builds an R-tree of count vectors, searches it and verifies the candidate pairs. All edges between
distinct sets come from this step.

Each slice of a large block is first joined with the block's anchor, its most typical document,
which connects a cluster of near duplicates in linear time. Only members still disconnected from the
anchor are then compared with the whole block. No pair is missed, and pairs that are already
connected are never emitted.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpress.llm.batches import slice_batches, sanitize_text
from sheetpress.llm.count_tree import find_similar_pairs
from sheetpress.llm.shingles import build_set_profiles, iter_shingle_sets
from sheetpress.operators.components import connected_components
from sheetpress.operators.joins import (
    anti_join,
    lookup_join,
    salted_join,
    semi_join,
    bitmap_prefilter,
)
from sheetpress.session import shuffle_partitions
from sheetpress.storage import stage_as_parquet
from sheetpress.tasks import Batches

SHINGLES_PER_SLICE = 2**20

# Within a group, the document with the lowest value of this sort key becomes the anchor.
_ANCHOR_PRIORITY = "struct(-typical, doc_id)"
_TILE_KEY = ["anchor", "slice", "other_slice"]
_LINKS_PER_BATCH = 10_000
# Each tile member is five numbers, so this caps the broadcast at tens of megabytes.
_MAX_BROADCAST_MEMBERS = 500_000


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    docs_per_slice: int = 96,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's lowest id).

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their hashed shingle sets is at least ``threshold`` (inclusive). A text with fewer
    than ``shingle_words`` words forms a single shingle. A text that is null or has no words has an
    empty set and matches nothing. Texts are never truncated.

    Rows that share an id are one document, which can match through any of its texts. A row with a
    null id matches nothing and has a null component. ``docs_per_slice`` only affects tile size.
    """
    blocks = _BlockedCorpus(docs, shingle_words, threshold, docs_per_slice)
    edges = blocks.join(_build_anchor_tiles(blocks.members), spanning=True)
    components = _assign_component_ids(edges, blocks.copies)

    tiles = stage_as_parquet(
        _build_unmatched_tiles(_flag_unmatched_members(blocks.members, components))
    )
    if not tiles.isEmpty():
        components = _assign_component_ids(
            blocks.join(tiles, spanning=True), components.toDF("a", "b")
        )
    return blocks.profiles.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(size) AS n_shingles",
        "nvl(component_id, doc_id) AS component_id",
    )


def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    docs_per_slice: int = 1_000,
) -> DataFrame:
    """Return similar pairs as ``doc_id``, ``other_id`` (the lower id) and ``similarity``.

    These are the edges behind ``jaccard_components``. Documents with identical shingle sets are
    represented by the lowest id and paired only with it. Every similar pair of distinct sets is
    listed once. The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer
    ``jaccard_components`` for deduplication.
    """
    blocks = _BlockedCorpus(docs, shingle_words, threshold, docs_per_slice)
    unmatched = blocks.members.selectExpr("*", "doc_id AS label", "true AS is_stray")
    edges = blocks.join(
        stage_as_parquet(_build_unmatched_tiles(unmatched)), spanning=False
    )
    edges = edges.union(blocks.copies.selectExpr("a", "b", "1D"))
    return (
        edges.groupBy("a", "b")
        .max("similarity")
        .toDF("doc_id", "other_id", "similarity")
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose id is null or the lowest in its component, with all columns.

    If several rows share a lowest id, keep the one whose text sorts first. Few other rows are
    shuffled.
    """
    duplicate_ids = stage_as_parquet(
        components.groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1 AND doc_id IS NOT NULL")
    )
    keyed = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS document")
    tied_rows = semi_join(
        keyed, duplicate_ids.filter("doc_id = component_id").select("doc_id")
    )
    first_by_text = F.expr(
        "min_by(document, struct(document.text, to_json(document))) AS document"
    )
    deduped = tied_rows.groupBy("doc_id").agg(first_by_text)
    return (
        anti_join(keyed, duplicate_ids.select("doc_id"))
        .unionByName(deduped)
        .select("document.*")
    )


class _BlockedCorpus:
    """A corpus after blocking: shingle set ``profiles``, exact ``copies`` and block ``members``."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, docs_per_slice: int
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        self._width = width
        self._ratio = Fraction(threshold).limit_denominator(10**6)
        self._texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        self.profiles = stage_as_parquet(
            build_set_profiles(self._texts, width, self._ratio)
        )
        valid_profiles = self.profiles.filter("size > 0 AND doc_id IS NOT NULL")
        self.copies = stage_as_parquet(_find_exact_duplicates(valid_profiles))
        distinct_sets = anti_join(
            valid_profiles, self.copies.selectExpr("a AS doc_id", "digest")
        )
        self.members = _with_loads(
            _assign_blocks(distinct_sets, self._ratio), docs_per_slice
        )

    def join(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return the edges ``a``-``b`` between labels within each tile, with their ``similarity``.

        Tiles receive texts, which are half the size of their shingles. If there are few enough
        tile members to broadcast, the texts are shuffled once instead of twice.
        """
        if tiles.count() <= _MAX_BROADCAST_MEMBERS:
            tile_texts = self._texts.join(F.broadcast(tiles), "doc_id")
        else:
            tile_texts = bitmap_prefilter(self._texts, tiles.select("doc_id")).join(
                tiles, "doc_id"
            )
        search = partial(_search_tiles, self._width, self._ratio, spanning)
        return (
            tile_texts.repartition(shuffle_partitions(tiles.sparkSession), *_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "doc_id")
            .mapInArrow(search, "a bigint, b bigint, similarity double")
        )


def _search_tiles(
    width: int, ratio: Fraction, spanning: bool, batches: Batches
) -> Batches:
    """Find similar pairs in rows sorted by tile, keeping one tile in memory at a time."""
    members = (
        member
        for batch in slice_batches(batches, "text")
        for member in zip(
            zip(*[batch[name].to_pylist() for name in _TILE_KEY]),
            batch["label"].to_pylist(),
            iter_shingle_sets(batch["text"], width),
        )
    )
    tiles = (zip(*tile) for _, tile in groupby(members, itemgetter(0)))
    edges = (
        (labels[j], labels[i], similarity)
        for _, labels, shingle_sets in tiles
        for i, j, similarity in find_similar_pairs(
            shingle_sets, labels, ratio, spanning
        )
    )
    for chunk in batched(edges, _LINKS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), ["a", "b", "similarity"]
        )


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return an edge from each duplicate ``a`` to ``b``, the lowest id with an identical set."""
    groups = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("b"), F.max("doc_id").alias("last")
    )
    canonical_ids = stage_as_parquet(groups.filter("b < last").drop("last"))
    doc_digests = profiles.selectExpr("digest", "doc_id AS a")
    return lookup_join(doc_digests, canonical_ids, "digest", "inner").filter("a != b")


def _assign_blocks(profiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``anchor``, ``doc_id`` and ``size`` such that every similar pair shares an anchor.

    Postings for a rare key are processed in one task. Postings for a hot key are first aggregated
    to one row per set size, then joined back to the anchor assigned to that row.
    """
    rare = _build_postings(profiles, "rare_keys", "0", ratio)
    shared = rare.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter(
        "n > 1"
    )
    by_rare_keys = _assign_anchors(
        shared.withColumns({"n": F.lit(1), "claim": F.expr(_ANCHOR_PRIORITY)})
    )

    hot = _build_postings(profiles, "hot_keys", "n_rare_keys", ratio)
    join_key = "struct(key, size) AS slot"
    agg_exprs = (
        "count(*) AS n",
        "max(reach) AS reach",
        f"min({_ANCHOR_PRIORITY}) AS claim",
    )
    hot_anchors = _assign_anchors(
        hot.groupBy("key", "size").agg(*map(F.expr, agg_exprs))
    )
    hot_anchors = stage_as_parquet(
        hot_anchors.selectExpr(join_key, "anchor", "least_size")
    )
    by_hot_keys = lookup_join(
        hot.selectExpr("*", join_key), hot_anchors, "slot", "inner"
    )

    columns = ["anchor", "doc_id", "size"]
    return (
        by_hot_keys.filter("reach >= least_size")[columns]
        .union(by_rare_keys[columns])
        .distinct()
    )


def _build_postings(
    profiles: DataFrame, keys_col: str, offset_sql: str, ratio: Fraction
) -> DataFrame:
    """Build inverted index postings, one row per set and key.

    If a key is the first shingle that two sets share, its position bounds their overlap. This
    positional filter gives ``reach``, the maximum size of a matching set.
    """
    max_overlap = f"bigint(size - {offset_sql} - position)"
    max_size = f"{max_overlap} * {ratio.numerator + ratio.denominator} DIV {ratio.numerator} - size"
    return profiles.selectExpr(
        "*", f"posexplode({keys_col}) AS (position, key)"
    ).selectExpr("key", "size", f"{max_size} AS reach", "typical", "doc_id")


def _assign_anchors(postings: DataFrame) -> DataFrame:
    """Keep postings with a candidate match on their key, adding ``anchor`` and ``least_size``.

    A key's postings are sorted by size and split into groups wherever the next size exceeds the
    ``reach`` of every smaller set. Each group is assigned to the block of its most typical member,
    so the many keys of one near-duplicate cluster map to few blocks.
    """
    size_window = Window.partitionBy("key").orderBy("size", "claim")
    max_prior_reach = F.max("reach").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = Window.partitionBy("key", "part")
    return (
        postings.withColumn("is_gap", max_prior_reach < F.col("size"))
        .withColumn("part", F.count_if("is_gap").over(size_window))
        .select(
            "*",
            F.min("claim").over(group_window)["doc_id"].alias("anchor"),
            F.min("size").over(group_window).alias("least_size"),
            F.sum("n").over(group_window).alias("n_in_part"),
        )
        .filter("n_in_part > 1 AND reach >= least_size")
    )


def _with_loads(members: DataFrame, docs_per_slice: int) -> DataFrame:
    """Add each member's ``load`` (fraction of a slice's capacity) and the total ``block_load``."""
    load = F.greatest(F.lit(1 / docs_per_slice), F.col("size") / SHINGLES_PER_SLICE)
    # Decimal sums are exact, so a block's partial loads add up to its total.
    with_load = stage_as_parquet(
        members.withColumn("load", load.cast("decimal(12, 6)"))
    )
    blocks = _with_group_aggregates(
        with_load, "anchor", "sum(load) AS block_load", "count(*) AS n_members"
    )
    return stage_as_parquet(blocks.filter("n_members > 1"))


def _build_anchor_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block slice, replicating the block's anchor into each."""
    sliced = members.selectExpr(
        "anchor", "doc_id", f"{_slice_sql('block_load')} AS slice"
    )
    tiles = sliced.selectExpr(
        "anchor", "slice", "explode(array(doc_id, anchor)) AS doc_id"
    )
    return stage_as_parquet(
        tiles.distinct().selectExpr("*", "slice AS other_slice", "doc_id AS label")
    )


def _flag_unmatched_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's component as ``label``, setting ``is_stray`` if it is not the anchor's.

    Single-slice blocks have already been fully compared and are excluded.
    """
    labelled = (
        members.filter("block_load > 1")
        .join(components, "doc_id", "left")
        .selectExpr(
            "anchor",
            "doc_id",
            "load",
            "block_load",
            "nvl(component_id, doc_id) AS label",
        )
    )
    anchor_components = components.toDF("anchor", "home")
    joined = salted_join(labelled, anchor_components, ["anchor"], "doc_id", "left")
    return stage_as_parquet(
        joined.withColumn("is_stray", F.expr("label != nvl(home, anchor)"))
    )


def _build_unmatched_tiles(flagged: DataFrame) -> DataFrame:
    """Build tiles that compare each unmatched member with every other member of its block.

    Slices of unmatched members are numbered first, and each is paired with itself and every later
    slice.
    """
    matched_slice = f"ceil(stray_load) + {_slice_sql('block_load - stray_load')}"
    n_paired_slices = (
        "ceil(stray_load) + if(is_stray, ceil(block_load - stray_load), 0)"
    )
    return (
        _with_group_aggregates(
            flagged, "anchor", "sum(if(is_stray, load, 0)) AS stray_load"
        )
        .filter("stray_load > 0")
        .selectExpr(
            "*",
            f"bigint(if(is_stray, {_slice_sql('stray_load')}, {matched_slice})) AS own",
            f"explode(sequence(0L, bigint({n_paired_slices}) - 1)) AS partner",
        )
        .selectExpr(
            "anchor",
            "least(own, partner) AS slice",
            "greatest(own, partner) AS other_slice",
            "doc_id",
            "label",
        )
    )


def _slice_sql(load_sql: str) -> str:
    return f"pmod(xxhash64(doc_id, anchor), bigint(ceil({load_sql})))"


def _assign_component_ids(*edge_dfs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every document connected to another."""
    string_edges = (
        df.selectExpr("string(a) AS a", "string(b) AS b") for df in edge_dfs
    )
    nodes = connected_components(reduce(DataFrame.union, string_edges))
    nodes = stage_as_parquet(nodes.selectExpr("bigint(node) AS doc_id", "component"))
    labelled = _with_group_aggregates(nodes, "component", "min(doc_id) AS component_id")
    return stage_as_parquet(labelled.select("doc_id", "component_id"))


def _with_group_aggregates(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group into one partition."""
    return lookup_join(
        df, stage_as_parquet(df.groupBy(key).agg(*map(F.expr, agg_exprs))), key, "inner"
    )
