"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Compute the document frequency of each shingle. Shingles unique to one document count towards its
   set size and are then pruned, as are documents with too few shared shingles to match.
2. Sort each remaining set by ascending frequency and choose its prefix by cost (:mod:`.prefixes`).
   Identical sets are deduplicated to their smallest id.
3. Every shingle has an owner, one of the documents containing it. Assign each set to the candidate
   group (``circle``) of every owner in its prefix, so matching sets always share a group and a
   near-duplicate cluster needs only a few groups. The tokens remaining from that prefix position
   determine the maximum size of a matching set (``reach``).
4. Split groups into blocks of bounded size. Each task joins one *tile* of one or two blocks.

Shingles are compared by 64-bit fingerprints, so for two documents of a million words each, there is
about a one in ten million chance that a hash collision changes the overlap by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import prefixes, ragged
from tripmart.llm.components import connected_components
from tripmart.llm.execution import (
    skew_safe_join,
    broadcast_if_small,
    hash_bucket,
    map_groups,
    map_sorted_groups,
    deduplicate_by_id,
    materialize,
    select_texts,
)
from tripmart.llm.postings import (
    FingerprintStats,
    PostingExchange,
    Postings,
    pack,
    packed_ddl,
    unpack,
)
from tripmart.llm.words import TokenizedTexts, ngram_fingerprints

# When sizing blocks, a set weighs one unit (the `seats` column) per this many shingles.
_SHINGLES_PER_SIZE_UNIT = 2000
_TILE_KEYS = ["circle", "low_block", "high_block"]
_SHINGLE_SETS_SCHEMA = """doc_id long, n_shingles long, shingles binary, digest binary, matches int, seats long,
    centrality double, circles array<struct<circle: long, reach: long>>"""
_FOREST_SCHEMA = """circle long, doc_id long, n_shingles long, reach long, seats long, root long,
    settled boolean"""


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is
    a single shingle. Null or blank texts have no shingles and never match. Rows with a null id are
    dropped, and duplicate ids keep only the greatest text. ``block_sets`` limits how many sets a
    task holds in memory and does not affect the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        percent: int = 75,
        block_sets: int = 512,
    ):
        if width < 1 or block_sets < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width and block_sets must be positive, and percent from 1 to 100"
            )
        self._percent = percent
        self._block_sets = block_sets
        self._sets = materialize(
            _build_shingle_sets(
                deduplicate_by_id(select_texts(documents)), width, percent
            )
        )

        by_digest = self._sets.filter("digest IS NOT NULL").groupBy("digest")
        class_ids = materialize(by_digest.agg(F.min("doc_id").alias("class_id")))
        classes = skew_safe_join(
            self._sets.drop("shingles"), class_ids, "digest", "doc_id"
        )
        self._classes = materialize(
            classes.withColumn("class_id", F.coalesce("class_id", "doc_id"))
        )

        members = self._classes.filter("doc_id = class_id").select(
            "doc_id", "n_shingles", "seats", "centrality", F.inline("circles")
        )
        # The smaller set of a matching pair has reach >= n_shingles, so prune groups without such a
        # set. This often eliminates pages that only share a template.
        candidate_groups = members.groupBy("circle").agg(
            self._blocks_for(F.col("seats")).alias("blocks"),
            F.max_by("doc_id", "centrality").alias("anchor"),
            F.expr("count(*) > 1 AND bool_or(reach >= n_shingles)").alias("may_link"),
        )
        self._circles = materialize(
            candidate_groups.filter("may_link").drop("may_link")
        )
        self._members = skew_safe_join(
            members, self._circles, "circle", "doc_id", "inner"
        )

    def classes(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, class_id)``; identical sets share their smallest id."""
        return self._classes.select("doc_id", "n_shingles", "class_id")

    def pairs(self) -> DataFrame:
        """Return ``(left_id, right_id, n_shared, jaccard)`` for every matching pair of classes.

        The number of pairs is quadratic in the size of a near-duplicate cluster.
        :meth:`components` avoids enumerating them.
        """
        assignments = self._tile_seats(
            self._members.withColumn("settled", F.lit(False))
        )
        schema = "left_id long, right_id long, n_shared long, jaccard double"
        return self._join_tiles(assignments, _emit_tile_pairs, schema).distinct()

    def components(self) -> DataFrame:
        """Return connected components as ``(doc_id, n_shingles, component_id, class_id)``.

        ``component_id`` is the smallest id in the component. Each block is first joined with itself
        and its group's anchor, the most central set. Sets connected to the anchor need not be
        compared with each other, nor do sets whose ``reach`` is too small. Only the rest are
        compared across blocks, so a large near-duplicate cluster takes linear work, except for
        members just below the similarity threshold with the anchor.
        """
        forest = materialize(
            self._join_tiles(self._block_seats(), _find_tile_components, _FOREST_SCHEMA)
        )
        multi_block_groups = self._circles.filter("blocks > 1").select("circle")
        if not multi_block_groups.isEmpty():
            members = skew_safe_join(
                forest, multi_block_groups, "circle", "doc_id", "inner"
            )
            assignments = self._tile_seats(self._of_unfinished_circles(members))
            forest = forest.union(
                materialize(
                    self._join_tiles(assignments, _find_tile_components, _FOREST_SCHEMA)
                )
            )
        roots = connected_components(forest.select("doc_id", "root")).toDF(
            "class_id", "root"
        )
        return skew_safe_join(self.classes(), roots, "class_id", "doc_id").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "class_id").alias("component_id"),
            "class_id",
        )

    def _blocks_for(self, weight: Column) -> Column:
        return F.ceil(F.sum(weight) / self._block_sets)

    def _block_seats(self) -> DataFrame:
        """Assign members to one tile per block, replicating the group's anchor to each tile."""
        members = self._members.filter("doc_id != anchor").select(
            "circle",
            "doc_id",
            "reach",
            hash_bucket(F.col("blocks"), "doc_id"),
            F.lit(False),
        )
        anchors = self._circles.selectExpr(
            "circle", "anchor", "NULL", "explode(sequence(0, blocks - 1))", "true"
        )
        assignments = members.union(anchors).toDF(
            "circle", "doc_id", "reach", "low_block", "is_anchor"
        )
        return assignments.withColumns(
            {"high_block": F.col("low_block"), "side": F.col("doc_id")}
        )

    def _of_unfinished_circles(self, members: DataFrame) -> DataFrame:
        """Return the members of groups that still have unsettled sets, updating ``settled``.

        Members that could only match the smallest sets in their group are marked settled. Those
        smallest sets are marked unsettled, so no match is lost, at the cost of one extra block.
        """
        group_window = Window.partitionBy("circle")
        sizes = members.groupBy("circle", "n_shingles").agg(
            F.sum("seats").alias("seats"), F.bool_and("settled").alias("settled")
        )
        preceding_weight = F.sum("seats").over(
            group_window.orderBy("n_shingles")
        ) - F.col("seats")
        size_cutoffs = (
            sizes.withColumns(
                {
                    "smaller": preceding_weight,
                    "finished": F.bool_and("settled").over(group_window),
                }
            )
            .filter(~F.col("finished") & (F.col("smaller") < self._block_sets))
            .groupBy("circle")
            .agg(F.max("n_shingles").alias("bar"))
        )
        unfinished = skew_safe_join(
            members, materialize(size_cutoffs), "circle", "doc_id", "inner"
        )
        return unfinished.withColumn(
            "settled", F.expr("n_shingles >= bar AND (settled OR reach < bar)")
        )

    def _tile_seats(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles so each unsettled member is compared with its whole group."""
        settled, weight = F.col("settled"), F.col("seats")
        block_counts = members.groupBy("circle").agg(
            self._blocks_for(F.when(settled, 0).otherwise(weight)).alias("open"),
            self._blocks_for(F.when(settled, weight).otherwise(0)).alias("closed"),
        )
        n_open, n_closed = F.col("open"), F.col("closed")
        settled_block = F.when(settled, n_open + hash_bucket(n_closed, "doc_id"))
        last_paired_block = F.when(settled, n_open).otherwise(n_open + n_closed) - 1
        active_members = skew_safe_join(
            members,
            materialize(block_counts.filter("open > 0")),
            "circle",
            "doc_id",
            "inner",
        )
        block_pairs = active_members.select(
            "circle",
            "doc_id",
            "reach",
            settled_block.otherwise(hash_bucket(n_open, "doc_id")).alias("own"),
            F.explode(F.sequence(F.lit(0), last_paired_block)).alias("other"),
        )
        return block_pairs.select(
            "circle",
            "doc_id",
            "reach",
            F.least("own", "other").alias("low_block"),
            F.greatest("own", "other").alias("high_block"),
            F.expr("if(own = other, doc_id, own)").alias("side"),
            F.lit(False).alias("is_anchor"),
        )

    def _join_tiles(
        self, assignments: DataFrame, process_tile, schema: str
    ) -> DataFrame:
        sets = self._sets.filter("shingles IS NOT NULL")
        sets = sets.select("doc_id", "n_shingles", "shingles", "matches", "seats")
        tiles = assignments.join(sets, "doc_id").repartition(*_TILE_KEYS)
        sorted_tiles = tiles.sortWithinPartitions(*_TILE_KEYS, "doc_id")
        return map_sorted_groups(
            sorted_tiles,
            _TILE_KEYS,
            partial(process_tile, percent=self._percent),
            schema,
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` connected component.

    Blank texts are all kept. Rows with a null id are dropped, and duplicate ids keep one row.
    """
    unique_docs = deduplicate_by_id(documents)
    components = JaccardJoin(unique_docs, width, percent).components()
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return unique_docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _build_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one row per document. Those that cannot match have only an id and a set size."""
    exchange = PostingExchange(texts, partial(_build_shingle_postings, width=width))
    shared_shingles = exchange.resolve(
        partial(_pack_shared_shingles, buckets=exchange.buckets),
        packed_ddl("prints", "docs", "tags", "counts", "owners"),
    )
    return map_groups(
        shared_shingles,
        "bucket",
        partial(_assemble_sets, percent=percent),
        _SHINGLE_SETS_SCHEMA,
    )


def _build_shingle_postings(chunk: pa.RecordBatch, width: int) -> Postings:
    """Emit each text's distinct shingles (tag 0) and one header (tag = shingle count + 1)."""
    doc_ids = chunk["doc_id"].to_numpy()
    words = TokenizedTexts(chunk["text"], lower=True)
    fingerprints, text_indices, _ = words.grams(width)
    is_first = ~ragged.duplicate_mask(fingerprints, text_indices)
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_fingerprints = [
        ngram_fingerprints(
            words.prints[words.bounds[i] : words.bounds[i + 1]], words.counts[i]
        )
        for i in short_indices
    ]
    text_indices = np.concatenate((text_indices[is_first], short_indices))
    return Postings(
        np.concatenate(
            (fingerprints[is_first], *short_fingerprints, ragged.mix64(doc_ids))
        ),
        np.concatenate((doc_ids[text_indices], doc_ids)),
        np.concatenate(
            (
                np.zeros_like(text_indices),
                np.bincount(text_indices, minlength=len(doc_ids)) + 1,
            )
        ),
    )


def _pack_shared_shingles(
    postings: Postings, holders: FingerprintStats, buckets: int
) -> list:
    keep_mask = (holders.counts > 1) | (postings.tags > 0)
    columns = [
        column[keep_mask] for column in (*postings, holders.counts, holders.owners)
    ]
    return pack(ragged.mix64(postings.docs[keep_mask]) % buckets, *columns)


def _assemble_sets(bucket: pa.Table, percent: int) -> list:
    fingerprints, doc_ids, tags, counts, owners = unpack(bucket)
    doc_order = np.lexsort((-tags, doc_ids))
    bounds = ragged.run_bounds(doc_ids[doc_order]).tolist()
    rows = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        header = doc_order[start]
        shared = doc_order[start + 1 : end]
        size = int(tags[header]) - 1
        summary = (None,) * 6
        if size and len(shared) >= prefixes.min_overlap(size, percent):
            shared = shared[np.lexsort((fingerprints[shared], counts[shared]))]
            summary = _summarize_shingle_set(
                fingerprints[shared], counts[shared], owners[shared], size, percent
            )
        rows.append((doc_ids[header], size, *summary))
    return list(zip(*rows))


def _summarize_shingle_set(
    shared_shingles: np.ndarray,
    counts: np.ndarray,
    owners: np.ndarray,
    size: int,
    percent: int,
) -> tuple:
    shingle_bytes = shared_shingles.tobytes()
    min_prefix_length = len(shared_shingles) - prefixes.min_overlap(size, percent) + 1
    group_ids, first_positions = np.unique(
        owners[:min_prefix_length], return_index=True
    )
    max_candidate_sizes = prefixes.max_candidate_size(
        size, len(shared_shingles) - first_positions, percent
    )
    return (
        shingle_bytes,
        xxhash.xxh3_128_digest(shingle_bytes) if len(shared_shingles) == size else None,
        prefixes.choose_prefix_match_count(counts, min_prefix_length),
        -(-len(shared_shingles) // _SHINGLES_PER_SIZE_UNIT),
        np.log(counts).sum() / size,
        list(zip(group_ids.tolist(), max_candidate_sizes.tolist())),
    )


def _find_tile_matches(
    tile: list[dict], percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    tokens = [np.frombuffer(member["shingles"], np.int64) for member in tile]
    sizes, matches, sides = (
        np.array([member[name] for member in tile])
        for name in ("n_shingles", "matches", "side")
    )
    return prefixes.find_similar_sets(tokens, sizes, matches, sides, percent)


def _emit_tile_pairs(members: Iterator[dict], percent: int) -> Iterator[tuple]:
    tile = list(members)
    for probe, neighbors, overlaps in _find_tile_matches(tile, percent):
        right = tile[probe]
        for neighbor, overlap in zip(neighbors.tolist(), overlaps.tolist()):
            left = tile[neighbor]
            union_size = left["n_shingles"] + right["n_shingles"] - overlap
            yield left["doc_id"], right["doc_id"], overlap, overlap / union_size


def _find_tile_components(members: Iterator[dict], percent: int) -> Iterator[tuple]:
    """Yield each member with its component's smallest id and whether it connects to the anchor."""
    tile = list(members)
    roots = np.arange(len(tile))
    for probe, neighbors, _ in _find_tile_matches(tile, percent):
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[probe] = merge_mask[roots[neighbors]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    anchor_roots = {
        root for member, root in zip(tile, roots.tolist()) if member["is_anchor"]
    }
    for member, root in zip(tile, roots.tolist()):
        values = (
            member[name]
            for name in ("circle", "doc_id", "n_shingles", "reach", "seats")
        )
        yield *values, tile[root]["doc_id"], root in anchor_roots
