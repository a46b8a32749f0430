"""Jaccard similarity self-join that finds near-duplicate document pairs and clusters.

Documents with identical shingle sets form an equivalence class, and only the one with the smallest
id is searched. Matches and candidates are never capped: a cell that is too large for one task is
split into blocks, and block pairs that may still contain a match are searched as well. Shingles are
compared by their 64-bit hashes.

A null text, or one without words, has an empty set and matches nothing. A row with a null id gets
a shingle count but is excluded from matching. Rows with the same id are treated as one document
with the union of their matches. Columns other than ``doc_id`` and ``text`` are ignored, and empty
input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrollup.llm.arrays import HashSet, list_array, mix64, struct_array, segment_sums
from dnsrollup.llm.frames import (
    get_shuffle_partitions,
    unique_column_name,
    with_arrow_columns,
)
from dnsrollup.llm.jaccard.cells import (
    FrequentShingles,
    assign_cells,
    prune_by_overlap_bound,
)
from dnsrollup.llm.jaccard.divide_skip import SetBlock
from dnsrollup.llm.jaccard.shingles import Similarity, shingle_sets
from dnsrollup.plans.components import connected_components
from dnsrollup.plans.joins import broadcast_if_small, join_skewed
from dnsrollup.plans.scratch import materialize

# A shingle found in at least this many texts of one block is assumed to be frequent in the corpus.
_MIN_BLOCK_FREQUENCY = 8
_DUPLICATES_PER_TASK = 1024

_SET_KEY = ["n_shingles", "hash_sum", "mixed_sum"]
_PROFILE_SCHEMA = (
    "n_shingles BIGINT, hash_sum BIGINT, mixed_sum BIGINT,"
    " frequent ARRAY<STRUCT<shingle: BIGINT, holders: BIGINT>>"
)


@dataclass(frozen=True)
class BlockSize:
    """Target average number of documents and shingles per block of a cell."""

    docs: int
    shingles: int

    def blocks_for(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by rows matching ``condition``."""
        shingles = F.sum(F.when(condition, F.col("n_shingles")).otherwise(0))
        return F.ceil(
            F.greatest(F.count_if(condition) / self.docs, shingles / self.shingles)
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard self-join. Block sizes bound per-task memory and do not affect the result."""

    similarity: Similarity = Similarity()
    first_blocks: BlockSize = BlockSize(docs=128, shingles=1 << 18)
    paired_blocks: BlockSize = BlockSize(docs=1024, shingles=1 << 19)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each row.

        ``component_id`` is the smallest id in the connected component, and ``class_id`` is the
        smallest id with the same shingle set. Documents known to be connected are not compared
        again, so a near-duplicate cluster of any size costs about one search per member.
        """
        classes, cell_docs = self._seat(docs)
        n_rows = cell_docs.count()
        block_labels = materialize(
            self._connect_within_blocks(cell_docs), "links", n_rows
        )
        labels = block_labels.union(
            self._connect_across_blocks(cell_docs, block_labels)
        )
        edges = labels.select("doc_id", "label").union(_link_duplicate_ids(classes))
        nodes = materialize(
            connected_components(edges.toDF("a", "b"), n_rows), "groups", n_rows
        )
        min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
        clusters = join_skewed(nodes, min_ids, ["component"]).withColumnRenamed(
            "node", "class_id"
        )
        return join_skewed(classes, clusters, ["class_id"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(smallest, class_id) AS component_id",
            "class_id",
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of classes, and the ``class_id`` of each ``doc_id``.

        Each pair has ``left_id`` < ``right_id``, ``overlap`` and ``jaccard``. The number of pairs
        is quadratic in the size of a near-duplicate cluster; ``components`` avoids listing them.
        """
        classes, cell_docs = self._seat(docs)
        similarity = self.similarity

        def find_pairs(tile: pa.Table) -> pa.Table:
            return _find_similar_pairs(tile, similarity)

        tiles = self._tiles(cell_docs.withColumn("is_loose", F.lit(True)))
        schema = "left_id BIGINT, right_id BIGINT, overlap BIGINT, jaccard DOUBLE"
        matches = tiles.groupBy("cell", "low", "high").applyInArrow(find_pairs, schema)
        return matches.filter("left_id < right_id").distinct(), classes

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to rows with a component's smallest id or a null id, keeping all columns."""
        temp_col = unique_column_name(docs, "spare_id")
        duplicates = self.components(docs).filter("doc_id != component_id")
        duplicate_ids = materialize(
            duplicates.select(F.col("doc_id").alias(temp_col)), "dropped"
        )
        is_duplicate = F.col("doc_id") == F.col(temp_col)
        return docs.join(broadcast_if_small(duplicate_ids), is_duplicate, "left_anti")

    def _seat(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's class, and each class's text once per cell it shares with another."""
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        profiles = materialize(
            _profile_shingle_sets(texts, self.similarity.words), "profiles"
        )
        searchable = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives = searchable.groupBy(*_SET_KEY).agg(
            F.min("doc_id").alias("first_id")
        )
        class_id_expr = (
            "if(doc_id IS NULL, NULL, coalesce(first_id, doc_id)) AS class_id"
        )
        classes = join_skewed(
            profiles.drop("frequent"), representatives, _SET_KEY, "left"
        )
        n_docs, n_postings = profiles.agg(F.count("*"), F.sum("n_shingles")).first()
        classes = classes.selectExpr("doc_id", "n_shingles", class_id_expr)
        classes = materialize(classes, "classes", n_docs)

        members = assign_cells(
            texts.filter("doc_id IS NOT NULL"),
            classes.filter("doc_id = class_id AND n_shingles > 0"),
            FrequentShingles(searchable.selectExpr("doc_id", "inline(frequent)")),
            n_postings or 0,
            self.similarity,
        )
        members = prune_by_overlap_bound(
            materialize(members, "members", n_docs), self.similarity
        )
        cells = members.groupBy("cell").agg(
            F.count("*").alias("n_members"),
            self.first_blocks.blocks_for(F.lit(True)).alias("blocks"),
            F.max(F.struct("typicality", "n_shingles", "doc_id"))["doc_id"].alias(
                "pivot_id"
            ),
        )
        assignments = (
            join_skewed(members, cells.filter("n_members > 1"), ["cell"])
            .groupBy("doc_id")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.collect_set(F.struct("cell", "blocks", "pivot_id")).alias("seats"),
            )
        )
        assignments = broadcast_if_small(materialize(assignments, "seats", n_docs))
        non_blank_texts = texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        assigned_docs = materialize(
            non_blank_texts.join(assignments, "doc_id"), "seated"
        )
        return classes, assigned_docs.selectExpr("* EXCEPT (seats)", "inline(seats)")

    def _connect_within_blocks(self, cell_docs: DataFrame) -> DataFrame:
        """Search blocks independently, each including its cell's pivot (most typical member)."""
        is_shared_pivot = F.expr("doc_id = pivot_id AND blocks > 1")
        block_id = F.expr("pmod(xxhash64(doc_id), blocks)")
        members = cell_docs.filter(~is_shared_pivot).withColumn("block", block_id)
        # Replicate pivots in two stages so that no single task writes every copy for a huge cell.
        block_range = (
            f"sequence(block, least(block + {_DUPLICATES_PER_TASK}, blocks) - 1)"
        )
        pivots = (
            cell_docs.filter(is_shared_pivot)
            .selectExpr(
                "*",
                f"explode(sequence(0, blocks - 1, {_DUPLICATES_PER_TASK})) AS block",
            )
            .repartition(get_shuffle_partitions(cell_docs), "cell", "block")
            .withColumn("block", F.explode(F.expr(block_range)))
        )
        block_members = members.unionByName(pivots).withColumn("label", F.col("doc_id"))
        return self._connect(block_members, "cell", "block")

    def _connect_across_blocks(
        self, cell_docs: DataFrame, block_labels: DataFrame
    ) -> DataFrame:
        """Compare members not yet connected to their cell's pivot with the cell's other blocks."""
        labelled = cell_docs.filter("blocks > 1").join(
            block_labels, ["cell", "doc_id"], "left"
        )
        labelled = labelled.withColumn("label", F.coalesce("label", "doc_id"))
        tiles = self._tiles(
            labelled.withColumn("is_loose", F.expr("label != pivot_id"))
        )
        return self._connect(tiles, "cell", "low", "high")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Replicate members into tiles (block pairs).

        Each ``is_loose`` member shares at least one tile with every other member of its cell.
        """
        is_loose = F.col("is_loose")
        block_counts = members.groupBy("cell").agg(
            self.paired_blocks.blocks_for(is_loose).alias("n_loose"),
            self.paired_blocks.blocks_for(~is_loose).alias("n_tied"),
        )
        block = "if(is_loose, 0, n_loose) + pmod(xxhash64(doc_id), if(is_loose, n_loose, n_tied))"
        return (
            join_skewed(members, block_counts.filter("n_loose > 0"), ["cell"])
            .selectExpr(
                "*",
                "explode(sequence(0, n_loose + if(is_loose, n_tied, 0) - 1)) AS other",
            )
            .selectExpr(
                *members.columns,
                f"least({block}, other) AS low",
                f"greatest({block}, other) AS high",
            )
        )

    def _connect(self, members: DataFrame, *group_keys: str) -> DataFrame:
        similarity = self.similarity

        def label_block(block: pa.Table) -> pa.Table:
            return _label_connected_members(block, similarity)

        schema = "cell BIGINT, doc_id BIGINT, label BIGINT"
        return members.groupBy(*group_keys).applyInArrow(label_block, schema)


def _profile_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each set's size and 128-bit fingerprint, and each block's frequent shingles."""

    def profile_block(block: pa.Array) -> pa.StructArray:
        shingles, offsets = shingle_sets(block, shingle_size)
        return struct_array(
            n_shingles=np.diff(offsets),
            hash_sum=segment_sums(shingles, offsets, np.uint64).view(np.int64),
            mixed_sum=segment_sums(mix64(shingles), offsets, np.uint64).view(np.int64),
            frequent=_frequent_shingles_by_first_doc(shingles, offsets),
        )

    return with_arrow_columns(texts, profile_block, _PROFILE_SCHEMA, "text").drop(
        "text"
    )


def _frequent_shingles_by_first_doc(
    shingles: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    sorted_shingles = np.sort(shingles)
    lag = _MIN_BLOCK_FREQUENCY - 1
    frequent = np.unique(
        sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]]
    )
    positions, shingle_ids = HashSet(frequent).find(shingles)
    _, first_indices, doc_counts = np.unique(
        shingle_ids, return_index=True, return_counts=True
    )
    order = np.argsort(first_indices)
    positions = positions[first_indices[order]]
    entries = struct_array(
        shingle=shingles[positions].view(np.int64), holders=doc_counts[order]
    )
    return list_array(np.searchsorted(positions, offsets), entries)


def _link_duplicate_ids(classes: DataFrame) -> DataFrame:
    """Return edges between the classes of any id that appears with multiple texts."""
    min_class = F.min("class_id").alias("lowest")
    max_class = F.max("class_id").alias("highest")
    duplicate_ids = (
        classes.groupBy("doc_id").agg(min_class, max_class).filter("lowest < highest")
    )
    return classes.join(duplicate_ids, "doc_id").select("class_id", "lowest")


def _build_set_block(table: pa.Table, similarity: Similarity) -> SetBlock:
    return SetBlock(*shingle_sets(table["text"], similarity.words), similarity)


def _label_connected_members(block: pa.Table, similarity: Similarity) -> pa.Table:
    """Label members by component, preferring the pivot's id, and omit self-labelled rows."""
    labels = _build_set_block(block, similarity).connect(block["label"].to_numpy())
    pivot_id = block["pivot_id"][0].as_py()
    for pivot_label in labels[block["label"].to_numpy() == pivot_id][:1]:
        labels[labels == pivot_label] = pivot_id
    labelled = pa.table(
        {"cell": block["cell"], "doc_id": block["doc_id"], "label": labels}
    )
    return labelled.filter(labels != block["doc_id"].to_numpy())


def _find_similar_pairs(tile: pa.Table, similarity: Similarity) -> pa.Table:
    tile = tile.sort_by("doc_id")
    block = _build_set_block(tile, similarity)
    ids = tile["doc_id"].to_numpy()
    matches = [
        (i, *link) for i in range(len(ids)) for link in block.links(i, np.arange(i))
    ]
    right, left, overlap = np.array(matches, np.int64).reshape(-1, 3).T
    jaccard = overlap / (block.sizes[left] + block.sizes[right] - overlap)
    return pa.table(
        {
            "left_id": ids[left],
            "right_id": ids[right],
            "overlap": overlap,
            "jaccard": jaccard,
        }
    )
