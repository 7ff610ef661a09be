"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

1. Deduplicate the fingerprints, so only distinct values are linked.
2. Bucket the fingerprints by blocks of bits. Similar fingerprints match on some blocks, so each is
   compared within only a few *buckets*. Singleton buckets, the vast majority, are dropped.
3. Index each remaining bucket in a BK-tree, or several if the bucket is large. Executors build the
   trees and pack them into shards of bounded size.
4. Broadcast the shards if their measured size is small enough; otherwise send each shard only to its
   own probes. Each task emits only the edges needed to connect its matches, never all pairs.

The search is exact: no link is missed at any scale. A group's rows are never collected. Its minimum id
is aggregated map-side and joined back, and adaptive execution splits that join for a skewed group.

Texts are not truncated. Duplicate rows share a group, and a group whose ids are all null has a null id.
Extra columns are dropped by ``groups`` and preserved by ``deduplicate``. Empty input gives empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candleworks.llm.bktrees import BKForest
from candleworks.llm.columns import row_key, unique_column_name
from candleworks.llm.components import connected_components
from candleworks.llm.tasks import (
    Batches,
    add_package_to_worker_path,
    map_batches,
    map_texts,
)
from candleworks.operators.joins import lookup_join
from candleworks.scratch import materialize
from candleworks.session import get_shuffle_partitions

SEED = 42
_SHINGLES_PER_STEP = 1 << 16
_TREE_BYTES_PER_NODE = 24


@dataclass(frozen=True)
class SimHash:
    """Group documents that are transitively linked by fingerprints within Hamming distance ``max_distance``.

    Texts with no words, including nulls, all have fingerprint zero and so form one group. The last
    three settings only affect how the work is distributed. Raise ``key_blocks`` to 3 above roughly
    10 billion documents, where buckets start to fill with random collisions.
    """

    shingle_words: int = 3
    max_distance: int = 2
    key_blocks: int = 2
    shard_nodes: int = 50_000
    broadcast_bytes: int = 16 << 20

    def fingerprint(self, text: Column) -> Column:
        """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

        Words are split on ASCII whitespace, with A to Z lowercased. Every occurrence of a shingle
        counts, and a text with too few words is treated as a single shingle.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            return pa.array(
                [_compute_fingerprint(text, self.shingle_words) for text in encoded],
                pa.int64(),
            )

        return map_texts(text, compute_fingerprints, "long")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its group)."""
        members = self._members(documents)
        component_ids = materialize(
            members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
        )
        return members.join(component_ids, "group").select(
            "doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per group, with all its columns: the one with the lowest id, nulls last."""
        key_col = unique_column_name(documents, "_key")
        row_counts = (
            self._members(documents)
            .groupBy("group", "doc_id", "key")
            .agg(F.count("*").alias("copies"))
        )
        row_counts = materialize(row_counts)
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
        survivors = materialize(
            row_counts.groupBy("group").agg(F.min_by("key", sort_key).alias("winner"))
        )
        keep_flags = row_counts.join(survivors, "group").select(
            F.col("key").alias(key_col), "copies", F.expr("key = winner AS stays")
        )
        duplicates = materialize(keep_flags.where("copies > 1 OR NOT stays"))

        keyed = documents.withColumn(key_col, row_key())
        deduplicated = lookup_join(keyed, duplicates.select(key_col), [key_col], "anti")
        if not (
            duplicated_survivors := duplicates.where("stays").select(key_col)
        ).isEmpty():
            deduplicated = deduplicated.unionByName(
                lookup_join(
                    keyed, duplicated_survivors, [key_col], "semi"
                ).dropDuplicates([key_col])
            )
        return deduplicated.drop(key_col)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` between ``fingerprint`` values, giving the same components as all matching pairs."""
        bucket_keys = [
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in self._bucket_masks()
        ]
        distinct_fingerprints = fingerprints.select("fingerprint").distinct()
        entries = distinct_fingerprints.withColumn(
            "bucket", F.explode(F.array(*bucket_keys))
        )
        bucket_sizes = materialize(
            entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        )
        num_nodes = bucket_sizes.agg(F.sum("size")).first()[0] or 0
        num_shards = max(
            math.ceil(num_nodes / self.shard_nodes),
            get_shuffle_partitions(fingerprints.sparkSession),
        )

        def get_shard_id(tree_col: str) -> Column:
            return F.pmod(
                F.pmod("bucket", F.lit(num_shards)) + F.col(tree_col), F.lit(num_shards)
            )

        candidates = materialize(
            entries.join(bucket_sizes, "bucket")
            .withColumn("trees", F.ceil(F.col("size") / self.shard_nodes))
            .withColumn("tree", F.pmod(F.xxhash64("fingerprint"), "trees"))
        )
        add_package_to_worker_path()
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in BKForest._fields)]
        )
        forests = candidates.select(
            get_shard_id("tree").alias("shard"), "bucket", "fingerprint"
        ).groupBy("shard")
        forests = materialize(forests.applyInArrow(_build_shard, schema))
        if num_nodes * _TREE_BYTES_PER_NODE <= self.broadcast_bytes:
            forests = F.broadcast(forests)
        # Edges are undirected, so a fingerprint probes only its own tree and later trees in the bucket.
        probes = (
            candidates.withColumn(
                "probed", F.explode(F.sequence("tree", F.col("trees") - 1))
            )
            .groupBy(get_shard_id("probed").alias("shard"), "tree")
            .agg(F.collect_list(F.struct("bucket", "fingerprint")).alias("probes"))
        )
        return map_batches(
            probes.join(forests, "shard"), self._search_shards, "a long, b long"
        )

    def _members(self, documents: DataFrame) -> DataFrame:
        """Return each row's id, key, fingerprint and ``group`` (the minimum fingerprint in its component)."""
        fingerprint = self.fingerprint(F.col("text")).alias("fingerprint")
        fingerprinted = materialize(
            documents.select("doc_id", row_key().alias("key"), fingerprint)
        )
        components = connected_components(self.links(fingerprinted)).withColumnRenamed(
            "node", "fingerprint"
        )
        group = F.coalesce("root", "fingerprint").alias("group")
        return materialize(
            fingerprinted.join(components, "fingerprint", "left").select(
                *fingerprinted.columns, group
            )
        )

    def _bucket_masks(self) -> list[int]:
        """Return signed bit masks such that fingerprints within ``max_distance`` are equal under at least one."""
        num_blocks = self.max_distance + self.key_blocks
        blocks = [
            sum(1 << bit for bit in range(start, 64, num_blocks))
            for start in range(num_blocks)
        ]
        masks = map(sum, combinations(blocks, self.key_blocks))
        return [mask - (mask >> 63 << 64) for mask in masks]

    def _search_shards(self, batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                forest = BKForest(
                    *(
                        np.frombuffer(batch[name][row].as_py(), np.int64)
                        for name in BKForest._fields
                    )
                )
                buckets, probes = (
                    column.to_numpy()
                    for column in batch["probes"][row].values.flatten()
                )
                fingerprints, inverse = np.unique(
                    np.concatenate([probes, forest.fingerprints]), return_inverse=True
                )
                roots = np.arange(len(fingerprints))
                for probe_indices, node_indices in forest.search(
                    buckets, probes, self.max_distance
                ):
                    roots = _union_sets(
                        roots,
                        inverse[probe_indices],
                        inverse[len(probes) + node_indices],
                    )
                is_child = roots != np.arange(len(fingerprints))
                yield pa.record_batch(
                    {"a": fingerprints[is_child], "b": fingerprints[roots[is_child]]}
                )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _build_shard(entries: pa.Table) -> pa.Table:
    forest = BKForest.build(
        entries["bucket"].to_numpy(), entries["fingerprint"].to_numpy()
    )
    serialized = {name: [values.tobytes()] for name, values in forest._asdict().items()}
    return pa.table({"shard": entries["shard"][:1], **serialized})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find sets. On entry and exit, every element points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
