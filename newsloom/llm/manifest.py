"""Merkle manifest for a table: a root hash covering every row, and a short inclusion proof for each.

Every row is a leaf. Each group's leaves, sorted by id, form a subtree with a subroot, and the subroots,
sorted by group, form the top-level tree. While a level has multiple nodes, each run of `fan_out` nodes,
including a shorter final run, is reduced to the SHA-256 of its concatenated hex digests.

A parent caches the hash state preceding each of its children. To recompute the root for a replacement
digest, each ancestor resumes from the state of the affected slot and hashes only the replacement and
its right siblings.

Hash states cannot be serialised, so the trees are partitioned into tiles of about a thousand nodes, each
processed by one task. The tile roots form the next tier. Proofs are propagated top-down, one per tile,
and each tile rebuilds its ancestors' hash states from its proof.

A manifest is saved as a Parquet table of leaves plus a small header. Loading rebuilds the trees, so
leaves that were corrupted or replaced in storage cannot reproduce the recorded root.
"""

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.errors import InvalidInputError
from newsloom.llm.corpus import aggregate_by_key, stage
from newsloom.plans.ranking import range_bucket, with_row_number
from newsloom.plans.sizing import ensure_parallelism
from newsloom.sources import files

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TILE_NODES = 1 << 10
_LEAVES_SCHEMA = "doc_id long, tree string, digest string"
_PROOF_STEP_TYPE = pa.struct({"slot": pa.int32(), "siblings": pa.list_(pa.string())})
_PROOF_SCHEMA = (
    "subroot string, root string, proof array<struct<slot int, siblings array<string>>>"
)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row's fields, serialising nulls as `-` and other values as `<UTF-8 byte length>:<value>`."""
    texts = [F.col(name).cast("string") for name in fields]
    framed = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*framed), 256)


class ParentNode:
    """Internal Merkle tree node that caches the hash state preceding each child."""

    __slots__ = ("children", "digest", "states")

    def __init__(self, children: Sequence[bytes]) -> None:
        self.children = children
        self.states = []
        hasher = hashlib.sha256()
        for child in children:
            self.states.append(hasher.copy())
            hasher.update(child)
        self.digest = hasher.hexdigest().encode()

    def with_child(self, slot: int, replacement: bytes) -> bytes:
        """Return this node's digest with the child at `slot` replaced, without rehashing its left siblings."""
        hasher = self.states[slot].copy()
        hasher.update(replacement)
        for sibling in self.children[slot + 1 :]:
            hasher.update(sibling)
        return hasher.hexdigest().encode()


def compute_root_from_proof(leaf: str, proof: Sequence[dict]) -> str:
    """Compute the root hash from a leaf and its inclusion proof. Requires neither the table nor Spark."""
    return _Tile([leaf.encode()], 0, 1, proof).top.decode()


class _Tile:
    """Subtree of `n_levels` levels over consecutive nodes, extended with the ancestors from a proof.

    `steps` lists every (parent, slot) pair. Row i of `routes` indexes the steps from node i to `top`.
    """

    def __init__(
        self,
        nodes: list[bytes],
        n_levels: int,
        fan_out: int,
        proof: Sequence[dict] = (),
    ) -> None:
        self.steps: list[tuple[ParentNode, int]] = []
        self.routes = np.zeros((len(nodes), n_levels + len(proof)), np.int64)
        for level in range(n_levels):
            self.routes[:, level] = (
                len(self.steps) + np.arange(len(self.routes)) // fan_out**level
            )
            parents = [
                ParentNode(nodes[start : start + fan_out])
                for start in range(0, len(nodes), fan_out)
            ]
            self.steps += [
                (parent, slot)
                for parent in parents
                for slot in range(len(parent.children))
            ]
            nodes = [parent.digest for parent in parents]
        (self.top,) = nodes
        for level, step in enumerate(proof, n_levels):
            slot, siblings = step["slot"], [
                sibling.encode() for sibling in step["siblings"]
            ]
            parent = ParentNode([*siblings[:slot], self.top, *siblings[slot:]])
            self.routes[:, level], self.top = len(self.steps), parent.digest
            self.steps.append((parent, slot))

    def proofs(self) -> pa.Array:
        steps = [
            (slot, [*parent.children[:slot], *parent.children[slot + 1 :]])
            for parent, slot in self.steps
        ]
        offsets = np.arange(len(self.routes) + 1, dtype=np.int32) * self.routes.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(steps, _PROOF_STEP_TYPE).take(self.routes.ravel())
        )

    def fold(self, node: int, digest: bytes) -> bytes:
        for step in self.routes[node].tolist():
            parent, slot = self.steps[step]
            digest = parent.with_child(slot, digest)
        return digest


@dataclass(frozen=True)
class _Tiling:
    """Tile operations on tiers: DataFrames of `tree`, 0-based `position`, `n_nodes` (per tree and tier) and `digest`."""

    fan_out: int

    @cached_property
    def size(self) -> int:
        """Number of nodes in a full tile."""
        return self.fan_out ** self._height(_TILE_NODES)

    def tiers(self, nodes: DataFrame) -> list[DataFrame]:
        """Build the tiers bottom-up, starting with `nodes` and ending with one root per tree."""
        tiers = [stage(nodes, "manifest-nodes")]
        max_width = tiers[0].agg(F.max("n_nodes")).first()[0] or 0
        while len(tiers) == 1 or max_width > 1:
            tiers.append(stage(self._tops(tiers[-1]), "manifest-nodes"))
            max_width = -(-max_width // self.size)
        return tiers

    def descend(
        self,
        nodes: DataFrame,
        parent_tier: DataFrame,
        **extra_cols: Callable[[_Tile, pa.Table], pa.Array],
    ) -> DataFrame:
        """Propagate `subroot`, `root` and `proof` down from the parent tier, and add any extra string columns."""

        def attach_proofs(rows: pa.Table, tile_root: pa.Table) -> pa.Table:
            rows = rows.sort_by("position")
            tile = self._tile(rows, tile_root["proof"][0].as_py())
            new_columns = {
                "subroot": pa.repeat(tile_root["subroot"][0], len(rows)),
                "root": pa.repeat(tile.top.decode(), len(rows)),
                "proof": tile.proofs(),
            } | {name: compute(tile, rows) for name, compute in extra_cols.items()}
            return pa.table(dict(zip(rows.column_names, rows.columns)) | new_columns)

        tiled = self._tiled(nodes)
        tile_roots = parent_tier.select(
            "tree", F.col("position").alias("tile"), "subroot", "proof"
        )
        new_fields = StructType.fromDDL(
            ", ".join([_PROOF_SCHEMA, *(f"{name} string" for name in extra_cols)])
        )
        cogrouped = tiled.groupBy("tree", "tile").cogroup(
            tile_roots.groupBy("tree", "tile")
        )
        return cogrouped.applyInArrow(
            attach_proofs, StructType([*tiled.schema, *new_fields])
        ).drop("tile")

    def _tops(self, nodes: DataFrame) -> DataFrame:
        def compute_tile_root(rows: pa.Table) -> pa.Table:
            n_tiles = -(-rows["n_nodes"][0].as_py() // self.size)
            tile = self._tile(rows.sort_by("position"))
            keys = {"tree": rows["tree"][:1], "position": rows["tile"][:1]}
            return pa.table(
                keys | {"n_nodes": [n_tiles], "digest": [tile.top.decode()]}
            )

        tiles = self._tiled(
            nodes.select("tree", "position", "n_nodes", "digest")
        ).groupBy("tree", "tile")
        return tiles.applyInArrow(
            compute_tile_root, "tree string, position long, n_nodes long, digest string"
        )

    def _tiled(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("tile", F.expr(f"position div {self.size}"))

    def _tile(self, rows: pa.Table, proof: Sequence[dict] = ()) -> _Tile:
        # A partial last tile has the same height as a full one; only single-tile trees use the minimum height.
        n_levels = self._height(min(rows["n_nodes"][0].as_py(), self.size))
        return _Tile(
            rows["digest"].cast(pa.binary()).to_pylist(), n_levels, self.fan_out, proof
        )

    def _height(self, n_nodes: int) -> int:
        return next(height for height in range(64) if self.fan_out**height >= n_nodes)


class Manifest:
    """Merkle trees over a table's rows. Build a manifest with `of`, or read a saved one with `load`."""

    def __init__(self, leaves: DataFrame, fields: Sequence[str], fan_out: int) -> None:
        if fan_out < 2 or not fields:
            raise InvalidInputError(
                "A manifest needs a fan-out of at least 2 and at least one field"
            )
        self.fields = tuple(fields)
        self._leaf = leaf_digest(fields)
        self._tiling = _Tiling(fan_out)
        leaves = stage(leaves, "manifest-leaves")
        self._lower = self._tiling.tiers(
            _assign_positions(
                leaves, ["doc_id", "digest"], range_bucket(leaves, "doc_id")
            )
        )

        subroots = self._lower[-1].select(
            F.col("tree").alias("group"), F.lit("").alias("tree"), "digest"
        )
        prefix_bucket = F.conv(
            F.hex(F.rpad(F.col("group").cast("binary"), 3, F.lit(b"\0"))), 16, 10
        ).cast("int")
        self._upper = self._tiling.tiers(
            _assign_positions(subroots, ["group"], prefix_bucket)
        )

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        group_col: str = "lang",
        fan_out: int = 2,
    ) -> Self:
        """Build a manifest over `fields`, with rows grouped by `group_col` and ordered by `doc_id`.

        Every row is a leaf, including duplicates, and fields are hashed without truncation. Null groups
        and ids sort first, groups sort by UTF-8 bytes, and rows with the same id sort by leaf digest.
        Other columns are ignored. An empty table has no leaves, and its root is None.
        """
        tree = F.coalesce(
            F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit("")
        ).alias("tree")
        leaves = ensure_parallelism(docs).select(
            F.col("doc_id").cast("long"), tree, leaf_digest(fields).alias("digest")
        )
        return cls(leaves, fields, fan_out)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, trusted_root: str | None = None
    ) -> Self:
        """A saved manifest; fails unless its leaves lead to the root in its header.

        That finds damage. Whoever can write to the folder could replace the header too, so to find
        forgery pass a `trusted_root` that was kept elsewhere.
        """
        header = json.loads(files.read_text(spark, f"{path}/manifest.json"))
        loaded = cls(
            spark.read.schema(_LEAVES_SCHEMA).parquet(f"{path}/leaves"),
            header["fields"],
            header["fan_out"],
        )
        for expected in (header["root"], trusted_root or header["root"]):
            if loaded.root != expected:
                raise InvalidInputError(
                    f"The leaves in {path} lead to the root {loaded.root}, not to {expected}"
                )
        return loaded

    def save(self, path: str) -> None:
        """Write the manifest to a new directory, so that copies can be verified without the source table."""
        leaves = self._lower[0].select(*StructType.fromDDL(_LEAVES_SCHEMA).names)
        if files.exists(leaves.sparkSession, path):
            raise InvalidInputError(
                f"{path} exists already; save the manifest under a new path"
            )
        leaves.write.parquet(f"{path}/leaves", compression="zstd")
        # Write the header last so that a partially written manifest cannot be loaded.
        header = {
            "root": self.root,
            "fields": self.fields,
            "fan_out": self._tiling.fan_out,
        }
        files.write_text(
            leaves.sparkSession, f"{path}/manifest.json", json.dumps(header)
        )

    @cached_property
    def root(self) -> str | None:
        """Merkle root of the whole table."""
        return self._upper[-1].agg(F.max("digest")).first()[0]

    def subroots(self) -> DataFrame:
        """Return each `group` with its `subroot`. Compare these across manifests to find changed groups."""
        group = F.when(F.col("tree") != "", F.substr("tree", F.lit(2)))
        return self._lower[-1].select(
            group.alias("group"), F.col("digest").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `subroot`, `root` and `proof` (`slot` and `siblings` per level)."""
        return self._placed(self._lower[0])

    def verify(self, replica: DataFrame) -> DataFrame:
        """Return `proofs` plus `folded_root`, recomputed from each row's match in `replica`, and a `verified` flag.

        The match is an identical row if one exists, otherwise the row with the same id and the smallest
        leaf digest. Rows whose id is missing from the replica have a null `folded_root` and are not verified.
        """

        def recompute_roots(tile: _Tile, rows: pa.Table) -> pa.Array:
            digests = enumerate(rows["version"].cast(pa.binary()).to_pylist())
            return pa.array(
                [digest and tile.fold(node, digest) for node, digest in digests],
                pa.string(),
            )

        row_key = F.coalesce(
            F.col("doc_id").cast("long").cast("string"), F.lit("")
        ).alias("row_key")
        replica_leaves = stage(
            ensure_parallelism(replica).select(row_key, self._leaf.alias("digest")),
            "copied-leaves",
        )
        leaves = self._lower[0].select("*", row_key)
        leaves = leaves.join(
            aggregate_by_key(replica_leaves, "digest", F.lit(True).alias("is_intact")),
            "digest",
            "left",
        )
        leaves = leaves.join(
            aggregate_by_key(replica_leaves, "row_key", F.min("digest").alias("other")),
            "row_key",
            "left",
        )
        leaves = leaves.withColumn(
            "version",
            F.when(F.col("is_intact"), F.col("digest")).otherwise(F.col("other")),
        )
        recomputed = self._placed(
            leaves.drop("row_key", "is_intact", "other"), folded_root=recompute_roots
        )
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, replica: DataFrame) -> DataFrame:
        """Return the rows of `replica` that are not in the manifest because they were added or modified."""
        rows = ensure_parallelism(replica).select(
            F.struct("*").alias("row"), self._leaf.alias("digest")
        )
        return rows.join(
            aggregate_by_key(self._lower[0], "digest"), "digest", "left_anti"
        ).select("row.*")

    def changes(self, newer: "Manifest") -> DataFrame:
        """Diff against a newer manifest, returning `doc_id, n_removed, n_added` for each changed id.

        An update counts as both a removal and an addition. Neither source table is read, and groups with
        matching subroots are skipped. Rows with a null id are counted together.
        """
        if self.fields != newer.fields:
            raise InvalidInputError(
                "Only manifests over the same fields can be compared"
            )
        before = self._leaves_apart_from(newer).withColumn("gain", F.lit(-1))
        after = newer._leaves_apart_from(self).withColumn("gain", F.lit(1))
        diff = (
            before.union(after)
            .groupBy("doc_id", "digest")
            .agg(F.sum("gain").alias("gain"))
        )
        delta = F.col("gain")
        n_removed = F.sum(F.greatest(-delta, F.lit(0)))
        n_added = F.sum(F.greatest(delta, F.lit(0)))
        return (
            diff.filter(delta != 0)
            .groupBy("doc_id")
            .agg(n_removed.alias("n_removed"), n_added.alias("n_added"))
        )

    def _leaves_apart_from(self, other: "Manifest") -> DataFrame:
        changed_groups = stage(
            self._lower[-1].join(other._lower[-1], ["tree", "digest"], "left_anti"),
            "changed-groups",
        )
        return (
            self._lower[0]
            .join(changed_groups, "tree", "left_semi")
            .select("doc_id", "digest")
        )

    def _placed(
        self, leaves: DataFrame, **extra_cols: Callable[[_Tile, pa.Table], pa.Array]
    ) -> DataFrame:
        empty_proof = F.array().cast(
            StructType.fromDDL(_PROOF_SCHEMA)["proof"].dataType
        )
        parent_tier = self._upper[-1].withColumns(
            {"subroot": F.lit(""), "proof": empty_proof}
        )
        for tier in reversed(self._upper[:-1]):
            parent_tier = self._tiling.descend(tier, parent_tier)
        subroot_cols = {
            "tree": F.col("group"),
            "position": F.lit(0).cast("long"),
            "subroot": F.col("digest"),
        }
        parent_tier = parent_tier.withColumns(subroot_cols)
        for tier in reversed(self._lower[1:-1]):
            parent_tier = self._tiling.descend(tier, parent_tier)
        with_proofs = self._tiling.descend(leaves, parent_tier, **extra_cols)
        return with_proofs.select(
            "doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            "proof",
            *extra_cols,
        )


def _assign_positions(
    nodes: DataFrame, order: Sequence[str], bucket: Column
) -> DataFrame:
    numbered = with_row_number(nodes, ["tree"], order, bucket).withColumnRenamed(
        "position_total", "n_nodes"
    )
    return numbered.withColumn("position", F.col("position") - 1)
