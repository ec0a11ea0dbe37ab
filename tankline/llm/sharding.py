"""Stable assignment of documents to shards by a weighted hash tree.

The tree has three levels: regions hold racks, racks hold shards, and every shard has a
weight.  A document starts at the root and takes, at each level, the child with the
smallest draw `-ln(u) / weight`, where `u` is a hash of the document's id and the child's
name.  A child therefore wins in proportion to its weight, and changing one child's weight
moves documents only into or out of that child.  New capacity joins as a region of its own,
so existing shards never exchange documents among themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.ranking import with_slots
from tankline.llm.tables import free_name, read_table

#: Shards of the corpus: 3 regions of 2 racks with 4 shards each.
CORPUS_SHARDS = (3, 2, 4)
#: Bytes counted for each document besides its text.
ROW_OVERHEAD = 8


@dataclass(frozen=True)
class HashTree:
    """`regions[i][j]` lists the weights of the shards in rack j of region i.

    Shards are numbered in that order.  Weights must be positive.
    """

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @staticmethod
    def uniform(regions: int, racks: int, shards: int) -> HashTree:
        return HashTree(tuple(tuple((1.0,) * shards for _ in range(racks)) for _ in range(regions)))

    def grown(self, weight: float = 1.0) -> HashTree:
        """The same tree with one more shard, alone in a new last region."""
        return HashTree((*self.regions, ((weight,),)))

    @property
    def size(self) -> int:
        return sum(len(rack) for region in self.regions for rack in region)


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate `weight` from a hash of `key` and the node's name."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(weight)


def _descend(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The result of the child with the smallest draw; the first child on a tie."""
    if len(children) == 1:
        return children[0][2]
    draws = F.array(*(_draw(key, name, weight) for name, weight, _ in children))
    chosen = F.array_position(draws, F.array_min(draws))
    result = F.when(chosen == 1, children[0][2])
    for i, (_, _, below) in enumerate(children[1:], start=2):
        result = result.when(chosen == i, below)
    return result


def shard_of(key: Column, tree: HashTree) -> Column:
    """The shard number of each `key`; a null key is placed like any other value."""
    number, regions = 0, []
    for i, region in enumerate(tree.regions):
        racks = []
        for j, rack in enumerate(region):
            leaves = []
            for k, weight in enumerate(rack):
                leaves.append((f"shard {i}.{j}.{k}", weight, F.lit(number)))
                number += 1
            racks.append((f"rack {i}.{j}", float(sum(rack)), _descend(key, leaves)))
        regions.append((f"region {i}", float(sum(map(sum, region))), _descend(key, racks)))
    return _descend(key, regions)


def assign_shards(docs: DataFrame, tree: HashTree) -> DataFrame:
    """One row per document: its size, text checksum, shard and slot within the shard.

    `grown_shard` is where the document would lie with one more shard.  A null text has
    no bytes; a null id is one more key, whose documents share a shard; repeated rows
    each get a slot.  Other columns of `docs` are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), tree.grown()).alias("grown_shard"),
    )
    return with_slots(placed, "shard", ["doc_id"], total=docs.select("doc_id").count())


def write_shards(docs: DataFrame, tree: HashTree, path: str) -> None:
    """Write the documents with all their columns to `path`, one folder `shard=N` per shard.

    If the documents have a column `shard` of their own, the folders are named `shard_=N`.
    """
    name = free_name(docs, "shard")
    docs.withColumn(name, shard_of(F.col("doc_id"), tree)).write.partitionBy(name).parquet(path)


def corpus_shards_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, slot and next shard of every document of the corpus."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), HashTree.uniform(*CORPUS_SHARDS))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
