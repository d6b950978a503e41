"""Near-duplicate detection using MinHash LSH, with every edge verified on the full shingle sets.

1. Documents with identical shingle sets are grouped, and the smallest id represents the group.
2. Representatives whose signatures match in a band share a bucket. Each is compared only with the
   bucket's smallest id: by signature, then by full set. This is linear in the bucket size and
   connects nearly all duplicates.
3. A bucket that still spans several components may contain more edges. A member can only have one
   if enough of its shingles occur in other components, which prunes texts that merely share a
   passage. The remaining members are compared across components in tiles of bounded size, again
   by signature first.

Buckets are therefore never capped or expanded into all pairs. An edge is missed only if its two
signatures match in no band, which by default has a probability of 5e-8 at a similarity of 0.8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barlens.llm.components import connected_components
from barlens.llm.corpus import select_texts
from barlens.llm.expressions import count_where
from barlens.llm.kernels.minhash import MINIMUM_BYTES, MinHash
from barlens.llm.scratch import ScratchDirectory
from barlens.sources.workspace import pin

DEFAULT_MINHASH = MinHash()
# Approximate shingle count per side of a tile. Each text counts as at least LEAST_WEIGHT shingles.
TILE_SHINGLES, LEAST_WEIGHT = 200_000, 1000

_EDGE_SCHEMA = "a long, b long"
_TILE_KEY = ("bucket", "low_block", "high_block")


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. The
    similarity threshold is inclusive. Null, empty and blank texts have no shingles and no edges.
    Rows with a null ``doc_id`` have no edges and are kept. Rows that share a ``doc_id`` form one
    node with the edges of all their texts. Other columns are ignored.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        sketches = scratch.table(
            select_texts(docs).mapInArrow(minhash.sketches, schema)
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives = scratch.table(
            valid_sketches.groupBy("digest", "signature").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        exact_matches = valid_sketches.join(
            representatives.selectExpr("digest", "doc_id AS first"), "digest"
        )

        members = _bucket_members(representatives, minhash, scratch)
        signatures = scratch.table(
            _filter_by_doc_ids(representatives.select("doc_id", "signature"), members)
        )
        candidates = scratch.table(
            _filter_by_doc_ids(select_texts(docs), members).distinct()
        )
        edges = _find_representative_edges(members, signatures, candidates, minhash)
        roots = connected_components(
            edges.union(exact_matches.select("doc_id", "first")), scratch
        )

        unresolved_members = _find_unresolved_members(
            members, roots, candidates, minhash, scratch
        )
        tiles = _assign_tiles(unresolved_members, signatures, tile_shingles, scratch)
        tile_edges = _find_tile_edges(tiles, candidates, minhash)
        merged_roots = connected_components(tile_edges, scratch)

        singletons = sketches.selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id"
        )
        components = _remap_to_roots(_remap_to_roots(singletons, roots), merged_roots)
        return pin(components.selectExpr("*", "doc_id <=> component_id AS kept"))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    duplicates = (
        find_near_duplicates(docs, minhash).filter("NOT kept").hint("shuffle_hash")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _filter_by_doc_ids(df: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``selected_docs``. A hash join avoids sorting the texts."""
    return df.join(
        selected_docs.select("doc_id").distinct().hint("shuffle_hash"),
        "doc_id",
        "left_semi",
    )


def _remap_to_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, col("component_id") == col("node"), "left")
    remapped = joined.withColumn("component_id", coalesce("root", "component_id"))
    return remapped.drop("node", "root")


def _bucket_members(
    representatives: DataFrame, minhash: MinHash, scratch: ScratchDirectory
) -> DataFrame:
    """Return the members of each shared ``bucket`` with its ``band``, ``size`` and ``first`` id."""
    band_bytes = MINIMUM_BYTES * minhash.rows
    bucket_expr = f"xxhash64(band, substr(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    exploded = representatives.selectExpr(
        "*", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    )
    bands = exploded.selectExpr("doc_id", "band", bucket_expr)
    aggregates = count("*").alias("size"), F.min("doc_id").alias("first")
    shared_buckets = scratch.table(
        bands.groupBy("bucket").agg(*aggregates).filter("size > 1")
    )
    return scratch.table(bands.join(shared_buckets.hint("shuffle_hash"), "bucket"))


def _find_representative_edges(
    members: DataFrame, signatures: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the verified edges between each bucket's first document and its other members."""

    def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
        return pairs.join(values.toDF("a", "of_a"), "a").join(
            values.toDF("b", "of_b"), "b"
        )

    def signatures_match_at(index: Column) -> Column:
        byte_range = (index * MINIMUM_BYTES + 1, lit(MINIMUM_BYTES))
        return col("of_a").substr(*byte_range) == col("of_b").substr(*byte_range)

    pairs = (
        members.filter("doc_id != first")
        .selectExpr("doc_id AS a", "first AS b")
        .distinct()
    )
    match_count = count_where(
        sequence(lit(0), lit(minhash.size - 1)), signatures_match_at
    )
    candidate_pairs = join_pair_values(pairs, signatures).filter(
        match_count >= minhash.least_agreement
    )
    text_pairs = join_pair_values(candidate_pairs.select("a", "b"), candidates)
    return text_pairs.mapInArrow(minhash.confirmed_links, _EDGE_SCHEMA)


def _find_unresolved_members(
    members: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return bucket members that may have an edge to another component, with ``n_shingles``."""

    def filter_cross_component(df: DataFrame, key: str) -> DataFrame:
        key_flags = df.groupBy(key).agg(
            expr("min(component_id) < max(component_id) AS mixed")
        )
        return df.join(
            scratch.table(key_flags.filter("mixed").select(key)), key, "left_semi"
        )

    large_bucket_members = members.filter("size > 2").selectExpr(
        "*", "doc_id AS component_id"
    )
    labelled_members = scratch.table(
        _remap_to_roots(large_bucket_members.drop("size", "first"), roots)
    )
    unresolved_docs = (
        filter_cross_component(labelled_members, "bucket")
        .select("doc_id", "component_id")
        .distinct()
    )
    schema = "doc_id long, component_id long, n_shingles long, shingle long"
    postings = unresolved_docs.join(candidates, "doc_id").mapInArrow(
        minhash.postings, schema
    )
    shingles = scratch.table(postings)
    overlapping_docs = (
        filter_cross_component(shingles, "shingle")
        .groupBy("doc_id")
        .agg(count("*").alias("shared"), F.min("n_shingles").alias("n_shingles"))
        .filter(f"100 * shared >= {minhash.percent} * n_shingles")
    )
    return scratch.table(
        labelled_members.join(overlapping_docs.drop("shared"), "doc_id")
    )


def _assign_tiles(
    members: DataFrame,
    signatures: DataFrame,
    tile_shingles: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Hash each bucket member into a ``block`` and replicate it to every tile of that block.

    Blocks of a bucket's largest component are never paired with each other, so the cost of a huge
    duplicate group with a few outliers is linear in its size.
    """
    weight = F.sum(greatest("n_shingles", lit(LEAST_WEIGHT))).alias("weight")
    layouts = scratch.table(
        members.groupBy("bucket", "component_id")
        .agg(weight)
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
            ceil(F.max("weight") / tile_shingles).alias("inner"),
            ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("outer"),
        )
        .filter(col("outer") > 0)
    )
    n_inner = col("inner")
    n_outer = col("outer")
    doc_hash = xxhash64("doc_id")
    in_largest_component = col("component_id") == col("largest")
    block = when(in_largest_component, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest_component, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        members.join(layouts, "bucket")
        .join(signatures, "doc_id")
        .select("*", block.alias("block"), explode(paired_blocks).alias("partner"))
        .selectExpr(
            *("doc_id", "component_id", "signature", "band", "bucket", "block"),
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )


def _find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find cross-component edges, shuffling a text only to tiles where it has a likely match."""
    likely_matches = tiles.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: minhash.likely_in_tile(tile), tiles.schema
    )
    texts_by_tile = likely_matches.join(candidates, "doc_id").groupBy(*_TILE_KEY)
    return texts_by_tile.applyInArrow(
        lambda tile: minhash.links_in_tile(tile), _EDGE_SCHEMA
    )
