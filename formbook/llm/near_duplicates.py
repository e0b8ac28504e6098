"""Near-duplicate detection: MinHash LSH with tensored banding finds candidates, and full shingle sets verify them.

Buckets are never capped or expanded into all their pairs. Candidates are pruned in four steps, each of them exact:

1. Documents with identical shingle sets are linked by digest and reduced to one representative.
2. Each document is compared with the pivots (smallest ids) of a few of its buckets. This resolves a cluster of true
   duplicates of any size with a few comparisons per member.
3. In buckets that still span multiple components, a document is pruned if too few of its shingles occur in any
   other component. This eliminates documents that only share a passage.
4. The remaining documents are compared across components in tiles of bounded size. Shingles that occur in exactly the
   same documents are merged into one weighted token, so templated text compresses to about one token per placeholder.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from formbook.llm.arrays import to_lists
from formbook.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from formbook.llm.frames import broadcast_if_small, map_texts, make_temp_column_names
from formbook.llm.minhash import SKETCH_TYPE, TensoredBanding, iter_weighted_overlaps
from formbook.llm.words import SMALL_SLICE_BYTES, build_shingle_sets
from formbook.operators.merge import with_lookup
from formbook.sources.scratch import materialize

_LEAST_LOAD = 32
"""Minimum token count assumed per set when sizing blocks. This also bounds the number of sets in a block."""


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for linking texts whose ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    ``first_tries`` and ``block_tokens`` only tune how work is divided between steps 2 and 4; they don't affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    banding: TensoredBanding = TensoredBanding()
    first_tries: int = 2
    block_tokens: int = 1 << 18

    def similar(
        self, shared: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * shared >= self.percent * (total_size - shared)


@dataclass(frozen=True)
class _StagingArea:
    """Materializes intermediate tables. They are smaller than the corpus, so its task count, ``tasks``, is enough."""

    tasks: int

    def table(self, rows: DataFrame, label: str) -> DataFrame:
        return materialize(rows.coalesce(self.tasks), label)

    def side(self, narrow_df: DataFrame) -> DataFrame:
        return broadcast_if_small(narrow_df.coalesce(self.tasks))


def _group_exact_duplicates(sketches: DataFrame, work: _StagingArea) -> DataFrame:
    """Map each ``id`` to ``first``, the smallest id with the same set. Only these representatives retain ``halves``."""
    valid_sketches = sketches.filter(col("id").isNotNull() & (col("size") > 0))
    with_first = with_lookup(
        valid_sketches,
        valid_sketches.groupBy("digest").agg(F.min("id").alias("first")),
        ["digest"],
    )
    halves = when(col("id") == col("first"), col("halves"))
    return work.table(
        with_first.select("id", "first", "size", halves.alias("halves")), "copies"
    )


def _filter_shared_keys(
    members: DataFrame, distinct_column: str, *aggregates: Column
) -> DataFrame:
    """Keep rows whose key has multiple distinct values of ``distinct_column``, and add the per-key ``aggregates``."""
    key_stats = members.groupBy("key").agg(
        (F.min(distinct_column) < F.max(distinct_column)).alias("shared"), *aggregates
    )
    # Unlike a plain join with this aggregate, with_lookup lets adaptive query execution split a skewed key.
    return (
        with_lookup(members, key_stats.filter("shared"), ["key"])
        .filter("shared")
        .drop("shared")
    )


def _build_lsh_buckets(representatives: DataFrame, work: _StagingArea) -> DataFrame:
    """Return ``key``, ``id``, ``size`` and ``pivot`` (the bucket's smallest id) for buckets with two or more members.

    A bucket key can only collide if both of its half keys do, so most documents are filtered out before pairing them.
    """
    shared_halves = _filter_shared_keys(
        representatives.select("id", "size", explode("halves").alias("key")), "id"
    )
    halves_by_doc = shared_halves.groupBy("id", "size").agg(
        sort_array(collect_set("key")).alias("halves")
    )
    first_halves = halves_by_doc.select("*", posexplode("halves").alias("place", "one"))
    pairs = first_halves.select(
        "id",
        "size",
        "one",
        explode(F.slice("halves", col("place") + 2, size("halves"))),
    )
    bucket_keys = pairs.select(xxhash64("one", "col").alias("key"), "id", "size")
    return work.table(
        _filter_shared_keys(bucket_keys, "id", F.min("id").alias("pivot")), "buckets"
    )


def _build_shingle_sets(
    texts: DataFrame, ids: DataFrame, shingle_words: int, work: _StagingArea
) -> DataFrame:
    """Return ``id``, ``shingles`` and a unique ``row`` for ``ids``. Rehashing these is cheaper than storing all sets."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, shingle_words)
        return to_lists(shingles.view(np.int64), offsets)

    candidate_texts = texts.join(work.side(ids), "id", "left_semi").distinct()
    shingles = map_texts(
        col("text"), lambda: compute_shingles, "array<long>", SMALL_SLICE_BYTES
    )
    indexed_sets = candidate_texts.select("id", shingles.alias("shingles")).withColumn(
        "row", monotonically_increasing_id()
    )
    return work.table(indexed_sets, "shingles")


def _find_pivot_links(
    buckets: DataFrame, sets: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return verified links between each document and the pivots it shares the most buckets with."""
    collision_counts = (
        buckets.filter(col("id") != col("pivot")).groupBy("id", "pivot").count()
    )
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("count"), "pivot"))
    top_pivots = collision_counts.withColumn("rank", rank).filter(
        col("rank") <= rule.first_tries
    )
    pairs = top_pivots.join(
        sets.drop("row").toDF("pivot", "pivot_shingles"), "pivot"
    ).join(sets, "id")
    intersection_size = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("pivot_shingles")
    # Use a projection rather than a filter so the intersection, which is referenced twice, is computed only once.
    return pairs.select(
        "id",
        when(rule.similar(intersection_size, total_size), col("pivot")).alias("pivot"),
    )


def _find_multi_component_buckets(
    buckets: DataFrame, labels: DataFrame, work: _StagingArea
) -> DataFrame:
    """Return members of multi-component buckets, with their ``component`` and the bucket's ``smallest`` set size."""
    labelled = buckets.join(labels.toDF("id", "component"), "id", "left")
    members = labelled.select(
        "key", "id", "size", coalesce("component", "id").alias("component")
    )
    return work.table(
        _filter_shared_keys(members, "component", F.min("size").alias("smallest")),
        "mixed-buckets",
    )


def _compress_shingle_sets(
    members: DataFrame, sets: DataFrame, work: _StagingArea
) -> DataFrame:
    """Compress each member's set into weighted ``tokens``, keeping only shingles that also occur in another component.

    A token is a hash of the sets containing a shingle, and its weight is the number of shingles in exactly those sets.
    The weighted overlap of two sets from different components therefore equals their intersection size.
    """
    member_sets = sets.join(
        work.side(members.select("id", "component").distinct()), "id"
    )
    shingles = member_sets.selectExpr(
        "row", "id", "component", "size(shingles) AS size", "explode(shingles) AS key"
    )
    shared_shingles = _filter_shared_keys(
        shingles, "component", bit_xor(xxhash64("row")).alias("token")
    )
    weighted_tokens = shared_shingles.groupBy("row", "id", "size", "token").agg(
        count("*").alias("weight")
    )
    aggregates = collect_list(struct("token", "weight")).alias("tokens"), F.sum(
        "weight"
    ).alias("foreign")
    return work.table(
        weighted_tokens.groupBy("row", "id", "size").agg(*aggregates), "condensed"
    )


def _find_unresolved_candidates(
    members: DataFrame,
    compressed_sets: DataFrame,
    rule: NearDuplicateConfig,
    work: _StagingArea,
) -> DataFrame:
    """Return ``id``, ``component`` and ``pivot`` for bucket members that could still link to another component."""
    members = members.join(
        compressed_sets.groupBy("id").agg(F.max("foreign").alias("foreign")), "id"
    )
    members = members.withColumn("foreign", least("foreign", "size"))
    # Similarity upper bound: the best match has every cross-component shingle and is as small as they and the bucket allow.
    candidates = members.filter(
        rule.similar(col("foreign"), col("size") + greatest("foreign", "smallest"))
    )
    unresolved = _filter_shared_keys(
        candidates.select("key", "id", "component"),
        "component",
        F.min("id").alias("pivot"),
    )
    return work.table(
        unresolved.select("id", "component", "pivot").distinct(), "doubtful"
    )


def _tiles(
    doubtful: DataFrame, sets: DataFrame, block_tokens: int, work: _StagingArea
) -> DataFrame:
    """Hash-partition each area (a cluster of overlapping buckets) into blocks, and replicate each block to its tiles.

    A tile is a pair of blocks. The area's largest component gets the last blocks, which need no comparison with each other.
    """
    areas = connected_components(doubtful.select("id", "pivot"), work.tasks).toDF(
        "id", "area"
    )
    members = doubtful.select("id", "component").distinct().join(areas, "id", "left")
    members = sets.join(
        work.side(members.withColumn("area", coalesce("area", "id"))), "id"
    )
    load = F.sum(greatest(size("tokens"), lit(_LEAST_LOAD))) / block_tokens
    loads_by_area = (
        members.groupBy("area", "component").agg(load.alias("load")).groupBy("area")
    )
    block_counts = loads_by_area.agg(
        F.max(struct("load", "component")).component.alias("main"),
        ceil(F.max("load")).alias("main_blocks"),
        greatest(ceil(F.sum("load") - F.max("load")), lit(1)).alias("other_blocks"),
    )
    in_main = col("component") == col("main")
    other_blocks = col("other_blocks")
    row_hash = xxhash64("row")
    block = when(in_main, other_blocks + pmod(row_hash, "main_blocks")).otherwise(
        pmod(row_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0).cast("long"),
        when(in_main, other_blocks).otherwise(other_blocks + col("main_blocks")) - 1,
    )
    with_block = members.join(work.side(block_counts), "area").withColumn(
        "block", block
    )
    replicated = with_block.select(
        "area",
        "component",
        "size",
        "tokens",
        "block",
        explode(paired_blocks).alias("partner"),
    )
    return replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _tile_links(tiles: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return, for each tile, a minimal set of links connecting the components that contain similar sets."""

    def compare_blocks(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[block_column]))
            for block_column in ("low", "high")
        )
        sizes, components = (
            [side[name].to_numpy() for side in (left, right)]
            for name in ("size", "component")
        )
        links = np.zeros((2, 0), np.int64)
        for row_slice, overlaps in iter_weighted_overlaps(
            left["tokens"].combine_chunks(), right["tokens"].combine_chunks()
        ):
            left_indices, right_indices = np.nonzero(
                rule.similar(
                    overlaps, np.add.outer(sizes[0][row_slice], sizes[1], dtype=float)
                )
            )
            links = contract_to_stars(
                np.hstack(
                    [
                        links,
                        [
                            components[0][row_slice][left_indices],
                            components[1][right_indices],
                        ],
                    ]
                )
            )
        return pa.table(list(links), ["node", "parent"])

    return tiles.groupBy("area", "low", "high").applyInArrow(
        compare_blocks, EDGE_SCHEMA
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag for every input row.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle becomes
    a single shingle of all its words. ``component_id`` is the smallest id in the connected component, and the
    document with that id is kept. The similarity threshold is inclusive.

    A text that is null or has no words has no shingles and no links. A row with a null id has no links either; its
    component is null and it is kept. Rows that share an id count as one document, linked through any of their texts.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
    )

    def sketch_batch(batch: pa.Array) -> pa.Array:
        return rule.banding.sketch(batch, rule.shingle_words)

    sketched = texts.select(
        "id",
        map_texts(
            col("text"), lambda: sketch_batch, SKETCH_TYPE, SMALL_SLICE_BYTES
        ).alias("set"),
    )
    sketches = materialize(sketched.select("id", "set.*"), "sketches")
    staging = _StagingArea(
        max(
            len(sketches.inputFiles()),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
    )
    exact_groups = _group_exact_duplicates(sketches, staging)
    buckets = _build_lsh_buckets(
        exact_groups.filter(col("id") == col("first")), staging
    )
    shingle_sets = _build_shingle_sets(
        texts, buckets.select("id").distinct(), rule.shingle_words, staging
    )

    initial_labels = connected_components(
        staging.table(_find_pivot_links(buckets, shingle_sets, rule), "links"),
        staging.tasks,
    )
    mixed_buckets = _find_multi_component_buckets(buckets, initial_labels, staging)
    compressed_sets = _compress_shingle_sets(mixed_buckets, shingle_sets, staging)
    tiles = _tiles(
        _find_unresolved_candidates(mixed_buckets, compressed_sets, rule, staging),
        compressed_sets,
        rule.block_tokens,
        staging,
    )
    links = (
        staging.table(_tile_links(tiles, rule), "links")
        .union(initial_labels)
        .union(exact_groups.select("id", "first"))
    )
    labels = connected_components(links, staging.tasks)

    return sketches.join(labels.toDF("id", "component"), "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts last. All rows with a null id are retained.
    """
    join_key, rank_column = make_temp_column_names("id", "rank")
    groups = find_near_duplicate_groups(docs, rule, id_column, text_column).filter(
        col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy(col("doc_id").alias(join_key), "kept").count()
    dropped_or_repeated = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)), "exceptions"
    )
    join_condition = col(id_column) == col(join_key)
    unique_docs = docs.join(
        broadcast_if_small(dropped_or_repeated.select(join_key)),
        join_condition,
        "left_anti",
    )
    repeated_ids = dropped_or_repeated.filter("kept").select(join_key)
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids), join_condition, "left_semi"
    )
    ranked = repeated_docs.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(id_column).orderBy(desc(text_column))),
    )
    return unique_docs.union(ranked.filter(col(rank_column) == 1).drop(rank_column))
