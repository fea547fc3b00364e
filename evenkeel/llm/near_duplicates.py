"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Compute a sketch for each document and build an inverted index of the sketch values.
2. Apply a prefix filter. Near duplicates share most of their sketches, so they share one of the few
   rarest values of each. Only those posting lists are used, which excludes boilerplate. Documents with
   too few overlaps are pruned, and their text is never shuffled.
3. Group the remaining candidates by hub, the document at the head of most of their posting lists, and
   compare them in tiles of bounded size. This connects a duplicate group of any size at linear cost.
4. Exhaustively compare posting lists that still span several components, block against block. A component
   is never compared with itself, and two blocks are compared once, however many posting lists they share.

Within a tile, pairs are prefiltered by the sketch of their union and verified by the exact Jaccard index
of the full sets. Tiles return component merges, never document pairs. Step 4 is quadratic only in the
number of documents that share most of their shingles without being connected.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from evenkeel.functions.expressions import named_struct
from evenkeel.llm.components import connected_components, rank_nodes
from evenkeel.llm.sieve import Sieve
from evenkeel.llm.sketches import SimilarityConfig
from evenkeel.llm.tasks import (
    Columns,
    map_groups,
    make_text_udf,
    row_key,
    utf8,
    with_struct_fields,
)
from evenkeel.operators.frames import unique_column_name
from evenkeel.operators.lookup import adaptive_join
from evenkeel.session import materialize, new_scratch_path, scratch_scope, write_table

# Approximate shingles per block, including a fixed overhead per document. A tile has up to two blocks.
BLOCK_SHINGLES = 1 << 19
_SHINGLES_PER_TEXT = 256

# A value is a hot key if it occurs in 0.1% of the sampled sketches, which bounds the number of hot keys.
_SAMPLED_SKETCHES = 20_000
_HOT_KEY_SAMPLE_COUNT = 20

# A posting list's candidate groups are collected in one chunk per this many documents, to bound chunk size.
_TEXTS_PER_CHUNK = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words match
    nothing. Rows with the same id are separate documents, and every row whose id equals its component id
    is kept. A null id is never used as the component id if the component has a non-null id.
    """
    texts = docs.select(
        row_key(id_column, text_column).alias("doc"), utf8(text_column).alias("text")
    )
    sketches = _compute_sketches(texts, similarity)
    labelled = sketches.join(
        _find_connected_components(texts, sketches, similarity, block_shingles),
        "doc",
        "left",
    )
    doc_id = col("doc.id")
    component_id = coalesce("component", "doc")["id"]
    result_columns = {
        "component_id": component_id,
        "kept": doc_id.eqNullSafe(component_id),
    }
    return labelled.withColumns(result_columns).select(
        doc_id.alias(id_column), "n_shingles", *result_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row with the smallest id per group, plus all rows without words. Columns are unchanged."""
    key = unique_column_name(docs, "doc")
    path = new_scratch_path(docs.sparkSession, "copies")
    keyed = docs.withColumn(key, row_key(id_column, text_column))
    texts = keyed.select(col(key).alias("doc"), utf8(text_column).alias("text"))
    with scratch_scope(docs.sparkSession):
        components = _find_connected_components(
            texts, _compute_sketches(texts, similarity), similarity, block_shingles
        )
        duplicates = components.filter("doc != component OR rows > 1").selectExpr(
            f"doc AS {key}", "doc = component AS is_first"
        )
        duplicates = write_table(duplicates, path)
    may_be_duplicate = Sieve.of(duplicates, xxhash64(key)).may_hold(xxhash64(key))
    repeated_representatives = duplicates.filter("is_first")
    parts = [
        keyed.filter(~may_be_duplicate),
        keyed.filter(may_be_duplicate).join(duplicates, key, "left_anti"),
    ]
    if not repeated_representatives.isEmpty():
        parts.append(
            keyed.filter(may_be_duplicate)
            .join(repeated_representatives, key, "left_semi")
            .dropDuplicates([key])
        )
    return reduce(lambda acc, df: acc.union(df), (part.drop(key) for part in parts))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_udf = make_text_udf(
        texts.sparkSession,
        similarity.sketch,
        "n_shingles long, sketch array<long>, needed int",
    )
    sketches = with_struct_fields(texts, sketch_udf(col("text"))).drop("text")
    return materialize(
        sketches.withColumn("row_no", monotonically_increasing_id()), "sketches"
    )


def _find_connected_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return each candidate ``doc`` with its row count (``rows``) and the smallest doc in its ``component``."""
    output_path = new_scratch_path(texts.sparkSession, "components")
    with scratch_scope(texts.sparkSession):
        overlapping = materialize(_select_rarest_posting_lists(sketches), "overlapping")
        candidate_texts = texts.filter(
            Sieve.of(overlapping, xxhash64("doc")).may_hold(xxhash64("doc"))
        )
        by_doc = overlapping.unionByName(
            candidate_texts, allowMissingColumns=True
        ).groupBy("doc")
        first_values = (
            first(name, ignorenulls=True).alias(name)
            for name in ("weight", "values", "hubs", "text")
        )
        members = materialize(
            by_doc.agg(count("weight").alias("rows"), *first_values).filter("rows > 0"),
            "members",
        )

        labels = _compare_within_tiles(
            _assign_hub_tiles(members, block_shingles), similarity
        ).groupBy(col("before").alias("doc"))
        labels = labels.agg(
            F.min("after").alias("component"), F.max("after").alias("also_in")
        )
        labelled = materialize(members.drop("text").join(labels, "doc"), "labels")
        labelled = _merge_components(
            labelled.drop("also_in"), labelled.select("component", "also_in")
        )

        assignments = _assign_cross_component_tiles(
            _find_cross_component_candidates(labelled, members.count(), block_shingles),
            block_shingles,
        )
        assignments = assignments.join(members.select("doc", "text"), "doc")
        return write_table(
            _merge_components(
                labelled, _compare_within_tiles(assignments, similarity)
            ).select("doc", "rows", "component"),
            output_path,
        )


def _select_rarest_posting_lists(sketches: DataFrame) -> DataFrame:
    """Return the rarest sketch ``values`` and two ``hubs`` for each row with enough overlaps.

    The posting lists of these values cover all of the row's matches. This holds for any ordering of the
    values as long as every row uses the same one, so the few hot keys are ranked from a sample and their
    posting lists are never shuffled into a single task.
    """

    def explode_postings(df: DataFrame) -> DataFrame:
        return df.select("row_no", explode("sketch").alias("value"))

    sample = sketches.sample(
        min(1.0, _SAMPLED_SKETCHES / max(sketches.count(), 1)), seed=0
    )
    sample_stats = (
        explode_postings(sample)
        .groupBy("value")
        .agg(count("*").alias("hot_size"), F.min("row_no").alias("hot_head"))
    )
    postings = explode_postings(sketches).join(
        broadcast(sample_stats.filter(col("hot_size") >= _HOT_KEY_SAMPLE_COUNT)),
        "value",
        "left",
    )
    is_hot = col("hot_size").isNotNull()
    value_window = Window.partitionBy("value", "salt")
    posting_stats = postings.withColumn("salt", when(is_hot, col("row_no"))).select(
        "row_no",
        is_hot.alias("is_hot"),
        coalesce("hot_size", count("*").over(value_window)).alias("size"),
        "value",
        coalesce("hot_head", F.min("row_no").over(value_window)).alias("head"),
    )
    by_rarity = sort_array(
        collect_list(struct("is_hot", "size", "value", "head"))
    ).alias("lists")
    overlaps = (
        posting_stats.filter("size > 1")
        .groupBy("row_no")
        .agg(by_rarity)
        .join(sketches.drop("sketch"), "row_no")
    )
    excess_overlap = size("lists") - col("needed")
    rarest = F.slice("lists", 1, excess_overlap + 1)
    heads = sort_array(rarest["head"])
    hot_heads = sort_array(F.filter("lists", lambda entry: entry["is_hot"])["head"])
    # If the rarest values include a hot key, group the document by its boilerplate, not by chance overlaps.
    prefix_has_hot_key = get("lists", excess_overlap)["is_hot"]
    hub = when(
        prefix_has_hot_key, hot_heads[(size(hot_heads) / 4).cast("int")]
    ).otherwise(heads[(excess_overlap / 2).cast("int")])
    return overlaps.filter(excess_overlap >= 0).select(
        "doc",
        (col("n_shingles") + _SHINGLES_PER_TEXT).alias("weight"),
        rarest["value"].alias("values"),
        array(hub, heads[0]).alias("hubs"),
    )


def _count_blocks_for_large_keys(
    df: DataFrame, key_columns: list[str], block_shingles: int
) -> DataFrame:
    """Return the number of ``blocks`` for each key that needs more than one."""
    return (
        df.groupBy(*key_columns)
        .agg(ceil(F.sum("weight") / block_shingles).alias("blocks"))
        .filter("blocks > 1")
    )


def _block(*hash_columns: str) -> Column:
    return pmod(xxhash64(*hash_columns), coalesce("blocks", lit(1)))


def _assign_hub_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document to a tile at both its hubs. If a hub spans several tiles, the two assignments link them."""
    exploded = members.select(
        "doc", "text", "weight", "hubs", posexplode("hubs").alias("draw", "hub")
    )
    with_block_counts = adaptive_join(
        exploded,
        _count_blocks_for_large_keys(exploded, ["hub"], 2 * block_shingles),
        ["hub"],
        "left",
    )
    assignments = with_block_counts.filter("draw = 0 OR blocks > 1 OR hub != hubs[0]")
    tile = named_struct(hub=col("hub"), block=_block("doc", "draw"))
    return assignments.withColumns(
        {"tile": tile, "is_right": lit(False), "component": col("doc")}
    )


def _find_cross_component_candidates(
    labelled: DataFrame, n_texts: int, block_shingles: int
) -> DataFrame:
    """Pair each document with every candidate group (``other``) that it must still be compared against.

    A group qualifies if one of its members shares a posting list with the document but is in a different
    component. Each large component forms a group (``party``), as do the remaining documents of each hub.
    Most of a document's posting lists contain the same groups, so identical lists are scanned only once.
    """
    with_block_counts = adaptive_join(
        labelled,
        _count_blocks_for_large_keys(labelled, ["component"], block_shingles // 4),
        ["component"],
        "left",
    )
    group_id = when(col("blocks").isNull(), col("hubs")[0]).otherwise(
        xxhash64("component")
    )
    postings = with_block_counts.select(
        "doc",
        "component",
        "weight",
        group_id.alias("party"),
        explode("values").alias("value"),
    )
    single_component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("only")
    chunk_id = pmod("party", lit(n_texts // _TEXTS_PER_CHUNK + 1))
    posting_lists = (
        postings.groupBy("value", "party")
        .agg(single_component)
        .groupBy("value", chunk_id)
    )
    posting_lists = posting_lists.agg(
        sort_array(collect_list(struct("party", "only"))).alias("present")
    )
    by_doc = postings.join(posting_lists, "value").groupBy(
        "doc", "component", "weight", "party"
    )
    cross_component_groups = F.filter(
        flatten(collect_set("present")),
        lambda group: ~group["only"].eqNullSafe(col("component")),
    )
    candidates = by_doc.agg(
        array_distinct(cross_component_groups["party"]).alias("others")
    )
    return materialize(
        candidates.withColumn("other", explode("others")).drop("others"), "meetings"
    )


def _assign_cross_component_tiles(
    candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Split both sides of each group pair into blocks and assign a tile to every combination of blocks."""
    group_id = col("party")
    other_group_id = col("other")
    paired = candidates.withColumn("pair", sort_array(array(group_id, other_group_id)))
    blocks_per_side = (
        ceil(F.sum(when(side, col("weight"))) / block_shingles)
        for side in (group_id <= other_group_id, group_id >= other_group_id)
    )
    large_pairs = (
        paired.groupBy("pair")
        .agg(array(*blocks_per_side).alias("sides"))
        .filter(array_max("sides") > 1)
    )
    n_blocks, n_other_blocks = (
        coalesce(col("sides")[side.cast("int")], lit(1))
        for side in (group_id > other_group_id, group_id < other_group_id)
    )
    assignments = adaptive_join(paired, large_pairs, ["pair"], "left").withColumn(
        "blocks", n_blocks
    )
    assignments = assignments.withColumn(
        "other_block", explode(sequence(lit(0), n_other_blocks - 1))
    )
    block_key = named_struct(party=group_id, block=_block("doc"))
    other_block_key = named_struct(party=other_group_id, block=col("other_block"))
    tile = named_struct(
        left=least(block_key, other_block_key),
        right=greatest(block_key, other_block_key),
    )
    return assignments.withColumns(
        {"tile": tile, "is_right": block_key > other_block_key}
    )


def _compare_within_tiles(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge near duplicates within each tile and return every component's label ``before`` and ``after``."""
    label_type = assignments.schema["component"].dataType.simpleString()
    tiles = assignments.select("tile", "is_right", "component", "text")
    return map_groups(
        tiles,
        "tile",
        partial(_merge_tile_components, similarity),
        f"before {label_type}, after {label_type}",
    )


def _merge_tile_components(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    tile = tile.sort_by("is_right")
    labels, ranks = rank_nodes(tile["component"].combine_chunks())
    merged_ranks = np.arange(len(labels))
    n_left = np.count_nonzero(~tile["is_right"].to_numpy())
    if len(labels) > 1:
        merged_ranks[ranks] = similarity.merge_groups(
            tile["text"].to_pylist(), ranks, n_left
        )
    return labels, labels.take(merged_ranks)


def _merge_components(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and update each row's ``component``."""
    joined = adaptive_join(
        labelled,
        connected_components(edges).toDF("component", "merged"),
        ["component"],
        "left",
    )
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
