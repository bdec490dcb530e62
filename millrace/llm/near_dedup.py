"""Near-duplicate detection using an inverted index over MinHash signatures.

1. Deduplicate identical shingle sets and index each set by all its (coordinate, value) pairs.
2. Apply a prefix filter. A match needs T collisions, so it must appear in a posting list other than
   a document's T - 1 longest. Skipping those lists also skips corpus-wide boilerplate.
3. Merge the remaining posting lists, count collisions in the skipped lists from the signatures,
   and group matching documents into candidate pools.
4. Verify matches within each pool on the full shingle sets. Tasks emit only component merges,
   never document pairs.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts
from millrace.llm.components import connected_components
from millrace.llm.minhash import SHINGLE_SCHEMA, SIGNATURE_SCHEMA, MinHash
from millrace.llm.sieve import flag_possible_members, bloom_anti_join
from millrace.operators.joins import lookup_join
from millrace.operators.partitioning import get_parallelism
from millrace.storage.scratch import checkpoint, cleanup_shuffle_files, stored

MAX_POSTING_LIST_SIZE = 256
BLOCK_BYTES = 4 << 20

_POSTINGS_PER_BUCKET = 100_000
# Per-document overhead added to the text size. This bounds the number of documents in a block.
_DOCUMENT_BYTES = 2048
# Bit flags for the `kind` column: the member is in its pool's largest component (_INNER) or is an outlier (_LONER).
_INNER, _LONER = 1, 2


def _checkpoint_and_clean_up(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and delete its shuffle files."""
    checkpointed = checkpoint(df)
    cleanup_shuffle_files(df)
    return checkpointed


def _prefix_filter(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the posting lists each set shares with others, excluding the ``min_collisions - 1`` longest."""
    postings = shingle_sets.select("doc_id", F.explode_outer("signature").alias("key"))
    list_lengths = _checkpoint_and_clean_up(
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    prefix_length = F.size("lists") - minhash.min_collisions + 1
    return _checkpoint_and_clean_up(
        postings.join(list_lengths, "key")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"))
        .filter(prefix_length > 0)
        .withColumn("lists", F.slice("lists", 1, prefix_length))
        .join(shingle_sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
    )


def _build_candidate_pools(
    prefixes: DataFrame, minhash: MinHash, long_list: int
) -> DataFrame:
    """Return ``(pool, doc_id)`` rows such that any two matching sets share a pool.

    A posting list too long for one task skips the merge and is assigned to the pool of its minimum
    id. This collapses the many lists of a large near-duplicate cluster into a few pools.
    """
    n_postings = prefixes.agg(F.sum(F.size("lists"))).first()[0] or 0
    n_buckets = max(
        ceil(n_postings / _POSTINGS_PER_BUCKET), get_parallelism(prefixes.sparkSession)
    )
    postings = prefixes.select("doc_id", "n_shingles", "sketch", F.inline("lists"))
    merged = (
        postings.filter(F.col("length") <= long_list)
        .select(
            "doc_id",
            "n_shingles",
            "sketch",
            "key",
            F.pmod("key", F.lit(n_buckets)).cast("int").alias("bucket"),
        )
        .repartitionById(get_parallelism(prefixes.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: minhash.merge_lists(bucket), "pool long, doc_id long"
        )
    )
    hot_key_postings = postings.filter(F.col("length") > long_list).select(
        "key", "doc_id"
    )
    pool_ids = (
        hot_key_postings.groupBy("key")
        .agg(F.min("doc_id").alias("pool"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return stored(
        merged.union(
            lookup_join(hot_key_postings, pool_ids, ["key"]).select("pool", "doc_id")
        ).distinct()
    )


def _load_candidates(
    docs: DataFrame, shingle_sets: DataFrame, pools: DataFrame
) -> DataFrame:
    """Load the text, sketch and weight of each pooled set. A Bloom filter keeps most other texts out of the shuffle."""
    pooled_sets = stored(
        shingle_sets.drop("signature").join(pools, "doc_id", "left_semi")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    texts = flag_possible_members(texts, pooled_sets, "doc_id", "wanted").filter(
        "wanted"
    )
    weight = (F.col("n_bytes") + _DOCUMENT_BYTES).alias("weight")
    matched = texts.join(pooled_sets, ["doc_id", "text_hash"]).dropDuplicates(
        ["doc_id", "text_hash"]
    )
    return stored(matched.select("doc_id", "text", "sketch", weight))


def _link_tiles(
    placed: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare the documents within each tile and return the component merges.

    ``placed`` must have ``pool``, ``doc_id``, ``component`` and a ``tiles`` array.
    """
    return (
        placed.join(candidates.drop("weight"), "doc_id")
        .select("pool", F.explode("tiles").alias("tile"), "component", "text", "sketch")
        .repartition(get_parallelism(placed.sparkSession), "pool", "tile")
        .groupBy("pool", "tile")
        .applyInArrow(lambda tile: minhash.link(tile), "node long, component long")
    )


def _hash_block_id(n_blocks_col: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col(n_blocks_col))


def _find_outliers(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find members with so many shingles unique within their pool that no two of them can match.

    An outlier would miss the similarity threshold even against a same-sized document containing
    all its non-unique shingles.
    """
    texts = members.select("pool", "doc_id").join(candidates, "doc_id")
    unique_counts = (
        map_texts(texts, minhash.list_shingles, SHINGLE_SCHEMA, "pool", "doc_id")
        .groupBy("pool", "shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("doc_id", "n_shingles")),
        )
        .filter("holders = 1")
        .groupBy("pool", "doc_id", "n_shingles")
        .count()
    )
    n_shingles = F.col("n_shingles")
    return unique_counts.filter(
        ~minhash.is_similar(n_shingles - F.col("count"), 2 * n_shingles)
    ).select("pool", "doc_id")


def _find_unresolved_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return the members of pools that still have multiple components, with their ``kind`` flags."""
    component_weights = members.groupBy("pool", "component").agg(
        F.sum("weight").alias("weight")
    )
    pool_stats = component_weights.groupBy("pool").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
    )
    kind = F.when(F.col("component") == F.col("largest"), _INNER).otherwise(0)
    members = stored(
        lookup_join(members, pool_stats.filter("outside > 0"), ["pool"]).withColumn(
            "kind", kind
        )
    )
    fragmented_pool_members = members.filter(F.col("outside") > block_bytes)
    if fragmented_pool_members.isEmpty():
        return members
    outliers = _find_outliers(fragmented_pool_members, candidates, minhash).withColumn(
        "loner", F.lit(_LONER)
    )
    members = members.join(outliers, ["pool", "doc_id"], "left")
    return stored(members.withColumn("kind", F.expr("kind | coalesce(loner, 0)")))


def _build_cross_block_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign tiles (block pairs) so that any two documents in a pool share a tile.

    Pairs need not be covered if both documents are in the largest component or both are outliers.
    """
    block_counts = members.groupBy("pool", "kind").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("n_blocks")
    )
    block_counts = block_counts.groupBy("pool").agg(
        F.map_from_entries(F.collect_list(F.struct("kind", "n_blocks"))).alias("sizes")
    )
    kind, n_blocks = F.col("kind"), F.col("sizes")
    own_block = F.struct(kind, _hash_block_id("n_blocks").alias("block"))

    def build_tiles_for_kind(other_kind: Column) -> Column:
        def build_tile(block_id: Column) -> Column:
            other_block = F.struct(other_kind.alias("kind"), block_id.alias("block"))
            return F.struct(
                F.least(own_block, other_block).alias("low"),
                F.greatest(own_block, other_block).alias("high"),
            )

        return F.transform(
            F.sequence(F.lit(0).cast("long"), n_blocks[other_kind] - 1), build_tile
        )

    kinds_to_compare = F.filter(
        F.map_keys(n_blocks), lambda other_kind: other_kind.bitwiseAND(kind) == 0
    )
    return (
        lookup_join(members, block_counts, ["pool"])
        .withColumn("n_blocks", n_blocks[kind])
        .withColumn(
            "tiles", F.flatten(F.transform(kinds_to_compare, build_tiles_for_kind))
        )
    )


def _find_components(
    pools: DataFrame, candidates: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Compute the connected components of the verified matches across all pools.

    Large pools are hash-partitioned into blocks twice with different salts, which connects a
    near-duplicate cluster at linear cost. Components still disconnected are then compared block by
    block. Documents that share only a template are outliers and need no comparison with each other,
    so they also take linear time.
    """
    members = pools.join(candidates.select("doc_id", "weight"), "doc_id")
    block_counts = members.groupBy("pool").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("n_blocks")
    )
    members = stored(lookup_join(members, block_counts, ["pool"]))
    block_ids = F.array(
        _hash_block_id("n_blocks", 0), F.col("n_blocks") + _hash_block_id("n_blocks", 1)
    )
    tiles = F.slice(block_ids, 1, F.least("n_blocks", F.lit(2)).cast("int"))
    tiled_members = members.withColumns({"component": F.col("doc_id"), "tiles": tiles})
    components = connected_components(_link_tiles(tiled_members, candidates, minhash))

    large_pools = members.filter("n_blocks > 1")
    if large_pools.isEmpty():
        return components
    unresolved = _find_unresolved_members(
        stored(_with_component(large_pools, components, "doc_id")),
        candidates,
        minhash,
        block_bytes,
    )
    merges = stored(
        _link_tiles(
            _build_cross_block_tiles(unresolved, block_bytes), candidates, minhash
        )
    )
    return (
        components
        if merges.isEmpty()
        else connected_components(components.union(merges))
    )


def _with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component", F.coalesce("component", node))


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    long_list: int = MAX_POSTING_LIST_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Texts that are null or have no words never match. Rows with a null id never match either; they
    are kept and have no component. Rows sharing an id are treated as one document, represented by
    the text with the highest hash, and get the same result. Other columns are ignored regardless of
    name, and empty input gives empty output. ``long_list`` and ``block_bytes`` affect only performance.
    """
    minhash = minhash or MinHash()
    passthrough_cols = (
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.octet_length("text").alias("n_bytes"),
    )
    signatures = stored(
        map_texts(docs, minhash.sign, SIGNATURE_SCHEMA, *passthrough_cols).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = eligible.groupBy("doc_id").agg(
        F.max(F.struct("text_hash", "set_hash", "row")).alias("chosen")
    )
    representatives = representatives.select("doc_id", "chosen.set_hash", "chosen.row")
    min_doc_ids = representatives.groupBy("set_hash").agg(
        F.min("doc_id").alias("set_id")
    )
    set_ids = stored(
        lookup_join(representatives, min_doc_ids, ["set_hash"]).drop("set_hash")
    )
    duplicate_rows = stored(
        eligible.select("row").join(
            set_ids.filter("doc_id = set_id"), "row", "left_anti"
        )
    )
    shingle_sets = bloom_anti_join(eligible, duplicate_rows, "row").drop(
        "row", "set_hash"
    )

    pools = _build_candidate_pools(
        _prefix_filter(shingle_sets, minhash), minhash, long_list
    )
    components = _find_components(
        pools, _load_candidates(docs, shingle_sets, pools), minhash, block_bytes
    )
    return (
        signatures.select("doc_id", "n_shingles")
        .join(_with_component(set_ids, components, "set_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.expr("component_id <=> doc_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated on id and text."""
    results = (
        find_near_duplicates(docs, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = stored(results.filter("NOT kept OR count > 1"))
    deduplicated = docs.join(affected_ids, "doc_id", "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.unionByName(
            docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduplicated.to(docs.schema)
