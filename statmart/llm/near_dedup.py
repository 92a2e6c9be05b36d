"""Near-duplicate detection: SetSketch registers, LSH banding, likelihood screening and exact verification.

Documents with identical shingle sets are deduplicated first. The rest are hashed into *buckets*, whose
members match on every register of a band. A bucket is *open* while its members have different component
labels. Its largest component is the *leader*, and all other members are *outsiders*.

Each outsider is first compared with a single pivot, which clusters near duplicates in linear time and
resolves most buckets. The remaining buckets are split into blocks of bounded size, and a task compares one
pair of blocks (a *tile*). Members of the leading component are never compared with each other.

Pages that share a template but aren't near duplicates remain in *crowded* buckets, with many outsiders. These
are split by the exact prefix filter, so only pages that share one of their rarest shingles are compared.
Bucket sizes are not capped: any two members of a bucket end up in one component or are known to differ.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import column_named, select_id_and_text, map_batches
from statmart.llm.components import connected_components
from statmart.llm.near_pairs import (
    ALL_BANDS,
    BOTH,
    LEFT,
    MAX_BANDS,
    RIGHT,
    SimilarityConfig,
    screen_tiles,
    sketch_texts,
    verify_tiles,
)
from statmart.llm.prefix_filter import find_shared_prefixes
from statmart.llm.selection import semi_join_ids, anti_join_ids
from statmart.llm.set_sketch import REGISTER_DTYPE
from statmart.operators.joins import join_lookup
from statmart.scratch import stage

BLOCK_MEMBERS = 2048
# A group that needs few full-size blocks is split into up to 16 smaller ones to increase parallelism.
_SMALL_BLOCKS, _SMALL_BLOCK_MEMBERS = 16, 128
# For block sizing, a document's weight increases by one member per this many shingles.
_SHINGLES_PER_MEMBER = 1024
# Approximate cost of shuffling one member to a tile, measured in screened pairs.
_PAIRS_PER_MOVE = 64
# Number of pairs in a group that include at least one outsider.
_PAIRS = "outsiders * (count - outsiders / 2)"
_IS_CROWDED = f"outsiders > {_SMALL_BLOCK_MEMBERS}"
# Approximate cost of ranking one member's shingles, measured in screened pairs.
_PAIRS_PER_RANKING = 1024
_BAND_MASK = MAX_BANDS - 1


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster near duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest integer id in the connected component, and the document with that id is
    kept. Every edge is verified against the full shingle sets, which are stored as 64-bit hashes.

    A text that is null or has no words matches nothing. Rows that share an id are treated as one document
    with the union of their edges. A row with a null id matches nothing, has no component and is kept.
    Empty input produces empty output.
    """
    sketches, labels = _sketch_and_cluster(
        docs, similarity, id_column, text_column, block_members
    )
    return sketches.join(labels, "id", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return the input rows that `find_near_duplicates` marks as kept, unchanged."""
    _, labels = _sketch_and_cluster(
        docs, similarity, id_column, text_column, block_members
    )
    return anti_join_ids(docs, column_named(id_column), labels)


def _sketch_and_cluster(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    block_members: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and the ``component`` of every ``id`` except each component's smallest."""
    texts = select_id_and_text(docs, id_column, text_column)
    schema = "id long, size long, set_key binary, registers binary"
    sketches = stage(
        map_batches(texts, partial(sketch_texts, similarity), schema), "sketches"
    )
    valid_sketches = sketches.filter("size > 0 AND id IS NOT NULL")
    min_aggs = [F.min(name).alias(name) for name in ("id", "size", "registers")]
    sets = stage(
        valid_sketches.groupBy("set_key").agg(F.expr("count(*) AS count"), *min_aggs),
        "sets",
    )
    duplicate_sets = sets.filter("count > 1").selectExpr(
        "set_key", "id AS first_id", "count"
    )
    exact_duplicates = _join_groups(valid_sketches, duplicate_sets, "set_key")

    members = _bucket_members(sets, similarity)
    candidate_texts = stage(
        semi_join_ids(texts, F.col("id"), members).distinct(), "candidate-texts"
    )
    verify_pairs = partial(
        _verify_candidate_pairs, sets=sets, texts=candidate_texts, similarity=similarity
    )
    labels = sets.selectExpr("id", "id AS component").limit(0)
    buckets = OpenBuckets(members, labels, block_members)
    should_run_pivot_pass = buckets.n_pairs > 0
    while should_run_pivot_pass:
        labels = connected_components(labels.union(verify_pairs(buckets.pivot_tiles())))
        prev_n_pairs = buckets.n_pairs
        buckets = OpenBuckets(members, labels, block_members)
        should_run_pivot_pass = (
            _PAIRS_PER_MOVE * buckets.n_members < buckets.n_pairs < prev_n_pairs / 2
        )
    edges = labels.union(exact_duplicates.select("id", "first_id"))
    if buckets.n_pairs:
        edges = edges.union(
            verify_pairs(buckets.all_tiles(candidate_texts, similarity))
        )
    return sketches, connected_components(edges)


def _bucket_members(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``id`` and ``weight`` of each member of a shared ``bucket``, whose low bits are its band."""
    band_bytes = similarity.band_size * REGISTER_DTYPE.itemsize
    band_hash = F.expr(
        f"xxhash64(substring(registers, band * {band_bytes} + 1, {band_bytes}))"
    )
    banded = sets.withColumn(
        "band", F.explode(F.lit(list(range(similarity.bands))))
    ).select(
        band_hash.bitwiseAND(~_BAND_MASK).bitwiseOR(F.col("band")).alias("bucket"),
        "id",
        F.expr(f"1 + size DIV {_SHINGLES_PER_MEMBER} AS weight"),
    )
    shared_buckets = stage(
        banded.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    return stage(
        _join_groups(banded, shared_buckets, "bucket").drop("count"), "bucket-members"
    )


class OpenBuckets:
    """LSH buckets whose members span multiple components under the current labels."""

    def __init__(self, members: DataFrame, labels: DataFrame, block_members: int):
        labelled = members.join(labels, "id", "left").withColumn(
            "label", F.coalesce("component", "id")
        )
        component_stats = labelled.groupBy("bucket", "label").agg(
            F.expr("sum(weight) AS weight"), F.expr("min(id) AS pivot")
        )
        largest_first = "struct(-weight, label)"
        buckets = component_stats.groupBy("bucket").agg(
            F.expr("sum(weight) AS count"),
            F.expr("sum(weight) - max(weight) AS outsiders"),
            F.expr(f"min_by(label, {largest_first}) AS leader"),
            F.expr(f"min_by(pivot, {largest_first}) AS pivot"),
        )
        buckets = stage(buckets.filter("outsiders > 0"), "open-buckets")
        totals = buckets.selectExpr(
            "sum(count)", f"sum({_PAIRS})", f"sum(if({_IS_CROWDED}, {_PAIRS}, 0))"
        )
        self.n_members, self.n_pairs, self._crowded_pairs = (
            total or 0 for total in totals.first()
        )
        self._block_members = block_members
        self._members = _join_groups(labelled, buckets, "bucket")

    def pivot_tiles(self) -> DataFrame:
        """Build tiles that pair each outsider with the one pivot it shares the most buckets with."""
        outsiders = self._in_blocks(_mark_leading_component(self._members)).filter(
            "NOT is_inner"
        )
        pivot_candidates = outsiders.groupBy("id", "label", "pivot", "leader").agg(
            F.expr("count(*) AS buckets"),
            F.expr("min(xxhash64(bucket, block)) AS tile"),
        )
        best_pivot = F.expr(
            "min_by(struct(tile, pivot, leader), struct(-buckets, pivot)) AS best"
        )
        pivot_pairs = pivot_candidates.groupBy("id", "label").agg(best_pivot)
        stack_expr = f"stack(2, {LEFT}, id, label, {RIGHT}, best.pivot, best.leader) AS (side, id, label)"
        return pivot_pairs.selectExpr(
            "best.tile", f"{ALL_BANDS}L AS bands", stack_expr
        ).distinct()

    def all_tiles(self, texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
        """Build tiles that pair each outsider with every other potentially similar member of its buckets."""
        groups = self._split_groups(texts, similarity) if self._crowded_pairs else None
        if groups is None:
            groups = _mark_leading_component(self._groups(self._members))
        blocks_to_compare = (
            "sequence(0, outer_blocks + if(is_inner, 0, inner_blocks) - 1)"
        )
        replicated = self._in_blocks(groups).withColumn(
            "other", F.explode(F.expr(blocks_to_compare))
        )
        tile = F.xxhash64(
            "leader", "bucket", F.least("block", "other"), F.greatest("block", "other")
        )
        side = F.expr(
            f"CASE WHEN block = other THEN {BOTH} WHEN block < other THEN {LEFT} ELSE {RIGHT} END"
        )
        return replicated.select(
            tile.alias("tile"), "bands", side.alias("side"), "id", "label"
        )

    def _split_groups(
        self, texts: DataFrame, similarity: SimilarityConfig
    ) -> DataFrame | None:
        """Regroup members of crowded buckets by prefix shingle, or return None if that wouldn't save work.

        A pair can be skipped if both members are in the leading component, or if neither has the shingle in
        its short prefix. Each group marks the larger of those two sets as ``is_inner``. An original bucket
        is retained only if it has a member that belongs to no crowded bucket.
        """
        crowded_by_id = self._members.filter(_IS_CROWDED).groupBy("id", "label")
        crowded_docs = stage(
            crowded_by_id.agg(F.expr("max(weight) AS weight")), "crowd"
        )
        if (
            self._crowded_pairs
            < _PAIRS_PER_RANKING * crowded_docs.selectExpr("sum(weight)").first()[0]
        ):
            return None
        prefixes = find_shared_prefixes(
            semi_join_ids(texts, F.col("id"), crowded_docs), similarity
        )
        members = stage(
            prefixes.withColumnRenamed("shingle", "bucket").join(crowded_docs, "id"),
            "prefix-members",
        )
        component_stats = members.groupBy("bucket", "label").agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(if(is_short, weight, 0)) AS short"),
        )
        leader = "min_by(label, struct(-weight, label))"
        groups = component_stats.groupBy("bucket").agg(
            F.expr("sum(weight) AS count"),
            F.expr("least(sum(short), sum(weight) - max(weight)) AS outsiders"),
            F.expr(
                f"if(sum(short) > sum(weight) - max(weight), {leader}, NULL) AS leader"
            ),
        )
        groups = stage(groups.filter("outsiders > 0"), "prefix-groups")
        split_cost = groups.selectExpr(
            f"ifnull(sum({_PAIRS} + {_PAIRS_PER_MOVE} * count), 0)"
        ).first()[0]
        if split_cost >= self._crowded_pairs:
            return None
        is_inner = "ifnull(label = leader, NOT is_short) AS is_inner"
        split = _join_groups(members, groups, "bucket").selectExpr(
            "*", is_inner, f"{ALL_BANDS}L AS bands"
        )

        mixed_buckets = (
            self._members.join(crowded_docs, "id", "left_anti")
            .select("bucket", "count")
            .distinct()
        )
        remaining = _join_groups(
            self._members.drop("count"), stage(mixed_buckets, "mixed-buckets"), "bucket"
        )
        return _mark_leading_component(self._groups(remaining)).unionByName(
            split, allowMissingColumns=True
        )

    def _groups(self, members: DataFrame) -> DataFrame:
        """Assign members to groups for tiling, with a ``bands`` bitmask of the bands that placed them there.

        Buckets with the same leader tend to contain the same documents across bands. They are merged into
        one group with a null ``bucket``, unless that would cost more than processing them separately.
        """
        members = members.withColumn(
            "bands", F.expr(f"1L << int(bucket & {_BAND_MASK})")
        )
        member_cost = (
            f"weight * (if(label = leader, outsiders, count) / 2 + {_PAIRS_PER_MOVE})"
        )
        pooled = members.groupBy("leader", "id", "label").agg(
            F.expr("bit_or(bands) AS bands"),
            F.expr("max(weight) AS weight"),
            F.expr(f"sum({member_cost}) AS work"),
        )
        pooled = stage(pooled, "pooled-members")
        pools = pooled.groupBy("leader").agg(
            F.expr("sum(weight) AS count"),
            F.expr("sum(if(label = leader, 0, weight)) AS outsiders"),
            F.expr("sum(work) AS work_apart"),
        )
        pools = stage(pools, "pools")
        should_pool = F.expr(f"{_PAIRS} + {_PAIRS_PER_MOVE} * count <= work_apart")
        unpooled_leaders = pools.filter(~should_pool)
        unpooled = join_lookup(
            members,
            unpooled_leaders,
            ["leader"],
            spread_by=["id"],
            how="left_semi",
            key_counts=pools,
        )
        return _join_groups(pooled, pools.filter(should_pool), "leader").unionByName(
            unpooled, allowMissingColumns=True
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``block`` by hashing its id. Outsider blocks are numbered first."""

        def block_count_expr(count: str) -> str:
            min_blocks = (
                f"least(ceil(({count}) / {_SMALL_BLOCK_MEMBERS}), {_SMALL_BLOCKS})"
            )
            return f"greatest(ceil(({count}) / {self._block_members}), {min_blocks})"

        sizes = {"outer_blocks": "outsiders", "inner_blocks": "count - outsiders"}
        with_counts = members.withColumns(
            {name: F.expr(block_count_expr(size)) for name, size in sizes.items()}
        )
        inner_block = "outer_blocks + pmod(hash(id), inner_blocks)"
        outer_block = "pmod(hash(id), outer_blocks)"
        return with_counts.selectExpr(
            "*", f"if(is_inner, {inner_block}, {outer_block}) AS block"
        )


def _mark_leading_component(members: DataFrame) -> DataFrame:
    """Flag members of the leading component as ``is_inner``, so they aren't compared with each other."""
    return members.withColumn("is_inner", F.expr("label = leader"))


def _join_groups(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join members to their groups, using each group's ``count`` to decide which keys to salt."""
    return join_lookup(
        members, groups, [key], spread_by=["id"], how="inner", key_counts=groups
    )


def _verify_candidate_pairs(
    tiles: DataFrame, sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges. Sketches are joined to every tile, texts only to pairs that pass screening."""
    with_sketches = tiles.join(sets.select("id", "size", "registers"), "id")
    candidates = map_batches(
        with_sketches.repartition("tile").sortWithinPartitions("tile", "side", "id"),
        partial(screen_tiles, similarity),
        "tile long, id long, label long, partners array<long>",
    )
    with_texts = (
        candidates.join(texts, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    return map_batches(
        with_texts, partial(verify_tiles, similarity), "label long, linked_to long"
    )
