"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
In each tree, a text is a leaf whose path is its sequence of MinHashes. The path is packed into one
integer, so the sorted leaves form a trie and a node is a prefix of that integer. The search starts
with full-path collisions and shortens the prefix level by level until the lowest-similarity link
seen so far would be found with the target recall.

Text pairs are never materialized as rows. Exact duplicates are collapsed first. Texts that collide
in the forest are grouped into cells (blocks of bounded size), and one task compares two cells
exactly, emitting only a link count and a representative per text. Each text pair belongs to exactly
one cell pair, so it is counted once, and large near-duplicate groups are spread over many tasks.

Deduplication needs the duplicate classes but not every link. In that mode, each cell is first
compared with one other cell, and large connected components become clusters (the ``crowd`` column).
More links within a cluster cannot change a class, so its cells are not compared with each other and
the work grows linearly with cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    md5,
    posexplode,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from studytrail.functions.columns import union_by_name
from studytrail.llm.batches import split_batches
from studytrail.llm.frames import document_id, materialize_for_join, sanitized_text
from studytrail.llm.shingles import (
    DIGIT_BITS,
    LABEL_DIGITS,
    LSHForestHasher,
    compute_shingle_sets,
    jaccard_similarities,
)
from studytrail.operators.components import connected_components
from studytrail.operators.ranking import with_running_total
from studytrail.session import materialize, materialize_and_measure

_SHINGLES_PER_SLOT = 1000
_STEPS_PER_REGION = 3
_CELLS_PER_PARENT = 8
_NO_CLUSTER = 0


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity criteria and search parameters for the LSH forest."""

    width: int = 5
    """Words per shingle."""
    threshold: float = 0.8
    """Minimum Jaccard similarity for two texts to be linked."""
    recall: float = 0.9999
    """Target probability of finding the lowest-similarity link."""
    trees: int = 32
    cell_places: int = 400
    """Cell capacity in slots; a short text takes one slot and a long text takes several."""

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.chance(self.threshold, 1) < self.recall:
            raise ValueError(
                "this recall can't be reached at this threshold with so few trees"
            )

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts share a ``depth``-digit prefix in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depths(self) -> list[int]:
        """Return decreasing prefix lengths until one meets the target recall at the threshold."""
        depths = [LABEL_DIGITS]
        while self.chance(self.threshold, depths[-1]) < self.recall:
            depths.append(depths[-1] - 1)
        return depths


def jaccard_join(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Link similar documents and return ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the minimum id in the document's connected component. ``n_links`` counts the
    other rows at or above the similarity threshold, and ``n_copies`` those with identical text.
    Duplicate rows count as copies of each other. A text with no words has no links and forms a
    singleton class. ``class_id`` is null only if every id in the class is null.
    """
    signatures = _compute_signatures(docs, config)
    classes = _find_duplicate_classes(docs, signatures, config, every_link=True)
    other_copies = coalesce(col("copies") - 1, lit(0))
    return signatures.join(materialize_for_join(classes), "digest", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        (other_copies + coalesce("near_copies", lit(0))).alias("n_links"),
        other_copies.alias("n_copies"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep one row per ``jaccard_join`` class, choosing the minimum id and preserving all columns."""
    signatures = _compute_signatures(docs, config)
    is_canonical = expr("digest = class_digest AND doc_id <=> class_id")
    duplicate_keys = materialize(
        signatures.groupBy("digest", "doc_id")
        .count()
        .join(
            materialize_for_join(
                _find_duplicate_classes(docs, signatures, config, every_link=False)
            ),
            "digest",
        )
        .where(~is_canonical | (col("count") > 1))
        .select(_digest_id_key("doc_id"), is_canonical.alias("is_repeated_first"))
    )
    rows = docs.select(_digest(), document_id(), struct("*").alias("row"))
    rows = rows.select(_digest_id_key("doc_id"), "row")
    unique_rows = rows.join(
        materialize_for_join(duplicate_keys.select("identity")), "identity", "left_anti"
    )
    deduplicated_rows = _deduplicate_rows(
        rows, materialize_for_join(duplicate_keys.where("is_repeated_first"))
    )
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _digest() -> Column:
    return unhex(md5(sanitized_text())).alias("digest")


def _digest_id_key(doc_id: str) -> Column:
    """Build a (digest, id) join key. Including the id avoids skew from heavily duplicated texts."""
    return struct("digest", col(doc_id).alias("id")).alias("identity")


def _deduplicate_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join ``rows`` to ``wanted`` and keep one row per digest.

    The deduplication key differs from the join key so that Spark can split skewed join partitions.
    """
    matched_rows = rows.join(wanted, "identity").withColumn(
        "text_digest", col("identity.digest")
    )
    return matched_rows.dropDuplicates(["text_digest"]).drop("text_digest")


def _compute_signatures(docs: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Compute each row's text ``digest``, shingle set ``size`` and LSH ``labels``."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = LSHForestHasher(config.trees)
        for batch in split_batches(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], config.width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "size": pa.array(map(len, shingle_sets), pa.int64()),
                    "labels": pa.array(
                        map(hasher.labels, shingle_sets), pa.list_(pa.int64())
                    ),
                }
            )

    texts = docs.select(document_id(), _digest(), sanitized_text())
    schema = "doc_id long, digest binary, size long, labels array<long>"
    return materialize(texts.mapInArrow(hash_partition, schema))


def _find_duplicate_classes(
    docs: DataFrame, signatures: DataFrame, config: LSHForestConfig, every_link: bool
) -> DataFrame:
    """Map each text that has exact or near duplicates to the minimum-id row of its class.

    If ``every_link`` is false, the classes are the same but ``near_copies`` is not an exact count.
    """
    distinct_texts = materialize(
        signatures.where(col("size") > 0)
        .groupBy("digest", "size", "labels")
        .agg(count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )
    links = _search_forest(docs, distinct_texts, config, every_link)
    components = connected_components(links.select("digest", "representative"))
    duplicates = materialize(
        distinct_texts.select("digest", "copies", "first_id")
        .join(
            links.groupBy("digest").agg(F.sum("links").alias("near_copies")),
            "digest",
            "left",
        )
        .where((col("copies") > 1) | col("near_copies").isNotNull())
        .join(components.withColumnRenamed("node", "digest"), "digest", "left")
        .withColumn("component", coalesce("component", "digest"))
    )
    min_row = F.min(struct(col("first_id").isNull(), "first_id", "digest"))
    canonical_rows = duplicates.groupBy("component").agg(
        min_row["first_id"].alias("class_id"), min_row["digest"].alias("class_digest")
    )
    return duplicates.join(materialize_for_join(canonical_rows), "component").drop(
        "component", "first_id"
    )


def _search_forest(
    docs: DataFrame, texts: DataFrame, config: LSHForestConfig, every_link: bool
) -> DataFrame:
    """Search the trees bottom-up, verifying each cell pair at the depth where it first collides."""
    depths = config.depths()
    leaves = _find_colliding_leaves(texts, depths[-1])
    cells = _assign_cells(_order_by_locality(leaves, texts), config)
    members = materialize_for_join(
        cells.select("digest", "first_id", "copies", "cell", "crowd")
    )
    rows = docs.select(_digest(), document_id(), sanitized_text()).select(
        _digest_id_key("doc_id"), "text"
    )
    canonical_keys = members.select(
        _digest_id_key("first_id"), "cell", "digest", "copies"
    )
    cell_texts = materialize(_deduplicate_rows(rows, canonical_keys).drop("identity"))
    link_dfs, min_similarity = [], None
    if (
        not every_link
        and not (spanning_pairs := materialize(_build_spanning_pairs(cells))).isEmpty()
    ):
        # Links skipped within a cluster may have a similarity as low as the threshold.
        link_dfs = [materialize(_verify(spanning_pairs, cell_texts, config))]
        min_similarity = config.threshold
        cells = _assign_cells(_assign_clusters(cells, link_dfs[0], config), config)
        members = materialize_for_join(cells.select("digest", "cell", "crowd"))
        cell_texts = cell_texts.drop("cell").join(members.drop("crowd"), "digest")
    paths = (
        leaves.join(members, "digest")
        .select("tree", "label", "cell", "crowd")
        .distinct()
    )
    candidate_pairs = materialize(
        _find_candidate_cell_pairs(materialize(paths.orderBy("tree", "label")), depths)
    )
    for depth in depths:
        pairs = candidate_pairs.where(col("depth") == depth)
        links, metrics = materialize_and_measure(
            _verify(pairs, cell_texts, config),
            weakest=least(F.min("weakest"), lit(min_similarity)),
        )
        link_dfs.append(links)
        min_similarity = metrics["weakest"]
        if config.chance(min_similarity or config.threshold, depth) >= config.recall:
            break
    return union_by_name(link_dfs)


def _prefix(depth: int) -> Column:
    return shiftrightunsigned("label", DIGIT_BITS * (LABEL_DIGITS - depth))


def _find_colliding_leaves(texts: DataFrame, depth: int) -> DataFrame:
    """Return the leaves that share their ``node`` at ``depth`` with another leaf."""
    leaves = texts.select("digest", posexplode("labels").alias("tree", "label"))
    leaves = leaves.withColumn("node", xxhash64("tree", _prefix(depth)))
    shared_nodes = leaves.groupBy("node").count().where(col("count") > 1).drop("count")
    return materialize(leaves.join(materialize_for_join(shared_nodes), "node"))


def _order_by_locality(leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """Add sort keys that co-locate colliding texts, using minimum-label propagation.

    ``home`` is the minimum text hash within one hop in the collision graph, and ``region`` is the
    minimum within a few hops. Texts on the periphery of a large group therefore share cells instead
    of each being compared with the group separately.
    """
    minima_by_hop = [
        leaves.select("digest").distinct().withColumn("least", xxhash64("digest"))
    ]
    for _ in range(_STEPS_PER_REGION):
        node_minima = (
            leaves.join(minima_by_hop[-1], "digest")
            .groupBy("node")
            .agg(F.min("least").alias("least"))
        )
        propagated = leaves.join(materialize_for_join(node_minima), "node")
        minima_by_hop.append(
            materialize(propagated.groupBy("digest").agg(F.min("least").alias("least")))
        )
    return (
        texts.drop("labels")
        .join(minima_by_hop[1].toDF("digest", "home"), "digest")
        .join(minima_by_hop[-1].toDF("digest", "region"), "digest")
        .withColumn("crowd", lit(_NO_CLUSTER).cast("long"))
    )


def _assign_cells(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Assign each text a ``cell`` in locality order, plus the cell's ``number`` in its region or cluster."""
    slots = ceil(col("size") / _SHINGLES_PER_SLOT)
    return (
        with_running_total(texts, ["region", "crowd"], ["home", "digest"], slots)
        .withColumn("number", ceil(col("running_total") / config.cell_places))
        .withColumn("cell", _cell_id(col("number")))
        .drop("running_total", "group_total")
    )


def _cell_id(number: Column) -> Column:
    return xxhash64("region", "crowd", number)


def _build_spanning_pairs(cells: DataFrame) -> DataFrame:
    """Return cell pairs forming a shallow spanning tree with bounded fan-out for each region."""
    endpoints = col("cell"), _cell_id(ceil((col("number") - 1) / _CELLS_PER_PARENT))
    pair_columns = least(*endpoints).alias("left"), greatest(*endpoints).alias("right")
    return cells.where(col("number") > 1).select(*pair_columns).distinct()


def _assign_clusters(
    cells: DataFrame, links: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Assign a cluster id (``crowd``) to texts whose connected component exceeds the cell capacity."""
    components = connected_components(links.select("digest", "representative"))
    large_components = (
        components.groupBy("component").count().where(col("count") > config.cell_places)
    )
    clusters = components.join(
        materialize_for_join(large_components), "component"
    ).select(col("node").alias("digest"), xxhash64("component").alias("crowd"))
    return (
        cells.drop("crowd")
        .join(clusters, "digest", "left")
        .fillna({"crowd": _NO_CLUSTER})
    )


def _find_candidate_cell_pairs(tries: DataFrame, depths: list[int]) -> DataFrame:
    """Return cell pairs that share a node but not a cluster, with their deepest shared ``depth``.

    Cells are joined to the other clusters at each node first, so intra-cluster pairs are never generated.
    """
    levels = (
        struct(lit(depth).alias("depth"), _prefix(depth).alias("prefix"))
        for depth in depths
    )
    nodes = tries.select("tree", "cell", "crowd", inline(array(*levels)))
    nodes = materialize(nodes.distinct())
    join_keys = ["tree", "depth", "prefix"]
    return (
        nodes.withColumnsRenamed({"cell": "left", "crowd": "own_crowd"})
        .join(nodes.drop("cell").distinct(), join_keys)
        .where((col("crowd") != col("own_crowd")) | (col("crowd") == _NO_CLUSTER))
        .join(nodes.withColumnRenamed("cell", "right"), [*join_keys, "crowd"])
        .where(col("left") <= col("right"))
        .groupBy("left", "right")
        .agg(F.max("depth").alias("depth"))
    )


def _verify(
    pairs: DataFrame, cell_texts: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """For each cell pair, compute exact Jaccard similarities and emit one row per linked text."""

    def compare_cells(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("cell", "ascending"), ("digest", "ascending")])
        shingle_sets = compute_shingle_sets(
            group["text"].combine_chunks(), config.width
        )
        n_left = int(np.searchsorted(group["cell"].to_numpy(), key[0].as_py(), "right"))
        similarities = jaccard_similarities(
            shingle_sets[:n_left], shingle_sets[n_left:]
        )
        src, dst = np.nonzero(similarities >= config.threshold)
        min_similarity = similarities[src, dst].min(initial=1.0)
        if n_left < len(shingle_sets):
            src, dst = np.r_[src, dst + n_left], np.r_[dst + n_left, src]
        link_counts = np.bincount(
            src, group["copies"].to_numpy()[dst], len(shingle_sets)
        ).astype(np.int64)
        return pa.table(
            {
                "digest": group["digest"],
                "links": link_counts,
                "representative": group["digest"].take(
                    _label_components(len(shingle_sets), src, dst)
                ),
                "weakest": np.full(len(shingle_sets), min_similarity),
            }
        ).filter(link_counts > 0)

    exploded_pairs = pairs.withColumn(
        "cell", explode(array_distinct(array("left", "right")))
    )
    return (
        cell_texts.join(exploded_pairs, "cell")
        .groupBy("left", "right")
        .applyInArrow(
            compare_cells,
            "digest binary, links long, representative binary, weakest double",
        )
    )


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label the connected components of a small graph. Edges must be listed in both directions."""
    labels = np.arange(n_nodes)
    while np.any(labels[src] != labels[dst]):
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
