"""Near-duplicate detection using HyperMinHash LSH bands, with matches verified on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node, so copies add no further work.
2. Nodes that share a band are compared only with the band's anchor, its most central node, instead
   of pairwise. This connects a near-duplicate cluster of any size with a linear amount of work.
3. Bands that still span several components are resolved exactly: a prefix filter on rare shingles
   finds every cross-component pair that could still meet the similarity threshold.

In steps 2 and 3, pairs are prefiltered by the collision-corrected estimate before verification.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    log,
    monotonically_increasing_id,
    row_number,
    sqrt,
    struct,
)

from tallyfold.llm import hyperminhash
from tallyfold.llm.batches import sliced_udf
from tallyfold.llm.components import connected_components, with_component
from tallyfold.llm.corpus import (
    filter_by_row_keys,
    row_key,
    checkpoint_and_free_shuffle,
    text_or_empty,
    with_struct_fields,
)
from tallyfold.operators.joins import join_totals

# The prefilter drops a pair only if its estimate is this many standard errors below the threshold.
SCREEN_STANDARD_ERRORS = 5

# Number of anchors each node is verified against in the first pass. The exact step covers the rest.
ANCHORS_TRIED = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their word shingle sets have a Jaccard similarity of at least ``percent``.

    Bands are sized so that a pair exactly at the threshold shares no band with a probability of at
    most about ``miss_rate``. The false negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the percentage lies in (0, 100]"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes with ``overlap`` common shingles meet the threshold."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than
    one shingle becomes a single shingle. Null, empty and blank texts have no shingles and match
    nothing. ``component_id`` is the smallest id in the row's connected component, and ``kept`` is
    true if that is the row's own id. Null ids sort last. Duplicate rows each produce an output row.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _with_representatives(docs.select("doc_id", "text"), similarity).select(
        "member.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        col("member.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each group, exactly one even with ties or copies."""
    representatives = _with_representatives(docs, similarity).filter(
        col("member") == col("leader")
    )
    return filter_by_row_keys(
        docs,
        checkpoint_and_free_shuffle(
            representatives.select("leader.row_key").distinct()
        ),
    )


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row as ``member``, with its set ``size`` and component representative ``leader``."""
    texts = docs.select(
        "doc_id", row_key(docs).alias("row_key"), text_or_empty().alias("text")
    )
    sketch_udf = sliced_udf(
        partial(hyperminhash.compute_sketches, shingle_words=similarity.shingle_words),
        hyperminhash.SKETCH_SCHEMA,
    )
    member = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row_key").alias(
        "member"
    )
    sketches = checkpoint_and_free_shuffle(
        with_struct_fields(texts.select(member, "text"), sketch_udf("text")).drop(
            "text"
        )
    )
    nodes = checkpoint_and_free_shuffle(
        sketches.filter(col("size") > 0)
        .groupBy("set_digest", "size")
        .agg(F.min("member").alias("member"), first("registers").alias("registers"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(nodes, texts.drop("doc_id"), similarity)
    labelled_nodes = with_component(
        nodes.select("node", "set_digest", "member"), components
    )
    representatives = labelled_nodes.groupBy("component").agg(
        F.min("member").alias("leader")
    )
    set_representatives = join_totals(
        labelled_nodes, representatives, "component"
    ).select("set_digest", "leader")
    return sketches.join(set_representatives, "set_digest", "left").select(
        "member", "size", coalesce("leader", "member").alias("leader")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the connected components of the nodes, using verified matches as edges."""
    bands = checkpoint_and_free_shuffle(_shared_bands(nodes, similarity))
    candidates = checkpoint_and_free_shuffle(
        nodes.join(bands.select("node").distinct(), "node", "left_semi")
    )
    shingle_sets = checkpoint_and_free_shuffle(
        _candidate_shingle_sets(candidates, texts, similarity)
    )

    similarity_window = Window.partitionBy("node").orderBy(desc("estimate"), "other")
    anchor_pairs = (
        _prefilter_pairs(_pairs_with_anchors(bands), candidates, similarity)
        .withColumn("place", row_number().over(similarity_window))
        .filter(col("place") <= ANCHORS_TRIED)
    )
    components = connected_components(
        _verify_pairs(anchor_pairs, shingle_sets, similarity)
    )

    unresolved_nodes = shingle_sets.join(
        _cross_component_nodes(bands, components), "node"
    )
    remaining_pairs = checkpoint_and_free_shuffle(
        _cross_component_pairs(
            checkpoint_and_free_shuffle(_rare_shingles(unresolved_nodes, similarity)),
            similarity,
        )
    )
    if remaining_pairs.isEmpty():
        return components
    edges = _verify_pairs(
        _prefilter_pairs(remaining_pairs, candidates, similarity),
        shingle_sets,
        similarity,
    )
    return connected_components(edges.union(components))


def _shared_bands(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``band``, ``node`` and the node's ``centrality`` for bands with at least two nodes.

    Centrality is high for a node in many large bands, such as the original of many edited copies.
    """
    band_rows = hyperminhash.choose_band_rows(
        similarity.percent / 100, similarity.miss_rate
    )
    band_keys_udf = sliced_udf(
        partial(hyperminhash.band_keys, band_rows=band_rows), "array<long>"
    )
    bands = nodes.select("node", band_keys_udf("registers").alias("keys")).select(
        "node", explode("keys").alias("band")
    )
    shared_band_sizes = bands.groupBy("band").count().filter(col("count") > 1)
    centrality = (
        F.sum(log("count")).over(Window.partitionBy("node")).alias("centrality")
    )
    return join_totals(bands, shared_band_sizes, "band", "inner").select(
        "band", "node", centrality
    )


def _pairs_with_anchors(bands: DataFrame) -> DataFrame:
    anchor = F.max(struct("centrality", "node"))["node"].alias("other")
    with_anchors = join_totals(
        bands, bands.groupBy("band").agg(anchor), "band", "inner"
    )
    return (
        with_anchors.filter(col("node") != col("other"))
        .select("node", "other")
        .distinct()
    )


def _candidate_shingle_sets(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` from the candidates' texts. Other nodes' sets are never materialized."""
    shingles_udf = sliced_udf(
        partial(hyperminhash.shingle_lists, shingle_words=similarity.shingle_words),
        "array<long>",
    )
    candidate_keys = candidates.select("node", "size", "member.row_key")
    candidate_texts = texts.dropDuplicates(["row_key"]).join(candidate_keys, "row_key")
    return candidate_texts.select(
        "node", "size", shingles_udf("text").alias("shingles")
    )


def _join_node_attributes(
    pairs: DataFrame, attributes: DataFrame, column: str
) -> DataFrame:
    """Join ``size`` and ``column`` for ``node``, and for ``other`` with an ``other_`` prefix."""
    node_attrs = attributes.select("node", "size", column)
    other_attrs = node_attrs.toDF("other", "other_size", f"other_{column}")
    return (
        pairs.select("node", "other")
        .join(node_attrs, "node")
        .join(other_attrs, "other")
    )


def _prefilter_pairs(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose Jaccard ``estimate`` does not rule out a match."""
    jaccard_udf = sliced_udf(
        hyperminhash.jaccard_estimates, "estimate double, occupied long"
    )
    scored_pairs = with_struct_fields(
        _join_node_attributes(pairs, sketches, "registers"),
        jaccard_udf("registers", "other_registers", "size", "other_size"),
    )
    threshold = similarity.percent / 100
    std_error = sqrt(threshold * (1 - threshold) / col("occupied"))
    candidate_pairs = scored_pairs.filter(
        col("estimate") >= threshold - SCREEN_STANDARD_ERRORS * std_error
    )
    return candidate_pairs.select("node", "other", "estimate")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    is_match = similarity.is_reached(overlap, col("size"), col("other_size"))
    return (
        _join_node_attributes(pairs, shingle_sets, "shingles")
        .filter(is_match)
        .select("node", "other")
    )


def _cross_component_nodes(bands: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the members of bands that span several components."""
    labelled_bands = with_component(bands, components)
    spanning_bands = (
        labelled_bands.groupBy("band")
        .agg(_spans_components())
        .filter("spans_components")
    )
    return (
        join_totals(labelled_bands, spanning_bands, "band", "inner")
        .select("node", "component")
        .distinct()
    )


def _spans_components() -> Column:
    return (F.min("component") < F.max("component")).alias("spans_components")


def _rare_shingles(
    unresolved_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match.

    Only shingles that occur in several components are considered. With these sorted rarest first,
    ``reach`` is the node's suffix length from that shingle, an upper bound on the possible overlap.
    """
    node_shingles = unresolved_nodes.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), _spans_components()
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return (
        join_totals(
            node_shingles, shingle_stats.filter("spans_components"), "shingle", "inner"
        )
        .withColumn("reach", row_number().over(frequency_window))
        .filter(similarity.is_reached(col("reach"), col("size"), col("reach")))
        .drop("holders", "spans_components")
    )


def _cross_component_pairs(rare: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return cross-component pairs that share a rare shingle and have enough ``reach`` to match.

    The left side of the self-join excludes each shingle's largest component, which avoids
    generating pairs within a large cluster that is already connected.
    """
    shingle_stats = (
        rare.groupBy("shingle", "component")
        .agg(count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max(struct("members", "component"))["component"].alias("largest"),
            F.min("size").alias("least_size"),
            _spans_components(),
        )
        .filter("spans_components")
    )
    candidates = (
        join_totals(rare, shingle_stats, "shingle", "inner")
        .filter(similarity.is_reached(col("reach"), col("size"), col("least_size")))
        .withColumn("is_outside", col("component") != col("largest"))
    )
    candidates = checkpoint_and_free_shuffle(
        candidates.select(*rare.columns, "is_outside")
    )
    other_candidates = candidates.withColumnsRenamed(
        {name: f"other_{name}" for name in candidates.columns if name != "shingle"}
    )
    max_overlap = least("reach", "other_reach")
    return (
        candidates.filter("is_outside")
        .join(other_candidates, "shingle")
        .filter(col("component") != col("other_component"))
        .filter(~col("other_is_outside") | (col("node") > col("other_node")))
        .filter(similarity.is_reached(max_overlap, col("size"), col("other_size")))
        .select(
            greatest("node", "other_node").alias("node"),
            least("node", "other_node").alias("other"),
        )
        .distinct()
    )
