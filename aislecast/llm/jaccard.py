"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., 2017).

The global shingle order is split into fragments, which splits each document's set into segments.
The overlap of two documents is computed per fragment and summed per pair. Prefix filtering limits
this to pairs that share a prefix shingle, which every similar pair does.

Shingles are compared by a 56-bit hash. Identical sets are joined once, under their smallest id.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    stack,
    struct,
    xxhash64,
)

from aislecast.llm.components import connected_components
from aislecast.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from aislecast.llm.hot_keys import salted_join
from aislecast.llm.shingles import build_ordered_sets
from aislecast.storage import materialize

FRAGMENT_STARTS = (3, 4, 8, 64, 1024)
_POSTINGS_PER_TILE = 512


@dataclass(frozen=True)
class JaccardJoin:
    """An index of the shingle sets of a corpus.

    ``members`` has each ``doc_id``, its ``n_shingles``, and ``set_id``: the smallest id with the
    same set. ``postings`` and ``segments`` hold the prefixes and segments of the distinct sets.
    """

    members: DataFrame
    postings: DataFrame
    segments: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        fragment_starts: Sequence[int] = FRAGMENT_STARTS,
    ) -> "JaccardJoin":
        """Index the ``width``-word shingles of each full text, with ASCII letters lowercased.

        Documents are linked if their similarity is at least ``threshold``. A text shorter than
        ``width`` words is a single shingle; an empty or null text has none and is never linked.
        Null and duplicate ids are handled by ``deduplicate_by_id``. ``fragment_starts`` lists the
        document frequencies at which the shingle order is split, and does not affect the result.
        """
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        sets = build_ordered_sets(
            deduplicate_by_id(select_texts(docs)), width, ratio, fragment_starts
        )
        sets = materialize(sets, "shingle-sets")
        by_signature = sets.filter("n_private = 0 AND size > 0").groupBy("signature")
        min_ids = materialize(
            by_signature.agg(F.min("doc_id").alias("first")), "equal-sets"
        )
        members = salted_join(sets, min_ids, ["signature"], "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("first", "doc_id").alias("set_id"),
        )
        members = materialize(members, "set-members")
        duplicate_ids = members.filter("doc_id != set_id").select("doc_id")
        distinct = sets.filter(size("prefix") > 0)
        distinct = distinct.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        )
        distinct = distinct.withColumnRenamed("doc_id", "id")
        postings = distinct.select("*", posexplode("prefix").alias("place", "shingle"))
        n_remaining = col("size") - col("n_private") - col("place")
        segments = distinct.select(
            "id", "size", posexplode("segments").alias("fragment", "part")
        )
        return cls(
            members,
            materialize(
                postings.select("shingle", "id", "size", n_remaining.alias("rest")),
                "postings",
            ),
            segments.filter(size("part") > 0),
            ratio,
        )

    def links(self) -> DataFrame:
        """Return similar pairs of distinct sets: set ids ``a`` < ``b``, ``overlap``, ``jaccard``.

        The result has one row per pair, so it can be large. For clusters, use ``components``.
        """
        singletons = self.postings.withColumn("component", col("id"))
        return self._similar(
            materialize(self._pairs_across_components(singletons), "pairs")
        )

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per ``doc_id``: the number of other documents similar to it.

        Exact duplicates are counted without generating their pairs. Pairs of distinct sets are
        still generated, so this costs as much as ``links``.
        """
        doc_counts = self.members.groupBy("set_id").agg(count("*").alias("n_links"))
        edges = (
            self.links().select(stack(lit(2), "a", "b", "b", "a")).toDF("own", "set_id")
        )
        neighbors = salted_join(
            materialize(edges, "link-ends"), doc_counts, ["set_id"], "own"
        )
        counts = neighbors.select("own", "n_links").union(
            doc_counts.selectExpr("set_id", "n_links - 1")
        )
        totals = counts.groupBy("own").sum("n_links").toDF("set_id", "n_links")
        return self._members_with(totals).select("doc_id", "n_links")

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in each connected component.

        A large cluster of near-duplicates is not expanded into all its pairs. Each set is first
        compared with the leader (the most typical set) of each of its prefix shingles, which
        connects such a cluster. Then all candidate pairs that still span different components are
        compared, so the result equals the connected components of ``links``.
        """
        leader_pairs = materialize(self._pairs_with_leaders(), "leader-pairs")
        roots = connected_components(self._similar(leader_pairs).select("a", "b"))
        labelled = self.postings.join(roots.toDF("id", "root"), "id", "left")
        labelled = labelled.withColumn("component", coalesce("root", "id")).drop("root")
        unverified = self._pairs_across_components(
            materialize(labelled, "labelled-postings")
        )
        unverified = materialize(
            unverified.join(leader_pairs, ["a", "b"], "left_anti"), "open-pairs"
        )
        if not unverified.isEmpty():
            roots = connected_components(
                roots.union(self._similar(unverified).select("a", "b"))
            )
        with_roots = self._members_with(roots.toDF("set_id", "root"))
        component_id = coalesce("root", "set_id").alias("component_id")
        return with_roots.select("doc_id", "n_shingles", component_id, "set_id")

    def _members_with(self, per_set_df: DataFrame) -> DataFrame:
        return salted_join(self.members, per_set_df, ["set_id"], "doc_id", "left")

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each posting with its shingle's leader: the set with the lowest share of rarer ones."""
        ranked = struct(
            (-col("rest") / col("size")).alias("rank"), "id", "size", "rest"
        )
        leaders = self.postings.groupBy("shingle").agg(
            F.min(ranked).alias("other"), count("*").alias("n")
        )
        leaders = materialize(leaders.filter("n > 1"), "leaders")
        with_leaders = salted_join(self.postings, leaders, ["shingle"], "id")
        return self._candidates(with_leaders.filter("id != other.id"))

    def _pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """Pair a shingle's postings outside its largest component with those in other components.

        Long posting lists are split into tiles to spread the join across tasks.
        """
        by_shingle = postings.groupBy("shingle", "component").count().groupBy("shingle")
        shingle_stats = by_shingle.agg(
            max_by("component", "count").alias("largest"),
            ceil(F.sum("count") / _POSTINGS_PER_TILE).alias("n_tiles"),
            count("*").alias("n_components"),
        )
        shingle_stats = materialize(shingle_stats.filter("n_components > 1"), "mixed")
        with_stats = salted_join(postings, shingle_stats, ["shingle"], "id")
        replicated = with_stats.filter("component != largest").select(
            "shingle",
            explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile"),
            struct("id", "size", "rest", "component").alias("other"),
        )
        tiled = with_stats.withColumn("tile", pmod(xxhash64("id"), "n_tiles"))
        joined = tiled.join(replicated, ["shingle", "tile"]).filter(
            "component != other.component"
        )
        return self._candidates(joined.filter("component = largest OR id < other.id"))

    def _candidates(self, joined: DataFrame) -> DataFrame:
        """Positional filter: keep pairs that could be similar if this is their first shared shingle."""
        is_candidate = self._reaches(
            least("rest", "other.rest"), col("size") + col("other.size")
        )
        pair_ids = least("id", "other.id").alias("a"), greatest("id", "other.id").alias(
            "b"
        )
        return joined.filter(is_candidate).select(*pair_ids).distinct()

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        left = self.segments.toDF("a", "a_size", "fragment", "a_part")
        right = self.segments.toDF("b", "b_size", "fragment", "b_part")
        joined = salted_join(pairs, left, ["a"], "b")
        joined = salted_join(
            joined, right, ["b", "fragment"], "a", uses=pairs.select("b")
        )
        overlaps = joined.groupBy(
            "a", "b", (col("a_size") + col("b_size")).alias("sizes")
        ).agg(F.sum(size(array_intersect("a_part", "b_part"))).alias("overlap"))
        overlap = col("overlap")
        size_sum = col("sizes")
        similar = overlaps.filter(self._reaches(overlap, size_sum))
        return similar.select(
            "a", "b", overlap, (overlap / (size_sum - overlap)).alias("jaccard")
        )

    def _reaches(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Texts without words are always kept. Null and duplicate ids are handled by
    ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    components = JaccardJoin.of(docs, width, threshold).components()
    return exclude_ids(docs, components.filter("doc_id != component_id"))
