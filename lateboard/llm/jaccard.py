"""An exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., 2017).

The global ordering from :mod:`lateboard.llm.shingles` is split into fragments wherever the frequency doubles,
and each document's set is split into one segment per fragment. A pair's overlap is computed independently
for each fragment from its two segments, and the partial overlaps are summed.

Only candidate pairs are verified. Two matching documents must share a bundle in their *prefixes*, the rarest
part of each set, because the suffix alone is too small to reach the threshold. Every filter uses an upper
bound on the overlap, so there are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateboard.llm.corpus import prepare_texts, deduplicate_by_id
from lateboard.llm.shingles import (
    FINGERPRINT_COLUMNS,
    FREQUENCY_SHIFT,
    profile_sets,
    build_shared_bundles,
)
from lateboard.operators.graphs import connected_components
from lateboard.operators.lookups import KEY_ROWS, join_lookup
from lateboard.workspace import materialize, materialize_as_parquet

# Each bundle flips one bit of its document's signature, so the Hamming distance between two signatures
# is a lower bound on the size of the sets' symmetric difference.
_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(8)]
# A bundle's posting list is split into tiles of about this many documents to spread skewed keys across tasks.
_TILE_DOCUMENTS = 512


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join that matches documents whose Jaccard similarity is at least ``percent`` percent (inclusive).

    A document's set holds the 64-bit hashes of its distinct ``width``-word shingles, after ASCII lowercasing.
    A shorter text is a single shingle. A text that is null or has no words matches nothing. Documents with
    identical sets are collapsed into a *representative*, the one with the lowest id.

    Other columns are ignored, and empty input gives empty results. Null and duplicate ids are handled by
    :func:`~lateboard.llm.corpus.deduplicate_by_id`.
    """

    profiles: DataFrame
    representatives: DataFrame
    segments: DataFrame
    prefixes: DataFrame
    percent: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        hot_documents: int = 1000,
    ) -> JaccardJoin:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100."
            )
        texts = prepare_texts(docs)
        profiles = materialize_as_parquet(profile_sets(texts, width))
        by_fingerprint = profiles.where("n_shingles > 0").groupBy(
            *FINGERPRINT_COLUMNS, "n_shingles"
        )
        representatives = materialize_as_parquet(
            by_fingerprint.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias(KEY_ROWS)
            )
        )
        segments = materialize_as_parquet(
            _build_segments(
                build_shared_bundles(texts, profiles, width, hot_documents),
                representatives,
                percent,
            )
        )
        return cls(
            profiles,
            representatives,
            segments,
            materialize_as_parquet(_build_prefixes(segments, percent)),
            percent,
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles``, ``representative`` and ``component_id``.

        The component id is the lowest id in the connected component. Each document is first compared with a
        single anchor, which connects a cluster of near-duplicates using one pair per member. After that, only
        candidate pairs from different components need to be verified.
        """
        anchors_by_doc = self.prefixes.where("doc_id != anchor").groupBy(
            F.col("doc_id").alias("a")
        )
        initial_roots = connected_components(
            self._verified(anchors_by_doc.agg(F.max_by("anchor", "bundle").alias("b")))
        )
        labelled_prefixes = self.prefixes.join(
            initial_roots, F.col("doc_id") == F.col("node"), "left"
        )
        cross_edges = self._verified(
            self._candidates(
                materialize_as_parquet(
                    labelled_prefixes.withColumn(
                        "component", F.coalesce("root", "doc_id")
                    )
                )
            )
        )
        roots = connected_components(cross_edges.select("a", "b").union(initial_roots))

        labelled_df = self.representatives.join(
            roots, F.col("doc_id") == F.col("node"), "left"
        )
        clustered_df = labelled_df.where((F.col(KEY_ROWS) > 1) | F.isnotnull("root"))
        labels = materialize_as_parquet(
            clustered_df.select(
                *FINGERPRINT_COLUMNS,
                F.col("doc_id").alias("representative"),
                "root",
                KEY_ROWS,
            )
        )
        return join_lookup(
            self.profiles.drop("crowded"), labels, FINGERPRINT_COLUMNS, ids=["doc_id"]
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "representative", "doc_id").alias("component_id"),
            F.coalesce("representative", "doc_id").alias("representative"),
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives ``a < b``, with ``n_common`` shingles and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster. Prefer :meth:`components` unless
        the individual pairs are needed.
        """
        return self._verified(
            self._candidates(self.prefixes.withColumn("component", F.col("doc_id")))
        )

    def _candidates(self, prefixes: DataFrame) -> DataFrame:
        """Generate pairs from different components that share a prefix bundle and pass the overlap filters.

        At least one document in each pair is outside the component with the most documents for that bundle.
        Only those documents go on the probe side of the join, so the largest component is never self-joined.
        """
        component_sizes = (
            prefixes.groupBy("bundle", "component").count().groupBy("bundle")
        )
        largest_component = F.max_by("component", F.struct("count", "component")).alias(
            "largest"
        )
        bundle_stats = component_sizes.agg(
            largest_component,
            F.sum("count").alias(KEY_ROWS),
            F.count("*").alias("n_components"),
        )
        candidate_bundles = bundle_stats.where("n_components > 1").withColumn(
            "n_tiles", F.ceil(F.col(KEY_ROWS) / _TILE_DOCUMENTS)
        )
        postings = join_lookup(
            prefixes,
            materialize_as_parquet(candidate_bundles),
            ["bundle"],
            ids=["doc_id"],
        ).where(F.isnotnull("n_tiles"))

        entry = F.struct(
            "doc_id",
            "component",
            "largest",
            "n_shingles",
            "n_private",
            "rest",
            *_SIGNATURE_COLUMNS,
        )
        all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile")
        probe_df = postings.where("component != largest").select(
            "bundle", all_tiles, entry.alias("x")
        )
        salted_df = postings.select(
            "bundle",
            F.pmod(F.xxhash64("doc_id"), "n_tiles").alias("tile"),
            entry.alias("y"),
        )

        x, y = F.col("x"), F.col("y")
        total_size = x.n_shingles + y.n_shingles
        min_difference = (
            x.n_private
            + y.n_private
            + sum(F.bit_count(x[c].bitwiseXOR(y[c])) for c in _SIGNATURE_COLUMNS)
        )
        # Positional filter: at a pair's rarest shared bundle, the overlap cannot exceed either set's remaining size.
        max_overlap = F.least(
            x.rest, y.rest, F.shiftright(total_size - min_difference, 1)
        )
        is_new_pair = (x.component != y.component) & (
            (y.component == y.largest) | (x.doc_id < y.doc_id)
        )
        pairs = probe_df.join(salted_df, ["bundle", "tile"]).where(
            is_new_pair & _meets_threshold(max_overlap, total_size, self.percent)
        )
        return pairs.select(
            F.least(x.doc_id, y.doc_id).alias("a"),
            F.greatest(x.doc_id, y.doc_id).alias("b"),
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across its shared fragments and keep the pairs that meet the threshold."""
        segments_a, segments_b = (
            self.segments.selectExpr(
                f"doc_id AS {side}",
                "fragment",
                f"struct(n_shingles, bundles) AS of_{side}",
            )
            for side in "ab"
        )
        weights = (F.map_from_entries(f"of_{side}.bundles") for side in "ab")
        shared_weights = F.map_zip_with(
            *weights, lambda _, left, right: F.when(left == right, left).otherwise(0)
        )
        overlap = F.aggregate(
            F.map_values(shared_weights),
            F.lit(0).cast("long"),
            lambda acc, weight: acc + weight,
        )
        total_size = (F.col("of_a.n_shingles") + F.col("of_b.n_shingles")).alias(
            "n_both"
        )

        segment_pairs = (
            materialize(pairs).join(segments_a, "a").join(segments_b, ["b", "fragment"])
        )
        pair_overlaps = segment_pairs.groupBy("a", "b", total_size).agg(
            F.sum(overlap).alias("n_common")
        )
        matches = pair_overlaps.where(
            _meets_threshold(F.col("n_common"), F.col("n_both"), self.percent)
        )
        return matches.selectExpr(
            "a", "b", "n_common", "n_common / (n_both - n_common) AS similarity"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the row with the lowest id in each connected component of a :class:`JaccardJoin`."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        JaccardJoin.of(docs, width, percent)
        .components()
        .where("doc_id != component_id")
    )
    return docs.join(
        materialize_as_parquet(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def _meets_threshold(overlap: Column, total_size: Column, percent: int) -> Column:
    """Check whether ``overlap`` meets the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
    return 100 * overlap >= percent * (total_size - overlap)


def _build_segments(
    bundles: DataFrame, representatives: DataFrame, percent: int
) -> DataFrame:
    """Group ``bundles`` by representative and ``fragment``. ``rest`` counts the shingles from that fragment onward.

    Documents are pruned if the shingles unique to them, ``n_private``, already rule out any match.
    """
    bit_mask = F.expr("shiftleft(1L, int(bundle & 63))")
    word_index = F.shiftright("bundle", 6) % len(_SIGNATURE_COLUMNS)
    segments = bundles.groupBy(
        "doc_id", F.shiftright("bundle", FREQUENCY_SHIFT).alias("fragment")
    ).agg(
        F.sort_array(F.collect_list(F.struct("bundle", "weight"))).alias("bundles"),
        F.sum("weight").alias("weight"),
        *(
            F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
            for i, name in enumerate(_SIGNATURE_COLUMNS)
        ),
    )
    doc_window = Window.partitionBy("doc_id")
    segments_with_stats = segments.join(
        representatives.select("doc_id", "n_shingles"), "doc_id"
    ).withColumns(
        {
            "n_private": F.col("n_shingles") - F.sum("weight").over(doc_window),
            "rest": F.sum("weight").over(doc_window.orderBy(F.desc("fragment"))),
            **{name: F.bit_xor(name).over(doc_window) for name in _SIGNATURE_COLUMNS},
        }
    )
    return segments_with_stats.where(
        100 * F.col("n_private") <= (100 - percent) * F.col("n_shingles")
    ).drop("weight")


def _build_prefixes(segments: DataFrame, percent: int) -> DataFrame:
    """Return one row per document and prefix ``bundle``. ``rest`` counts the shingles from that bundle onward.

    A bundle's ``anchor`` is the document with the smallest fraction of its set before that bundle, which makes
    it the most likely match for the others.
    """
    slack = F.col("rest") - F.ceil(F.col("n_shingles") * percent / 100)
    leading_bundles = segments.where(slack >= 0).select(
        "*", F.inline(F.slice("bundles", 1, (slack + 1).cast("int")))
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("doc_id", "fragment").orderBy("bundle")
    ) - F.col("weight")
    prefixes = materialize_as_parquet(
        leading_bundles.drop("bundles")
        .withColumn("rest", F.col("rest") - preceding_weight)
        .where(slack >= 0)
    )

    bundle_stats = prefixes.groupBy("bundle").agg(
        F.max_by(
            "doc_id", F.struct(F.col("rest") / F.col("n_shingles"), "doc_id")
        ).alias("anchor"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias(KEY_ROWS),
    )
    postings = join_lookup(
        prefixes,
        materialize_as_parquet(bundle_stats.where(F.col(KEY_ROWS) > 1)),
        ["bundle"],
        ids=["doc_id"],
    )
    filtered_postings = postings.where(
        _meets_threshold(
            F.col("rest"), F.col("n_shingles") + F.col("smallest"), percent
        )
    )
    return filtered_postings.select(
        "doc_id",
        "bundle",
        "anchor",
        "n_shingles",
        "n_private",
        "rest",
        *_SIGNATURE_COLUMNS,
    )
