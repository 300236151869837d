"""Duplicate and near-duplicate detection for sets stored as distinct rows of ``set_id`` and ``element``.

Uses Jaccard similarity: intersection size divided by union size. Identical sets are deduplicated first, so any number
of duplicates costs no more than a single set.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, desc, expr, xxhash64

from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join, repartition_by_keys
from grantloom.operators.ordered import (
    first_per_key,
    running_sum,
    with_running_aggregates,
)
from grantloom.storage.scratch import materialize, materialize_measuring

# Two independent 64-bit hashes. XORing them over a set's elements gives an order-independent fingerprint.
ELEMENT_HASHES = ("xxhash64(1, {0})", "xxhash64(2, {0})")

# Each LSH band yields one bucket per width (MinHash count): narrow finds isolated pairs, wide splits dense clusters.
BAND_WIDTHS = (3, 6)
# Approximate size at which a bucket is skewed and spread across all tasks, and the 1-in-N sample used to estimate it.
CROWDED_BUCKET, COUNTED_ONE_IN = 50_000, 1_000


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Return each set's ``size``, plus the count (``copies``) and ``first`` and ``last`` ID of its duplicate group.

    Sets are compared by size and a 128-bit fingerprint, so their elements never need to be collected.
    """
    xor_exprs = ", ".join(
        f"bit_xor({template.format('element')})" for template in ELEMENT_HASHES
    )
    sets = materialize(
        members.groupBy("set_id").agg(
            expr("count(element) AS size"), expr(f"struct({xor_exprs}) AS fingerprint")
        )
    )
    groups = sets.groupBy("size", "fingerprint").agg(
        count("*").alias("copies"),
        F.min("set_id").alias("first"),
        F.max("set_id").alias("last"),
    )
    return lookup_join(sets, groups, ["size", "fingerprint"]).drop("fingerprint")


def find_similar_pairs(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets that meet ``threshold``: ``set_id`` < ``other_id``, ``shared``, ``similarity``."""
    sets = materialize(group_identical_sets(members).filter(f"size >= {min_size}"))
    representatives = _representative_members(members, sets)
    prefixes = _prefixes(representatives, threshold)
    candidates = _prefix_filter_candidates(prefixes, prefixes, threshold).selectExpr(
        "least(set_id, other_id) AS set_id", "greatest(set_id, other_id) AS other_id"
    )
    similar_pairs = _verify_candidates(candidates, representatives, threshold)
    duplicates = sets.filter("set_id = first AND copies > 1")
    identical_pairs = duplicates.selectExpr(
        "set_id", "set_id AS other_id", "size AS shared", "1D AS similarity"
    )

    pairs = similar_pairs.unionByName(identical_pairs)
    for id_col in ("set_id", "other_id"):
        pairs = lookup_join(
            pairs,
            sets.selectExpr(f"first AS {id_col}", f"set_id AS copy_of_{id_col}"),
            id_col,
        )
    return pairs.filter(
        "set_id <> other_id OR copy_of_set_id < copy_of_other_id"
    ).selectExpr(
        "least(copy_of_set_id, copy_of_other_id) AS set_id",
        "greatest(copy_of_set_id, copy_of_other_id) AS other_id",
        "shared",
        "similarity",
    )


def find_one_match_per_set(
    members: DataFrame, threshold: Fraction, *, exact: bool = True, bands: int = 16
) -> DataFrame:
    """Return ``size``, one ``other_id`` and the exact ``similarity`` for each set with a match at ``threshold``.

    Many sets may be similar, so this avoids enumerating all pairs. A set with a duplicate is matched to it. The rest
    are hashed into MinHash LSH buckets and compared with one leader per bucket, which matches nearly all of them in
    linear time. If ``exact``, sets that remain unmatched are then compared with every possible candidate.
    """

    def verify_and_symmetrize(pairs: DataFrame) -> DataFrame:
        both_directions = (
            "stack(2, set_id, other_id, other_id, set_id) AS (set_id, other_id)"
        )
        return _verify_candidates(pairs, representatives, threshold).selectExpr(
            both_directions, "similarity"
        )

    sets = materialize(group_identical_sets(members))
    representatives = _representative_members(members, sets)
    duplicates = sets.filter("copies > 1")
    identical_pairs = duplicates.selectExpr(
        "set_id", "if(set_id = first, last, first) AS other_id", "1D AS similarity"
    )
    matches = identical_pairs.unionByName(
        verify_and_symmetrize(_lsh_candidates(representatives, threshold, bands))
    )
    if exact:
        matches = materialize(matches)
        prefixes = _prefixes(representatives, threshold)
        unmatched = lookup_join(
            prefixes, matches.select("set_id").distinct(), "set_id", "left_anti"
        )
        candidates = (
            _prefix_filter_candidates(*dfs, threshold)
            for dfs in ((unmatched, prefixes), (prefixes, unmatched))
        )
        matches = matches.unionByName(verify_and_symmetrize(union_all(candidates)))
    best_matches = first_per_key(matches, ["set_id"], [desc("similarity"), "other_id"])
    return best_matches.join(sets, "set_id").select(
        "set_id", "size", "other_id", "similarity"
    )


def _representative_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the elements and size of the first set in each duplicate group."""
    return materialize(
        lookup_join(
            members, sets.filter("set_id = first").select("set_id", "size"), "set_id"
        )
    )


def _meets_threshold_sql(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> str:
    """Build a SQL predicate that checks Jaccard similarity against ``threshold`` using exact integer arithmetic."""
    return f"({overlap}) * {threshold.denominator} >= ({size} + {other_size} - ({overlap})) * {threshold.numerator}"


def _prefixes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough of each set's rarest elements that any similar set must share one (Xiao et al., WWW 2008).

    ``remaining`` counts the current element and all that follow it in rarest-first order.
    """
    frequencies = members.groupBy("element").agg(count("*").alias("frequency"))
    rarest_last = [desc("frequency"), desc("element")]
    with_frequency = lookup_join(members, frequencies, "element")
    ranked = with_running_aggregates(
        with_frequency, ["set_id"], rarest_last, remaining=running_sum("1")
    )
    prefixes = ranked.filter(
        f"frequency > 1 AND remaining * {threshold.denominator} >= size * {threshold.numerator}"
    )
    return materialize(prefixes.select("element", "set_id", "size", "remaining"))


def _prefix_filter_candidates(
    larger: DataFrame, smaller: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that share a prefix element and have enough remaining elements to reach ``threshold``.

    ``other_id`` comes from ``smaller``. The smaller set tolerates fewer mismatches, so a shorter prefix is sufficient.
    """
    short_prefixes = smaller.filter(
        _meets_threshold_sql("remaining", "size", "size", threshold)
    ).selectExpr(
        "element",
        "set_id AS other_id",
        "size AS other_size",
        "remaining AS other_remaining",
    )
    return (
        lookup_join(larger, short_prefixes, "element")
        .filter("size >= other_size AND set_id <> other_id")
        .filter(
            _meets_threshold_sql(
                "least(remaining, other_remaining)", "size", "other_size", threshold
            )
        )
        .select("set_id", "other_id")
    )


def _lsh_candidates(members: DataFrame, threshold: Fraction, bands: int) -> DataFrame:
    """Pair each set with the smallest set in each of its LSH buckets, which has the fewest unshared elements.

    Each element also sets one bit in the 64-bit bitmap ``bits``. The Hamming distance is a lower bound on the size of
    the symmetric difference, which prunes most pairs before verification without introducing false negatives.
    """
    minhashes = [
        [f"min(hash(code, {band}, {i}))" for i in range(max(BAND_WIDTHS))]
        for band in range(bands)
    ]
    buckets = ", ".join(
        f"xxhash64({', '.join(band[:width])})"
        for band in minhashes
        for width in BAND_WIDTHS
    )
    # Most sets have far fewer elements than MinHashes, so shuffle the elements before aggregating.
    grouped = (
        members.repartition("set_id")
        .withColumn("code", xxhash64("element"))
        .groupBy("set_id", "size")
    )
    signatures = grouped.agg(
        expr(f"array({buckets}) AS buckets"),
        expr("bit_or(shiftleft(1L, int(code & 63))) AS bits"),
    )
    signatures, metrics = materialize_measuring(
        signatures, places="coalesce(sum(size(buckets)), 0)"
    )
    bucketed = signatures.selectExpr(
        "set_id", "size", "bits", "explode(buckets) AS bucket"
    )
    max_overlap = (
        "least(leader.size, (size + leader.size - bit_count(bits ^ leader.bits)) div 2)"
    )
    return (
        _with_bucket_leader(bucketed, metrics["places"])
        .filter(
            f"set_id <> leader.set_id AND {_meets_threshold_sql(max_overlap, 'size', 'leader.size', threshold)}"
        )
        .selectExpr("set_id", "leader.set_id AS other_id")
    )


def _with_bucket_leader(bucketed: DataFrame, rows: int) -> DataFrame:
    """Add each bucket's ``leader`` in one shuffle. The few skewed buckets use precomputed leaders and are salted."""
    smallest = expr("min(struct(size, hash(bucket, set_id) AS lot, set_id, bits))")
    sample_counts = (
        bucketed.filter(f"pmod(xxhash64(set_id), {COUNTED_ONE_IN}) = 0")
        .groupBy("bucket")
        .count()
    )
    skewed = sample_counts.filter(f"count * {COUNTED_ONE_IN} >= {CROWDED_BUCKET}")
    leaders = (
        bucketed.join(broadcast(skewed), "bucket", "left_semi")
        .groupBy("bucket")
        .agg(smallest.alias("leader"))
    )
    salted = bucketed.join(broadcast(leaders), "bucket", "left").selectExpr(
        "*", "nvl2(leader, set_id, NULL) AS part"
    )
    leader = coalesce("leader", smallest.over(Window.partitionBy("bucket", "part")))
    return repartition_by_keys(salted, ["bucket", "part"], rows).withColumn(
        "leader", leader
    )


def _verify_candidates(
    pairs: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct candidate pairs that meet ``threshold``, with their exact ``shared`` and ``similarity``."""
    other_members = members.selectExpr(
        "set_id AS other_id", "element", "size AS other_size"
    )
    return (
        lookup_join(
            lookup_join(pairs.distinct(), members, "set_id"),
            other_members,
            ["other_id", "element"],
        )
        .groupBy("set_id", "other_id", "size", "other_size")
        .agg(count("*").alias("shared"))
        .filter(_meets_threshold_sql("shared", "size", "other_size", threshold))
        .selectExpr(
            "set_id",
            "other_id",
            "shared",
            "shared / (size + other_size - shared) AS similarity",
        )
    )
