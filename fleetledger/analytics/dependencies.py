"""Implicit dependencies between jobs, inferred from the hours in which they fail.

Jobs on the same server with identical failure hours (e.g. after an outage) share a *profile*.
The similarity join compares profiles rather than individual jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
)

from fleetledger.functions.basic import zero_if_null, int_divide
from fleetledger.functions.clock import HOUR, period_number
from fleetledger.operators.graphs import connected_components
from fleetledger.operators.joins import lookup_join, tiled_join
from fleetledger.scratch import materialize

_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilarityThresholds:
    """Minimum shared failure hours and Jaccard similarity for two jobs to count as co-failing."""

    min_shared_hours: int = 3
    min_overlap: Fraction = Fraction(1, 4)

    def needed(self, size_a: Column, size_b: Column) -> Column:
        """Return the shared hours required for two failure-hour sets of the given sizes."""
        return self._at_least(
            size_a + size_b, self.min_overlap / (1 + self.min_overlap)
        )

    def needed_with_any(self, size: Column) -> Column:
        """Return a lower bound on the required shared hours, regardless of the other set's size."""
        return self._at_least(size, self.min_overlap)

    def _at_least(self, count: Column, ratio: Fraction) -> Column:
        rounded_up = int_divide(
            count * ratio.numerator + ratio.denominator - 1, ratio.denominator
        )
        return greatest(rounded_up, lit(self.min_shared_hours))


def find_co_failing_job_pairs(
    ledger: DataFrame, thresholds: SimilarityThresholds = SimilarityThresholds()
) -> DataFrame:
    """Find pairs of jobs on the same server whose failure hours meet the similarity thresholds.

    The result is exact: candidate pruning uses only bounds that cannot cause false negatives.
    """
    job_profiles, profiles = _build_failure_profiles(ledger, thresholds)
    self_pairs = profiles.filter("jobs > 1").select(
        "profile", "profile", F.size("hours")
    )
    edges = _find_similar_profiles(profiles, thresholds).union(self_pairs)

    def alias_jobs(side: str) -> DataFrame:
        job = struct(
            "job_id", F.size("hours").cast("long").alias("hours"), "server_name"
        )
        return job_profiles.select(col("profile").alias(side), job.alias(f"job_{side}"))

    pairs = tiled_join(
        materialize(tiled_join(edges, alias_jobs("a"), ["a"])), alias_jobs("b"), ["b"]
    )
    first = least("job_a", "job_b")
    second = greatest("job_a", "job_b")
    shared_hours = col("shared_hours")
    return pairs.filter((col("a") != col("b")) | (col("job_a") < col("job_b"))).select(
        "job_a.server_name",
        first["job_id"].alias("job_id_a"),
        second["job_id"].alias("job_id_b"),
        first["hours"].alias("hours_a"),
        second["hours"].alias("hours_b"),
        shared_hours.cast("long"),
        (shared_hours / (first["hours"] + second["hours"] - shared_hours)).alias(
            "overlap"
        ),
    )


def find_co_failure_groups(
    ledger: DataFrame, thresholds: SimilarityThresholds = SimilarityThresholds()
) -> DataFrame:
    """Group the jobs from :func:`find_co_failing_job_pairs` into connected components.

    Components are computed on profiles, without generating the job pairs.
    """
    job_profiles, profiles = _build_failure_profiles(ledger, thresholds)
    edges = _find_similar_profiles(profiles, thresholds).select("a", "b")
    symmetric_edges = edges.union(edges.select("b", "a")).toDF("neighbour", "profile")
    neighbour_counts = (
        lookup_join(symmetric_edges, profiles.select("profile", "jobs"), ["profile"])
        .groupBy(col("neighbour").alias("profile"))
        .agg(F.sum("jobs").alias("neighbours"))
    )
    linked_profiles = (
        profiles.join(neighbour_counts, "profile", "left")
        .join(
            connected_components(edges).toDF("profile", "component"), "profile", "left"
        )
        .withColumn("component", coalesce("component", "profile"))
        .withColumn("linked_jobs", zero_if_null("neighbours") + col("jobs") - 1)
        .filter("linked_jobs > 0")
    )
    ledger_counts = ledger.groupBy("job_id").agg(F.count("*").alias("ledger_rows"))
    jobs = lookup_join(
        job_profiles.select("job_id", "profile"), linked_profiles, ["profile"]
    ).join(ledger_counts, "job_id")
    groups = jobs.groupBy("component").agg(
        F.min("job_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("ledger_rows").alias("group_ledger_rows"),
    )
    return lookup_join(jobs, groups, ["component"]).select(
        "job_id", "group_id", "group_size", "linked_jobs", "group_ledger_rows"
    )


def _build_failure_profiles(
    ledger: DataFrame, thresholds: SimilarityThresholds
) -> tuple[DataFrame, DataFrame]:
    """Return jobs with enough failure hours to match, and their profiles with a ``jobs`` count."""
    job_profiles = materialize(
        _collect_failure_hours(ledger)
        .filter(F.size("hours") >= thresholds.min_shared_hours)
        .withColumn("profile", md5(to_json(struct("server_name", "hours"))))
    )
    profiles = job_profiles.groupBy("profile", "server_name", "hours").agg(
        F.count("*").alias("jobs")
    )
    return job_profiles, materialize(
        profiles.withColumn("bitmap", _build_hour_bitmap("hours"))
    )


def _find_similar_profiles(
    profiles: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return pairs of distinct, similar profiles ``a`` and ``b`` with their ``shared_hours``."""
    candidates = _generate_candidate_pairs(profiles, thresholds)
    for side in "ab":
        profile_hours = profiles.select("profile", "hours").toDF(side, f"hours_{side}")
        candidates = lookup_join(candidates, profile_hours, [side])
    shared_hours = F.size(array_intersect("hours_a", "hours_b"))
    matches = candidates.filter(
        shared_hours >= thresholds.needed(F.size("hours_a"), F.size("hours_b"))
    )
    return materialize(matches.select("a", "b", shared_hours.alias("shared_hours")))


def _collect_failure_hours(ledger: DataFrame) -> DataFrame:
    """Collect each job's distinct failure hours, by ascending count of failing jobs on its server.

    The array has at most one entry per calendar hour, regardless of how often the job fails.
    """
    hour = period_number("job_failure_time", HOUR).cast("int").alias("hour")
    job_hours = ledger.select("server_name", "job_id", hour).distinct()
    hour_frequencies = job_hours.groupBy("server_name", "hour").agg(
        F.count("*").alias("crowd")
    )
    return (
        lookup_join(job_hours, hour_frequencies, ["server_name", "hour"])
        .groupBy("server_name", "job_id")
        .agg(sort_array(collect_list(struct("crowd", "hour")))["hour"].alias("hours"))
    )


def _build_hour_bitmap(hours_col: str) -> Column:
    """Hash each hour to one bit of a fixed-size bitmap, stored as an array of 64-bit words."""
    bits = transform(
        hours_col, lambda hour: pmod(F.hash(hour), lit(64 * _BITMAP_WORDS))
    )
    zero = lit(0).cast("long")
    one = lit(1).cast("long")

    def build_word(word_index: Column) -> Column:
        word_bits = F.filter(bits, lambda bit: int_divide(bit, 64) == word_index)
        masks = transform(
            word_bits, lambda bit: call_function("shiftleft", one, bit % 64)
        )
        return aggregate(masks, zero, lambda acc, mask: acc.bitwiseOR(mask))

    return transform(lit(list(range(_BITMAP_WORDS))), build_word)


def _generate_candidate_pairs(
    profiles: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Generate candidate profile pairs without an all-pairs join per server or hour.

    Prefix filter: similar jobs must share one of their rarest hours, so only those are joined and
    a server-wide outage adds no pairs (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). Bitmap filter: each differing bit implies an unshared hour, which prunes
    false positives before they are shuffled (Sandes et al., "Bitmap Filter", 2017).
    """
    size = col("job.size")
    remaining = col("job.remaining")
    job = struct(
        "size", "profile", (col("size") - col("at")).alias("remaining"), "bitmap"
    )
    inverted_index = profiles.select(
        "*", F.size("hours").alias("size"), posexplode("hours").alias("at", "hour")
    ).select("server_name", "hour", job.alias("job"))
    large_prefixes = inverted_index.filter(
        remaining >= thresholds.needed_with_any(size)
    )
    small_prefixes = inverted_index.filter(remaining >= thresholds.needed(size, size))
    prefix_matches = tiled_join(
        large_prefixes.withColumnRenamed("job", "large"),
        small_prefixes.withColumnRenamed("job", "small"),
        ["server_name", "hour"],
    )
    small, large = col("small"), col("large")
    hamming_distance = sum(
        bit_count(small["bitmap"][word_index].bitwiseXOR(large["bitmap"][word_index]))
        for word_index in range(_BITMAP_WORDS)
    )
    max_shared_hours = least(
        small["remaining"],
        large["remaining"],
        int_divide(small["size"] + large["size"] - hamming_distance, 2),
    )
    is_candidate = max_shared_hours >= thresholds.needed(small["size"], large["size"])
    return (
        prefix_matches.filter((small < large) & is_candidate)
        .select(small["profile"].alias("a"), large["profile"].alias("b"))
        .distinct()
    )
