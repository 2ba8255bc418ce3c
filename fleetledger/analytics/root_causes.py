"""Rank root causes with PageRank over a blame graph, without materializing its edges.

A failure blames every other job on the same server that failed within a lookback window. Time is
bucketed into periods of that length. Within a period, a job is a *suspect* (candidate cause) for
failures up to the offset of its last failure in the previous period (``until``), and for those
after its first failure in the current period (``after``). Its incoming score can therefore be
computed as a difference of prefix sums over the period. Periods with no failures or only one
suspect contribute no edges and are excluded from the iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from fleetledger.functions.basic import is_true, zero_if_null, int_divide
from fleetledger.functions.clock import (
    MINUTE,
    exact_seconds_between,
    floor_time,
    period_number,
)
from fleetledger.operators.joins import lookup_join, disable_broadcast
from fleetledger.operators.sequences import number_rows
from fleetledger.scratch import materialize

_SERVER_PERIOD_KEY = ["server_name", "period"]
_PERIOD_KEY = ["period_id"]
_POINT_KEY = [*_PERIOD_KEY, "offset"]
_MICROSECONDS_PER_SECOND = 10**6
_BITMAP_WORD_COLUMNS = [f"word_{number}" for number in range(8)]


def rank_root_causes(
    ledger: DataFrame,
    *,
    within_seconds: int = 10 * MINUTE,
    iterations: int = 10,
    base_score: float = 0.15,
    damping: float = 0.85,
) -> DataFrame:
    """Return each job's ``score`` and exact in-degree (``blamed_by``) and out-degree (``blames``).

    A job's score is split among the jobs it blames, weighted by how many failures blame each one.
    """
    failure_time = col("job_failure_time")
    offset = (
        exact_seconds_between(floor_time(failure_time, within_seconds), failure_time)
        * _MICROSECONDS_PER_SECOND
    )
    # Number jobs in server order to keep the job bitmaps dense.
    job_servers = ledger.groupBy("job_id").agg(F.min("server_name").alias("home"))
    job_index = number_rows(job_servers, ["home", "job_id"], "job").drop("home")
    all_failures = materialize(
        lookup_join(ledger, disable_broadcast(job_index), ["job_id"])
        .select(
            "job",
            "server_name",
            period_number(failure_time, within_seconds),
            offset.cast("long"),
        )
        .toDF("job", *_SERVER_PERIOD_KEY, "offset")
        .dropna()
        .distinct()
    )
    failures, suspects = _filter_to_shared_periods(all_failures)
    lookups = _build_prefix_sum_lookups(
        suspects, within_seconds * _MICROSECONDS_PER_SECOND
    )
    ranks = materialize(
        all_failures.select("job")
        .distinct()
        .join(
            disable_broadcast(_compute_blame_weights(failures, suspects, lookups)),
            "job",
            "left",
        )
        .fillna(0)
        .withColumn("score", lit(1.0))
    )
    for _ in range(iterations):
        ranks = ranks.withColumn("share", zero_if_null(try_divide("score", "weight")))
        shares = disable_broadcast(ranks.filter("weight > 0").select("job", "share"))
        contributions = disable_broadcast(
            _sums_up_to(lookups, lookup_join(failures, shares, ["job"]))
        )
        incoming_score = greatest(col("sum") - col("own") * col("share"), lit(0.0))
        ranks = materialize(
            ranks.join(contributions, "job", "left").select(
                "job",
                "weight",
                "own",
                (base_score + damping * incoming_score).alias("score"),
            )
        )
    self_loop = (col("own") > 0).cast("long")
    return (
        ranks.join(disable_broadcast(job_index), "job")
        .join(disable_broadcast(_compute_blame_degrees(suspects)), "job", "left")
        .select(
            "job_id",
            "score",
            *[
                (zero_if_null(name) - self_loop).alias(name)
                for name in ("blamed_by", "blames")
            ],
        )
    )


def _filter_to_shared_periods(failures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return failures and suspects in periods that can have edges, with a compact ``period_id``."""
    suspects = materialize(_build_suspect_intervals(failures))
    shared_periods = materialize(
        suspects.groupBy(_SERVER_PERIOD_KEY)
        .agg(((count("*") > 1) & (count("after") > 0)).alias("is_shared"))
        .filter("is_shared")
        .select(*_SERVER_PERIOD_KEY, monotonically_increasing_id().alias("period_id"))
    )

    def join_shared_periods(df: DataFrame) -> DataFrame:
        return materialize(
            lookup_join(df, disable_broadcast(shared_periods), _SERVER_PERIOD_KEY).drop(
                *_SERVER_PERIOD_KEY
            )
        )

    return join_shared_periods(failures), join_shared_periods(suspects)


def _build_suspect_intervals(failures: DataFrame) -> DataFrame:
    """Compute the ``after``, ``until`` and ``last`` failure offsets for each job and period."""
    current_period_offset = when(col("ahead") == 0, col("offset"))
    return (
        failures.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("job", "server_name", (col("period") + col("ahead")).alias("period"))
        .agg(
            F.min(current_period_offset).alias("after"),
            F.max(current_period_offset).alias("last"),
            F.max(when(col("ahead") == 1, col("offset"))).alias("until"),
        )
    )


def _build_prefix_sum_lookups(suspects: DataFrame, period_end: int) -> DataFrame:
    """Return offsets whose prefix sums, times ``sign``, add up to a job's suspect-interval sum."""
    has_gap = ~is_true(col("until") >= col("after"))
    endpoints = [
        (when(has_gap, col("until")), 1),
        (when(has_gap, col("after")), -1),
        (when(col("after").isNotNull(), period_end), 1),
    ]
    lookups = [
        struct(offset.cast("long").alias("offset"), lit(sign).alias("sign"))
        for offset, sign in endpoints
    ]
    return suspects.select("job", *_PERIOD_KEY, inline(array(*lookups))).dropna()


def _sums_up_to(taps: DataFrame, shares: DataFrame) -> DataFrame:
    """For each job, sum ``sign`` times the period's prefix sum of shares at each ``taps`` offset.

    The window processes one row per distinct offset in a period, however many jobs fail at it.
    """
    prefix_sum = F.sum(F.sum("share")).over(
        Window.partitionBy(_PERIOD_KEY).orderBy("offset")
    )
    cumulative_shares = (
        shares.select(*_POINT_KEY, "share")
        .union(taps.select(*_POINT_KEY, lit(0)))
        .groupBy(_POINT_KEY)
        .agg(prefix_sum.alias("so_far"))
    )
    endpoint_sums = lookup_join(taps, disable_broadcast(cumulative_shares), _POINT_KEY)
    signed_sum = col("sign") * col("so_far")
    return endpoint_sums.groupBy("job").agg(F.sum(signed_sum).alias("sum"))


def _compute_blame_weights(
    failures: DataFrame, suspects: DataFrame, taps: DataFrame
) -> DataFrame:
    """Compute each job's total outgoing edge ``weight`` and its self-loop count, ``own``."""
    # Reversing time and swapping the inputs lets the same prefix sums count suspects per failure.
    reversed_offset = {"offset": -col("offset")}
    suspect_counts = _sums_up_to(
        failures.withColumns({**reversed_offset, "sign": lit(1)}),
        taps.withColumns({**reversed_offset, "share": col("sign")}),
    )
    in_suspect_interval = (col("offset") > col("after")) | (
        col("offset") <= col("until")
    )
    return (
        failures.join(disable_broadcast(suspects), ["job", *_PERIOD_KEY])
        .groupBy("job")
        .agg(count_if(in_suspect_interval).alias("own"))
        .join(disable_broadcast(suspect_counts), "job")
        .select("job", (col("sum") - col("own")).alias("weight"), "own")
    )


def _compute_blame_degrees(suspects: DataFrame) -> DataFrame:
    """Compute each job's out-degree (``blames``) and in-degree (``blamed_by``), with self-loops.

    In a period, B blames A if A's ``after`` is below B's ``last``, or B's ``after`` is at most A's
    ``until``. Each condition, in each direction, is a range query for jobs with a value below a
    bound. The matches are stored as bitmaps over blocks of 512 jobs, accumulated in value order.
    """
    after = col("after")
    last = col("last")
    until = col("until")
    range_queries = [
        ("blames", after, last),
        ("blames", -until - 1, -after),
        ("blamed_by", -last, -after),
        ("blamed_by", after, until + 1),
    ]
    query_structs = [
        struct(lit(query_id), lit(direction), value, bound).cast(
            "struct<question: int, answer: string, value: long, bound: long>"
        )
        for query_id, (direction, value, bound) in enumerate(range_queries)
    ]
    query_key = [*_PERIOD_KEY, "question"]
    entries = suspects.select("job", *_PERIOD_KEY, inline(array(*query_structs)))
    job_bounds = entries.dropna(subset="bound").select(
        "job", "answer", *query_key, "bound"
    )
    job_bitmaps = entries.dropna(subset="value").select(
        *query_key,
        int_divide("job", 64 * len(_BITMAP_WORD_COLUMNS)).alias("block"),
        (col("value") + 1).alias("bound"),
        *[
            _job_bitmask(index).alias(word)
            for index, word in enumerate(_BITMAP_WORD_COLUMNS)
        ],
    )
    nonempty_blocks = disable_broadcast(
        job_bitmaps.select(*query_key, "block").distinct()
    )
    probes = (
        job_bounds.select(*query_key, "bound")
        .distinct()
        .join(nonempty_blocks, query_key)
    )
    bound_window = Window.partitionBy(*query_key, "block").orderBy("bound")
    cumulative_bitmaps = (
        job_bitmaps.unionByName(probes, allowMissingColumns=True)
        .groupBy(*query_key, "block", "bound")
        .agg(
            *[
                bit_or(bit_or(word)).over(bound_window).alias(word)
                for word in _BITMAP_WORD_COLUMNS
            ]
        )
    )
    neighbor_count = sum(
        zero_if_null(bit_count(bit_or(word))) for word in _BITMAP_WORD_COLUMNS
    )
    return (
        lookup_join(
            job_bounds, disable_broadcast(cumulative_bitmaps), [*query_key, "bound"]
        )
        .groupBy("job", "answer", "block")
        .agg(neighbor_count.alias("partners"))
        .groupBy("job")
        .pivot("answer", ["blamed_by", "blames"])
        .sum("partners")
    )


def _job_bitmask(word: int) -> Column:
    bit = call_function("shiftleft", lit(1).cast("long"), (col("job") % 64).cast("int"))
    return when(int_divide("job", 64) % len(_BITMAP_WORD_COLUMNS) == word, bit)
