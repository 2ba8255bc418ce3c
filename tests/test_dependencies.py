"""Tests for co-failing jobs and root cause ranking, using an all-pairs Python reference."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, expr

from fleetledger.analytics import dependencies, root_causes
from tests.builders import NOW, failure_row, make_df, values


def make_failures_df(spark, failures):
    rows = [
        failure_row(
            failure_id, job, NOW + timedelta(seconds=offset), server_name=f"s{job % 2}"
        )
        for failure_id, (job, offset) in enumerate(failures)
    ]
    return make_df(spark, "failures", rows)


def test_root_cause_scores_match_all_pairs_pagerank(spark):
    rng = random.Random(0)
    failures = [(rng.randrange(700), 150 * rng.randrange(200)) for _ in range(1500)]
    failures += [(rng.randrange(9), rng.randrange(6000) / 2) for _ in range(200)] + [
        (999, 10**6)
    ]
    distinct_failures = set(failures)
    edge_weights = defaultdict(Counter)
    for job, time in distinct_failures:
        preceding_jobs = {
            other
            for other, other_time in distinct_failures
            if 0 < time - other_time <= 600
        }
        edge_weights[job].update(
            other for other in preceding_jobs if other != job and other % 2 == job % 2
        )
    scores = dict.fromkeys(edge_weights, 1.0)
    for _ in range(10):
        contributions = Counter()
        for job, weights in edge_weights.items():
            score_per_weight = scores[job] / max(weights.total(), 1)
            contributions.update(
                {
                    target: score_per_weight * weight
                    for target, weight in weights.items()
                }
            )
        scores = {job: 0.15 + 0.85 * contributions[job] for job in scores}

    in_degrees = Counter(itertools.chain.from_iterable(edge_weights.values()))
    ranked_df = root_causes.rank_root_causes(make_failures_df(spark, failures))
    assert values(ranked_df, *ranked_df.columns) == [
        (
            job,
            pytest.approx(scores[job], rel=1e-10),
            in_degrees[job],
            len(edge_weights[job]),
        )
        for job in sorted(scores)
    ]


def test_isolated_failures_are_scored_but_excluded_from_iteration(spark, monkeypatch):
    row_counts = []
    original_sums_up_to = root_causes._sums_up_to

    def spy_sums_up_to(lookups_df, contributions_df):
        row_counts.append(lookups_df.count())
        return original_sums_up_to(lookups_df, contributions_df)

    monkeypatch.setattr(root_causes, "_sums_up_to", spy_sums_up_to)
    isolated_failures = [
        (job, 3600 * (10 * run + job)) for job in (2, 4, 6) for run in range(50)
    ]
    ranked_df = root_causes.rank_root_causes(
        make_failures_df(spark, [(2, 0), (4, 60), *isolated_failures]), iterations=2
    )
    assert values(ranked_df, *ranked_df.columns) == [
        (2, pytest.approx(0.15 + 0.85 * 0.15), 1, 0),
        (4, 0.15, 0, 1),
        (6, 0.15, 0, 0),
    ]
    assert max(row_counts) == 4


def test_pairs_and_groups_jobs_with_identical_or_similar_failure_hours(spark):
    hours_by_job = {
        2: [0, 1, 2],
        8: [0, 1, 2],
        4: range(12),
        6: range(9, 13),
        10: range(13),
        12: [0, 1],
    }
    hours_by_job |= {1: [0, 1, 2], 3: [0, 1, 2], 5: [50, 51, 52]}
    failures_df = make_failures_df(
        spark,
        [(job, 3600 * hour) for job, hours in hours_by_job.items() for hour in hours],
    )
    pairs_df = dependencies.find_co_failing_job_pairs(failures_df)
    assert values(pairs_df, "job_id_a", "job_id_b", "hours_a", "shared_hours") == [
        (1, 3, 3, 3),
        (2, 4, 3, 3),
        (2, 8, 3, 3),
        (4, 8, 12, 3),
        (4, 10, 12, 12),
        (6, 10, 4, 4),
    ]
    groups_df = dependencies.find_co_failure_groups(failures_df)
    assert values(groups_df, "job_id", "group_id", "linked_jobs") == [
        (1, 1, 1),
        (2, 2, 2),
        (3, 1, 1),
        (4, 2, 3),
        (6, 2, 1),
        (8, 2, 2),
        (10, 2, 2),
    ]


def test_outages_affecting_twenty_thousand_jobs_form_one_group(spark):
    outages_df = make_failures_df(spark, [(0, 86_400 * day) for day in range(3)])
    failures_df = outages_df.withColumn("job_id", explode(expr("sequence(1L, 20000L)")))
    groups_df = (
        dependencies.find_co_failure_groups(failures_df).drop("job_id").distinct()
    )
    assert values(groups_df, *groups_df.columns) == [(1, 20_000, 19_999, 60_000)]
