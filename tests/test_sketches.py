"""Test that approximate queries stay within their documented error bounds of exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import rows, run_sql
from tunemart.operators import sketches
from tunemart.queries import inputs, profiles
from tunemart.queries.inputs_sql import IS_VALID


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_audience_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT grain, period, count(*), count(DISTINCT uid), count(DISTINCT item_id) FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([timestamp // 86400, timestamp // 604800, 0]) AS period
            FROM multi_event WHERE {IS_VALID}) GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    expected = [
        (
            grain,
            period,
            events,
            *(pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts),
        )
        for grain, period, events, *distinct_counts in zip(*exact.to_pydict().values())
    ]
    assert rows(profiles.approx_audience_rollup(spark, data_dir)) == expected


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    statement = f"FROM multi_event WHERE {IS_VALID} AND event_type = 'listen'"
    listens = run_sql(statement, data_dir).to_pandas()
    listens_by_week = dict(list(listens.groupby(listens["timestamp"] // 604_800)))
    estimates = rows(profiles.approx_listen_quantiles(spark, data_dir))
    assert len(estimates) == 8 * len(listens_by_week)
    for week, measure, percentile, n, value in estimates:
        values = sorted(listens_by_week[week][measure])
        assert n == len(values) and value in values
        assert bisect_left(values, value) <= (percentile / 100 + 0.002) * n + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.002) * n - 1


def assert_heavy_hitters_correct(log):
    reported = rows(sketches.find_heavy_hitters(log))
    for kind, column in (("user", "uid"), ("track", "item_id")):
        exact = Counter(log.select(column).dropna().toArrow()[column].to_pylist())
        total = exact.total()
        estimates = {
            row[1]: row[2] for row in reported if row[0] == kind and row[3] == total
        }
        assert estimates.keys() >= {
            key for key, n in exact.items() if n > total / 1_000
        }
        for key, estimate in estimates.items():
            assert (
                exact[key] >= total / 2_000
                and abs(estimate - exact[key]) <= total / 2_000
            )


def test_heavy_hitters_on_sample_logs(spark, data_dir):
    assert_heavy_hitters_correct(inputs.raw(spark, data_dir))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_uid_expr = "if(id % 5 = 0, -bigint(sqrt(pmod(hash(id), 40000))), id)"
    log = spark.range(0, 600_000, numPartitions=6)
    assert_heavy_hitters_correct(
        log.selectExpr(f"{skewed_uid_expr} AS uid", "nullif(id % 900, 0) AS item_id")
    )
