import numpy as np
import pytest

from fleetgauge.models.consolidation import consolidation_plan, count_freed_hosts
from tests.rows import make_df, group_by_key, make_reading, to_records, collect_tuples

HOUR, DAY = 3600, 86_400


def test_consolidates_hosts_within_hourly_load_limit(spark):
    rows = [
        make_reading("us-day", hour * HOUR, load=80 if hour < 12 else 10)
        for hour in range(24)
    ]
    rows += [
        make_reading("us-night", hour * HOUR, load=10 if hour < 12 else 70)
        for hour in range(24)
    ]
    rows += [make_reading("us-flat", -DAY, load=2), make_reading("us-flat", 0, load=4)]
    rows += [
        make_reading("us-gone", -DAY, load=1),
        make_reading("IND-1", 0, load=99),
        make_reading(load=101),
    ]
    plan_df = consolidation_plan(make_df(spark, rows))
    assert sorted(collect_tuples(plan_df.drop("region"))) == [
        ("IND-1", 99, "IND-1", 99),
        ("us-day", 80, "us-day", 90),
        ("us-flat", 3, "us-flat", 3),
        ("us-night", 70, "us-day", 90),
    ]
    assert sorted(collect_tuples(count_freed_hosts(plan_df))) == [
        ("India Lab", 1, 0),
        ("US Cloud", 2, 1),
    ]


def test_smaller_pools_produce_valid_plan_and_free_nearly_as_many_hosts(spark):
    rng = np.random.default_rng(1)
    demands = {
        f"us-{n}": rng.uniform(0, 45) + rng.uniform(0, 15, 24) for n in range(600)
    }
    rows = [
        make_reading(host, hour * HOUR, load=load)
        for host, loads in demands.items()
        for hour, load in enumerate(loads)
    ]
    freed_by_pool_size = {}
    for pool_size in (100, 600):
        plan = to_records(consolidation_plan(make_df(spark, rows), pool_size=pool_size))
        assert sorted(row.host_id for row in plan) == sorted(demands)
        for target, hosts in group_by_key(plan, lambda row: row.target_host).items():
            peak_load = sum(demands[row.host_id] for row in hosts).max()
            assert target in [row.host_id for row in hosts] and peak_load <= 90.000001
            assert all(
                row.target_peak_load == pytest.approx(peak_load) for row in hosts
            )
        freed_by_pool_size[pool_size] = sum(
            row.host_id != row.target_host for row in plan
        )
    assert freed_by_pool_size[100] >= 0.9 * freed_by_pool_size[600]
