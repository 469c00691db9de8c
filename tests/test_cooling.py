"""Tests for how cooling failure detection partitions its input."""

import re
from unittest.mock import patch

import pytest

from fleetgauge.models.cooling import excess_heat
from tests.rows import make_df, make_reading, collect_tuples


@pytest.mark.parametrize("slots", [50, 100])
def test_repartitions_by_row_count_before_aggregation(spark, capsys, slots):
    history_df = make_df(
        spark, [make_reading("us-a-1", 600 * n, 30 + n / 2, n) for n in range(slots)]
    )
    with patch("fleetgauge.workspace.ROWS_PER_TASK", 10):
        excess_heat_df = excess_heat(history_df, history_df, 600)
    excess_heat_df.explain()
    downstream_plan, num_partitions, upstream_plan = re.split(
        r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert int(num_partitions) == slots // 10
    assert "Aggregate" in downstream_plan and "Aggregate" not in upstream_plan
    actual = collect_tuples(excess_heat_df.select("rack", "excess_temp_c"))
    assert actual == [("us-a", pytest.approx(0, abs=1e-9))] * slots
