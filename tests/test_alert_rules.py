"""Tests for threshold breaches that span the daily partitions of a host's time series."""

from collections import Counter
from unittest.mock import patch

import pytest

from fleetgauge.functions.times import DAY
from fleetgauge.models import alert_rules
from fleetgauge.models.alert_rules import Rule
from fleetgauge.sources.dataset import stored_readings
from tests.rows import at, collect_multiset, make_df, make_reading


def test_all_rules_share_one_scan_and_one_shuffle(spark, awkward_dir, capsys):
    with patch.object(
        alert_rules, "materialize", wraps=alert_rules.materialize
    ) as materialize_spy:
        alert_rules.pages(stored_readings(spark, awkward_dir), alert_rules.RULES)
    for call in materialize_spy.call_args_list:
        call.args[0].explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize("gap", [1800, 2 * DAY])
def test_breach_spans_midnight_but_ends_on_gap_or_recovery(spark, gap):
    rows = [
        *(
            make_reading("lasting", second, 95)
            for second in range(-gap, 4 * DAY + 1, gap)
        ),
        make_reading("lasting", 0, 50),
        make_reading("lasting", -1, load=10),
        *(make_reading("silent", second, 95) for second in (-gap, 1)),
        *(make_reading("cooled", *point) for point in [(-2, 95), (-1, 90), (0, 95)]),
    ]
    rules = [
        Rule("temp_c", 90, 0),
        Rule("temp_c", 90, 2 * DAY + gap),
        Rule("cpu_load", 90, 0),
    ]
    alerts_df = alert_rules.pages(make_df(spark, rows), rules, gap)
    expected = [
        ("lasting", -gap, -gap, 4 * DAY),
        ("lasting", -gap, 2 * DAY, 4 * DAY),
        ("silent", -gap, -gap, -gap),
        ("silent", 1, 1, 1),
        ("cooled", -2, -2, -2),
        ("cooled", 0, 0, 0),
    ]
    assert collect_multiset(alerts_df.drop("rule")) == Counter(
        (host, *map(at, times)) for host, *times in expected
    )
