"""Registries of the reports and live tables available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetgauge.models import (
    alert_rules,
    baselines,
    causes,
    clusters,
    consolidation,
    cooling,
    regression,
    trends,
)
from fleetgauge.operators import (
    alerts,
    fleet,
    hosts,
    names,
    playback,
    power,
    quality,
    racks,
    sketches,
    temperature,
)
from fleetgauge.streaming.alerts import (
    AlertTransitions,
    OverheatAfterOverload,
    SustainedOverload,
)
from fleetgauge.streaming.rollups import ChattyHosts, HostStates, RegionKpis
from fleetgauge.streaming.run import LiveTable
from fleetgauge.streaming.sessions import AlertSessions, MissedHeartbeats

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpis": fleet.kpis_with_subtotals,
    "playback": playback.hourly_playback,
    "cpu-trend": fleet.bucketed_cpu_trend,
    "daily-rhythm": fleet.daily_rhythm,
    "histogram": fleet.daily_temperature_histogram,
    "distribution-shift": fleet.daily_distribution_shift,
    "availability": fleet.hourly_availability,
    "quantiles": sketches.daily_sensor_quantiles,
    "host-states": hosts.latest_state,
    "worst-hosts": hosts.daily_worst_hosts,
    "capacity": hosts.capacity_percentiles,
    "consolidation": consolidation.consolidation_plan,
    "workload-types": clusters.workload_clusters,
    "anomalies": alerts.anomaly_log,
    "alerts": alerts.episodes,
    "alert-causes": causes.rank_alert_causes,
    "alert-rules": alert_rules.backtest_rules,
    "outages": alerts.outages,
    "overheating-onsets": alerts.overheating_onsets,
    "incidents": racks.incidents,
    "co-overheating": racks.co_overheating_pairs,
    "cooling-failures": cooling.cooling_failures,
    "drift": cooling.drifting_hosts,
    "spikes": temperature.spikes,
    "change-points": trends.change_points,
    "smoothed-trend": trends.smoothed_trend,
    "baselines": baselines.clipped_baselines,
    "thermal-models": regression.thermal_models,
    "energy": power.daily_energy,
    "rack-peaks": power.daily_rack_peaks,
    "voltage": power.daily_voltage_excursions,
    "unmetered-power": regression.estimate_unmetered_power,
    "coverage": quality.daily_sensor_coverage,
    "stuck-sensors": temperature.frozen_runs,
    "name-variants": names.name_variants,
    "shared-names": names.shared_names,
}

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "region-kpis": RegionKpis,
    "host-states": HostStates,
    "chatty-hosts": ChattyHosts,
    "alert-sessions": AlertSessions,
    "alert-transitions": AlertTransitions,
    "missed-heartbeats": MissedHeartbeats,
    "sustained-overload": SustainedOverload,
    "overheat-after-overload": OverheatAfterOverload,
}
