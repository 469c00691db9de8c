"""Energy use, peak draw and supply voltage. A value of 0 means that a host has no such sensor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.hosts import rack_of
from fleetgauge.functions.numbers import finite_or_null, is_finite
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    seconds_between,
    time_bucket_start,
)
from fleetgauge.functions.units import watts_to_kilowatts
from fleetgauge.operators.readings import (
    filter_has_key,
    sensor_points,
    with_reading_date,
)


def has_valid_power() -> Column:
    return (
        F.col("power_watts").isNotNull()
        & is_finite("power_watts")
        & (F.col("power_watts") > 0)
    )


def daily_energy(readings: DataFrame, max_hold_seconds: int = 30 * MINUTE) -> DataFrame:
    """Compute energy use per host and day using sample-and-hold integration.

    Each sample is held until the next one, for at most ``max_hold_seconds``. Days are aggregated
    independently. Only the last sample of each day needs the host's next reporting day, to
    determine its hold duration and how much of it falls after midnight.
    """
    if max_hold_seconds > DAY:
        raise ValueError("A sample can hold for at most a day.")

    def hold_duration(start: str, end: Column) -> Column:
        return F.least(
            F.zeroifnull(seconds_between(start, end)), F.lit(max_hold_seconds)
        )

    def build_allocation(date: Column, seconds: Column, joules: Column) -> Column:
        return F.struct(
            date.alias("reading_date"), seconds.alias("held"), joules.alias("joules")
        )

    host_day_window = Window.partitionBy("host_id", "reading_date").orderBy("timestamp")
    daily_totals = (
        with_reading_date(
            sensor_points(readings.filter(has_valid_power()), "power_watts")
        )
        .withColumn(
            "held",
            hold_duration("timestamp", F.lead("timestamp").over(host_day_window)),
        )
        .groupBy("host_id", "reading_date")
        .agg(
            F.sum("held").alias("held"),
            F.sum(F.col("held") * F.col("power_watts")).alias("joules"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.max_by("power_watts", "timestamp").alias("last_watts"),
        )
    )

    host_window = Window.partitionBy("host_id").orderBy("reading_date")
    date = F.col("reading_date")
    watts = F.col("last_watts")
    midnight = add_seconds(time_bucket_start("last_at", DAY), DAY)
    before_midnight = F.least("last_held", seconds_between("last_at", midnight))
    after_midnight = F.col("last_held") - before_midnight
    allocations = F.array(
        build_allocation(
            date,
            F.col("held") + before_midnight,
            F.col("joules") + before_midnight * watts,
        ),
        build_allocation(date + 1, after_midnight, after_midnight * watts),
    )
    return (
        daily_totals.withColumn(
            "last_held", hold_duration("last_at", F.lead("first_at").over(host_window))
        )
        .select("host_id", F.inline(allocations))
        .filter(F.col("held") > 0)
        .groupBy("host_id", "reading_date")
        .agg(
            F.sum("held").alias("covered_seconds"),
            watts_to_kilowatts(F.sum("joules") / HOUR).alias("energy_kwh"),
            (F.sum("joules") / F.sum("held")).alias("avg_power_watts"),
        )
    )


def daily_rack_peaks(readings: DataFrame, slot_seconds: int = 10 * MINUTE) -> DataFrame:
    """Compute daily peak and mean power draw per rack, using each host's maximum per time slot."""
    rack_slots = (
        filter_has_key(readings)
        .filter(has_valid_power())
        .groupBy("host_id", time_bucket_start("timestamp", slot_seconds).alias("slot"))
        .agg(F.max("power_watts").alias("watts"))
        .groupBy(rack_of("host_id").alias("rack"), "slot")
        .agg(F.round(F.sum("watts"), 3).alias("watts"), F.count("*").alias("hosts"))
    )
    highest_then_earliest = F.struct("watts", -F.unix_seconds("slot"), "slot", "hosts")
    return (
        with_reading_date(rack_slots, "slot")
        .groupBy("rack", "reading_date")
        .agg(
            F.max(highest_then_earliest).alias("peak"),
            F.avg("watts").alias("avg_watts"),
        )
        .select(
            "rack",
            "reading_date",
            watts_to_kilowatts("peak.watts").alias("peak_kw"),
            F.col("peak.slot").alias("peak_at"),
            F.col("peak.hosts").alias("hosts_at_peak"),
            watts_to_kilowatts("avg_watts").alias("avg_kw"),
        )
    )


def daily_voltage_excursions(
    readings: DataFrame, low: float = 11.5, high: float = 12.5
) -> DataFrame:
    """Find hosts and days with out-of-range voltage, with the mean CPU load during undervoltage."""
    voltage = F.col("voltage")
    return (
        with_reading_date(
            filter_has_key(readings).filter(is_finite(voltage) & (voltage != 0))
        )
        .groupBy("host_id", "reading_date")
        .agg(
            F.count("*").alias("measured_count"),
            F.count_if(voltage < low).alias("low_count"),
            F.count_if(voltage > high).alias("high_count"),
            F.min(voltage).alias("min_voltage"),
            F.max(voltage).alias("max_voltage"),
            F.avg(F.when(voltage < low, finite_or_null("cpu_load"))).alias(
                "avg_cpu_load_when_low"
            ),
        )
        .filter(F.col("low_count") + F.col("high_count") > 0)
    )
