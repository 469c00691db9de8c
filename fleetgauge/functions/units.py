"""Unit conversions for readings. Temperatures are rounded to one decimal, ties away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, column


def fahrenheit_to_celsius(degrees: ColumnOrName) -> Column:
    return F.round((column(degrees).cast("double") - 32) * 5 / 9, 1)


def kelvin_to_celsius(kelvin: ColumnOrName) -> Column:
    return F.round(column(kelvin).cast("double") - 273.15, 1)


def fraction_to_percent(fraction: ColumnOrName) -> Column:
    return column(fraction) * 100


def watts_to_kilowatts(watts: ColumnOrName) -> Column:
    return column(watts) / 1000
