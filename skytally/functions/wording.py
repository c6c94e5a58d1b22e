"""Generate text descriptions of readings as input for a sentence embedding model."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Describer = Callable[[Column, Column, Column], Column]
"""Builds a description from temperature, humidity and wind speed."""

# Band labels for each measure, mapped to their inclusive lower bounds. The last label covers all lower values.
TEMPERATURE_BANDS = {"very hot": 35, "hot": 28, "mild": 20, "cool": 10, "cold": None}
HUMIDITY_BANDS = {"very humid": 80, "humid": 60, "moderate humidity": 40, "dry": None}
WIND_BANDS = {
    "strong winds": 40,
    "moderate winds": 20,
    "light winds": 5,
    "calm winds": None,
}


def band_label(value: Column, bands: dict[str, int | None]) -> Column:
    """Return the label of the first band whose lower bound the value meets, or null for a null value."""
    return F.coalesce(
        *(
            F.when(value.isNotNull() if bound is None else value >= bound, label)
            for label, bound in bands.items()
        )
    )


def banded_sentence(temperature: Column, humidity: Column, wind: Column) -> Column:
    """The default describer, as in 'hot weather, humid, with light winds'. Null if any measure is."""
    return F.concat(
        band_label(temperature, TEMPERATURE_BANDS),
        F.lit(" weather, "),
        band_label(humidity, HUMIDITY_BANDS),
        F.lit(", with "),
        band_label(wind, WIND_BANDS),
    )
