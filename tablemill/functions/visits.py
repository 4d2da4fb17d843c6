"""Screen and location features for site visits."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from tablemill.functions.columns import as_column, bucket_values

# Location buckets for the conversion model. "Voronez" and "Millonaries" match the spelling in its training sets.
HOME_COUNTRY = "Russia"
NEIGHBOUR_GROUP = "SNG"
NEIGHBOUR_COUNTRIES = (
    "Armenia",
    "Azerbaijan",
    "Belarus",
    "Kazakhstan",
    "Kyrgyzstan",
    "Moldova",
    "Tajikistan",
    "Turkmenistan",
    "Uzbekistan",
    "Ukraine",
)
CAPITALS = ("Moscow", "Saint Petersburg")
LARGE_CITY_GROUP = "Millonaries"
LARGE_CITIES = (
    "Yekaterinburg",
    "Krasnoyarsk",
    "Kazan",
    "Novosibirsk",
    "Nizhny Novgorod",
    "Ufa",
    "Chelyabinsk",
    "Tula",
    "Voronez",
    "Rostov-on-Don",
    "Omsk",
    "Perm",
    "Samara",
    "Volgograd",
)
OTHER_LOCATIONS = "Other"


def screen_area(resolution: Column | str) -> Column:
    """Return width times height for a strict ``WxH`` resolution with up to six digits each, or null otherwise."""
    text = as_column(resolution)
    width, height = (
        substring_index(text, "x", side).try_cast("long") for side in (1, -1)
    )
    return when(text.rlike(r"\A\d{1,6}x\d{1,6}\z"), width * height)


def bucket_country(
    country: Column | str,
    home: str = HOME_COUNTRY,
    neighbours: Collection[str] = NEIGHBOUR_COUNTRIES,
) -> Column:
    """Keep the home country, map its neighbours to ``NEIGHBOUR_GROUP``, and map the rest to ``Other``."""
    return bucket_values(
        country, [home], OTHER_LOCATIONS, {NEIGHBOUR_GROUP: neighbours}
    )


def bucket_city(
    city: Column | str,
    keep: Collection[str] = CAPITALS,
    large: Collection[str] = LARGE_CITIES,
) -> Column:
    """Keep the cities in ``keep``, map large cities to ``LARGE_CITY_GROUP``, and map the rest to ``Other``."""
    return bucket_values(city, keep, OTHER_LOCATIONS, {LARGE_CITY_GROUP: large})
