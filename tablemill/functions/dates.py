"""Date and time string parsing, independent of the session time zone and parser policy."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, month, weekday, when

from tablemill.functions.columns import as_column


def parse_day_first(column: Column | str, separator: str = ".") -> Column:
    """Parse a strict DD.MM.YYYY date with the given separator. Other formats and invalid dates return null."""
    text = as_column(column)
    sep = re.escape(separator)
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(rf"\A\d\d{sep}\d\d{sep}(?!0000)\d{{4}}\z"), iso_date.try_cast("date")
    )


def hour_of_day(column: Column | str) -> Column:
    """Extract the hour from a zero-padded HH:MM:SS time. Invalid input returns null."""
    text = as_column(column)
    return when(
        text.rlike(r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"),
        text.substr(1, 2).try_cast("int"),
    )


def calendar_features(
    date: Column | str, time: Column | str, prefix: str
) -> dict[str, Column]:
    """Return month (1 to 12), hour (0 to 23) and weekday (Monday is 1) expressions for ``withColumns``."""
    return {
        f"{prefix}_month": month(date),
        f"{prefix}_hour": hour_of_day(time),
        f"{prefix}_weekday": weekday(date) + 1,
    }
