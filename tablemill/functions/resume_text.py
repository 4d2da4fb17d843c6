"""Extraction of typed fields from Russian free-text resumes. Malformed input never raises an error."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from tablemill.functions.columns import as_column, bucket_values, translate_values

# Maps the prefix of the education field to an education level.
EDUCATION_LEVELS = {
    "Высшее образование": "высшее",
    "Неоконченное высшее": "неоконченное высшее",
    "Среднее специальное": "среднее специальное",
    "Среднее образование": "среднее",
}
GENDERS = {"Мужчина": "М", "Женщина": "Ж"}

# Work experience tokens: the inflections of "year" and "month", and the "not stated" marker.
YEAR_WORDS = ("год", "года", "лет")
MONTH_WORDS = ("месяц", "месяца", "месяцев")
NOT_STATED = "Не указано"
# Total experience appears within this many leading words. Later durations refer to individual jobs.
TOTAL_EXPERIENCE_WORDS = 7

# City buckets: the two capitals, cities with a population over one million, and all others.
CAPITALS = ("Москва", "Санкт-Петербург")
LARGE_CITY_GROUP = "город миллионник"
LARGE_CITIES = (
    "Новосибирск",
    "Екатеринбург",
    "Нижний Новгород",
    "Казань",
    "Челябинск",
    "Омск",
    "Самара",
    "Ростов-на-Дону",
    "Уфа",
    "Красноярск",
    "Пермь",
    "Воронеж",
    "Волгоград",
)
OTHER_CITIES = "другие"

# Relocation and business travel phrases. Refusals are listed in both masculine and feminine forms.
RELOCATION_REFUSALS = ("не готов к переезду", "не готова к переезду")
TRAVEL_MENTION = "командировка"
TRAVEL_REFUSALS = ("не готов к командировкам", "не готова к командировкам")

# Maps currency abbreviations used by applicants, with dots removed, to ISO codes.
CURRENCY_CODES = {
    "руб": "RUB",
    "грн": "UAH",
    "белруб": "BYN",
    "сум": "UZS",
    "USD": "USD",
    "EUR": "EUR",
    "KZT": "KZT",
    "KGS": "KGS",
    "AZN": "AZN",
}


def education_level(education: Column | str) -> Column:
    """Map the first two words to an education level, or null if unrecognized."""
    return translate_values(substring_index(education, " ", 2), EDUCATION_LEVELS)


def extract_gender(gender_age: Column | str) -> Column:
    """Map the text before the first ``" ,"`` to ``М`` or ``Ж``, or null if unrecognized."""
    return translate_values(substring_index(gender_age, " ,", 1), GENDERS)


def extract_age(gender_age: Column | str) -> Column:
    """Extract the age (up to four digits) after the first ``" ,"`` and any spaces, or null if there is no match."""
    return nullif(
        regexp_extract(gender_age, r"(?s)\A(?>.*? ,) *(\d{1,4})(?!\d)", 1), lit("")
    ).cast("int")


def experience_months(experience: Column | str) -> Column:
    """Parse total work experience in months: 0 if no duration is found, null if the text is null or ``NOT_STATED``."""
    text = as_column(experience)
    prefix = substring_index(text, " ", TOTAL_EXPERIENCE_WORDS)
    return when(
        text != NOT_STATED,
        12 * _extract_quantity(prefix, YEAR_WORDS)
        + _extract_quantity(prefix, MONTH_WORDS),
    )


def resume_city(location: Column | str, whole_name: bool = False) -> Column:
    """Map the first word of the location to a city bucket. Never returns null.

    With ``whole_name``, use all text before the first comma so that two-word city names also match.
    """
    city = regexp_extract(
        location, r"\A\s*([^,]*[^,\s])" if whole_name else r"(\S+)", 1
    )
    return bucket_values(city, CAPITALS, OTHER_CITIES, {LARGE_CITY_GROUP: LARGE_CITIES})


def relocation_flag(location: Column | str) -> Column:
    """Return whether the applicant is willing to relocate. Defaults to true if not mentioned."""
    return ~_contains_any(location, RELOCATION_REFUSALS)


def travel_flag(location: Column | str) -> Column:
    """Return whether the applicant is willing to travel for work. Defaults to false if not mentioned."""
    return _contains_any(location, [TRAVEL_MENTION]) & ~_contains_any(
        location, TRAVEL_REFUSALS
    )


def salary_amount(salary: Column | str) -> Column:
    """Parse the first word as a number. Return null unless it is plain digits with an optional decimal part."""
    token = substring_index(salary, " ", 1)
    return when(token.rlike(r"\A\d+(\.\d+)?\z"), token.try_cast("double"))


def salary_currency(salary: Column | str) -> Column:
    """Map the second word to an ISO currency code, or null if unrecognized."""
    token = split_part(as_column(salary), lit(" "), lit(2))
    return translate_values(replace(token, lit(".")), CURRENCY_CODES)


def _extract_quantity(text: Column, units: Sequence[str]) -> Column:
    """Parse the word before the last unit word as an integer of up to four digits, defaulting to 0."""
    digits = regexp_extract(
        text, rf"(?s)\A(?:.* )?(?:(\d{{1,4}}+)|[^ ]*+) (?:{'|'.join(units)})(?: |\z)", 1
    )
    return concat(lit("0"), digits).cast("int")


def _contains_any(text: Column | str, phrases: Sequence[str]) -> Column:
    return coalesce(reduce(or_, map(as_column(text).contains, phrases)), lit(False))
