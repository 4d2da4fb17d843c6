"""Tests for parsing fields from text. The resume fragments are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tablemill.functions import resume_text, visits
from tablemill.functions.columns import fingerprint, flag_not_equal
from tablemill.functions.dates import calendar_features, hour_of_day, parse_day_first
from tablemill.functions.missing import tokens_to_null
from tests.support import evaluate_expression, table

CASES = {
    resume_text.education_level: {
        "Высшее образование 2016 институт": "высшее",
        "Неоконченное высшее образование": "неоконченное высшее",
        "Среднее специальное образование": "среднее специальное",
        "Среднее образование": "среднее",
        "высшее образование": None,
        "Высшее": None,
    },
    resume_text.extract_gender: {
        "Мужчина , 39 лет": "М",
        "Женщина": "Ж",
        "Мужчина, 39 лет": None,
        None: None,
    },
    resume_text.extract_age: {
        "Мужчина , 39 лет": 39,
        "Ж ,  7": 7,
        "М , 12345": None,
        "М , лет , 40": None,
        "39": None,
    },
    resume_text.experience_months: {
        "Опыт работы 3 года 2 месяца": 38,
        "Опыт работы 4 года": 48,
        "Опыт работы 11 месяцев": 11,
        "Опыт работы 4 года повар 2 года": 24,
        "Опыт работы 1 год а б 7 месяцев": 12,
        "Опыт работы 5 лет много лет": 0,
        "Опыт работы 5-6 лет": 0,
        "": 0,
        "Не указано": None,
        None: None,
    },
    resume_text.resume_city: {
        "Москва , м. Сокол": "Москва",
        " Омск , готов к переезду": "город миллионник",
        "Нижний Новгород , готов к переезду": "другие",
        "Москва,": "другие",
        None: "другие",
    },
    resume_text.relocation_flag: {
        "Уфа , не готова к переезду": False,
        "Уфа , Не готов к переезду": True,
        None: True,
    },
    resume_text.travel_flag: {
        "готова к редким командировкам": True,
        "не готов к командировкам": False,
        None: False,
    },
    resume_text.salary_amount: {
        "900 бел.руб.": 900.0,
        "1.5": 1.5,
        "1e3 USD": None,
        "-5 USD": None,
        " 5 USD": None,
    },
    resume_text.salary_currency: {
        "900 бел.руб.": "BYN",
        "1 руб. в час": "RUB",
        "5 usd": None,
        "5  USD": None,
        "5": None,
    },
    visits.screen_area: {
        "10x30": 300,
        "0x0": 0,
        "999999x999999": 999998000001,
        "10x30\n": None,
        "(not set)": None,
    },
    visits.bucket_country: {
        "Russia": "Russia",
        "Belarus": "SNG",
        "russia": "Other",
        None: "Other",
    },
    visits.bucket_city: {
        "Moscow": "Moscow",
        "Voronez": "Millonaries",
        "Voronezh": "Other",
        None: "Other",
    },
    hour_of_day: {
        "23:59:59": 23,
        "00:00:00": 0,
        "24:00:00": None,
        "9:05:00": None,
        "12:60:00": None,
    },
    parse_day_first: {
        "29.02.2020": date(2020, 2, 29),
        "29.02.2019": None,
        "1.2.2019": None,
        "01/02/2019": None,
    },
    tokens_to_null: {
        "NA": None,
        "": None,
        "NaN": None,
        "null": None,
        "nan": "nan",
        " ": " ",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_field(spark, function):
    texts = list(CASES[function])
    assert (
        dict(zip(texts, evaluate_expression(spark, function("x"), texts)))
        == CASES[function]
    )


def test_resume_city_matches_whole_name_when_enabled(spark):
    locations = ["Нижний Новгород , готов к переезду", "Москва, м. Сокол", "Омск центр"]
    cities = evaluate_expression(
        spark, resume_text.resume_city("x", whole_name=True), locations
    )
    assert cities == ["город миллионник", "Москва", "другие"]


def test_flag_not_equal_is_null_safe(spark):
    assert evaluate_expression(
        spark, flag_not_equal("x", "desktop"), ["desktop", "tablet", None]
    ) == [0, 1, 1]


def test_weekday_uses_iso_numbering(spark):
    weekday = calendar_features("x", lit(""), "visit")["visit_weekday"]
    assert evaluate_expression(
        spark, weekday, [date(2024, 1, 1), date(2024, 1, 7)], "date"
    ) == [1, 7]


def test_fingerprint_distinguishes_rows_with_equal_concatenation(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("-", "ab"),
        ("1:a", "b"),
        (None, None),
    ]
    assert table(spark, rows, "a string, b string").select(
        fingerprint("a", "b")
    ).distinct().count() == len(rows)
