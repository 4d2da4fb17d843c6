"""Small synthetic raw tables that cover edge cases: nulls, duplicates, ties and near-valid values."""

import math
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tablemill.sources.schemas import GREY_PIXEL_COLUMNS, TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<smallint>": pa.list_(pa.int16()),
}

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    "NA",
    "null",
    "Other",
    "other",
    'a "b", c;\\',
    "x\ny",
    "x\r\ny",
    "�",
    "\U0001f697",
]


def write_table(data_dir, name, rows, file_name=None):
    """Write a list of dicts as the Parquet table ``name``, filling missing columns with null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in TABLE_SCHEMAS[name].items()
        ]
    )
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), data_dir / (file_name or f"{name}.parquet")
    )


def generate_edge_case_tables(seed=1):
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count, overrides_fn=None, **choices):
        rows = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]
        return (
            [row | overrides_fn(i) for i, row in enumerate(rows)]
            if overrides_fn
            else rows
        )

    return {
        **_generate_web_tables(generate_rows),
        **_generate_learning_tables(generate_rows),
        **_generate_resume_tables(generate_rows, rng),
        **_generate_retail_tables(generate_rows),
        **_generate_image_tables(rng),
        "game_rounds": _generate_game_rounds(rng),
    }


def _generate_web_tables(generate_rows):
    session_ids = [f"{'aZя'[i % 3]}{i}" for i in range(400)]
    return {
        "web_sessions": generate_rows(
            len(session_ids),
            lambda i: {"session_id": session_ids[i]},
            client_id=[None, "1.5", "-20.25", "7"],
            visit_date=[
                None,
                date(2023, 12, 1),
                date(2023, 11, 30),
                date(2022, 12, 4),
                date(2023, 5, 1),
            ],
            visit_time=[
                None,
                "",
                "00:00:00",
                "23:59:59",
                "24:00:00",
                "9:05:00",
                "12:60:00",
                "12:00:00\n",
                "07:30:15",
            ],
            visit_number=[None, 1, 2, -3, 2**40],
            utm_source=[*EDGE_CASE_STRINGS, *"abcdef"],
            utm_medium=EDGE_CASE_STRINGS,
            utm_campaign=[None, "NaN", "spring"],
            utm_adcontent=[None, "", "banner"],
            utm_keyword=EDGE_CASE_STRINGS,
            device_category=[None, "desktop", "desktop", "Desktop", "mobile", "tablet"],
            device_os=[None, None, None, "Other", "", "NaN", *"pqrs"],
            device_brand=[*EDGE_CASE_STRINGS, "desktop"],
            device_model=[None],
            device_screen_resolution=[
                None,
                "0x0",
                "10x10",
                "10x30",
                "999999x999999",
                "1234567x1",
                "1X1",
                "5x5\n",
                "x",
            ],
            device_browser=EDGE_CASE_STRINGS,
            geo_country=[None, "Russia", "russia", "Belarus", "Ukraine", "Peru"],
            geo_city=[
                None,
                "Moscow",
                "Saint Petersburg",
                "Voronez",
                "Voronezh",
                "Tula ",
            ],
        ),
        "web_hits": generate_rows(
            900,
            session_id=[None, "unknown", *session_ids[:300], *[session_ids[0]] * 150],
            hit_ts=[
                None,
                datetime(2023, 3, 26, 2, 30),
                datetime(2023, 1, 1, 0, 0, 0, 1),
            ],
            hit_number=[1, 2],
            event_category=EDGE_CASE_STRINGS,
            event_action=[
                None,
                "",
                "view",
                "mobile call",
                "Mobile call",
                "request_success",
                "request_success ",
            ],
        ),
    }


def _generate_learning_tables(generate_rows):
    return {
        "questions": generate_rows(
            12, lambda i: {"question_id": i}, test_part=[1, 2, 2, 5, 7, -1]
        ),
        "lectures": generate_rows(
            6, lambda i: {"lecture_id": 8 + i}, test_part=[1, 2, 5, 6, -1]
        ),
        "learner_log": generate_rows(
            700,
            lambda i: {"row_id": 2**62 + i},
            timestamp_ms=range(12),
            user_id=[*range(40), *[2**63 - 1] * 20],
            content_id=range(16),
            content_type_id=[0, 0, 0, 0, 1, 2],
            task_container_id=[0, 32767],
            user_answer=[-1, 0, 3],
            answered_correctly=[-1, 0, 0, 1, 1, 1],
            prior_question_elapsed_time=[
                None,
                math.nan,
                math.inf,
                -math.inf,
                0.0,
                0.1,
                1500.0,
                3e7,
            ],
            prior_question_had_explanation=[None, True, False],
        ),
    }


def _generate_resume_tables(generate_rows, rng):
    typical_ages = [f"Женщина ,  {age} лет , родилась" for age in range(28, 34)] * 25
    resumes = generate_rows(
        400,
        education_raw=[
            None,
            "Высшее",
            "Высшее образование 2010",
            "Среднее специальное образование",
        ]
        + [
            "Высшее  образование",
            "Среднее образование",
            "Неоконченное высшее образование",
            "Высшее образование\n",
        ],
        gender_age_raw=[
            None,
            "Мужчина",
            "Мужчина, 30 лет",
            "Мужчина ,0 лет",
            " ,  100",
            "Мужчина , 12345 лет",
        ]
        + ["Мужчина , лет , 40", "Мужчина , 9лет", "a\nb , 99", *typical_ages],
        experience_raw=[
            None,
            "",
            "Не указано",
            "Опыт работы 3 года 2 месяца",
            "Опыт работы 11 месяцев",
            "лет 5",
        ]
        + [
            "Опыт работы 4 года повар 2 года",
            "Опыт работы 1 год а б 7 месяцев",
            "Опыт работы 30 лет",
            "5 лет\n",
        ]
        + [
            "Опыт работы 5 лет много лет",
            "Опыт работы 2  года 12345 месяцев",
            "Опыт\nработы 31 год 1 месяц",
        ],
        location_raw=[
            None,
            "",
            "Москва",
            "Москва, готов к переезду",
            "\t Омск , не готова к переезду",
        ]
        + [
            "Нижний Новгород , готов к редким командировкам",
            "Санкт-Петербург\nне готов к командировкам",
        ],
        employment=[
            None,
            "",
            "полная занятость",
            "стажировка, полная занятость, стажировка",
        ]
        + [", волонтерство,", "a.b`c"],
        schedule=[
            None,
            "полный день",
            "Полный день, гибкий график",
            "стажировка,  вахтовый метод",
        ],
        salary_raw=[
            None,
            "",
            "999 руб.",
            "1000 руб.",
            "1000000 руб.",
            "1000001 руб",
            "50000 руб.",
            "900.5 бел.руб.",
        ]
        + [
            "550 USD",
            "100000 KZT",
            "70 EUR",
            "5  USD",
            "1e3 USD",
            "5. USD",
            "-5 USD",
            "40 usd",
        ]
        + ["80000", "9 грн. в час"],
        updated_raw=[
            None,
            "вчера",
            "01.02.2019",
            "01.02.2019 10:00",
            "02.02.2019 23:59",
            "03.02.2019",
            "30.02.2019",
        ]
        + ["1.2.2019", "01.02.0000", "01.02.2019\n", "29.02.2020"],
        last_employer=[*EDGE_CASE_STRINGS, *["Завод"] * 10],
        last_position=["NA", None, *["Повар"] * 10],
    )
    resumes += rng.choices(resumes[:20], k=60)
    rates = [
        {
            "currency": currency,
            "rate_date": rate_date,
            "proportion": proportion,
            "close_price": price,
        }
        for currency, rate_date, proportion, price in [
            ("USD", "01/02/2019", 1, 65.5),
            ("USD", "01/02/2019", 1, 65.5),
            ("USD", "02/02/2019", 10, math.nan),
            ("USD", "02/02/2019", 10, math.nan),
            ("USD", "3/2/2019", 1, 70.0),
            ("KZT", "01/02/2019", 100, 17.197),
            ("KZT", "02/02/2019", None, 17.5),
            ("EUR", "01/02/2019", 0, 75.0),
            ("BYN", "01/02/2019", 1, None),
        ]
    ]
    resumes_with_ids = [row | {"resume_id": 500 - i} for i, row in enumerate(resumes)]
    return {"resumes": resumes_with_ids, "exchange_rates": rates}


def _generate_retail_tables(generate_rows):
    products = generate_rows(
        30,
        product_id=[None, *range(25)],
        brand=[
            None,
            "Trek Bicycles",
            "Giant Bicycles",
            "trek bicycles",
            "\U0001f697" * 20,
            "b" * 20 + " ",
        ],
        list_price=[None, 10.5],
        standard_cost=[None, math.nan, 1500.0, 1500.5, 1759.85],
    )
    transactions = generate_rows(
        500,
        lambda i: products[i % 31] if i % 31 < 30 else {},
        transaction_id=[*range(60), *[3] * 20],
        customer_id=[*range(5, 45), *[7] * 20, 999],
        transaction_date=[
            None,
            *[date(2017, 4, day) for day in (1, 9, 10)],
            *[date(2017, 7, day) for day in (6, 17)],
        ],
        online_order=[None, True, False],
        order_status=[None, "Approved", "Approved ", "s" * 21],
    )
    customers = generate_rows(
        70,
        customer_id=range(55),
        first_name=[None, "Ab", "ab", "Я"],
        last_name=[None, "Cd", ""],
        dob=[None, datetime(1970, 1, 1)],
        job_title=[
            None,
            "Senior",
            "Seniority Clerk",
            " Senior",
            "senior",
            "t" * 51,
            *[f"Job {i}" for i in range(20)],
        ],
        job_industry_category=[None, "IT", "Health", "Financial Services", "i" * 21],
        address=[None, "a" * 50, "a" * 51, *[f"{i} Lane" for i in range(30)]],
        postcode=[None, 1000],
        state=[None, "North"],
    )
    return {
        "retail_transactions": transactions + transactions[:50],
        "retail_customers": customers + customers[:15],
    }


def _generate_image_tables(rng):
    def random_pixels(count):
        return [rng.randrange(256) for _ in range(count)]

    labels = [None, None, -1, 30, *range(10)]
    grey = [
        [0] * 784,
        [255] * 784,
        random_pixels(700),
        [None, *random_pixels(783)],
        *[random_pixels(784) for _ in range(50)],
    ]
    colour = [
        [],
        random_pixels(3071),
        random_pixels(3073),
        [None, *random_pixels(3071)],
        [256, *random_pixels(3071)],
        [-1, *random_pixels(3071)],
    ]
    colour += [[0] * 3072, [77] * 3072, *[random_pixels(3072) for _ in range(30)]]
    return {
        "grey_images": [
            {
                "image_id": 7 * i,
                "label": rng.choice(labels),
                **dict(zip(GREY_PIXEL_COLUMNS, pixels)),
            }
            for i, pixels in enumerate(grey + grey[:6])
        ],
        "colour_images": [
            {"image_id": -i, "label": rng.choice(labels), "pixels": pixels}
            for i, pixels in enumerate(colour)
        ],
    }


def _generate_game_rounds(rng):
    moves = [0, 0, 1, 1, 2, 2, None, 3, -(2**31), 2**31 - 1]
    rounds = []
    for match_id in range(30):
        match_fields = {
            "match_id": match_id,
            "left_player": rng.choice("abA"),
            "right_player": rng.choice("abcя"),
        }
        steps = rng.sample(
            [*range(-5, 20), 65535, 65536, 300_000, 2**31 - 1, -(2**31)],
            rng.randint(1, 25),
        )
        rounds += [
            {
                "step": step,
                "left_move": rng.choice(moves),
                "right_move": rng.choice(moves),
                **match_fields,
            }
            for step in steps
        ]
    return rounds + rng.choices(rounds, k=100)
