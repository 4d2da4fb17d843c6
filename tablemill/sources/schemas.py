"""Schemas of the raw tables, as ``{name: Spark SQL type}`` in column order."""

from collections.abc import Mapping

from tablemill.functions.columns import quoted

Schema = Mapping[str, str]

WEB_SESSIONS_SCHEMA = {
    "session_id": "string",
    "client_id": "string",
    "visit_date": "date",
    "visit_time": "string",
    "visit_number": "bigint",
    "utm_source": "string",
    "utm_medium": "string",
    "utm_campaign": "string",
    "utm_adcontent": "string",
    "utm_keyword": "string",
    "device_category": "string",
    "device_os": "string",
    "device_brand": "string",
    "device_model": "string",
    "device_screen_resolution": "string",
    "device_browser": "string",
    "geo_country": "string",
    "geo_city": "string",
}

WEB_HITS_SCHEMA = {
    "session_id": "string",
    "hit_ts": "timestamp_ntz",
    "hit_number": "int",
    "page_path": "string",
    "event_category": "string",
    "event_action": "string",
    "event_label": "string",
}

LEARNER_LOG_SCHEMA = {
    "row_id": "bigint",
    "timestamp_ms": "bigint",
    "user_id": "bigint",
    "content_id": "bigint",
    "content_type_id": "tinyint",
    "task_container_id": "smallint",
    "user_answer": "tinyint",
    "answered_correctly": "tinyint",
    "prior_question_elapsed_time": "float",
    "prior_question_had_explanation": "boolean",
}

QUESTIONS_SCHEMA = {
    "question_id": "bigint",
    "bundle_id": "bigint",
    "correct_answer": "tinyint",
    "test_part": "int",
    "tags": "string",
}

LECTURES_SCHEMA = {
    "lecture_id": "bigint",
    "topic_tag": "int",
    "test_part": "int",
    "lecture_kind": "string",
}

RESUMES_SCHEMA = {
    "resume_id": "bigint",
    "education_raw": "string",
    "gender_age_raw": "string",
    "experience_raw": "string",
    "location_raw": "string",
    "employment": "string",
    "schedule": "string",
    "salary_raw": "string",
    "updated_raw": "string",
    "last_employer": "string",
    "last_position": "string",
}

# Maps column names to their CSV headers in the resume export.
RESUME_HEADERS = {
    "education_raw": "Образование и ВУЗ",
    "gender_age_raw": "Пол, возраст",
    "experience_raw": "Опыт работы",
    "location_raw": "Город, переезд, командировки",
    "employment": "Занятость",
    "schedule": "График",
    "salary_raw": "ЗП",
    "updated_raw": "Обновление резюме",
    "last_employer": "Последнее/нынешнее место работы",
    "last_position": "Последняя/нынешняя должность",
}

EXCHANGE_RATES_SCHEMA = {
    "currency": "string",
    "rate_date": "string",
    "proportion": "int",
    "close_price": "double",
}

RETAIL_TRANSACTIONS_SCHEMA = {
    "transaction_id": "bigint",
    "product_id": "bigint",
    "customer_id": "bigint",
    "transaction_date": "date",
    "online_order": "boolean",
    "order_status": "string",
    "brand": "string",
    "product_line": "string",
    "product_class": "string",
    "product_size": "string",
    "list_price": "float",
    "standard_cost": "float",
}

RETAIL_CUSTOMERS_SCHEMA = {
    "customer_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "dob": "timestamp_ntz",
    "job_title": "string",
    "job_industry_category": "string",
    "wealth_segment": "string",
    "deceased_indicator": "boolean",
    "owns_car": "boolean",
    "address": "string",
    "postcode": "int",
    "state": "string",
    "country": "string",
    "property_valuation": "int",
}

GREY_PIXEL_COLUMNS = tuple(f"pixel{i}" for i in range(1, 28 * 28 + 1))
GREY_IMAGES_SCHEMA = {
    "image_id": "bigint",
    "label": "int",
    **dict.fromkeys(GREY_PIXEL_COLUMNS, "smallint"),
}

COLOUR_IMAGES = {"image_id": "bigint", "label": "int", "pixels": "array<smallint>"}

GAME_ROUNDS = {
    "match_id": "bigint",
    "step": "int",
    "left_player": "string",
    "right_player": "string",
    "left_move": "int",
    "right_move": "int",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "web_sessions": WEB_SESSIONS_SCHEMA,
    "web_hits": WEB_HITS_SCHEMA,
    "learner_log": LEARNER_LOG_SCHEMA,
    "questions": QUESTIONS_SCHEMA,
    "lectures": LECTURES_SCHEMA,
    "resumes": RESUMES_SCHEMA,
    "exchange_rates": EXCHANGE_RATES_SCHEMA,
    "retail_transactions": RETAIL_TRANSACTIONS_SCHEMA,
    "retail_customers": RETAIL_CUSTOMERS_SCHEMA,
    "grey_images": GREY_IMAGES_SCHEMA,
    "colour_images": COLOUR_IMAGES,
    "game_rounds": GAME_ROUNDS,
}


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string, as accepted by ``CREATE TABLE`` and Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
