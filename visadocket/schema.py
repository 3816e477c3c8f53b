"""Column names and Spark SQL types of the filing tables."""

from collections.abc import Mapping

TEXT = "string"
DATE = "timestamp_ntz"
NUMBER = "double"
YEAR = "int"
ID = "bigint"

# The 38 columns of a filing, in published order.
FILING_TYPES = {
    "case_number": TEXT,
    "case_status": TEXT,
    "received_date": DATE,
    "decision_date": DATE,
    "original_cert_date": DATE,
    "visa_class": TEXT,
    "job_title": TEXT,
    "soc_code": TEXT,
    "soc_title": TEXT,
    "full_time_position": TEXT,
    "begin_date": DATE,
    "end_date": DATE,
    "total_worker_positions": NUMBER,
    "new_employment": NUMBER,
    "continued_employment": NUMBER,
    "change_previous_employment": NUMBER,
    "new_concurrent_employment": NUMBER,
    "change_employer": NUMBER,
    "amended_petition": TEXT,
    "employer_name": TEXT,
    "employer_city": TEXT,
    "employer_state": TEXT,
    "employer_postal_code": TEXT,
    "employer_country": TEXT,
    "employer_fein": TEXT,
    "naics_code": TEXT,
    "worksite_city": TEXT,
    "worksite_county": TEXT,
    "worksite_state": TEXT,
    "worksite_postal_code": TEXT,
    "wage_rate_of_pay_from": NUMBER,
    "wage_rate_of_pay_to": NUMBER,
    "wage_unit_of_pay": TEXT,
    "prevailing_wage": NUMBER,
    "pw_unit_of_pay": TEXT,
    "pw_wage_level": TEXT,
    "pw_oes_year": NUMBER,
    "total_worksite_locations": NUMBER,
}

# Derived columns, materialized during cleaning so that reports do not recompute them.
HELPER_TYPES = {
    "primary_date": DATE,
    "received_year": YEAR,
    "received_month": TEXT,
    "fiscal_year": YEAR,
    "worksite_location": TEXT,
    "employer_location": TEXT,
}

DATE_COLUMNS = tuple(
    name for name, data_type in FILING_TYPES.items() if data_type == DATE
)
NUMBER_COLUMNS = tuple(
    name for name, data_type in FILING_TYPES.items() if data_type == NUMBER
)

CELL_TYPES = dict.fromkeys(FILING_TYPES, TEXT)
ORIGIN_TYPES = {"row_id": ID, "release_id": ID}
STORED_TYPES = {**FILING_TYPES, "source_tag": TEXT}
CLEAN_TYPES = {**STORED_TYPES, **HELPER_TYPES}

CALENDAR = "Calendar Year"
FISCAL = "Fiscal Year"
YEAR_COLUMNS = {CALENDAR: "received_year", FISCAL: "fiscal_year"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def column_for_header(header: str) -> str:
    """Normalize a file header to a column name, mapping the legacy ``SOURCE`` to ``source_tag``."""
    name = header.strip().lower()
    return "source_tag" if name == "source" else name
