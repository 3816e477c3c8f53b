"""Standardize employer names, codes and job titles for matching. Expects normalized names and titles."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName, as_column
from visadocket.functions.text import empty_to_null

# Legal entity designators in company names.
LEGAL_FORMS = (
    "CO COMPANY CORP CORPORATION INC INCORPORATED LIMITED LLC LLP LP LTD PC PLC PLLC"
)

# Job title words and grades that only indicate seniority.
SENIORITY_WORDS = "JUNIOR SENIOR"
GRADES = "I II III IV V 1 2 3 4 5"

# Words that indicate rank in some titles but are part of the role in others, e.g. 'CHIEF OF STAFF'.
RANK_WORDS = "ASSOCIATE CHIEF LEAD PRINCIPAL STAFF"

# Common job title abbreviations and their expansions.
ABBREVIATIONS = {
    "ADMIN": "ADMINISTRATOR",
    "ARCH": "ARCHITECT",
    "ASSOC": "ASSOCIATE",
    "ASST": "ASSISTANT",
    "COORD": "COORDINATOR",
    "DB": "DATABASE",
    "DBA": "DATABASE ADMINISTRATOR",
    "DEV": "DEVELOPER",
    "DIR": "DIRECTOR",
    "ENG": "ENGINEER",
    "ENGR": "ENGINEER",
    "JR": "JUNIOR",
    "MGR": "MANAGER",
    "PROF": "PROFESSOR",
    "SNR": "SENIOR",
    "SPEC": "SPECIALIST",
    "SR": "SENIOR",
    "SW": "SOFTWARE",
    "SWE": "SOFTWARE ENGINEER",
    "VP": "VICE PRESIDENT",
}

# Separates a legal name from a trade or former name, e.g. 'ACME INC. D/B/A ROADRUNNER'.
_ALIAS_MARKER_PATTERN = r" (?:D/?B/?A|A/?K/?A|F/?K/?A)\b"
# Delimits a team, location or note within a job title.
_TITLE_SEPARATOR_PATTERN = r'[,;:()\[\]"/\\|–—]| - '
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"


def extract_name_aliases(name: ColumnOrName) -> Column:
    """Extract the legal and trade names, stripping entity designators, spaces and punctuation."""
    strip_pattern = (
        rf"\b(?:{_build_regex_alternation(LEGAL_FORMS)})\b|{_NON_ALPHANUMERIC_PATTERN}"
    )
    parts = F.split(F.replace(name, F.lit(".")), _ALIAS_MARKER_PATTERN)
    return F.array_remove(
        F.transform(parts, lambda part: F.regexp_replace(part, strip_pattern, "")), ""
    )


def hash_deletion_variants(text: ColumnOrName) -> Column:
    """Hash the string and each of its single-character deletion variants.

    Two strings share a variant if they differ by one insertion, deletion, substitution or adjacent
    transposition.
    """
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(text, F.lit(""), pos, 1))
    )
    return F.array_distinct(hashes)


def normalize_fein(fein: ColumnOrName) -> Column:
    """Return the nine-digit FEIN, or null if it is malformed or a placeholder like 99-9999999."""
    digits = F.regexp_replace(fein, "[^0-9]", "")
    return empty_to_null(F.regexp_extract(digits, r"\A(?!(\d)\1{8})\d{9}\z", 0))


def extract_zip_code(postal_code: ColumnOrName) -> Column:
    """Extract the five-digit ZIP code without any ZIP+4 suffix, or null if there is no match."""
    return empty_to_null(F.regexp_extract(postal_code, r"\A\s*(\d{5})", 1))


def parse_naics_code(naics_code: ColumnOrName) -> Column:
    """Return the six-digit NAICS code, or null if it is truncated or malformed."""
    return empty_to_null(F.regexp_extract(naics_code, r"\A\s*(\d{6})\s*\z", 1))


def extract_naics_sector(naics_code: ColumnOrName) -> Column:
    """Extract the two-digit sector prefix of a NAICS code, or null if there is no match."""
    return empty_to_null(F.regexp_extract(naics_code, r"\A\d\d", 0))


def is_occupation_code(soc_code: ColumnOrName) -> Column:
    """Check whether the value is a complete SOC occupation code, such as '15-1211.00'."""
    return as_column(soc_code).rlike(r"\A\d\d-\d{4}\.\d\d\z")


def split_job_title(title: ColumnOrName) -> Column:
    """Split a job title, expanding abbreviations and removing seniority, grades and punctuation.

    Parts containing only seniority or rank words are dropped unless the title has no other parts.
    """
    abbreviation_map = F.create_map(
        *map(F.lit, chain.from_iterable(ABBREVIATIONS.items()))
    )
    seniority_pattern = rf"\A(?:(?:{_build_regex_alternation(SENIORITY_WORDS)}) )++"
    grade_pattern = (
        rf"(?:\A| )(?:(?:LEVEL|TIER) )?(?:{_build_regex_alternation(GRADES)})\z"
    )

    def normalize_part(part: Column) -> Column:
        words = F.regexp_extract_all(part, F.lit(r"[\p{L}\p{N}+#]+"), 0)
        expanded = F.transform(
            words,
            lambda word: F.coalesce(F.try_element_at(abbreviation_map, word), word),
        )
        return F.regexp_replace(
            F.regexp_replace(F.array_join(expanded, " "), grade_pattern, ""),
            seniority_pattern,
            "",
        )

    def drop_rank_only_parts(parts: Column) -> Column:
        role_parts = F.filter(
            parts, lambda part: strip_rank_prefix(F.concat(part, F.lit(" "))) != ""
        )
        return F.when(F.size(role_parts) > 0, role_parts).otherwise(parts)

    parts = F.array_remove(
        F.transform(F.split(title, _TITLE_SEPARATOR_PATTERN), normalize_part), ""
    )
    # Wrap the parts in a single-element array so they are evaluated once, not at every reference.
    return F.transform(F.array(parts), drop_rank_only_parts)[0]


def strip_rank_prefix(title_part: ColumnOrName) -> Column:
    """Remove leading seniority and rank words from a job title part."""
    return F.regexp_replace(
        title_part,
        rf"\A(?:(?:{_build_regex_alternation(f'{SENIORITY_WORDS} {RANK_WORDS}')}) )++",
        "",
    )


def _build_regex_alternation(words: str) -> str:
    return "|".join(words.split())
