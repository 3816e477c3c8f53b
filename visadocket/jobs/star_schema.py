"""Star schema for BI tools: a filing fact table with employer, occupation and place dimensions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visadocket.functions.text import normalize_text
from visadocket.jobs.incremental import find_merge_candidates
from visadocket.operators.conform import add_helper_columns
from visadocket.operators.enrich import add_annual_wage
from visadocket.operators.joins import Lookup
from visadocket.operators.versions import KEY_TYPES, changes_from_cells
from visadocket.schema import DATE, ID, NUMBER, TEXT, YEAR
from visadocket.sources.keyed_table import KeyedTable
from visadocket.workspace import materialize

# Natural key columns of each dimension.
DIMENSIONS = {
    "employer": ("employer_name_norm",),
    "occupation": ("soc_code", "soc_title_norm"),
    "place": ("city_norm", "state_norm"),
}

# Maps each foreign key to its dimension and the filing columns that hold the natural key.
FOREIGN_KEYS = {
    "employer_key": ("employer", ("employer_name_norm",)),
    "occupation_key": ("occupation", ("soc_code", "soc_title_norm")),
    "employer_place_key": ("place", ("employer_city_norm", "employer_state_norm")),
    "worksite_place_key": ("place", ("worksite_city_norm", "worksite_state_norm")),
}

MEASURE_TYPES = {
    "case_status": TEXT,
    "primary_date": DATE,
    "fiscal_year": YEAR,
    "total_worker_positions": NUMBER,
    "wage_annual_from": NUMBER,
}

_MEMBER_COLUMNS = [name for _, columns in FOREIGN_KEYS.values() for name in columns]


class StarSchema:
    """A fact table and three dimension tables, stored as keyed tables in one directory.

    Dimensions are append-only and their surrogate keys never change. Each load commits new
    dimension members before the facts, which preserves referential integrity for readers. Rerun
    an interrupted load to complete it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        fact_types = {**KEY_TYPES, **dict.fromkeys(FOREIGN_KEYS, ID), **MEASURE_TYPES}
        self.facts = KeyedTable(spark, f"{folder}/filing", fact_types, ["case_number"])
        self.dimensions = {
            name: KeyedTable(
                spark,
                f"{folder}/{name}",
                {"key": ID, **dict.fromkeys(columns, TEXT)},
                columns,
            )
            for name, columns in DIMENSIONS.items()
        }

    def start_from(self, stored_filings: DataFrame) -> None:
        """Initialize from a table with one row per case, unless the fact table has commits."""
        if not self.facts.commits():
            self._load(stored_filings.withColumn("merge_action", F.lit("inserted")))

    def merge(self, release_rows: DataFrame) -> None:
        """Upsert cases, ignoring incoming versions that are older than the stored ones."""
        changes = changes_from_cells(
            release_rows, find_merge_candidates(self.facts, release_rows)
        )
        self._load(changes.filter(F.col("merge_action") != "ignored"))

    def flattened(self) -> DataFrame:
        """Return the denormalized facts, with their foreign keys and dimension attributes."""
        facts = self.facts.read()
        for foreign_key in FOREIGN_KEYS:
            facts = Lookup(self._members(foreign_key)).join(facts, [foreign_key])
        return facts.select(
            "case_number", *FOREIGN_KEYS, *_MEMBER_COLUMNS, *MEASURE_TYPES
        )

    def check_keys(self) -> None:
        """Raise a ``RuntimeError`` unless every foreign key matches exactly one dimension row."""
        fact_keys = self.facts.read().unpivot([], list(FOREIGN_KEYS), "column", "key")
        dim_keys = (
            self._members(key).select(F.lit(key), key, F.lit(1)) for key in FOREIGN_KEYS
        )
        violation = (
            reduce(DataFrame.union, dim_keys, fact_keys.withColumn("members", F.lit(0)))
            .groupBy("column", "key")
            .agg(F.sum("members").alias("members"))
            .filter(F.col("members") != 1)
            .first()
        )
        if violation:
            raise RuntimeError(
                f"{violation.column} {violation.key} finds {violation.members} members"
            )

    def _load(self, filings: DataFrame) -> None:
        raw_cols = (
            name.removesuffix("_norm")
            for name in _MEMBER_COLUMNS
            if name.endswith("_norm")
        )
        enriched = add_annual_wage(add_helper_columns(filings)).withColumns(
            {f"{name}_norm": normalize_text(name) for name in raw_cols}
        )
        columns = (*KEY_TYPES, *MEASURE_TYPES, *_MEMBER_COLUMNS, "merge_action")
        facts = materialize(enriched.select(*columns), "facts")
        for dimension in DIMENSIONS:
            self._add_members(dimension, facts)
        for foreign_key, (_, columns) in FOREIGN_KEYS.items():
            # Join on a struct: unlike plain columns, its fields are compared null-safely.
            natural_key = F.struct(*columns).alias("member")
            lookup = Lookup(self._members(foreign_key).select(foreign_key, natural_key))
            facts = lookup.join(
                facts.select("*", natural_key), ["member"], "left"
            ).drop("member")
        self.facts.commit(self.facts.next_commit(), facts)

    def _add_members(self, dimension: str, facts: DataFrame) -> None:
        table = self.dimensions[dimension]
        columns = DIMENSIONS[dimension]
        references = (
            facts.select(*cols)
            for dim, cols in FOREIGN_KEYS.values()
            if dim == dimension
        )
        natural_key = F.struct(*columns).alias("member")
        incoming = (
            reduce(DataFrame.union, references)
            .toDF(*columns)
            .distinct()
            .select(natural_key)
        )
        max_key = table.read().agg(F.zeroifnull(F.max("key"))).scalar()
        new_members = incoming.join(
            table.read().select(natural_key), "member", "left_anti"
        ).select(
            (max_key + 1 + F.monotonically_increasing_id()).alias("key"),
            "member.*",
            F.lit("inserted").alias("merge_action"),
        )
        table.commit(table.next_commit(), new_members)

    def _members(self, foreign_key: str) -> DataFrame:
        """Read the dimension that ``foreign_key`` references, using the filing's column names."""
        dimension, columns = FOREIGN_KEYS[foreign_key]
        return self.dimensions[dimension].read().toDF(foreign_key, *columns)
