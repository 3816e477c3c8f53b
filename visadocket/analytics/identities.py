"""Entity resolution to identify filings from the same employer.

No single field is reliable: names are misspelled or changed, and FEINs (federal tax IDs) are
mistyped or shared. Filings are deduplicated into distinct employer records, and two records are
linked when they match on two independent fields:

* FEIN and postal code, which handles a name change;
* legal or trade name and FEIN, which handles an address change;
* legal or trade name and postal code, which handles a new or missing FEIN.

Weaker matches link a record to only one other record, so they never merge two employers. A record
without a FEIN links to one with the same postal code and industry whose name is within one typo.
A record with only a name or only a FEIN links to the most frequent record with that value. Each
connected component of the resulting graph is one employer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions import names
from visadocket.functions.columns import ColumnOrName, all_not_null
from visadocket.functions.measures import filing_count, filing_total
from visadocket.functions.periods import date_label, filing_date
from visadocket.functions.text import empty_to_null, normalize_text
from visadocket.operators.components import connected_components, link_by_shared_key
from visadocket.operators.joins import Lookup
from visadocket.operators.ranking import first_per_group
from visadocket.operators.versions import RELEASE_ORDER
from visadocket.schema import ID, TEXT
from visadocket.sources.keyed_table import KeyedTable
from visadocket.workspace import materialize

EMPLOYER_FIELDS = (
    "employer_name",
    "employer_fein",
    "employer_postal_code",
    "naics_code",
)


def employer_identities(
    filings: DataFrame, evidence: DataFrame | None = None, registry: str | None = None
) -> DataFrame:
    """Add ``employer_id`` and ``employer_label`` (the most frequent name) to ``filings``.

    The ID comes from the employer's first-seen record, ordered by run, then by release and row if
    available, and finally by date. IDs therefore stay stable as new rows arrive, regardless of their
    dates, unless those rows merge two employers. The ID is null if both name and FEIN are missing.

    Args:
        filings: The typed filings to label.
        evidence: Optional superset of ``filings`` to match on, e.g. including superseded versions.
        registry: Optional directory that persists employer records and their arrival order across
            runs, so IDs stay stable even after their source rows are removed.
    """
    raw_records = _aggregate_employer_records(filings if evidence is None else evidence)
    records = _normalize_employer_records(
        _update_registry(raw_records, registry) if registry else raw_records
    )
    edges = link_by_shared_key(_build_match_keys(records), "node", "match_key")
    components = connected_components(edges.union(_link_partial_records(records)))
    cluster_members = records.join(components, "node", "left").withColumn(
        "root", F.nvl("root", "node")
    )
    identities = Lookup(_label_clusters(cluster_members)).join(
        cluster_members, ["root"]
    )
    keyed_filings = filings.withColumn("description", _hash_employer_fields())
    return (
        Lookup(identities.select("description", "employer_id", "employer_label"))
        .join(keyed_filings, ["description"], "left")
        .drop("description")
    )


def _hash_employer_fields() -> Column:
    return F.md5(F.to_json(F.array(*EMPLOYER_FIELDS)))


def _aggregate_employer_records(filings: DataFrame) -> DataFrame:
    """Return distinct employer records with a filing count and a sortable ``arrival`` string."""
    padded_sort_keys = (
        F.lpad(F.coalesce(F.col(name).cast(TEXT), F.lit("")), 20, " ")
        for name in RELEASE_ORDER
        if name in filings.columns
    )
    date_key = F.coalesce(date_label(filing_date()), F.lit("undated"))
    return filings.groupBy(*EMPLOYER_FIELDS).agg(
        filing_count(),
        F.lit(0).cast(ID).alias("run"),
        F.min(F.concat(*padded_sort_keys, date_key)).alias("arrival"),
    )


def _update_registry(records: DataFrame, registry_path: str) -> DataFrame:
    """Insert new employer records into the registry and return all registered records."""
    column_types = {
        **dict.fromkeys(["description", *EMPLOYER_FIELDS, "arrival"], TEXT),
        "run": ID,
    }
    table = KeyedTable(
        records.sparkSession, registry_path, column_types, ["description"]
    )
    batch = materialize(
        records.withColumn("description", _hash_employer_fields()), "sightings"
    )
    run_id = table.next_commit()
    new_records = batch.join(table.read(), "description", "left_anti")
    audit_columns = {"run": F.lit(run_id).cast(ID), "merge_action": F.lit("inserted")}
    table.commit(run_id, new_records.withColumns(audit_columns))
    with_counts = table.read().join(
        batch.select("description", "filings"), "description", "left"
    )
    return with_counts.fillna({"filings": 0})


def _normalize_employer_records(records: DataFrame) -> DataFrame:
    """Normalize employer fields, materializing the result to keep ``node`` IDs stable."""
    normalized = records.withColumn("name", normalize_text("employer_name")).select(
        F.monotonically_increasing_id().alias("node"),
        _hash_employer_fields().alias("description"),
        "filings",
        "run",
        "arrival",
        "name",
        names.extract_name_aliases("name").alias("aliases"),
        names.normalize_fein("employer_fein").alias("tax_number"),
        names.extract_zip_code("employer_postal_code").alias("area"),
        names.parse_naics_code("naics_code").alias("industry"),
    )
    has_name_or_fein = (F.size("aliases") > 0) | all_not_null("tax_number")
    return materialize(normalized, "descriptions").filter(has_name_or_fein)


def _build_composite_key(prefix: str, *fields: ColumnOrName) -> Column:
    """Concatenate ``prefix`` and ``fields`` into a key that is null if any field is null."""
    return F.when(all_not_null(*fields), F.concat_ws(" ", F.lit(prefix), *fields))


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Emit a match key for each field combination that is sufficient to link two records."""
    keys = F.concat(
        F.array(_build_composite_key("tax", "tax_number", "area")),
        F.transform(
            "aliases", lambda alias: _build_composite_key("name", alias, "tax_number")
        ),
        F.transform(
            "aliases", lambda alias: _build_composite_key("name", alias, "area")
        ),
    )
    return records.select("node", F.explode(keys).alias("match_key"))


def _link_partial_records(records: DataFrame) -> DataFrame:
    """Return an edge from each incomplete record to the best candidate sharing a blocking key.

    Only records without a FEIN look for a fuzzy name match, because a matching FEIN and postal
    code would already have produced a link.
    """
    legal_name = F.get("aliases", 0)
    has_fein = all_not_null("tax_number")
    is_sparse = F.isnull("area") & ~(all_not_null(legal_name) & has_fein)
    single_field_keys = F.array(
        _build_composite_key("name", legal_name),
        _build_composite_key("tax", "tax_number"),
    )
    fuzzy_keys = F.transform(
        names.hash_deletion_variants(legal_name),
        lambda variant: _build_composite_key("typo", variant, "area", "industry"),
    )

    def explode_blocking_keys(keys: Column, needs_match: Column) -> DataFrame:
        rank = F.struct(needs_match.alias("seeks"), -F.col("filings"), "description")
        candidate = F.struct(rank.alias("rank"), "node").alias("offer")
        return records.select(F.explode(F.array_compact(keys)).alias("clue"), candidate)

    candidates = explode_blocking_keys(single_field_keys, is_sparse).union(
        explode_blocking_keys(fuzzy_keys, ~has_fein)
    )
    best_per_key = (
        candidates.groupBy("clue")
        .agg(F.min("offer").alias("best"), F.max("offer").alias("worst"))
        .filter(F.col("worst.rank.seeks") & (F.col("best") != F.col("worst")))
        .drop("worst")
    )
    matches = Lookup(best_per_key).join(candidates.filter("offer.rank.seeks"), ["clue"])
    best_matches = first_per_group(matches, ["offer.node"], ["best"])
    return best_matches.select(
        F.col("offer.node").alias("a"), F.col("best.node").alias("b")
    )


def _label_clusters(cluster_members: DataFrame) -> DataFrame:
    """Return the employer ID and label for each cluster, keyed by ``root``."""
    arrival_order = F.struct("run", "arrival", "description")
    label_order = F.struct(F.col("name") == "", -F.col("filings"), "name")
    return (
        cluster_members.groupBy("root", "name")
        .agg(filing_total(), F.min(arrival_order).alias("age"))
        .groupBy("root")
        .agg(
            F.min("age")["description"].alias("employer_id"),
            F.min_by(empty_to_null("name"), label_order).alias("employer_label"),
        )
    )
