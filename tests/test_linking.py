"""Tests for entity resolution, job title families, competitor similarity and location PageRank.

Company names and FEINs are synthetic test data.
"""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, filings, tuples
from visadocket.analytics.identities import EMPLOYER_FIELDS, employer_identities
from visadocket.analytics.job_families import assign_title_families
from visadocket.plans import cleaning, employers, market
from visadocket.sources.tables import load_filings

ACME = {
    "original": ("Acme Rocket Skates, Inc.", "12-0000001", "11111", "336415"),
    "again": ("ACME ROCKET SKATES, INC.", "120000001", "11111-2222", "33"),
    "renamed": ("Coyote Supply LLC", "12-0000001", "11111", None),
    "moved": ("Coyote Supply", "12-0000001", "99999", "336415"),
    "new number": ("Coyote Supply Co.", "12-0000002", "99999", None),
    "typo": ("Acme Rocekt Skates Inc", None, "11111", "336415"),
    "trade name": ("Mesa Holdings d/b/a Acme Rocket Skates", None, "11111", None),
    "name only": ("acme rocket skates", None, None, None),
    "number only": (None, "12-0000002", None, None),
}
OTHER_EMPLOYERS = {
    "namesake": ("Acme Rocket Skates", "34-0000009", "55555", "336415"),
    "neighbour": ("Birdseed Depot", "34-0000008", "11111", "336415"),
    "mistyped number": ("Desert Paving", "12-0000001", "77777", "237310"),
    "filler number": ("Anvil Works", "00-0000000", "11111", None),
    "same filler": ("Tunnel Paint", "00-0000000", "11111", None),
}


def collect_identities(spark, employers_by_case):
    rows = [
        dict(
            zip(EMPLOYER_FIELDS, fields),
            case_number=case,
            received_date=datetime(2020, 1, day),
        )
        for day, (case, fields) in enumerate(employers_by_case.items(), 1)
    ]
    return {
        row.case_number: row
        for row in employer_identities(filings(spark, rows)).collect()
    }


def test_entity_resolution_requires_two_matching_fields_and_ids_are_stable(spark):
    resolved = collect_identities(
        spark, ACME | OTHER_EMPLOYERS | {"unknown": (" ", None, "11111", "336415")}
    )
    assert resolved.pop("unknown").employer_id is None
    cases_by_employer = defaultdict(set)
    for case, row in resolved.items():
        cases_by_employer[row.employer_id].add(case)
    assert cases_by_employer.pop(resolved["original"].employer_id) == set(ACME)
    assert len(cases_by_employer) == len(OTHER_EMPLOYERS)
    assert resolved["moved"].employer_label == "ACME ROCKET SKATES, INC."

    initial_identities = collect_identities(spark, {"original": ACME["original"]})
    assert initial_identities["original"].employer_id == resolved["moved"].employer_id


def test_fuzzy_match_depends_on_supporting_fields_not_name_length(spark):
    fein_by_name = {"Zyx": "12-0000001", "Zxy": None, "Zyw": "34-0000002"}
    resolved = collect_identities(
        spark, {n: (n, fein, "11111", "336415") for n, fein in fein_by_name.items()}
    )
    ids = {name: row.employer_id for name, row in resolved.items()}
    assert ids["Zyx"] != ids["Zyw"]
    assert ids["Zxy"] in (ids["Zyx"], ids["Zyw"])


def test_late_arriving_row_does_not_change_employer_id(spark, tmp_path):
    def resolve_ids(*variants, registry=None):
        rows = [
            dict(
                employer_name=name,
                employer_fein="12-0000001",
                received_date=datetime(2020, month, 1),
            )
            for name, month in variants
        ]
        df = filings(spark, rows)
        if not registry:
            df = df.selectExpr(
                "*", "IF(employer_name = 'Acme Inc', 9, 10) AS release_id"
            )
        return set(tuples(employer_identities(df, registry=registry), "employer_id"))

    first, late = ("Acme Inc", 3), ("ACME INC", 2)
    registry = str(tmp_path)
    assert (
        resolve_ids(first, registry=registry)
        == resolve_ids(late, registry=registry)
        == resolve_ids(first, late)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_every_case_is_resolved_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    resolved_df = employers.resolve_employer_identities(spark, data_dir)
    merged_df = cleaning.upsert_releases(spark, data_dir)
    columns = ("case_number", *EMPLOYER_FIELDS)
    assert tuples(resolved_df, *columns) == tuples(merged_df, *columns)
    assert resolved_df.where(
        "employer_id IS NULL AND employer_name RLIKE '[a-z]{5}'"
    ).isEmpty()


def test_assign_title_families(spark):
    qa_title = "SOFTWARE QUALITY ASSURANCE TEST ENGINEER"
    expected_families = {
        "Software Engineer": "SOFTWARE ENGINEER",
        "Sr. Software Engr II, Payments [Req 17]": "SOFTWARE ENGINEER",
        "Payments - Lead SWE (Remote)": "SOFTWARE ENGINEER",
        "much else " * 400 + "software engineer wanted": "SOFTWARE ENGINEER",
        "Junior Software Engineer": "SOFTWARE ENGINEER",
        "Associate Software Engineer Level 3": "SOFTWARE ENGINEER",
        "Senior Research Associate": "RESEARCH ASSOCIATE",
        "Senior Associate": "ASSOCIATE",
        "C++ Dev / Tools": "C++ DEVELOPER",
        "???": "???",
        "Senior, Data Wrangler": "DATA WRANGLER",
        "Sr/Data Wrangler": "DATA WRANGLER",
        "Chief of Staff": "CHIEF OF STAFF",
        **{
            f"Lead Generation Specialist {n}": "LEAD GENERATION SPECIALIST"
            for n in "123"
        },
        **{
            f"{prefix} {qa_title}": qa_title
            for prefix in ("Senior", "Junior", "Staff", "Payments")
        },
    }
    rows = [{"job_title": title} for title in [*expected_families, None, " "]]
    result_df = assign_title_families(filings(spark, rows))
    assert dict(tuples(result_df, "job_title_norm", "family")) == {
        title.upper(): family for title, family in expected_families.items()
    }
    assert result_df.where("family_filings = 6 AND family_titles = 6").count() == 6


def test_title_families_reduce_cardinality_without_mixing_occupations(
    spark, sample_dir
):
    families_df = market.job_title_families(spark, sample_dir)
    df = load_filings(spark, sample_dir).where("job_title_norm != ''")
    joined = df.join(families_df, "job_title_norm").select(
        "job_title_norm", "family", "soc_code"
    )
    joined = joined.toPandas()
    assert len(joined) == df.count()
    assert joined.family.nunique() < joined.job_title_norm.nunique() / 4
    soc_counts = pd.crosstab(joined.family, joined.soc_code)
    assert soc_counts.max(axis=1).sum() / soc_counts.values.sum() > 0.75


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_competitors_approximate_exact_nearest_neighbours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = load_filings(spark, data_dir).where("employer_name_norm != ''")
    df = (
        df.select("employer_name_norm", "soc_code", "worksite_state")
        .dropna()
        .toPandas()
    )
    profiles = pd.crosstab(df.employer_name_norm, [df.soc_code, df.worksite_state])
    profiles = profiles[profiles.sum(axis=1) >= 20]
    unit_vectors = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))

    competitors = tuples(employers.competing_employers(spark, data_dir))
    assert_same_rows(
        competitors, [(a, b, similarities.at[a, b]) for a, b, _ in competitors]
    )
    assert len(competitors) <= 5 * len(unit_vectors)
    assert (
        sum(row[2] for row in competitors)
        >= 0.9 * np.sort(similarities.values)[:, -5:].sum()
    )


def test_location_pagerank_converges_to_fixed_point(spark, tiny_dir):
    def normalize_place(city, state):
        parts = [" ".join((part or "").split()).upper() for part in (city, state)]
        return ", ".join(parts) if all(parts) else None

    edges = [
        (
            normalize_place(row.employer_city, row.employer_state),
            normalize_place(row.worksite_city, row.worksite_state),
        )
        for row in load_filings(spark, tiny_dir).collect()
    ]
    edges = [(src, dst) for src, dst in edges if src and dst and src != dst]
    nodes = {
        row.place: row for row in market.location_flow_rank(spark, tiny_dir).collect()
    }
    assert nodes.keys() == {endpoint for edge in edges for endpoint in edge}
    dangling_mass = sum(row.score for row in nodes.values() if not row.outbound)
    for place, row in nodes.items():
        sources = [nodes[src] for src, dst in edges if dst == place]
        inflow = sum(source.score / source.outbound for source in sources)
        assert (row.inbound, row.outbound) == (
            len(sources),
            sum(src == place for src, _ in edges),
        )
        assert row.score == pytest.approx(
            0.85 * inflow + (0.15 + 0.85 * dangling_mass) / len(nodes)
        )


@pytest.mark.parametrize(
    "query",
    [
        employers.competing_employers,
        employers.resolve_employer_identities,
        market.job_title_families,
        market.location_flow_rank,
    ],
)
def test_empty_input_returns_no_links(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
