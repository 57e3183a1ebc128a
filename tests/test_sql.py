"""Queries against their SQL statements, run by DuckDB over the same parquet tables."""

import math
import os

import duckdb
import pytest

from uptake.plans import audits, profile, salary

TABLES = ("campaign_contacts", "mortgage_holders")

CASES = [
    ("town_value_counts", audits.town_value_counts, audits.TOWN_VALUE_COUNTS_SQL),
    ("top_towns", audits.top_towns, audits.TOP_TOWNS_SQL),
    ("name_combination_counts", audits.name_combination_counts, audits.NAME_COMBINATION_COUNTS_SQL),
    ("participant_multiplicity", audits.participant_multiplicity, audits.PARTICIPANT_MULTIPLICITY_SQL),
    ("top_duplicate_participants", audits.top_duplicate_participants, audits.TOP_DUPLICATE_PARTICIPANTS_SQL),
    ("paye_top_employers", audits.paye_top_employers, audits.PAYE_TOP_EMPLOYERS_SQL),
    ("job_title_top_values", audits.job_title_top_values, audits.JOB_TITLE_TOP_VALUES_SQL),
    ("email_domain_counts", audits.email_domain_counts, audits.EMAIL_DOMAIN_COUNTS_SQL),
    ("class_balance", audits.class_balance, audits.CLASS_BALANCE_SQL),
    ("salary_format_counts", salary.salary_format_counts, salary.SALARY_FORMAT_COUNTS_SQL),
    ("profile_overview", profile.profile_overview, profile.PROFILE_OVERVIEW_SQL),
]


def normalise(rows):
    out = []
    for row in rows:
        values = []
        for v in row:
            if isinstance(v, float):
                v = None if math.isnan(v) else round(v, 9)
            values.append(v)
        out.append(tuple(values))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_sql(spark, folder, name, job, sql):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    expected = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    got = [tuple(r) for r in job(spark, folder).select(*columns).collect()]
    assert normalise(got) == normalise(expected)
