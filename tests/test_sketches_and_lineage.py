"""Jobs without an exact SQL statement: sketch accuracy against exact answers, and lineage
against the columns each catalog transformation reads."""

import math

import duckdb
import pytest

from featherlake.jobs import catalog, offline

from conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_entities_estimate_is_close(spark, tables):
    folder = data_dir(tables)
    exact = dict(((f, d), n) for f, d, n in duckdb.sql(
        f"SELECT feature_name, date, count(DISTINCT entity_id) FROM "
        f"read_parquet('{folder}/feature_history.parquet') WHERE feature_name IS NOT NULL "
        f"GROUP BY ALL").fetchall())
    got = {(r["feature_name"], r["date"]): r["entities_approx"]
           for r in offline.approx_entities_per_feature_day(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = []
    for key, n in exact.items():
        err = abs(got[key] - n) / n if n else float(got[key] != 0)
        assert err <= 0.10, (key, n, got[key])
        errors.append(err)
    assert sum(errors) / len(errors) <= 0.03


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_freshness_percentiles_are_near_exact_ranks(spark, tables):
    folder = data_dir(tables)
    groups = {}
    for name, value in duckdb.sql(
            f"SELECT feature_name, freshness_seconds FROM read_parquet('{folder}/retrieval_log.parquet') "
            f"WHERE source = 'online' AND freshness_seconds IS NOT NULL").fetchall():
        groups.setdefault(name, []).append(value)
    rows = {r["feature_name"]: r for r in catalog.freshness_percentiles(spark, folder).collect()}
    assert set(rows) == set(groups)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        row = rows[name]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            got = row[col]
            assert got in values
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (name, q)


EXPECTED_LINEAGE = {  # catalog feature -> column its transformation reads
    "tenure_months": "tenure", "customer_gender": "gender", "has_fiber_optic": "InternetService",
    "uses_phone_service": "PhoneService", "monthly_charges": "MonthlyCharges",
    "total_charges": "TotalCharges", "is_churned": "Churn", "numeric_age": "age",
    "income_k": "income", "is_premium": "plan_type", "senior_citizen": "SeniorCitizen",
    "contract_type": "Contract",
}


def test_lineage_finds_each_transformation_column(spark, work_dir):
    rows = catalog.feature_lineage(spark, data_dir("sf0.01"), lineage_root=work_dir).collect()
    got = {r["feature_name"]: r["upstream_column"] for r in rows}
    assert got == EXPECTED_LINEAGE
    assert len(rows) == len(EXPECTED_LINEAGE)
    tables = {r["feature_name"]: r["upstream_table"] for r in rows}
    assert tables["numeric_age"] == "profile_extracts"
    assert tables["tenure_months"] == "churn_extracts"


def test_lineage_of_multi_column_and_bad_transformations(spark):
    from featherlake.operators.catalog import lineage
    table = spark.createDataFrame([], "a int, b int, Cc string")
    rows = [
        {"id": 1, "name": "sum_ab", "transformation": "a + b", "source_table": "t"},
        {"id": 2, "name": "sel", "transformation": "select upper(cC) from t", "source_table": "t"},
        {"id": 3, "name": "bad", "transformation": "a +", "source_table": "t"},
        {"id": 4, "name": "none", "transformation": None, "source_table": "t"},
        {"id": 5, "name": "other", "transformation": "a", "source_table": "missing"},
        {"id": 6, "name": "stmt", "transformation": "DELETE FROM t", "source_table": "t"},
    ]
    got = sorted((r["feature_name"], r["upstream_column"])
                 for r in lineage(spark, rows, {"t": table}).collect())
    assert got == [("sel", "Cc"), ("sum_ab", "a"), ("sum_ab", "b")]
