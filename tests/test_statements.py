"""Test that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import pytest

from homeward.queries.index import QUERIES
from homeward.queries.statements import SqlStatementRegistry
from tests.support import assert_matches_sql, connect_duckdb, get_physical_plan

STATEMENTS = SqlStatementRegistry()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]

# Expressions that skew the sample tables: a hot key covers about a third of the rows, and nulls are frequent.
SKEW_EXPRESSIONS = {
    "shelter_stays": """
        if(record_no % 3 = 0, 'A0', animal_id) AS animal_id,
        CASE record_no % 6 WHEN 0 THEN NULL WHEN 1 THEN 'orl&pim' WHEN 2 THEN 'ORL&PIM ' ELSE breed END AS breed,
        if(record_no % 6 = 0, '2019-01-01 00:00:00', intake_datetime) AS intake_datetime,
        if(record_no % 7 = 0, NULL, outcome_datetime) AS outcome_datetime,
        if(record_no % 14 = 0, NULL, outcome_type) AS outcome_type,
        if(record_no % 3 = 0, 5, if(record_no % 50 = 1, 'inf'::DOUBLE, time_in_shelter_days))
            AS time_in_shelter_days""",
    "stay_updates": "if(change_id % 3 = 0, 1002, record_no) AS record_no",
    "affiliate_stays": "if(batch_id % 3 = 0, 0, batch_id) AS batch_id",
    "forecast_log": "if(forecast_id % 3 = 0, NULL, model_version) AS model_version",
    "intake_forms": "if(form_id % 3 = 0, 'Griffin', selected_breed) AS selected_breed",
    "scoring_requests": "if(request_id % 3 = 0, NULL, request_json) AS request_json",
    "export_files": "if(file_id % 8 = 0, repeat(csv_text, 40), csv_text) AS csv_text",
    "breed_rewrites": "-rule_no AS rule_no",
    "breed_keywords": "-rule_no AS rule_no",
}


@pytest.fixture(scope="module")
def skewed_tables(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("skewed")
    connection = connect_duckdb(data_root / "sf0.001")
    for name, replacements in SKEW_EXPRESSIONS.items():
        connection.sql(f"SELECT * REPLACE ({replacements}) FROM {name}").write_parquet(
            str(output_dir / f"{name}.parquet")
        )
    return output_dir


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    result_df = QUERIES[name](spark, str(data_dir))
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_skewed_tables_with_large_data_plans(
    spark, skewed_tables, large_data_plans, name
):
    assert_matches_sql(
        QUERIES[name](spark, str(skewed_tables)), STATEMENTS[name], skewed_tables
    )
