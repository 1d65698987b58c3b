"""Queries return the same rows as DuckDB running their reference SQL.

Reports and model checks are stated over the models, which Spark stores first;
the models themselves are tested on small hand-built rows.
"""

import pytest

from billwise import jobs
from billwise.plans import BillingModels, reference_sql
from billwise.plans.models import MODEL_NAMES
from billwise.sources.raw import read_raw_tables
from billwise.testing import diff_rows

from conftest import data_root, duck_for

FOLDERS = ["sf0.001", "odd"]
RAW_SQL = reference_sql.all_reference_sql()
MODEL_SQL = reference_sql.model_reference_sql()


def compare(spark, con, name, sql, folder):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, str(data_root() / folder)).collect()]
    problem = diff_rows(rows, con.execute(sql).fetchall())
    assert not problem, f"{name} on {folder}: {problem}"


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", RAW_SQL)
def test_matches_sql_over_raw_tables(spark, duck_cache, name, folder):
    compare(spark, duck_cache(str(data_root() / folder)), name, RAW_SQL[name], folder)


@pytest.fixture(scope="module", params=FOLDERS)
def stored_models(request, spark, tmp_root):
    folder = request.param
    con = duck_for(str(data_root() / folder))
    models = BillingModels(read_raw_tables(spark, str(data_root() / folder))).materialized(
        path_of=lambda name: f"{tmp_root}/models-{folder}/{name}"
    )
    for name in (*MODEL_NAMES, "subscription_months"):
        path = f"{tmp_root}/views-{folder}/{name}"
        getattr(models, name).write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return folder, con


@pytest.mark.parametrize("name", MODEL_SQL)
def test_matches_sql_over_models(spark, stored_models, name):
    folder, con = stored_models
    compare(spark, con, name, MODEL_SQL[name], folder)
