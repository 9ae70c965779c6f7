"""The heaviest-shapes ranking with a small cap, so that the remainder fold is exercised."""

import pytest

import oracle
from estatelens.operators import sql as reference_sql
from estatelens.operators import workload
from estatelens.plans.context import JobContext


@pytest.mark.parametrize("kept", [1, 25, 200])
def test_remainder_fold_matches_ranked_form(spark, mid_root, kept):
    ctx = JobContext.open(spark, mid_root)
    stm = ctx.statements(["query_parameterized_hash", "query_parameterized_hash_version", "query_type",
                          "warehouse_name", "start_time", "total_elapsed_time", "bytes_scanned",
                          "is_client_generated_statement"])
    df = workload.query_shapes(stm, ctx.params, kept=kept)
    sql = reference_sql.load("query_shapes").replace("rk <= 5000", f"rk <= {kept}").replace("rk > 5000", f"rk > {kept}")
    problems = oracle.diff(df, oracle.duck(mid_root), sql)
    assert not problems, "\n".join(problems)
    assert df.filter("shape_key = '(remainder)'").count() > 0
