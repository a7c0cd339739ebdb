"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from varejo.catalog import JOBS
from varejo.plans import reference_sql, reference_sql_names

from helpers import duck_over, rows_of, sql_rows


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_sql_small(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    df = JOBS[name](spark, folder)
    cols, expected = sql_rows(duck_over(folder), reference_sql(name))
    assert df.columns == cols
    assert rows_of(df) == expected
