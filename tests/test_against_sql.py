"""Every query that has a DuckDB statement returns the same rows as that statement,
on the small tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from chainsift import queries as Q
from chainsift.oracles import all_oracles
from tests.rowcheck import assert_same_rows

STATEMENTS = all_oracles()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_statement(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(Q, name)(spark, data_dir)
    assert_same_rows(df, STATEMENTS[name], data_dir)
