"""Every query with reference SQL returns the same rows as DuckDB over the same tables.

Run over the sf0.001 and sf0.01 tables and over the small tables with nulls, repeated
rows and repeated keys.
"""

import os

import pytest

from pathcredit.plans import catalog
from pathcredit.plans.reference_sql import reference_names, reference_sql
from tests.conftest import assert_same, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, folder, name):
    path = os.path.join(data_root(), folder)
    df = getattr(catalog, name)(spark, path)
    assert_same(df, duck(path), reference_sql(name))
