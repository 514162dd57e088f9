"""Each query with a SQL statement of its result gives the same rows as DuckDB running that SQL."""

import os

import pytest

from relweave.plans import authors, hr, incidents, media, reports, strikes
from tests.compare import assert_same

MODULES = [media, hr, strikes, incidents, authors, reports]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and hasattr(m, name[:-4].lower() + "_job")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, scale, module, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = getattr(module, name.upper() + "_SQL")
    df = getattr(module, name + "_job")(spark, base)
    last = sql.strip().splitlines()[-1]
    rows = assert_same(df, base, sql, ordered="ORDER BY" in last and "LIMIT" not in last)
    assert rows >= 0


def test_cases_found():
    assert len(CASES) >= 35
