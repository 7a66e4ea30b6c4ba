"""Jobs against their DuckDB statements on the sf0.01 and odd tables."""

import pytest

from tessera.plans import countries, delivered, elections, inventory, quiz, tweets, unemployment, wages
from tests.oracle import assert_same, duck_rows

CASES = [(m, n) for m in (unemployment, quiz, wages, elections, tweets, inventory,
                                   countries, delivered) for n in sorted(m.ORACLE_SQL)]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, module, name, folder):
    data_dir = f"{data_root}/{folder}"
    actual = [tuple(r) for r in getattr(module, name)(spark, data_dir).collect()]
    assert_same(actual, duck_rows(data_dir, module.ORACLE_SQL[name]))
