"""Each job against its reference SQL over the smallest scale and the odd tables."""

import os

import pytest

from starload import jobs
from starload.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, rows_of_duck, rows_of_spark


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = rows_of_duck(duck(folder), REFERENCE_SQL[name])
    assert df.columns == cols
    only_spark, only_sql = diff(rows_of_spark(df), expected)
    assert not only_spark and not only_sql, (only_spark[:5], only_sql[:5])
