"""Sale voids and edits against a one-record-at-a-time simulation."""

import pytest

from lotwise.plans import sale_change_jobs as J
from tests import change_reference as R
from tests.compare import assert_same_rows

CASES = [
    (J.void_sales, R.void_sales),
    (J.edit_sales, R.edit_sales),
    (J.apply_sale_changes, R.apply_sale_changes),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,ref", CASES, ids=[c[0].__name__ for c in CASES])
def test_sale_changes_match_simulation(spark, request, which, job, ref):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir).toPandas(), ref(data_dir), key=["seq"])
