import re

import pytest

from starmart.models.change_points import change_points
from starmart.models.reproduction import reproduction_numbers
from starmart.quality.counters import cases_of_skipped_days, counter_increments
from tests.costs.measuring import generate_reports

JOBS = [
    (cases_of_skipped_days, "site_code"),
    (counter_increments, "site_code"),
    (change_points, "district_id"),
    (reproduction_numbers, "district_id"),
]


@pytest.mark.parametrize(("job", "area"), JOBS)
def test_window_shuffle_partitions_scale_with_input_size(spark, job, area):
    for num_rows in (5_000_000, 50_000_000):
        plan = (
            job(generate_reports(spark, num_rows))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        (num_partitions,) = re.findall(
            rf"Exchange hashpartitioning\({area}#\d+, (\d+)\)", plan
        )
        assert num_rows / int(num_partitions) < 500_000
