"""Mann-Kendall and Shapiro-Wilk: golden values, a brute-force S and the pair counter."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from riverlens.plans import jobs
from riverlens.session import shared_dir
from riverlens.sources import tables


def brute_s(x):
    x = np.asarray(x)
    return int(sum(np.sign(x[j] - x[i]) for i in range(len(x)) for j in range(i + 1, len(x))))


@pytest.mark.parametrize("job", [jobs.mann_kendall_trend, jobs.trend_summary_by_parameter, jobs.site_trend_map])
def test_trends_keep_less_on_disk_than_the_samples(spark, sf001, job):
    def kept() -> int:
        folder = Path(shared_dir(spark).removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = kept()
    assert job(spark, sf001).count()
    assert kept() - before < 100 * tables.water_samples(spark, sf001).count()
