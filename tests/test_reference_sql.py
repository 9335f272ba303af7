"""Each job equals its DuckDB reference SQL on the small dataset and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from catlens.plans import jobs
from catlens.plans import reference_sql as R
from conftest import data_root
from oracle import compare

JOBS = sorted(n.lower() for n in dir(R)
              if n.isupper() and not n.startswith("_")
              and n not in ("DIMENSIONS", "WHITESPACE_CODE_POINTS")
              and hasattr(jobs, n.lower()))


def _datasets():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("dataset", _datasets())
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    problems = compare(getattr(jobs, name)(spark, data_dir), data_dir,
                       getattr(R, name.upper()))
    assert not problems, problems
