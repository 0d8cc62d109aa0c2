"""Every query with a reference statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from ledgerlight.jobs import analytics, cleaning, history, loads, quality, sketches, social, streams
from ledgerlight.plans.reference_sql import all_reference_sql
from tests.conftest import assert_same_bag, duckdb_rows

JOB_MODULES = [cleaning, history, analytics, quality, social, streams, sketches, loads]


def job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _validity_as_text(rows):
    return [tuple(str(v) if hasattr(v, "isoformat") and not hasattr(v, "hour") else v for v in r) for r in rows]


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, name, folder, request):
    raw_dir = request.getfixturevalue(folder)
    got = job(name)(spark, raw_dir).collect()
    want = duckdb_rows(raw_dir, all_reference_sql()[name])
    assert_same_bag(_validity_as_text(got), _validity_as_text(want), name)
