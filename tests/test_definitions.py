"""Check that every batch job with a SQL definition produces the same result as that definition."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from duecourse.definitions import list_definition_names
from duecourse.plans.catalog import BATCH_JOBS
from duecourse.plans.features.review import feature_correlations
from duecourse.session import temporary_settings
from tests.comparison import assert_matches_definition
from tests.conftest import LARGE_TABLE_SETTINGS

JOBS_WITH_DEFINITIONS = [name for name in BATCH_JOBS if name in list_definition_names()]


def run_comparisons_concurrently(
    request, spark, source: str
) -> Iterator[Mapping[str, Future]]:
    """Run the comparisons for a class's selected tests in a thread pool, as small jobs mostly wait."""

    def compare(name: str) -> None:
        assert_matches_definition(BATCH_JOBS[name](spark, source), source, name)

    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


class TestSkewedAndDirtyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, awkward):
        with temporary_settings(spark, LARGE_TABLE_SETTINGS):
            yield from run_comparisons_concurrently(request, spark, awkward)

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_job_matches_definition(self, comparisons, name):
        comparisons[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, empty):
        yield from run_comparisons_concurrently(request, spark, empty)

    @pytest.mark.parametrize(
        "name", [job for job in JOBS_WITH_DEFINITIONS if job != "feature_correlations"]
    )
    def test_job_matches_definition(self, comparisons, name):
        comparisons[name].result()


class TestSample:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, sample):
        yield from run_comparisons_concurrently(request, spark, sample)

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_job_matches_definition(self, comparisons, name):
        comparisons[name].result()


def test_correlations_include_all_pairs_for_empty_input(spark, empty):
    pairs = feature_correlations(spark, empty).collect()
    assert len(pairs) == 136
    assert {(pair.pair_count, pair.correlation) for pair in pairs} == {(0, None)}
