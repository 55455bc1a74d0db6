"""Helpers to run test cases concurrently, since one small Spark job leaves cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tillwater.storage.lake import Lake

_MAX_CONCURRENT_CASES = 6


def create_test_lake(spark: SparkSession, directory: Path) -> Lake:
    return Lake(spark, f"test_{uuid4().hex}", str(directory / "lake"))


def concurrent_cases(names: Iterable[str]) -> Callable:
    """Turn `test_fn(name, spark, directory)` into a parametrized test with one case per name.

    Each case gets its own Spark session and empty directory. The first case pytest reaches runs
    all selected cases concurrently, and each then reports its own outcome.
    """

    def decorator(test_fn: Callable[[str, SparkSession, Path], None]) -> Callable:
        futures: dict[str, Future] = {}

        @pytest.mark.parametrize("name", list(names))
        def test(name, request, spark, tmp_path_factory):
            with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
                for item in request.session.items:
                    if (
                        item.function is test
                        and (case := item.callspec.params["name"]) not in futures
                    ):
                        directory = tmp_path_factory.mktemp(case)
                        futures[case] = pool.submit(
                            test_fn, case, spark.newSession(), directory
                        )
            futures[name].result()

        return test

    return decorator
