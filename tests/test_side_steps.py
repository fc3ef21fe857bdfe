"""Tests for background steps that run concurrently with the caller's Spark jobs."""

import pytest

from glyphmill.session import side_steps


def test_failed_background_step_raises_and_skips_later_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError), side_steps(spark) as submit:
        for divisor in 1, 2, 0, 4:
            submit(lambda x: results.append(4 // x), divisor)
    assert results == [4, 2]
    with pytest.raises(ZeroDivisionError), side_steps(spark) as submit:
        submit(divmod, 1, 0)


def test_background_step_completes_when_caller_fails(spark):
    results = []
    with pytest.raises(KeyError), side_steps(spark) as submit:
        submit(lambda: results.append(spark.range(5).count()))
        raise KeyError
    assert results == [5]
