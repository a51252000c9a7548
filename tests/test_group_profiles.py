"""Every employee's profile equals one fitted on that employee's rows alone."""

import numpy as np
import pytest

from tests import bruteforce
from typica.config import SQUARED
from typica.plans.group_profiles import fit_group_profiles
from typica.plans.profiling import fit_profile

FEATURES = ["a", "b", "c"]
SETTINGS = SQUARED.with_(ks=(2, 3, 4))


def habits(seed, n, centers):
    """Made-up days around a few habits, with some values missing."""
    draws = np.random.default_rng(seed)
    x = np.asarray(centers, dtype=float)[draws.integers(0, len(centers), n)] + draws.integers(0, 4, (n, 3))
    x[draws.random((n, 3)) < 0.03] = np.nan
    return x


GROUPS = {
    1: habits(1, 120, [(0, 0, 0), (40, 5, 9)]),
    2: habits(2, 300, [(0, 0, 0), (30, 30, 0), (0, 30, 30)]),
    3: np.ones((50, 3)),                                       # the same every day
    4: np.array([[1.0, 2, 3], [4, 5, 7]]),                     # too few different days
    5: np.full((3, 3), np.nan),                                # no values
}


@pytest.fixture(scope="module")
def rows(spark):
    rows = [(g, *map(float, x)) for g, xs in GROUPS.items() for x in xs] + [(None, 1.0, 2.0, 3.0)]
    return spark.createDataFrame(rows, "who long, a double, b double, c double").repartition(5)


def close(found, wanted):
    assert len(found) == len(wanted)
    for a, b in zip(found, wanted):
        assert (a[0], a[4]) == (b[0], b[4])
        assert np.allclose([*a[1:4], *a[5], a[6]], [*b[1:4], *b[5], b[6]])


@pytest.mark.parametrize("max_points", [100_000, 20])       # in one task each, or as distributed tables
def test_profiles_equal_those_of_each_group_alone(spark, rows, max_points):
    found = {}
    for r in sorted(fit_group_profiles(rows, "who", FEATURES, SETTINGS, max_points).collect()):
        found.setdefault(r["who"], []).append(tuple(r)[1:])
    assert set(found) == {1, 2}
    for group in found:
        wanted, _ = bruteforce.profile(GROUPS[group], SETTINGS.ks, SETTINGS.max_iter, squared=True)
        close(found[group], wanted)


def test_a_table_with_one_group_has_the_profile_of_the_whole_table(rows):
    own = rows.where("who = 2")
    found = sorted(tuple(r)[1:] for r in fit_group_profiles(own, "who", FEATURES, SETTINGS).collect())
    close(found, fit_profile(own, ["who"], FEATURES, SETTINGS).profile_rows)


def test_a_feature_without_values_is_left_out(spark, rows):
    own = rows.where("who = 1")
    without = fit_group_profiles(own.withColumn("c", own["c"] * float("nan")), "who", FEATURES, SETTINGS)
    close(sorted(tuple(r)[1:] for r in without.collect()),
          sorted(tuple(r)[1:] for r in fit_group_profiles(own, "who", ["a", "b"], SETTINGS).collect()))


def test_no_rows_give_no_profiles(rows):
    assert fit_group_profiles(rows.limit(0), "who", FEATURES, SETTINGS).count() == 0
