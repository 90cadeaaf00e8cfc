"""Tests for exact quantiles, running counts and forward fill on skewed groups with many ties."""

import math
import random
from collections import Counter

import pytest

from tabreg import runtime
from tabreg.operators.ordering import fill_forward, running_counts
from tabreg.operators.quantiles import exact_quantiles
from tabreg.runtime import local_frame
from tests.brute_force import assert_rows
from tests.made_up import INF, NAN

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run once with the default broadcast threshold and once with lookup broadcasts disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)


def generate_edge_case_groups():
    rng = random.Random(5)
    return {
        "narrow": [
            1000 + rng.random() / 10 ** rng.choice((0, 5, 9)) for _ in range(1500)
        ],
        "wide": [
            rng.choice((-1, 1)) * 10 ** rng.uniform(-320, 308) for _ in range(301)
        ],
        "tied": [
            rng.choice((0.0, -0.0, 0.0, 1.0, rng.gauss(0, 1))) for _ in range(400)
        ],
        "extreme": [1.7976931348623157e308, -1.7976931348623157e308, 5e-324, -5e-324],
        "single": [3.0, None, NAN],
        "none": [INF, None],
        None: [1.0, 2.0],
    }


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("parts", "max_sorted_values"), [(2, 10**6), (10, 20)])
def test_exact_quantiles_match_full_sort(spark, parts, max_sorted_values):
    groups, expected = generate_edge_case_groups(), []
    for group, values in groups.items():
        ordered = sorted(
            value for value in values if value is not None and math.isfinite(value)
        )
        n = len(ordered)
        for k in range(1, parts) if ordered else ():
            lower, upper = (
                ordered[math.ceil(k * n / parts) - 1],
                ordered[k * n // parts],
            )
            expected.append(
                (group, "x", k, n, sum(v <= lower for v in ordered), lower, upper)
            )
    rows = ((group, value) for group, values in groups.items() for value in values)
    df = local_frame(spark, rows, "g string, x double")
    assert_rows(
        exact_quantiles(df, ["x"], parts, ["g"], max_sorted_values),
        expected,
        tolerance=0,
    )


@pytest.mark.usefixtures("either_join")
def test_running_counts_accumulate_across_partitions_and_reset_per_group(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice((1, 1, None, rng.randrange(40))), i, rng.randrange(4))
        for i in range(900)
    ]
    totals = Counter()
    running_totals = Counter()
    expected = []
    for group, _, n in rows:
        totals[group] += n
    for group, position, n in rows:
        running_totals[group] += n
        expected.append((group, position, n, running_totals[group], totals[group]))
    df = local_frame(spark, rng.sample(rows, len(rows)), "g int, place int, n int")
    assert_rows(running_counts(df, ["g"], ["place"], ["n"]), expected)


@pytest.mark.usefixtures("either_join")
def test_fill_forward_propagates_across_all_null_partitions(spark):
    known = {40: "z", 41: "b", 100: "c", 870: "a"}
    df = local_frame(
        spark, ((i, known.get(i)) for i in range(900)), "place int, value string"
    )
    expected = [
        (i, known.get(max((k for k in known if k <= i), default=0))) for i in range(900)
    ]
    assert_rows(fill_forward(df.repartition(3), ["place"], "value"), expected)
