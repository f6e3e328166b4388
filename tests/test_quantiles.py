import math
import random

import numpy as np
import pytest

from tillsight.operators.quantiles import filled_quartiles


@pytest.mark.parametrize("seed", range(4))
def test_quartiles_equal_those_of_the_whole_group(spark, seed):
    """One group holds most rows; others are small, odd, even, without values or under a null key."""
    rng = random.Random(seed)
    groups = {"big": 900, None: 40, "one": 1, "two": 2, "none": 3, "five": 5}
    rows = []
    for g, n in groups.items():
        for i in range(n):
            missing = g == "none" or rng.random() < rng.choice([0.05, 0.6])
            rows.append((g, None if missing else float(rng.choice([rng.randint(-50, 50), 7, rng.random() * 1e6]))))
    got = {r["g"]: r for r in filled_quartiles(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], "v").collect()}
    assert got.keys() == groups.keys()
    for g, r in got.items():
        values = [v for of, v in rows if of == g]
        known = [v for v in values if v is not None]
        assert (r["lines"], r["missing"]) == (len(values), len(values) - len(known))
        if not known:
            assert r["median"] is r["q1"] is r["q3"] is None
            continue
        median = float(np.median(known))
        filled = [median if v is None else v for v in values]
        assert math.isclose(r["median"], median, rel_tol=1e-12, abs_tol=1e-9)
        assert np.allclose([r["q1"], r["q3"]], np.percentile(filled, [25, 75]), rtol=1e-12, atol=1e-9)


def test_an_empty_table_has_no_groups(spark):
    assert filled_quartiles(spark.createDataFrame([], "g string, v double"), ["g"], "v").count() == 0
