"""Files with the same sales, compared with all pairs of files."""

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pytest

from tillsight.operators.overlaps import overlapping_uploads
from tillsight.plans import shops


def all_pairs(lines, names, min_share):
    held = defaultdict(set)
    for shop, upload, ts, product, revenue in lines:
        name = " ".join((product or "").lower().split())
        if ts and name and revenue is not None:
            held[shop, upload].add((ts.date(), name, revenue))
    out = {}
    for (a, x), (b, y) in itertools.combinations(sorted(held.items()), 2):
        share = len(x & y) / min(len(x), len(y))
        if a[0] == b[0] and share >= min_share:
            same = names[a[1]] == names[b[1]] if a[1] in names and b[1] in names else None
            out[a[0], a[1], b[1]] = same, len(x & y), share, pytest.approx(sum(s[2] for s in x & y))
    return out


def found(df):
    rows = df.collect()
    out = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("min_share", [0.3, 0.5, 1.0])
def test_equals_all_pairs_of_made_up_files(spark, min_share):
    draw = random.Random(5)
    pool = [(dt.datetime(2024, 1, draw.randint(1, 9), draw.randint(0, 23)), draw.choice(["Tea", " tea", "Jam", None, " "]),
             draw.choice([1.0, 2.5, None, 0.0])) for _ in range(60)]
    lines = []
    for upload in range(40):
        mine = draw.choices(pool, k=draw.randint(1, 25))
        lines += [(upload % 3, upload, *s) for s in mine]
        if upload % 4 == 0:  # a copy under another number
            lines += [(upload % 3, 100 + upload, *s) for s in mine]
    names = {u: f"{u % 2}.csv" for u in range(120) if u % 5}
    staged = spark.createDataFrame(lines, "shop_id long, upload_id long, order_ts timestamp_ntz, product string, revenue double")
    files = spark.createDataFrame(list(names.items()), "upload_id long, file_name string")
    want = all_pairs(lines, names, min_share)
    assert len(want) >= 10
    assert found(overlapping_uploads(staged, files, min_share)) == want
    assert overlapping_uploads(staged.limit(0), files).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_all_pairs_of_received_files(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    lines = shops.staged_lines(spark, data, with_files=False).select("shop_id", "upload_id", "order_ts", "product", "revenue").collect()
    names = {r["upload_id"]: r["file_name"] for r in spark.read.parquet(f"{data}/upload_files.parquet").collect()}
    assert found(shops.overlapping_uploads(spark, data)) == all_pairs(map(tuple, lines), names, 0.5)
