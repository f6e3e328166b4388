from collections import defaultdict

from tillsight.operators.ranks import number_rows


def test_rows_are_numbered_within_groups_that_span_many_tasks(spark):
    rows = [(None if i % 7 == 0 else "big" if i % 3 else f"g{i % 5}", i * 37 % 1000, i) for i in range(1000)]
    rows += [("big", None, -1), ("twice", 5, 1), ("twice", 5, 2)]
    got = number_rows(spark.createDataFrame(rows, "g string, v int, id int").repartition(6), ["g"], ["v"]).collect()
    groups = defaultdict(list)
    for r in got:
        groups[r["g"]].append((r["position"], -1 if r["v"] is None else r["v"]))
    assert len(got) == len(rows)
    for members in groups.values():
        members.sort()
        assert [p for p, _ in members] == list(range(len(members)))
        assert [v for _, v in members] == sorted(v for _, v in members)


def test_without_groups_all_rows_are_numbered(spark):
    rows = spark.range(100).selectExpr("99 - id as v")
    assert {(r["v"], r["n"]) for r in number_rows(rows, [], ["v"], "n").collect()} == {(i, i) for i in range(100)}
    assert number_rows(rows.limit(0), [], ["v"]).count() == 0
