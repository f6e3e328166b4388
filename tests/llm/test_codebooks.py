import numpy as np
import pytest

from tillsight.llm.codebooks import compress_vectors, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, x int, row int"


def plain_lloyd(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by full comparison in every round; rows are (id, vector) by id."""
    whole = [[int(np.floor(np.float64(np.float32(v)) * scale)) for v in vector] for _, vector in rows]
    width = len(whole[0]) // parts
    codes, errors, books = [[] for _ in rows], [0] * len(rows), []
    for part in range(parts):
        cut = [tuple(x[part * width:(part + 1) * width]) for x in whole]
        book = cut[:entries]

        def best(v):
            return min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(book))

        for _ in range(rounds):
            members = {}
            for v in cut:
                members.setdefault(best(v)[1], []).append(v)
            book = [tuple(sum(c) // len(c) for c in zip(*members[i])) if i in members else e for i, e in enumerate(book)]
        for i, v in enumerate(cut):
            distance, code = best(v)
            codes[i].append(code)
            errors[i] += distance
        books.append(book)
    return codes, errors, books


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_codes_equal_a_full_comparison_in_every_round(spark, rounds):
    random = np.random.default_rng(rounds)
    # Coarse values, so that many distances are equal; some rows repeat.
    vectors = [[float(v) for v in random.integers(-3, 4, 8) / 4] for _ in range(300)]
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:20])]
    table = spark.createDataFrame([(i, v, i % 3, "text", 7, 7) for i, v in rows], SCHEMA).repartition(5)
    got, books = compress_vectors(table, parts=4, entries=10, rounds=rounds, scale=16, keep=["label"])
    codes, errors, expected = plain_lloyd(rows, 4, 10, rounds, 16)
    assert got.columns == ["vec_id", "label", "codes", "error"]
    assert {r["vec_id"]: (r["codes"], r["error"], r["label"]) for r in got.collect()} == {
        i: (codes[i], errors[i], i % 3) for i, _ in rows}
    assert books.tolist() == [[list(e) for e in book] for book in expected]


def test_unusable_vectors_are_left_out_and_odd_ids_kept(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [nan, 0.0]), (2, [inf, 0.0]), (3, [None, 0.0]), (4, None), (5, []), (None, [1.0, 1.0]), (7, [0.5, -0.5]),
            (7, [0.5, -0.5]), (9, [-0.001, 0.0])]
    table = spark.createDataFrame([(i, v, None, None, None, None) for i, v in rows], SCHEMA)
    got, books = compress_vectors(table, parts=2, entries=3, rounds=0)
    assert books[:, :, 0].tolist() == [[128, 128, -1], [-128, -128, 0]]
    assert sorted(((r["vec_id"], r["codes"]) for r in got.collect()), key=str) == [
        (7, [0, 0]), (7, [0, 0]), (9, [2, 2]), (None, [0, 2])]


def test_an_empty_table_gives_no_rows(spark):
    got, books = compress_vectors(spark.createDataFrame([], SCHEMA), keep=["label"])
    assert got.count() == 0 and books.size == 0


def test_vectors_of_unlike_length_are_an_error(spark):
    table = spark.createDataFrame([(1, [1.0, 1.0], 0, "", 0, 0), (2, [1.0] * 4, 0, "", 0, 0)], SCHEMA)
    with pytest.raises(Exception, match="differ in length"):
        compress_vectors(table, parts=2)[0].collect()


def test_only_moved_entries_are_compared_where_the_own_entry_stayed():
    x = np.array([[0], [10], [5]])
    book = np.array([[0], [5], [10]])
    codes, distances = np.array([0, 2, 0]), np.array([0, 0, 25])
    reassign(x, book, np.array([False, True, False]), codes, distances)
    assert codes.tolist() == [0, 2, 1] and distances.tolist() == [0, 0, 0]
    # The stored distance of a part is trusted as long as its entry stays.
    codes, distances = np.array([0, 2, 0]), np.array([-1, -1, -1])
    reassign(x, book, np.array([False, True, False]), codes, distances)
    assert codes.tolist() == [0, 2, 0]
