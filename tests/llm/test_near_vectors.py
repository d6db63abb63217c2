"""Links between vectors against cosines of all pairs in double precision."""

import numpy as np
import pytest

from keyedflow.llm import near_vectors


def made_up_rows():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    rows = []
    for k in range(150):
        v = base[k % 12] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3, 0.45, 1])
        rows.append((k, (v * rng.choice([1, 1e-3, 50])).astype(np.float32).tolist()))
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 0.0], [1.0, 0.1], [-1.0, 0.0]]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)] + [(3, rows[3][1]), (None, rows[3][1]), (500, rows[3][1])]


def brute_force(rows):
    unit = [None if not v or None in v or not np.isfinite(v).all() or not np.any(v) else np.array(v, float) / np.linalg.norm(v) for _, v in rows]
    linked = [[j for j, w in enumerate(unit) if j != i and u is not None and w is not None and len(u) == len(w) and u @ w >= 0.9] for i, u in enumerate(unit)]
    out = []
    for i, (vec_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in linked[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        least = min(ids) if ids else None
        out.append((vec_id, len(linked[i]), least, vec_id is not None and vec_id == least))
    return sorted(out, key=str)


@pytest.mark.parametrize("tile_rows", [3000, 20])
def test_links_equal_all_pairs(spark, tables, monkeypatch, tile_rows):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", tile_rows)
    rows = made_up_rows()
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, copies int").repartition(3)
    got = near_vectors.near_duplicate_report(spark, tables(embeddings=table)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_empty_table(spark, tables):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors.near_duplicate_report(spark, tables(embeddings=table)).count() == 0
