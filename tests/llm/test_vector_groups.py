"""Vector groups in a table crowded with vectors of one topic, and odd tables."""

from __future__ import annotations

import numpy as np

from cellcast.llm import vector_groups


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_passes_go_on_until_a_crowded_topic_is_joined(spark):
    draw, n, pairs = np.random.default_rng(5), 4000, 400
    rows = unit(2 * unit(draw.normal(size=(1, 64))) + unit(draw.normal(size=(n, 64))))
    rows[pairs : 2 * pairs] = unit(rows[:pairs] + 0.3 * unit(draw.normal(size=(pairs, 64))))
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id bigint, embedding array<double>")
    found = {row["vec_id"]: row for row in vector_groups.group_vectors(frame, passes=6, window=16).collect()}
    near = np.triu(rows @ rows.T >= 0.95, 1)
    same = [found[int(a)]["component_id"] == found[int(b)]["component_id"] for a, b in zip(*np.nonzero(near))]
    assert len(same) >= pairs * 0.9 and np.mean(same) >= 0.95
    # Whatever is joined is linked: a vector without a near one stays alone.
    alone = np.flatnonzero(~(near | near.T).any(axis=1))
    assert all(found[int(k)]["component_id"] == k and found[int(k)]["n_links"] == 0 for k in alone)


def test_a_table_without_vectors_has_no_groups(spark):
    frame = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_groups.group_vectors(frame).collect() == []


def test_registered_columns_and_repeated_rows(spark, tmp_path):
    rows = [(3, [1.0, 0.0], "a"), (1, [1.0, 0.01], "b"), (1, [1.0, 0.01], "b"), (7, [0.0, 1.0], None), (8, None, None)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, kept string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = sorted(tuple(row) for row in vector_groups.embedding_groups(spark, str(tmp_path)).collect())
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (3, 2, 1, False), (7, 0, 7, True), (8, 0, 8, True)]
