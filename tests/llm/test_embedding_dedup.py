"""Links between embeddings against all pairs, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventide.llm import embedding_dedup


def all_pairs(rows: np.ndarray) -> dict[int, tuple[int, int]]:
    """Number of links and component of each row, from all cosines."""
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    label, before = np.arange(len(rows)), None
    while before is None or (label != before).any():
        before, label = label, np.array([label[near].min() for near in links])
    return {k: (int(links[k].sum()) - 1, int(label[k])) for k in range(len(rows))}


def found_links(table) -> dict[int, tuple[int, int]]:
    return {r["vec_id"]: (r["n_links"], r["component_id"])
            for r in embedding_dedup.link_embeddings(table).collect()}


def test_links_and_components(spark):
    random = np.random.default_rng(1)
    base = random.standard_normal((80, 24))
    close = np.repeat(base[:20], 4, axis=0) + random.standard_normal((80, 24)) * 0.25
    rows = np.vstack([base, close, base[:9]]).astype(np.float32)
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(k, [float(x) for x in r]) for k, r in enumerate(rows)] + odd,
                                  "vec_id long, embedding array<float>")
    assert found_links(table) == all_pairs(rows) | {k: (0, k) for k, _ in odd}


def test_one_dense_group_larger_than_a_cell(spark):
    random = np.random.default_rng(2)
    dense = random.standard_normal(16) + random.standard_normal((4_500, 16)) * 0.05
    rows = np.vstack([dense, random.standard_normal((300, 16))]).astype(np.float32)
    table = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)],
                                  "vec_id long, embedding array<float>")
    assert found_links(table) == all_pairs(rows)


def test_no_vectors(spark):
    assert found_links(spark.createDataFrame([], "vec_id long, embedding array<float>")) == {}


def test_cells_stay_whole_over_any_batches():
    buckets = [1, 1, 1, 2, 3, 3, 3, 3, 4]
    rows = pa.table({"bucket": buckets, "low": [0] * 9, "high": [0] * 9, "place": list(range(9))})
    for size in range(1, 10):
        parts = list(embedding_dedup.whole_cells(iter(rows.to_batches(max_chunksize=size))))
        assert [k for part in parts for k in part["place"].to_pylist()] == list(range(9))
        seen = [set(part["bucket"].to_pylist()) for part in parts]
        assert sum(map(len, seen)) == 4
