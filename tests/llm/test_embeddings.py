import numpy as np
import pandas as pd
import pytest

from panelforge.llm import embeddings
from panelforge.llm.embeddings import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links int, node string"


def brute_force(rows, threshold=0.98):
    group = {i: i for i, *_ in rows}
    links = dict.fromkeys(group, 0)
    good = [(i, np.array(v, float), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    pairs = [(a[0], b[0]) for n, a in enumerate(good) for b in good[:n] if a[2] == b[2] and a[1] @ b[1] >= threshold * np.linalg.norm(a[1]) * np.linalg.norm(b[1])]
    for a, b in pairs:
        links[a], links[b] = links[a] + 1, links[b] + 1
    for _ in group:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (links[i], group[i], group[i] == i) for i in group}


@pytest.mark.parametrize("leaf_rows", [800, 40])
def test_same_links_as_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(embeddings, "LEAF_ROWS", leaf_rows)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    near = [centres[i % 40] + draw.normal(size=16) * 0.03 for i in range(240)]
    crowd = [centres[0] + draw.normal(size=16) * 0.01 for _ in range(60)]
    vectors = [*near, *crowd, *[centres[1]] * 30, *draw.normal(size=(60, 16))]
    rows = [(i, np.float32(v).tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None, *[0.0] * 14], [float("inf")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(table).collect()}
    assert found == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_batch_of_many_nodes_stays_one_batch():
    unit = np.random.default_rng(4).normal(size=(300, 16))
    cuts = np.full(2**embeddings.DEPTH - 1, np.nan)
    cuts[0] = 0.0
    rows = pd.DataFrame({"tree": 1, "node": range(300), "key": [b"%d" % i for i in range(300)], "copies": 1, "vector": [v.tobytes() for v in unit]})
    rows["cuts"] = [cuts] * 150 + [cuts * np.nan] * 150
    (routed,) = embeddings._route(0, 0.0)(iter([rows]))
    assert sorted(routed["key"]) == sorted(rows["key"])
    assert dict(zip(routed["node"], routed["final"])) == {i: i >= 150 for i in range(300)}
    assert routed.groupby("final")["leaf"].nunique().to_dict() == {False: 2, True: 1}
