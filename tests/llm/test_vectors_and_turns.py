"""Vector and dialogue operators against brute-force versions.  All vectors and chat turns are made up."""

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ridelens.llm import near_vectors, perspectives, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n, seed=1):
    chosen = np.random.default_rng(seed)
    centres = chosen.normal(size=(n // 8, 12))
    points = centres[chosen.integers(0, len(centres), n)] + chosen.normal(size=(n, 12)) * chosen.choice([0, 0.05, 0.2], (n, 1))
    rows = [(i, [float(x) for x in p], int(i % 3)) for i, p in enumerate(points.astype(np.float32))]
    odd = [None, [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [None] + [1.0] * 11, [], [1.0, 2.0]]
    return rows + [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 20, rows[0][1], None), (n + 21, rows[3][1], 0)]


def test_near_vectors_match_all_pairs(spark):
    rows = vectors(600)
    good = [(i, np.array(v), label) for i, v, label in rows
            if v and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    links, group = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for k, (i, v, label) in enumerate(good):
        for j, w, other in good[:k]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {a: low if g == high else g for a, g in group.items()}
    # Small blocks, so that cells are split.
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), cells=5, block_size=16).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (links[i], group[i], group[i] == i) for i in links}
    assert sum(links.values()) > 100


def test_visitors_of_a_cell_are_held_only_against_rows_at_home():
    angle = np.linspace(0, 3, 3000)
    rows = pd.DataFrame({"node": np.arange(3000), "copies": 1, "embedding": list(np.column_stack([np.cos(angle), np.sin(angle)])),
                         "home": angle == 0, "block": 0, "low": 0, "high": 0})
    tracemalloc.start()
    found = near_vectors._compare(rows, 0.9999)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    partners = int((np.cos(angle) >= 0.9999).sum()) - 1
    assert found["n"].tolist() == [partners] + [1] * partners and set(found["root"]) == {0}
    # A table of all pairs would take a byte for each.
    assert peak < len(rows) ** 2 / 4


def test_search_finds_nine_tenths_of_the_nearest(spark):
    rows = vectors(1500, seed=2)
    points = {i: np.array(v) for i, v, _ in rows if v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v)}
    ids, matrix = np.array(list(points)), np.stack(list(points.values()))
    found = vector_search.search_nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        scores = np.where(ids == query, -np.inf, matrix @ points[query])
        best = ids[np.lexsort((ids, -scores))[:20]]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in mine] == list(range(1, 21))
        assert all(np.isclose(score, points[i] @ points[query]) for _, i, score in mine)
        hits, total = hits + len(set(best) & {i for _, i, _ in mine}), total + 20
    assert hits >= 0.9 * total


def test_search_fills_up_from_other_lists(spark):
    chosen = np.random.default_rng(4)
    points = chosen.normal(size=(400, 12))
    points[:, 0] = 0
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    # Five vectors far from all others, which get a centre of their own, and an id with thirty vectors beside them.
    far = np.eye(12)[0] + chosen.normal(size=(35, 12)) * 1e-4
    far /= np.linalg.norm(far, axis=1, keepdims=True)
    rows = [(i, p.tolist(), 0) for i, p in enumerate([*far[:5], *points])]
    for more in ([], [(1000, p.tolist(), 0) for p in far[5:]]):
        found = vector_search.search_nearest(spark.createDataFrame(rows + more, SCHEMA), F.col("vec_id") < 5, lists=20).collect()
        for query in range(5):
            mine = {r.rank: r.vec_id for r in found if r.query_id == query}
            assert sorted(mine) == list(range(1, 21)) and len(set(mine.values())) == 20
            near = {*range(5), *(i for i, _, _ in more)} - {query}
            assert {mine[rank] for rank in range(1, len(near) + 1)} == near


def test_each_speaker_sees_the_dialogue_as_the_assistant(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello é"), (1, 2, "bob", "Hello é"),
             (1, 3, "ann", None), (2, None, "eve", "lost"), (None, 5, None, "stray")]
    got = perspectives.render_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r.conv_id, r.perspective): r for r in got}
    assert set(views) == {(1, "ann"), (1, "bob"), (2, "eve"), (None, "unknown")}
    bob = views[1, "bob"]
    assert bob.rendered == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                            "<|im_start|>assistant\nHello é<|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n")
    assert [bob.rendered[a:b] for a, b in bob.learn] == ["Hello é<|im_end|>"]
    ann = views[1, "ann"]
    assert [ann.rendered[a:b] for a, b in ann.learn] == ["Hi<|im_end|>", "<|im_end|>"]


def test_long_dialogues_come_in_parts(spark):
    turns = spark.range(70).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                   F.concat(F.lit("s"), F.col("id") % 2).alias("role"), F.lit("x").alias("text"))
    parts = perspectives.render_perspectives(turns).where("perspective = 's0'").orderBy("part").collect()
    assert [p.n_turns for p in parts] == [32, 32, 6]


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_duplicate_vectors(none).count() == 0
    assert vector_search.search_nearest(none, F.lit(True)).count() == 0
    assert perspectives.render_perspectives(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
