"""Near-duplicate groups equal those of a comparison of all pairs."""

import random

import numpy as np

from tillroll.llm import embedding_dedup, minhash_dedup


def groups_by_brute_force(texts: list[str], percent: int) -> list[int]:
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_members_far_from_every_centre_are_linked(spark):
    """Copies of copies drift apart: most are similar to a few others only, none to all."""
    rnd = random.Random(4)
    texts = [[f"w{rnd.randrange(10**6)}" for _ in range(220)]]
    while len(texts) < 300:
        copy = list(rnd.choice(texts[-40:]))
        for _ in range(rnd.randint(1, 4)):
            copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(10**6)}"
        texts.append(copy)
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = minhash_dedup.near_duplicates(docs, percent=85).select("doc_id", "near.component_id").collect()
    assert dict(found) == dict(enumerate(groups_by_brute_force(texts, 85)))


def test_partners_in_a_group_with_one_template_are_linked(spark):
    """All texts share most of their words but stay below the threshold, except for one partner each."""
    rnd = random.Random(6)
    words = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    template, texts = words(400), []
    for _ in range(400):
        both = words(24)
        texts += [" ".join(template + both + words(32)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = minhash_dedup.near_duplicates(docs, percent=85).select("doc_id", "near.component_id").collect()
    assert dict(found) == {i: i - i % 2 for i in range(len(texts))}


def test_links_of_a_dense_group_over_many_shards_are_counted(spark):
    """All vectors are within range of each other, but most pairs share no shard."""
    rng = np.random.default_rng(7)
    rows = np.ones(32) + rng.normal(scale=0.2, size=(600, 32))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = dict(embedding_dedup.near_vectors(table, shard_rows=20).select("vec_id", "near.n_links").collect())
    assert all(found[i] <= n for i, n in enumerate(close))
    assert sum(found.values()) >= 0.98 * close.sum()


def test_vector_groups_equal_brute_force_where_shards_are_split(spark):
    """One dense group, small groups and strangers; few centroids, so that every shard is split by direction."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(90, 32))
    rows = np.concatenate([centres, centres[0] + rng.normal(scale=0.15, size=(200, 32)),
                           centres[10:30].repeat(4, axis=0) + rng.normal(scale=0.1, size=(80, 32))])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(close.astype(float), 8) > 0
    found = embedding_dedup.near_vectors(table, shard_rows=25, max_centroids=5, recall=1.0).select("vec_id", "near.*").collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        i: (close[i].sum() - 1, reach[i].argmax()) for i in range(len(rows))}


def test_no_vectors_give_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, near string")
    assert embedding_dedup.near_vectors(table).count() == 0
