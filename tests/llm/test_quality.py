import numpy as np

from docgraph.llm import quality as Q
from docgraph.llm.tables import read_table


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    features, counts = rng.normal(size=(9, 5)), np.array([2, 1, 4, 2])
    labels = np.array([0.0, 1, 1, 0])
    model = Q.AttentionModel(np.zeros(5), np.ones(5), hidden=4, gates=3)

    def loss():
        p = model.score(features, counts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in model.gradients(features, counts, labels).items():
        for i in np.ndindex(slope.shape):
            kept = model.arrays[name][i]
            model.arrays[name][i] = kept + 1e-5
            above = loss()
            model.arrays[name][i] = kept - 1e-5
            assert abs((above - loss()) / 2e-5 - slope[i]) < 1e-6
            model.arrays[name][i] = kept


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = Q.document_quality(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").select(
        "quality", "score", "predicted").toPandas()
    assert len(got) > 500 and got["score"].between(0, 1).all()
    good, bad = (got[got["quality"] == q] for q in (1, 0))
    assert (good["score"].to_numpy()[:, None] > bad["score"].to_numpy()).mean() > 0.95
    assert good["predicted"].mean() > 0.95 and bad["predicted"].mean() < 0.2


def test_odd_rows(spark):
    texts = [None, "", " \n", "word", "long " * 60000, "é|#", "word"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Score string")
    labels = spark.createDataFrame([(0, 1), (3, 0), (3, 1), (4, None), (None, 1), (99, 1), (5, 1)], "doc_id long, quality int")
    rows = Q.score_quality(docs, Q.learn_quality(docs, labels)).orderBy("doc_id").collect()
    assert len(rows) == 7 and all(0 <= r["score"] <= 1 for r in rows)
    assert rows[0]["score"] == rows[1]["score"] == rows[2]["score"] and rows[3]["score"] == rows[6]["score"]
    untaught = Q.learn_quality(docs, labels.where("false"))
    assert {r["score"] for r in Q.score_quality(docs, untaught).collect()} == {0.5}
    assert Q.score_quality(docs.where("false"), untaught).count() == 0
