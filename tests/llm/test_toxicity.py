import random

from railcast.llm import toxicity


def test_learns_from_toxic_and_unlabelled_texts(spark):
    # Made-up texts: a toxic one holds a few made-up insults among plain words.
    draw = random.Random(6)
    plain = [f"{a}{b}" for a in "bdfgklmnp" for b in ("ato", "eri", "ilu", "omi", "une", "ara")]
    insults = ["zorgle", "zorglings", "Vraxo", "vraxoid"]
    rows = []
    for i in range(1500):
        words = draw.choices(plain, k=draw.randrange(20, 200))
        toxic = i % 8 == 0
        for _ in range(4 * toxic):
            words[draw.randrange(len(words))] = draw.choice(insults)
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = frame.select("doc_id", "toxic").where("doc_id < 900")
    model = toxicity.train(frame.where("doc_id < 900").drop("toxic"), labels)
    again = toxicity.train(frame.where("doc_id < 900").repartition(7).drop("toxic"), labels)
    assert abs(model.weights - again.weights).max() < 1e-3
    tested = toxicity.score(frame.where("doc_id >= 900").selectExpr("*", "'old' AS score"), model)
    assert tested.columns == ["doc_id", "toxic", "score"]
    wrong = [row for row in tested.collect() if (row.score >= 0.7) != row.toxic]
    assert len(wrong) <= 6

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "Zorgle! " * 9), (None, " ")], "doc_id bigint, text string")
    scores = [row.score for row in toxicity.score(odd, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] < 0.5


def test_without_toxic_texts_all_scores_are_zero(spark):
    frame = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score(frame, toxicity.train(frame, none)).first().score == 0
    assert toxicity.score(frame.limit(0), toxicity.train(frame.limit(0), none)).count() == 0
