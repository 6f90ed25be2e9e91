"""Training the toxicity classifier on labelled documents."""

import math

from faultline.llm import toxicity


def test_training_sees_the_features_of_whole_texts(spark):
    """Repeats, case, digits and null texts change nothing about the weights."""
    # Texts and labels are made up for this test.
    texts = [("You AWFUL awful pest, go away 42 times", 1), ("What a lovely lovely garden in May", 0), (None, 0)] * 20
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in docs.where(~toxicity.held_out()).collect()}
    expected = toxicity.fit(*zip(*[(t or "", toxic) for i, (t, toxic) in enumerate(texts) if i in kept], strict=True))
    found = toxicity.train(docs, labels)
    assert found.keys() == expected.keys() and len(found) > 5
    assert all(math.isclose(found[k], expected[k], abs_tol=1e-6) for k in found)
