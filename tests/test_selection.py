"""Outlier cut-off, outliers, representatives and costs."""

from faultline.operators import alerts, selection


def _scored(spark, dists):
    return spark.createDataFrame([(i, f"t{i}", i % 2, float(d)) for i, d in enumerate(dists)],
                                 "batch_id long, analysis_text string, cluster int, square_distance double")


def test_threshold_counts_repeated_distances(spark):
    s = _scored(spark, [9, 7, 7, 5, 3, 3, 1])
    row = selection.outlier_threshold(s, 5).first()
    assert (row["n_rows"], row["threshold"]) == (7, 3.0)
    assert selection.outliers(s, 5).count() == 6


def test_threshold_with_fewer_rows_than_n(spark):
    s = _scored(spark, [2, 1])
    assert selection.outlier_threshold(s, 5).first()["threshold"] == 1.0
    assert selection.outliers(s, 5).count() == 2


def test_headline_breaks_ties_by_text(spark):
    s = spark.createDataFrame([(1, "b", 0, 5.0), (2, "a", 0, 5.0), (3, "c", 0, 1.0)],
                              "batch_id long, analysis_text string, cluster int, square_distance double")
    assert selection.headline_outlier(s).first()["analysis_text"] == "a"


def test_representatives_one_per_cluster(spark):
    s = spark.createDataFrame([(0, "z", "z", 1.0), (0, "a", "a", 1.0), (1, "m", "m", 0.5), (0, "b", "b", 2.0)],
                              "cluster int, display_text string, analysis_text string, square_distance double")
    reps = {r["cluster"]: r["display_text"] for r in selection.cluster_representatives(s).collect()}
    assert reps == {0: "a", 1: "m"}
    assert selection.nearest_members(s).count() == 3


def test_cost_per_cluster_and_total(spark):
    s = _scored(spark, [1.0, 2.0, 3.0])
    rows = {r["cluster"]: (r["rows"], r["wssse"]) for r in selection.clustering_cost(s, 3).collect()}
    assert rows == {0: (2, 4.0), 1: (1, 2.0), 2: (0, 0.0), None: (3, 6.0)}


def test_digest_body(spark):
    items = spark.createDataFrame([(1, "a"), (2, "b")], "item_no long, text string")
    row = alerts.alert_digest(items).first()
    assert row["n_items"] == 2 and row["body"].endswith("\r\r[a]\r\r[b]") and " 2 " in row["body"]
    assert row["body"].count("\r") == 2 + 4
    empty = alerts.alert_digest(items.limit(0)).first()
    assert empty["n_items"] == 0 and empty["body"].count("\r") == 2 and " 0 " in empty["body"]
