"""Display text, analysis text and tokenising."""

from faultline.functions.text import analysis_text, display_text, split_dotted, tokenize
from tests.helpers import frames, summary_rows


def test_tokenize_matches_whitespace_rule(spark):
    texts = ["A  b\tC ", " a", "", "  ", "x\x0by\fz\r"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [["a", "", "b", "c"], ["", "a"], [""], [], ["x", "y", "z"]]


def test_tokenize_agrees_with_mllib_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer

    texts = ["Hello  World", "\tTabbed\ttext ", "ÀB c", "", "   ", "trailing\n\n", "a.b c"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ours = [r[0] for r in df.select(tokenize("t")).collect()]
    theirs = [r["w"] for r in Tokenizer(inputCol="t", outputCol="w").transform(df).collect()]
    assert ours == theirs


def test_split_dotted_only_replaces_dots(spark):
    df = spark.createDataFrame([("a.b,c:d.e",), (None,)], "m string")
    got = [r[0] for r in df.select(split_dotted("m")).collect()]
    assert got == ["a b,c:d e", None]


def test_analysis_text_skips_null_parts(spark):
    df = summary_rows(spark, [{"message": "a.b", **frames(None, "c.d"), "Number": 1, "batch_id": 1}])
    assert df.select(analysis_text()).first()[0] == "a b c d"


def test_display_text_keeps_empty_parts_and_skips_nulls(spark):
    df = summary_rows(spark, [
        {"date_time": "2026-11-02 00:00:00.000", "log_level": "", "multi_thread_id": None,
         "message": "m.x", **frames("E", None), "Number": 0, "batch_id": 1},
        {"Number": 0, "batch_id": 2},
    ])
    got = [r[0] for r in df.orderBy("batch_id").select(display_text()).collect()]
    assert got == ["2026-11-02 00:00:00.000  m.x E", ""]
