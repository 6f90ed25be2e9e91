import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def docs(spark):
    """Texts made up for the tests, with nulls, blanks, repeats and a column of a clashing name."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base), (2, base), (3, base.replace("word30 ", "")), (4, "quite other words stand here today"), (5, ""), (6, None),
            (7, " \t\n"), (8, "tiny"), (8, "tiny"), (None, base), (9, "long " * 30_000), (10, "ünïcode 漢字 😀 <|endoftext|> it's  fine \n\n x")]
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component string")
