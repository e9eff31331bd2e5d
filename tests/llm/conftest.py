import pytest

from catchwise.sources.session import shared_root, ship_library

SCHEMA = "doc_id long, text string, lang string, source string, _key string, shard int, score double"

#: Made-up texts with everything that may be odd about a text.
ODD = [None, "", " \n\t ", "one", "One two three four", "a b c d e\na b c d e\n", "ÀB  é ▁   　x", "日本語 text\r\nwith 😀 emoji",
       "İstanbul K ſ", "x" * 5000, "word " * 3000, "All rights reserved.  CC BY, CC-BY", "$$$ ### | & <b>", "\x00 zero"]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of texts with ids from 0 and extra columns whose names the operators use themselves."""
    ship_library(spark)
    shared_root(spark)
    return lambda texts, ids=None: spark.createDataFrame(
        [(i, t, None, "s", "k", 1, 0.5) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


@pytest.fixture(scope="session")
def odd(documents):
    """Odd texts, with two rows that repeat and a row without an id."""
    return documents([*ODD, ODD[5], ODD[5], "no id"], [*range(len(ODD)), 5, 5, None])
