"""The filtering stages on documents with repeated and missing ids.

All documents here are made up for the tests.
"""

import random

from skyroute.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, digest string, dropped int"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def docs(spark, rows):
    """Documents with columns whose names the stages use inside."""
    return spark.createDataFrame([(i, t, "en", "a", None, "x", "y", 3) for i, t in rows], SCHEMA)


def kept(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_one_of_equal_documents_stays(spark):
    a, b, c = prose(1), prose(2), prose(3)
    frame = docs(spark, [(1, a), (2, a.upper()), (2, b), (3, b), (3, b), (None, c), (None, c), (None, a),
                         (4, None), (5, ""), (6, c + " x")])
    found = stages.drop_exact_duplicates(spark, frame, "")
    assert found.columns == frame.columns
    # Document 2 has two texts: one is the copy that stays, the other a copy of document 3.
    assert kept(found) == sorted([(2, a.upper()), (3, b), (None, c), (5, ""), (6, c + " x")], key=str)
    assert stages.drop_exact_duplicates(spark, frame.where("false"), "").count() == 0


def test_one_of_similar_documents_stays(spark):
    a, b, c = prose(1), prose(2), prose(3)
    frame = docs(spark, [(1, a), (2, a + " more"), (2, b), (None, a + " end"), (3, c), (4, None), (5, "")])
    found = stages.drop_near_duplicates(spark, frame, "")
    assert found.columns == frame.columns
    rows = kept(found)
    assert sum(text is not None and text.startswith(a) for _, text in rows) == 1
    assert {text for _, text in rows if text is None or not text.startswith(a)} == {b, c, None, ""}
    assert stages.drop_near_duplicates(spark, frame.where("false"), "").count() == 0
