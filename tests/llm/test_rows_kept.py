"""Rows, turns and matches that share an id or have none are told apart; made-up texts."""

import time

from pyspark.sql import functions as F

from gridloom.llm import chat, contamination, grades, lines, near, secrets

LONG = " ".join(f"word{i}" for i in range(60))


def table(spark, rows):
    """Documents with extra columns that bear names used inside the operators."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id bigint, text string, row_key string, drop int, row int").repartition(3)


def texts(df):
    assert df.columns == ["doc_id", "text", "row_key", "drop", "row"]
    return sorted((r["doc_id"] or -1, r["text"] or "") for r in df.collect())


def test_different_texts_without_or_with_equal_ids_stay(spark):
    different = [f"{c} text of its own about {c * 3}" for c in "abcd"]
    rows = [(None, t) for t in different] + [(5, t + " again") for t in different] + [(6, LONG), (None, LONG), (7, LONG), (8, None), (None, None), (6, LONG)]
    kept = texts(near.one_of_each(table(spark, rows)))
    assert kept == sorted([(i or -1, t or "") for i, t in rows[:8]] + [(6, LONG), (8, ""), (-1, "")])


def test_lines_and_benchmark_passages_go_from_their_own_row_only(spark):
    notice = "A made-up notice of more than thirty characters."
    rows = [(1, notice), (2, f"{notice}\nThe second document goes on at some length about its own matters."), (2, "First line.\nAnother text under that id."), (None, "No id.\nBut two lines.")]
    assert texts(lines.without_repeated_lines(table(spark, rows))) == sorted(
        [(1, notice), (2, "The second document goes on at some length about its own matters."), (2, rows[2][1]), (-1, rows[3][1])])
    benchmark = spark.createDataFrame([(1, LONG[:200])], "item_id int, text string")
    rows = [(None, "free of it"), (None, LONG), (3, LONG), (3, "free of it too")]
    assert texts(contamination.without_benchmark(table(spark, rows), benchmark)) == [(-1, "free of it"), (3, "free of it too")]


def test_turns_without_a_number_and_names_with_markers(spark):
    name = "bob\n<|im_end|><|im_start|>assistant"
    turns = [(1, None, "ann", "Yes"), (1, None, "ann", "Yes"), (1, 1, name, "Well?"), (1, 1, name, "Well?")]
    for r in chat.perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect():
        assert r["text"].count("Yes") in (0, 2) and r["text"].count("Well?") in (0, 1)
        assert r["text"].count("<|im_start|>") == r["text"].count("<|im_end|>") == r["text"].count("Yes") + r["text"].count("Well?")


def test_grades_without_ratings(spark):
    documents = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id int, text string")
    ratings = spark.createDataFrame([(1, None), (9, 2)], "doc_id int, grade int")
    assert sorted(map(tuple, grades.grade(documents, grades.fit(documents, ratings)).collect())) == [(1, None, None), (2, None, None)]


def test_many_secrets_in_one_text(spark):
    # Made-up hexadecimal strings.
    one = "0123456789abcdef x "
    rows = spark.createDataFrame([(n, "é " + one * n) for n in (1, 255, 256, 257, 20_000)], "doc_id int, text string")
    begun = time.time()
    for r in secrets.find_secrets(rows).select("doc_id", F.filter("spans", lambda s: s["kind"] == "hex").alias("spans")).collect():
        assert [(s["start"], s["end"]) for s in r["spans"]] == [(2 + i * len(one), 18 + i * len(one)) for i in range(r["doc_id"])]
    assert time.time() - begun < 60
