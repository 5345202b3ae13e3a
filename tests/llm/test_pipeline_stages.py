"""The filtering stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import types as T

import corpus_pipeline
from gatehouse.llm.texts import annotate

ENGLISH = ("The river rises in the hills above the town and flows past the old mill before it reaches the sea. "
           "People who live there say that its water was once clear enough to drink, which nobody would try today.")
GERMAN = ("Der Fluss entspringt in den Bergen oberhalb der Stadt und fließt an der alten Mühle vorbei bis zum Meer. "
          "Die Leute dort sagen, dass sein Wasser einmal so klar war, dass man es trinken konnte.")


def test_stages_keep_columns_named_like_results(spark):
    rows = [(1, ENGLISH, "en", 0.5, "a", "x"), (2, GERMAN, "de", None, None, "y"), (3, None, None, 1.0, "c", None),
            (4, "", "en", 1.0, "d", "z"), (5, "again and again " * 60, "en", 2.0, "e", "w"), (6, "12 34", None, 3.0, "f", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, n_words string, `kept` string")
    told = corpus_pipeline.known_language(spark, docs, "")
    assert told.columns == docs.columns
    assert {tuple(r) for r in told.collect()} >= set(rows[:2]) and not {r.doc_id for r in told.collect()} & {3, 4, 6}
    clean = corpus_pipeline.little_repetition(spark, docs, "")
    assert clean.columns == docs.columns and sorted(map(tuple, clean.collect())) == rows[:2]
    lines = corpus_pipeline.one_of_each_line(spark, clean, "")
    assert lines.columns == docs.columns and sorted(map(tuple, lines.collect())) == rows[:2]
    for stage in (corpus_pipeline.known_language, corpus_pipeline.little_repetition):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_texts_reach_workers_once_and_in_small_slices(spark):
    docs = spark.createDataFrame([(i, "ab " * 10) for i in range(50)] + [(50, "c" * 200), (51, None)], "doc_id long, text string").coalesce(1)

    def together():
        return lambda texts: [[pc.sum(pc.binary_length(texts)).as_py() or 0] * len(texts)]

    for keep, sent in ((None, 2), (["doc_id"], 2), (["text"], 1)):
        found = annotate(docs, "text", [("slice_bytes", T.LongType())], together, keep, most=100)
        assert found._jdf.queryExecution().analyzed().children().head().output().size() == sent
        assert found.columns == [*(keep or docs.columns), "slice_bytes"]
        assert sorted({r.slice_bytes for r in found.collect()})[-2:] == [90, 200]
