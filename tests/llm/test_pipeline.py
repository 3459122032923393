"""The corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

from corpus_pipeline import run

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(n))


def _write(spark, folder, texts, questions):
    rows = [(i, text, "en", "made-up", text and len(text)) for i, text in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(questions, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect_and_clean_documents_stay(spark, fresh_dir):
    question = "How many litres of water fill a round tank that is three metres wide and two metres deep?"
    secret = "password = Zx81kQw09LmNp47"  # made up
    texts = [
        (1, _prose(1)),
        (2, _prose(1) + " end"),  # a near copy of the first
        (3, f"{_prose(3)}. {question} {_prose(4)}"),
        (4, f"{_prose(5)}\n{secret}\n{_prose(6)}"),
        (5, "too short"),
        (6, None),
        (7, _prose(7)),
        (7, _prose(7)),
    ]
    _write(spark, fresh_dir, texts, [(1, question), (2, None)])
    rows = run(spark, fresh_dir).select("doc_id").collect()
    assert sorted(r.doc_id for r in rows) == [1, 4, 7]


def test_empty_tables_give_an_empty_result(spark, fresh_dir):
    _write(spark, fresh_dir, [], [])
    assert run(spark, fresh_dir).count() == 0
