"""Personal data beside other numbers. All numbers and addresses are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.llm.private_data import CARD, IP, PHONE, find_private_data, fit_redactor


def test_cards_and_phones_beside_other_numbers(spark):
    card = "4111111111111111"
    common = [
        text
        for i in range(60)
        for text in (f"pay {card} now", f"order 41111111111111{i + 20} sent", f"call +1 (826) 555-{4000 + i} today", f"host 10.0.{i}.7 up")
    ]
    beside = [f"pay {card} 4111111111111112 now", f"pay 12 {card} now", "call +1 (826) 555-4081 190.137.223.204 today"]
    docs = spark.createDataFrame(list(enumerate([*beside, *common])), "doc_id bigint, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_private_data(docs, fit_redactor(docs)).collect()}
    assert found[0] == [(CARD, 4, 20)]
    assert (CARD, 7, 23) in found[1]
    assert found[2] == [(IP, 23, 38), (PHONE, 5, 22)]


def test_every_document_teaches(spark):
    card = "4111111111111111"
    ids = [r.id for r in spark.range(4240).orderBy(F.xxhash64("id")).collect()]
    numbers = [text for i in range(120) for text in (f"pay {card} now", f"call +1 (826) 555-{4000 + i} 190.137.223.204 today")]
    texts = ["no number here"] * 4000 + numbers
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string")
    beside = spark.createDataFrame([(1, f"pay {card} 4111111111111112 now")], "doc_id bigint, text string")
    found = find_private_data(beside, fit_redactor(docs)).first()
    assert [tuple(s) for s in found.spans] == [(CARD, 4, 20)]
