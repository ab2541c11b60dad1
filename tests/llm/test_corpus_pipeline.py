"""What the stages of the corpus pipeline keep, on tables made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from larder.llm.jobs import END_ID, WORD_VOCABULARY

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LINE = "This line stands in many of the documents."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 39 are clean; the others are junk, empty, copies, or hold the benchmark's item."""
    rng = random.Random(21)
    vocabulary = ["".join(rng.choices(["ta", "re", "in", "so", "mel", "on", "ki"], k=rng.randint(1, 4))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item = prose(40)
    texts = {i: prose(150) for i in range(40)}
    texts[3] += f"\n{LINE}"
    texts[7] += f"\n{LINE}"
    texts |= {50: None, 51: "", 52: "too short", 53: "the same eight words again and again here " * 20}
    texts |= {60: texts[5], 61: texts[5], 62: f"{prose(60)} {item} {prose(60)}"}
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [{r.doc_id for r in docs.collect()}]
    for _, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    # The lines of exact copies go first, so that two empty documents are left, near copies of each other.
    assert kept[0] - kept[1] == {50, 51, 52, 53} and kept[1] == kept[2]
    assert len(kept[2] - kept[3]) == 1 and kept[2] - kept[3] <= {60, 61}
    assert kept[3] - kept[4] == {62} and set(range(40)) <= kept[4]
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert LINE in texts[3][0] and LINE not in texts[7][0]
    assert all(len(text) == n for text, n in texts.values())


def test_packed_ids_are_those_of_the_kept_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    expected = {r.doc_id: library.encode(r.text, add_special_tokens=False).ids + [END_ID] for r in docs.collect()}
    found: dict[int, list[int]] = {}
    for piece in sorted(pipeline.run(spark, folder).collect(), key=lambda p: (p.doc_id, p.start)):
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert found == expected


def test_empty_tables_pass_all_stages(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
