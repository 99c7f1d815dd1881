"""The corpus pipeline and the ready-made jobs over a small invented corpus."""

import random
import zlib

import pytest

import corpus_pipeline
from playerlens.llm import jobs

OWN = ("score", "n_lines", "n_dropped", "n_replaced", "component_id")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Texts of random words: every fifth one is toxic, some are copies, and
    thirty share a line. People and addresses are made up."""
    r = random.Random(2)
    say = lambda n: " ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(n))
    texts = [say(60) + (" awful" if i % 5 == 0 else "") for i in range(600)]
    for i in range(1, 301, 10):
        texts[i] += "\nThis line is on thirty pages"
    for i in range(2, 102, 10):
        texts[i + 400] = texts[i]
    texts[3], texts[4], texts[6] = None, "", "write to jo@example.org " + say(40)
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "web", len(t or ""), *("own" for _ in OWN)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in OWN)
    spark.createDataFrame(docs, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(5, 600)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_work_and_leaves_other_columns_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"]: r for r in docs.collect()}
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.dtypes == docs.dtypes
        after[name] = {r["doc_id"]: r for r in out.collect()}
        for i, row in after[name].items():
            assert all(row[c] == "own" for c in OWN) and row["n_chars"] == len(row["text"] or "")
        assert stage(spark, docs.where("doc_id < 0"), folder).count() == 0
    assert set(after["toxicity"]) >= {i for i in kept if i % 5} and not {i for i in after["toxicity"] if i % 5 == 0 and i > 9}
    assert not any("thirty pages" in (r["text"] or "") for r in after["line dedup"].values()) and len(after["line dedup"]) == 600
    assert set(kept) - set(after["near copies"]) == set(range(402, 502, 10))
    assert "jo@example.org" not in after["private data"][6]["text"] and after["private data"][7]["text"] == kept[7]["text"]
    pieces = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(after["toxicity"]) - set(range(402, 502, 10))


def test_held_out_labels_are_not_learned(spark, folder):
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert len(rows) == 600 and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] > 9]
    assert sum((r["score"] > 0.5) == (r["doc_id"] % 5 == 0) for r in held) > 0.95 * len(held)


@pytest.mark.parametrize(
    "job", [jobs.packed_documents, jobs.near_copy_classes, jobs.document_quality, jobs.documents_without_common_lines, jobs.document_licences]
)
def test_jobs_return_every_document(spark, folder, job):
    assert {r["doc_id"] for r in job(spark, folder).select("doc_id").collect()} == set(range(600))
