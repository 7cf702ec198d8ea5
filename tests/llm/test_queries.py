"""The named jobs on the smallest data set: whole tables, declared columns, and columns derived in SQL."""

import hashlib
import re
import zlib

import pytest

from tillhouse.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_license_columns(spark, folder, texts):
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    rows = queries.license_notices(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        at = {(i, n) for p, n in names.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()}
        starts = sorted(i for i, _ in at)
        base = ",".join(sorted({n for _, n in at}))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(words), len(at), *((starts[0], starts[-1]) if at else (None, None)), base)
        assert set(filter(None, base.split(","))) <= set(r.labels.split(",")) and (r.score > 0) == bool(r.labels)


def test_private_data_columns(spark, folder, texts):
    rows = queries.private_data(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.n_email for r in rows)
    for r in rows:
        spans = [s for s in r.spans.split(",") if s.split(":")[0] in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r.n_email == sum(s.startswith("email:") for s in spans)


def test_languages_of_held_out_documents(spark, folder):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    own = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and truth[r.doc_id]]
    assert sum(own) / len(own) > 0.95


def test_other_jobs_cover_their_tables(spark, folder, texts):
    count = lambda t: spark.read.parquet(f"{folder}/{t}.parquet").count()
    assert queries.embedding_duplicates(spark, folder).count() == count("embeddings")
    assert queries.page_texts(spark, folder).where("n_chars > 0").count() == count("pages")
    assert queries.document_scores(spark, folder).count() == len(texts)
    assert queries.shingle_duplicates(spark, folder).count() == len(texts)
    assert queries.packed_sequences(spark, folder).select("doc_id").distinct().count() == len(texts)
    assert queries.benchmark_leaks(spark, folder).count() > 0
