"""Every operator on repeated rows, missing ids, texts and sources, clashing columns, and on no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise.llm import (alignment, byte_bpe, class_model, exact_dedup, licenses, minhash, mixing, passages, quality,
                          secret_scan, simhash, token_files)
from lendwise.session import run_folder
from tests.llm.test_tokens import _json


def _files(docs):
    folder = run_folder(docs.sparkSession, "test-tokens")
    token_files.write_tokens(token_files.tokenize(docs, _json()), folder)
    return token_files.read_tokens(docs.sparkSession, folder)


PER_ROW = {
    "quality": quality.apply_quality_rules,
    "secrets": secret_scan.scan_secrets,
    "licenses": licenses.find_licenses,
    "byte_bpe": lambda docs: byte_bpe.decode(byte_bpe.encode(docs, byte_bpe.read_ranks()), byte_bpe.read_ranks()),
    "passages": lambda docs: passages.remove_repeated_passages(docs, sketch_power=16),
    "mixing": lambda docs: mixing.words_taken(mixing.mix_sources(docs)),
    "token_files": _files,
    "near_duplicates": simhash.near_duplicates,
    "class_model": lambda docs: class_model.score_documents(docs, F.col("doc_id") % 7 == 2),
    "exact_duplicates": exact_dedup.exact_duplicates,
    "alignment": lambda docs: alignment.align_tokens(docs, *alignment.read_tokenizers()),
    "similar_documents": minhash.near_duplicates,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_each_row_has_its_result(name, odd_corpus, no_rows):
    want = sorted(str(r["doc_id"]) for r in odd_corpus.select("doc_id").collect())
    assert sorted(str(r["doc_id"]) for r in PER_ROW[name](odd_corpus).select("doc_id").collect()) == want
    assert PER_ROW[name](no_rows).count() == 0


@pytest.mark.parametrize("stage", [quality.passing_documents, exact_dedup.without_copies, simhash.without_near_duplicates,
                                   mixing.mixed_documents])
def test_stages_keep_all_columns(stage, odd_corpus, no_rows):
    found = stage(odd_corpus)
    assert found.schema.simpleString() == odd_corpus.schema.simpleString() and found.count() > 0
    assert stage(no_rows).count() == 0
