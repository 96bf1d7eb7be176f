"""Columns and types of every query over a folder of tables."""

from __future__ import annotations

import pytest
from conftest import data_dir

from strata.llm import queries

COLUMNS = {
    "judged_urls": {"page_id": "bigint", "host": "string", "path": "string", "rule": "string", "verdict": "string"},
    "documents_without_repeats": {"doc_id": "bigint", "n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string"},
    "source_mix": {"doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"},
    "near_copies": {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint"},
    "exact_copies": {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"},
    "token_round_trip": {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"},
    "nearest_vectors": {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "double"},
    "phrases": {"lang": "string", "rank": "bigint", "phrase": "string", "a": "bigint", "l": "bigint", "r": "bigint", "n": "bigint", "score": "bigint"},
    "best_matches": {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"},
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns(spark, name):
    found = dict(getattr(queries, name)(spark, data_dir("sf0.001")).dtypes)
    assert COLUMNS[name].items() <= found.items()
