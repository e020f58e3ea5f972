"""Incremental loads, backfills and memo screening."""

import re
import tempfile
import unicodedata

import pytest

from fxcorridor.plans import loads
from fxcorridor.sources.tables import load_tables
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows


def test_stopped_load_resumes_without_loss_or_doubling(spark):
    data = sf_dir("odd")
    out = tempfile.mkdtemp(prefix="curated-")
    table = loads.CuratedTable(spark, out)
    assert loads.load_new_files(spark, data, table, batch_days=10, max_steps=2) == 2
    loads.load_new_files(spark, data, table, batch_days=10)
    again = loads.load_new_files(spark, data, table, batch_days=10)
    assert again == 0
    once = loads.incremental_curated_load(spark, data)
    assert_same_rows(table.read(), once.toPandas())
    files = load_tables(spark, data).extract_files.count()
    assert table.loaded_files().count() == files


def _fold(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def _brute_force_matches(text, terms):
    folded = _fold(text)
    out = []
    for term in terms:
        pattern = r"(?<![^\W_])" + re.escape(_fold(term)) + r"(?![^\W_])"
        if term not in out and re.search(pattern, folded):
            out.append(term)
    return out
