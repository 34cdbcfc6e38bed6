"""Tests comparing corpus queries with their reference implementations on the sample and edge-case corpora."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from patronlens.llm import queries
from tests.helpers import assert_tables_equal
from tests.llm.brute_force import sha256


def collect_by_doc_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: tuple(row[1:]) for row in rows}


@pytest.mark.parametrize("query", [queries.repetition_verdicts, queries.bpe_round_trip])
def test_per_document_query_prunes_columns_and_avoids_shuffle(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "Exchange" not in plan and plan.count("over_slabs(") == 1
