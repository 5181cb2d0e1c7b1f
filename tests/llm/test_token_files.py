"""Test token encoding and the round trip of token IDs through ORC files."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException

from tests import support
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_reference_token_ids, prose
from tillhouse.llm.recipes import TOKENIZER_FILE
from tillhouse.llm.token_files import OrcLayout, read_token_files, write_token_files
from tillhouse.llm.tokenizing import Encoder, resolve_tokenizer_path


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def named_encoder(request):
    return request.param, Encoder(
        Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    )


@settings(deadline=None)
@given(texts=st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text()))
def test_encoder_matches_reference_token_ids(named_encoder, texts):
    name, encoder = named_encoder
    expected = [[*get_reference_token_ids(text, name), 7] for text in texts]
    assert encoder(pa.array(texts, pa.string()), 7).to_pylist() == expected


def test_token_ids_round_trip_in_document_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), *(prose(n, n) for n in range(300))]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, texts),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER_FILE),
            1,
        )
    ids = [[*get_reference_token_ids(text), 1] for text in texts]
    lengths = list(map(len, ids))
    expected = list(zip(range(len(ids)), accumulate(lengths, initial=0), lengths, ids))
    assert support.collect_sorted(read_token_files(spark, str(tmp_path))) == expected

    paths = sorted(tmp_path.glob("tokens/*.orc"))
    arrow_table = pa.concat_tables(map(orc.read_table, paths))
    assert len(paths) > 1 and arrow_table["ids"].to_pylist() == ids
    with pytest.raises(AnalysisException):
        write_token_files(
            documents(spark, texts),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER_FILE),
            1,
        )


def test_orc_stripes_support_parallel_reads_and_doc_id_pushdown(spark, tmp_path):
    even_ids_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    single_file_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    layout = OrcLayout(stripe_bytes=64 * 1024, bloom_false_positives=1e-4)
    with support.settings(spark, single_file_conf):
        write_token_files(
            even_ids_df,
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER_FILE),
            1,
            layout,
        )
        tokens_df = read_token_files(spark, str(tmp_path))
        assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 1
    (path,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(path).nstripes > 1 and orc.ORCFile(path).row_index_stride == 1000
    assert "EqualTo(doc_id,5000)" in support.get_physical_plan(
        tokens_df.filter("doc_id = 5000")
    )

    def count_decoded_rows(doc_id):
        filtered_df = spark.read.orc(str(path)).filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert (count_decoded_rows(5000), count_decoded_rows(5001)) == (1000, 0)
