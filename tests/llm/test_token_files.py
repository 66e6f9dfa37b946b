"""Tests for token ids against the reference tokenizer, and data skipping in ORC token files."""

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import settings as limits
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.token_files import OrcLayout, read_token_files, write_token_files
from shelfcast.llm.tokenizing import Encoder, count_tokens, default_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    sample_texts,
)
from tests.support import rows_per_task, sample_data, override_settings, collect_tuples

FRAGMENTS = [*" \n\r\t\x0b\x1f\x85\xa0 　'.|1é語🙂", "  ", "'s", "the", "<|endoftext|>"]


@cache
def load_tokenizers(name):
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json, 0)


def encode(text, name="byte_bpe_50k.json"):
    return [*load_tokenizers(name)[0].encode(text, add_special_tokens=False).ids, 0]


def expected_token_layout(texts):
    ids = [encode(texts[doc_id]) for doc_id in sorted(texts)]
    return list(
        zip(sorted(texts), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@limits(deadline=None, max_examples=300)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
@example(texts=["the end\n\n", "", "the next"])
def test_word_cache_does_not_change_token_ids(name, texts):
    actual = load_tokenizers(name)[1].encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [encode(text, name) for text in texts]


def test_edge_cases_round_trip_and_existing_dataset_is_not_overwritten(spark, tmp_path):
    write_token_files(
        make_documents(spark, EDGE_CASE_ROWS), str(tmp_path), default_tokenizer_path()
    )
    assert collect_tuples(
        read_token_files(spark, str(tmp_path))
    ) == expected_token_layout(EDGE_CASE_TEXTS)
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            make_documents(spark, []), str(tmp_path), default_tokenizer_path()
        )
    write_token_files(
        make_documents(spark, []), str(tmp_path / "empty"), default_tokenizer_path()
    )
    assert read_token_files(spark, str(tmp_path / "empty")).isEmpty()


def test_orc_files_are_sorted_splittable_by_stripe_and_support_data_skipping(
    spark, tmp_path
):
    texts = {2 * n: random_text(n, 80) for n in range(2000)}
    layout = OrcLayout(stripe_bytes=2**16, bloom_error_rate=1e-6, compression="none")
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k"}
    ):
        write_token_files(
            make_documents(spark, texts),
            str(tmp_path),
            default_tokenizer_path(),
            0,
            layout,
        )
    files = [orc.ORCFile(path) for path in sorted((tmp_path / "tokens").glob("*.orc"))]
    n_stripes = sum(file.nstripes for file in files)
    expected = expected_token_layout(texts)
    assert n_stripes > len(files) > 1
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == sorted(
        texts
    )
    assert sum(file.content_length for file in files) < 2.5 * sum(
        row[2] for row in expected
    )
    assert collect_tuples(read_token_files(spark, str(tmp_path), [7, 3000])) == [
        expected[1500]
    ]

    tokens_df = spark.read.orc(str(tmp_path / "tokens"))
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert len(rows_per_task(tokens_df)) > len(files)

    def count_scanned_rows(doc_id):
        filtered_df = tokens_df.filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(3000) < len(texts) / len(files)
    # This id is within a stripe's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(3) == 0


def test_counts_tokens_for_every_row_including_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8.
    docs_df = spark.sql(
        "VALUES (1, null, '?'), (1, string(x'61ff'), '?') t(doc_id, text, n_tokens)"
    )
    assert collect_tuples(count_tokens(docs_df, default_tokenizer_path())) == [
        (1, 1),
        (1, len(encode("a�"))),
    ]


def test_job_round_trips_sample_data(spark):
    data_dir = sample_data("sf0.001")
    assert collect_tuples(jobs.token_file_export(spark, data_dir)) == [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in expected_token_layout(sample_texts(data_dir))
    ]
