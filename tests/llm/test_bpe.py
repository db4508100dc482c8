"""Test byte-pair encoding against the ``tokenizers`` library. The fuzzed texts are synthetic."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteloom.llm import bpe, jobs
from tests.comparison import to_tuples
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    read_table_rows,
    generate_words,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎ ​　\0aB'İΣßé́1²٣.😀𝐀中�",
    *(
        "  ",
        "the",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "</w>",
        "ab" * 60,
    ),
]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_encode_and_decode_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(bpe, "_PORTION_BYTES", 20_000)
    rng = random.Random(1)
    tokenizer = jobs.load_tokenizer(name)
    reference = library(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        f"a{chr(code)}1" for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts += ["=" * length for length in range(90, 100)] + [
        generate_words(1, 5000).replace(" ", "")
    ]
    ids = pa.concat_arrays(list(tokenizer.encode_batches([pa.array(texts)])))
    expected = reference.encode_batch(texts, add_special_tokens=False)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    decoded = pa.concat_arrays(list(tokenizer.decode_batches([ids]))).to_pylist()
    assert decoded == reference.decode_batch(ids.to_pylist(), skip_special_tokens=False)


@pytest.mark.parametrize(
    "rows", ["stored", make_edge_case_documents(), []], ids=["stored", "odd", "empty"]
)
def test_job_matches_reference_tokenizer(spark, small_data, tmp_path, rows):
    rows = (
        read_table_rows(small_data, "documents", "doc_id", "text")
        if rows == "stored"
        else rows
    )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    reference, expected = library(WORD_LEVEL), []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append((doc_id, len(ids), *map(plain.sha256, texts)))
    assert_rows(jobs.token_round_trip(spark, str(tmp_path)), expected)


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = jobs.load_tokenizer(BYTE_LEVEL)
    rows = make_edge_case_documents()
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), tokenizer), tokenizer
    )
    assert_rows(
        decoded_df.select("doc_id", "decoded"), [(i, text or "") for i, text in rows]
    )


def test_handles_invalid_utf8_and_unknown_token_ids(spark):
    tokenizer = jobs.load_tokenizer(BYTE_LEVEL)
    invalid_text = F.lit(b"a\xff").cast("string").alias("text")
    encoded_df = bpe.encode(spark.range(1).select(invalid_text), tokenizer)
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    decoded_df = bpe.decode(invalid_ids_df.union(encoded_df.select("ids")), tokenizer)
    assert to_tuples(decoded_df.select("decoded")) == [("",), ("ab",), ("a�",)]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        jobs.load_tokenizer("other.json", str(tmp_path))
