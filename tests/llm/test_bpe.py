"""Tests for byte-pair encoding: parity with the `tokenizers` package and round trips."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starcast.llm import queries
from starcast.llm.bpe import BytePairCodec
from starcast.operators.frames import create_small_df
from tests.llm.support import collect_by_id, documents, random_text, read_texts

PIECES = [*"aaab  \n\t'sd19.!éİΣσ漢😀\0\x1c\x85\xa0́ 　", "<|endoftext|>", "<|", "'LL"]
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        "  ",
        "a" * 999,
        "!" * 64,
        "ΟΔΟΣ ΟΔΟΣ.",
        "x<|startoftext|><|endoftext|> y",
    ],
    random_text(300_000, 0),
    *("".join(random.Random(seed).choices(PIECES, k=30)) for seed in range(500)),
]


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_query_matches_tokenizers_package(spark, medium_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    texts = read_texts(medium_dir)
    actual = collect_by_id(queries.compute_token_digests(spark, medium_dir))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        assert actual[doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(p).hexdigest() for p in payloads),
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_tokenizers_package(spark, name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    codec = BytePairCodec(vocabulary_path(name))
    encoded_df = codec.encode(documents(spark, EDGE_CASE_TEXTS))
    actual = collect_by_id(encoded_df.withColumn("decoded", codec.decode("ids")))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id][2:] == (
            ids,
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        assert name != "byte_bpe_50k.json" or actual[doc_id].decoded == (text or "")


def test_rows_are_independent_and_unknown_ids_are_skipped(spark):
    codec = queries.load_word_codec()
    rows = codec.encode(documents(spark, [(None, "a"), (1, "a"), (1, "a")])).collect()
    assert len(rows) == 3 and len({tuple(row.ids) for row in rows}) == 1
    assert codec.encode(documents(spark, [None])).first().ids == []
    assert (
        codec.encode(documents(spark, [])).select(codec.decode("ids")).collect() == []
    )
    invalid_ids_df = create_small_df(
        spark, [(None,), ([-5, *rows[0].ids, None, 10**6],)], "ids array<int>"
    )
    assert [
        text for (text,) in invalid_ids_df.select(codec.decode("ids")).collect()
    ] == ["", "a</w>"]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(vocabulary_path("word_bpe_49k.json")).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps({**spec, "normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="no plain byte-level BPE"):
        BytePairCodec(str(tmp_path / "other.json"))
