import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import to_multiset, create_corpus_df, edge_case_rows, random_text
from ticksentry.llm import pfor, queries, tokenizer
from ticksentry.llm.corpus import read_table
from ticksentry.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)
from ticksentry.llm.tokenizer import PieceEncoder, default_tokenizer_file

WHOLE = Tokenizer.from_file(default_tokenizer_file())
PIECE_ENCODER = PieceEncoder(WHOLE.to_str())
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0   　aZé7.!?,'<|😀漢",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def encode_whole(text: str | None, reference_tokenizer: Tokenizer = WHOLE) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_piecewise(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.pieces(pa.array(texts, pa.string())).token_ids()
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=8,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(texts):
    assert encode_piecewise(PIECE_ENCODER, texts) == [
        encode_whole(text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 500)
    for seed in (0, 1, 0, 2, 1):
        assert encode_piecewise(PIECE_ENCODER, [random_text(seed, 80)]) == [
            encode_whole(random_text(seed, 80))
        ]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    word_tokenizer = Tokenizer.from_file(
        str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
    )
    texts = ["Hello,  World. it's", "", random_text(1, 50)]
    assert encode_piecewise(PieceEncoder(word_tokenizer.to_str()), texts) == [
        encode_whole(text, word_tokenizer) for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 70_000])
@pytest.mark.parametrize(
    "usual_bits, outlier_share", [(0, 0), (0, 0.1), (5, 0.03), (15, 0.24), (32, 0)]
)
def test_pfor_round_trip(count, usual_bits, outlier_share):
    rng = np.random.default_rng(count)
    inliers = rng.integers(0, 2**usual_bits, count)
    outliers = rng.integers(2**31, 2**32, count)
    values = np.where(rng.random(count) < outlier_share, outliers, inliers)
    assert pfor.decode(*pfor.encode(values))[:count].tolist() == values.tolist()


def test_pfor_patches_outliers_without_increasing_block_bit_width():
    values = 40_000 + np.arange(256) % 8
    values[[3, 200]] = 50_000
    index, packed = pfor.encode(values)
    assert index[["base", "width", "high_width", "exceptions"]].tolist() == [
        (40_000, 3, 11, 2)
    ]
    assert len(packed) == 96 + 5


def test_edge_case_rows_are_stored_in_id_order_across_files(spark, tmp_path):
    rows = edge_case_rows() + [
        (100 - seed, random_text(seed, 200)) for seed in range(60)
    ]
    write_token_files(
        create_corpus_df(spark, rows), str(tmp_path), end_id=50256, file_tokens=5000
    )
    # Simulate an orphaned partial file left by a failed task.
    (tmp_path / "tokens-00000-00000-lost.pfor").write_bytes(b"torn")
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is None, id_ or 0)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    expected = [
        (id_, np.array([*encode_whole(text), 50256], "<u4").tobytes())
        for id_, text in rows
    ]
    assert to_multiset(
        (row.doc_id, bytes(row.ids)) for row in stored_rows
    ) == to_multiset(expected)
    assert spark.read.parquet(str(tmp_path / "manifest")).count() > 5


def test_supports_range_reads_and_rejects_truncated_file(spark, tmp_path):
    write_token_files(
        create_corpus_df(spark, [(1, random_text(1, 900))]), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.pfor")
    with open_token_file(str(path)) as file:
        assert (
            file.ids(700, 1300).tolist() == encode_whole(random_text(1, 900))[700:1300]
        )
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="size"), open_token_file(str(path)):
        pass


def test_empty_input_writes_empty_stream_and_rejects_overwrite(spark, tmp_path):
    write_token_files(create_corpus_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(create_corpus_df(spark, []), str(tmp_path))


def test_sample_token_stream_matches_reference_tokenizer(spark, data_dir):
    expected, start = [], 0
    for row in read_table(spark, data_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*encode_whole(row.text), 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(queries.token_stream(spark, data_dir)) == to_multiset(expected)
