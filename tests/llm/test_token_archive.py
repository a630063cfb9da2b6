"""Lossless round-trip tests for the entropy coder and the token archive. Data corruption is simulated."""

import numpy as np
import pytest

from shoreledger.llm import rans
from shoreledger.llm.pieces import read_tokenizer
from shoreledger.llm.token_archive import read_archive, write_archive
from tests.llm.support import sorted_rows, make_documents_df, prose
from tests.llm.test_bpe import BYTES, FRAGMENTS, WORDS, reference_round_trip


def make_encoded_block(
    n_ids: int, vocab_size: int = 70_000
) -> tuple[np.ndarray, rans.RansCodec, rans.EncodedBlock]:
    ids = np.random.default_rng(n_ids).zipf(1.3, n_ids) % vocab_size
    codec = rans.RansCodec(
        rans.normalize_frequencies(np.bincount(ids, minlength=vocab_size))
    )
    return ids, codec, codec.encode(ids)


@pytest.mark.parametrize("n_kinds", [1, 2, 70_000])
@pytest.mark.parametrize(
    "n_ids", [1, rans.LANES + 1, rans.SEGMENT_IDS, 2 * rans.SEGMENT_IDS + 1]
)
def test_block_round_trip_preserves_token_ids(n_ids, n_kinds):
    ids, codec, block = make_encoded_block(n_ids, n_kinds)
    assert np.array_equal(codec.decode(block, 0, n_ids), ids)


def test_encoded_size_is_close_to_entropy_bound():
    ids, _, block = make_encoded_block(10 * rans.SEGMENT_IDS, 5000)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        len(block.words) + len(block.checkpoints)
        < 1.02 * -(counts * np.log2(counts / len(ids))).sum() / 8
    )


def test_normalization_keeps_rare_token_frequency_nonzero():
    frequencies = rans.normalize_frequencies(np.array([30 * 10**12, 0, 1]))
    assert frequencies.tolist() == [2**rans.SCALE_BITS - 1, 0, 1]


def test_corruption_is_detected_and_isolated_to_one_segment():
    ids, codec, block = make_encoded_block(3 * rans.SEGMENT_IDS)
    corrupted = block._replace(
        words=block.words[:100] + bytes([block.words[100] ^ 1]) + block.words[101:]
    )
    with pytest.raises(ValueError, match="segment 0 .* checksum"):
        codec.decode(corrupted, 0, len(ids))
    start = rans.SEGMENT_IDS + 5
    end = 2 * rans.SEGMENT_IDS + 9
    assert np.array_equal(codec.decode(corrupted, start, end), ids[start:end])


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_archive_round_trip_preserves_documents_and_offsets(
    spark, without_broadcasts, tmp_path, file
):
    rows = [
        (None, "no id"),
        (-4, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, "".join(FRAGMENTS)),
    ]
    rows += [
        (3, prose(3, 30_000, "cc")),
        *((n, prose(n, n % 40)) for n in range(10, 400, 2)),
    ]
    write_archive(
        make_documents_df(spark, rows[::-1]),
        str(tmp_path),
        read_tokenizer(file),
        end_id=2,
        block_ids=300,
    )

    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*reference_round_trip(file, text)[0], 2], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert sorted_rows(read_archive(spark, str(tmp_path))) == sorted_rows(expected)
    assert sorted_rows(
        read_archive(spark, str(tmp_path), between=(3, 91))
    ) == sorted_rows(row for row in expected[1:] if 3 <= row[0] <= 91)
    assert (
        spark.read.parquet(str(tmp_path / "blocks"))
        .filter("part > 0 AND offset > 0")
        .count()
        > 5
    )
