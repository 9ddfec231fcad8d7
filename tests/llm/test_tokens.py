"""Tests for encoding, token files and packing, using full-text tokenization as the reference."""

import itertools
import json
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    checksum,
    documents,
    generate_text,
    unpack_token_ids,
)
from tests.support import sort_rows, values
from tests.test_recovery import fail_first_attempt
from tillwatch.llm.corpus import TOKENIZER_FILE, open_encoder
from tillwatch.llm.queries import packed_pieces, token_file_index
from tillwatch.llm.tokens import encoding, files, packing
from tillwatch.llm.tokens.elias_fano import EliasFano
from tillwatch.llm.tokens.encoding import Encoder
from tillwatch.llm.tokens.files import read_token_files, write_token_files
from tillwatch.llm.tokens.packing import assemble_sequences, split_into_segments
from tillwatch.llm.tokens.shards import ShardReader
from tillwatch.llm.tokens.stems import LETTERS
from tillwatch.session import session_settings
from tillwatch.sources.scratch import stage

EDGE_CASE_FRAGMENTS = [*" \n\x0b\x1c\x85\xa0\u0301~ΣİJ", "'s", "<|endoftext|>"]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=1)
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [[*encode(text), 1] for text in texts]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def test_stem_is_tokenized_once_across_word_variants(spark, encode, monkeypatch):
    def encode_and_record(tokenizer, texts):
        recorded_texts.extend(texts)
        return original_encode_each(tokenizer, texts)

    encoder = open_encoder(spark)
    original_encode_each = encoding._encode_each
    recorded_texts = []
    monkeypatch.setattr(encoding, "_encode_each", encode_and_record)
    for text in ("Fähre fähre, fähre", "FÄHRE! Fähre's fähre."):
        assert encode_texts(encoder, [text]) == [encode(text)]
    assert " ".join(recorded_texts).lower().count("fähre") == 1


def test_characters_adjacent_to_stem_match_full_text_encoding(encoder, encode):
    affixes = [
        *map(chr, range(0x530)),
        *EDGE_CASE_FRAGMENTS,
        "’s",
        "中",
        "📦",
        "<\u0338",
        "</w>",
        LETTERS,
    ]
    texts = [
        f"{affix} Boa{affix} {affix}Boa BOA{affix}t, {affix}{affix}."
        for affix in affixes
    ]
    assert encode_texts(encoder, texts) == list(map(encode, texts))


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config.update(pre_tokenizer={"type": "WhitespaceSplit"}),
        lambda config: config["added_tokens"][0].update(content="oat,"),
        lambda config: config["added_tokens"][1].update(single_word=True),
        lambda config: config["model"].update(vocab={"b": 0, "t</w>": 1}, merges=[]),
    ],
    ids=[
        "keeps case",
        "keeps marks",
        "token in a word",
        "token stands alone",
        "lacks letters",
    ],
)
def test_encoder_matches_tokenizer_with_custom_config(
    spark, tokenizer_dir, tmp_path, change
):
    config = json.loads((tokenizer_dir / TOKENIZER_FILE).read_bytes())
    path = tmp_path / "t.json"
    change(config)
    path.write_text(json.dumps(config))
    tokenizer = Tokenizer.from_file(str(path))
    texts = ["Boat, barn", "boat<|endoftext|> BOAT"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(Encoder(spark, path), texts) == expected


def test_whitespace_preserving_tokenizer_receives_full_texts(spark, tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    text = "Two  spaces,\n\nand lines"
    ids, offsets = Encoder(spark, path).encode(pa.array([text, None]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )
    assert offsets.tolist() == [0, len(ids), len(ids)]


@given(st.integers(0, 1200), st.sampled_from([1, 300, 10**7, 2**64]), st.randoms())
def test_elias_fano_round_trips_any_slice(count, upper_bound, rng):
    numbers = np.random.default_rng(count).integers(
        upper_bound, size=count, dtype=np.uint64
    )
    numbers.sort()
    encoded = EliasFano.from_bytes(EliasFano.encode(numbers).to_bytes())
    start, stop = sorted(rng.randint(0, count) for _ in range(2))
    assert encoded.values(start, stop).tolist() == numbers[start:stop].tolist()
    assert encoded.values(0, count).tolist() == numbers.tolist()


def test_elias_fano_encoded_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    bits_per_offset = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < math.log2(1000) + 2.2


def test_token_file_index_matches_sequential_encoding(
    spark, small_dir, sample_texts, encode
):
    encoded = [[*encode(text), 1] for text in sample_texts.values()]
    starts = itertools.accumulate(map(len, encoded), initial=0)
    expected = zip(sample_texts, starts, map(len, encoded), map(checksum, encoded))
    assert values(token_file_index(spark, small_dir)) == list(expected)


@pytest.mark.parametrize(("end_id", "width"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_through_small_shards(
    spark, odd_docs, encoder, encode, tmp_path, end_id, width
):
    path = str(tmp_path / "token files é")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_token_files(odd_docs, path, encoder, end_id, tokens_per_file=1)
    rows = read_token_files(spark, path).orderBy("start").collect()
    expected = sort_rows(
        (doc_id, [*encode(text), end_id]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        sort_rows((row.doc_id, unpack_token_ids(row.ids)) for row in rows) == expected
    )
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in expected]

    shard_paths = sorted(Path(path).glob("*.bin"))
    assert len(shard_paths) >= 4
    with pa.OSFile(str(shard_paths[0])) as file:
        assert ShardReader(file).ids(0, 1).tolist() == unpack_token_ids(rows[0].ids)
    assert np.fromfile(
        shard_paths[0], width, rows[1].start
    ).tolist() == unpack_token_ids(rows[0].ids)
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, path, encoder, end_id)


def test_shard_reader_rejects_truncated_file():
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(bytes(100)))


def test_empty_input_produces_no_documents_or_sequences(
    spark, no_docs, encoder, out_dir
):
    write_token_files(no_docs, out_dir, encoder, 1)
    assert read_token_files(spark, out_dir).count() == 0
    assert (
        assemble_sequences(split_into_segments(no_docs, encoder, 2, 8), 8, 0).count()
        == 0
    )


def test_task_retries_are_idempotent(spark, encoder, encode, out_dir, monkeypatch):
    def stage_on_second_attempt(df, label, **options):
        return stage(fail_first_attempt(df), label, **options)

    for module in (files, packing):
        monkeypatch.setattr(module, "stage", stage_on_second_attempt)
    rows = [(n, generate_text(n, n)) for n in range(40)]
    expected_ids = [token for _, text in rows for token in (*encode(text), 2)]
    write_token_files(documents(spark, rows), out_dir, encoder, 2)
    stored_df = read_token_files(spark, out_dir).orderBy("start")
    segments_df = split_into_segments(documents(spark, rows), encoder, 2, 64)
    for result_df in (stored_df, segments_df.orderBy("sequence_id", "offset")):
        assert (
            unpack_token_ids(b"".join(row.ids for row in result_df.collect()))
            == expected_ids
        )


def test_packed_segments_match_reference_implementation(
    spark, small_dir, sample_texts, encode
):
    expected, position = [], 0
    for doc_id, text in sample_texts.items():
        ids, start = [*encode(text), 2], 0
        while start < len(ids):
            sequence_id, offset = divmod(position, 4096)
            segment = ids[start : start + 4096 - offset]
            metadata = doc_id, start, len(segment), checksum(segment), len(ids)
            expected.append((*metadata, sequence_id, offset))
            start = start + len(segment)
            position = position + len(segment)
    assert values(packed_pieces(spark, small_dir)) == expected


@pytest.mark.parametrize("by_id", [True, False])
def test_edge_case_rows_can_be_unpacked_from_segment_metadata(
    odd_docs, encoder, encode, by_id
):
    segments_df = split_into_segments(odd_docs, encoder, 2, 1000, by_id)
    sequences = sorted(assemble_sequences(segments_df, 1000, 0).collect())
    unpacked_docs = []
    assert {row.n_tokens for row in sequences[:-1]} == {1000}
    for row in sequences:
        for segment in row.pieces:
            unpacked_docs += [(segment.doc_id, [])] * (segment.start == 0)
            unpacked_docs[-1][1].extend(
                unpack_token_ids(row.ids)[
                    segment.offset : segment.offset + segment.length
                ]
            )
    assert sort_rows(unpacked_docs) == sort_rows(
        (doc_id, [*encode(text), 2]) for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("count", "last"), [(11, [2] * 3 + [7] * 5), (12, [2] * 4), (16, [2] * 8)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, count, last
):
    segments_df = split_into_segments(
        documents(spark, enumerate([""] * count)), encoder, 2, 8
    )
    sequences = values(
        assemble_sequences(segments_df, 8, pad_id=7), "sequence_id", "ids"
    )
    assert [unpack_token_ids(ids) for _, ids in sequences] == [[2] * 8, last]
