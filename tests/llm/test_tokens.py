import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from linemill.llm import queries
from linemill.llm.bpe import ByteBpe
from linemill.llm.pieces import SPLIT_PATTERN, tokenizer_file
from linemill.llm.prefix_bpe import PrefixTable, Vocabulary
from linemill.llm.seekable import CorruptFileError, FrameReader
from linemill.llm.tables import table
from linemill.llm.token_files import Encoder, read_tokens, write_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, text_of
from tests.support import assert_same_rows, collect_rows

WHITESPACE_CHARS = "  \n\t\r\x0b\x1c\x85\xa0\u2003\u3000"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aeé1.=😀漢",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
LETTERS = st.text("aabent=", max_size=400).map(str.encode)


@pytest.fixture(scope="module", params=[queries.RANKS, "byte_bpe_multi_50k.tiktoken"])
def both(request):
    vocabulary = Vocabulary(Path(tokenizer_file(request.param)).read_bytes())
    return vocabulary, build_reference_encoding(vocabulary)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(tokenizer_file(queries.TOKENIZER)).read_text("utf-8"))


@pytest.fixture(scope="module")
def tokenize():
    return load_reference_tokenizer(queries.TOKENIZER)


def build_reference_encoding(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_prefix_encoding_matches_tiktoken(both, texts):
    vocabulary, reference = both
    ids = vocabulary.encode_all(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert vocabulary.decode_all(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(TEXT, st.integers(0, 40), st.integers(0, 9), TEXT)
def test_splice_matches_full_reencoding(both, text, start, length, replacement):
    vocabulary, reference = both
    spliced = vocabulary.splice(
        reference.encode_ordinary(text), start, start + length, replacement
    )
    assert spliced == reference.encode_ordinary(
        text[:start] + replacement + text[start + length :]
    )


@settings(deadline=None)
@given(LETTERS, LETTERS, LETTERS, LETTERS)
def test_incremental_prefix_table_updates_match_full_rebuild(
    both, head, old, new, tail
):
    vocabulary, _ = both
    prefix_table = PrefixTable(vocabulary, head)
    prefix_table.append(old + tail * 20)
    prefix_table.replace(len(head), len(head + old), new)
    assert prefix_table.last == PrefixTable(vocabulary, head + new + tail * 20).last
    assert prefix_table.ids(len(head)) == PrefixTable(vocabulary, head).ids()


def test_edit_in_long_word_recomputes_bounded_range(both):
    vocabulary, reference = both
    word = "".join(random.Random(0).choices("etaoin", k=20_000))
    prefix_table = PrefixTable(vocabulary, word.encode())
    assert prefix_table.replace(9000, 9003, b"q") < 3 * vocabulary.longest
    assert prefix_table.ids() == reference.encode_ordinary(
        f"{word[:9000]}q{word[9003:]}"
    )


def test_decode_rejects_unknown_token_ids(both):
    with pytest.raises(IndexError):
        both[0].decode_all(pa.array([[10**6]]))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_piecewise_encoding_matches_full_text_encoding(encoder, tokenize, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(tokenize, texts))


def test_column_functions_handle_edge_case_rows(spark, tokenize):
    bpe = ByteBpe(spark, tokenizer_file(queries.RANKS))
    docs = documents(spark, [*EDGE_CASE_TEXTS, "one"], [None] * 8).withColumn(
        "ids", bpe.encode("text")
    )
    at_end = lit(None).cast("int")
    appended = bpe.splice("ids", at_end, at_end, lit("s too"))
    rows = docs.select("text", "ids", bpe.decode("ids"), appended).collect()
    assert len(rows) == 8
    for text, ids, decoded, spliced_ids in rows:
        assert (ids, decoded) == (tokenize(text), (text or "").encode())
        assert spliced_ids == tokenize(f"{text or ''}s too")
    assert queries.encode_documents(documents(spark, [])).count() == 0


def test_queries_match_reference_tokenizer_on_sample_data(
    spark, data_dir, tokenize, as_if_large
):
    corpus_dir = str(data_dir / "sf0.01")
    digests = []
    index = []
    offset = 0
    for doc_id, text in sorted(
        collect_rows(table(spark, corpus_dir, "documents").select("doc_id", "text"))
    ):
        ids = tokenize(text)
        serialized_ids = " ".join(map(str, ids))
        hashes = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, text)
        )
        digests.append((doc_id, len(ids), *hashes))
        index.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), digests)
    assert_same_rows(queries.token_file_index(spark, corpus_dir), index)


@pytest.mark.parametrize(
    "name, end_id", [(queries.TOKENIZER, 0), ("word_bpe_49k.json", 70_000)]
)
def test_token_files_round_trip(spark, tmp_path, as_if_large, name, end_id):
    texts = [
        "no id",
        "twice",
        "twice",
        *EDGE_CASE_TEXTS,
        *(text_of(generate_words(n, 40)) for n in range(60)),
    ]
    ids = [None, -5, -5, *range(len(texts) - 3)]
    output_dir = str(tmp_path / "with space")
    write_tokens(
        documents(spark, texts, ids),
        output_dir,
        tokenizer_file(name),
        end_id,
        file_bytes=900,
    )
    expected, offset = [], 0
    for doc_id, tokens in zip(ids, map(load_reference_tokenizer(name), texts)):
        expected.append((doc_id, offset, len(tokens) + 1, [*tokens, end_id]))
        offset += len(tokens) + 1

    shards = sorted(Path(output_dir, "shards").iterdir())
    compressed = b"".join(shard.read_bytes() for shard in shards)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    token_ids = np.frombuffer(decompressed, "<u4" if end_id else "<u2").tolist()
    assert len(shards) > 8 and token_ids == [
        token for row in expected for token in row[3]
    ]

    # Simulate a partial file left by a failed task attempt.
    Path(output_dir, "shards", "tokens-000000-0000-lost.zst").write_bytes(
        b"half a file"
    )
    assert_same_rows(read_tokens(spark, output_dir), expected)
    lookup_ids = [-5, 30, 31, 50, 10**9]
    assert_same_rows(
        read_tokens(spark, output_dir, lookup_ids),
        [r for r in expected if r[0] in lookup_ids],
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, texts), output_dir, tokenizer_file(name), end_id)


def test_detects_corruption_only_in_requested_frames(spark, tmp_path):
    docs = documents(spark, ["first text", "second text"]).coalesce(1)
    write_tokens(docs, str(tmp_path / "out"), tokenizer_file(queries.TOKENIZER), 0)
    (shard,) = (tmp_path / "out" / "shards").iterdir()
    # Flip one bit to corrupt the first document's token IDs.
    data = bytearray(shard.read_bytes())
    data[10] ^= 1
    reader = FrameReader(pa.BufferReader(bytes(data)))
    assert [len(ids) for ids in reader.read(np.array([1]))] == [3]
    with pytest.raises(CorruptFileError, match="checksum"):
        list(reader.read(np.array([0])))
    for truncated in (data[:-1], data[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(bytes(truncated)))


def test_empty_dataset(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path / "out"),
        tokenizer_file(queries.TOKENIZER),
        0,
    )
    assert read_tokens(spark, str(tmp_path / "out")).count() == 0
