"""Test the BPE transducer against tiktoken and rank-based merging, and streaming against one-shot decoding."""

import os
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm import jobs
from keyfold.llm.bpe import SPLIT_PATTERN, Codec, read_ranks
from keyfold.llm.transducers import BpeTransducer, Utf8StreamDecoder, merge_by_rank
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows


def _load_tokenizers(file_name: str) -> tuple[Codec, tiktoken.Encoding]:
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    return Codec(ranks), tiktoken.Encoding(
        file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    return _load_tokenizers(request.param)


@settings(deadline=None, max_examples=400)
@given(
    text=st.text(
        st.characters(max_codepoint=0x52F) | st.sampled_from("  \n'stlle000=-漢字😀 ")
    )
)
def test_encoding_matches_tiktoken_and_round_trips(encoders, text):
    codec, reference = encoders
    assert codec.encode(text).tolist() == reference.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    ranks = {bytes([byte]): byte for byte in range(256)}
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    reference = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    assert set(Codec(ranks, pattern)._split(text)) == set(
        bytes(reference.encode_ordinary(text)).decode()
    )


def test_newly_assigned_code_points_match_tiktoken(encoders):
    codec, reference = encoders
    text = "it\u088f's \U000323b0'll 1\U00011de0't"
    assert codec.encode(text).tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize(
    "unit", ["a", "ab", "0", "-", "=-", " ", "\n", "é", "😀", "ÃÂ", "<|endoftext|>"]
)
def test_long_repeated_sequences_match_tiktoken(encoders, unit):
    codec, reference = encoders
    assert codec.encode(unit * 3001).tolist() == reference.encode_ordinary(unit * 3001)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", max_size=40),
)
def test_transducer_with_small_arc_cache_matches_merge_by_rank(tokens, piece):
    ranks = {token.encode(): rank for rank, token in enumerate([*"abc", *tokens])}
    expected = (
        [piece.encode()] if piece in tokens else merge_by_rank(piece.encode(), ranks)
    )
    assert BpeTransducer(ranks, max_arcs=5).encode(piece.encode()) == [
        ranks[token] for token in expected
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=5,
        ).map(bytes)
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_token(encoders):
    codec, _ = encoders
    ids = codec.encode("\U00013000").tolist()
    assert list(codec.decode_stream([token_id] for token_id in ids)) == [
        *[""] * (len(ids) - 1),
        "\U00013000",
        "",
    ]


def test_tokenizer_handles_edge_case_column_values(spark):
    tokenizer = jobs.load_default_tokenizer(spark)
    docs_df = create_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS], True
    )
    expected = [(text or "",) for text in EDGE_CASE_TEXTS]
    assert_same_rows(
        docs_df.select(tokenizer.decode(tokenizer.encode("text"))), expected
    )
    assert_same_rows(
        tokenizer.round_trip(docs_df.union(docs_df)).select("decoded"), expected * 2
    )
    assert tokenizer.round_trip(docs_df.limit(0)).collect() == []
    edge_case_ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(64, NULL, -5, 999999)) AS t(ids)"
    )
    assert_same_rows(
        edge_case_ids_df.select(tokenizer.decode("ids")), [("",), ("",), ("a���",)]
    )


def test_job_matches_tiktoken(spark, any_dir):
    def compute_digests(doc: dict) -> tuple:
        ids = encoding.encode_ordinary(doc["text"] or "")
        texts = (" ".join(map(str, ids)), doc["text"] or "")
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    _, encoding = _load_tokenizers(jobs.RANKS_FILE)
    docs = pq.read_table(f"{any_dir}/documents.parquet").to_pylist()
    assert_same_rows(jobs.token_digests(spark, any_dir), map(compute_digests, docs))
