import hashlib
import json
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from branchvoice.llm.bpe import BpeCodec, encode_texts
from branchvoice.llm.bpe_model import BpeModel
from branchvoice.llm.transducer import Transducer, compile_transducer
from tests.helpers import assert_rows
from tests.llm.helpers import EDGE_CASE_ROWS, make_corpus, with_clashing_columns

MODELS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85  ​́'!7aAİΣßǅ²😀",
    *[
        "  ",
        "'s",
        "'LL",
        "the",
        "The,",
        "é",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
    ],
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=20
).map("".join)


def model_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def mmap_transducer(tmp_path_factory, lexicon) -> Transducer:
    path = tmp_path_factory.mktemp("lexicon") / "arcs"
    path.write_bytes(compile_transducer(lexicon))
    return Transducer(str(path))


@pytest.fixture(scope="module", params=MODELS)
def encoders(request, tmp_path_factory):
    path = model_path(request.param)
    model = BpeModel(path.read_text(encoding="utf-8"))
    words = ["the", "The,", " the", "😀", ""]
    lexicon = dict(zip(map(str.encode, words), model.encode_words(words).to_pylist()))
    return (
        model,
        mmap_transducer(tmp_path_factory, lexicon),
        Tokenizer.from_file(str(path)),
    )


KEYS = st.text("abé", max_size=4).map(str.encode)


@given(st.dictionaries(KEYS, st.lists(st.integers(0, 2), max_size=3)), st.lists(KEYS))
@settings(deadline=None)
def test_transducer_lookup_matches_lexicon(tmp_path_factory, lexicon, extra_words):
    words = [b"skipped", *lexicon, *extra_words]
    actual = mmap_transducer(tmp_path_factory, lexicon).look_up(
        pa.array(words, pa.binary()).slice(1)
    )
    assert actual.to_pylist() == [lexicon.get(word) for word in words[1:]]


def test_transducer_shares_suffixes_across_words_with_different_ids(tmp_path_factory):
    lexicon = {
        stem + b"ing": [i, 99] for i, stem in enumerate([b"k", b"r", b"s", b"w"])
    }
    assert (
        mmap_transducer(tmp_path_factory, lexicon).arcs == len("krsw") + len("ing") + 1
    )


@given(st.lists(TEXTS, min_size=1, max_size=5))
@settings(deadline=None, max_examples=400)
def test_encode_and_decode_match_reference_tokenizer(encoders, texts):
    model, lexicon, reference = encoders
    ids = encode_texts(pa.array(texts, pa.string()), model, lexicon)
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    expected_texts = reference.decode_batch(ids.to_pylist(), skip_special_tokens=False)
    assert model.decode(ids).to_pylist() == expected_texts


def test_tied_pair_merges_match_reference_across_word_lengths(encoders):
    model, _, reference = encoders
    stems = ["a", "ab", "aab", "!", "mississippi", "é"]
    words = [(stem * 70)[:length] for stem in stems for length in range(70)]
    expected = [reference.encode(word, add_special_tokens=False).ids for word in words]
    assert model.encode_words(words).to_pylist() == expected
    assert model.encode_words([]).to_pylist() == []


@given(st.lists(st.integers(0, 300) | st.integers(0, 60_000), max_size=8))
@settings(deadline=None)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(encoders, ids):
    model, _, reference = encoders
    actual = model.decode(pa.array([None, [None, -1, *ids]], pa.list_(pa.int32())))
    assert actual.to_pylist() == ["", reference.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("lexicon_words", [0, 100])
def test_round_trip_handles_edge_cases_regardless_of_lexicon_size(spark, lexicon_words):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "abracadabra" * 20_000),
        (10, "".join(EDGE_CASE_FRAGMENTS)),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    reference = Tokenizer.from_file(str(model_path(MODELS[0])))

    def build_expected_row(doc_id, text, *_):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        checksum = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        return (
            doc_id,
            ids,
            len(ids),
            checksum,
            reference.decode(ids, skip_special_tokens=False),
        )

    codec = BpeCodec.compile(docs, MODELS[0], lexicon_words)
    assert_rows(codec.round_trip(docs), [build_expected_row(*row) for row in rows])


def test_round_trip_is_lossless_with_whitespace_preserving_model(spark):
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS))
    codec = BpeCodec.compile(docs, str(model_path(MODELS[1])))
    assert_rows(
        codec.decode(codec.encode(docs)),
        [(row[0], row[1] or "") for row in EDGE_CASE_ROWS],
    )


def test_rejects_model_with_unsupported_normalizer():
    spec = json.loads(model_path(MODELS[0]).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="supported"):
        BpeModel(json.dumps(spec | {"normalizer": {"type": "NFKD"}}))


def test_empty_table(spark):
    docs = make_corpus(spark, [])
    assert BpeCodec.compile(docs, MODELS[0]).round_trip(docs).isEmpty()
