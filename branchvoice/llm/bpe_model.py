"""Byte-level BPE model loaded from a `tokenizers` JSON file, for exact encoding and decoding.

Two model families are supported: those that drop whitespace and use an end-of-word suffix, and
those that keep a word's leading space. Text outside printable ASCII goes through the file's own
normaliser and pre-tokeniser, so that their Unicode tables apply.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from branchvoice.llm.batches import concat_list_groups, offsets
from branchvoice.llm.bpe_merges import MergeTable

_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_ASCII_WORD_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+")
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BEFORE_SPACE = re.compile(r"(?<=[!-~])(?= )")
# Each special token maps to a single placeholder character above the byte-level alphabet.
_FIRST_SPECIAL = 512


def _build_char_to_byte_map() -> dict[int, int]:
    """Map token code points to bytes. Non-printable bytes use code points above 255."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {
        256 + n: byte for n, byte in enumerate(others)
    }


def _drops_white_space(spec: dict) -> bool:
    """Return whether the model drops whitespace. Raise ValueError for unsupported models."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = ["dropout", "continuing_subword_prefix", "ignore_merges"]
    unsupported_flags = ["single_word", "lstrip", "rstrip", "normalized"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        and not any(
            re.search(r"\s", token["content"]) for token in spec["added_tokens"]
        )
        and steps[-1].get("type") == "ByteLevel"
        and not steps[-1]["add_prefix_space"]
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
    )
    if (
        is_plain_bpe
        and spec["normalizer"] is None
        and len(steps) == 1
        and steps[0]["use_regex"]
    ):
        return False
    has_word_normalizers = (spec["normalizer"] or {}).get(
        "normalizers"
    ) == _WORD_NORMALIZERS
    has_word_splitter = steps[:-1] == [_WORD_SPLITTER] and not steps[-1].get(
        "use_regex"
    )
    if is_plain_bpe and has_word_normalizers and has_word_splitter:
        return True
    raise ValueError(
        "Only plain byte-level BPE models, with or without word ends, are supported."
    )


class BpeModel:
    def __init__(self, model_json: str):
        spec = json.loads(model_json)
        self._drops_white_space = _drops_white_space(spec)
        self._joins_bytes = spec["decoder"] is not None
        self._ids = vocab = spec["model"]["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._merges = MergeTable(
            [(vocab[left], vocab[right]) for left, right in pairs],
            [vocab[left + right] for left, right in pairs],
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_pieces = {
            token: chr(code) for code, token in enumerate(self._special, _FIRST_SPECIAL)
        }
        self._inner_symbols = self._symbols("")
        self._last_symbols = self._symbols(spec["model"]["end_of_word_suffix"] or "")
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        empty_vocab_spec = spec | {"model": spec["model"] | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(
            json.dumps(empty_vocab_spec | {"added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._spellings = self._spell_tokens()

    def split_words(self, texts: pa.Array) -> pa.Array:
        """Split texts at boundaries that no token spans, so words can be encoded independently."""
        if self._drops_white_space:
            return pc.ascii_split_whitespace(texts)
        return pa.array(
            map(_BEFORE_SPACE.split, texts.to_pylist()), pa.list_(pa.string())
        )

    def encode_words(self, words: list[str]) -> pa.LargeListArray:
        """Return each word's token ids by pre-tokenising and batch-merging the distinct pieces."""
        piece_lists = pa.array(
            map(self._pieces, words), pa.list_(pa.string()), size=len(words)
        )
        pieces = piece_lists.flatten().dictionary_encode()
        lengths = pc.utf8_length(pieces.dictionary).to_numpy()
        concatenated = "".join(pieces.dictionary.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        symbols = self._inner_symbols[code_points]
        last_indices = offsets(lengths)[1:] - 1
        symbols[last_indices] = self._last_symbols[code_points[last_indices]]
        ids_by_piece = self._merges.merge(symbols, lengths).take(pieces.indices)
        return concat_list_groups(ids_by_piece, piece_lists.value_lengths().to_numpy())

    def _symbols(self, suffix: str) -> np.ndarray:
        """Build a lookup table from code point to initial token id, before any merges."""
        symbols = np.array(
            [0] * _FIRST_SPECIAL + list(self._special.values()), np.int32
        )
        for code in _build_char_to_byte_map():
            symbols[code] = self._ids[chr(code) + suffix]
        return symbols

    def _pieces(self, word: str) -> list[str]:
        if not self._around_special.search(word):
            return self._plain_pieces(word)
        pieces = []
        for part in self._around_special.split(word):
            placeholder = self._special_pieces.get(part)
            pieces += [placeholder] if placeholder else self._plain_pieces(part)
        return pieces

    def _plain_pieces(self, text: str) -> list[str]:
        if self._drops_white_space:
            if text.isascii() and text.isprintable():
                return _ASCII_WORD_PATTERN.findall(text.lower())
            text = self._normalizer.normalize_str(text)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _spell_tokens(self) -> pa.Array:
        char_to_byte = _build_char_to_byte_map()

        def to_bytes(token: str) -> bytes:
            if self._joins_bytes:
                return token.translate(char_to_byte).encode("latin-1")
            return token.encode()

        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in self._ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        return pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to text. If the model has no decoder, join tokens with spaces.

        Null lists decode to empty strings, and null or unknown ids are skipped.
        """
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        valid_offsets = offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
        list_offsets = valid_offsets[
            offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        token_lists = pa.LargeListArray.from_arrays(list_offsets, tokens.drop_null())
        if not self._joins_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())
