"""Load a byte-level BPE tokenizer file into the lookup tables and rules used by the transducers."""

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import tokenizers

from cupel.llm.transducer import MergeTransducer, TextDecoder

# Tokenizer files map printable bytes to the same code points, and all other bytes to U+0100 and onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_OTHER_BYTES)
}

# Pre-tokenization patterns: the byte-level default, and the one for tokenizers with an end-of-word suffix.
_SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Splitting between a non-whitespace character and a space is safe: no word or normalization spans that boundary.
_WORD_END = re.compile(r"(?<=\S) ")
_CHUNK_CHARS = 1 << 16

# Capacity of each of the two `_WordCache` generations, and the maximum length of a cached word.
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_CHARS = 64


class Tokenizer:
    """The vocabulary, merges and pre-tokenization rules loaded from a `tokenizers` JSON file.

    Two variants are supported: byte-level BPE without normalization, and byte-level BPE that normalizes case and
    whitespace and uses an end-of-word suffix. Any other file is rejected.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        self._folds = _normalizes_text(config)
        self._rules = json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        )
        self._decodes_bytes = config["decoder"] is not None
        self._word_end = model["end_of_word_suffix"] or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        vocab = model["vocab"] | self.special_ids
        self.size = max(vocab.values()) + 1
        self._spellings = {token_id: token for token, token_id in vocab.items()}
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        inner_ids, final_ids = (
            [vocab[char + suffix] for char in alphabet]
            for suffix in ("", self._word_end)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._word_ids = _WordCache(self.transducer, inner_ids, final_ids)

    def encode(self, text: str, special_tokens: bool = True) -> Iterator[bytes]:
        """Yield the token ids of a text as little-endian 32-bit integers, one chunk at a time.

        If `special_tokens` is false, special tokens in the text are encoded as ordinary text.
        """
        parts = (
            self._special.split(text) if special_tokens and self.special_ids else [text]
        )
        for index, part in enumerate(parts):
            if index % 2:
                yield self.special_ids[part].to_bytes(4, "little")
                continue
            for chunk in _iter_chunks(part, _CHUNK_CHARS):
                yield b"".join(map(self._word_ids.__getitem__, self._words(chunk)))

    def decoder(self, readable: bool = False) -> TextDecoder:
        """Return the decoder defined by the file, or one that joins the raw tokens with spaces if there is none.

        With `readable`, tokens are decoded to text in the latter case too, with a space after each word.
        """
        if readable or self._decodes_bytes:
            return TextDecoder(self._content_bytes)
        return TextDecoder(self._spelled_bytes, b" ")

    def _words(self, chunk: str) -> list[str]:
        """Split a chunk into words, using Python's Unicode tables for stable characters and `tokenizers` otherwise."""
        word_pattern, unstable_pattern = self._patterns
        if not unstable_pattern.search(chunk):
            return word_pattern.findall(
                unicodedata.normalize("NFC", chunk).lower() if self._folds else chunk
            )
        if _WORD_END.search(chunk):
            return [
                word for part in _iter_chunks(chunk, 1) for word in self._words(part)
            ]
        normalized = (
            self._library.normalizer.normalize_str(chunk) if self._folds else chunk
        )
        return [
            _token_to_bytes(word).decode()
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile(
            "("
            + "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            + ")"
        )

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern]:
        """The regexes that match a word of stable characters and any unstable character, respectively."""
        characters = list(map(chr, range(0x10000)))
        pattern = _BARE_WORD_PATTERN if self._folds else _SPACED_WORD_PATTERN
        for category in "LN":
            pattern = pattern.replace(
                rf"\p{{{category}}}",
                "".join(
                    c for c in characters if unicodedata.category(c)[0] == category
                ),
            )
        return re.compile(pattern), re.compile(
            f"[^{re.escape(''.join(filter(_has_stable_normalization, characters)))}]"
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._rules)

    @cached_property
    def _spelled_bytes(self) -> list[bytes]:
        return [
            self._spellings.get(token_id, "").encode() for token_id in range(self.size)
        ]

    @cached_property
    def _content_bytes(self) -> list[bytes]:
        def decode_token(token: str) -> bytes:
            if token in self.special_ids:
                return token.encode()
            stem = token.removesuffix(self._word_end)
            return _token_to_bytes(stem) + (b"" if stem == token else b" ")

        return [
            decode_token(self._spellings.get(token_id, ""))
            for token_id in range(self.size)
        ]


class _WordCache(dict[str, bytes]):
    """Cache of packed token ids for recently used words. Cache misses are encoded by the transducer.

    `inner_ids` and `final_ids` map each byte to its symbol inside a word and at the end of a word, respectively.
    """

    def __init__(
        self, transducer: MergeTransducer, inner_ids: list[int], final_ids: list[int]
    ):
        super().__init__()
        self._transducer = transducer
        self._inner_ids = inner_ids
        self._final_ids = final_ids
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or self._encode(word.encode())
        if len(self) >= _MAX_CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        symbols = chain(
            map(self._inner_ids.__getitem__, word[:-1]), [self._final_ids[word[-1]]]
        )
        ids = bytearray()
        for token_id in self._transducer.tokens(symbols):
            ids += token_id.to_bytes(4, "little")
        return bytes(ids)


def _normalizes_text(config: dict) -> bool:
    """Return whether the tokenizer is the normalizing variant. Raise `ValueError` if it is unsupported."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    options = ("single_word", "lstrip", "rstrip", "normalized")
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
        and (byte_level.get("type"), byte_level.get("add_prefix_space"))
        == ("ByteLevel", False)
        and (config["decoder"] or byte_level)["type"] == "ByteLevel"
    )
    if (
        is_plain_bpe
        and not splits
        and byte_level["use_regex"]
        and config["normalizer"] is None
    ):
        return False
    bare_word_splits = [
        {
            "type": "Split",
            "pattern": {"Regex": _BARE_WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
    ]
    lowercases = config["normalizer"] == {
        "type": "Sequence",
        "normalizers": _LOWERCASE_NORMALIZERS,
    }
    if (
        is_plain_bpe
        and splits == bare_word_splits
        and not byte_level["use_regex"]
        and lowercases
    ):
        return True
    raise ValueError("the file isn't one of the supported kinds of byte-level BPE")


def _has_stable_normalization(character: str) -> bool:
    """Return whether a character is handled identically across Unicode versions and by Python and `tokenizers`.

    Only Python lowercases sigma based on its position in the word and treats the four separator controls as whitespace.
    """
    category = unicodedata.category(character)
    has_stable_category = category == unicodedata.ucd_3_2_0.category(
        character
    ) and category not in ("Cn", "Cs")
    return has_stable_category and character not in "Σ\x1c\x1d\x1e\x1f"


def _iter_chunks(text: str, min_chars: int) -> Iterator[str]:
    start = 0
    while boundary := _WORD_END.search(text, start + min_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
