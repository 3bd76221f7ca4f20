"""Pre-tokenization as configured by a tokenizer file: splitting text into spans that BPE merges never cross."""

import json
import os
import re
import unicodedata
from functools import cached_property
from pathlib import Path

import regex
from tokenizers import Tokenizer

# The split pattern implied by a tokenizer file's `ByteLevel` step.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_UNICODE = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - set(VISIBLE_BYTES)))
}
UNICODE_TO_BYTE = {character: byte for byte, character in BYTE_TO_UNICODE.items()}

WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
KNOWN_NORMALIZERS = [{"type": "NFC"}, WHITESPACE_NORMALIZER, {"type": "Lowercase"}]
IRREGULAR_WHITESPACE_PATTERN = re.compile(r"\s(?:\s+|(?<! ))")

# Python treats the four ASCII separators as whitespace and lowercases capital sigma based on its position in the word.
INCOMPATIBLE_CHARACTERS = "\x1c\x1d\x1e\x1f\N{GREEK CAPITAL LETTER SIGMA}"
PICTOGRAPHS = "\U0001f300-\U0001faff"


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def to_byte_level(text: str) -> str:
    """Encode a text's UTF-8 bytes in the byte-level BPE alphabet."""
    return text.encode().decode("latin-1").translate(BYTE_TO_UNICODE)


def read_bytes(spelled: str) -> str:
    """Decode the output of `to_byte_level`. Invalid UTF-8 bytes become replacement characters."""
    return spelled.translate(UNICODE_TO_BYTE).encode("latin-1").decode(errors="replace")


class PreTokenizer:
    """Applies the normalization and pre-tokenization steps of a byte-level BPE file from the `tokenizers` library.

    Python's string functions are several times faster than the library, which tracks offsets. The two use different
    Unicode versions, however, so text with characters they may handle differently falls back to the library.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.special_ids = _get_special_token_ids(config["added_tokens"])
        self.normalizers = _get_steps(config["normalizer"], "normalizers")
        if any(step not in KNOWN_NORMALIZERS for step in self.normalizers):
            raise ValueError(f"Unsupported normalizer: {self.normalizers}")
        self.pattern = regex.compile(
            _get_split_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.unsettled = re.compile(f"[^{_get_stable_unicode_ranges()}{PICTOGRAPHS}]")

    @cached_property
    def library(self) -> Tokenizer:
        """The `tokenizers.Tokenizer` for this file, loaded lazily."""
        return Tokenizer.from_str(self.definition)

    def split(self, text: str) -> list[str]:
        """Split a full text into pre-tokens, in order. Each special token is a single pre-token."""
        pretokens = []
        for index, segment in enumerate(self.specials.split(text)):
            if index % 2:
                pretokens.append(segment)
            elif self.unsettled.search(segment):
                pretokens += self._split_by_library(segment)
            else:
                pretokens += self.pattern.findall(
                    self._normalize(segment), concurrent=False
                )
        return pretokens

    def _normalize(self, text: str) -> str:
        for step in self.normalizers:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Lowercase":
                text = text.lower()
            else:
                text = IRREGULAR_WHITESPACE_PATTERN.sub(" ", text)
        return text

    def _split_by_library(self, text: str) -> list[str]:
        if self.normalizers:
            text = self.library.normalizer.normalize_str(text)
        return [
            read_bytes(encoded)
            for encoded, _ in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _get_steps(config: dict | None, steps_key: str) -> list[dict]:
    return [] if config is None else config.get(steps_key, [config])


def _get_special_token_ids(added_tokens: list[dict]) -> dict[str, int]:
    for token in added_tokens:
        if not token["special"] or any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(f"Unsupported added token: {token}")
    return {token["content"]: token["id"] for token in added_tokens}


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


def _get_stable_unicode_ranges() -> str:
    """Return regex ranges for the characters assigned in Unicode 3.2 whose major category has not changed."""
    flags = bytearray(0x10000)
    for character in map(chr, range(0x10000)):
        old_cat = unicodedata.ucd_3_2_0.category(character)
        new_cat = unicodedata.category(character)
        flags[ord(character)] = (
            old_cat not in ("Cn", "Cs")
            and old_cat[0] == new_cat[0]
            and character not in INCOMPATIBLE_CHARACTERS
        )
    return "".join(
        f"\\u{run.start():04x}-\\u{run.end() - 1:04x}"
        for run in re.finditer(b"\x01+", flags)
    )
