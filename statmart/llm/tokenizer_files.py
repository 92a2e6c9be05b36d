"""Helpers for loading tokenizer files and inspecting the ``tokenizers`` JSON format.

Files are read on the driver and shipped with the tasks, so executors don't need a local copy.
"""

import os
from functools import cache
from pathlib import Path

import numpy as np

from statmart.errors import InputError
from statmart.llm.words import build_boundary_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Split pattern of the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The equivalent pattern for tokenizers that drop whitespace and use an end-of-word suffix instead.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin and Cyrillic text and common punctuation. All Unicode versions and regex engines classify these
# characters the same way, and NFC normalisation leaves them unchanged.
STABLE_CHARACTERS = "\t\n\r -~¡-ɏЀ-џ‐-‧"

_WHITESPACE = " \t\n\r"
_PUNCTUATION = ",.;:!?"


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. A bare filename is resolved relative to TOKENIZER_DIR."""
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "."), path)
    )
    if not file.is_file():
        raise InputError(
            f"There is no tokenizer file {file}; give its path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return file.read_bytes()


def get_pipeline_steps(spec: dict, component: str) -> list[dict]:
    """Return the steps of a tokenizer's ``normalizer`` or ``pre_tokenizer``, in order."""
    step = spec.get(component)
    if step is None:
        return []
    return (
        step[f"{component.replace('_', '')}s"] if step["type"] == "Sequence" else [step]
    )


def get_split_pattern(spec: dict) -> str:
    """Return a byte-level BPE tokenizer's pre-tokenizer regex, or raise `InputError` if unsupported."""
    added_tokens_supported = not any(
        token[option] or set(token["content"]) & set(_WHITESPACE + _PUNCTUATION)
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    model = spec["model"]
    has_unsupported_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    if (
        model["type"] == "BPE"
        and added_tokens_supported
        and not has_unsupported_options
    ):
        match get_pipeline_steps(spec, "pre_tokenizer"):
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
            ] if (
                pattern == WORD_PATTERN
            ):
                return WORD_PATTERN
    raise InputError(
        "The tokenizer must be byte-level BPE that splits by one of the two usual patterns"
    )


@cache
def word_cuts() -> np.ndarray:
    """Return the boundaries both split patterns share: before whitespace, or punctuation after a letter."""
    return build_boundary_table(
        {
            _WHITESPACE: lambda prev_char: prev_char.isprintable() and prev_char != " ",
            _PUNCTUATION: lambda prev_char: prev_char.lower().isalpha()
            and prev_char <= "ɏ",
        }
    )


def token_bytes(token: str) -> bytes:
    """Decode a byte-level token to its raw bytes."""
    return token.translate(_unicode_to_bytes()).encode("latin-1")


@cache
def _unicode_to_bytes() -> dict[int, int]:
    """Map code points from U+0100 onwards to the invisible Latin-1 bytes they encode in byte-level tokens."""
    invisible_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    return dict(enumerate(invisible_bytes, 0x100))
