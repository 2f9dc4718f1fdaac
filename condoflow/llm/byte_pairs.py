"""Token ids of a byte-level vocabulary file."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken

#: How byte-level vocabularies split a text into words before merging, in a form that never backtracks into a word.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoder for a ``.json`` file of a byte-level byte-pair tokenizer.

    It gives the ids that the tokenizers library gives, about eight times as fast.  A file
    that changes texts first or splits them by another pattern is refused.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    splitter = content.get("pre_tokenizer") or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    if not plain or content.get("normalizer") or content["model"].get("ignore_merges"):
        raise ValueError(f"{path}: not a plain byte-level vocabulary")
    letters = _byte_letters()
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    vocabulary = content["model"]["vocab"].items()
    ranks = {bytes(letters[c] for c in token): rank for token, rank in vocabulary if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it is visible, else the next from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of a text; strings of special tokens inside it become those tokens."""
    return np.asarray(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32)
