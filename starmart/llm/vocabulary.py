"""Readers for public byte-level vocabulary files, and the pattern that splits texts for them."""

from __future__ import annotations

import base64
import json
import os

#: Published split pattern of the byte-level vocabularies; spelled out white space keeps it equal in all regex engines.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def byte_letters() -> dict[str, int]:
    """The byte behind each letter in which JSON vocabularies write tokens.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def read_merges(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Merges of a JSON vocabulary in order, and its special strings."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = byte_letters()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
    merges = [(bytes(letters[c] for c in left), bytes(letters[c] for c in right)) for left, right in pairs]
    return merges, [t["content"] for t in stored["added_tokens"]]
