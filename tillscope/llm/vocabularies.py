"""Token ids of a byte-level vocabulary."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

BYTE_VOCABULARY = "byte_bpe_50k.json"

# How the vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def letters_of_bytes() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file, and the byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the code points from 256 on.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteVocabulary:
    """Encodes texts with a vocabulary whose ids are in the order of its merges.

    ``tiktoken`` does the work; the few texts that its pattern matcher gives up on,
    such as a million blanks in a row, go through ``tokenizers``, which gives the
    same ids more slowly.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.path = path
        self.marks = {token["content"]: token["id"] for token in content["added_tokens"]}
        letters = letters_of_bytes()
        ranks = {bytes(map(letters.__getitem__, token)): number for token, number in content["model"]["vocab"].items()
                 if token not in self.marks}
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *self.marks.values()]))
        for token, number in ranks.items():
            self.token_bytes[number] = token
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.marks)
        self.slow: Tokenizer | None = None

    def ids(self, text: str, marks: bool = True) -> np.ndarray:
        """The ids of a whole text; with ``marks``, special tokens written in it count as such."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if marks else set(), disallowed_special=())
        except ValueError:
            if self.slow is None:
                self.slow = Tokenizer.from_file(self.path)
            self.slow.encode_special_tokens = not marks
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@cache
def byte_vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary of a JSON file, loaded once per process."""
    return ByteVocabulary(path)
