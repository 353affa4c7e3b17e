"""Byte-pair tokens of whole texts."""

from __future__ import annotations

import base64
import os
import re
from array import array

import numpy as np
import regex
import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: The vocabulary's pre-token pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The split pattern can't take white space of about a million characters; runs of this length are split by rule instead.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
#: Where a pre-token surely ends, whatever stands farther away: before a space and a word, and after letters or digits.
#: Never inside an end-of-text mark.
_SURE_END = regex.compile(r"(?= [^\s\x1c-\x1f])|(?<=\p{L})(?<!endoftext)(?=\P{L})|(?<=\p{N})(?=\P{N})")


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    found = folder or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("name the folder of the vocabulary files, or set TOKENIZER_DIR")
    return found


class Encoder:
    """Token ids of texts; the end-of-text mark is one token wherever it stands."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.end = len(ranks)
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: self.end})
        self.unsplit = tiktoken.Encoding("byte_bpe_unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return self._encode_long_space(text)
        if END_OF_TEXT in text:
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def _encode_long_space(self, text: str) -> list[int]:
        """As the split pattern has it, white space is one pre-token, without its last character where other text follows."""
        ids: list[int] = []
        for k, part in enumerate(text.split(END_OF_TEXT)):
            ids += [self.end] if k else []
            begin = 0
            for run in _LONG_SPACE.finditer(part):
                stop = run.end() - (run.end() < len(part))
                ids += self.encoding.encode_ordinary(part[begin : run.start()])
                ids += self.unsplit.encode_ordinary(part[run.start() : stop])
                begin = stop
            ids += self.encoding.encode_ordinary(part[begin:])
        return ids

    def ids(self, text: str | None) -> np.ndarray:
        return np.frombuffer(array("I", self.encode(text or "")), dtype=np.uint32)


def pieces_of(text: str, width: int) -> list[str]:
    """The text in pieces of about ``width`` characters that can be encoded one by one; joined, they give the text.

    Only a pre-token that is itself longer, like one endless word, makes a longer piece.
    """
    pieces, begin = [], 0
    while cut := _SURE_END.search(text, begin + width):
        if cut.start() == len(text):
            break
        pieces.append(text[begin : cut.start()])
        begin = cut.start()
    return [*pieces, text[begin:]]
