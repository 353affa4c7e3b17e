"""Token counts that follow edits without encoding whole documents again.

For every document a segment tree over runs of pre-tokens holds how many
characters and tokens each part has.  An edit is located by character sums;
only the leaves that it touches, with a few characters around it as context,
are encoded again, and the sums above them are brought up to date.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.llm.tokens import END_OF_TEXT, Encoder, pieces_of, tokenizer_folder
from advancescore.session import with_bounded_batches

#: Characters in one leaf, about: the pre-tokens that an edit inside it has encoded again.
LEAF_CHARS = 96
#: Characters on either side of an edit that may belong to one pre-token or mark with it where leaves meet.
CONTEXT = len(END_OF_TEXT)
SCHEMA = "doc_id string, tokens_before bigint, tokens_after bigint, n_chars bigint, chars_encoded_again bigint, tree binary"
EDITS = "array<struct<start:int,length:int,replacement:string>>"


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


class TokenTree:
    """Sums of characters and tokens over the leaves of one text; ``sums[1]`` is the root."""

    def __init__(self, leaves: np.ndarray):
        """``leaves``: (n, 2) characters and tokens per leaf."""
        size = 1
        while size < len(leaves):
            size *= 2
        levels = [np.zeros((size, 2), dtype=np.int64)]
        levels[0][: len(leaves)] = leaves
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2, 2).sum(axis=1))
        self.size, self.n = size, len(leaves)
        self.sums = np.concatenate([np.zeros((1, 2), dtype=np.int64), *levels[::-1]]).tolist()

    @classmethod
    def of(cls, text: str, encoder: Encoder) -> TokenTree:
        return cls(np.array([(len(p), len(encoder.encode(p))) for p in pieces_of(text, LEAF_CHARS)], dtype=np.int64))

    @classmethod
    def from_bytes(cls, data: bytes, text: str) -> TokenTree:
        """The tree that ``to_bytes`` gave for ``text``; one of another text is an error."""
        numbers = np.frombuffer(data, dtype="<u4")
        if numbers[0] != _checksum(text):
            raise ValueError("a kept token tree doesn't belong to its document's text; count the tokens anew")
        return cls(numbers[1:].reshape(-1, 2).astype(np.int64))

    def to_bytes(self, text: str) -> bytes:
        """A checksum of the text and the leaves' sums."""
        leaves = np.array(self.sums[self.size : self.size + self.n], dtype="<u4")
        return np.uint32(_checksum(text)).astype("<u4").tobytes() + leaves.tobytes()

    @property
    def chars(self) -> int:
        return self.sums[1][0]

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where it begins."""
        node, begin = 1, 0
        while node < self.size:
            node *= 2
            if position - begin >= self.sums[node][0]:
                begin += self.sums[node][0]
                node += 1
        return node - self.size, begin

    def _put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.size
        more_chars, more_tokens = chars - self.sums[node][0], tokens - self.sums[node][1]
        while node:
            self.sums[node][0] += more_chars
            self.sums[node][1] += more_tokens
            node //= 2

    def edit(self, text: str, start: int, length: int, replacement: str, encoder: Encoder) -> tuple[str, int]:
        """Replace characters of the text; the new text and how many characters were encoded again."""
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        changed = text[:start] + replacement + text[end:]
        if not text:
            first = last = begin = 0
            stop = 0
        else:
            first, begin = self.leaf_at(min(max(start - CONTEXT, 0), len(text) - 1))
            last, last_begin = self.leaf_at(min(end + CONTEXT, len(text) - 1))
            stop = last_begin + self.sums[self.size + last][0]
        again = changed[begin : stop + len(changed) - len(text)]
        self._put(first, len(again), len(encoder.encode(again)))
        for leaf in range(first + 1, last + 1):
            self._put(leaf, 0, 0)
        return changed, len(again)


def token_trees(folder: str | None = None):
    """A column function: the tree of a text column, to be kept beside it for ``recount_edited``; NULL counts as empty."""
    folder = tokenizer_folder(folder)

    @F.pandas_udf("binary")
    def trees(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(folder)
        for texts in parts:
            yield pd.Series([TokenTree.of(t or "", encoder).to_bytes(t or "") for t in texts], dtype=object)

    return trees


def recount_edited(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits", tree_col: str | None = None) -> DataFrame:
    """One row per document: its tokens before and after its edits, and the tree to keep for the next edits.

    ``edits_col`` holds an array of (start, length, replacement), in
    characters of the text as the earlier edits left it; a place beyond the
    end means the end, a NULL replacement deletes.  ``tree_col`` names the
    column with the trees of an earlier call or of ``token_trees``; without it, or where it is NULL,
    the tree is built from the text.  A tree of another text is an error.  A NULL text counts as empty, NULL edits
    as none; repeated rows are counted alike; other columns are ignored.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    folder = tokenizer_folder(folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(folder)
        for batch in batches:
            rows = []
            for doc_id, text, edits, kept in batch.itertuples(index=False):
                text = text or ""
                tree = TokenTree.from_bytes(kept, text) if kept else TokenTree.of(text, encoder)
                before, again = tree.tokens, 0
                for e in edits:
                    text, n = tree.edit(text, e["start"], e["length"], e["replacement"], encoder)
                    again += n
                rows.append((doc_id, before, tree.tokens, tree.chars, again, tree.to_bytes(text)))
            yield pd.DataFrame(rows, columns=names)

    given = F.coalesce(F.filter(F.col(edits_col).cast(EDITS), lambda e: e.isNotNull()), F.array().cast(EDITS))
    whole = F.transform(given, lambda e: F.struct(*[F.coalesce(e[c], F.lit(d)).alias(c) for c, d in (("start", 0), ("length", 0), ("replacement", ""))]))
    kept = F.col(tree_col).cast("binary") if tree_col else F.lit(None).cast("binary")
    # ids pass through Python as text: pandas would turn a column with NULLs into floats
    columns = (F.col(id_col).cast("bigint").cast("string").alias("doc_id"), F.col(text_col).cast("string").alias("text"), whole.alias("edits"), kept.alias("tree"))
    return with_bounded_batches(docs.select(*columns)).mapInPandas(run, SCHEMA).withColumn("doc_id", F.col("doc_id").cast("bigint"))
