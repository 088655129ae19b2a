"""Token ids of a byte-level tokenizer, by the fastest encoder that gives the same ids."""

from __future__ import annotations

import functools
import json

import numpy as np

from stationflow.llm.text import free_memory

# How byte-level tokenizers split texts; possessive, so that long words don't backtrack.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: itself if visible, else the next from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """Encodes with the tokenizer of a JSON definition whose ids follow its merges' order.

    Special tokens' strings inside texts give those tokens, or with ``plain`` are text
    like any other.
    """

    def __init__(self, definition: str, *, plain: bool = False) -> None:
        import tiktoken

        parsed = json.loads(definition)
        special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        letters = _byte_letters()
        self.definition, self.plain = definition, plain
        self.ranks = {bytes(map(letters.__getitem__, token)): k for token, k in parsed["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={} if plain else special)
        # The parsed definition is many times the size of what is kept.
        del parsed
        free_memory()

    @functools.cached_property
    def slow(self):
        from tokenizers import Tokenizer

        found = Tokenizer.from_str(self.definition)
        found.no_padding()
        found.no_truncation()
        found.encode_special_tokens = self.plain
        return found

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space too long for the fast encoder's pattern
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
