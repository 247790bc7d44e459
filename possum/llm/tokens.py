"""Token ids of texts from a byte-level tokenizer file."""

from __future__ import annotations

import json
from array import array

import tiktoken

# How byte-level tokenizer files of this kind cut a text before merging.
WORD_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                r"|\s++$|\s+(?!\S)|\s")


def _byte_of_letter() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if visible, else from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenEncoder:
    """Gives the ids that the file's own tokenizer gives; added tokens in a text are one id each."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            found = json.load(file)
        letters = _byte_of_letter()
        special = {x["content"]: x["id"] for x in found["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): number
                 for token, number in found["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=special)

    def encode(self, text: str) -> array:
        """The ids of one text as unsigned 32-bit integers."""
        return array("I", self.encoding.encode(text, allowed_special="all"))
