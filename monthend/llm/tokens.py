"""Byte-level BPE encoding with a public vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary for the slower reader, which takes white space of any length.
SLOW_VOCABULARY = "byte_bpe_50k.json"
#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's only special token; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
#: White space that the fast reader can't split, as it recurses once a character.
LONG_SPACE = 50_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


def token_bytes(folder: str) -> list[bytes]:
    """The bytes of each ordinary token, by id."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def load_encoder(folder: str, special: bool = True) -> Callable[[str], list[int]]:
    """The encoder of the vocabulary in ``folder``, without tokens added around a text.

    ``special`` says whether the string of a special token becomes that token, as in
    the default settings of ``tokenizers``, or stays ordinary text.  The ids equal
    those of ``tokenizers``; this reader of the same ranks is several times as fast.
    """
    import tiktoken

    tokens = token_bytes(folder)
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={END_OF_TEXT: len(tokens)}
    )
    slow = []

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            if not slow:
                slow.append(slow_encoder(folder, special))
            return slow[0](text)
        return encoding.encode(text, allowed_special="all") if special and END_OF_TEXT in text else encoding.encode_ordinary(text)

    return encode


def slow_encoder(folder: str, special: bool) -> Callable[[str], list[int]]:
    """The same encoder by ``tokenizers``."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, SLOW_VOCABULARY))
    tokenizer.encode_special_tokens = not special
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
