"""What the tokens of public tokenizer files stand for, and files sent to tasks."""

from __future__ import annotations

import itertools
import os
from functools import cache

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, normalizers


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, which defaults to the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file (a few MB), read by the driver and sent to every executor once."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


@cache
def byte_letters() -> tuple[str, ...]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return tuple(chr(b if b in visible else next(hidden)) for b in range(256))


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, by id."""
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    names = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(value[c] for c in name) for name in names]


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece, by id: U+2581 is a space, and <0xHH> one byte."""
    return [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    ]


@cache
def disputed_characters() -> str:
    """Characters that the two regular-expression libraries class differently, as a character class.

    They follow different versions of Unicode, so one may know a letter that the other does not.
    """
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    disputed = set()
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        theirs = normalizers.Replace(Regex(f"[^{kind}]+"), "").normalize_str(every)
        disputed |= set(theirs) ^ set(regex.findall(kind, every))
    runs = itertools.groupby(enumerate(sorted(map(ord, disputed))), lambda p: p[1] - p[0])
    spans = [[c for _, c in run] for _, run in runs]
    return "".join(f"\\U{s[0]:08x}-\\U{s[-1]:08x}" for s in spans)
