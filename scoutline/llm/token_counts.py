"""Token counts of texts by a BPE vocabulary with word ends.

Such a tokenizer splits a text into words first and merges letters only inside a word. Most
words of a corpus are tokens themselves, but a vocabulary entry need not come out whole:
an earlier merge may lead elsewhere. So every entry is put through the merges once, before
any text is read, and those that come out as one token are noted. Words of texts found among
them count as one, and only the rest are merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoutline.llm.common import read
from scoutline.llm.vocabulary import byte_letters, disputed_characters, shared_file, tokenizer_file

#: Tokens above which a document does not fit a context window.
LIMIT = 2048
#: Merged words that a task remembers, and the longest word it remembers.
REMEMBERED, LONGEST = 500_000, 64


def whole_words(tokenizer: Tokenizer, word_end: str) -> list[str]:
    """The words that the merges turn into a single token, of all entries that end a word."""
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    found = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        letters = entry.removesuffix(word_end)
        if letters and letters != entry and [t.value for t in tokenizer.model.tokenize(letters)] == [entry]:
            try:
                found.append(bytes(value[c] for c in letters).decode())
            except UnicodeDecodeError:  # part of a character, so no word
                pass
    return sorted(found)


class WordSizes(dict):
    """Tokens in each word: known for whole words, merged and remembered for others."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self._whole, self._merge, self._letters = whole, tokenizer.model.tokenize, byte_letters()

    def __missing__(self, word: str) -> int:
        size = len(self._merge("".join([self._letters[b] for b in word.encode()])))
        if len(word) <= LONGEST:
            if len(self) >= len(self._whole) + REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self._whole, 1))
            self[word] = size
        return size


def token_counter(file: bytes, whole: list[str], disputed: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text as the library does."""
    tokenizer, layout = Tokenizer.from_str(file.decode()), json.loads(file)
    words = regex.compile(split_pattern(layout))
    special = re.compile("|".join(re.escape(t["content"]) for t in layout["added_tokens"]) or r"(?!)")
    doubtful = re.compile(f"[{disputed}]" if disputed else r"(?!)")
    sizes = WordSizes(tokenizer, whole).__getitem__

    def count(text: str) -> int:
        parts = special.split(text)
        tokens = len(parts) - 1
        for part in parts:
            if part.isascii():
                part = part.lower()
            else:
                part = tokenizer.normalizer.normalize_str(part)
                if doubtful.search(part):
                    return len(tokenizer.encode(text, add_special_tokens=False).ids)
            tokens += sum(map(sizes, words.findall(part)))
        return tokens

    return count


def split_pattern(layout: dict) -> str:
    """The pattern of words in a tokenizer file that lower-cases texts, splits them by one pattern and merges bytes."""
    steps = (layout["pre_tokenizer"] or {}).get("pretokenizers", [])
    kinds = [s["type"] for s in (layout["normalizer"] or {}).get("normalizers", [])]
    plain = not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in layout["added_tokens"])
    if (
        [s["type"] for s in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"] or steps[1]["use_regex"]
        or kinds != ["NFC", "Replace", "Lowercase"] or not layout["model"]["end_of_word_suffix"] or not plain
    ):
        raise ValueError("the tokenizer does not split texts into lower-case words by one pattern")
    return steps[0]["pattern"]["Regex"]


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of every whole text of ``docs`` by the vocabulary file at ``path``.

    Returns ``doc_id, n_bytes, n_tokens``, one row per row of ``docs``, repeated rows and ids
    included. NULL counts as an empty text, which has no token. Texts of any length are read
    whole. Names of special tokens inside a text count as those tokens.
    """
    spark = docs.sparkSession
    file = shared_file(spark, path)
    tokenizer, layout = Tokenizer.from_str(file.value.decode()), json.loads(file.value)
    split_pattern(layout)
    whole = spark.sparkContext.broadcast(whole_words(tokenizer, layout["model"]["end_of_word_suffix"]))
    disputed = disputed_characters()
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_counter(file.value, whole.value, disputed)
        for batch in batches:
            counts = [tokens(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, base: str, folder: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of every document and mark those that exceed ``limit``."""
    counted = count_tokens(read(spark, base, "documents"), tokenizer_file("word_bpe_49k.json", folder))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
