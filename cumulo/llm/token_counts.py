"""Token counts by byte-pair merging, without making any token.

A word starts as a linked list of its bytes, and a heap holds its adjacent pairs
by merge rank. The lowest-ranked pair is popped and merged until no known pair is
left: the count is the number of bytes less the number of merges. Each worker keeps
the counts of words it has met lately, so common words are merged once.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REMEMBERED_WORDS = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordCounts(dict):
    """Tokens of each lower-case word, worked out when first asked for.

    ``definition`` is the text of a tokenizer file with NFC and lower-case
    normalisation, one split pattern and an end-of-word mark. Symbols are numbered, so
    that a pair is found without building strings.
    """

    def __init__(self, definition: str):
        super().__init__()
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        numbers: dict[str, int] = {}
        number = lambda symbol: numbers.setdefault(symbol, len(numbers))
        self.ranks = {(number(a), number(b)): rank for rank, (a, b) in enumerate(model["merges"])}
        self.joined = [number(a + b) for a, b in model["merges"]]
        word_end = model["end_of_word_suffix"] or ""
        self.inner = [number(symbol) for symbol in byte_symbols()]
        self.last = [number(symbol + word_end) for symbol in byte_symbols()]
        self.words = regex.compile(tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in tokenizer["added_tokens"]) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.merged(word)
        return count

    def merged(self, word: str) -> int:
        """The symbols left of one word when no more pairs can be merged."""
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        left = size = len(symbols)
        symbols.append(-1)  # stands for what has been merged away, and for the end
        before, after = list(range(-1, size)), list(range(1, size + 1))
        ranks = self.ranks
        # A heap entry is a rank and a place in one number.
        heap = [ranks[pair] * size + i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(heapq.heappop(heap), size)
            j = after[i]
            if ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i], symbols[j] = self.joined[rank], -1
            left -= 1
            k = after[i] = after[j]
            before[k] = i
            if (symbols[i], symbols[k]) in ranks:
                heapq.heappush(heap, ranks[symbols[i], symbols[k]] * size + i)
            h = before[i]
            if h >= 0 and (symbols[h], symbols[i]) in ranks:
                heapq.heappush(heap, ranks[symbols[h], symbols[i]] * size + h)
        return left

    def of_text(self, text: str) -> int:
        count = len(self.special.findall(text))
        for plain in self.special.split(text) if count else [text]:
            plain = unicodedata.normalize("NFC", plain)
            # Only a capital sigma's small form depends on its neighbours, which the library ignores.
            lowered = "".join(map(str.lower, plain)) if "\u03a3" in plain else plain.lower()
            count += sum(map(self.__getitem__, self.words.findall(lowered)))
        return count


@lru_cache(maxsize=2)
def _word_counts(definition: str) -> WordCounts:
    return WordCounts(definition)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of a text, as its tokenizer library gives them without added tokens.

    ``tokenizer_file`` is read here and sent to the executors. The names of special
    tokens inside a text count as one token each. Null and empty texts have none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        counts = _word_counts(definition)
        return pa.array([counts.of_text(t.as_py() or "") for t in texts], pa.int64())

    return count(text)
