"""Token ids of whole texts, through the ``tokenizers`` library.

A byte-level BPE tokenizer splits a text into words before it merges bytes, so
a text's ids are its words' ids in order.  ``WordTokenizer`` therefore asks the
library only for words it has not met and keeps their ids.  A text is cut in
front of a space unless that space has white space on both sides - the one
place where the tokenizer could join both sides into one word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space that may lie inside one word of the tokenizer.
INNER_SPACE = re.compile(r"\s \s")
#: Punctuation that always starts a new word after a letter or digit.
TAIL = ".,;:!?%$&*#"
#: Words remembered per process; beyond it the memory starts afresh.
MAX_WORDS = 600_000
#: Characters sent to the library at once.
MAX_BATCH_CHARS = 200_000

_loaded: dict[str, "WordTokenizer"] = {}


def default_tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, word by word."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # A text that holds such a token's name is encoded as a whole: the library looks for them first.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        # The fast form leaves out offsets, which nothing here needs.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: Sequence[str]) -> None:
        """Remember the ids of words that follow a space and hold none."""
        start, chars = 0, 0
        for end, word in enumerate(words, 1):
            chars += len(word)
            if end == len(words) or chars > MAX_BATCH_CHARS:
                part = words[start:end]
                ids = self._ids(" " + " ".join(part))
                cuts = np.flatnonzero(self.starts_word[np.frombuffer(ids, "<u4")]) * 4
                bounds = [*cuts.tolist(), len(ids)]
                self.known.update((w, ids[a:b]) for w, a, b in zip(part, bounds[:-1], bounds[1:], strict=True))
                start, chars = end, 0

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        split = [None if not t or INNER_SPACE.search(t) or any(a in t for a in self.added) else t.split(" ") for t in texts]
        known = self.known
        heads = [words.pop(0) if words else "" for words in split]  # no space precedes a text's first word
        missing = set().union(*filter(None, split)).difference(known)
        cores = {}
        for word in missing:
            core = word.rstrip(TAIL)
            if core != word and core and core[-1].isascii() and core[-1].isalnum():
                cores[word] = core
        plain = {*missing.difference(cores), *cores.values()}.difference(known)
        spaced = {w for w in plain if not w or w != w.strip()}
        self._learn(list(plain - spaced))
        known.update((w, self._ids(" " + w)) for w in spaced)
        tails = {w[len(core) :]: b"" for w, core in cores.items()}
        for tail in tails:
            tails[tail] = self._ids(tail)
        known.update((w, known[core] + tails[w[len(core) :]]) for w, core in cores.items())
        return [
            self._ids(text or "") if words is None else self._ids(head) + b"".join(map(known.__getitem__, words))
            for text, head, words in zip(texts, heads, split, strict=True)
        ]


def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """This process's tokenizer for the file; it keeps the words it has met from task to task."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = WordTokenizer(tokenizer_file)
    return _loaded[tokenizer_file]


#: Characters encoded together, so that a batch of long texts stays small in memory.
SLICE_CHARS = 2_000_000


def text_slices(batches: Iterator[pa.RecordBatch], slice_chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Slices of the batches with their texts (the last column), about ``slice_chars`` characters each or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_pylist()
        start, chars = 0, 0
        for end, size in enumerate(sizes, 1):
            chars += size
            if chars >= slice_chars or end == len(sizes):
                part = batch.slice(start, end - start)
                yield part, part.column(part.num_columns - 1).to_pylist()
                start, chars = end, 0
