"""Token ids of whole texts, one dictionary lookup per distinct word.

The tokenizer drops white space and never merges across it, so a text's ids
are those of its words in turn.  Each batch is split and dictionary-encoded
by Arrow; only words not seen before reach the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 1 << 18
WORD_END = "\0"
#: Latin letters with one lower-case form, then ASCII marks but for the apostrophe.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-\u012F]*)([!-&(-/:-@\[-`{-~]*)")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer:
    """Encodes texts with a word-level BPE vocabulary file of ``tokenizers``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        ranks = self._word_ranks(path)
        self._plain = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._closes = np.zeros(self.vocabulary_size, bool)
        self._closes[[rank for token, rank in ranks.items() if token.endswith(b"\0")]] = True
        self._reset()

    def _reset(self) -> None:
        self._at: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    @staticmethod
    def _word_ranks(path: str) -> dict[bytes, int]:
        """The same merges over bytes, for a much faster encoder of plain words.

        The vocabulary marks word ends by a suffix; here a zero byte stands
        for it, which no plain word contains.
        """
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte_of = {c: b for b in range(128) for c in [ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]]}
        # Bytes from 128 on come in pairs; each continuation shows up behind a lead byte.
        for code in range(128, 1 << 11):
            shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
            byte_of.update(zip(shown, chr(code).encode()))
        spare = [c for c in vocabulary if len(c) == 1 and c not in byte_of]
        byte_of.update(zip(spare, sorted(set(range(256)) - set(byte_of.values()))))
        ranks = {}
        for token, rank in vocabulary.items():
            body = token.removesuffix("</w>") or token
            if all(c in byte_of for c in body):
                raw = bytes(byte_of[c] for c in body)
                if 0 not in raw or raw == b"\0":
                    ranks[raw + (WORD_END.encode() if body != token else b"")] = rank
        ranks.pop(b"\0\0", None)
        return ranks

    def _learn(self, words: list[str]) -> None:
        """Add words, which hold no white space, to the cache in their order."""
        runs, pieces, other = np.zeros(len(words), np.int64), [], {}
        for i, match in enumerate(map(PLAIN_WORD.fullmatch, words)):
            if match is None:
                other[i] = self.tokenizer.encode(words[i], add_special_tokens=False).ids
                continue
            letters, marks = match.groups()
            if letters:
                pieces.append(letters)
            if marks:
                pieces.append(marks)
            runs[i] = bool(letters) + bool(marks)
        text = (WORD_END.join(pieces) + WORD_END).lower() if pieces else ""
        ids = np.array(self._plain.encode_ordinary(text), np.uint32)
        run_ends = np.concatenate([[0], np.flatnonzero(self._closes[ids]) + 1])
        ends = run_ends[np.cumsum(runs)]
        if other:
            at = np.fromiter(other, np.int64, len(other))
            lengths = np.fromiter(map(len, other.values()), np.int64, len(other))
            ids = np.insert(ids, np.repeat(ends[at], lengths), np.array([i for e in other.values() for i in e], np.uint32))
            ends += np.cumsum(np.bincount(at, lengths, len(words)).astype(np.int64))
        self._at.update(zip(words, range(len(self._at), len(self._at) + len(words))))
        self._ends = np.concatenate([self._ends, self._ends[-1] + ends])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        if len(self._at) > CACHED_WORDS:
            self._reset()
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        found = split.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False)
        known = np.fromiter(map(self._at.get, words, repeat(-1)), np.int64, len(words))
        if (new := known < 0).any():
            known[new] = np.arange(new.sum()) + len(self._at)
            self._learn(words[new].tolist())
        word = known[found.indices.to_numpy()]
        length = self._ends[word + 1] - self._ends[word]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self._ids[np.repeat(self._ends[word] - before[:-1], length) + np.arange(before[-1])]
        offsets = split.offsets.to_numpy()
        return ids, before[offsets - offsets[0]]
