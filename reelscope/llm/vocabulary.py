"""Splitting texts into the pieces that a word-level BPE vocabulary merges one by one.

Covers ``tokenizers`` JSON files whose normaliser composes characters (NFC),
folds white space and lower-cases, and whose pre-tokeniser is one splitting
pattern followed by the byte-level alphabet.
"""

from __future__ import annotations

import json
import os
import unicodedata

import regex

from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)


def read_vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file's text; path defaults to ``name`` in $TOKENIZER_DIR.

    Read where the job is built and shipped with its tasks, so executors need
    no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PieceSplitter:
    """Cuts texts into pieces; special strings inside a text are pieces of their own."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.specials = {t["content"] for t in spec["added_tokens"]}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")

    def plain(self, text: str) -> list[str]:
        # Capital sigma is lowered by itself, not by its place in the word.
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def __call__(self, text: str) -> list[str]:
        if not any(s in text for s in self.specials):
            return self.plain(text)
        pieces = []
        for part in self.special_pattern.split(text):
            pieces += [part] if part in self.specials else self.plain(part)
        return pieces
