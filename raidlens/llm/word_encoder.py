"""Encoding texts with a tokenizer file, word by word where that is provably the same.

A tokenizer of the ``tokenizers`` library that drops white space before it merges treats the words
between white space independently. For those, each distinct word is encoded once per worker process
and remembered; every other tokenizer gets whole texts.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
from tokenizers import Tokenizer

#: The split pattern of tokenizers whose tokens never hold white space.
SPACELESS_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same split for the characters of PLAIN, in the syntax of ``re``.
PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|[\W_]+")
#: Latin characters that NFC leaves alone and that every Unicode version classes and lower-cases alike.
PLAIN = re.compile("[\x21-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ſ]+")
#: Remembered words per worker process; beyond it the memory starts afresh.
MAX_WORDS = 600_000
LONGEST_WORD = 64


def byte_letters() -> list[str]:
    """The letter that byte-level tokenizers write for each byte: itself if printable, else 256 and up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def splits_at_white_space(spec: dict) -> bool:
    """Whether the words between white space can be encoded one by one."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    norms = (spec.get("normalizer") or {}).get("normalizers", [])
    return (
        [s["type"] for s in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": SPACELESS_SPLIT}
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
        and [n["type"] for n in norms] == ["NFC", "Replace", "Lowercase"]
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                    for t in spec["added_tokens"])
    )


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Vocabulary strings proven to encode alone as the one token they name, without their word-end mark."""
    end = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
    found = {}
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        word = token[: len(token) - len(end)]
        if token.endswith(end) and word and [t.id for t in tokenizer.model.tokenize(word)] == [number]:
            found[word] = number
    return found


class WordEncoder(dict):
    """Maps a word (UTF-8, no ASCII white space) to its token ids as little-endian bytes.

    ``whole`` holds the proven single-token words; only other words go through the merges.
    """

    def __init__(self, spec: str, whole: dict[str, int] | None = None):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(spec)
        self.by_word = splits_at_white_space(parsed)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        added = [re.escape(t["content"]) for t in parsed["added_tokens"]]
        self.special = re.compile("|".join(added) or r"(?!)")
        self.letters = byte_letters()
        self.whole = {k: self._pack([v]) for k, v in (whole or {}).items()}
        self.parts = {}

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of one pre-token."""
        if not part.isascii():
            part = "".join([self.letters[b] for b in part.encode()])
        found = self.whole.get(part) or self.parts.get(part)
        if found is None:
            found = self._pack([t.id for t in self.tokenizer.model.tokenize(part)])
            if len(part) <= LONGEST_WORD:
                if len(self.parts) > MAX_WORDS:
                    self.parts.clear()
                self.parts[part] = found
        return found

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if PLAIN.fullmatch(text) and not self.special.search(text):
            ids = b"".join(map(self._part, PLAIN_SPLIT.findall(text.lower())))
        else:
            ids = self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Token ids of a whole text, exactly as the library gives them."""
        if not self.by_word:
            return self._pack(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)
        if len(self) > MAX_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def cached_encoder(spec: str, whole: tuple[tuple[str, int], ...] = ()) -> WordEncoder:
    """One encoder per worker process, kept across tasks."""
    return WordEncoder(spec, dict(whole))
