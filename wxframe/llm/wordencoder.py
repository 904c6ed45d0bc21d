"""Token ids of whole texts from the tokenizers library, encoding each distinct word once."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from wxframe.llm.memo import joined

#: A mark after a word and before a blank.
LAST_MARK = r"([a-z0-9])([.,])([ \t\n])"


class WordEncoder:
    """Encodes texts to bytes of little-endian ids, without begin, end or padding ids.

    A tokenizer that drops white space and marks word ends gives a text the ids of its words
    one after the other. For such a tokenizer only words not met before go to the library, many
    at a time. Texts that contain one of its special tokens, and all texts of any other
    tokenizer, go to the library whole. The results are the same either way.

    Beyond ``limit`` words, those not met again since the last time are forgotten.
    """

    def __init__(self, tokenizer_json: str, limit: int = 200_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(tokenizer_json)
        self.special = [t["content"].lower() for t in spec["added_tokens"]]
        self.fold = self._ids("A") == self._ids("a")
        self.limit, self.memo, self.earlier = limit, {"": b""}, {}
        self.pattern, self.marks_apart = None, False
        suffix = spec["model"].get("end_of_word_suffix")
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if suffix and splits and splits[0].get("behavior") == "Removed" and splits[0].get("invert"):
            self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
            self.marks_apart = self.pattern.findall("a1, b.") == ["a", "1", ",", "b", "."]
            vocab = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
            self.ends[[i for piece, i in vocab.items() if piece.endswith(suffix)]] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[str]) -> None:
        """Put the ids of new words into the memo."""
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            text = " ".join(part)
            ids = np.array(self._ids(text), dtype=self.dtype)
            cuts = np.concatenate(([0], np.flatnonzero(self.ends[ids]) + 1))
            # How many pieces end before the end of each word.
            ends = np.array([m.end() for m in self.pattern.finditer(text)])
            pieces = np.searchsorted(ends, np.cumsum([0] + [len(w) + 1 for w in part]))
            if pieces[-1] == len(cuts) - 1 and cuts[-1] == len(ids):
                raw, at_byte = ids.tobytes(), (cuts[pieces] * self.dtype.itemsize).tolist()
                self.memo.update(zip(part, (raw[a:b] for a, b in zip(at_byte, at_byte[1:]))))
            else:
                self.memo.update((w, np.array(self._ids(w), dtype=self.dtype).tobytes()) for w in part)

    def encode(self, texts: Iterable[str | None], chunk: int = 1 << 20) -> Iterator[bytes]:
        """The ids of each text in order; NULL counts as empty. Holds about ``chunk`` characters."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= chunk:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        """Split the texts into words, look up each different word once, and put the ids together."""
        column = pa.array(texts, pa.string())
        lower = pc.ascii_lower(column)
        whole = np.full(len(texts), self.pattern is None)
        for mark in self.special:
            whole |= pc.match_substring(lower, mark).to_numpy(zero_copy_only=False)
        column = pc.if_else(pa.array(whole), "", lower if self.fold else column)
        if self.marks_apart:
            column = pc.replace_substring_regex(column, LAST_MARK, r"\1 \2\3")
        split = pc.ascii_split_whitespace(column)
        coded = split.flatten().dictionary_encode()
        words, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if len(self.memo) > self.limit:
            self.earlier, self.memo = self.memo, {"": b""}
        new = [w for w in words if w not in self.memo]
        self.memo.update((w, self.earlier[w]) for w in new if w in self.earlier)
        self._learn([w for w in new if w not in self.earlier])
        ids = joined(list(map(self.memo.__getitem__, words)), at, split.offsets.to_numpy(), self.dtype.itemsize)
        for i, own in enumerate(ids):
            yield np.array(self._ids(texts[i]), dtype=self.dtype).tobytes() if whole[i] else own


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so words stay known from task to task."""
    return WordEncoder(tokenizer_json)
