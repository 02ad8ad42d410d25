"""Byte-pair encoding of distinct words by walking their prefix tree.

A greedy merge table gives every prefix of a word one encoding, and that
encoding is the encoding of a shorter prefix plus one last token. So it is
enough to know the *last token* of each prefix. Distinct words are put into a
trie (a sorted list, walked depth first, is one) and last tokens are handed
down from node to node: a prefix that many words share is encoded once.

A last token fits after the token before it when merging their joined symbols
gives back exactly these two tokens; the answers are kept per pair.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Regex, normalizers, pre_tokenizers

from procura.llm.words import split_words

END = "</w>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a ``tokenizers`` file whose BPE marks word ends.

    Supports the file's own shape only: NFC, white space, lower case; a split
    pattern whose matches are the words; byte-level symbols; special tokens
    taken from the raw text. Anything else is refused when the file is read.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], [s["type"] for s in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the vocabulary must be a lower-case BPE with word ends")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word_pattern = regex.compile(pattern)
        self.split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b.removesuffix(END) + END * b.endswith(END)])
                      for rank, (a, b) in enumerate(merges)}
        self.inner = {t: i for t, i in self.ids.items() if not t.endswith(END)}
        self.final = {t.removesuffix(END): i for t, i in self.ids.items() if t.endswith(END)}
        self.length = {i: len(t.removesuffix(END)) for t, i in self.ids.items()}
        self.longest_inner, self.longest_final = max(map(len, self.inner)), max(map(len, self.final))
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.fits: dict[tuple[int, int], bool] = {}
        self.symbol = dict(enumerate(byte_symbols()))

    def pieces(self, text: str) -> list[str]:
        """The words of a text without special tokens, as byte symbols."""
        if text.isalpha() and max(text) < "\u0250" and len(lower := text.lower()) == len(text):
            return [lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.symbol)]
        text = text.lower() if text.isascii() else self.normal.normalize_str(text)
        if max(text, default="") < "\u0250":
            found = self.word_pattern.findall(text)
        else:  # for younger scripts, the library alone knows which characters it takes for letters
            found = [w for w, _ in self.split.pre_tokenize_str(text)]
        return [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.symbol) for w in found]

    def _merged(self, symbols: list[int]) -> list[int]:
        """Plain merging by rank; only ever used on two joined tokens."""
        while len(symbols) > 1:
            found = [(*self.ranks[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.ranks]
            if not found:
                break
            _, merged, at = min(found, key=lambda x: (x[0], x[2]))
            symbols = [*symbols[:at], merged, *symbols[at + 2:]]
        return symbols

    def _fit(self, left: int, right: int) -> bool:
        text, last = self.tokens[left] + self.tokens[right].removesuffix(END), self.tokens[right].endswith(END)
        symbols = [self.ids[c] for c in text]
        if last:
            symbols[-1] = self.ids[text[-1] + END]
        return self._merged(symbols) == [left, right]

    def _last(self, word: str, end: int, last: list[int], known: dict[str, int], longest: int) -> int:
        """The token that ends the prefix ``word[:end]``, given those of all shorter prefixes."""
        fits = self.fits
        for start in range(max(0, end - longest), end):
            token = known.get(word[start:end])
            if token is None:
                continue
            if not start:
                return token
            pair = last[start], token
            good = fits.get(pair)
            if good is None:
                good = fits[pair] = self._fit(*pair)
            if good:
                return token
        raise ValueError(f"no encoding for {word!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each distinct word (byte symbols)."""
        out: dict[str, list[int]] = {}
        path, last = "", [-1]
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(len(last), len(word)):
                last.append(self._last(word, end, last, self.inner, self.longest_inner))
            path = word[:len(last) - 1]
            token, end, ids = self._last(word, len(word), last, self.final, self.longest_final), len(word), []
            while True:
                ids.append(token)
                end -= self.length[token]
                if not end:
                    break
                token = last[end]
            out[word] = ids[::-1]
        return out

    def word_bytes(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct word as little-endian unsigned 32-bit integers."""
        return {w: np.array(ids, "<u4").tobytes() for w, ids in self.encode_words(words).items()}


class RankedWordBpe(WordBpe):
    """The same encoding by merging bytes in rank order, which is fast where no trie is asked for.

    A blank ends each word; joining it to the byte before comes before all
    other merges, which makes the symbols that words end with.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        of_symbol = {s: bytes([b]) for b, s in self.symbol.items()}
        ranks = {bytes([b]): b for b in range(256)}
        ranks |= {bytes([b, 32]): 256 + b for b in range(256) if b != 32}
        merged = (self.tokens[token] for _, token in sorted(self.ranks.values()))
        ranks |= {b"".join(of_symbol[c] for c in t.removesuffix(END)) + b" " * t.endswith(END): 512 + n
                  for n, t in enumerate(merged)}
        self.ranked = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.of_rank = np.full(max(ranks.values()) + 1, -1)
        for raw, rank in ranks.items():
            ends = len(raw) > 1 and raw.endswith(b" ")
            name = "".join(self.symbol[b] for b in (raw[:-1] if ends else raw)) + END * ends
            self.of_rank[rank] = self.ids.get(name, -1)
        self.bytes_of = {ord(s): b for b, s in self.symbol.items()}
        self.ends_word = np.array([self.tokens[i].endswith(END) for i in range(len(self.tokens))])

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        return {w: np.frombuffer(ids, "<u4").tolist() for w, ids in self.word_bytes(words).items()}

    def word_bytes(self, words: Iterable[str]) -> dict[str, bytes]:
        words = list(set(words))
        text = " ".join(w if w.isascii() else w.translate(self.bytes_of).encode("latin-1").decode() for w in words)
        ids = self.of_rank[self.ranked.encode_ordinary(text + " ")] if words else np.array([], int)
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        flat = ids.astype("<u4").tobytes()
        return {w: flat[a:b] for w, a, b in zip(words, [0, *ends[:-1]], ends)}


class TextEncoder:
    """Encodes whole texts by their distinct words, and keeps up to ``keep`` encoded words between calls."""

    def __init__(self, bpe: WordBpe, keep: int = 400_000):
        self.bpe, self.keep, self.known, self.pieces_known = bpe, keep, {}, {}

    def _pieces(self, raw: str) -> list[str | int]:
        """Words, and ids of special tokens, between two blanks of a text."""
        pattern = self.bpe.special_pattern
        if pattern is None or "<" not in raw or not pattern.search(raw):
            return self.bpe.pieces(raw)
        out, at = [], 0
        for found in pattern.finditer(raw):
            out += [*self.bpe.pieces(raw[at:found.start()]), self.bpe.special[found[0]]]
            at = found.end()
        return out + self.bpe.pieces(raw[at:])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        words = split_words(texts)
        if len(self.known) > self.keep:
            self.known, self.pieces_known = {}, {}
        unknown = [raw for raw in words.vocabulary if raw not in self.known]
        plain = {raw: raw.lower() for raw in unknown if raw.isascii() and raw.isalpha()}  # most words: one piece each
        pieces = {raw: self._pieces(raw) for raw in unknown if raw not in plain}
        new = {p for some in pieces.values() for p in some if isinstance(p, str)}.union(plain.values()) - self.pieces_known.keys()
        self.pieces_known |= self.bpe.word_bytes(new)
        self.known |= {raw: self.pieces_known[word] for raw, word in plain.items()}
        for raw, some in pieces.items():
            self.known[raw] = b"".join(self.pieces_known[p] if isinstance(p, str) else p.to_bytes(4, "little")
                                       for p in some)
        encoded = [self.known[raw] for raw in words.vocabulary]
        codes, starts = words.codes.tolist(), words.starts.tolist()
        return [b"".join([encoded[c] for c in codes[a:b]]) for a, b in zip(starts, starts[1:])]

    def decode(self, ids: bytes) -> str:
        """Token strings joined by blanks: what a vocabulary without a decoder gives."""
        tokens = self.bpe.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=2)
def text_encoder(definition: str, ranked: bool = False) -> TextEncoder:
    """One encoder per Python worker and vocabulary, so that what it has learnt serves later tasks."""
    return TextEncoder((RankedWordBpe if ranked else WordBpe)(definition))
