"""Fast byte-level BPE for the ids alone, with the vocabulary of a tokenizers JSON file."""

from __future__ import annotations

import json
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The pattern by which byte-level tokenizers split a text before merging.  Possessive repeats
# find the same pieces as plain ones, but never step back.
PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")

# White space, and the end of a text.
SPACES = frozenset(["", *(chr(c) for c in range(0x3001) if chr(c).isspace())])

_ENCODINGS: dict[str, tuple] = {}


def library(definition: str):
    """The tokenizers library's own tokenizer, which neither cuts nor pads."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes that each id of a byte-level tokenizer stands for."""
    from tokenizers.pre_tokenizers import ByteLevel
    before = json.loads(definition)["pre_tokenizer"] or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
        raise ValueError("only byte-level tokenizers without a prefix space are supported")
    # Vocabulary entries spell bytes as characters: printable ones as themselves, the
    # others in order as the characters that follow Latin-1.
    letters = sorted(ByteLevel.alphabet())
    kept = [c for c in letters if ord(c) < 256]
    others = sorted(set(range(256)) - {ord(c) for c in kept})
    spelled = {c: ord(c) for c in kept} | dict(zip(letters[len(kept):], others))
    vocab = library(definition).get_vocab(with_added_tokens=True)
    return {i: bytes(spelled[c] for c in t) if all(c in spelled for c in t) else t.encode()
            for t, i in vocab.items()}


def encoding(definition: str) -> tuple:
    """A tiktoken encoding with the ids of a tokenizers JSON text, and the bytes of each id.

    Both libraries then give the same ids, but this one merges bytes several times as fast.
    It merges in the order of ids, so a vocabulary whose ids don't follow its merges is refused.
    """
    if definition not in _ENCODINGS:
        import tiktoken
        spelled = token_bytes(definition)
        model = json.loads(definition)
        vocab, merges = model["model"]["vocab"], model["model"]["merges"]
        made = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        reaching = [t for t in model["added_tokens"]
                    if t.get("lstrip") or t.get("rstrip") or t.get("single_word")]
        if (made != sorted(made) or model["normalizer"] or reaching
                or not model["pre_tokenizer"].get("use_regex", True)):
            raise ValueError("only byte-level tokenizers with ids in the order of their merges, the "
                             "usual pattern, plain added tokens and no normalizer are supported")
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {b: i for i, b in spelled.items() if i not in added.values()}
        _ENCODINGS.clear()
        _ENCODINGS[definition] = tiktoken.Encoding(
            "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added), spelled
    return _ENCODINGS[definition]


class WordEncoder:
    """Encodes many texts at a time and remembers the ids of their words.

    Words are what lies between spaces, each with the space before it.  A piece of the pattern
    never reaches over such a space, unless it lies within three or more whitespace characters.
    Texts that hold those are encoded whole.  Up to about ``WORDS`` words are remembered, so
    memory doesn't grow with the corpus.
    """

    WORDS = 500_000

    def __init__(self, definition: str):
        self.known, spelled = encoding(definition)
        self.spaced = np.zeros(max(spelled) + 1, dtype=bool)
        self.spaced[[i for i, b in spelled.items() if b.startswith(b" ")]] = True
        # Added tokens may hold spaces, and then words can't be told apart.
        self.whole = any(" " in t for t in self.known.special_tokens_set)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        # Ids of all words in the order of their numbers, and how many each word has.
        self.ids, self.widths = np.empty(0, "<i4"), np.empty(0, np.int64)
        # Whether a word begins or ends with white space.
        self.before, self.after = np.empty(0, bool), np.empty(0, bool)

    def _ids(self, text: str) -> np.ndarray:
        return self.known.encode_to_numpy(text, allowed_special="all").astype("<i4")

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encodes new words: as one text, in which each starts with the only spaced token.

        Returns their numbers.
        """
        spaced = np.array([w[:1] in SPACES for w in words], bool)
        others = [words[i] for i in np.flatnonzero(spaced).tolist()]
        plain = [w for w, s in zip(words, spaced.tolist()) if not s] if others else words
        numbers = np.empty(len(words), np.int64)
        numbers[np.argsort(spaced, kind="stable")] = len(self.numbers) + np.arange(len(words))
        together = self._ids("".join([" " + w for w in plain]))
        starts = np.flatnonzero(self.spaced[together])
        apart = [self._ids(" " + w) for w in others]
        words = plain + others
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ids = np.concatenate([self.ids, together, *apart])
        self.widths = np.concatenate([self.widths, np.diff(starts, append=len(together)),
                                      np.array([len(a) for a in apart], np.int64)])
        self.before = np.append(self.before, np.arange(len(words)) >= len(plain))
        self.after = np.append(self.after, np.array([w[-1:] in SPACES for w in words], bool))
        return numbers

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; the strings of added tokens become their ids."""
        if self.whole or not len(texts):
            return [self._ids(t) for t in texts.to_pylist()]
        split = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(split).to_numpy()
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        coded = split.flatten().dictionary_encode()
        index, words = coded.indices.to_numpy(), _strings(coded.dictionary)
        if len(self.numbers) > self.WORDS:
            self._forget()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(numbers < 0)
        numbers[unknown] = self._learn([words[i] for i in unknown.tolist()])
        placed = numbers[index]
        unsure = np.append(False, self.after[placed[:-1]] & self.before[placed[1:]])
        unsure[starts] = False  # between texts
        whole = np.logical_or.reduceat(unsure, starts)
        # The beginning of a text has no space before it.
        begin = index[starts].tolist()
        known = {i: self._ids(words[i]) for i in set(begin)}
        firsts = [known[i] for i in begin]
        placed[starts] = len(self.numbers) + np.arange(len(texts))
        widths = np.append(self.widths, [len(f) for f in firsts])
        found, ends = gather(np.concatenate([self.ids, *firsts]),
                             (np.cumsum(widths) - widths)[placed], widths[placed])
        ends = np.append(0, ends)
        return [self._ids(texts[i].as_py()) if apart else found[a:b] for i, (apart, a, b) in
                enumerate(zip(whole.tolist(), ends[starts].tolist(), ends[starts + sizes].tolist()))]


_WORDS: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, with the words it remembers from earlier tasks."""
    if definition not in _WORDS:
        _WORDS.clear()
        _WORDS[definition] = WordEncoder(definition)
    return _WORDS[definition]


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist


def gather(values: np.ndarray, at: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans of ``values`` that start ``at`` these places, joined, and where each then ends."""
    ends = np.cumsum(widths)
    places = np.repeat(at - ends + widths, widths)
    places += np.arange(len(places))
    return values[places], ends
