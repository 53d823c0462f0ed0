"""Byte-level BPE encoding and decoding with reuse of repeated content.

Texts are cut into chunks where a rolling hash of their last characters says so.  The same
passage in another document is therefore cut the same way, and a chunk seen before is not
encoded again.  Tokens beside a cut may be wrong, as the cut can lie inside a word.  So the
text around each join is encoded again, from the last place before it to the first place
after it where the tokenizer always splits.  From there on both sides agree exactly with
encoding the whole text at once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recordflow.llm.common import map_texts
from recordflow.llm.merging import gather, library, token_bytes, word_encoder

# A single space between two words always starts a new token, whatever surrounds it.
SPLIT = re.compile(r"(?<=\S)(?= \S)")
# The rolling hash covers this many characters; one position in CHUNK is a cut.
WINDOW, CHUNK, SHORTEST = 8, 512, 64
MULTIPLIER = 2654435761


def sure_splits(text: str) -> tuple[int, int]:
    """The first and the last place where the tokenizer always splits; zeros if there is none."""
    first = SPLIT.search(text)
    if first is None:
        return 0, 0
    last = text.rfind(" ")
    while not SPLIT.match(text, last):
        last = text.rfind(" ", 0, last)
    return first.start(), last


def chunks(text: str) -> list[str]:
    """The text in content-defined chunks, about CHUNK characters each."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    factor, span, mixed = MULTIPLIER, 1, codes * np.uint32(MULTIPLIER)
    while span < WINDOW:  # sums over 1, 2, 4, ... characters
        longer = mixed.copy()
        longer[span:] += mixed[:-span] * np.uint32(factor) if span < len(mixed) else 0
        mixed, factor, span = longer, factor * factor % 2 ** 32, 2 * span
    cuts, last = [], 0
    for cut in np.flatnonzero(mixed >> np.uint32(32 - CHUNK.bit_length() + 1) == 0).tolist():
        if cut - last >= SHORTEST:
            cuts.append(cut)
            last = cut
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]


class ChunkEncoder:
    """Encodes and decodes like the tokenizer in ``definition``, a tokenizers JSON text.

    Remembers chunks and words within fixed limits, so memory doesn't grow with the corpus.
    """

    CHUNKS = 10_000

    def __init__(self, definition: str):
        self.bytes_of = token_bytes(definition)
        try:
            self.words = word_encoder(definition)
        except ValueError:  # a vocabulary that only the library knows how to merge
            self.tokenizer = library(definition)
            self.words = None
        self.chunks: dict[str, tuple[str, bytes | None, str]] = {}
        # The bytes of all tokens in the order of their ids, and where each begins.
        spelled = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.widths = np.array([len(b) for b in spelled])
        self.starts = np.cumsum(self.widths) - self.widths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        cut = [chunks(t) for t in texts]
        new = list({c: None for cs in cut for c in cs if c not in self.chunks})
        if len(self.chunks) + len(new) > self.CHUNKS:
            self.chunks = {c: self.chunks[c] for cs in cut for c in cs if c in self.chunks}
        # Text before the first and after the last sure split belongs to the joins.
        inner = [sure_splits(c) for c in new]
        known = self._together([c[a:b] for c, (a, b) in zip(new, inner)])
        for c, (a, b), ids in zip(new, inner, known):
            self.chunks[c] = (c[:a], ids, c[b:]) if a else (c, None, "")
        parts = [self._joins([self.chunks[c] for c in cs]) for cs in cut]
        joins = list({p: None for ps in parts for p in ps if isinstance(p, str)})
        ids_of = dict(zip(joins, self._together(joins)))
        return [np.frombuffer(b"".join([ids_of[p] if isinstance(p, str) else p for p in ps]),
                              dtype="<i4") for ps in parts]

    @staticmethod
    def _joins(pieces: list[tuple[str, bytes | None, str]]) -> list[str | bytes]:
        """Ids of chunk interiors, and between them the texts to encode over each join."""
        parts: list[str | bytes] = []
        held: list[str] = []
        for head, ids, tail in pieces:
            held.append(head)
            if ids is not None:
                parts += ["".join(held), ids]
                held = [tail]
        return [*parts, "".join(held)]

    def _together(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that are each encoded as a whole."""
        if self.words:
            return [i.tobytes() for i in self.words.encode(pa.array(texts, pa.string()))]
        found = []
        for start in range(0, len(texts), 2000):  # the library's results are large
            found += [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(
                texts[start:start + 2000], add_special_tokens=False)]
        return found

    def decode(self, ids: Sequence[int]) -> str:
        """The text of token ids, special tokens included."""
        ids = np.asarray(ids, dtype=np.int64)
        return gather(self.spelled, self.starts[ids], self.widths[ids])[0].tobytes().decode(
            "utf-8", "replace")


def read_definition(path: str) -> str:
    """A tokenizer file's text; it is read once here and sent along with the tasks."""
    return Path(path).read_text(encoding="utf-8")


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(definition: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer, with what it remembers from earlier tasks."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = ChunkEncoder(definition)
    return _ENCODERS[definition]


def encode(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text",
           decoded: str | None = None) -> DataFrame:
    """The ``keep`` columns and ``ids``, each whole text's token ids (none for null or empty).

    ``tokenizer`` is the path of a tokenizers JSON file with byte-level BPE.  No special
    tokens are added; their strings in a text become their ids.  ``decoded`` names a column
    for the text that the ids decode to, to check them in the same pass.  A kept column with the
    name of a new one is replaced.
    """
    definition = read_definition(tokenizer)

    def compute(texts: list[str]) -> list[list]:
        known = encoder(definition)
        ids = known.encode(texts)
        return [ids, [known.decode(i) for i in ids]] if decoded else [ids]

    schema = "ids array<int>" + (f", `{decoded}` string" if decoded else "")
    return map_texts(docs, keep, schema, text, compute, rows=200)


def decode(encoded: DataFrame, tokenizer: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """The ``keep`` columns and ``decoded``, the text of each row's token ids."""
    definition = read_definition(tokenizer)
    keep = [c for c in keep if c != "decoded"]
    source = encoded.select(*keep, F.coalesce(F.col(ids), F.array().cast("array<int>")))
    schema = StructType([*source.select(*keep).schema.fields, StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [known.decode(x.values.to_numpy())
                         for x in batch.column(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
