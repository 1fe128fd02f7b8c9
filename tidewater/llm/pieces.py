"""SentencePiece encoding that knows where every piece comes from.

The library encodes each whole text, word by word where that gives the same ids. Beside it, this module normalises the text as the model
asks: at each place the longest prefix found in the model's compiled character map is
replaced, blanks are escaped, and every normalised byte remembers its source byte. The
pieces' lengths then project each piece to the bytes of the original text: piece ``i`` covers
the bytes ``starts[i]`` up to ``starts[i + 1]`` (the last one up to the end of the text).

The model file is read by each executor from a path that all of them can open, or is shipped
with the job: its bytes travel in a broadcast, as models are a few megabytes at most.

Defined results for odd input: a null text is encoded as an empty one, which gives the end id
alone; repeated rows give the same pieces; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.kept import kept
from tidewater.llm.words import slices

#: Bytes of text that are encoded at once.
SLICE_BYTES = 1 << 20
#: Encoded words that a task remembers.
MEMORY = 200_000
BLANK = "▁"


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The rules of a compiled character map: source bytes to normalised bytes.

    The map is a double-array trie, led by its size, and a pool of zero-ended strings that
    the trie's values point into.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4:4 + size], dtype="<u4").astype(np.int64)
    pool = compiled[4 + size:]
    child = (units >> 10) << ((units & 512) >> 6)
    label, has_value = units & 0x800000FF, (units >> 8) & 1
    rules, todo = {}, [(int(child[0]), b"")]
    symbols = np.arange(1, 256)
    while todo:
        base, prefix = todo.pop()
        places = base ^ symbols
        inside = places < len(units)
        for symbol in symbols[inside][label[places[inside]] == symbols[inside]]:
            node = base ^ int(symbol)
            source, below = prefix + bytes([symbol]), node ^ int(child[node])
            if has_value[node]:
                begin = int(units[below]) & 0x7FFFFFFF
                rules[source] = pool[begin:pool.index(b"\0", begin)]
            todo.append((below, source))
    return rules


class PieceCoder:
    """A model with its normalisation rules."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec = proto.normalizer_spec
        self.rules = character_map(self.spec.precompiled_charsmap)
        self.longest = max(map(len, self.rules), default=0)
        firsts = {source[:1] for source in self.rules}
        self.candidates = re.compile(b"[" + b"".join(map(re.escape, sorted(firsts))) + b"]") if firsts else None
        kinds = proto.SentencePiece.Type
        self.sizes = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.CONTROL else len(p.piece.encode())
                               for p in proto.pieces], dtype=np.int64)
        self.unknown = self.library.unk_id()
        # Pieces that hold a blank only where they begin can't reach from one word into the next.
        self.by_words = (not self.rules and self.spec.add_dummy_prefix and self.spec.escape_whitespaces
                         and not self.spec.remove_extra_whitespaces and proto.trainer_spec.byte_fallback
                         and not any(BLANK in p.piece.lstrip(BLANK) for p in proto.pieces))
        self.memory: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The library's ids of whole texts, with the end id.

        If the model allows, a text with single blanks between its words is encoded word by
        word, and the ids of a word are remembered. The ids are the same.
        """
        split = [text.split(" ") if self.by_words and BLANK not in text else [""] for text in texts]
        split = [None if "" in words else words for words in split]
        if len(self.memory) > MEMORY:
            self.memory.clear()
        new = list({w for words in split if words for w in words} - self.memory.keys())
        self.memory.update(zip(new, self.library.encode(new, out_type=int, num_threads=1)))
        end, known = [self.library.eos_id()], self.memory.__getitem__
        whole = iter(self.library.encode([t for t, words in zip(texts, split) if not words], out_type=int,
                                         add_eos=True, num_threads=1))
        return [[*chain.from_iterable(map(known, words)), *end] if words else next(whole) for words in split]

    def normalised(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text after the character map, and for each of its bytes the source byte."""
        out, origin, at = [], [], 0
        begin = 0
        while self.candidates and (found := self.candidates.search(text, at)):
            at = found.start()
            length = next((n for n in range(min(self.longest, len(text) - at), 0, -1) if text[at:at + n] in self.rules), 0)
            if length:
                new = self.rules[text[at:at + length]]
                out += [text[begin:at], new]
                origin += [np.arange(begin, at), np.full(len(new), at)]
                begin = at = at + length
            else:
                at += 1
        out.append(text[begin:])
        origin.append(np.arange(begin, len(text)))
        return np.frombuffer(b"".join(out), dtype=np.uint8), np.concatenate(origin)

    def origins(self, text: bytes) -> np.ndarray:
        """For each byte that the pieces of ``text`` stand for, its source byte; then the
        text's length."""
        data, origin = self.normalised(text)
        if self.spec.remove_extra_whitespaces:
            blank = data == 32
            keep = ~blank
            keep[1:] |= blank[1:] & ~blank[:-1]  # the first of each run of blanks
            words = np.flatnonzero(~blank)
            keep[:words[0] if len(words) else None] = False
            keep[words[-1] + 1 if len(words) else 0:] = False
            data, origin = data[keep], origin[keep]
        if self.spec.escape_whitespaces:
            origin = np.repeat(origin, np.where(data == 32, len(BLANK.encode()), 1))
        if self.spec.add_dummy_prefix and len(data):
            origin = np.concatenate([np.full(len(BLANK.encode()), origin[0]), origin])
        return np.append(origin, len(text))

    def starts(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """The source byte at which each piece begins."""
        if (ids == self.unknown).any():
            # the length of an unknown piece is that of its surface, which only the library has
            pieces = self.library.encode(text, out_type="immutable_proto").pieces
            found = np.cumsum([0, *(len(p.surface if isinstance(p.surface, bytes) else p.surface.encode()) for p in pieces)])
            return np.append(found[:-1], [len(text)] * (len(ids) - len(pieces))).astype(np.int32)
        origins = self.origins(text)
        ends = np.cumsum(self.sizes[ids])
        return origins[np.minimum(ends - self.sizes[ids], len(origins) - 1)].astype(np.int32)


def encode_pieces(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: ``doc_id, ids, starts, decoded``.

    ``ids`` ends with the model's end id. ``starts`` holds the source byte at which each
    piece begins. ``decoded`` is the text that the ids give back.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept(PieceCoder, model.value)
        for batch in batches:
            for first, held in slices(batch.column(1), SLICE_BYTES):
                texts = [text or b"" for text in held]
                encoded = coder.encode([text.decode() for text in texts])
                decoded = coder.library.decode(encoded, num_threads=1)
                ids = [np.array(e, dtype=np.int32) for e in encoded]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                starts = [coder.starts(t, i) for t, i in zip(texts, ids)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(held)),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(starts))),
                     pa.array(decoded, pa.string())], names=["doc_id", "ids", "starts", "decoded"])

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(encode, f"doc_id {kind}, ids array<int>, starts array<int>, decoded string")
