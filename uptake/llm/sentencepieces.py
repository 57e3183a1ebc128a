"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer with the pieces, their scores and types, and
the normalisation. From it this module rebuilds an equal tokenizer: normaliser,
white-space marker, unigram scores or merges in order of score, and byte fallback.
Where no piece holds a marker after a letter, spaces part a text into chunks
that are encoded once each. Every chunk's ids are compared with those of the
SentencePiece library, so a text tells whether both agree on it.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.chunks import ChunkIds

MARK = "▁"
VOCABULARY = "piece_bpe_32k.model"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
#: Texts whose new chunks are encoded together.
BATCH_TEXTS = 500
_CHUNKS = re.compile(" +[^ ]*")


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, data[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says: pieces with score and type, and how texts are normalised."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    unigram: bool = True
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trims_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for name, value in fields(data):
            if name == 1:
                piece = dict(fields(value))
                score = struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0]
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif name == 2:
                trainer = dict(fields(value))
                model.unigram = trainer.get(3, 1) == 1
                model.byte_fallback = bool(trainer.get(35, 0))
            elif name == 3:
                rules = dict(fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix, model.trims_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    @property
    def chunked(self) -> bool:
        """Whether spaces part texts into chunks that no piece and no normalisation joins."""
        return not self.charsmap and not self.trims_spaces and not any(re.search(f"[^{MARK}]{MARK}", p) for p, _, _ in self.pieces)

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that make a piece, those of the highest score first."""
        rank = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
        made = [(-self.pieces[i][1], i, rank[p[:k]], rank[p[k:]], p[:k], p[k:]) for p, i in rank.items() for k in range(1, len(p)) if p[:k] in rank and p[k:] in rank]
        return [(a, b) for *_, a, b in sorted(made)]

    def tokenizer(self) -> object:
        """An equal tokenizer of the tokenizers library, for texts that already have their dummy prefix."""
        from tokenizers import Tokenizer, decoders, models, normalizers

        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.unigram:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unk_id=unknown, byte_fallback=self.byte_fallback)
        else:
            vocabulary = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            model = models.BPE(vocabulary, self.merges(), unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback)
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trims_spaces:
            from tokenizers import Regex

            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.trims_spaces and self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        return out


class PieceCodec:
    """Encode and decode texts with one model, and compare with the SentencePiece library."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            data = file.read()
        self.model = PieceModel.parse(data)
        self.tokenizer = self.model.tokenizer()
        self.reference = SentencePieceProcessor(model_proto=data)
        self.chunked = self.model.chunked
        self.unlike: set[str] = set()
        self.known = ChunkIds(lambda chunk: self._encode([chunk])[0])
        surface = {BYTE: lambda p: bytes([int(p[3:5], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode()}
        self.surfaces = np.array([surface.get(kind, lambda p: p.replace(MARK, " ").encode())(p) for p, _, kind in self.model.pieces], object)

    def _encode(self, chunks: list[str]) -> list[list[int]]:
        """Ids of chunks that start with a space; batches use the library's threads."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        bare = [c[1:] if self.model.dummy_prefix else c for c in chunks]
        for chunk, text, own, theirs in zip(chunks, bare, ids, self.reference.encode(bare, num_threads=1)):
            if text and own != theirs:
                self.unlike.add(chunk)
        return ids

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, bool]]:
        """Ids of each text and whether the SentencePiece library gives the same; new chunks of all texts make one batch."""
        if not self.chunked:
            ids = [e.ids for e in self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
            return [(np.array(i if t else [], np.uint32), not t or i == self.reference.encode(t)) for t, i in zip(texts, ids)]
        parts = [self._chunks(t) if t else [] for t in texts]
        self.known.learn(set().union(*parts), self._encode)
        out = [np.frombuffer(self.known.of(p), np.uint32) for p in parts]
        return [(ids, not self.unlike or self.unlike.isdisjoint(p)) for ids, p in zip(out, parts)]

    def _chunks(self, text: str) -> list[str]:
        text = text.replace(MARK, " ")
        return _CHUNKS.findall(" " + text if self.model.dummy_prefix or text[0] == " " else text)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the dummy prefix."""
        text = b"".join(self.surfaces[ids].tolist()).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, kept by each worker."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model_path: str | None = None) -> DataFrame:
    """Encode texts into piece ids and decode them again.

    Returns the id, ``ids``, ``n_tokens``, ``ids_crc32`` (of the ids as unsigned 32-bit
    numbers), ``same_ids`` (both libraries agree) and ``restored`` (decoding gives the
    text back, apart from markers in the text itself, which read as spaces). Null and empty texts have no ids
    and are restored; an empty table gives an empty result. ``model_path`` defaults to the piece model in ``TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(path)
        for batch in batches:
            for low in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[low : low + BATCH_TEXTS]
                rows = []
                for doc, text, (ids, same) in zip(part["doc"], part["text"], own.encode(part["text"].tolist())):
                    restored = own.decode(ids) == (text or "").replace(MARK, " ")
                    rows.append((doc, ids.view(np.int32), len(ids), zlib.crc32(ids), same, restored))
                yield pd.DataFrame(rows, columns=["doc", "ids", "n_tokens", "ids_crc32", "same_ids", "restored"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    out = rows.mapInPandas(encoded, f"doc {kind}, ids array<int>, n_tokens long, ids_crc32 long, same_ids boolean, restored boolean")
    return out.withColumnRenamed("doc", id_column)
