"""SentencePiece models run by the tokenizers library.

The model file is read without the SentencePiece library: its protocol buffer gives the
pieces with their scores, the normaliser's rules, and whether unknown characters fall
back to bytes.  From these the tokenizer is rebuilt, with U+2581 standing for spaces.
Distinct pieces of text are encoded in multithreaded batches, once each.
:func:`check_parity` compares the result with the original library.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.encoding import PieceEncoder
from corpusmill.shipping import ship_package

SPACE = "\u2581"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 0x7F) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 0x80:
                return value, at

    at = 0
    while at < len(data):
        tag, at = varint(at)
        kind = tag & 7
        if kind == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True


def read_model(path: str) -> PieceModel:
    with open(path, "rb") as file:
        data = file.read()
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.model_type = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.add_prefix = bool(rules.get(3, 1))
            model.trim_spaces = bool(rules.get(4, 1))
    return model


def build_tokenizer(model: PieceModel):
    """The model as a tokenizer of texts whose spaces are already written as U+2581."""
    from tokenizers import Tokenizer, decoders, models

    unknown = next(k for k, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.model_type == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    elif model.model_type == BPE:
        ids = {p: k for k, (p, _, _) in enumerate(model.pieces)}
        merges = []
        for piece, score, kind in model.pieces:
            if kind == NORMAL:
                halves = [(piece[:k], piece[k:]) for k in range(1, len(piece))]
                merges += [(-score, ids[a], ids[b], (a, b)) for a, b in halves if a in ids and b in ids]
        core = models.BPE(
            ids, [m[3] for m in sorted(merges)], unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback
        )
    else:
        raise ValueError(f"model type {model.model_type} is neither unigram nor byte-pair encoding")
    tokenizer = Tokenizer(core)
    steps = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(steps + [decoders.Strip(" ", 1, 0)] * model.add_prefix)
    return tokenizer


class SentencePieceEncoder(PieceEncoder):
    """Encodes and decodes batches of texts with a SentencePiece model.

    A text is cut before a space only if no piece of the vocabulary spans such a place.
    """

    def __init__(self, path: str):
        self.source = read_model(path)
        self.prefix = " " * self.source.add_prefix
        super().__init__(build_tokenizer(self.source), None, keeps_space=True)
        self.cuts = not any(SPACE in p.lstrip(SPACE) for p, _, kind in self.source.pieces if kind == NORMAL)
        from tokenizers import normalizers

        self.charsmap = normalizers.Precompiled(self.source.charsmap) if self.source.charsmap else None

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # An empty text has no ids, not even for the space before its first word.
        written = ["" if p == self.prefix else p.replace(" ", SPACE) for p in pieces]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(written, add_special_tokens=False)]
        return np.fromiter((i for x in ids for i in x), np.uint32), np.array([len(x) for x in ids], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.charsmap:
            texts = pa.array([self.charsmap.normalize_str(t) for t in texts.to_pylist()], texts.type)
        if self.source.trim_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, " {2,}", " "), " ")
        if self.cuts:
            return super().encode(texts)
        return self._encode_whole(texts.to_pylist())

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_pieces([self.prefix + t for t in texts])

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


_LOADED: dict[str, SentencePieceEncoder] = {}


def _encoder(path: str) -> SentencePieceEncoder:
    if path not in _LOADED:
        _LOADED[path] = SentencePieceEncoder(path)
    return _LOADED[path]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (``doc_id``, ``text``); null and empty texts have no ids."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.slice(at, 1024)
                ids, n = encoder.encode(rows["text"])
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(n)].astype(np.int32), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``encoded`` (``doc_id``, ``ids``); null ids give an empty text."""
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                texts = encoder.decode([np.array(x or [], np.int64) for x in rows["ids"].to_pylist()])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def check_parity(texts: list[str], model_path: str) -> list[str]:
    """Those of ``texts`` whose ids differ from the SentencePiece library's."""
    import sentencepiece

    ids, n = _encoder(model_path).encode(pa.array(texts, pa.string()))
    expected = sentencepiece.SentencePieceProcessor(model_file=model_path).encode(texts)
    return [t for t, got, want in zip(texts, np.split(ids, np.cumsum(n)[:-1]), expected) if got.tolist() != want]


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every document and decode it again in one pass.

    Returns ``doc_id``, ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``decoded`` and ``restored``, whether that equals the text.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                ids, n = encoder.encode(rows["text"])
                parts = np.split(ids, np.cumsum(n)[:-1])
                decoded = encoder.decode(parts)
                restored = [a == (b or "") for a, b in zip(decoded, rows["text"].to_pylist())]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": rows["doc_id"],
                        "n_tokens": n,
                        "ids_crc32": pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64()),
                        "decoded": pa.array(decoded, pa.string()),
                        "restored": restored,
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_crc32 long, decoded string, restored boolean"
    )
