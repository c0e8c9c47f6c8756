"""Subword tokenization on executors.

Encoding and decoding need a tokenizer model, which only exists as a Python
library, so these are the operators that run Python on executors.  They use
Arrow UDFs.  The UDF bodies are self-contained (executors need only
``sentencepiece``, not this package) and load the model once per task.
The model path is an argument: any SentencePiece model file works.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LENGTH = 512
#: Rows whose ids are Python integers at a time.  Those take ten times the room of Arrow's,
#: so a whole batch of them would set a worker's memory.
CODED_ROWS = 64


def _encode_udf(model_path: str, max_length: int):
    cache: dict = {}

    @F.arrow_udf("struct<input_ids:array<int>,n_tokens:int,truncated:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        if "sp" not in cache:
            import sentencepiece

            cache["sp"] = sentencepiece.SentencePieceProcessor(model_file=model_path)
        sp = cache["sp"]
        ids, counts = [], []
        for at in range(0, len(texts), CODED_ROWS):
            encoded = sp.encode(texts.slice(at, CODED_ROWS).fill_null("").to_pylist())
            counts += map(len, encoded)
            ids += [np.array(row[:max_length], np.int32) for row in encoded]
        missing = texts.is_null()
        n_tokens = pa.array(counts, pa.int32(), mask=missing.to_numpy(zero_copy_only=False))
        offsets = np.cumsum([0, *map(len, ids)])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate([np.zeros(0, np.int32), *ids]), mask=missing)
        return pa.StructArray.from_arrays(
            [lists, n_tokens, pc.greater(n_tokens, max_length)], ["input_ids", "n_tokens", "truncated"]
        )

    return encode


def _decode_udf(model_path: str):
    cache: dict = {}

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        if "sp" not in cache:
            import sentencepiece

            cache["sp"] = sentencepiece.SentencePieceProcessor(model_file=model_path)
        sp = cache["sp"]
        out = []
        for at in range(0, len(ids), CODED_ROWS):
            rows = ids.slice(at, CODED_ROWS)
            present = rows.drop_null().to_numpy(zero_copy_only=False)
            decoded = iter(sp.decode([x.tolist() for x in present]) if len(present) else [])
            out += [next(decoded) if known else None for known in rows.is_valid().to_pylist()]
        return pa.array(out, pa.string())

    return decode


def encode_column(text: Column | str, model_path: str, max_length: int = MAX_LENGTH) -> Column:
    """Struct of ``input_ids`` (cut to ``max_length``), the uncut ``n_tokens`` and ``truncated``."""
    return _encode_udf(model_path, max_length)(F.col(text) if isinstance(text, str) else text)


def decode_column(ids: Column | str, model_path: str) -> Column:
    """Text decoded from token ids; control tokens (BOS, EOS, padding) are skipped."""
    return _decode_udf(model_path)(F.col(ids) if isinstance(ids, str) else ids)


def tokenize(df: DataFrame, model_path: str, text: str = "text", max_length: int = MAX_LENGTH) -> DataFrame:
    """Add ``input_ids``, ``n_tokens`` and ``truncated`` for each text."""
    encoded = df.withColumn("_enc", encode_column(text, model_path, max_length))
    return encoded.select(*df.columns, "_enc.input_ids", "_enc.n_tokens", "_enc.truncated")


def detokenize(df: DataFrame, model_path: str, ids: str = "input_ids", out: str = "decoded") -> DataFrame:
    """Add the text decoded from a column of token ids."""
    return df.withColumn(out, decode_column(ids, model_path))
