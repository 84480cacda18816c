"""SentencePiece encoding and decoding of whole documents.

In a model whose pieces hold the white space marker only at their start, no
piece crosses from one word into the next marker.  A text is therefore cut
into marked words (a run of markers and what follows up to the next one),
each distinct marked word is segmented once, and the ids are joined back by
position.  This gives the ids of encoding the text in one piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitewatch.llm.common import slices, without

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
# Marked words kept by one task; the table starts afresh beyond it.
TABLE_WORDS = 100_000
SLICE_CHARS = 1_000_000


def load_model(tokenizer_dir: str | None = None) -> bytes:
    """The model file's bytes, from ``tokenizer_dir`` or $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def check_marks(model: bytes) -> None:
    """Raise ValueError if a piece of the model can cross a marker."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [p for i in range(sp.get_piece_size())
                if re.search(f"[^{MARK}]{MARK}", p := sp.id_to_piece(i))]
    if crossing or sp.encode("  a") == sp.encode("a"):
        raise ValueError(f"pieces cross white space markers: {crossing[:5]}")


class WordTable:
    """Ids of each distinct marked word, filled as new words come up."""

    _marked = re.compile(" +[^ ]*")

    def __init__(self, model: bytes):
        self.sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, end id included."""
        # The library puts one marker before the text and treats a written
        # marker character like a blank.
        words = [self._marked.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self.ids) > TABLE_WORDS:
            self.ids = {}
        table = self.ids
        new = [w for w in set().union(*words) if w not in table]
        # Encoding adds the first marker again; a lone marker has no other text.
        table.update(zip(new, self.sp.encode([w[1:] for w in new], num_threads=1)))
        if " " in table:
            table[" "] = [self.sp.piece_to_id(MARK)]
        end, out = self.sp.eos_id(), []
        for ws in words:
            ids: list[int] = []
            for w in ws:
                ids += table[w]
            ids.append(end)
            out.append(ids)
        return out


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids``: the ids of the whole text and an end id.

    A null or empty text has the end id alone.  Rows are independent, so
    repeated rows get equal ids.  A column named ``token_ids`` is replaced.
    """
    check_marks(model)
    docs = without(docs, "token_ids")
    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))])
    names, at = schema.names, docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            for start, stop in slices([len(t) for t in texts], SLICE_CHARS):
                ids = pa.array(table.encode(texts[start:stop]), pa.list_(pa.int32()))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=names)

    return docs.mapInArrow(encode, schema)


def decode_pieces(tokens: DataFrame, model: bytes, ids_col: str = "token_ids",
                  to: str = "decoded") -> DataFrame:
    """``tokens`` plus the text of its ids in column ``to``; null ids: empty."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        for ids in batches:
            yield pd.Series([sp.decode(x.tolist()) if x is not None and len(x) else "" for x in ids], dtype=object)

    return without(tokens, to).withColumn(to, decode(ids_col))
