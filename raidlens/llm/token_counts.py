"""Exact token counts, with a shortcut for words that are one token."""

from __future__ import annotations

import os
from typing import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from raidlens.llm.word_encoder import cached_encoder, whole_tokens


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Before the job, every vocabulary string is tried once to prove which ones encode alone as one
    token. Tasks count words found in that table directly and merge only the rest. Counts equal those
    of the ``tokenizers`` library (or ``sentencepiece`` for a ``.model`` file) without added begin or
    end tokens; special strings inside a text count as the library counts them. Null and empty texts
    have 0 bytes and 0 tokens; repeated rows and null ids are counted like any other row.
    """
    counter = token_counter(tokenizer_file)

    def count(batches):
        n = counter()
        for b in batches:
            texts = b.column(1).cast(pa.binary()).to_pylist()
            tokens = [n(t) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(t or b"") for t in texts], pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([t > limit for t in tokens], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def token_counter(tokenizer_file: str) -> Callable[[], Callable[[bytes], int]]:
    """To be called once in a task: gives a function that counts the tokens of a text."""
    if tokenizer_file.endswith(".model"):
        with open(tokenizer_file, "rb") as f:
            return _piece_counter(f.read())
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    return _word_counter(spec, tuple(whole_tokens(Tokenizer.from_str(spec)).items()))


def _word_counter(spec: str, whole: tuple[tuple[str, int], ...]):
    def start():
        encoder = cached_encoder(spec, whole)
        return lambda text: len(encoder.encode(text)) // encoder.dtype.itemsize
    return start


def _piece_counter(model: bytes):
    def start():
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda text: len(pieces.encode(text.decode("utf-8", "replace")))
    return start


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, for cost estimates and context-length checks."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
