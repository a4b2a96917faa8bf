"""Encoding and decoding with SentencePiece pieces, by merges or by the highest total score.

An Aho-Corasick automaton drives one pass over the text and reports every piece that ends at a character.
The scores of a unigram model are log probabilities: each reported piece relaxes the best total up to there,
as in Viterbi's algorithm. Those of a BPE model are the ranks of its merges, which tell the pair to join
next and must not be added up. There exactly one reported piece is what the merges leave at the end of the
text so far: the one that they keep apart from the last piece before it. So the pass stays the same, with
that question in place of the sum.
Where no piece crosses from a word into the space before the next one, the pieces of a text are those of
its words end to end, so each distinct word is split once per worker process.
"""

from __future__ import annotations

import functools
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from raidlens.llm.word_memory import in_use

#: How pieces write a space.
SPACE = "▁"
#: Score of a character without a piece, below the worst piece.
UNKNOWN_PENALTY = 10.0
MAX_WORDS = 600_000
WORD = re.compile(" *[^ ]+| +")


class KeptApart(dict):
    """Tells of a piece and the one before it ("" at the start) whether merging leaves both as they are."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def joined(self, text: str) -> list[str]:
        """A short text after joining neighbours as long as any form a piece: best rank first, then leftmost."""
        parts = list(text)
        while True:
            ranks = [self.ranks.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not ranks or (best := max(ranks)) == -np.inf:
                return parts
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        before, piece = pair
        self[pair] = answer = self.joined(before + piece) == [p for p in pair if p]
        return answer


class Pieces(dict):
    """Maps a word with the spaces before it to its piece ids as bytes."""

    def __init__(self, model: bytes):
        super().__init__()
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.split = self.segment if spec.trainer_spec.model_type == spec.trainer_spec.UNIGRAM else self.merge
        # Texts must decode to what they were, and ``encode`` adds the first space.
        spec.normalizer_spec.precompiled_charsmap = b""
        spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.remove_extra_whitespaces = False
        sp = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        kinds = range(sp.get_piece_size())
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in kinds if sp.is_byte(i)}
        normal = [i for i in kinds if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.trie = ahocorasick.Automaton()
        self.text = [b""] * len(kinds)
        for b, i in self.bytes.items():
            self.text[i] = bytes([b])
        for i in normal:
            piece = sp.id_to_piece(i)
            self.trie.add_word(piece, (i, len(piece), sp.get_score(i), piece))
            self.text[i] = piece.replace(SPACE, " ").encode()
        self.trie.make_automaton()
        self.apart = KeptApart({sp.id_to_piece(i): sp.get_score(i) for i in normal})
        self.characters = {p for i in normal if len(p := sp.id_to_piece(i)) == 1}
        self.unknown = min((sp.get_score(i) for i in normal), default=0.0) - UNKNOWN_PENALTY
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", sp.id_to_piece(i)) for i in normal)
        if self.split == self.merge and any(p.type in (p.USER_DEFINED, p.UNUSED) for p in spec.pieces):
            raise ValueError("merges with user-defined or unused pieces are not supported")
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so not every text could be decoded again")

    def merge(self, text: str) -> list[int]:
        """Piece ids that joining neighbours in the order of the model's merges leaves.

        Characters without a piece, and the character that stands for a space, become byte pieces.
        """
        marked = text.replace(SPACE, "\0").replace(" ", SPACE)
        back = [(None, 1)] * (len(marked) + 1)
        latest = ["", *marked]
        apart, settled = self.apart, 0
        for last, (piece, length, _, written) in self.trie.iter(marked):
            if last >= settled and apart[latest[last + 1 - length], written]:
                settled = last + 1
                back[settled], latest[settled] = (piece, length), written
        return self.trace(text, back)

    def segment(self, text: str) -> list[int]:
        """Piece ids with the highest total score; of equal ones, the longest last piece.

        Characters without a piece, and the character that stands for a space, become byte pieces.
        """
        marked = text.replace(SPACE, "\0").replace(" ", SPACE)
        n = len(marked)
        best, back = [0.0] + [-np.inf] * n, [(None, 1)] * (n + 1)
        done = 0

        def finish(to: int) -> None:
            """No more pieces end at or before ``to``: try unknown characters there."""
            nonlocal done
            while done < to:
                done += 1
                if marked[done - 1] not in self.characters and (total := best[done - 1] + self.unknown) > best[done]:
                    best[done], back[done] = total, (None, 1)

        for last, (piece, length, score, _) in self.trie.iter(marked):
            finish(last)
            total = best[last + 1 - length] + score
            if total > best[last + 1] or total == best[last + 1] and length > back[last + 1][1]:
                best[last + 1], back[last + 1] = total, (piece, length)
        finish(n)
        return self.trace(text, back)

    def trace(self, text: str, back: list[tuple[int | None, int]]) -> list[int]:
        """Piece ids of a text from the last piece, and its length, up to each character."""
        ids, n = [], len(text)
        while n:
            piece, length = back[n]
            if piece is None:
                ids += [self.bytes[b] for b in reversed(text[n - 1].encode())]
            else:
                ids.append(piece)
            n -= length
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.split(word), "<i4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, which begins with an added space; the same as SentencePiece's own.

        Only the character that stands for a space differs, and texts that a model would normalize.
        """
        if not text:
            return np.empty(0, "<i4")
        if len(self) > MAX_WORDS:
            self.clear()
        if len(self.apart) > MAX_WORDS:
            self.apart.clear()
        words = WORD.findall(" " + text) if self.by_word else [" " + text]
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode()[1:]


@functools.lru_cache(maxsize=2)
def cached_pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``piece_ids``, ``n_pieces`` and ``decoded_equal``.

    ``decoded_equal`` tells that decoding the ids gives back the whole text. Null and empty texts have
    no pieces. Repeated rows and null ids are encoded like others. One scan, no shuffle.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches):
        pieces = in_use(cached_pieces(model))
        for b in batches:
            texts = [t or "" for t in b.column(1).to_pylist()]
            coded = [pieces.encode(t) for t in texts]
            sizes = [len(c) for c in coded]
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                           pa.array(np.concatenate([np.empty(0, "<i4"), *coded]), pa.int32()))
            equal = [pieces.decode(c) == t for c, t in zip(coded, texts)]
            yield pa.RecordBatch.from_arrays([b.column(0), ids, pa.array(sizes, pa.int64()), pa.array(equal, pa.bool_())],
                                             names=[id_col, "piece_ids", "n_pieces", "decoded_equal"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, piece_ids array<int>, n_pieces long, decoded_equal boolean")


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """The id and ``text`` of each row of ``encode_pieces``; null ids arrays give null."""
    with open(model_file, "rb") as f:
        model = f.read()

    def decode(batches):
        pieces = cached_pieces(model)
        for b in batches:
            texts = [None if x is None else pieces.decode(np.array(x, "<i4")) for x in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "piece_ids").mapInArrow(decode, f"`{id_col}` {kind}, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, each checked by decoding."""
    return encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
