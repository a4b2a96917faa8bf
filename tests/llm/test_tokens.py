"""Token counts, token-id files and pieces against the tokenizer libraries."""

import io
import os
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from raidlens.llm.pieces import SPACE, Pieces, decode_pieces, encode_pieces
from raidlens.llm.token_counts import count_tokens
from raidlens.llm.token_files import EliasFano, ids_checksum, read_chosen, read_token_files, write_token_files
from raidlens.session import fresh_dir

#: Made up for the test: odd characters, special strings, cases that tokenizers treat apart.
TEXTS = [None, "", " ", "It's the THE the\tend.\n", "a<|endoftext|>b <|startoftext|>", "x² ½ İ İstanbul ΣΣ",
         "été naïve straße", "你好　世界 \U0001f600!", "\x1c odd\x85white\xa0space ▁mark", "word " * 3000,
         "don't we'll 12a3 __x__ !?!", "z" * 300, "It's the THE the\tend.\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, i, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, start string")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(docs, name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    if name.endswith(".model"):
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        want = [len(sp.encode(t or "")) for t in TEXTS]
    else:
        tok = Tokenizer.from_file(path)
        want = [len(tok.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    got = sorted(count_tokens(docs, path).collect())
    assert [r.n_tokens for r in got] == want
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in TEXTS]
    assert [r.over_limit for r in got] == [n > 2048 for n in want]


def test_token_files_hold_every_document_in_order(spark, docs, library):
    path = fresh_dir(spark, "test")
    write_token_files(docs, path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 2)
    got, start = sorted(ids_checksum(read_token_files(spark, path)).collect()), 0
    assert len(got) == len(TEXTS)
    for row, text in zip(got, TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_chosen_documents_are_read_alone(spark, docs):
    path = fresh_dir(spark, "test")
    many = docs.select("doc_id", "text").union(spark.range(100, 400).selectExpr("id", "repeat('word ', int(id % 7))"))
    write_token_files(many, path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 2)
    every = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    chosen = [0, 27, 100, 165, 399]
    assert sorted(read_chosen(spark, path, [*chosen, None, 5000]).collect()) == [every[i] for i in chosen]
    assert read_chosen(spark, path, []).count() == 0


def test_token_files_without_documents(spark, docs):
    path = fresh_dir(spark, "test")
    write_token_files(docs.limit(0), path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 2)
    assert read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("values", [[0], [5], [0, 0, 0], [1, 2, 3], [7, 7, 1000, 1_000_000], list(range(0, 9000, 7))])
def test_elias_fano_select(values):
    coded = EliasFano.of(np.array(values))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(len(values))] == values


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 10_000))
    coded = EliasFano.of(ends)
    assert len(coded.low) + len(coded.high) + 4 * len(coded.samples) < 10_000 * 12 / 8


def test_pieces_round_trip(spark, docs):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    coded = encode_pieces(docs, path)
    assert all(r.decoded_equal for r in coded.collect())
    assert [r.text for r in sorted(decode_pieces(coded, path).collect())] == [t or "" for t in TEXTS]


def test_pieces_have_the_highest_total_score():
    """Every way to cut short words, tried one by one."""
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    pieces, sp = Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)

    def best(word):
        if not word:
            return 0.0
        return max(best(word[n:]) + sp.get_score(sp.piece_to_id(word[:n])) for n in range(1, len(word) + 1)
                   if sp.id_to_piece(sp.piece_to_id(word[:n])) == word[:n] and not sp.is_unknown(sp.piece_to_id(word[:n])))

    for word in (" hello", " thinking", " re", " onward", "  ab"):
        assert sum(map(sp.get_score, pieces.segment(word))) == best(word.replace(" ", SPACE))


def test_merged_pieces_are_those_of_the_library(spark, docs):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.piece_ids for r in encode_pieces(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        if SPACE not in (text or ""):
            assert got[i * 3] == sp.encode(text or "")
    with open(path, "rb") as f:
        pieces = Pieces(f.read())
    for text in ("the", "international", " two  spaces   before and after  ", "       "):
        assert pieces.encode(text).tolist() == sp.encode(text)
    rng = np.random.default_rng(5)
    for letters in ("aaabcdeinrst  ", "th eé你\n", "z"):
        for size in rng.integers(1, 80, 300):
            text = "".join(rng.choice(list(letters), size))
            assert pieces.encode(text).tolist() == sp.encode(text)


@pytest.mark.parametrize("kind", ["USER_DEFINED", "UNUSED"])
def test_bpe_models_with_special_pieces_are_refused(kind):
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as f:
        spec = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    spec.pieces[1000].type = getattr(spec.pieces[1000], kind)
    with pytest.raises(ValueError):
        Pieces(spec.SerializeToString())


def test_unigram_pieces_are_those_of_the_library():
    rng, model = np.random.default_rng(3), io.BytesIO()
    words = ["".join(rng.choice(list("abcdeinrst"), rng.integers(2, 9))) for _ in range(300)]
    lines = [" ".join(rng.choice(words, 12)) for _ in range(600)]
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(lines), model_writer=model, vocab_size=500, model_type="unigram", byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2)
    pieces, sp = Pieces(model.getvalue()), sentencepiece.SentencePieceProcessor(model_proto=model.getvalue())
    for line in lines[:100]:
        assert pieces.encode(line).tolist() == sp.encode(line)
