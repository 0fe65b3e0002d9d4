"""Token alignment against a direct version that works on the tokens' bytes."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest

from tidemark.llm import token_alignment
from tidemark.llm.token_alignment import align_tokens
from tidemark.llm.token_counts import byte_letters


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def direct(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    documents, counts = [], collections.Counter()
    for text in texts:
        found = []
        if text:
            ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
            bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
            bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
                left, right, group = list(zip(ids_a, bytes_a)), list(zip(ids_b, bytes_b)), ([], [])
                at = [0, 0]
                while left or right:
                    side = int(at[0] > at[1] or not left)
                    number, piece = (left, right)[side].pop(0)
                    group[side].append(number)
                    at[side] += len(piece)
                    if at[0] == at[1]:
                        found.append(group)
                        group = ([], [])
        documents.append(found)
        counts.update({(x, y) for g in found for x in g[0] for y in g[1]})
    best = collections.Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for found in documents:
        links = [(x, y) for g in found for x in g[0] for y in g[1]]
        spelt = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        yield (sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(links),
               hashlib.sha256(spelt.encode()).hexdigest() if found else "",
               sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links)), counts


@pytest.mark.parametrize("frequent_links", [1 << 20, 40, 0.5])
def test_alignment(spark, files, frequent_links):
    rng = random.Random(8)
    words = "the The alignment naïve café 東京 😀 <|endoftext|> <s> 12345 ... don't ça\n \t\n  ▁ ﬁ é".split(" ")
    texts = [None, "", " ", "\n", "a▁b", "a\x00b", "😀😀🏽", "é" * 50, "the " * 3000, "x" * 5000, "same text", "same text"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, Pairs int").repartition(3)
    found, links = align_tokens(docs, *files, frequent_links=frequent_links)
    expected = list(direct(texts, files))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {i: row for i, (row, _) in enumerate(expected)}
    assert {(r.a, r.b): r.texts for r in links.collect()} == expected[-1][1]


def test_no_texts(spark, files):
    texts, links = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert texts.count() == links.count() == 0


def test_every_new_part_is_encoded_once(files, monkeypatch):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        sides = token_alignment._ByteLevelSpans(f.read()), token_alignment._PieceSpans(g.read())
    for side in sides:
        encoded = []
        monkeypatch.setattr(side, "encode", lambda parts, encode=side.encode, seen=encoded: seen.extend(parts) or encode(parts))
        first = side.find([" one two one", " two é three", ""])
        again = side.find([" one two one", " two é three", ""])
        assert len(encoded) == len(set(encoded)) == len(side) and not side.new
        assert all((x == y).all() for x, y in zip(first, again)) and first[3].all()
