"""Token alignment against a comparison of all token pairs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from rill.llm import alignment


def paths():
    home = os.environ["TOKENIZER_DIR"]
    return os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model")


def spans(parts):
    out, at = [], 0
    for token, data in parts:
        out.append((token, at, at + len(data)))
        at += len(data)
    return out


def plain_alignment(texts):
    vocabulary, model = paths()
    a_model = Tokenizer.from_file(vocabulary)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=model)
    # The byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    rows, held = [], []
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
             for i in b_model.encode(text or "")]
        want = b" " + (text or "").encode()
        if not text or b"".join(x for _, x in a) != want or b"".join(x for _, x in b) != want:
            rows.append(None)
            held.append([])
            continue
        a, b = spans(a), spans(b)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(i) for i, _, e in b if low < e <= high)
                  for low, high in zip([0, *ends], ends)]
        rows.append((len(a), len(b), ";".join(groups)))
        held.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
    counts = Counter(pair for links in held for pair in set(links))
    top = {}
    for (i, _), n in counts.items():
        top[i] = max(top.get(i, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (r[0], r[1], r[2].count(";") + 1, len(links), sum(counts[p] == top[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(r[2].encode()).hexdigest()) for r, links in zip(rows, held)]


def test_matches_all_pairs(spark, documents, odd_texts):
    texts = odd_texts + ["The quick brown fox, jumping over it.", "The quick brown fox, jumping over it.", "<|endoftext|> and <s> </s> are plain text",
                         "already▁marked", " leading and  double   spaces ", "naïve 日本語 \U0001f600‍\U0001f525 \u0000 x", "tokenization aligns unusually"] * 2
    table = documents(texts).selectExpr("*", "1 pair", "'x' digest")
    got = [tuple(r)[1:] for r in alignment.aligned_documents(table, *paths()).orderBy("doc_id").collect()]
    assert got == plain_alignment(texts)


def test_groups_are_written_out(spark, documents):
    table = documents(["one two", None])
    rows = {r.doc_id: r.groups for r in alignment.token_groups(table, *paths()).collect()}
    digest = {r.doc_id: r.groups_sha256 for r in alignment.aligned_documents(table, *paths()).collect()}
    assert rows[1] == "" == digest[1]
    assert hashlib.sha256(rows[0].encode()).hexdigest() == digest[0]


def test_empty_table(spark, documents):
    assert alignment.aligned_documents(documents(["x"]).where("false"), *paths()).count() == 0
    assert [r.n_a for r in alignment.aligned_documents(documents([None, ""]), *paths()).collect()] == [0, 0]
