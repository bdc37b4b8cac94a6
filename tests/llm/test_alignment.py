"""Token alignment against a plain version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, alignment.BYTE_FILE), os.path.join(FOLDER, alignment.PIECE_FILE)]

# Made up for the test: broken characters, odd white space, marks and names of special tokens.
ODD = ["a", "a b", "a  b ", " ", "  a", "a\n\n b\t c", "héé ☃𝔘 a  b\x00c", "x ▁y", "▁", "日本語 テキスト です", "a　 b  c  d",
       "<|endoftext|> <s> </s> <unk>", "it's we'll  don't", "é é é é", "𝔘𝔘 𝔘", "a ", "a\u0085 b", "ends\n", "\r\n", "100 000 %$ ..", "🏳️‍🌈 🏳️‍🌈 é"]


def plain(rows):
    """Rows as the operator returns them, from spans of every token of every whole text."""
    byte = Tokenizer.from_file(FILES[0])
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    of = alignment.byte_level()
    tokens = {i: bytes(of[c] for c in t) for t, i in byte.get_vocab().items() if all(c in of for c in t)}
    found = []
    for doc_id, text in rows:
        a = [(i, tokens[i]) for i in byte.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode())
             for i in piece.encode(text or "")]
        whole = (" " + text).encode() if text else None
        if any(b"".join(t for _, t in x) != whole for x in (a, b)):
            a = b = []
        spans = []
        for x in (a, b):
            at, out = 0, []
            for i, t in x:
                out.append((i, at, at + len(t)))
                at += len(t)
            spans.append(out)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, e in x if start <= s and e <= end) for x in spans))
            start = end
        found.append((doc_id, len(a), len(b), groups, links))
    total = Counter(p for *_, links in found for p in links)
    most = Counter()
    for (_, j), n in total.items():
        most[j] = max(most[j], n)
    return [(d, a, b, len(g), len(links), sum(total[p] == most[p[1]] for p in links), sum(total[p] for p in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for d, a, b, g, links in found], total


@pytest.mark.parametrize("slice_bytes", [1 << 24, 300])
def test_alignment(spark, docs, rows, slice_bytes, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_BYTES", slice_bytes)
    short = [(r[0], r[1]) for r in rows if len(r[1] or "") < 3000] + [(1000 + i, t) for i, t in enumerate(ODD)]
    expected, total = plain(short)
    odd = spark.createDataFrame(short, "doc_id long, text string").selectExpr("*", "1 as slice", "2 as pair").repartition(3)
    scored, links = alignment.align(odd, *FILES)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, scored.collect()), key=key) == sorted(expected, key=key)
    assert {(r.a, r.b): r.total for r in links.collect()} == total


def test_long_text_and_no_texts(docs, no_docs):
    scored, links = alignment.align(no_docs, *FILES)
    assert scored.count() == links.count() == 0
    assert alignment.align(docs, *FILES)[0].count() == docs.count()
