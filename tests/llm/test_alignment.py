"""Token alignment against a plain comparison of byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from gridlens.llm import alignment
from gridlens.llm.jobs import piece_model_path, tokenizer_path
from tests.llm.plain import ODD_TEXTS

TEXTS = [*(t for _, t in ODD_TEXTS), "<|endoftext|> two  spaces\t\n", " ▁ lower ▁one eighth", "é全角🙂 \u0085\u001c", "z" * 120_000, *["common words"] * 40]


def spans(lengths):
    end, out = 0, []
    for n in lengths:
        out.append((end, end + n))
        end += n
    return out


def plain(texts):
    a_codec, b_codec = Tokenizer.from_file(tokenizer_path()), sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    a_codec.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = a_codec.encode(" " + text, add_special_tokens=False) if text else None
        a_ids = a.ids if text else []
        a_len = [len(bytes(alignment.bpe._byte_of_letter()[c] for c in t)) for t in a.tokens] if text else []
        b_ids = b_codec.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if b_codec.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b_codec.id_to_piece(i)]]
        if b"".join(b_bytes) != whole:
            a_ids, a_len, b_ids, b_bytes = [], [], [], []
        sa, sb = spans(a_len), spans(map(len, b_bytes))
        both = sorted({e for _, e in sa} & {e for _, e in sb})
        group = lambda side, ids, x, y: ",".join(str(i) for i, (_, e) in zip(ids, side) if x < e <= y)
        groups = ";".join(f"{group(sa, a_ids, x, y)}|{group(sb, b_ids, x, y)}" for x, y in zip([0, *both], both)) if len(sa) < 5000 else None
        links, k = [], 0
        for i, (s, e) in zip(a_ids, sa):
            while k and sb[k][0] >= s:
                k -= 1
            while sb[k][1] <= s:
                k += 1
            while k < len(sb) and sb[k][0] < e:
                links.append((i, b_ids[k]))
                k += 1
            k -= 1
        counts.update(set(links))
        rows.append((len(a_ids), len(b_ids), len(both), links, groups))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(a, b, g, len(x), sum(counts[p] == best[p[0]] for p in x), sum(counts[p] for p in x), t) for a, b, g, x, t in rows]


def test_equals_a_plain_comparison(spark, monkeypatch):
    choose = random.Random(3)
    texts = TEXTS + ["".join(choose.choice(["the ", "un", "believ", "able", " Éa", "1", "\n", "..", "ab "]) for _ in range(60)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, docs string").repartition(3)
    found = alignment.align(docs, tokenizer_path(), piece_model_path()).orderBy("doc_id").collect()
    expected = plain(texts)
    assert len(found) == len(expected)
    for r, e in zip(found, expected):
        assert tuple(r)[1:7] == e[:6], texts[r.doc_id]
        assert e[6] is None or r.groups == e[6]
    assert alignment.align(docs.limit(0), tokenizer_path(), piece_model_path()).count() == 0
    assert os.path.exists(piece_model_path())


def test_bitmaps_of_many_documents():
    import numpy as np

    keys = np.concatenate([np.arange(10_000) | 5 << 16, np.arange(3) * 7 | 6 << 16])
    times = np.where(keys % 5 == 0, 6, 1)
    total = np.zeros(10_000, dtype=int)
    for rows in alignment._postings([(keys, times)], 1):
        doc, row = alignment._members(rows["docs"])
        np.add.at(total, doc, 2 ** np.maximum(rows["plane"].to_numpy()[row] - 1, 0))
    expected = np.zeros(10_000, dtype=int)
    np.add.at(expected, keys & 0xFFFF, times)
    assert (total == expected).all()
