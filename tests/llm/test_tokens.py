"""Byte-pair tokens against the tokenizers library, and alignments against a plain version."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedstream.llm.byte_pairs import decoded, encoded, token_report
from feedstream.llm.token_alignment import aligned, alignment_report

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR names no folder of vocabulary files", allow_module_level=True)

VOCABULARY, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    alphabet = " \n\t'sdtreA1é漢\u0085▁ \x1c\x00🙂aaaab|<>"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(500)]
    marked = [f"{text}<|endoftext|>{text} <|endoftext|><|endoftext|> " for text in texts[:50]]
    return texts + marked + [None, "", "a" * 100_001, " " * 3_000, "\U00010940a \U000323B0b", "<s> x</s> <0x41>", "same", "same"]


def test_ids_and_round_trip(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id int, text string, n_tokens string")
    library = Tokenizer.from_file(VOCABULARY)
    for marks in (True, False):
        library.encode_special_tokens = not marks
        rows = decoded(encoded(docs, VOCABULARY, marks=marks), VOCABULARY).collect()
        assert len(rows) == len(texts)
        for row in rows:
            ids = library.encode(row.text or "", add_special_tokens=False).ids
            assert (row.n_tokens, row.token_ids) == (len(ids), b"".join(i.to_bytes(4, "little") for i in ids)), row.text
            assert row.decoded == (row.text or "") == library.decode(ids, skip_special_tokens=False)
    assert encoded(docs.limit(0), VOCABULARY).count() == 0


def test_token_table(spark, sf001):
    library = Tokenizer.from_file(VOCABULARY)
    got = {r.doc_id: r for r in token_report(spark, sf001, VOCABULARY).collect()}
    for doc_id, text in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert tuple(got.pop(doc_id)) == (doc_id, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest())
    assert not got


def test_encoding_and_decoding_share_no_task(spark, sf001):
    plan = token_report(spark, sf001, VOCABULARY)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def plain_alignment(rows: list[tuple]) -> dict:
    a_side, b_side = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    a_side.encode_special_tokens = True
    shown = {**{b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {c: b for b, c in shown.items()} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def piece(i: int) -> bytes:
        name = b_side.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if b_side.is_byte(i) else name.replace("▁", " ").encode()

    tokens, links, counts = {}, {}, Counter()
    for doc_id, text in rows:
        a = [(i, bytes(byte_of[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in b_side.encode(text)] if text else []
        if b"".join(t for _, t in a) != b"".join(t for _, t in b):
            a = b = []
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, token in side:
                found.append((i, at, at + len(token)))
                at += len(token)
            spans.append(found)
        tokens[doc_id] = spans
        owners = [(y, t) for y, t, f in spans[1] for _ in range(t, f)]
        links[doc_id] = [(x, owners[p][0]) for x, s, e in spans[0] for p in range(s, e) if p in (s, owners[p][1])]
        counts.update(links[doc_id])
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    result = {}
    for doc_id, (a, b) in tokens.items():
        common = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, i, j = [], 0, 0
        for cut in common:
            left, right = [], []
            while i < len(a) and a[i][2] <= cut:
                left.append(str(a[i][0]))
                i += 1
            while j < len(b) and b[j][2] <= cut:
                right.append(str(b[j][0]))
                j += 1
            groups.append(",".join(left) + "|" + ",".join(right))
        pairs = links[doc_id]
        result[doc_id] = (len(a), len(b), len(common), len(pairs), sum(counts[p] == best[p[1]] for p in pairs),
                          sum(counts[p] for p in pairs), ";".join(groups))
    return result


def test_alignment_of_odd_texts(spark):
    rows = list(enumerate(odd_texts()))
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id int, text string, groups string")
    want = plain_alignment(rows)
    for pairs_sent in (0, 1 << 20):
        got = {r.doc_id: tuple(r)[1:] for r in aligned(docs, VOCABULARY, MODEL, pairs_sent=pairs_sent).collect()}
        assert {i for i in want if got[i] != want[i]} == set()
    assert aligned(docs.limit(0), VOCABULARY, MODEL).count() == 0


def test_alignment_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for i, r in plain_alignment(rows).items()}
    got = {r.doc_id: tuple(r)[1:] for r in alignment_report(spark, sf001, VOCABULARY, MODEL).collect()}
    assert got == want
