"""Tokenizer alignment against a walk over both token lists."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from growthlens.llm import alignment
from growthlens.llm.queries import tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [None, "", " ", "a▁b", "  two  spaces ", "<s> ok </s> <|endoftext|>", "日本\n\n\tabc\x00é", "the tokenizer's tokens, the 1234 tokens", "unbelievable " * 50]


def walked(text: str | None, first: Tokenizer, second: SentencePieceProcessor) -> tuple | None:
    """Both tokens of each link and the groups as text; None if either side misspells the text."""
    letters = alignment._byte_alphabet()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
    if not text or b"".join(x for _, x in a) != f" {text}".encode() or b"".join(x for _, x in b) != f" {text}".encode():
        return None
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    spans = [list(zip(side, [0, *end], end)) for side, end in zip((a, b), ends)]
    links = [(i, j) for (i, _), s, e in spans[0] for (j, _), t, f in spans[1] if s < f and t < e]
    groups, start = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for (i, _), _, e in side if start < e <= cut) for side in spans))
        start = cut
    return len(a), len(b), links, groups


def test_alignment_equals_a_walk_over_both_token_lists(spark, monkeypatch):
    first, second = Tokenizer.from_file(tokenizer_file(FILES[0])), SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    first.encode_special_tokens = True
    docs = [*enumerate(TEXTS), (7, TEXTS[7]), (None, "no id")]
    rows = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, chunk int").repartition(3)
    result = alignment.align_tokenizers(rows, *map(tokenizer_file, FILES))
    found = [(i, walked(text, first, second)) for i, text in docs]
    counts = Counter(pair for _, own in found if own for pair in set(own[2]))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = Counter()
    for i, own in found:
        if own is None:
            expected[i, 0, 0, 0, 0, 0, 0, ""] += 1
            continue
        n_a, n_b, links, groups = own
        best = sum(counts[pair] == highest[pair[0]] for pair in links)
        expected[i, n_a, n_b, len(groups), len(links), best, sum(counts[pair] for pair in links), hashlib.sha256(";".join(groups).encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in result.documents.collect()) == expected
    assert {(r.a, r.b): (r.n_docs, r.best) for r in result.pairs.collect()} == {pair: (n, n == highest[pair[0]]) for pair, n in counts.items()}


def test_no_documents_give_no_rows(spark):
    result = alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *map(tokenizer_file, FILES))
    assert result.documents.collect() == result.pairs.collect() == []


@pytest.mark.parametrize("size", [1, 40])
def test_merged_runs_sum_equal_pairs(monkeypatch, size):
    monkeypatch.setattr(alignment, "_BLOCK", size)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    rng, runs, expected = random.Random(3), [], Counter()
    for _ in range(9):
        own = Counter(rng.randrange(300) for _ in range(rng.randrange(1, 200)))
        expected.update(own)
        runs.append(alignment._run(np.array(sorted(own), np.uint64), np.array([own[k] for k in sorted(own)])))
    pairs, counts = alignment.merged_counts(runs)
    assert list(zip(pairs.tolist(), counts.tolist(), strict=True)) == sorted(expected.items())
