"""The alignment of two tokenizers against a plain walk over both token lists."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from unifold.llm.token_alignment import aligned_documents, bitmaps, linked

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# made-up texts: nulls, odd spaces, strings of special tokens, a mark that the pieces cannot spell, copies, long runs
TEXTS = [
    None, "", " ", "  ", "x", "a  b   c", " lead", "trail ", "a▁b c", "<|endoftext|> x <s> </s> <unk>", "\n\n", "tab\t x\n y", "é😀 日本 \x00 z", "ﬁ ﬂ",
    "a" * 3000, "= " * 500, "don't I'll, he said.", "don't I'll, he said.", "one thing and one thing and another thing", "the thing and another one " * 40,
]


def letters_as_bytes():
    """The character that the byte-level vocabulary writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    found = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    assert set(found) == set(pre_tokenizers.ByteLevel.alphabet())
    return found


def plain_alignment(texts):
    a_tokens, pieces, letters = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), letters_as_bytes()
    a_tokens.encode_special_tokens = True
    rows, holders = [], Counter()
    for text in texts:
        a, b = (a_tokens.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spelled_a = [bytes(letters[c] for c in a_tokens.id_to_token(k)) for k in a]
        spelled_b = [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if text and not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            a = b = spelled_a = spelled_b = []
        ends_a, ends_b = np.cumsum([len(x) for x in spelled_a]).tolist(), np.cumsum([len(x) for x in spelled_b]).tolist()
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(([k for k, at in zip(a, ends_a) if start < at <= end], [k for k, at in zip(b, ends_b) if start < at <= end]))
            start = end
        links = Counter((x, y) for one, other in groups for x in one for y in other)
        holders.update(links.keys())
        rows.append((len(a), len(b), groups, links))
    highest = Counter()
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    for a, b, groups, links in rows:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(n for pair, n in links.items() if holders[pair] == highest[pair[0]])
        yield a, b, len(groups), links.total(), best, sum(n * holders[pair] for pair, n in links.items()), sha256(text.encode()).hexdigest() if text else ""


def test_alignment_equals_a_plain_walk(spark):
    docs = spark.createDataFrame([(k, text, "own", k) for k, text in enumerate(TEXTS)], "doc_id long, text string, a string, n long").repartition(3)
    found = sorted(map(tuple, aligned_documents(docs, *FILES).collect()))
    assert found == [(k, *row) for k, row in enumerate(plain_alignment(TEXTS))]
    assert found[8][1:] == (0,) * 6 + ("",)
    assert aligned_documents(docs.limit(0), *FILES).isEmpty()


def test_bitmaps_hold_every_link():
    random = np.random.default_rng(5)
    links = {(int(pair) << 32 | 7, int(row)): int(times) for pair, row, times in zip(random.integers(0, 9, 900), random.integers(0, 300, 900), random.geometric(0.1, 900))}
    links[3 << 32 | 7, 500_000] = 1 << 20
    pairs, rows = np.array(sorted(links, key=lambda x: (x[1], x[0]))).T
    index = pa.RecordBatch.from_pydict(bitmaps(pairs, rows, np.array([links[key] for key in zip(pairs.tolist(), rows.tolist())])))
    pair, row, times = linked(index)
    own = [index.column("a")[k].as_py() << 32 | index.column("b")[k].as_py() for k in pair.tolist()]
    assert dict(zip(zip(own, row.tolist()), times.tolist())) == links
    assert sum(index.column("n_docs").to_pylist()) == len(links)
