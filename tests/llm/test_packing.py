import os
import random

import numpy as np
import pytest
import tiktoken

from ratewise.llm.bin_packing import LENGTHS, cost, pack_texts, pack_variable
from ratewise.llm.capacity_tree import CapacityTree
from ratewise.llm.token_output import PATTERN, pack_decreasing, pack_token_ids, read_ranks


def test_capacity_tree_finds_the_tightest_bin():
    rng = random.Random(1)
    tree, bins = CapacityTree(100), []
    for i in range(3000):
        if rng.random() < 0.5:
            room = rng.randint(0, 100)
            tree.put(room, i)
            bins += [room] if room else []
        else:
            size = rng.randint(1, 110)
            best = min((b for b in bins if b >= size), default=None)
            got = tree.take(size)
            assert (got and got[0]) == best
            if best:
                bins.remove(best)


def invented_texts(rng):
    """Made-up texts of all lengths."""
    words = ["a", "bc", "été", "日本語", "x1", "it's", "  ", "\n", "\t \r\n"]
    texts = [" ".join(rng.choice(words) for _ in range(int(rng.paretovariate(0.6)) % 3000)) for _ in range(150)]
    return [None, "", " ", "word " * 12_000, " lead", "y" * 250_000, *texts]


def test_texts_come_back_from_the_token_matrix(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<end>": 50256})
    texts = invented_texts(random.Random(2))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = {}
    for row in pack_token_ids(docs, ranks, capacity=512).collect():
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2")
        begin = 0
        for doc, offset, end in zip(row.doc_ids, row.offsets, row.segment_ends, strict=True):
            assert positions[begin:end].tolist() == list(range(end - begin))
            pieces[doc, offset] = ids[begin:end].tolist()
            begin = end
        assert begin == row.n_tokens and len(ids) == 512 and set(ids[begin:]) <= {50256}
    for i, text in enumerate(texts):
        tokens = [t for key in sorted(k for k in pieces if k[0] == i) for t in pieces[key]]
        assert tokens == [*encoding.encode_ordinary(text or ""), 50256]
    assert pack_token_ids(docs.where("doc_id > 9999"), ranks).count() == 0


def test_decreasing_best_fit_wastes_little():
    rng = random.Random(3)
    sizes = [rng.randint(1, 400) for _ in range(5000)]
    assert len(pack_decreasing(sizes, 512)) <= 1.02 * sum(sizes) / 512 + 1


def test_variable_lengths_cost_less_than_any_single_one():
    rng = random.Random(4)
    sizes = [min(int(200 * rng.paretovariate(1.1)), 9000) for _ in range(3000)]
    total = lambda lengths: sum(cost(n) for n, _ in pack_variable(sizes, lengths))
    assert total(LENGTHS) <= total(LENGTHS[-1:])
    for length, pieces in pack_variable(sizes):
        used = sum(size for _, _, size in pieces)
        assert length == min(n for n in LENGTHS if n >= used)


def test_texts_come_back_from_the_sequences(spark):
    texts = invented_texts(random.Random(5))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = {}
    for row in pack_texts(docs).collect():
        assert row.used == sum(row.sizes) <= row.length
        pieces |= {(d, s): (n, t) for d, s, n, t in zip(row.doc_ids, row.starts, row.sizes, row.texts, strict=True)}
    for i, text in enumerate(texts):
        own = [pieces[key] for key in sorted(k for k in pieces if k[0] == i)]
        assert "".join(t for _, t in own) == (text or "")
        assert sum(n for n, _ in own) == len((text or "").encode().split())
    assert pack_texts(docs.where("doc_id > 9999")).count() == 0
