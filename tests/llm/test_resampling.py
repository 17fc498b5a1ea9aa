"""Importance resampling against a plain version that counts features one text at a time.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from fleetlake.llm import resampling

BUCKETS = 50


def buckets(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [crc32(x.encode()) % BUCKETS for x in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def test_weights_and_ranks_equal_a_plain_version(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("Lorem ipsum, DOLOR sit-amet été 漢字 x1".split()) for _ in range(draw.randint(1, 30))) for _ in range(200)]
    texts += [None, "", "?! .", "one", "Été ÉTÉ", "word\n" * 3000]
    target = ["ipsum dolor sit", None, "été x1 x1"]
    rows = [(i, x, 0) for i, x in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(x,) for x in target], "text string")

    s, t = (Counter(b for x in some for b in buckets(x)) for some in ([*texts, texts[0]], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + BUCKETS) / ((s[b] + 1) * (total_t + BUCKETS)))) for b in range(BUCKETS)]
    want = {}
    for i, text in enumerate(texts):
        found = buckets(text)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found) // max(1, len(found))
        want[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    large = sorted((-want[i][2], i) for i in [*want, 0] if want[i][0] >= 2 * 20 - 1)
    drawn = large[: 25 * len(large) // 100]

    found = resampling.resample(resampling.importance_weights(docs, wanted, BUCKETS)).collect()
    assert len(found) == len(texts) + 1
    assert all((r.n_features, r.weight, r.score) == want[r.id] for r in found)
    assert [i for _, i in drawn] == [r.id for r in sorted((r for r in found if r.rank), key=lambda r: r.rank)]


def test_long_texts_are_read_in_blocks(monkeypatch):
    texts = [b"a b c", b"", b"d", b"E f g h i j"]
    whole = sorted((int(o), int(b)) for owner, bucket in resampling.features(texts) for o, b in zip(owner, bucket))
    monkeypatch.setattr(resampling, "_BLOCK", 2)
    assert whole == sorted((int(o), int(b)) for owner, bucket in resampling.features(texts) for o, b in zip(owner, bucket))
    assert len(whole) == 5 + 1 + 11


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(resampling.importance_weights(none, none)).count() == 0
    few = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert [r.rank for r in resampling.resample(resampling.importance_weights(few, none)).collect()] == [None]
