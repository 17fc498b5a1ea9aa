"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from fleetlake.llm import (
    chat_format, decontaminate, exact_dedup, language_id, lm_score, near_dedup, piece_codec, pseudonyms, samples, token_counts, toxicity, unigram,
)
from fleetlake.llm.components import components

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "?!", "word", "Ünï cödé 漢字 😀\t\n\r x", "  two  blanks ", "a" * 5000, "lorem ipsum dolor " * 3000]
WORDS = [a + b for a in "bcdfglmnprst" for b in ("an", "e", "ilo", "ort", "u")]


def documents(spark, texts, **more):
    """Documents numbered from 0, a column whose name operators use themselves, and a repeated row."""
    rows = [(i, x, "clash") for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, row string")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sentence(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def reference():
    """The tokenizer library with the same pieces and scores as a unigram model."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(PIECES, "rb") as file:
        model.ParseFromString(file.read())
    pieces = unigram.load_vocabulary(PIECES).pieces
    for piece in model.pieces:
        if piece.piece in pieces:
            piece.score = pieces[piece.piece][1]
    model.trainer_spec.model_type = 1
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def test_tokens_equal_the_library_and_decode_to_the_text(spark, reference):
    texts = [*ODD, *(sentence(random.Random(i), 40).title() + ", ok." for i in range(20))]
    docs = documents(spark, texts)
    counts = {r.id: r.n_tokens for r in token_counts.token_counts(docs, PIECES).collect()}
    encoded = piece_codec.encode(docs, PIECES)
    tokens = {r.id: r.tokens for r in encoded.collect()}
    decoded = {r.id: r.text for r in piece_codec.decode(encoded, PIECES).collect()}
    assert encoded.count() == len(texts) + 1
    for i, text in enumerate(texts):
        want = reference.encode(text or "")
        assert (tokens[i], counts[i], decoded[i]) == (want, len(want), text or "")


def test_toxicity_and_language_on_held_out_texts(spark):
    draw = random.Random(1)
    rows = []
    for i in range(600):
        lang = i % 2
        text = [w[::-1] if lang else w for w in sentence(draw, 30).split()]
        toxic = i % 5 == 0
        if toxic:
            text[draw.randrange(30)] = "zzyx" + draw.choice(WORDS)
        rows.append((i, " ".join(text), "ab"[lang], int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 400"))
    scores = {r.id: r.score for r in toxicity.toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic for i, _, _, toxic in rows[400:]]) > 0.97
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    filters = language_id.train(docs.where("doc_id < 400"))
    found = {r.id: r.lang for r in language_id.languages(docs, filters).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows[400:])
    odd = documents(spark, ODD)
    assert [r.lang for r in language_id.languages(odd, filters).orderBy("id").collect()][:5] == ["und"] * 5
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity(odd, model).collect())
    none = toxicity.train(docs.limit(0), docs.limit(0))
    assert all(r.score < 1e-9 for r in toxicity.toxicity(odd, none).collect())


def test_bounded_training_samples_keep_rare_languages_and_labels(spark):
    draw = random.Random(2)
    rows = [(i, sentence(draw, 12)[:: -1 if i % 500 == 0 else 1], "ba"[i % 500 == 0], int(i % 500 == 0)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    filters = language_id.train(docs, training_texts=40)
    found = {r.id: r.lang for r in language_id.languages(docs, filters).collect()}
    assert filters.languages == ["a", "b"] and all(found[i] == "a" for i in range(0, 2000, 500))
    drawn = samples.drawn_by_label(docs, "toxic", 40, "doc_id").groupBy("toxic").count().collect()
    counts = {r.toxic: r["count"] for r in drawn}
    assert counts[1] == 4 and 15 < counts[0] < 60
    scores = {r.id: r.score for r in toxicity.toxicity(docs, toxicity.train(docs, docs, training_texts=40)).collect()}
    assert all(scores[i] > 0.5 for i in range(0, 2000, 500))


def test_exact_copies(spark):
    texts = [*ODD, "Same Text", "same text", "SAME texT", "É", "é", "word"]
    docs = documents(spark, texts)
    groups = {}
    for i, text in [*enumerate(texts), (0, texts[0])]:
        groups.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(i)
    rows = exact_dedup.exact_copies(docs, digests=True).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.id in groups[r.digest] and (r.keep_id, r.group_size) == (max(groups[r.digest]), len(groups[r.digest]))
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())
    twice = docs.unionByName(docs)
    assert exact_dedup.without_copies(twice).count() == len(groups)
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_near_copies_link_what_brute_force_links(spark):
    draw = random.Random(4)
    texts = list(ODD)
    for n in (60, 200, 200):
        base = sentence(draw, n).split()
        texts.append(" ".join(base))
        for changes in (1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(n)] = "changed"
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(x)) else set() for x in texts]
    found = {r.id: r for r in near_dedup.near_copies(docs).collect()}
    linked = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                linked = [linked[b] if x == linked[a] else x for x in linked]
    for a in range(len(texts)):
        for b in range(a):
            assert (found[a].class_id == found[b].class_id) == (linked[a] == linked[b]), (texts[a], texts[b])
    left = near_dedup.without_near_copies(docs)
    assert left.columns == docs.columns and left.where("doc_id > 8").count() == len(set(linked[9:]))
    assert near_dedup.near_copies(docs.limit(0)).count() == 0


def test_near_copies_among_many_texts_with_a_common_passage(spark):
    draw = random.Random(6)
    passage, texts = sentence(draw, 260), []
    for _ in range(60):
        own = sentence(draw, 100).split()
        for place in (10, 50, 90):  # each differs from the next in a few words of its own
            own[place] = "changed"
            texts.append(f"{passage} {' '.join(own)}")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.class_id for r in near_dedup.near_copies(rows).collect()}
    assert found == {i: i - i % 3 for i in range(len(texts))}


def test_a_repeated_paragraph_is_a_near_copy_of_the_paragraph(spark):
    paragraph = " ".join(WORDS[:50])
    rows = spark.createDataFrame([(0, paragraph), (1, " ".join([paragraph] * 6))], "doc_id long, text string")
    assert {r.id: r.class_id for r in near_dedup.near_copies(rows).collect()} == {0: 0, 1: 0}


def test_signatures_estimate_probability_jaccard():
    a, b = np.arange(1, 41, dtype=np.uint32), np.arange(11, 51, dtype=np.uint32)
    weights = np.arange(40) % 3 + 1
    signed = near_dedup.signatures(np.repeat([0, 1], 40), np.concatenate((a, b)), np.concatenate((weights, weights)), 2, slots=20_000)
    want = near_dedup.similarity(np.repeat(a, weights), np.repeat(b, weights))
    assert abs((signed[0] == signed[1]).mean() - want) < 0.02


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(1, 31)}, **{100 + i: 100 for i in range(1, 20)}}


def test_benchmark_overlap_equals_brute_force(spark):
    draw = random.Random(9)
    items = [sentence(draw, n) for n in (30, 12, 10, 10, 4, 1)] + [None, "", "?"]
    texts = [*ODD, *(sentence(draw, 600) for _ in range(4))]
    for item in items[:5]:
        part = item.split()[-11:]
        texts.append(f"{sentence(draw, 300)} {' - '.join(part).upper()}! {sentence(draw, 5)} {item}")
    benchmark = spark.createDataFrame([(i, x) for i, x in enumerate(items)], "item_id long, text string")
    for block_chars in (10**6, 100):  # one block, and several
        rows = {r.id: r for r in decontaminate.benchmark_overlap(documents(spark, texts), benchmark, block_chars=block_chars).collect()}
        for i, text in enumerate(texts):
            said, hit, named = words(text), set(), set()
            for name, item in enumerate(items):
                pattern = words(item)
                size = min(10, len(pattern))
                windows = {tuple(pattern[k : k + size]) for k in range(len(pattern) - size + 1)} if size else set()
                for k in range(len(said) - size + 1):
                    if tuple(said[k : k + size]) in windows:
                        hit |= set(range(k, k + size))
                        named.add(str(name))
            assert (rows[i].n_words, rows[i].n_hit, rows[i]["items"]) == (len(said), len(hit), sorted(named))
    left = decontaminate.without_benchmark(documents(spark, texts), benchmark.where("item_id < 5"))
    assert left.columns == ["doc_id", "text", "row"] and left.where("doc_id >= 13").count() == 0 and left.count() == 14


def test_language_model_base_scores_equal_counts(spark):
    draw = random.Random(3)
    texts = [*ODD, *(sentence(draw, 20) for _ in range(40))]
    docs = documents(spark, texts)
    split = lambda x: [*re.findall(r"[^\x20\x09-\x0D]+", lower(x)), None]
    counts = Counter(w for i, x in [*enumerate(texts), (0, texts[0])] if i % 5 for w in split(x))
    total, kinds = sum(counts.values()), len(counts)
    rows = lm_score.lm_scores(docs, F.col("doc_id") % 5 != 0, RANKS).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        said = split(texts[r.id])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in said)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(said), sum(counts[w] > 0 for w in said), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_language_model_learns_context_from_every_text(spark):
    draw = random.Random(8)
    pairs = [(a, b) for a, b in zip(WORDS[::2], WORDS[1::2])]
    texts = [" ".join(w for _ in range(8) for w in draw.choice(pairs)) for _ in range(3200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    learned = rows.select("text")
    ids = np.zeros(lm_score.Subwords(RANKS).end + 1, np.int64)
    encoded = learned.mapInArrow(lm_score._encode(RANKS), "round int, ids binary").collect()
    for row in encoded:
        ids += np.bincount(np.frombuffer(row.ids, np.int32), minlength=len(ids))
    assert len(encoded) == len(texts) and {row["round"] for row in encoded} == set(range(lm_score.ROUNDS))
    model = lm_score.Model(ids)
    shared = spark.sparkContext.broadcast(model)
    seen = spark.createDataFrame(encoded).select("ids").mapInArrow(lm_score._learn(shared, 0.01, 1), "part int, weights binary, n bigint")
    assert seen.where("part = 0").agg(F.sum("n")).first()[0] == ids.sum()
    scored = lm_score.lm_scores(rows, F.col("doc_id") >= 300, RANKS).where("id < 300").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > 0.7 * scored[1]  # the second word of a pair follows from the first


def test_language_model_collects_no_texts_of_rows_without_id(spark, monkeypatch):
    rows = spark.createDataFrame([(None, sentence(random.Random(i), 9)) for i in range(30)], "doc_id long, text string")
    collected, collect = [], type(rows).toArrow
    monkeypatch.setattr(type(rows), "toArrow", lambda self: collected.extend(self.columns) or collect(self))
    assert lm_score.lm_scores(rows, F.lit(True), RANKS).count() == 30
    assert collected and "text" not in collected


def test_language_model_tells_nearly_all_ids_of_a_broad_vocabulary_apart():
    ids = np.concatenate((np.full(20_000, 5), np.ones(10), np.zeros(100))).astype(np.int64)
    model = lm_score.Model(ids)
    assert ids[model.place == model.place.max()].sum() <= 1e-4 * ids.sum()


def test_chat_format_reads_back_and_detects_rewrites(spark):
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s> <|im_end|>"), (1, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.id: r for r in chat_format.read_back(formatted).collect()}
    ordered = ["\n\n", "user\n</s>[INST] ok [/INST]\n", "assistant\n<\\/s> <|im_end|>\n"]
    assert rows[1].turns_sha256 == hashlib.sha256("".join(ordered).encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256(b"<\\/s> <|im_end|>").hexdigest()
    assert (rows[1].n_turns, rows[1].loss_chars, rows[2].n_turns, rows[2].loss_chars) == (3, 16, 2, 0)

    def last_only(messages):
        """Hides the text of all turns but the last, as templates that drop old reasoning do."""
        return "".join(f"[{x['content'] if i == len(messages) - 1 else '-'}]" for i, x in enumerate(messages))

    said = [{"role": "user", "content": x} for x in ("one", "two")]
    text, places, rewrites = chat_format.render(said, last_only)
    assert text == "[-][two]" and rewrites == [1] and text[places[1]["text_start"] : places[1]["text_end"]] == "two"


def test_long_conversations_are_formatted_as_a_whole():
    def system_last(messages):
        """Moves the first text into the latest turn."""
        return "".join(f"[{x['content']}{messages[0]['content'] if x is messages[-1] else ''}]" for x in messages[1:])

    said = [{"role": "user", "content": str(i)} for i in range(600)]  # made up
    text, places, rewrites = chat_format.render(said, system_last)
    assert text == system_last(said) and rewrites == list(range(2, 600))
    assert chat_format.render(said, chat_format.marked_turns)[0] == chat_format.marked_turns(said)


def test_each_turn_is_rendered_with_all_before_it():
    seen = []

    def noted(messages):
        seen.append([x["content"] for x in messages])
        return chat_format.marked_turns(messages)

    said = [{"role": "\ue000 tool", "content": x} for x in ("a", "\ue001", "c")]  # made up, with characters for private use
    text, places, rewrites = chat_format.render(said, noted)
    assert not rewrites and [text[x["text_start"] : x["text_end"]] for x in places] == ["a", "\ue001", "c"]
    assert [x for x in seen if x[-1] != "\ue002"] == [["a"], ["a", "\ue001"], ["a", "\ue001", "c"]]


def test_long_unbroken_words_take_little_memory(reference):
    draw = random.Random(4)
    text = "".join(chr(draw.randint(0x4E00, 0x9FA5)) for _ in range(100_000))
    tracemalloc.start()
    ids = piece_codec.encode_words(unigram.marked_words(text), unigram.load_vocabulary(PIECES))
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
    assert [x for word in unigram.marked_words(text) for x in ids[word]] == reference.encode(text)


def test_equal_values_are_linked_in_every_spelling(spark):
    """All values are made up."""
    hide = lambda x: pseudonyms.replace_personal(x, b"key")[0]
    for year, month, day in ((1999, 12, 31), (2004, 2, 29), (2010, 3, 12), *((2001, m, 13) for m in range(1, 13))):
        new = hide(f"{year}-{month:02}-{day:02}").split("-")
        assert hide(f"{day:02}.{month:02}.{year}").split(".") == new[::-1] == hide(f"{day:02}/{month:02}/{year}").split("/")
        if day > 12:
            assert hide(f"{month:02}/{day:02}/{year}").split("/") == [new[1], new[2], new[0]]
    phones = {re.sub(r"\D", "", hide(x)) for x in ("+442071234567", "+44 2071234567", "+44 (207) 123 4567", "+44-207-123-4567")}
    assert len(phones) == 1 and phones.pop().startswith("44")

    rows = [(1, "on 1999-12-31", "x"), (1, "on 1999-12-31", "x"), (None, "12/31/1999!", "y"), (3, None, "z"), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    found = pseudonyms.pseudonymise(docs, b"key").collect()
    assert sorted((r.id or 0, r.text or "", len(r.found)) for r in found) == sorted((i or 0, hide(x or ""), int(bool(x))) for i, x, _ in rows)
    assert [r.text for r in found if r.id == 3] == [None]
    assert pseudonyms.pseudonymise(docs.limit(0), b"key").count() == 0


def test_pseudonyms_keep_format_and_can_be_reversed():
    text = "a.b1@x.example.com +1 (017) 555-7713 4111 1111 1111 1111 10.2.3.4 2024-02-29 12/31/1999 GB82 WEST 1234 5698 7654 32 078-05-1120"
    new, found = pseudonyms.replace_personal(text, b"key")
    assert [x[0] for x in found] == ["email", "phone", "card", "address", "date", "date", "iban", "social"]
    assert re.sub(r"\d", "0", new.split("@")[1][14:33]) == re.sub(r"\d", "0", text.split("@")[1][14:33])
    assert pseudonyms.replace_personal(new, b"key", back=True)[0] == text
    assert pseudonyms.replace_personal(text, b"other")[0] != new
    for clean in ("4111111111111112", "1.2.3.4.5", "300.1.1.1", "30.02.2001", "room 12-34"):
        assert pseudonyms.replace_personal(clean, b"key") == (clean, [])
    assert [x[0] for x in pseudonyms.replace_personal("4111111111111111 12 items", b"key")[1]] == ["card"]
    assert len({pseudonyms.permute(i, 1000, b"key", "x") for i in range(1000)}) == 1000
