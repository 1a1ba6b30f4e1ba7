"""Operators on documents against plain Python versions, over small and odd rows."""

from __future__ import annotations

import os
import random
import re
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surveylake.llm.credentials import MASK, fit_detector, infer_automaton, redact_secrets
from surveylake.llm.decontamination import find_leaks
from surveylake.llm.packing import pack, packing_plan, tokenized_pieces
from surveylake.llm.quality_classifier import fit_quality, score_quality
from surveylake.llm.quality_rules import apply_quality_rules, text_counts
from surveylake.llm.sharding import assign_shards
from surveylake.llm.similarity_join import similar_documents

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ir", "o", "us")]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    long = _text(1, 6000)
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "one two three four five"),
        (7, long), (8, long), (9, long.replace("ba", "xx", 5)), (10, _text(2, 100)), (11, _text(3, 100) + " ÀÉ ßa."),
        (12, "same line\nsame line\n\nother"), (13, "a b c d e f g h " * 3), (14, "#*$ %& |<> x"), (15, "don't <|endoftext|> 12 ''ll"),
    ]
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, score string, shard int")


def _groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_similar_documents_match_brute_force(spark, docs):
    # Near copies that link in chains, in one large group.
    base = _text(9, 80).split()
    chain = [(100 + i, " ".join(_text(200 + i, i).split() + base[i:])) for i in range(30)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(chain, "doc_id long, text string"))
    got = {r.doc_id: r.component_id for r in similar_documents(both).collect()}
    assert got == _groups({r.doc_id: r.text for r in both.collect()})


def test_counts_match_brute_force(docs):
    for r in text_counts(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_repeats_are_judged_by_the_group(spark):
    # Texts made up for the test: one source repeats nothing, the other a quarter of every text.
    def text(seed: int, repeats: bool) -> str:
        words = [f"w{seed}x{k}" for k in range(80)]
        return " ".join(words[:70] + (words[:10] if repeats else words[70:]))

    rows = [(i, text(i, i == 0), "en", "plain") for i in range(150)] + [(1000 + i, text(i, True), "en", "refrains") for i in range(150)]
    docs = text_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    failed = 100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    got = apply_quality_rules(docs.withColumn("base_failed", failed))
    assert [r.doc_id for r in got.where("not kept").collect()] == [0]


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = tokenized_pieces(docs, path, 256, keep_ids=True)
    placed = pack(pieces, 256).collect()
    texts, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert len(texts[r.doc_id]) == 4 * r.start
        texts[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert texts[r.doc_id] == b"".join(i.to_bytes(4, "little") for i in ids)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256


def test_packing_plan_is_exact_and_tight():
    # Full sequences cut at random: these pieces fit into as many sequences again.
    rng, histogram = random.Random(7), Counter()
    for _ in range(500):
        cuts = [0, *sorted(rng.sample(range(1, 100), rng.randint(0, 4))), 100]
        histogram.update(b - a for a, b in zip(cuts, cuts[1:], strict=False))
    plan = packing_plan(histogram, 100)
    used = Counter()
    for filling, n in plan:
        assert sum(filling) <= 100
        for length in filling:
            used[length] += n
    assert used == histogram
    assert 500 <= sum(n for _, n in plan) <= 505
    assert packing_plan({}, 100) == []


def test_more_shards_move_records_only_into_the_new_one(spark):
    rows = spark.range(3000).withColumnRenamed("id", "key")
    before = {r.key: r for r in assign_shards(rows, "key", {0: 1.0, 1: 1.0, 2: 2.0}).collect()}
    after = {r.key: r.shard for r in assign_shards(rows, "key", {0: 1.0, 1: 1.0, 2: 2.0, 3: 1.0}).collect()}
    assert {after[k] for k in after if after[k] != before[k].shard} == {3}
    slots = defaultdict(list)
    for r in before.values():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.45 < len(slots[2]) / 3000 < 0.55


def test_edited_items_are_found_and_others_are_not(spark):
    items = [(i, _text(1000 + i, 30)) for i in range(20)]
    edited = []
    for i, text in items:
        words = text.split()
        words[4], words[15] = "changed", "other"
        del words[22]
        edited.append((i, _text(2000 + i, 40) + " " + " ".join(words).upper() + "\n" + _text(3000 + i, 40)))
    clean = [(100 + i, _text(4000 + i, 200)) for i in range(20)] + [(200, None), (201, "")]
    found = find_leaks(
        spark.createDataFrame(edited + clean, "doc_id long, text string"),
        spark.createDataFrame([*items, (50, None), (51, "too short")], "item_id long, text string"),
    )
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(i, i, 3) for i in range(20)]


def test_quality_on_held_out_texts(spark):
    def row(i: int) -> tuple:
        words = _text(i, 60).split()
        return (i, " ".join(words) if i % 2 else " ".join(w.upper() + "!!" for w in words), i % 2)

    rows = spark.createDataFrame([row(i) for i in range(300)], "doc_id long, text string, quality int")
    model = fit_quality(rows.where("doc_id < 200"), rows.where("doc_id < 200"))
    scored = score_quality(rows.where("doc_id >= 200"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in scored) >= 98
    empty = score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert len(empty) == 2 and all(0 <= r.score <= 1 for r in empty)
    with pytest.raises(ValueError, match="either quality"):
        fit_quality(rows, rows.where("quality = 1"))


def test_inferred_formats_and_redaction(spark):
    rng = random.Random(5)
    # Keys made up for the test.
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f"some words before the key {k} after") for i, k in enumerate(keys)] + [(100, None), (101, "no key here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    detector = fit_detector(docs)
    # Neither pattern knows upper-case letters split by a dash; ordinary text stays.
    assert detector.spans("a " + keys[0] + " b") == [(2, "hex", 42)]
    texts = {r.doc_id: r.text for r in redact_secrets(docs, detector).collect()}
    assert texts[0] == f"some words before the key {MASK} after"
    assert texts[100] is None and texts[101] == "no key here"
    automaton = infer_automaton(keys)
    assert automaton.log_likelihood(keys[0]) > automaton.log_likelihood("Z" * 40)


def test_all_ordinary_tokens_count(spark):
    # Tokens made up for the test; those with digits never come first.
    rows = [(i, f"ordinary{'xyz'[i % 3]} words, item{i:06d} and item{i:06d}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = fit_detector(docs).ordinary.pairs
    # Six digits in each of 6,000 tokens: five steps to a digit, one to the end.
    assert pairs["0"] == {"0": 30000 / 36020, "$": 6000 / 36020}


def test_bare_keys_of_a_learnt_format_are_found(spark):
    # Keys and ids made up for the test.
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = ["ghp_" + "".join(rng.choices(letters, k=36)) for _ in range(300)]
    ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(200)]
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(200)]
    texts = [f"{_text(i, 30)} well-known-words token = {k} {h}" for i, (k, h) in enumerate(zip(keys[:200], hexes, strict=True))]
    detector = fit_detector(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert sum(detector.spans(f"so {k} is") == [(3, "format", 43)] for k in keys[200:]) >= 95
    assert not any(detector.spans(f"so {i} is") for i in ids)
    # What ordinary tokens never do is no likelier than what they did once.
    ordinary = detector.ordinary
    assert all(ordinary.unseen[a] <= min(own.values()) for a, own in ordinary.pairs.items())


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert similar_documents(none).count() == 0
    assert pack(tokenized_pieces(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 64), 64).count() == 0
    assert find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert redact_secrets(none, fit_detector(none)).count() == 0


def test_words_of_all_letters_get_the_tokenizers_ids():
    """Every letter inside a word, alone, doubled and before punctuation."""
    from tokenizers import Tokenizer

    from surveylake.llm.jobs import tokenizer_file
    from surveylake.llm.tokens import WordTokenizer

    letters = [chr(c) for c in range(0x20, 0x2500) if chr(c).isalpha()]
    texts = [f"{c} Ab{c}cd {c}{c}. x{c.upper()}," for c in letters]
    plain = Tokenizer.from_file(tokenizer_file())
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    got = WordTokenizer(tokenizer_file()).encode(texts)
    assert [list(memoryview(b).cast("I")) for b in got] == expected


def test_short_items_are_found_as_exact_copies(spark):
    # Made-up questions of four and eight words, one of three, and one that goes on in the next text.
    items = [(1, "Who wrote this book"), (2, "a b c d e f g h"), (3, "yes or no"), (4, "who wrote this book")]
    texts = [(1, "x WHO wrote\nthis book who wrote this book"), (2, "a b c d e f g"), (3, "h yes or no"), (4, "a b c d e f g h"), (5, None)]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1, 4, 0), (1, 4, 1, 4, 0), (4, 2, 0, 8, 0)]


def test_quality_without_examples_is_undecided(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()] == [0.5, 0.5]
    labels = labels.union(spark.createDataFrame([(2, 0)], "doc_id long, quality int"))
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).collect() == []


def test_quality_is_learnt_from_whole_texts(spark):
    # What makes a text bad stands at its end, after thousands of ordinary words.
    rows = [(i, _text(i, 3000) + (" zzq qqz zqzq" * 3000 if i % 2 else _text(1000 + i, 3000))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(40, 80))


def test_a_large_vocabulary_is_encoded_once(monkeypatch):
    from surveylake.llm import tokens
    from surveylake.llm.jobs import tokenizer_file

    encoder = tokens.WordTokenizer(tokenizer_file())
    text = " ".join(f"{a}{b}{c}" for a in WORDS for b in WORDS for c in WORDS[:50])
    long = "x" * (tokens.MAX_WORD_CHARS + 1)
    first = encoder.encode([f"{text} {long}"])
    asked = []
    look_up = encoder._look_up
    monkeypatch.setattr(encoder, "_look_up", lambda words: asked.extend(words) or look_up(words))
    assert encoder.encode([f"{text} {long}"]) == first
    assert asked == [long]
    # With less room the ids stay the same.
    monkeypatch.setattr(tokens, "MAX_WORDS", 10)
    assert encoder.encode([f"{text} {long}"]) == first
    assert len(encoder._words) == 10
    assert encoder.encode([f"{text} {long}"]) == first
